"""User line transforms: a function that turns one line into zero or one record.

Two hook shapes are supported:

* ``transform_lines_json`` takes a function from a line to the JSON text of a
  record, or null to reject the line, and types the result by a declared schema;
* ``map_lines_records`` takes a Python function from a line to a dict, or None.

A hook written as a ``Column -> Column`` function runs JVM-side like any other
expression.  A plain Python function runs as an Arrow-batched UDF; it is marked
non-deterministic so that filtering on its result does not evaluate it twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LineToJson = Callable[[Column], Column] | Callable[[str], str | None]


def _as_column_function(fn, return_type) -> Callable[[Column], Column]:
    if getattr(fn, "__tablesync_column__", False):
        return fn
    udf = F.udf(fn, return_type, useArrow=True).asNondeterministic()
    return lambda c: udf(c)


def column_hook(fn: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """Mark a ``Column -> Column`` function as a JVM-side hook (no Python UDF)."""
    fn.__tablesync_column__ = True
    return fn


def drop_rejected(df: DataFrame, record: str = "record") -> DataFrame:
    """Drop rows whose record the transform rejected (null); a record with null fields stays."""
    return df.where(F.col(record).isNotNull())


def transform_lines_json(
    lines: DataFrame, fn: LineToJson, schema: StructType, value_col: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """Apply a line → JSON text (or null) hook, drop rejected lines and bind the records to ``schema``.

    Binding is by field name and fails the query on a record whose value does not
    fit its declared type, instead of turning it into null silently.
    """
    hook = _as_column_function(fn, "string")
    texts = lines.select(*keep, hook(F.col(value_col)).alias("record"))
    typed = drop_rejected(texts).select(*keep, F.from_json("record", schema, {"mode": "FAILFAST"}).alias("record"))
    return typed.select(*keep, "record.*")


def map_lines_records(
    lines: DataFrame, fn: Callable[[str], dict | None], schema: StructType, value_col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply a Python line → dict (or None) function as an Arrow UDF and keep the records it returns."""
    udf = F.udf(fn, schema, useArrow=True).asNondeterministic()
    records = lines.select(*keep, udf(F.col(value_col)).alias("record"))
    return drop_rejected(records).select(*keep, "record.*")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project the named columns in the order a sink expects them."""
    return df.select(*columns)


def apply_declared_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns by name to a declared schema: reorder, fill missing nullable columns, drop extras.

    Types must already match (convert text with the dialects first); Spark refuses
    a string-to-integer change here rather than guessing.
    """
    return df.to(schema)


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``cnt``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("cnt"))
