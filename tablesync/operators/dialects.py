"""The three readings of a delimited employee line.

``lenient`` and ``strict`` split at every separator (quotes mean nothing), drop
lines that start with the header prefix or do not have exactly as many fields as
the schema, and trim each field.  They differ in how integers are read: the
lenient dialect takes a field's leading number (or null), the strict one fails
the query on any field that is not a whole integer.  The typed-CSV reading
follows Spark's CSV reader: quotes group text, integers must be exact 32-bit
values or become null, and the row is kept.

Everything here is a column expression over a DataFrame of lines, so a parse is
one scan inside one whole-stage-codegen span, with no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tablesync.functions.integers import csv_int32, is_strict_int, to_int_prefix, to_int_strict
from tablesync.functions.text import FIELD_WHITESPACE, field, split_fields, strip_line_end, trim_field
from tablesync.schemas import STAFF_CSV_SCHEMA, STAFF_SCHEMA, is_integer_type

HEADER_PREFIX = "id,"

# Spark's CSV default escape is a backslash; a doubled quote inside a quoted field
# must read as one quote, as in RFC 4180.
CSV_OPTIONS = {"escape": '"'}


def is_header(line: Column, header_prefix: str = HEADER_PREFIX) -> Column:
    """Case-sensitive prefix test on the untrimmed line."""
    return line.startswith(header_prefix)


def has_shape(line: Column, width: int, sep: str = ",") -> Column:
    """True when splitting at every separator gives exactly ``width`` fields."""
    return F.size(split_fields(line, sep)) == width


def keeps_line(line: Column, width: int, sep: str = ",", header_prefix: str = HEADER_PREFIX) -> Column:
    """Shape rule shared by the lenient and strict dialects."""
    return ~is_header(line, header_prefix) & has_shape(line, width, sep)


def drop_header_lines(lines: DataFrame, header_prefix: str = HEADER_PREFIX, value_col: str = "value") -> DataFrame:
    """Drop every line starting with the header prefix, at any position (case-sensitive, untrimmed)."""
    return lines.where(~is_header(F.col(value_col), header_prefix))


def filter_field_count(lines: DataFrame, width: int = 6, sep: str = ",", value_col: str = "value") -> DataFrame:
    """Keep only lines that split into exactly ``width`` fields at every separator."""
    return lines.where(has_shape(F.col(value_col), width, sep))


def is_blank(line: Column) -> Column:
    """True when nothing but field whitespace is left after trimming."""
    return F.btrim(line, F.lit(FIELD_WHITESPACE)) == ""


def trimmed_fields(line: Column, schema: StructType, sep: str = ",") -> list[Column]:
    parts = split_fields(line, sep)
    return [trim_field(field(parts, i)) for i in range(len(schema.fields))]


def lenient_values(line: Column, schema: StructType = STAFF_SCHEMA, sep: str = ",") -> list[Column]:
    """Typed lenient values of a line that has the right shape, named by the schema."""
    out = []
    for f, raw in zip(schema.fields, trimmed_fields(line, schema, sep)):
        value = to_int_prefix(raw).try_cast(f.dataType) if is_integer_type(f.dataType) else raw
        out.append(value.alias(f.name))
    return out


def with_fields(
    lines: DataFrame,
    width: int = 6,
    value_col: str = "value",
    sep: str = ",",
    header_prefix: str = HEADER_PREFIX,
) -> DataFrame:
    """All lines, with ``_keep`` (the shared shape rule) and trimmed fields ``_f0``.. added.

    Each line is split once; fields beyond a line's length are null.  Typed values
    are then built from the field columns with :func:`lenient_from_fields` and
    :func:`strict_ok_from_fields`.
    """
    line = F.col(value_col)
    staged = lines.withColumn("_parts", split_fields(line, sep))
    staged = staged.withColumn("_keep", ~is_header(line, header_prefix) & (F.size("_parts") == width))
    return staged.select(
        *[c for c in staged.columns if c != "_parts"],
        *[trim_field(field(F.col("_parts"), i)).alias(f"_f{i}") for i in range(width)],
    )


def lenient_from_fields(schema: StructType = STAFF_SCHEMA) -> list[Column]:
    """Lenient typed values from the ``_f<i>`` field columns of :func:`with_fields`."""
    return [
        (to_int_prefix(F.col(f"_f{i}")).try_cast(f.dataType) if is_integer_type(f.dataType) else F.col(f"_f{i}"))
        .alias(f.name)
        for i, f in enumerate(schema.fields)
    ]


def strict_ok_from_fields(schema: StructType = STAFF_SCHEMA) -> list[tuple[str, Column]]:
    """``(field name, passes the strict rule)`` for the integer fields among ``_f<i>``."""
    return [(f.name, is_strict_int(F.col(f"_f{i}"))) for i, f in enumerate(schema.fields) if is_integer_type(f.dataType)]


def _passthrough(lines: DataFrame, value_col: str, keep: Sequence[str] | None) -> list[str]:
    return [c for c in lines.columns if c != value_col] if keep is None else list(keep)


def _fields_of_kept_lines(
    lines: DataFrame, width: int, value_col: str, sep: str, header_prefix: str, passthrough: list[str]
) -> DataFrame:
    """Kept lines with their trimmed fields ``_f0``.. as columns, each line split once.

    The split and each trimmed field are projected once and then referenced, so
    Catalyst keeps them as shared projections instead of repeating the work for
    every use in the typed values.
    """
    line = F.col(value_col)
    staged = lines.select(*passthrough, line.alias("_line"), split_fields(line, sep).alias("_parts"))
    kept = staged.where(~is_header(F.col("_line"), header_prefix) & (F.size("_parts") == width))
    return kept.select(
        *passthrough, "_line", *[trim_field(field(F.col("_parts"), i)).alias(f"_f{i}") for i in range(width)]
    )


def parse_lines_lenient(
    lines: DataFrame,
    schema: StructType = STAFF_SCHEMA,
    value_col: str = "value",
    sep: str = ",",
    header_prefix: str = HEADER_PREFIX,
    keep_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Lines → typed records by the lenient dialect; no line can fail the query.

    Other columns of ``lines`` (such as a path and line number) are carried along
    unless ``keep_columns`` names the ones to keep.
    """
    passthrough = _passthrough(lines, value_col, keep_columns)
    fields = _fields_of_kept_lines(lines, len(schema.fields), value_col, sep, header_prefix, passthrough)
    values = []
    for i, f in enumerate(schema.fields):
        raw = F.col(f"_f{i}")
        values.append((to_int_prefix(raw).try_cast(f.dataType) if is_integer_type(f.dataType) else raw).alias(f.name))
    return fields.select(*passthrough, *values)


def parse_lines_strict(
    lines: DataFrame,
    schema: StructType = STAFF_SCHEMA,
    value_col: str = "value",
    sep: str = ",",
    header_prefix: str = HEADER_PREFIX,
    keep_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Lines → typed records by the strict dialect.

    Header and wrong-shape lines are dropped silently.  Any kept line with an
    integer field that is not a whole integer fails the query when it runs.  The
    check sits in the filter rather than in the projected values, so it fires even
    when a caller prunes the integer columns away (``count()`` included).
    """
    passthrough = _passthrough(lines, value_col, keep_columns)
    fields = _fields_of_kept_lines(lines, len(schema.fields), value_col, sep, header_prefix, passthrough)
    all_ok = F.lit(True)
    values = []
    for i, f in enumerate(schema.fields):
        raw = F.col(f"_f{i}")
        if is_integer_type(f.dataType):
            all_ok = all_ok & is_strict_int(raw)
            values.append(to_int_strict(raw).cast(f.dataType).alias(f.name))
        else:
            values.append(raw.alias(f.name))
    message = F.concat(F.lit("strict parse failed, malformed integer in line: "), F.substring("_line", 1, 300))
    guarded = F.when(all_ok, F.lit(True)).otherwise(F.raise_error(message))
    return fields.where(guarded).select(*passthrough, *values)


def csv_tokens(line: Column, schema: StructType = STAFF_CSV_SCHEMA, sep: str = ",") -> Column:
    """Raw CSV fields of one stored line, as Spark's CSV reader splits it, in a struct.

    A trailing CR is part of the line terminator and is removed first.  Missing
    fields are null, extra ones ignored, and an empty field is null.
    """
    ddl = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    return F.from_csv(strip_line_end(line), ddl, {**CSV_OPTIONS, "sep": sep})


def csv_field_count(line: Column, sep: str = ",") -> Column:
    """Number of fields when splitting at separators outside double-quoted text."""
    unquoted = F.regexp_replace(strip_line_end(line), '"[^"]*"', "")
    return F.size(split_fields(unquoted, sep))


def csv_typed_value(token: Column, data_type) -> Column:
    """Typed-CSV reading of one raw field: exact integers or null, text as it is."""
    if isinstance(data_type, IntegerType):
        return csv_int32(token)
    if is_integer_type(data_type):
        return F.when(token.rlike(r"^[+-]?[0-9]+\z"), token.try_cast("bigint"))
    return token


def csv_typed_values(tokens: Column, schema: StructType = STAFF_CSV_SCHEMA) -> list[Column]:
    return [csv_typed_value(tokens.getField(f.name), f.dataType).alias(f.name) for f in schema.fields]
