"""Declared schemas: typed column definitions, conformance of stored tables, and
binding of JSON record lines by field name.

JSON lines are parsed once into Spark's VARIANT type.  ``schema_of_variant`` on
each declared field then tells a JSON integer (``BIGINT``) from a fraction
(``DECIMAL``), an exponent (``DOUBLE``), a quoted number (``STRING``) or a nested
value, so conformance is decided exactly and JVM-side, without a UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.functions.text import FIELD_WHITESPACE
from tablesync.schemas import declared_nullable, declared_spark_type, is_integer_type


def declared_schema_types(schema_fields: DataFrame) -> DataFrame:
    """One typed column definition per declared field; an unknown type name fails the query."""
    return schema_fields.select(
        "schema_name",
        F.col("position").cast("int").alias("position"),
        "field_name",
        declared_spark_type(F.col("field_type")).alias("spark_type"),
        declared_nullable(F.col("field_mode")).alias("nullable"),
    )


def json_values(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``lines`` with ``_v`` in place of the text: its JSON value, null unless the text is exactly one.

    Objects may repeat a key; for that, the session's ``spark.sql.variant.allowDuplicateKeys``
    is switched on.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.btrim(F.col(value_col), F.lit(FIELD_WHITESPACE))
    # The parser stops after the first value. Text behind it would break the array or the object around it.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    inside = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    passthrough = [c for c in lines.columns if c != value_col]
    return lines.select(*passthrough, F.when(alone, F.try_variant_get(inside, "$.value", "variant")).alias("_v"))


def field_inventory(lines: DataFrame, declared: Sequence[str]) -> DataFrame:
    """Top-level fields of JSON object lines by kind of value, with line counts and first and last day.

    Days come from paths like ``feeds/YYYY-MM-DD/...``. Whole numbers of up to 38 digits count
    as integers, longer ones as ``number``.
    """
    spark = lines.sparkSession
    objects = json_values(lines).where(F.schema_of_variant("_v").startswith("OBJECT<"))
    fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("_v").outer()))
    found = F.schema_of_variant("value")
    digits = F.regexp_extract(found, r"^DECIMAL\((\d+),0\)$", 1)
    kind = (
        F.when(found == "VOID", "null")
        .when(found == "BOOLEAN", "boolean")
        .when(found == "STRING", "string")
        .when(found.startswith("ARRAY<"), "array")
        .when(found.startswith("OBJECT<"), "object")
        # Whole numbers become decimals only beyond 64 bits; shorter ones had a fraction of zeros.
        .when((found == "BIGINT") | (digits.try_cast("int") > 18), "integer")
        .otherwise("number")
    )
    day = F.regexp_extract("path", r"^feeds/(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")
    return (
        fields.groupBy(F.col("key").alias("field_name"), kind.alias("kind"))
        .agg(F.count(F.lit(1)).alias("lines"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))
        .select("field_name", "kind", F.col("field_name").isin(*declared).alias("declared"), "lines", "first_day", "last_day")
    )


def bind_json_records(lines: DataFrame, schema: StructType, value_col: str = "value") -> DataFrame:
    """Bind JSON object lines by exact field name to ``schema``; ``valid`` marks conforming lines.

    A line conforms when, ignoring surrounding whitespace, it is one JSON object
    in which each declared field is absent, null, or of the declared kind: an
    integer field a JSON integer within 64 bits, a text field a JSON string.
    Other keys are ignored, and of a repeated key one value is bound.  Non-conforming
    lines get ``valid`` false and nulls.
    """
    passthrough = [c for c in lines.columns if c != value_col]
    staged = json_values(lines, value_col)
    v = F.col("_v")
    valid = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    values = []
    for f in schema.fields:
        path = "$['" + f.name.replace("'", "\\'") + "']"
        kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
        allowed = ("BIGINT", "VOID") if is_integer_type(f.dataType) else ("STRING", "VOID")
        valid = valid & (kind.isNull() | kind.isin(*allowed))
        values.append((f, F.try_variant_get(v, path, "bigint" if is_integer_type(f.dataType) else "string")))
    return staged.select(
        *passthrough,
        valid.alias("valid"),
        *[F.when(valid, value).cast(f.dataType).alias(f.name) for f, value in values],
    )


def _spark_type_name(data_type) -> str:
    return data_type.simpleString().upper()


def schema_conformance(
    spark: SparkSession,
    schema_fields: DataFrame,
    tables: Sequence[tuple[str, DataFrame, str]],
) -> DataFrame:
    """Check ``(table name, table, declared schema name)`` pairs column by column.

    Status per column (names compared case-insensitively), first that applies:
    'missing' (declared only), 'extra' (table only), 'type_mismatch', 'required_nulls'
    (REQUIRED and the column holds a null), else 'ok'.  Declarations and table
    schemas are metadata; the only data work is one null scan per table over its
    required columns.
    """
    declared = {}
    for r in declared_schema_types(schema_fields).collect():
        declared.setdefault(r.schema_name, []).append(r)
    rows = []
    for table_name, df, schema_name in tables:
        fields = sorted(declared.get(schema_name, []), key=lambda r: r.position)
        by_name = {r.field_name.lower(): r for r in fields}
        actual = {f.name.lower(): f for f in df.schema.fields}
        required_present = [actual[n].name for n, r in by_name.items() if n in actual and not r.nullable]
        has_nulls = {}
        if required_present:
            flags = df.agg(*[F.max(F.col(c).isNull()).alias(c) for c in required_present]).first()
            has_nulls = {c.lower(): bool(flags[c]) for c in required_present}
        for name in dict.fromkeys([*actual, *by_name]):
            decl, col = by_name.get(name), actual.get(name)
            if col is None:
                status, shown = "missing", decl.field_name
            elif decl is None:
                status, shown = "extra", col.name
            elif _spark_type_name(col.dataType) != decl.spark_type:
                status, shown = "type_mismatch", col.name
            elif not decl.nullable and has_nulls.get(name, False):
                status, shown = "required_nulls", col.name
            else:
                status, shown = "ok", col.name
            rows.append((table_name, schema_name, shown, status))
    return spark.createDataFrame(
        rows, "table_name string, schema_name string, column_name string, status string"
    )
