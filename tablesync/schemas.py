"""Employee-record schemas and the mapping from declared field types to Spark types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STAFF_COLUMNS = ("id", "name", "age", "city", "department", "salary")
KEY_COLUMNS = ("id",)
VALUE_COLUMNS = ("name", "age", "city", "department", "salary")
INTEGER_COLUMNS = ("id", "age", "salary")
TEXT_COLUMNS = ("name", "city", "department")

# Warehouse record: integers are 64-bit, everything nullable.
STAFF_SCHEMA = StructType(
    [
        StructField(c, LongType() if c in INTEGER_COLUMNS else StringType(), True)
        for c in STAFF_COLUMNS
    ]
)

# The same record as the CSV loader declares it: integers are 32-bit.
STAFF_CSV_SCHEMA = StructType(
    [
        StructField(c, IntegerType() if c in INTEGER_COLUMNS else StringType(), True)
        for c in STAFF_COLUMNS
    ]
)

# Declared type names (matched ignoring case and surrounding spaces) and the Spark SQL
# type each one maps to.
DECLARED_TYPES = {
    "INTEGER": "BIGINT",
    "INT64": "BIGINT",
    "STRING": "STRING",
    "TIMESTAMP": "TIMESTAMP",
    "DATE": "DATE",
}

_SPARK_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "STRING": StringType(),
    "TIMESTAMP": TimestampType(),
    "DATE": DateType(),
}


def declared_spark_type(field_type: Column) -> Column:
    """Spark type name for a declared type column; any unknown name fails the query."""
    name = F.upper(F.trim(field_type))
    expr = None
    for declared, spark_type in DECLARED_TYPES.items():
        expr = (F.when if expr is None else expr.when)(name == declared, F.lit(spark_type))
    return expr.otherwise(
        F.raise_error(F.concat(F.lit("unknown declared field type: "), F.coalesce(field_type, F.lit("null"))))
    )


def declared_nullable(field_mode: Column) -> Column:
    """False for REQUIRED in any case; true for NULLABLE in any case or a null mode."""
    mode = F.upper(F.trim(field_mode))
    return F.when(field_mode.isNull() | (mode == "NULLABLE"), True).when(mode == "REQUIRED", False).otherwise(
        F.raise_error(F.concat(F.lit("unknown declared field mode: "), field_mode))
    )


def declared_struct(schema_fields: DataFrame, schema_name: str) -> StructType:
    """The named declaration as a StructType, fields in declared position order.

    A declaration is a handful of metadata rows, so it is read on the driver; the
    data it is applied to never is.
    """
    rows = (
        schema_fields.where(F.col("schema_name") == schema_name)
        .select(
            "position",
            "field_name",
            declared_spark_type(F.col("field_type")).alias("spark_type"),
            declared_nullable(F.col("field_mode")).alias("nullable"),
        )
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no declared schema named {schema_name!r}")
    return StructType([StructField(r.field_name, _SPARK_TYPES[r.spark_type], r.nullable) for r in rows])


def nullable_copy(schema: StructType) -> StructType:
    """The same fields with every one nullable, as file and table reads return them."""
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def is_integer_type(data_type: DataType) -> bool:
    return isinstance(data_type, (IntegerType, LongType))
