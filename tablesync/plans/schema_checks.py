"""Queries over the declared schemas: typed definitions, conformance and JSON binding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators import schema as schema_ops
from tablesync.plans import sql_fragments as q
from tablesync.schemas import declared_struct
from tablesync.sources.tables import read_dataset_table


def declared_schema_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared field as a Spark type name and a nullability flag."""
    return schema_ops.declared_schema_types(read_dataset_table(spark, folder, "schema_fields"))


DECLARED_COLUMN_TYPES_SQL = """
SELECT schema_name, CAST(position AS INTEGER) AS position, field_name,
  CASE upper(trim(field_type))
    WHEN 'INTEGER' THEN 'BIGINT' WHEN 'INT64' THEN 'BIGINT' WHEN 'STRING' THEN 'STRING'
    WHEN 'TIMESTAMP' THEN 'TIMESTAMP' WHEN 'DATE' THEN 'DATE'
    ELSE error('unknown declared field type: ' || field_type) END AS spark_type,
  coalesce(upper(trim(field_mode)), 'NULLABLE') <> 'REQUIRED' AS nullable
FROM schema_fields
"""

# (table, declared schema) pairs checked for conformance.
CONFORMANCE_PAIRS = (
    ("staff_landing", "staff"),
    ("sql_store", "staff"),
    ("keyed_store", "staff_keyed"),
    ("export_files", "export_file"),
)


def declared_schema_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of each stored table that are missing, extra, mistyped or null despite REQUIRED."""
    tables = [(t, read_dataset_table(spark, folder, t), s) for t, s in CONFORMANCE_PAIRS]
    return schema_ops.schema_conformance(spark, read_dataset_table(spark, folder, "schema_fields"), tables)


def _actual_columns_sql(table: str, columns: tuple[str, ...]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, any_value(typeof({c})) AS db_type, "
        f"bool_or({c} IS NULL) AS has_null FROM {table}"
        for c in columns
    )


_STAFF = ("id", "name", "age", "city", "department", "salary")

SCHEMA_CONFORMANCE_SQL = f"""
WITH actual AS (
  {_actual_columns_sql("staff_landing", _STAFF)}
  UNION ALL {_actual_columns_sql("sql_store", _STAFF)}
  UNION ALL {_actual_columns_sql("keyed_store", _STAFF)}
  UNION ALL {_actual_columns_sql("export_files", ("path", "source", "export_date", "delivered_at"))}
), typed AS (
  SELECT table_name, column_name, has_null,
    CASE db_type WHEN 'VARCHAR' THEN 'STRING' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'TIMESTAMP' ELSE db_type END
      AS spark_type
  FROM actual
), pairs(table_name, schema_name) AS (
  VALUES ('staff_landing', 'staff'), ('sql_store', 'staff'), ('keyed_store', 'staff_keyed'),
         ('export_files', 'export_file')
), declared AS (
  SELECT p.table_name, d.schema_name, d.field_name, d.spark_type, d.nullable
  FROM pairs p JOIN ({DECLARED_COLUMN_TYPES_SQL}) d ON d.schema_name = p.schema_name
), present AS (
  SELECT t.*, p.schema_name FROM typed t JOIN pairs p ON p.table_name = t.table_name
)
SELECT coalesce(a.table_name, d.table_name) AS table_name, coalesce(a.schema_name, d.schema_name) AS schema_name,
  coalesce(a.column_name, d.field_name) AS column_name,
  CASE WHEN a.column_name IS NULL THEN 'missing'
       WHEN d.field_name IS NULL THEN 'extra'
       WHEN a.spark_type <> d.spark_type THEN 'type_mismatch'
       WHEN NOT d.nullable AND a.has_null THEN 'required_nulls'
       ELSE 'ok' END AS status
FROM present a FULL JOIN declared d
  ON d.table_name = a.table_name AND lower(d.field_name) = lower(a.column_name)
"""


def apply_declared_schema(spark: SparkSession, folder: str) -> DataFrame:
    """JSON record lines bound by field name to the declared 'staff' schema, with a validity flag."""
    declared = declared_struct(read_dataset_table(spark, folder, "schema_fields"), "staff")
    return schema_ops.bind_json_records(read_dataset_table(spark, folder, "json_lines"), declared)


def _json_kind_ok(name: str, integer: bool) -> str:
    t = f"json_type(doc, '$.\"{name}\"')"
    if integer:
        return (
            f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST(json_extract_string(doc, '$.\"{name}\"') AS BIGINT) IS NOT NULL))"
        )
    return f"({t} IS NULL OR {t} IN ('NULL', 'VARCHAR'))"


def json_binding_sql(*more_integers: str) -> str:
    """Reference SQL of :func:`apply_declared_schema`, with further integer fields at the end."""
    integers, names = ("id", "age", "salary", *more_integers), (*_STAFF, *more_integers)
    return f"""
WITH docs AS (
  SELECT path, line_no, CASE WHEN json_valid({q.trim('value')}) THEN {q.trim('value')} END AS doc FROM json_lines
), checked AS (
  SELECT path, line_no, doc,
    coalesce(json_type(doc) = 'OBJECT'
      AND {" AND ".join(_json_kind_ok(n, n in integers) for n in names)}, false) AS valid
  FROM docs
)
SELECT path, line_no, valid,
  {", ".join(
      f"CASE WHEN valid THEN TRY_CAST(json_extract_string(doc, '$.\"{n}\"') AS BIGINT) END AS {n}"
      if n in integers else
      f"CASE WHEN valid THEN json_extract_string(doc, '$.\"{n}\"') END AS {n}"
      for n in names)}
FROM checked
"""


JSON_BINDING_SQL = json_binding_sql()


def feed_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that the JSON feeds carry, with the kinds of value found under it."""
    declared = declared_struct(read_dataset_table(spark, folder, "schema_fields"), "staff")
    return schema_ops.field_inventory(read_dataset_table(spark, folder, "json_lines"), declared.fieldNames())


FEED_FIELDS_SQL = f"""
WITH docs AS (
  SELECT path, CASE WHEN json_valid({q.trim('value')}) THEN CAST({q.trim('value')} AS JSON) END AS doc FROM json_lines
), fields AS (
  SELECT path, doc, unnest(list_distinct(json_keys(doc))) AS field_name FROM docs WHERE json_type(doc) = 'OBJECT'
), kinds AS (
  SELECT path, field_name, json_type(doc, '$."' || field_name || '"') AS found FROM fields
)
SELECT field_name,
  CASE WHEN found IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN found = 'DOUBLE' THEN 'number'
       WHEN found = 'VARCHAR' THEN 'string' ELSE lower(found) END AS kind,
  field_name IN (SELECT s.field_name FROM schema_fields s WHERE schema_name = 'staff') AS declared, count(*) AS lines,
  min(CAST(substr(path, 7, 10) AS DATE)) AS first_day, max(CAST(substr(path, 7, 10) AS DATE)) AS last_day
FROM kinds GROUP BY ALL
"""
