"""Keyed upsert into a SQL database over JDBC.

Spark's JDBC writer commits per partition and fails on an existing primary key, so
an upsert is done in two steps: the deduplicated, rule-checked rows are written in
parallel to a staging table (``batchsize`` rows per round trip, one connection per
partition), then one set-based statement merges staging into the target inside a
single transaction on the driver's connection, and the staging table is dropped.

The statements are generated here with quoted identifiers.  Two dialects are
provided: ANSI ``MERGE`` and MySQL's ``INSERT ... ON DUPLICATE KEY UPDATE``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tablesync.operators.keyed import one_row_per_key
from tablesync.operators.landing import MAX_TEXT_CHARS, broken_rules
from tablesync.schemas import KEY_COLUMNS
from tablesync.sinks.keyed import SyncReport


def quote(identifier: str, dialect: str = "ansi") -> str:
    q = "`" if dialect == "mysql" else '"'
    return q + identifier.replace(q, q + q) + q


def _sql_type(data_type, max_chars: int) -> str:
    if isinstance(data_type, (IntegerType, LongType)):
        return "INT"
    if isinstance(data_type, StringType):
        return f"VARCHAR({max_chars})"
    return data_type.simpleString().upper()


def create_table_ddl(
    table: str,
    schema: StructType,
    keys: Sequence[str] = KEY_COLUMNS,
    max_chars: int = MAX_TEXT_CHARS,
    dialect: str = "mysql",
) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with 32-bit integers, bounded texts and a primary key."""
    cols = [
        f"{quote(f.name, dialect)} {_sql_type(f.dataType, max_chars)}{' NOT NULL' if f.name in keys else ''}"
        for f in schema.fields
    ]
    pk = ", ".join(quote(k, dialect) for k in keys)
    return f"CREATE TABLE IF NOT EXISTS {quote(table, dialect)} ({', '.join(cols)}, PRIMARY KEY ({pk}))"


def merge_statement(
    target: str,
    staging: str,
    columns: Sequence[str],
    keys: Sequence[str] = KEY_COLUMNS,
    dialect: str = "ansi",
) -> str:
    """One statement that inserts new keys and overwrites every other listed column of existing ones."""
    qc = [quote(c, dialect) for c in columns]
    non_keys = [c for c in columns if c not in keys]
    if dialect == "mysql":
        updates = ", ".join(f"{quote(c, dialect)} = VALUES({quote(c, dialect)})" for c in non_keys)
        return (
            f"INSERT INTO {quote(target, dialect)} ({', '.join(qc)}) "
            f"SELECT {', '.join(qc)} FROM {quote(staging, dialect)} "
            f"ON DUPLICATE KEY UPDATE {updates}"
        )
    on = " AND ".join(f"t.{quote(k)} = s.{quote(k)}" for k in keys)
    sets = ", ".join(f"{quote(c)} = s.{quote(c)}" for c in non_keys)
    values = ", ".join(f"s.{c}" for c in qc)
    return (
        f"MERGE INTO {quote(target)} t USING {quote(staging)} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(qc)}) VALUES ({values})"
    )


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: Sequence[str]) -> None:
    """Run statements in one transaction on a driver-side JDBC connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def upsert_jdbc(
    spark: SparkSession,
    source: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    keys: Sequence[str] = KEY_COLUMNS,
    dialect: str = "mysql",
    batchsize: int = 10000,
) -> SyncReport:
    """Create the target if missing, check rules, stage in parallel, then merge in one commit."""
    names = broken_rules()
    message = F.concat(F.lit("sync refused: row breaks target rules "), F.array_join(names, ","))
    checked = source.where(F.when(F.size(names) > 0, F.raise_error(message)).otherwise(F.lit(True)))
    observed = Observation()
    rows = one_row_per_key(checked.observe(observed, F.count(F.lit(1)).alias("rows")), keys)
    staging = f"{table}__staging_{uuid.uuid4().hex[:12]}"
    rows.write.jdbc(url, staging, mode="errorifexists", properties={**properties, "batchsize": str(batchsize)})
    try:
        _execute(
            spark,
            url,
            properties,
            [
                create_table_ddl(table, source.schema, keys, dialect=dialect),
                merge_statement(table, staging, source.columns, keys, dialect),
            ],
        )
    finally:
        _execute(spark, url, properties, [f"DROP TABLE {quote(staging, dialect)}"])
    rows_read = int(observed.get["rows"])
    return SyncReport(rows_read, rows_read)
