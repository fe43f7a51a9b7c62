"""Named tables of the session's catalog, replaced in one step.

New rows go to a folder of their own beside the database's tables. Only when it is complete
does the catalog entry point to it, so a failed load leaves the table as it was, and a
source may be the table itself. Old folders stay until you remove them.

A table with other columns gets a new catalog entry. The old entry is renamed first, and gets its
name back if the new one cannot take it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators.keyed import merge_by_key
from tablesync.sinks.keyed import SyncReport, refusing_broken_rules, refusing_null_keys
from tablesync.sinks.tables import transfer_counts


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _exchange(spark: SparkSession, name: str, folder: str, df: DataFrame) -> None:
    """Give ``name`` to a new entry for ``folder``, and take the old entry out of the catalog.

    An old table whose rows belong to the catalog keeps them, under a name of its own.
    """
    mark = uuid.uuid4().hex[:12]
    new, old = f"{name}_new_{mark}", f"{name}_old_{mark}"
    external = spark.catalog.getTable(name).tableType == "EXTERNAL"
    spark.catalog.createTable(new, path=folder, source="parquet", schema=df.schema)
    spark.sql(f"ALTER TABLE {_quoted(name)} RENAME TO {_quoted(old)}")
    try:
        spark.sql(f"ALTER TABLE {_quoted(new)} RENAME TO {_quoted(name)}")
    except BaseException:
        spark.sql(f"ALTER TABLE {_quoted(old)} RENAME TO {_quoted(name)}")
        raise
    if external:  # the entry alone goes; its files stay
        spark.sql(f"DROP TABLE {_quoted(old)}")


def replace_named_table(df: DataFrame, name: str, new_columns: bool = False) -> int:
    """Replace the rows of table ``database.table`` with ``df``, creating it if missing.

    An existing table must have the same column names, types and order, unless ``new_columns``
    lets it take those of ``df``.  Returns the rows written.
    """
    spark = df.sparkSession
    database, _, table = name.rpartition(".")
    exists = spark.catalog.tableExists(name)
    same = not exists or _columns(spark.table(name)) == _columns(df)
    if not same and not new_columns:
        raise ValueError(f"the columns of {name} are {_columns(spark.table(name))}, not {_columns(df)}")
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    folder = f"{home.rstrip('/')}/{table}-{uuid.uuid4().hex}"
    counted, rows = transfer_counts(df)
    counted.write.parquet(folder)
    if not same:
        _exchange(spark, name, folder, df)
    elif exists:
        spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source="parquet", schema=df.schema)
    return int(rows.get["rows"])


def copy_named_table(spark: SparkSession, source: str, dest: str) -> int:
    """Replace ``dest`` with the columns and all rows of ``source``."""
    return replace_named_table(spark.table(source), dest, new_columns=True)


def upsert_named_table(spark: SparkSession, source: str, target: str, with_rules: bool = False) -> SyncReport:
    """Upsert all rows of ``source`` into ``target`` by id; nothing is deleted.

    A null id refuses the upsert, and ``with_rules`` any row that breaks a rule of the SQL target.
    """
    rows, read = transfer_counts(spark.table(source))
    rows = refusing_broken_rules(rows) if with_rules else refusing_null_keys(rows)
    replace_named_table(merge_by_key(spark.table(target), rows), target)
    count = int(read.get["rows"])
    return SyncReport(count, count)
