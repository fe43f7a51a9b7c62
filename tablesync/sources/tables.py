"""Reading tables by catalog name or storage path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.sinks.tables import read_rows


def read_table(spark: SparkSession, table: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """All rows and columns of a table.

    A name without a path separator is looked up in the catalog; anything else is a
    table folder, of which the newest version is read, or a ``fmt`` dataset. Formats with
    options pass through unchanged, e.g. ``fmt="jdbc"`` with ``url`` and ``dbtable``.
    """
    if fmt == "parquet" and "/" not in table and ":" not in table:
        return spark.table(table)
    if not options and fmt != "jdbc":
        return read_rows(spark, table, fmt)
    reader = spark.read.format(fmt).options(**options)
    return reader.load() if fmt == "jdbc" else reader.load(table)


def read_dataset_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data set folder laid out as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
