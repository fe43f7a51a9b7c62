"""Monthly versions of the keyed store, of which the newest stay readable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.keyed import merge_by_key, one_row_per_key
from tablesync.schemas import STAFF_COLUMNS, VALUE_COLUMNS
from tablesync.sinks.tables import Write, read_rows, remove_old_versions, write_together

#: Versions that stay readable.
KEEP = 3

_ORDER = ["export_date", "delivered_at", "path", "line_no"]


def month_of(instant: Column) -> Column:
    """First day of the calendar month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def monthly_versions(
    spark: SparkSession, records: DataFrame, files: DataFrame, start: DataFrame, target: str, newest: str, keep: int = KEEP
) -> list[dt.date]:
    """Write one version of the store for each month with deliveries, oldest first.

    ``records`` are dated staff records with an id. A version is ``start`` updated by everything
    delivered up to its month's end, the newest business day winning. The table ``newest`` holds each
    id's winning record so far, so a month only reads its own records, of which the newest per id and month are found once. After each month,
    all but the newest ``keep`` versions are removed. Returns the months whose versions are left, newest first.
    """
    months = [r.month for r in files.select(month_of(F.col("delivered_at")).alias("month")).distinct().orderBy("month").collect()]
    dated = records.select("id", *_ORDER, *VALUE_COLUMNS, month_of(F.col("delivered_at")).alias("month"))
    by_month = one_row_per_key(dated, ["month", "id"], _ORDER).persist()
    try:
        for i, month in enumerate(months):
            arrived = by_month.where(F.col("month") == F.lit(month)).select("id", *_ORDER, *VALUE_COLUMNS)
            if i:
                arrived = read_rows(spark, newest).unionByName(arrived)
            winners = one_row_per_key(arrived, ["id"], _ORDER).persist()
            merged = merge_by_key(start.select(*STAFF_COLUMNS), winners.select(*STAFF_COLUMNS))
            write_together(spark, [Write(merged, target), Write(winners, newest)])
            winners.unpersist()
            remove_old_versions(spark, target, keep)
            remove_old_versions(spark, newest)
    finally:
        by_month.unpersist()
    return months[::-1][:keep]
