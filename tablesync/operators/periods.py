"""The history of keyed records that arrive as dated exports.

Records carry ``export_date`` (the business day they describe), ``delivered_at``, ``path``
and ``line_no``. Windows run over one row per key and day, so their size is bounded by the
number of days, however often a day was delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators.keyed import one_row_per_key
from tablesync.schemas import VALUE_COLUMNS

ARRIVAL = ("delivered_at", "path", "line_no")


def value_periods(dated: DataFrame, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """One row per ``id`` and period without a change: ``valid_from`` up to, not including, ``valid_to``.

    The last arrival of a day counts. Values that come back later start a new period.
    """
    daily = one_row_per_key(dated, ["id", "export_date"], ARRIVAL, columns=["id", "export_date", *values])
    by_day = Window.partitionBy("id").orderBy("export_date")
    row = F.struct(*values)
    changes = daily.withColumn("_before", F.lag(row).over(by_day)).where(~F.col("_before").eqNullSafe(row))
    return changes.select(
        "id", F.col("export_date").alias("valid_from"), F.lead("export_date").over(by_day).alias("valid_to"), *values
    )


def month_end_headcount(periods: DataFrame) -> DataFrame:
    """Employees, unknown salaries and payroll per department on the last day of every month.

    Each period adds its employee at its first month's end and takes them away at the first
    one after it. Running sums of these changes hold until the department's next change, so
    no period is repeated for each month that it covers.
    """
    pay = F.coalesce(F.col("salary").cast("decimal(28,0)"), F.lit(0).cast("decimal(28,0)"))
    counted = {"employees": F.lit(1), "unknown_salary": F.col("salary").isNull().cast("int"), "payroll": pay}
    joins = F.struct(F.last_day("valid_from").alias("month_end"), *[c.alias(n) for n, c in counted.items()])
    leaves = F.struct(F.last_day("valid_to").alias("month_end"), *[(-c).alias(n) for n, c in counted.items()])
    moves = periods.select("department", F.inline(F.array(joins, leaves))).where("month_end IS NOT NULL")
    changes = moves.groupBy("department", "month_end").agg(*[F.sum(n).alias(n) for n in counted])
    by_month = Window.partitionBy("department").orderBy("month_end")
    after_last = F.add_months(F.last_day(periods.agg(F.max("valid_from")).scalar()), 1)
    held = changes.select(
        "department",
        "month_end",
        F.coalesce(F.lead("month_end").over(by_month), F.last_day(after_last)).alias("_until"),
        *[F.sum(n).over(by_month).alias(n) for n in counted],
    ).where("employees > 0")
    months = F.sequence(F.trunc("month_end", "month"), F.add_months(F.trunc("_until", "month"), -1), F.expr("INTERVAL 1 MONTH"))
    return held.withColumn("_month", F.explode(months)).select(
        F.last_day("_month").alias("month_end"),
        "department",
        "employees",
        "unknown_salary",
        F.col("payroll").cast("decimal(38,0)").alias("payroll"),
    )


def newest_known_values(exports: DataFrame, feeds: DataFrame, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """One row per ``id``; each column takes the newest value that is neither null nor empty.

    Feed records are dated by the day in their path, ``feeds/YYYY-MM-DD/...``. On one day,
    exports beat feeds. ``feed_columns`` names the columns whose value came from a feed.
    """
    feed_day = F.regexp_extract("path", r"^feeds/(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")
    own = exports.select("id", *values, F.col("export_date").alias("day"), F.lit(True).alias("exported"), *ARRIVAL)
    delivered = F.lit(None).cast(exports.schema["delivered_at"].dataType).alias("delivered_at")
    fed = feeds.select("id", *values, feed_day.alias("day"), F.lit(False).alias("exported"), delivered, "path", "line_no")
    known = {c: F.col(c).isNotNull() & (F.col(c).cast("string") != "") for c in values}
    newest = [F.max(F.when(known[c], F.struct("day", "exported", *ARRIVAL, c))).alias(c) for c in values]
    from_feed = F.array_compact(F.array(*[F.when(~F.col(c)["exported"], F.lit(c)) for c in values]))
    best = own.unionByName(fed).groupBy("id").agg(*newest)
    return best.select("id", *[F.col(c)[c].alias(c) for c in values], from_feed.alias("feed_columns"))


def nightly_changes(dated: DataFrame, store: DataFrame, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """What each nightly sync does to each id: ``run_date``, ``id``, ``action`` and the number of ``records``.

    A night takes the files delivered on its UTC date; per id, the record of the newest
    business day is its candidate. It is ``stale`` if an earlier night already applied a newer
    one. Otherwise it is compared with what the store holds by then: ``inserted``, ``updated``
    or ``unchanged``.
    """
    order = ["export_date", *ARRIVAL]
    best = F.max(F.struct(*order, *values)).alias("best")
    nights = dated.groupBy(utc_date("delivered_at").alias("run_date"), "id").agg(best, F.count(F.lit(1)).alias("records"))
    earlier = Window.partitionBy("id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    held = nights.withColumn("applied", F.max("best").over(earlier))
    held = held.join(store.select("id", F.struct(*values).alias("stored")), "id", "left")
    current = F.when(F.col("applied").isNull(), F.col("stored")).otherwise(F.struct(*[F.col("applied")[c].alias(c) for c in values]))
    action = (
        F.when(F.col("applied") > F.col("best"), "stale")
        .when(current.isNull(), "inserted")
        .when(current.eqNullSafe(F.struct(*[F.col("best")[c].alias(c) for c in values])), "unchanged")
        .otherwise("updated")
    )
    return held.select("run_date", "id", action.alias("action"), "records")


def utc_date(timestamp: str):
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))


def nightly_log(changes: DataFrame, files: DataFrame) -> DataFrame:
    """One row per night: its files, records, and ids inserted, updated, unchanged and stale."""
    delivered = files.groupBy(utc_date("delivered_at").alias("run_date")).agg(F.count(F.lit(1)).alias("files"))
    actions = ("inserted", "updated", "unchanged", "stale")
    counts = changes.groupBy("run_date").agg(
        F.sum("records").alias("records"), *[F.count_if(F.col("action") == a).alias(a) for a in actions]
    )
    return delivered.join(counts, "run_date", "left").na.fill(0, ["records", *actions])
