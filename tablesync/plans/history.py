"""Queries over the export history: newest records, periods of equal values, and nightly syncs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import dialects, periods
from tablesync.operators.keyed import rows_equal
from tablesync.operators.schema import bind_json_records
from tablesync.plans import sql_fragments as q
from tablesync.plans.jobs import latest_records
from tablesync.plans.schema_checks import JSON_BINDING_SQL
from tablesync.schemas import VALUE_COLUMNS, declared_struct
from tablesync.sources.tables import read_dataset_table


def dated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient records with an id from delivered files, with the business day and delivery time."""
    records = dialects.parse_lines_lenient(read_dataset_table(spark, folder, "export_lines"))
    files = read_dataset_table(spark, folder, "export_files").select("path", "export_date", "delivered_at")
    return records.where(F.col("id").isNotNull()).join(files, "path")


def latest_record_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each id's record from the newest business day, then latest arrival, path and line."""
    records = dialects.parse_lines_lenient(read_dataset_table(spark, folder, "export_lines"))
    return latest_records(records, read_dataset_table(spark, folder, "export_files")).select(
        "id", "path", "line_no", "export_date", "name", "age", "city", "department", "salary"
    )


def newest_records_sql(source: str = "export_lines") -> str:
    """Reference SQL of :func:`latest_record_per_id` over the lines of ``source``."""
    return f"""
WITH {q.kept_lines(source)},
  records AS (SELECT path, line_no, {q.LENIENT_SELECT} FROM kept),
  dated AS (
    SELECT r.*, f.export_date, f.delivered_at FROM records r JOIN export_files f ON f.path = r.path
    WHERE r.id IS NOT NULL
  )
SELECT id, path, line_no, export_date, name, age, city, department, salary FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_date DESC, delivered_at DESC, path DESC,
                                                     line_no DESC) AS rn
  FROM dated
) WHERE rn = 1
"""


NEWEST_RECORDS_SQL = newest_records_sql()


def arrival_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose synced row depends on the order: arrival order versus newest business day.

    For each id, the record that a replay in arrival order leaves (latest delivery,
    path, line) is compared with the one that newest-day-wins keeps; ids where the
    two differ in any value are listed with both files and days.  These are the ids
    a late or re-delivered file of an older day would overwrite.
    """
    dated = dated_records(spark, folder)
    newest_day = F.max(F.struct("export_date", "delivered_at", "path", "line_no", *VALUE_COLUMNS)).alias("d")
    last_arrival = F.max(F.struct("delivered_at", "path", "line_no", "export_date", *VALUE_COLUMNS)).alias("a")
    both = dated.groupBy("id").agg(newest_day, last_arrival)
    same = rows_equal([F.col(f"d.{c}") for c in VALUE_COLUMNS], [F.col(f"a.{c}") for c in VALUE_COLUMNS])
    return both.where(~same).select(
        "id",
        F.col("d.path").alias("newest_day_path"),
        F.col("d.export_date").alias("newest_day"),
        F.col("a.path").alias("last_arrival_path"),
        F.col("a.export_date").alias("last_arrival_day"),
    )


ORDER_DEPENDENT_IDS_SQL = f"""
WITH {q.KEPT_LINES},
  records AS (SELECT path, line_no, {q.LENIENT_SELECT} FROM kept),
  dated AS (
    SELECT r.*, f.export_date, f.delivered_at FROM records r JOIN export_files f ON f.path = r.path
    WHERE r.id IS NOT NULL
  ),
  by_day AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_date DESC, delivered_at DESC,
                                                path DESC, line_no DESC) AS rn FROM dated) WHERE rn = 1
  ),
  by_arrival AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, path DESC,
                                                line_no DESC) AS rn FROM dated) WHERE rn = 1
  )
SELECT d.id, d.path AS newest_day_path, d.export_date AS newest_day, a.path AS last_arrival_path,
  a.export_date AS last_arrival_day
FROM by_day d JOIN by_arrival a ON a.id = d.id
WHERE d.name IS DISTINCT FROM a.name OR d.age IS DISTINCT FROM a.age OR d.city IS DISTINCT FROM a.city
   OR d.department IS DISTINCT FROM a.department OR d.salary IS DISTINCT FROM a.salary
"""


def staff_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee's history: one row per period in which the recorded values stayed the same."""
    return periods.value_periods(dated_records(spark, folder))


DATED_RECORDS_SQL = f"""
{q.KEPT_LINES},
  records AS (SELECT path, line_no, {q.LENIENT_SELECT} FROM kept),
  dated AS (
    SELECT r.*, f.export_date, f.delivered_at FROM records r JOIN export_files f ON f.path = r.path
    WHERE r.id IS NOT NULL
  )"""

VALUE_PERIODS_SQL = f"""
WITH {DATED_RECORDS_SQL},
  daily AS (
    SELECT *, {{'n': name, 'a': age, 'c': city, 'd': department, 's': salary}} AS vals FROM dated
    QUALIFY row_number() OVER (PARTITION BY id, export_date ORDER BY delivered_at DESC, path DESC, line_no DESC) = 1
  ),
  changes AS (
    SELECT * FROM daily WINDOW by_day AS (PARTITION BY id ORDER BY export_date)
    QUALIFY lag(vals) OVER by_day IS DISTINCT FROM vals OR row_number() OVER by_day = 1
  )
SELECT id, export_date AS valid_from, lead(export_date) OVER (PARTITION BY id ORDER BY export_date) AS valid_to,
  name, age, city, department, salary
FROM changes
"""


def monthly_department_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Employees and payroll of every department at each month's end."""
    return periods.month_end_headcount(staff_history(spark, folder))


MONTH_END_HEADCOUNT_SQL = f"""
WITH periods AS ({VALUE_PERIODS_SQL}),
  months AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end FROM (
      SELECT unnest(generate_series(date_trunc('month', min(valid_from)), date_trunc('month', max(valid_from)),
                                    INTERVAL 1 MONTH)) AS m FROM periods)
  )
SELECT month_end, department, count(*) AS employees, count(*) FILTER (salary IS NULL) AS unknown_salary,
  CAST(coalesce(sum(salary), 0) AS DECIMAL(38, 0)) AS payroll
FROM months JOIN periods ON valid_from <= month_end AND (valid_to > month_end OR valid_to IS NULL)
GROUP BY month_end, department
"""


def consolidated_staff(spark: SparkSession, folder: str) -> DataFrame:
    """One record per employee from exports and JSON feeds, each column with its newest known value."""
    declared = declared_struct(read_dataset_table(spark, folder, "schema_fields"), "staff")
    feeds = bind_json_records(read_dataset_table(spark, folder, "json_lines"), declared)
    return periods.newest_known_values(dated_records(spark, folder), feeds.where("valid AND id IS NOT NULL"))


def _newest_known_sql(column: str) -> str:
    known = f"{column} IS NOT NULL" + ("" if column in ("age", "salary") else f" AND {column} <> ''")
    return (
        f"SELECT id, {column}, from_feed FROM everything WHERE {known} QUALIFY row_number() OVER (PARTITION BY id "
        "ORDER BY day DESC, from_feed, delivered_at DESC NULLS LAST, path DESC, line_no DESC) = 1"
    )


NEWEST_KNOWN_VALUES_SQL = f"""
WITH {DATED_RECORDS_SQL},
  everything AS (
    SELECT id, name, age, city, department, salary, export_date AS day, false AS from_feed, delivered_at, path, line_no
    FROM dated
    UNION ALL
    SELECT id, name, age, city, department, salary, CAST(substr(path, 7, 10) AS DATE), true, NULL, path, line_no
    FROM ({JSON_BINDING_SQL}) WHERE valid AND id IS NOT NULL
  )
SELECT i.id, {", ".join(f"{c}_.{c}" for c in VALUE_COLUMNS)},
  list_filter([{", ".join(f"CASE WHEN {c}_.from_feed THEN '{c}' END" for c in VALUE_COLUMNS)}], lambda x: x IS NOT NULL)
    AS feed_columns
FROM (SELECT DISTINCT id FROM everything) i
{chr(10).join(f"LEFT JOIN ({_newest_known_sql(c)}) {c}_ ON {c}_.id = i.id" for c in VALUE_COLUMNS)}
"""
