"""Queries that check, reduce and describe the landing table and the two stores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.records import rows_to_json
from tablesync.operators import keyed, landing
from tablesync.schemas import STAFF_COLUMNS
from tablesync.sources.tables import read_dataset_table

_COLS = ", ".join(STAFF_COLUMNS)


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset_table(spark, folder, "staff_landing")


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset_table(spark, folder, "keyed_store")


def landing_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Whole landing rows repeated by reruns, with how often each occurs."""
    return landing.exact_duplicates(_landing(spark, folder))


REPEATED_ROWS_SQL = f"SELECT {_COLS}, count(*) AS copies FROM staff_landing GROUP BY ALL HAVING count(*) > 1"


def landing_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table with one copy of each whole row."""
    return landing.distinct_rows(_landing(spark, folder))


DISTINCT_LANDING_ROWS_SQL = f"SELECT DISTINCT {_COLS} FROM staff_landing"


def landing_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with more than one distinct landing row, and the columns that differ."""
    return landing.key_conflicts(_landing(spark, folder))


def _several(c: str) -> str:
    return f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"


CONFLICTING_IDS_SQL = f"""
WITH d AS (
  SELECT {_COLS}, count(*) AS n FROM staff_landing WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, count(*) AS distinct_rows, CAST(sum(n) AS BIGINT) AS total_rows,
  list_filter([{", ".join(_several(c) for c in STAFF_COLUMNS[1:])}], lambda x: x IS NOT NULL) AS diff_columns
FROM d GROUP BY id HAVING count(*) > 1
"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empty texts, distinct values, integer range and longest text of each landing column."""
    return landing.column_profile(_landing(spark, folder))


def _profile_sql(c: str, text: bool) -> str:
    if text:
        return (
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"count(*) FILTER (WHERE {c} = '') AS empty_count, count(DISTINCT {c}) AS distinct_count, "
            f"CAST(NULL AS BIGINT) AS min_int, CAST(NULL AS BIGINT) AS max_int, "
            f"CAST(max(length({c})) AS INTEGER) AS max_chars FROM staff_landing"
        )
    return (
        f"SELECT '{c}', count(*) FILTER (WHERE {c} IS NULL), CAST(0 AS BIGINT), count(DISTINCT {c}), "
        f"min({c}), max({c}), CAST(NULL AS INTEGER) FROM staff_landing"
    )


COLUMN_STATISTICS_SQL = "\nUNION ALL\n".join(
    _profile_sql(c, c in ("name", "city", "department")) for c in STAFF_COLUMNS
)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows breaking each rule of the SQL target, one count per rule."""
    return landing.check_constraints(_landing(spark, folder))


RULE_VIOLATIONS_SQL = """
SELECT 'id_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM staff_landing
UNION ALL SELECT 'name_too_long', count(*) FILTER (WHERE length(name) > 100) FROM staff_landing
UNION ALL SELECT 'city_too_long', count(*) FILTER (WHERE length(city) > 100) FROM staff_landing
UNION ALL SELECT 'department_too_long', count(*) FILTER (WHERE length(department) > 100) FROM staff_landing
UNION ALL SELECT 'id_out_of_range', count(*) FILTER (WHERE id NOT BETWEEN -2147483648 AND 2147483647) FROM staff_landing
UNION ALL SELECT 'age_out_of_range', count(*) FILTER (WHERE age NOT BETWEEN -2147483648 AND 2147483647) FROM staff_landing
UNION ALL SELECT 'salary_out_of_range', count(*) FILTER (WHERE salary NOT BETWEEN -2147483648 AND 2147483647)
  FROM staff_landing
"""


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct landing ids, with the exact number of rows read."""
    return landing.approx_distinct(_landing(spark, folder))


def approx_text_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 and exact maximum length of the landing text columns."""
    return landing.approx_length_quantiles(_landing(spark, folder))


def sample_landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A Bernoulli one-percent sample of landing rows."""
    return landing.sample_rows(_landing(spark, folder), 0.01)


COUNTED_TABLES = (
    "export_files",
    "export_lines",
    "note_lines",
    "json_lines",
    "staff_landing",
    "keyed_store",
    "sql_store",
    "schema_fields",
)


def count_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each table of the data set, repeats and nulls counted."""
    counts = [
        read_dataset_table(spark, folder, t).agg(F.count(F.lit(1)).alias("cnt")).select(
            F.lit(t).alias("table_name"), "cnt"
        )
        for t in COUNTED_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS cnt FROM {t}" for t in COUNTED_TABLES
)


def store_rows_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed store row as one JSON object in column order, nulls explicit."""
    return _keyed(spark, folder).select("id", rows_to_json(list(STAFF_COLUMNS)).alias("json"))


STORE_JSON_SQL = (
    "SELECT id, CAST(to_json(struct_pack("
    + ", ".join(f"{c} := {c}" for c in STAFF_COLUMNS)
    + ")) AS VARCHAR) AS json FROM keyed_store"
)


def orphan_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed store rows whose id no longer appears in the landing table."""
    return keyed.orphan_rows(_keyed(spark, folder), _landing(spark, folder))


ORPHANED_ROWS_SQL = f"""
SELECT {_COLS} FROM keyed_store k
WHERE NOT EXISTS (SELECT 1 FROM staff_landing s WHERE s.id = k.id)
"""


def reconcile_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Ids missing from one store or holding different values in the two."""
    return keyed.reconcile(_keyed(spark, folder), read_dataset_table(spark, folder, "sql_store"))


def _differs(c: str) -> str:
    return f"CASE WHEN k.{c} IS DISTINCT FROM s.{c} THEN '{c}' END"


STORE_DIFFERENCES_SQL = f"""
WITH j AS (
  SELECT coalesce(k.id, s.id) AS id,
    CASE WHEN s.id IS NULL THEN 'only_keyed' WHEN k.id IS NULL THEN 'only_sql' END AS side,
    list_filter([{", ".join(_differs(c) for c in STAFF_COLUMNS[1:])}], lambda x: x IS NOT NULL) AS diffs
  FROM keyed_store k FULL JOIN sql_store s ON s.id = k.id
)
SELECT id, coalesce(side, 'differs') AS status,
  CASE WHEN side IS NULL THEN diffs ELSE CAST([] AS VARCHAR[]) END AS diff_columns
FROM j WHERE side IS NOT NULL OR len(diffs) > 0
"""


def upsert_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of syncing the landing table into the keyed store: action and versions per id."""
    return keyed.upsert_plan(_landing(spark, folder), _keyed(spark, folder))


def _same(c: str) -> str:
    return f"d.{c} IS NOT DISTINCT FROM k.{c}"


SYNC_ACTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT {_COLS} FROM staff_landing WHERE id IS NOT NULL),
per_id AS (
  SELECT d.id, count(*) AS versions, bool_or(k.id IS NOT NULL) AS in_target,
    bool_and(k.id IS NOT NULL AND {" AND ".join(_same(c) for c in STAFF_COLUMNS[1:])}) AS all_equal
  FROM d LEFT JOIN keyed_store k ON k.id = d.id GROUP BY d.id
)
SELECT id, CASE WHEN NOT in_target THEN 'insert' WHEN all_equal THEN 'unchanged' ELSE 'update' END AS action,
  versions
FROM per_id
"""


def sync_column_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyed store id that a landing sync would update (landing rows agreeing), the columns that change."""
    return keyed.column_changes(_landing(spark, folder), _keyed(spark, folder))


def _changed(c: str) -> str:
    return f"CASE WHEN s.{c} IS DISTINCT FROM k.{c} THEN '{c}' END"


_CHANGED_LIST = f"list_filter([{', '.join(_changed(c) for c in STAFF_COLUMNS[1:])}], lambda x: x IS NOT NULL)"

COLUMN_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT {_COLS} FROM staff_landing WHERE id IS NOT NULL),
single AS (SELECT id FROM d GROUP BY id HAVING count(*) = 1),
s AS (SELECT d.* FROM d JOIN single ON single.id = d.id)
SELECT s.id, {_CHANGED_LIST} AS changed_columns
FROM s JOIN keyed_store k ON k.id = s.id
WHERE len({_CHANGED_LIST}) > 0
"""


def upsert_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of rows read, inserts, updates and untouched ids of a keyed sync."""
    return keyed.upsert_change_counts(_landing(spark, folder), _keyed(spark, folder))


SYNC_SUMMARY_SQL = f"""
WITH plan AS ({SYNC_ACTIONS_SQL})
SELECT
  (SELECT count(*) FROM staff_landing) AS rows_read,
  (SELECT count(*) FROM staff_landing WHERE id IS NULL) AS null_id_rows,
  (SELECT count(*) FROM plan) AS distinct_ids,
  (SELECT count(*) FROM plan WHERE action = 'insert') AS inserts,
  (SELECT count(*) FROM plan WHERE action = 'update') AS updates,
  (SELECT count(*) FROM plan WHERE action = 'unchanged') AS unchanged,
  (SELECT count(*) FROM plan WHERE versions > 1) AS conflicting_ids,
  (SELECT count(*) FROM keyed_store k WHERE NOT EXISTS (SELECT 1 FROM staff_landing s WHERE s.id = k.id))
    AS target_untouched
"""


def recover_null_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows without an id, with the id that their name and city belong to elsewhere."""
    rows = _landing(spark, folder).select(*STAFF_COLUMNS)
    return landing.missing_ids(rows, rows.unionByName(_keyed(spark, folder).select(*STAFF_COLUMNS)))


def _comparable_sql(c: str) -> str:
    return f"nullif(lower(trim(replace({c}, '\"', ''), ' ')), '')"


RECOVERED_IDS_SQL = f"""
WITH known AS (
  SELECT id, {_comparable_sql("name")} AS n, {_comparable_sql("city")} AS c
  FROM (SELECT {_COLS} FROM staff_landing WHERE id IS NOT NULL UNION ALL SELECT {_COLS} FROM keyed_store)
), wanted AS (SELECT DISTINCT {", ".join(STAFF_COLUMNS[1:])} FROM staff_landing WHERE id IS NULL)
SELECT CASE WHEN count(DISTINCT k.id) = 1 THEN min(k.id) END AS id, {", ".join(f"w.{c}" for c in STAFF_COLUMNS[1:])},
  count(DISTINCT k.id) AS candidates
FROM wanted w LEFT JOIN known k ON k.n = {_comparable_sql("w.name")} AND k.c = {_comparable_sql("w.city")}
GROUP BY {", ".join(f"w.{c}" for c in STAFF_COLUMNS[1:])}
"""
