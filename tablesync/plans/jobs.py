"""End-to-end jobs: file → table loads, table copies and keyed syncs, and the full chain.

Each job takes storage paths (or DataFrames) and returns counts; targets are table
folders written through :mod:`tablesync.sinks`, so a failed job leaves them as
they were.  The jobs compose the operators; none of them collects data.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.operators import dialects, hooks, keyed, landing, lines, periods
from tablesync.operators.schema import bind_json_records
from tablesync.schemas import KEY_COLUMNS, STAFF_COLUMNS, STAFF_CSV_SCHEMA, STAFF_SCHEMA, nullable_copy
from tablesync.sinks.catalog import replace_named_table, upsert_named_table
from tablesync.sinks.keyed import SyncReport, sync_rules_table, upsert_by_key, upsert_with_quarantine
from tablesync.sinks.tables import (
    Write,
    append_load,
    copy_table,
    create_like,
    ensure_table,
    insert_select,
    overwrite_table,
    preview_rows,
    read_rows,
    truncate_load,
    write_together,
)
from tablesync.sources.files import read_csv_typed, read_text_lines

log = logging.getLogger(__name__)


def add_load_timestamp(df: DataFrame, loaded_at: dt.datetime | None = None, name: str = "loaded_at") -> DataFrame:
    """Append one load time for the whole run: ``loaded_at`` if given, else the query's current time."""
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return df.withColumn(name, stamp)


def job_text_ingest(
    spark: SparkSession, pattern: str, target: str, loaded_at: dt.datetime | None = None
) -> int:
    """Text files → ``(value, loaded_at)`` rows, replacing the target table.  Returns rows written."""
    rows = read_text_lines(spark, pattern).select("value")
    return overwrite_table(add_load_timestamp(rows, loaded_at), target)


def job_csv_ingest(
    spark: SparkSession,
    pattern: str,
    target: str,
    schema: StructType = STAFF_CSV_SCHEMA,
    show: Callable[[list], None] | None = None,
    preview: int = 20,
) -> int:
    """Typed CSV files → table: show up to ``preview`` rows, then replace the target."""
    rows = read_csv_typed(spark, pattern, schema)
    (show or (lambda sample: log.info("preview of %s:\n%s", pattern, "\n".join(map(str, sample)))))(
        preview_rows(rows, preview)
    )
    return overwrite_table(rows, target)


def job_strict_ingest(
    spark: SparkSession,
    pattern: str,
    target: str,
    schema: StructType = STAFF_SCHEMA,
    record_fn: Callable[[str], dict | None] | None = None,
) -> int:
    """Lines → strictly parsed rows, replacing the target (created from ``schema`` if missing).

    Any kept line with a malformed integer fails the job and the target keeps its
    previous rows, or stays absent.  ``record_fn``, a Python function from a line
    to a dict (or None to drop it), replaces the built-in strict dialect; an
    exception it raises fails the job the same way.
    """
    lines = read_text_lines(spark, pattern)
    if record_fn is None:
        parsed = dialects.parse_lines_strict(lines, schema, keep_columns=[])
    else:
        parsed = hooks.map_lines_records(lines, record_fn, schema)
    return truncate_load(parsed, target, schema)


def job_lenient_ingest(
    spark: SparkSession,
    pattern: str,
    landing_table: str,
    schema: StructType = STAFF_SCHEMA,
    transform: hooks.LineToJson | None = None,
) -> int:
    """Lines → lenient records bound by name to ``schema``, appended to the landing table.

    The landing table is created from the declaration if missing.  A rerun appends
    the same rows again.  ``transform``, a line → JSON text (or null) hook, replaces
    the built-in lenient dialect; its records are bound by field name.
    """
    lines = read_text_lines(spark, pattern)
    if transform is None:
        records = dialects.parse_lines_lenient(lines, schema, keep_columns=[])
    else:
        records = hooks.transform_lines_json(lines, transform, nullable_copy(schema))
    return append_load(records, landing_table, nullable_copy(schema))


def job_copy_and_count(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Replace ``dest`` with a full copy of ``source``, then count ``dest`` (column ``cnt``)."""
    copy_table(spark, source, dest)
    return read_rows(spark, dest).agg(F.count(F.lit(1)).alias("cnt"))


def refresh_copy_table(spark: SparkSession, source: str, copy: str) -> int:
    """Reset ``copy`` to an empty table shaped like ``source``, then append all of ``source`` by position."""
    create_like(spark, source, copy)
    return insert_select(spark, source, copy)


def job_sync_keyed(spark: SparkSession, source: str, target: str, keys: Sequence[str] = KEY_COLUMNS) -> SyncReport:
    """Upsert every source row by key into the keyed store; a null key fails it with the target unchanged."""
    return upsert_by_key(spark, read_rows(spark, source).select(*STAFF_COLUMNS), target, keys)


def job_sync_sql(spark: SparkSession, source: str, target: str, keys: Sequence[str] = KEY_COLUMNS) -> SyncReport:
    """Upsert every source row by key into the SQL target table, enforcing its column rules.

    The target is created empty with key ``id`` if missing.  A row breaking a rule
    fails the sync and the target is unchanged.  For a database reached over JDBC
    the same steps are :func:`tablesync.sinks.jdbc.upsert_jdbc`.
    """
    rows = read_rows(spark, source).select(*STAFF_COLUMNS)
    return sync_rules_table(spark, rows, target, nullable_copy(STAFF_SCHEMA), keys=keys)


@dataclass
class RunResult:
    """Outcome of :func:`job_full_run`: the steps that completed, and the first failure if any."""

    completed: list[str] = field(default_factory=list)
    failed_step: str | None = None
    error: str | None = None
    reports: dict[str, object] = field(default_factory=dict)


FULL_RUN_STEPS = ("load_landing", "reset_copy", "fill_copy", "sync_keyed", "sync_sql")


def job_full_run(
    spark: SparkSession,
    pattern: str,
    landing_table: str,
    copy_table_path: str,
    keyed_store: str,
    sql_store: str,
    schema: StructType = STAFF_SCHEMA,
    stop_after: int | None = None,
) -> RunResult:
    """File → landing → fresh copy → keyed store → SQL target, each step after the previous succeeded.

    Every step is all-or-nothing; the first failing step stops the chain and the
    earlier steps' results stay.  ``stop_after`` ends the run after that many
    steps, as an interrupted run would.
    """
    steps = [
        ("load_landing", lambda: job_lenient_ingest(spark, pattern, landing_table, schema)),
        ("reset_copy", lambda: create_like(spark, landing_table, copy_table_path)),
        ("fill_copy", lambda: insert_select(spark, landing_table, copy_table_path)),
        ("sync_keyed", lambda: job_sync_keyed(spark, copy_table_path, keyed_store)),
        ("sync_sql", lambda: job_sync_sql(spark, copy_table_path, sql_store)),
    ]
    result = RunResult()
    for i, (name, step) in enumerate(steps):
        if stop_after is not None and i >= stop_after:
            break
        try:
            result.reports[name] = step()
        except Exception as exc:  # the chain stops at the first failed step, as a scheduler would
            result.failed_step, result.error = name, str(exc).partition("\n")[0][:500]
            log.warning("step %s failed: %s", name, result.error)
            break
        result.completed.append(name)
    return result


def strict_ingest_quarantine(
    spark: SparkSession, source_lines: DataFrame, target: str, quarantine: str, schema: StructType = STAFF_SCHEMA
) -> list[int]:
    """Strict load that keeps going: clean lines replace the target, failing lines the quarantine.

    Both tables are staged and published together.  Returns ``[rows loaded, lines quarantined]``.
    """
    clean = dialects.parse_lines_strict(lines.strict_clean_lines(source_lines, schema), schema)
    failing = lines.strict_failure_lines(source_lines, schema).select("path", "line_no", "value")
    return write_together(spark, [Write(clean, target), Write(failing, quarantine)])


def json_feed_to_landing(
    spark: SparkSession, feed_lines: DataFrame, schema: StructType, landing_table: str, quarantine: str
) -> list[int]:
    """Append conforming JSON records to the landing table and quarantine the other lines, together.

    Fields of ``schema`` that the landing table lacks become new columns at its end.
    """
    bound = bind_json_records(feed_lines.withColumn("_text", F.col("value")), schema)
    good = bound.where("valid").select(*[f.name for f in schema.fields]).to(nullable_copy(schema))
    bad = bound.where(~F.col("valid")).select("path", "line_no", F.col("_text").alias("value"))
    ensure_table(spark, landing_table, nullable_copy(schema))
    return write_together(spark, [Write(good, landing_table, "append"), Write(bad, quarantine, "append")])


def sync_keyed_quarantine(spark: SparkSession, source: DataFrame, target: str, quarantine: str) -> SyncReport:
    """Upsert rows with an id into the keyed store; rows with a null id go to the quarantine."""
    broken = F.when(F.col("id").isNull(), F.array(F.lit("id_null"))).otherwise(F.array().cast("array<string>"))
    return upsert_with_quarantine(spark, source.select(*STAFF_COLUMNS), target, quarantine, broken)


def sync_sql_quarantine(spark: SparkSession, source: DataFrame, target: str, quarantine: str) -> SyncReport:
    """Upsert rows meeting the SQL target's rules; rows breaking any go to the quarantine with the rule names."""
    ensure_table(spark, target, nullable_copy(STAFF_SCHEMA))
    return upsert_with_quarantine(
        spark, source.select(*STAFF_COLUMNS), target, quarantine, landing.broken_rules()
    )


def upsert_partial_columns(
    spark: SparkSession, source: DataFrame, target: str, update_columns: Sequence[str]
) -> SyncReport:
    """Upsert only ``update_columns`` by id; the target keeps its values in all other columns.

    Source rows with a null id are skipped.
    """
    rows = source.where(F.col("id").isNotNull()).select("id", *update_columns)
    return upsert_by_key(spark, rows, target, KEY_COLUMNS, update_columns=list(update_columns))


def latest_records(records: DataFrame, files: DataFrame, by_business_day: bool = True) -> DataFrame:
    """Each id's newest record among files of the manifest.

    With ``by_business_day`` the order is export day, then arrival, path and line;
    otherwise arrival, path and line, as replaying files in arrival order gives.
    """
    dated = records.where(F.col("id").isNotNull()).join(files.select("path", "export_date", "delivered_at"), "path")
    order = ["export_date", "delivered_at", "path", "line_no"] if by_business_day else ["delivered_at", "path", "line_no"]
    return keyed.latest_per_key(
        dated, order, columns=["id", "path", "line_no", "export_date", *STAFF_COLUMNS[1:]]
    )


def upsert_latest_wins(spark: SparkSession, latest: DataFrame, target: str) -> SyncReport:
    """Sync the keyed store from one newest record per id, in one commit; nothing is deleted."""
    return upsert_by_key(spark, latest.select(*STAFF_COLUMNS), target)


def nightly_syncs(spark: SparkSession, dated: DataFrame, files: DataFrame, target: str, run_log: str) -> list[int]:
    """Bring the keyed store up to date with all nights' deliveries and log what each night changed.

    The nights are worked out together rather than one after another; store and log are
    published in one commit.  Returns the rows of both.
    """
    store = read_rows(spark, target)
    night_log = periods.nightly_log(periods.nightly_changes(dated, store), files)
    newest = keyed.latest_per_key(dated, ["export_date", *periods.ARRIVAL], columns=list(STAFF_COLUMNS))
    return write_together(spark, [Write(keyed.merge_by_key(store, newest), target), Write(night_log, run_log)])


def mirror_store(spark: SparkSession, source: DataFrame, target: str, quarantine: str) -> dict[str, int]:
    """Make ``target`` equal ``source``, deletions included, except for rows that break a target rule.

    Those go to ``quarantine`` with the rules' names, and the target keeps its own rows of
    their ids.  Both have one row per id.  All changes appear in one commit.  Returns the
    numbers of rows inserted, updated, deleted and refused.
    """
    values = F.struct(*STAFF_COLUMNS[1:])
    tagged = source.select(*STAFF_COLUMNS).withColumn("broken_rules", landing.broken_rules())
    offered = tagged.select("id", (F.size("broken_rules") > 0).alias("refused"), values.alias("new"))
    both = offered.join(read_rows(spark, target).select("id", values.alias("old")), "id", "full")
    change = (
        F.when(F.col("refused"), "refused")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("old").isNull(), "inserted")
        .when(~F.col("new").eqNullSafe(F.col("old")), "updated")
    )
    changes = Observation()
    names = ("inserted", "updated", "deleted", "refused")
    both = both.withColumn("change", change).observe(
        changes, *[F.count(F.when(F.col("change") == n, 1)).alias(n) for n in names]
    )
    row = F.when(F.col("refused"), F.col("old")).otherwise(F.col("new"))
    mirrored = both.select("id", row.alias("row")).where("row IS NOT NULL").select("id", "row.*")
    write_together(spark, [Write(mirrored, target), Write(tagged.where(F.size("broken_rules") > 0), quarantine)])
    return dict(changes.get)


def sync_clean_tables(spark: SparkSession, source: str, copy: str, keyed_store: str, sql_store: str) -> list[SyncReport]:
    """Replace ``copy`` by the rows of ``source`` that meet the targets' rules, then sync both stores from it.

    All four are tables of the catalog, named as ``database.table``. Returns a report for each store.
    """
    clean = spark.table(source).select(*STAFF_COLUMNS).where(F.size(landing.broken_rules()) == 0)
    replace_named_table(clean, copy, new_columns=True)
    return [upsert_named_table(spark, copy, keyed_store), upsert_named_table(spark, copy, sql_store, with_rules=True)]
