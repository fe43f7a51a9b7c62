"""Upserts applied in ordered, separately committed steps, resumable after a stop.

A step is one export file (replay in arrival order), one business day (backfill)
or one bounded batch of ids (a sync in batches).

Rewriting the whole store at every step would cost the store's size times the number
of steps.  So the steps' change sets are computed
once, by one distributed job, into a staging table that tells the step of each change.
Steps commit in order.  Committing step *k* adds one line to the commit log, and changes count
as soon as their step stands there: a step is either fully applied or not at all, and a
commit moves no data.  A replay's steps carry an entry on their file, which appears with them
(:func:`replay_progress`).  The store's state is the starting rows plus the applied
changes, newest first: one aggregation.  A run that stops resumes after its last
committed step.

A sync in batches commits its batches the same way, and each run merges them into its
target table once, at its end.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.operators import keyed
from tablesync.operators.landing import broken_rules
from tablesync.schemas import STAFF_COLUMNS
from tablesync.sinks.tables import Write, overwrite_table, read_rows, table_exists, write_together

STEP = "step"

# Tie-break order of changes within one step: a file's lines, or a day's files and lines.
REPLAY_ORDER = ("line_no",)
BACKFILL_ORDER = ("delivered_at", "path", "line_no")


def _commit_log(spark: SparkSession, work: str):
    """File system and folder of the commit log, which has a file of step numbers for each run.

    Local files are taken without checksums, which would hold back the last lines written.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{work}/commits")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if is_instance_of(spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
        fs = fs.getRawFileSystem()
    return fs, folder


def last_committed(spark: SparkSession, work: str) -> int:
    """The last committed step; -1 if there is none. Only the end of each log file is read."""
    fs, folder = _commit_log(spark, work)
    last = -1
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        stream = fs.open(status.getPath())
        try:
            stream.seek(max(0, status.getLen() - 64))
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        complete = text.split("\n")[:-1]  # a line without an end was never committed
        last = max(last, int(complete[-1]) if complete else -1)
    return last


def _applied(spark: SparkSession, work: str) -> DataFrame:
    """The staged rows of all committed steps."""
    return read_rows(spark, f"{work}/staged_changes").where(F.col(STEP) <= last_committed(spark, work))


#: Commits that share one write to the log.
STEPS_PER_FLUSH = 500


def apply_in_steps(
    spark: SparkSession,
    changes: DataFrame | None,
    work: str,
    order: Sequence[str],
    stop_after: int | None = None,
    entries: DataFrame | None = None,
    before_commit: Callable[[int], None] | None = None,
) -> int:
    """Stage ``changes`` (staff columns, ``step`` and ``order`` columns) and commit them step by step.

    ``entries`` adds one row of ``step`` and ``entry`` to each step, also to those without
    changes, and is committed with it. ``before_commit`` is called with each step when all but its commit is done.

    Each step is committed by a line of its own. Steps that are ready share the write of their lines, which appear in
    order: a stop leaves all steps committed up to some step, and none after it.

    Within a step the greatest change by ``order`` wins per id.  Returns the number
    of steps committed by this call; ``stop_after`` ends the call after that many,
    as an interrupted run would.  ``changes`` is not needed once they are staged.
    """
    staged = f"{work}/staged_changes"
    if not table_exists(spark, f"{staged}/_SUCCESS"):
        per_step = keyed.one_row_per_key(
            changes, ["id", STEP], order, columns=["id", STEP, *order, *STAFF_COLUMNS[1:]]
        )
        if entries is not None:
            per_step = per_step.unionByName(entries, allowMissingColumns=True)
        per_step.write.mode("overwrite").parquet(staged)
    waiting = read_rows(spark, staged).where(F.col(STEP) > last_committed(spark, work)).select(F.col(STEP).cast("long"))
    steps = waiting.distinct().orderBy(STEP).toArrow()[STEP].to_pylist()[:stop_after]
    if not steps:
        return 0
    fs, folder = _commit_log(spark, work)
    commits = fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, uuid.uuid4().hex))
    ready: list[int] = []

    def commit() -> None:
        commits.write("".join(f"{step}\n" for step in ready).encode())
        commits.hflush()
        ready.clear()

    try:
        for step in steps:
            if before_commit:
                before_commit(step)
            ready.append(step)
            if len(ready) == STEPS_PER_FLUSH:
                commit()
    finally:
        commit()
        commits.close()
    return len(steps)


def state_after_steps(spark: SparkSession, start: DataFrame, work: str, order: Sequence[str]) -> DataFrame:
    """The store after the committed steps: each id's newest applied change, else its starting row."""
    base = start.select(*STAFF_COLUMNS, F.lit(-1).cast("long").alias(STEP), *[F.lit(None).alias(o) for o in order])
    if last_committed(spark, work) < 0:
        return start.select(*STAFF_COLUMNS)
    applied = _applied(spark, work).where("id IS NOT NULL").select(*STAFF_COLUMNS, F.col(STEP).cast("long"), *order)
    base = base.select(*STAFF_COLUMNS, STEP, *[F.col(o).cast(applied.schema[o].dataType) for o in order])
    return keyed.one_row_per_key(base.unionByName(applied), ["id"], [STEP, *order], columns=list(STAFF_COLUMNS))


def _dated(records: DataFrame, files: DataFrame) -> DataFrame:
    return records.where(F.col("id").isNotNull()).join(files.select("path", "export_date", "delivered_at"), "path")


def file_steps(files: DataFrame) -> DataFrame:
    """Step number of each manifest file in arrival order (delivery time, then path).

    Files are numbered inside their delivery day; the files of earlier days come first.
    """
    days = files.select("path", "delivered_at", F.floor(F.unix_micros("delivered_at") / 86_400_000_000).alias("_day"))
    sizes = days.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_day")) - F.col("_n")
    in_day = F.row_number().over(Window.partitionBy("_day").orderBy("delivered_at", "path"))
    numbered = days.withColumn("_in_day", in_day).join(sizes.select("_day", before.alias("_before")), "_day")
    return numbered.select("path", (F.col("_before") + F.col("_in_day")).alias(STEP))


def day_steps(files: DataFrame) -> DataFrame:
    """Step number of each business day, oldest first, for every manifest file."""
    days = files.select("export_date").distinct()
    ranked = days.select("export_date", F.row_number().over(Window.orderBy("export_date")).alias(STEP))
    return files.select("path", "export_date").join(ranked, "export_date").select("path", STEP)


def replay_files_in_order(
    spark: SparkSession,
    records: DataFrame,
    files: DataFrame,
    work: str,
    stop_after: int | None = None,
    before_commit: Callable[[int], None] | None = None,
) -> int:
    """Commit each file's records as one step, in arrival order; the last line of an id in a file wins.

    Every file of the manifest is a step, also one without records.
    """
    steps = file_steps(files)
    changes = _dated(records, files).join(steps, "path")
    counts = records.where("id IS NOT NULL").groupBy("path").agg(F.count(F.lit(1)).alias("records"))
    entry = F.struct("path", F.coalesce("records", F.lit(0)).alias("records")).alias("entry")
    entries = steps.join(counts, "path", "left").select(STEP, entry)
    return apply_in_steps(spark, changes, work, list(REPLAY_ORDER), stop_after, entries, before_commit)


def replay_progress(spark: SparkSession, files: DataFrame, work: str) -> DataFrame:
    """How far a replay has come: a row for each committed step, and one for the step to go on with.

    ``records`` counts the records that a step upserted, repeated ids included.
    """
    done = last_committed(spark, work)
    following = file_steps(files).where(F.col(STEP) == max(done, 0) + 1)
    resume = following.select(F.col(STEP).cast("long"), "path", F.lit("resume").alias("status"), F.lit(0).cast("long").alias("records"))
    if done < 0:
        return resume
    entries = _applied(spark, work).where("entry IS NOT NULL")
    committed = entries.select(F.col(STEP).cast("long"), "entry.path", F.lit("committed").alias("status"), "entry.records")
    return committed.union(resume)


def backfill_by_export_date(
    spark: SparkSession, records: DataFrame, files: DataFrame, work: str, stop_after: int | None = None
) -> int:
    """Commit each business day as one step, oldest first; within a day the latest arrival wins."""
    changes = _dated(records, files).join(day_steps(files), "path")
    return apply_in_steps(spark, changes, work, list(BACKFILL_ORDER), stop_after)


#: Batches that are numbered together when ids are dealt to batches.
BATCHES_PER_BUCKET = 64


def in_batches(rows: DataFrame, key: str, batch_size: int) -> DataFrame:
    """Add ``batch``: a number that at most ``batch_size`` rows share; ``key`` is unique.

    Keys are hashed into buckets of several batches, and numbered inside their bucket.
    """
    buckets = -(-rows.count() // (batch_size * BATCHES_PER_BUCKET)) or 1
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    return bucketed.withColumn("batch", F.floor(place / batch_size) * buckets + F.col("_bucket")).drop("_bucket")


def sync_in_batches(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    quarantine: str,
    work: str,
    batch_size: int,
    stop_after: int | None = None,
) -> int:
    """Upsert rule-abiding source rows into ``target`` in batches of at most ``batch_size`` ids.

    Rows breaking a target rule go to ``quarantine``; the others are reduced to one row per
    id and staged by batch, all once.  Each batch then commits alone, by its line in the
    commit log in ``work``, so a restart goes on after the last committed batch.
    At its end, a call merges the batches that the target lacks in a single commit, also those
    of an earlier call that broke off, so the target is not rewritten for each batch.  Returns the batches committed by this call.
    """
    staged, merged = f"{work}/staged_changes", f"{work}/merged"
    changes = None
    if not table_exists(spark, f"{staged}/_SUCCESS"):
        tagged = source.select(*STAFF_COLUMNS).withColumn("broken_rules", broken_rules())
        overwrite_table(tagged.where(F.size("broken_rules") > 0), quarantine)
        good = keyed.one_row_per_key(tagged.where(F.size("broken_rules") == 0).drop("broken_rules"), ["id"])
        changes = in_batches(good, "id", batch_size).withColumnRenamed("batch", STEP)
    applied = apply_in_steps(spark, changes, work, (), stop_after)
    last = last_committed(spark, work)
    before = read_rows(spark, merged).agg(F.max("last_batch")).first()[0] if table_exists(spark, merged) else -1
    if last > before:
        rows = _applied(spark, work).where(F.col(STEP) > before).select(*STAFF_COLUMNS)
        up_to = spark.createDataFrame([(last,)], "last_batch long")
        write_together(spark, [Write(keyed.merge_by_key(read_rows(spark, target), rows), target), Write(up_to, merged)])
    return applied
