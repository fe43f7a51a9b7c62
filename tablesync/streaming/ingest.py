"""Continuous and incremental loads of files arriving in a watched folder.

The file source remembers in its checkpoint which files it has taken, so a
restarted query picks up exactly the files it has not processed; a file is never
split across micro-batches.  Output is exactly-once in one of four ways:

* plain appends go to Spark's file sink, whose metadata log publishes a batch's
  files only when the batch commits (readers of the folder see committed batches
  only);
* steps that write several tables or keep table state run in ``foreachBatch``
  and write each batch into its own ``batch_id`` partition with dynamic partition
  overwrite, so a batch replayed after a crash replaces its earlier partial output
  instead of adding to it;
* change events and the keyed store that they are found with are published in one commit that
  names the batch, so a replayed batch is skipped;
* running aggregates keep their state in the checkpoint's state store and
  replace the complete result table on every batch, which is idempotent too.

``trigger(availableNow=True)`` processes everything that has arrived and stops,
which turns the same query into an incremental batch job; a long-running
deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablesync.operators import changes, dialects, files, keyed, lines
from tablesync.operators.schema import bind_json_records
from tablesync.schemas import STAFF_COLUMNS, STAFF_SCHEMA
from tablesync.sinks.keyed import replacing, touched_rows
from tablesync.sinks.tables import Write, last_step, read_rows, table_exists, write_together
from tablesync.sources.files import TASKS_PER_CORE, in_few_tasks, relative_path

BATCH_COLUMN = "batch_id"
#: Spark's setting for the most tasks that look up given files.
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def file_lines_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, with_position: bool = False
) -> DataFrame:
    """Streaming DataFrame of ``(path, value)`` for every line of files arriving under ``folder``.

    ``path`` is relative to ``folder``.  With ``with_position`` the offset of the
    file split each line was read from is added; see :func:`_positions`.  A file is
    read whatever its modification time: late files are as welcome as new ones.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(folder)
    cols = [relative_path(spark, F.col("_metadata.file_path"), folder).alias("path"), "value"]
    if with_position:
        cols.append(F.col("_metadata.file_block_start").alias("_split"))
    return in_few_tasks(raw.select(*cols))


def run_to_end(stream: DataFrame, sink: Callable, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Process all files that have arrived, then stop; progress is saved in ``checkpoint``.

    Spark looks up the files of each batch again, by default in up to 10,000 tasks of a file or a few each. Here,
    they are at most as many as read the files.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    usual = spark.conf.get(LOOKUP_TASKS)
    spark.conf.set(LOOKUP_TASKS, str(min(int(usual), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        query = sink(writer).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.set(LOOKUP_TASKS, usual)
    return query


def _file_sink(target: str, fmt: str = "parquet") -> Callable:
    return lambda writer: writer.format(fmt).option("path", target)


def write_batch_partition(df: DataFrame, target: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write ``df`` as partition ``batch_id`` of ``target``, replacing that partition only."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .save(target)
    )


def read_batches(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Rows of a batch-partitioned table, without the batch column."""
    return read_rows(spark, target, fmt).drop(BATCH_COLUMN)


def stream_text_ingest(
    spark: SparkSession, folder: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Arriving text files → ``(value, loaded_at)`` rows appended exactly once.

    ``loaded_at`` is the micro-batch's processing time: one value per batch.
    """
    rows = file_lines_stream(spark, folder, max_files_per_trigger).select(
        "value", F.current_timestamp().alias("loaded_at")
    )
    return run_to_end(rows, _file_sink(target), checkpoint)


def stream_lenient_ingest(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    schema: StructType = STAFF_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Arriving export files → lenient records with their path, appended exactly once.

    Run repeatedly with ``availableNow`` this is the incremental file ingest: each
    run takes only files not completed before, and a file's rows are published
    together with the batch that read it.
    """
    records = dialects.parse_lines_lenient(file_lines_stream(spark, folder, max_files_per_trigger), schema)
    return run_to_end(records, _file_sink(target), checkpoint)


def stream_reject_counts(
    spark: SparkSession, folder: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running counts of rejected lines per file and reason, kept in the checkpoint's state store.

    Each batch emits the complete table of counts, which replaces the target, so a
    replayed batch writes the same counts again and nothing is counted twice.
    """
    rejected = lines.line_rejections(
        file_lines_stream(spark, folder, max_files_per_trigger).withColumn("line_no", F.lit(None).cast("bigint"))
    )
    counts = rejected.groupBy("path", "reason").agg(F.count(F.lit(1)).alias("lines"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_together(batch.sparkSession, [Write(batch, target, "overwrite")])

    return run_to_end(counts, lambda w: w.foreachBatch(publish), checkpoint, output_mode="complete")


def stream_json_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    target: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Arriving JSON feed files: conforming records to ``target``, other lines to ``quarantine``."""
    feed = file_lines_stream(spark, folder, max_files_per_trigger)
    names = [f.name for f in schema.fields]

    def publish(batch: DataFrame, batch_id: int) -> None:
        bound = bind_json_records(batch.withColumn("_text", F.col("value")), schema)
        write_batch_partition(bound.where("valid").select("path", *names), target, batch_id)
        write_batch_partition(
            bound.where(~F.col("valid")).select("path", F.col("_text").alias("value")), quarantine, batch_id
        )

    return run_to_end(feed, lambda w: w.foreachBatch(publish), checkpoint)


def _positions(batch: DataFrame) -> DataFrame:
    """Add ``line_no``: each line's 1-based rank in its file, from split offset and read order.

    Within a micro-batch, each file split is read by one task in file order, so an
    id that increases within a task orders the lines of a split; splits are ordered
    by their offset.  The id is taken right after the scan, before any shuffle.
    """
    read_order = batch.withColumn("_seq", F.monotonically_increasing_id())
    return (
        files.line_positions(read_order, block=F.col("_split"), order="_seq")
        .withColumn("line_no", F.col("position"))
        .drop("position", "_split", "_seq")
    )


def stream_skip_redelivered(
    spark: SparkSession,
    folder: str,
    manifest: DataFrame,
    target: str,
    seen: str,
    checkpoint: str,
    schema: StructType = STAFF_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Arriving export files, skipping any whose content repeats a file that arrived before it.

    The content signature of every file taken is kept in the ``seen`` table, one
    partition per batch.  Within a batch, files are ordered by the manifest's
    delivery time and path.
    """
    arriving = file_lines_stream(spark, folder, max_files_per_trigger, with_position=True)

    def publish(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        positioned = _positions(batch).persist()
        signed = files.content_signatures(positioned).join(manifest.select("path", "delivered_at"), "path").persist()
        try:
            earlier = (
                read_rows(s, seen).where(F.col(BATCH_COLUMN) < batch_id).select("lines", "h1", "h2").distinct()
                if table_exists(s, seen)
                else None
            )
            fresh = signed if earlier is None else signed.join(earlier, ["lines", "h1", "h2"], "left_anti")
            firsts = fresh.groupBy("lines", "h1", "h2").agg(
                F.min(F.struct("delivered_at", "path")).getField("path").alias("path")
            )
            taken = firsts.select("path")
            records = dialects.parse_lines_lenient(positioned.join(taken, "path"), schema).drop("line_no")
            write_batch_partition(records.select("path", *STAFF_COLUMNS), target, batch_id)
            write_batch_partition(signed.join(taken, "path").select("path", "lines", "h1", "h2"), seen, batch_id)
        finally:
            signed.unpersist()
            positioned.unpersist()

    return run_to_end(arriving, lambda w: w.foreachBatch(publish), checkpoint)


def stream_change_events(
    spark: SparkSession,
    folder: str,
    manifest: DataFrame,
    store: str,
    events: str,
    checkpoint: str,
    schema: StructType = STAFF_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Arriving export files → a table of change events, while the keyed ``store`` follows the files.

    The store holds the state of every id between batches, so its rows at the first start are what the
    first records are compared with. Files apply in arrival order (see ``change_events``). A batch
    publishes its events and the new state in one commit, which also names the batch: if
    it is replayed after a crash, it is known and left out. Keep a large store in parts by key
    (``sinks.keyed.keep_in_parts``), so that a batch reads and replaces only the parts of its ids.
    """
    arriving = file_lines_stream(spark, folder, max_files_per_trigger, with_position=True)

    def publish(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if last_step(s, events, checkpoint) >= batch_id:
            return
        records = dialects.parse_lines_lenient(_positions(batch), schema).where(F.col("id").isNotNull())
        records = records.join(manifest.select("path", "delivered_at"), "path").persist()
        try:
            rows, parts = touched_rows(s, records, store)
            newest = keyed.one_row_per_key(records, ["id"], ["delivered_at", "path", "line_no"], columns=STAFF_COLUMNS)
            state = replacing(s, keyed.merge_by_key(rows, newest), store, parts)
            found = changes.change_events(records, rows)
            write_together(s, [Write(found, events, "append"), state], run=checkpoint, step=batch_id)
        finally:
            records.unpersist()

    return run_to_end(arriving, lambda w: w.foreachBatch(publish), checkpoint)


# A file is in one batch only, so its lines are put in order there.
VERSION_ORDER = ("export_date", "delivered_at", "path")


def stream_upsert_keyed(
    spark: SparkSession,
    folder: str,
    manifest: DataFrame,
    changes: str,
    checkpoint: str,
    schema: StructType = STAFF_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a keyed store current from arriving export files; an older business day never wins.

    Each micro-batch commits only its own newest record per id, with the record's
    version key (export day, arrival, path), as partition ``batch_id`` of the
    ``changes`` log, so a batch costs what the batch holds rather than the whole
    store, and a replayed batch replaces its own partition.  The store's state is
    the starting rows plus all committed changes, each id's greatest version
    winning (:func:`keyed_state`): the same as applying every record only when it
    beats all records applied before, whatever the batch boundaries.
    """
    arriving = file_lines_stream(spark, folder, max_files_per_trigger, with_position=True)
    def publish(batch: DataFrame, batch_id: int) -> None:
        # The id grows along a split, and only the order of lines matters here, so no line is numbered.
        placed = batch.withColumn("_seq", F.monotonically_increasing_id())
        records = dialects.parse_lines_lenient(placed, schema).where("id IS NOT NULL")
        dated = records.join(manifest.select("path", "export_date", "delivered_at"), "path")
        columns = [*STAFF_COLUMNS, *VERSION_ORDER]
        newest = keyed.one_row_per_key(dated, ["id"], [*VERSION_ORDER, "_split", "_seq"], columns=columns)
        write_batch_partition(newest.select(columns), changes, batch_id)

    return run_to_end(arriving, lambda w: w.foreachBatch(publish), checkpoint)


def keyed_state(spark: SparkSession, start: DataFrame, changes: str) -> DataFrame:
    """The keyed store after the committed changes: each id's newest version, else its starting row.

    Starting rows carry no version and lose to any change.  One aggregation, with a
    partial step, so an id with many changes is combined before the shuffle.
    """
    if not table_exists(spark, changes):
        return start.select(*STAFF_COLUMNS)
    committed = read_batches(spark, changes).select(*STAFF_COLUMNS, *VERSION_ORDER)
    base = start.select(
        *STAFF_COLUMNS, *[F.lit(None).cast(committed.schema[c].dataType).alias(c) for c in VERSION_ORDER]
    )
    return keyed.one_row_per_key(
        base.unionByName(committed), ["id"], list(VERSION_ORDER), columns=list(STAFF_COLUMNS)
    )
