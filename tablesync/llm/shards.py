"""Training shards that all hold the same mixture of sources.

The rows of every source are shuffled and numbered. A row's place in its source, as a
fraction of the source, is its place in the whole order, so that each stretch of the order
holds every source in proportion. Every source starts at an offset of its own, which spreads
sources of a few rows over the whole order. The order is then cut into shards of equal length.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.tables import kept, read


def _random(*values: str | Column) -> Column:
    """A number from 0 to 1 that the values decide."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def numbered(rows: DataFrame, group: list[str], fraction: str, order: list[str | Column], blocks: int) -> DataFrame:
    """``rows`` with ``place`` (from 0) and ``total`` within their group, ordered by ``fraction`` and ``order``.

    ``fraction`` lies from 0 to 1 and is spread evenly. It is cut into ``blocks``, which are
    numbered apart and put one after another, so that a large group is no single task.
    """
    rows = rows.withColumn("block", F.least(F.floor(F.col(fraction) * blocks), F.lit(blocks - 1)))
    by_group, within = Window.partitionBy(*group), Window.partitionBy(*group, "block")
    sizes = rows.groupBy(*group, "block").agg(F.count("*").alias("size"))
    before = F.sum("size").over(by_group.orderBy("block")) - F.col("size")
    keys = {c: f"{c}_of_sizes" for c in [*group, "block"]}
    sizes = sizes.select("*", before.alias("before"), F.sum("size").over(by_group).alias("total")).drop("size")
    sizes = sizes.withColumnsRenamed(keys)
    place = F.row_number().over(within.orderBy(fraction, *order)) - 1
    same_block = [F.col(c).eqNullSafe(F.col(other)) for c, other in keys.items()]
    placed = rows.withColumn("place", place).join(sizes, same_block)
    return placed.withColumn("place", F.col("place") + F.col("before")).drop("block", "before", *keys.values())


def mixed_shards(documents: DataFrame, shards: int, seed: int = 0, stratum: str = "source") -> DataFrame:
    """The shard and slot of every document.

    ``documents`` needs ``doc_id``, ``text`` and the column ``stratum``; other columns are
    ignored. Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8; null: 8),
    ``text_crc32`` (null as empty), ``shard`` and ``slot`` (from 0 without gaps). Shards differ by one row
    at most, and each holds every source in proportion, give or take a row or two. A null
    source is a source of its own. The order depends on the seed, the ids and the texts
    alone; rows that repeat both may swap places. An empty table gives no rows.
    """
    size, crc = F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(8).cast("long"), F.crc32(F.coalesce("text", F.lit("")))
    rows = kept(documents.select("doc_id", F.col(stratum).alias("stratum"), size.alias("size"), crc.alias("text_crc32")))
    blocks = isqrt(rows.count()) + 1
    rows = rows.withColumn("shuffled", _random(F.lit(seed), "doc_id", "text_crc32", "size"))
    in_source = numbered(rows, ["stratum"], "shuffled", ["doc_id", "text_crc32"], blocks)
    fraction = (F.col("place") + _random(F.lit(seed), F.lit("offset"), "stratum")) / F.col("total")
    in_source = kept(in_source.select("doc_id", "size", "text_crc32", "shuffled", fraction.alias("fraction")))
    ordered = numbered(in_source.withColumn("all", F.lit(0)), ["all"], "fraction", ["shuffled", "doc_id"], blocks)
    ordered = ordered.withColumn("shard", F.expr(f"place * {shards} div total"))
    slot = F.expr(f"place - (shard * total + {shards - 1}) div {shards}")
    return ordered.select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))


def write_shards(documents: DataFrame, places: DataFrame, folder: str) -> None:
    """Writes the documents to ``folder/shard=<n>`` in slot order; ids must be unique.

    Columns of the documents that are named ``shard`` or ``slot`` are replaced.
    """
    rows = documents.drop("shard", "slot").join(places.select("doc_id", "shard", "slot"), "doc_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a data set in 24 shards of equal row counts and equal mixture."""
    places = mixed_shards(read(spark, folder, "documents"), 24)
    rows = [F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")]
    return places.select("doc_id", "size", "text_crc32", *rows)
