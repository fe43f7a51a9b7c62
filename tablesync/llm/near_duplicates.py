"""Near-duplicate documents: all pairs whose word shingles overlap enough, as linked groups.

The search has two steps. First, documents that could be linked are brought together. The
shingles of a document are sorted by hash, and every few neighbours in that order form a
key. Two sets that differ in few shingles keep long stretches of this order in common, so
they share keys, while a passage that many unrelated documents quote is scattered over the
order and shares none. Then each group of candidates is searched exactly with inverted
lists (shingle to documents): the short lists of a document are merged, the long ones are
only probed for documents that the short ones brought up, and a document with enough
occurrences is linked. Long lists are stored as bits, so that a probe takes all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.components import connected_components
from tablesync.llm.tables import kept, read
from tablesync.llm.words import mixed, rolling, shingle_sets

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Least similarity, in hundredths of the union.
SIMILAR_PERCENT = 80
#: Keys of a document. Sets of up to two more shingles use all of theirs and miss no link; for
#: longer ones at exactly 80 % similarity, the chance to share none is about 3e-12.
KEYS = 64
#: Share of all its keys, in hundredths, that a set needs to miss no link at any length. Of two sets
#: with c shingles in common and d others, c >= 4d. Each of the others ends at most one stretch of
#: under three common ones, so a whole triple starts within the first 3d of at least 5d shingles.
EXACT_KEYS_PERCENT = 60
#: Shingles that one task searches at once; larger groups of candidates are split.
TASK_SHINGLES = 4_000_000
#: A list is long if it holds more than this part of the documents; a bit for each document then takes less room.
LONG_LIST_SHARE = 64


def _keys(shingles: np.ndarray, exact: bool) -> np.ndarray:
    """Hashes of neighbouring shingles in hash order: triples, and pairs too for the smallest sets."""
    pairs = rolling(shingles, 2) if len(shingles) <= SHINGLE_WORDS else shingles[:0]
    most = max(KEYS, len(shingles) * EXACT_KEYS_PERCENT // 100 + 1) if exact else KEYS
    return np.concatenate([rolling(shingles, 3)[:most], pairs]).view(np.int64)


def _fingerprint(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a set of shingles."""
    return int(mixed(np.array([mixed(shingles ^ np.uint64(len(shingles))).sum()], np.uint64)).view(np.int64)[0])


def _described(parts: Iterator[pd.DataFrame], exact: bool) -> Iterator[pd.DataFrame]:
    for part in parts:
        rows = [(len(s), _fingerprint(s) if len(s) else None, _keys(s, exact)) for s in shingle_sets(part.pop("text"), SHINGLE_WORDS)]
        yield pd.concat([part, pd.DataFrame(rows, part.index, ["n_shingles", "same", "keys"]).astype({"same": "Int64"})], axis=1)


def required(size: int) -> int:
    """Least overlap with a set of ``size`` shingles that a similar set of any size has."""
    return ceil(SIMILAR_PERCENT * size / 100)


class InvertedLists:
    """Shingle to documents, searched for documents with enough of the wanted shingles.

    Short lists are stored as lists, and long ones as one bit for each document that is left.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        shingles, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        long = counts * LONG_LIST_SHARE > len(sets)
        listed = ~long & (counts > 1)  # nobody else has the other ones
        self.n_long = np.bincount(owners[long[place]], minlength=len(sets))
        self.bits = np.zeros((len(sets), -(-int(long.sum()) // 64)), np.uint64)
        column = (np.cumsum(long) - 1)[place]
        of_long = long[place]
        flags = np.left_shift(np.uint64(1), (column[of_long] % 64).astype(np.uint64))
        np.bitwise_or.at(self.bits, (owners[of_long], column[of_long] // 64), flags)

        of_listed = listed[place]
        owners, place = owners[of_listed], (np.cumsum(listed) - 1)[place[of_listed]]
        order = np.argsort(place, kind="stable")
        self.lists = np.split(owners[order], np.cumsum(counts[listed])[:-1])
        self.wanted = np.split(place, np.cumsum(np.bincount(owners, minlength=len(sets)))[:-1])
        self.left = np.ones(len(sets), bool)
        self.rows, self.left_bits = np.arange(len(sets)), self.bits

    def leave(self, documents: np.ndarray) -> None:
        """Documents that are not to be found any more."""
        self.left[documents] = False
        if 2 * np.count_nonzero(self.left[self.rows]) < len(self.rows):
            self.rows = self.rows[self.left[self.rows]]
            self.left_bits = self.bits[self.rows]

    def linked(self, query: int) -> np.ndarray:
        """The documents still left that are similar to document ``query``."""
        size, least, n_long = int(self.sizes[query]), required(int(self.sizes[query])), int(self.n_long[query])
        hits = [self.lists[i] for i in self.wanted[query].tolist()]
        overlap = np.bincount(np.concatenate(hits), minlength=len(self.sizes)) if hits else np.zeros(len(self.sizes), np.int64)
        used = np.flatnonzero(self.bits[query])
        if n_long < least:  # only documents that the short lists brought up can have enough
            others = np.flatnonzero(self.left & (overlap >= least - n_long))
            bits = self.bits[others[:, None], used]
        else:
            others = self.rows
            bits = self.left_bits if 2 * len(used) > self.bits.shape[1] else self.left_bits[:, used]
            used = slice(None) if bits is self.left_bits else used
        overlap = overlap[others] + np.bitwise_count(bits & self.bits[query, used]).sum(axis=1, dtype=np.int64)
        return others[self.left[others] & (100 * overlap >= SIMILAR_PERCENT * (size + self.sizes[others] - overlap))]


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the position of the first set that it is linked with over any number of links."""
    index, group = InvertedLists(sets), np.arange(len(sets))
    for first in range(len(sets)):
        if not index.left[first]:
            continue
        index.leave(np.array([first]))
        waiting = [first]
        while waiting and index.left.any():
            found = index.linked(waiting.pop())
            if len(found):
                index.leave(found)
                group[found] = first
                waiting += found.tolist()
    return group


def _searched(candidates: pd.DataFrame) -> pd.DataFrame:
    """Links among the candidates of one task, as each document and the first of its linked group."""
    candidates = candidates.drop_duplicates("same").sort_values(["leader", "same"], ascending=[False, True])
    sets = [np.frombuffer(x, np.uint64) for x in candidates["shingles"]]
    same = candidates["same"].to_numpy()
    return pd.DataFrame({"same": same, "first": same[linked_groups(sets)]})


def _shingles(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        sets = shingle_sets(part.pop("text"), SHINGLE_WORDS)
        yield part.assign(shingles=[s.tobytes() for s in sets])


def _candidate_groups(described: DataFrame) -> DataFrame:
    """``same`` and ``group``: distinct sets that share keys directly or over others."""
    keys = described.select("same", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("same").alias("low"), F.max("same").alias("high")).where("low < high")
    links = keys.join(shared.select("key", "low"), "key").where("same != low").select("same", "low")
    stars = connected_components(links).toDF("same", "group")
    return kept(stars.union(stars.select("group", "group").distinct()))


def _links(texts: DataFrame, described: DataFrame) -> DataFrame:
    """Links between distinct sets that suffice to connect every linked group."""
    groups = _candidate_groups(described)
    of_text = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "n_shingles")).alias("text")
    chosen = described.groupBy("same").agg(of_text).select("same", "text.*").join(groups, "same")
    tasks = chosen.groupBy("group").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).alias("tasks"))
    chosen = chosen.join(tasks, "group").withColumn("leader", F.expr("same = group"))
    sets = kept(
        texts.join(chosen, texts["doc_id"].eqNullSafe(chosen["doc_id"]) & (texts["text_hash"] == chosen["text_hash"]))
        .select("same", "group", "tasks", "leader", "text")
        .mapInPandas(_shingles, "same long, group long, tasks long, leader boolean, shingles binary")
    )
    search = "same long, first long"
    own = F.pmod(F.xxhash64("same"), "tasks")
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)
    dealt = sets.withColumn("task", F.explode(F.when(F.col("leader"), everywhere).otherwise(F.array(own))))
    links = kept(dealt.groupBy("group", "task").applyInPandas(_searched, search))
    split = sets.where("tasks > 1")
    if split.isEmpty():
        return links
    led = links.where("same != first").join(split.where("leader").select(F.col("same").alias("first")), "first", "left_semi")
    rest = _rest_of_split_groups(split.where("NOT leader"), led.select("same").distinct())
    return links.union(kept(rest.groupBy("group", "task", "other_task").applyInPandas(_searched, search)))


def _rest_of_split_groups(sets: DataFrame, led: DataFrame) -> DataFrame:
    """``sets`` dealt to tasks for the links that comparing all of a group with its leader left open.

    Sets that are not ``led`` (linked with the leader) may be linked with any other. Both kinds are
    cut into parts of half a task, numbered from -1 down and from 0 up. Every two parts meet in
    one task, unless both are linked with the leader anyway.
    """
    rest = sets.join(led.withColumn("led", F.lit(True)), "same", "left").withColumn("led", F.coalesce("led", F.lit(False)))

    def parts(of_kind: Column) -> Column:
        shingles = F.sum(F.when(of_kind, F.length("shingles") / 8).otherwise(0))
        return F.ceil(2 * shingles / TASK_SHINGLES)

    sizes = rest.groupBy("group").agg(parts(F.col("led")).alias("led_parts"), parts(~F.col("led")).alias("open_parts"))
    rest = rest.join(sizes.where("open_parts > 0"), "group")
    part = F.expr("if(led, -1 - pmod(xxhash64(same), led_parts), pmod(xxhash64(same), open_parts))")
    others = F.expr("explode(sequence(if(led, 0L, -led_parts), open_parts - 1))")
    dealt = rest.select("group", "same", "leader", "shingles", part.alias("part"), others.alias("other"))
    return dealt.select("group", "same", "leader", "shingles", F.least("part", "other").alias("task"), F.greatest("part", "other").alias("other_task"))


def near_duplicates(documents: DataFrame, exact: bool = False) -> DataFrame:
    """Every document with its linked group.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A-Z count
    as a-z, words are split at white space, and a document with fewer words than a shingle
    is one shingle. Returns a row for each row: ``doc_id``, ``n_shingles`` (distinct ones),
    ``component_id`` (the smallest ``doc_id`` that can be reached over links),
    ``text_hash``, which tells apart texts with one id, and ``linked_group``, which tells apart groups
    whose smallest ids are equal. Null and empty texts, and texts of
    white space, have no shingles and are linked with nothing: their component is their own
    id. A row without an id belongs to the group of its text like any other.

    Documents of over 66 shingles look for partners with 64 keys, which finds a link with a
    chance of all but 3e-12. With ``exact``, they use as many as it takes to find every link
    for certain. That stores and shuffles keys in proportion to the length of the texts.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    # Ids travel as text, because pandas rounds integers beside a missing one.
    described = texts.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        partial(_described, exact=exact), "doc_id string, text_hash long, n_shingles long, same long, keys array<long>"
    )
    described = kept(described.withColumn("doc_id", F.col("doc_id").cast("long")))
    linkable = described.where("same IS NOT NULL")
    groups = connected_components(_links(texts, linkable)).toDF("same", "first")
    named = linkable.groupBy("same").agg(F.min("doc_id").alias("doc_id")).join(groups, "same", "left")
    named = named.withColumn("first", F.coalesce("first", "same"))
    components = named.groupBy("first").agg(F.min("doc_id").alias("component_id"))
    named = named.join(components, "first").select("same", "component_id", F.col("first").alias("linked_group"))
    return described.join(named, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash", "linked_group"
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each linked group, the one with the smallest id.

    All columns stay. Of rows that repeat both id and text, one stays; documents without
    words or without an id are all kept.
    """
    found = kept(near_duplicates(documents))
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    of_row = (documents["doc_id"] == dropped["_id"]) & (F.xxhash64(documents["text"]) == dropped["_hash"])
    left = documents.join(dropped, of_row, "left_anti")
    repeated = found.where("doc_id = component_id AND n_shingles > 0").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return left
    again = found.where("n_shingles > 0").join(repeated.select("doc_id"), "doc_id").select("doc_id", "text_hash", "linked_group").distinct()
    again = again.toDF("_id", "_hash", "_group")
    of_row = (left["doc_id"] == again["_id"]) & (F.xxhash64(left["text"]) == again["_hash"])
    # Packed into one column, since the documents may have columns of any name.
    rows = left.select(F.struct(*[left[c] for c in left.columns]).alias("row"), left["doc_id"].alias("id"), F.xxhash64("text").alias("hash"))
    one_each = rows.join(again, (rows["id"] == again["_id"]) & (rows["hash"] == again["_hash"])).dropDuplicates(["_id", "_group"])
    return left.join(again, of_row, "left_anti").unionByName(one_each.select("row.*"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of a data set."""
    return near_duplicates(read(spark, folder, "documents"))
