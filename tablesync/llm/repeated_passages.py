"""Passages that a document repeats from documents with smaller ids, found and cut out.

Every window of 50 words has a key: the smallest hash of a stretch of words inside it. Equal
windows have equal keys. The first document that holds a key is the key's home. Its
passages become a suffix automaton, and all other documents with such keys are streamed through
it: the match that ends at a word tells whether the last 50 words stand in the home. What the
home lacks may still be shared by later documents. Those few windows are keyed by all of their
words in a second turn, whose homes hold each of them for certain.

An automaton covers one home at a time. A home that very many documents refer to is
given to several tasks, and each of them streams a part of these documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.tables import kept, read
from tablesync.llm.words import NOT_SPACE, blocks, hashed_words, rolling

#: Words in a row that have to be repeated.
WINDOW_WORDS = 50
#: Words in the stretches whose smallest hash is the key of a window.
STRETCH_WORDS = 25
#: Documents with one key that a task streams, on average.
TASK_DOCUMENTS = 2000

_TEXT = ["doc_id", "text_hash", "first"]
_TEXT_TYPES = "doc_id long, text_hash long, first long"


class SuffixAutomaton:
    """All word sequences of the texts added to it."""

    def __init__(self):
        self.next, self.link, self.length, self.last, self.texts = [{}], [-1], [0], 0, 0

    def add(self, words: list[int]) -> None:
        """Adds a text; no sequence goes on from one text into the next."""
        self.texts += 1
        for word in (*words, -self.texts):
            self._extend(word)

    def _extend(self, word: int) -> None:
        following, link, length = self.next, self.link, self.length
        new, state = len(length), self.last
        following.append({})
        link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state >= 0:
            target = following[state][word]
            if length[target] > length[state] + 1:
                copy = len(length)
                following.append(following[target].copy())
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = copy
                while state >= 0 and following[state].get(word) == target:
                    following[state][word] = copy
                    state = link[state]
                target = copy
            link[new] = target
        self.last = new

    def matches(self, words: list[int]) -> list[int]:
        """For each word, how many words up to it stand in a row in one of the texts."""
        following, link, length = self.next, self.link, self.length
        state, matched, found = 0, 0, []
        for word in words:
            target = following[state].get(word)
            while target is None and state:
                state = link[state]
                matched = length[state]
                target = following[state].get(word)
            if target is not None:
                state = target
                matched += 1
            found.append(matched)
        return found


def _smallest(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest of every ``count`` neighbours."""
    size = 1
    while 2 * size <= count:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (count - size)], values[count - size :])


def _hashed(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of the texts, or of the stored words, with at least one window."""
    if "words" in batch.schema.names:
        for i, words in enumerate(batch["words"].to_pylist()):
            yield i, np.frombuffer(words, np.uint64)
        return
    for first, block in blocks(batch["text"].to_pylist()):
        words = hashed_words(block, NOT_SPACE, exact=True)
        for i in np.flatnonzero(np.diff(words.bounds) >= WINDOW_WORDS).tolist():
            yield first + i, words.hashes[words.bounds[i] : words.bounds[i + 1]]


def _keys(words: np.ndarray, stretch: int) -> np.ndarray:
    return _smallest(rolling(words, stretch), WINDOW_WORDS - stretch + 1).view(np.int64)


def _runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the longest runs in which no column changes."""
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(columns[0])]
    return zip(edges[:-1], edges[1:], strict=True)


def _with_ids(batch: pa.RecordBatch, rows: list[int], columns: dict[str, pa.Array]) -> pa.RecordBatch:
    ids = [batch[name].take(pa.array(rows, pa.int64())) for name in _TEXT]
    return pa.RecordBatch.from_arrays([*ids, *columns.values()], [*_TEXT, *columns])


def _homes(texts: DataFrame, stretch: int) -> DataFrame:
    """``homes`` of each text: its keys that several documents hold, their home and the tasks that share it."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, words in _hashed(batch):
                rows.append(row)
                keys.append(np.unique(_keys(words, stretch)))
            yield _with_ids(batch, rows, {"keys": pa.array(keys, pa.list_(pa.int64()))})

    keys = kept(texts.mapInArrow(keyed, f"{_TEXT_TYPES}, keys array<long>"))
    keys = keys.select(*_TEXT, F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("home"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    tasks = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.col("n") / TASK_DOCUMENTS, F.lit(1.0))))).cast("int")
    shared = shared.where("home < last").select("key", "home", tasks.alias("tasks"))
    return keys.join(shared, "key").groupBy(*_TEXT).agg(F.collect_list(F.struct("key", "home", "tasks")).alias("homes"))


def _passages(texts: DataFrame, stretch: int) -> DataFrame:
    """The texts cut into passages whose windows have one ``home``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], {"home": [], "tasks": [], "offset": [], "words": []}
            homes = batch["homes"]
            for row, words in _hashed(batch):
                known, home, tasks = (np.asarray(x) for x in homes[row].values.flatten())
                order = np.argsort(known)
                keys = _keys(words, stretch)
                at = order[np.minimum(np.searchsorted(known, keys, sorter=order), len(known) - 1)]
                shared, home, tasks = known[at] == keys, home[at], tasks[at]
                for start, end in _runs(shared, home, tasks):
                    if shared[start]:
                        rows.append(row)
                        found["home"].append(int(home[start]))
                        found["tasks"].append(int(tasks[start]))
                        found["offset"].append(start)
                        found["words"].append(words[start : end + WINDOW_WORDS - 1].tobytes())
            types = {"home": pa.int64(), "tasks": pa.int32(), "offset": pa.int64(), "words": pa.binary()}
            yield _with_ids(batch, rows, {name: pa.array(found[name], kind) for name, kind in types.items()})

    cut_texts = texts.join(_homes(texts, stretch), _TEXT)
    passages = cut_texts.mapInArrow(cut, f"{_TEXT_TYPES}, home long, tasks int, offset long, words binary")
    return passages.withColumn("first", F.col("first") + F.col("offset")).drop("offset")


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams passages through the automaton of their home, whose own passages come first.

    Gives the passages found in the home, and with their words those that were not.
    """
    current, automaton = None, SuffixAutomaton()
    for batch in batches:
        rows, found = [], {"offset": [], "length": [], "words": []}
        places = zip(*(batch[name].to_pylist() for name in ("home", "tasks", "task", "doc_id", "words")), strict=True)
        for row, (home, tasks, task, doc_id, data) in enumerate(places):
            if current != (home, tasks, task):
                current, automaton = (home, tasks, task), SuffixAutomaton()
            words = np.frombuffer(data, np.uint64)
            if doc_id == home:
                automaton.add(words.tolist())
                continue
            matched = np.array(automaton.matches(words.tolist())[WINDOW_WORDS - 1 :]) >= WINDOW_WORDS
            for start, end in _runs(matched):
                rows.append(row)
                end += WINDOW_WORDS - 1
                found["offset"].append(start)
                found["length"].append(end - start)
                found["words"].append(None if matched[start] else words[start:end].tobytes())
        types = {"offset": pa.int64(), "length": pa.int64(), "words": pa.binary()}
        yield _with_ids(batch, rows, {name: pa.array(found[name], kind) for name, kind in types.items()})


def _compared(texts: DataFrame, stretch: int) -> DataFrame:
    passages = _passages(texts, stretch)
    everywhere = F.sequence(F.lit(0), F.col("tasks") - 1)
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("tasks")).cast("int"))
    dealt = passages.withColumn("task", F.explode(F.when(F.col("doc_id") == F.col("home"), everywhere).otherwise(own)))
    place = ["home", "tasks", "task"]
    streamed = dealt.repartition(*place).sortWithinPartitions(*place, "doc_id").mapInArrow(
        _streamed, f"{_TEXT_TYPES}, offset long, length long, words binary"
    )
    return kept(streamed.withColumn("first", F.col("first") + F.col("offset")).drop("offset"))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            words = (text or "").encode().split()  # at ASCII white space only, as bytes are
            left, place = [], 0
            for span in sorted(spans or (), key=lambda s: s["first"]):
                left += words[place : span["first"]]
                place = max(place, span["first"] + span["length"])
            left += words[place:]
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        arrays = [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Every document without the passages that stand in a document with a smaller id.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Words end
    at ASCII white space and are compared exactly. A word goes if it lies in 50 consecutive
    words that also stand in a document with a smaller id, as both were given. Returns a row
    for each row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one
    space. Null texts have no words. Rows that share an id never lose words to each other. A
    document without an id stays whole, and nothing is removed because of it.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    numbered = texts.where("doc_id IS NOT NULL AND text IS NOT NULL").withColumn("first", F.lit(0).cast("long"))
    in_home = _compared(numbered, STRETCH_WORDS)
    elsewhere = _compared(in_home.where("words IS NOT NULL").select(*_TEXT, "words").dropDuplicates(_TEXT), WINDOW_WORDS)
    repeated = in_home.union(elsewhere).where("words IS NULL")
    spans = repeated.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "length")).alias("spans"))
    return texts.join(spans, ["doc_id", "text_hash"], "left").select("doc_id", "text", "spans").mapInArrow(
        _cut_out, "doc_id long, n_words long, n_removed long, kept string"
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of a data set without repeated passages."""
    found = without_repeated_passages(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
