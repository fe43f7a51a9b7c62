"""The strongest collocations of each language: phrases whose words occur together most often.

Phrases are grown word by word. If the first word of a phrase occurs f times among n words, the
phrase scores 1000 * n / f at most, whatever follows. So the rarest first words
have the best bounds, and they are expanded first. When as many phrases as wanted
score above the bound of all first words left, a language is settled.

Which phrases are to be expanded or counted is told to the tasks by a table of bits of fixed size.
A bit that several phrases share adds phrases to a count, but never changes one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.tables import kept, read
from tablesync.llm.words import blocks, hashed_words, rolling

#: Most words in a phrase, fewest occurrences of one, and phrases reported for each language.
LONGEST, LEAST, BEST = 5, 100, 2000
#: Share of a language's words whose phrases are looked at first.
FIRST_SHARE = 0.25
#: Number of bits in a table of phrases, as a power of two.
TABLE_BITS = 24

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_WORDS = ~_BREAKS & ~np.isin(np.arange(256), list(b" \t"))


@cache
def _language_hash(language: str) -> int:
    return int.from_bytes(blake2b(language.encode(), digest_size=8).digest())


class _Block:
    """The words of some texts, with a hash for each phrase that also depends on the language."""

    def __init__(self, block: list[bytes], languages: list[str]):
        self.words = hashed_words(block, _WORDS)
        sizes = np.diff(self.words.bounds)
        self.language = np.repeat(np.array([_language_hash(x) for x in languages], np.uint64), sizes)
        self.text = np.repeat(np.arange(len(block)), sizes)
        self.piece = np.cumsum(_BREAKS[self.words.data])[self.words.starts] + self.text

    def hashes(self, length: int) -> np.ndarray:
        """One for the phrase that starts at each word, even if it runs over the end of its piece."""
        found = rolling(self.words.hashes, length)
        return found ^ self.language[: len(found)]

    def whole(self, length: int) -> np.ndarray:
        """Whether the phrase that starts at each word lies in one piece."""
        return self.piece[: max(len(self.piece) - length + 1, 0)] == self.piece[length - 1 :]


class _Phrases:
    """A set of phrases as a table of bits; it may hold others too."""

    def __init__(self, hashes: DataFrame, bits: int):
        place = F.shiftrightunsigned("hash", 64 - bits)
        rows = hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("slot"))
        rows = rows.agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")).toArrow()
        self.shift, self.table = np.uint64(64 - bits), np.zeros(1 << max(bits - 6, 0), np.uint64)
        self.table[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> self.shift
        return (self.table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _found(texts: DataFrame, look: Callable[[_Block, list[str]], Iterator[dict]], schema: str) -> DataFrame:
    """The columns that ``look`` finds in the blocks of all texts."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].to_pylist()
            for first, block in blocks(batch["text"].to_pylist()):
                here = languages[first : first + len(block)]
                for columns in look(_Block(block, here), here):
                    yield pa.RecordBatch.from_pydict(columns)

    return texts.select("lang", "text").mapInArrow(search, schema)


def _words(texts: DataFrame) -> DataFrame:
    def look(block: _Block, languages: list[str]) -> Iterator[dict]:
        hashes, first, n = np.unique(block.hashes(1), return_index=True, return_counts=True)
        yield {"lang": pa.array([languages[i] for i in block.text[first].tolist()], pa.string()), "hash": hashes.view(np.int64), "n": n}

    return _found(texts, look, "lang string, hash long, n long").groupBy("lang", "hash").agg(F.sum("n").alias("n"))


def _extended(texts: DataFrame, length: int, prefixes: _Phrases, vocabulary: _Phrases) -> DataFrame:
    """Counts of the phrases that add a word of ``vocabulary`` to one of ``prefixes``."""

    def look(block: _Block, languages: list[str]) -> Iterator[dict]:
        fits, last = block.whole(length), block.hashes(1)[length - 1 :]
        fits = fits & prefixes.hold(block.hashes(length - 1)[: len(fits)]) & vocabulary.hold(last)
        hashes, n = np.unique(block.hashes(length)[fits], return_counts=True)
        yield {"hash": hashes.view(np.int64), "n": n}

    return _found(texts, look, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _counted(texts: DataFrame, phrases: _Phrases) -> DataFrame:
    """Counts of the ``phrases`` of several words that are shorter than the longest ones."""

    def look(block: _Block, languages: list[str]) -> Iterator[dict]:
        for length in range(2, LONGEST):
            hashes = block.hashes(length)
            hashes, n = np.unique(hashes[block.whole(length) & phrases.hold(hashes)], return_counts=True)
            yield {"hash": hashes.view(np.int64), "n": n}

    return _found(texts, look, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _described(texts: DataFrame, phrases: _Phrases) -> DataFrame:
    """The ``phrases`` in words, with their counts, and whether they are always part of one longer phrase."""
    sides = ("low_before", "high_before", "low_after", "high_after")

    def look(block: _Block, languages: list[str]) -> Iterator[dict]:
        data, words = block.words.data.tobytes(), block.words
        neighbour = np.concatenate([[0], words.hashes | np.uint64(1), [0]]).view(np.int64)  # 0: none in this piece
        piece = np.concatenate([[-1], block.piece, [-1]])
        for length in range(2, LONGEST + 1):
            hashes = block.hashes(length)
            at = np.flatnonzero(block.whole(length) & phrases.hold(hashes))
            if not len(at):
                continue
            at = at[np.argsort(hashes[at], kind="stable")]
            first = np.flatnonzero(np.diff(hashes[at], prepend=~hashes[at[:1]]))
            before = np.where(piece[at] == block.piece[at], neighbour[at], 0)
            after = np.where(piece[at + length + 1] == block.piece[at], neighbour[at + length + 1], 0)
            ends = [(words.starts[at[first] + i].tolist(), words.ends[at[first] + i].tolist()) for i in range(length)]
            each = zip(*([data[a:b] for a, b in zip(*pair, strict=True)] for pair in ends), strict=True)
            values = [f.reduceat(x, first) for x in (before, after) for f in (np.minimum, np.maximum)]
            yield {
                "lang": pa.array([languages[i] for i in block.text[at[first]].tolist()], pa.string()),
                "phrase": pa.array([b" ".join(x).lower().decode() for x in each], pa.string()),
                "length": np.full(len(first), length),
                "n": np.diff(np.append(first, len(at))),
            } | dict(zip(sides, values, strict=True))

    schema = "lang string, phrase string, length long, n long, " + ", ".join(f"{s} long" for s in sides)
    totals = [F.sum("n").alias("a")] + [(F.min if s.startswith("low") else F.max)(s).alias(s) for s in sides]
    always = F.expr("(low_before = high_before AND low_before != 0) OR (low_after = high_after AND low_after != 0)")
    found = _found(texts, look, schema).groupBy("lang", "phrase", "length").agg(*totals)
    return found.select("lang", "phrase", "a", ((F.col("length") < LONGEST) & always).alias("in_longer"))


def _cut(phrases: DataFrame) -> DataFrame:
    """Both parts of every phrase, for each place to cut it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _Block([x.encode() for x in batch["phrase"].to_pylist()], batch["lang"].to_pylist())
            starts, sizes = block.words.bounds[:-1], np.diff(block.words.bounds)
            for place in range(1, LONGEST):
                for rest in range(1, LONGEST + 1 - place):
                    rows = np.flatnonzero(sizes == place + rest)
                    left, right = block.hashes(place), block.hashes(rest)
                    parts = [left[starts[rows]].view(np.int64), right[starts[rows] + place].view(np.int64)] if len(rows) else [[], []]
                    columns = [batch[c].take(pa.array(rows)) for c in ("lang", "phrase", "a")]
                    columns += [pa.array(np.full(len(rows), place)), *(pa.array(p, pa.int64()) for p in parts)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "a", "cut", "left", "right"])

    return phrases.select("lang", "phrase", "a").mapInArrow(cut, "lang string, phrase string, a long, cut long, left long, right long")


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """1000 * a * n / (left * right), rounded down; the products may have 38 digits."""
    a, n, left, right = (c.cast("decimal(19,0)") for c in (a, n, left, right))
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, left * right)


def _scored(texts: DataFrame, phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with the score of its weakest cut."""
    parts = kept(_cut(phrases))
    wanted = parts.select(F.explode(F.array("left", "right")).alias("hash"))
    counts = kept(words.select("hash", "n").union(_counted(texts, _Phrases(wanted, TABLE_BITS)).where(F.col("n") >= 1)).distinct())
    for side in ("left", "right"):
        parts = parts.join(counts.select(F.col("hash").alias(side), F.col("n").alias(side[0])), side)
    parts = parts.join(F.broadcast(totals), "lang")
    score = _score(F.col("a"), F.col("n"), F.col("l"), F.col("r"))
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return parts.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def collocations(documents: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to five words of each language, by score.

    ``documents`` needs ``text`` and ``lang``; other columns are ignored, and a missing language is
    'und'. A-Z count as a-z. Words end at spaces and tabs, and no phrase goes over one of
    ``.,;:!?`` or a line end. A phrase with ``a`` occurrences, ``least`` or more, is cut into two
    parts with ``l`` and ``r`` occurrences. Its score is 1000 * a * n / (l * r), rounded down, for
    the cut that gives the lowest (the first of equal ones); the language has ``n`` words. A
    phrase that only occurs inside one longer phrase is left out. Ties go to the more frequent phrase,
    then to the smaller one in byte order. Repeated rows count each time; null and empty texts
    have no words. Languages should be few: each gives the driver a row for every power of two.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    all_words = kept(_words(texts))
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = all_words.where(F.col("n") >= least).withColumn("band", F.floor(F.log2("n")))
    # One row for each language and power of two.
    bands = {r.lang: {"n": r.n} for r in totals.collect()}
    for r in words.groupBy("lang", "band").agg(F.sum("n").alias("n")).orderBy("band").collect():
        bands[r.lang][r.band] = r.n
    left = {lang: [b for b in found if b != "n"] for lang, found in bands.items()}
    totals = documents.sparkSession.createDataFrame([(lang, found["n"]) for lang, found in bands.items()], "lang string, n long")
    vocabulary = _Phrases(words, TABLE_BITS)

    scored = None
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    while any(left.values()) or scored is None:
        opened = []
        for lang, waiting in left.items():
            share = 0 if scored is None else -float("inf")
            while waiting and share < FIRST_SHARE * bands[lang]["n"]:
                opened.append((lang, waiting.pop(0)))
                share += bands[lang][opened[-1][1]]
        active = texts.where(F.col("lang").isin([lang for lang, _ in opened]))
        grown = words.join(F.broadcast(documents.sparkSession.createDataFrame(opened, "lang string, band long")), ["lang", "band"])
        candidates = grown.select("hash").limit(0)
        for length in range(2, LONGEST + 1):
            grown = kept(_extended(active, length, _Phrases(grown, TABLE_BITS), vocabulary).where(F.col("n") >= least))
            candidates = candidates.union(grown.select("hash"))
        phrases = kept(_described(active, _Phrases(candidates, TABLE_BITS)).where(F.col("a") >= least))
        new = _scored(active, phrases.where("NOT in_longer"), words, totals)
        scored = kept(new if scored is None else scored.union(new).distinct())
        ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
        last = {r.lang: r.score for r in ranked.where(F.col("rank") == best).collect()}
        for lang, waiting in left.items():
            if waiting and last.get(lang, -1) > 1000 * bands[lang]["n"] // 2 ** waiting[0]:
                waiting.clear()
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations in the documents of a data set."""
    return collocations(read(spark, folder, "documents"))
