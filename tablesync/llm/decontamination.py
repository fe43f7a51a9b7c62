"""Training passages that repeat items of a benchmark.

The benchmark is the index and every passage of the training texts is a query. Terms are
word pairs, so that common words alone bring up nothing. Long items are indexed in parts that
fit into a passage, since no passage holds enough of a long item as a whole. Each term's list
of parts is cut into blocks that know their highest weight, and parts that cannot reach their
threshold are skipped without being scored (block-max WAND). Whether a document repeats an
item is then decided on the whole item.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.tables import read
from tablesync.llm.words import ALPHANUMERIC, Words, blocks, hashed_words, rolling

#: Words of a passage; passages start every half of that.
PASSAGE_WORDS = 64
#: Most word pairs of an indexed part. Its words fill half a passage, so that some passage holds all of them.
PART_PAIRS = PASSAGE_WORDS // 2 - 1
#: Share of a part's score against itself that a passage has to reach.
SCORE_SHARE = 0.2
#: Share of the word triples of both question and answer that the document has to hold.
OVERLAP = 0.6
#: Items in one index; a larger benchmark is searched in several rounds.
INDEX_ITEMS = 50_000
#: Parts in a block of a term's list, and the constants of the BM25 weight.
BLOCK_ITEMS, SATURATION, LENGTH_WEIGHT = 16, 1.2, 0.75

#: What is returned for a document: repeated items with the overlaps of question and answer.
FOUND = "array<struct<item_id: long, question: double, answer: double>>"


class ItemIndex:
    """BM25 weights of the word pairs of the items' parts, and the words of their questions and answers."""

    def __init__(self, items: list[tuple[int, str, str]]):
        """``items`` are id, question and answer; an empty answer leaves the question to decide."""
        self.ids = [item for item, _, _ in items]
        self.parts = [[hashed_words([part.encode()], ALPHANUMERIC).hashes for part in parts] for _, *parts in items]
        pairs = [rolling(np.concatenate(parts), 2) for parts in self.parts]
        cuts = [np.array_split(x, max(-(-len(x) // PART_PAIRS), 1)) for x in pairs]
        self.owners = np.repeat(np.arange(len(items)), [len(x) for x in cuts])
        counts = [np.unique(x, return_counts=True) for cut in cuts for x in cut]
        lengths = np.array([len(x) + 1 for cut in cuts for x in cut])
        mean = max(lengths.mean(), 1) if len(lengths) else 1
        places = np.repeat(np.arange(len(counts)), [len(terms) for terms, _ in counts])
        terms = np.concatenate([terms for terms, _ in counts] or [np.zeros(0, np.uint64)])
        times = np.concatenate([n for _, n in counts] or [np.zeros(0)])
        self.terms, kind, found = np.unique(terms, return_inverse=True, return_counts=True)
        rarity = np.log1p((len(counts) - found + 0.5) / (found + 0.5))
        damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths[places] / mean)
        weights = rarity[kind] * times * (SATURATION + 1) / (times + damping)
        self.least = SCORE_SHARE * np.bincount(places, weights, len(counts))
        order = np.lexsort((places, kind))
        ends = np.cumsum(found)[:-1]
        self.lists = [x.tolist() for x in np.split(places[order], ends)]
        self.weights = [x.tolist() for x in np.split(weights[order], ends)]
        self.block_best = [[max(w[i : i + BLOCK_ITEMS]) for i in range(0, len(w), BLOCK_ITEMS)] for w in self.weights]
        self.best = np.array([max(w, default=0) for w in self.block_best])
        self.lowest = float(self.least[self.least > 0].min(initial=np.inf))

    def search(self, terms: list[int]) -> Iterator[int]:
        """The parts whose score for a passage of these distinct terms reaches their threshold."""
        at = dict.fromkeys(terms, 0)
        while at:
            order = sorted(at, key=lambda t: self.lists[t][at[t]])
            bound, pivot = 0.0, None
            for term in order:
                bound += self.best[term]
                if bound >= self.lowest:
                    pivot = self.lists[term][at[term]]
                    break
            if pivot is None:
                return
            for term in order:
                at[term] = bisect_left(self.lists[term], pivot, at[term])
            open_terms = [t for t in order if at[t] < len(self.lists[t])]
            here = [t for t in open_terms if self.lists[t][at[t]] == pivot]
            if sum(self.block_best[t][at[t] // BLOCK_ITEMS] for t in here) >= self.least[pivot]:
                if sum(self.weights[t][at[t]] for t in here) >= self.least[pivot]:
                    yield pivot
            for term in here:
                at[term] += 1
            at = {t: at[t] for t in open_terms if at[t] < len(self.lists[t])}

    def candidates(self, words: np.ndarray) -> set[int]:
        """The items of which any passage of a text brings up a part."""
        pairs = rolling(words, 2)
        if not len(pairs) or not len(self.terms):
            return set()
        terms = np.minimum(np.searchsorted(self.terms, pairs), len(self.terms) - 1)
        places = np.flatnonzero(self.terms[terms] == pairs)
        found: set[int] = set()
        for start in np.unique(np.maximum(places // (PASSAGE_WORDS // 2) - [[1], [0]], 0)).tolist() if len(places) else ():
            first = start * (PASSAGE_WORDS // 2)
            a, b = np.searchsorted(places, [first, first + PASSAGE_WORDS - 1])
            passage = np.unique(terms[places[a:b]])
            if self.best[passage].sum() >= self.lowest:
                found.update(self.search(passage.tolist()))
        return set(self.owners[list(found)].tolist())

    def overlaps(self, words: np.ndarray, item: int) -> list[float]:
        """The shares of the word triples of the item's question and answer that the text holds."""
        found = []
        for part in self.parts[item]:
            width = min(3, len(part))
            found.append(float(np.isin(rolling(part, width), rolling(words, width)).mean()) if width else 1.0)
        return found

    def matches(self, words: Words) -> list[list[tuple[int, float, float]]]:
        """For each text, the repeated items with the overlap of question and answer."""
        found = []
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
            text = words.hashes[a:b]
            rows = [(self.ids[i], *self.overlaps(text, i)) for i in sorted(self.candidates(text))]
            found.append([row for row in rows if min(row[1:]) >= OVERLAP])
        return found


def item_finders(benchmark: DataFrame) -> list[Callable[[Column], Column]]:
    """Column functions from text to an array of ``item_id``, ``question`` and ``answer`` (overlaps).

    ``benchmark`` needs ``item_id`` and ``text``, or ``question`` and ``answer`` instead of
    ``text``; a text is halved. Items of fewer than two words are ignored. There is one function for
    each ``INDEX_ITEMS`` items, so that an index has a bounded size.
    """
    if "question" in benchmark.columns:
        items = benchmark.select("item_id", F.coalesce("question", F.lit("")), F.coalesce("answer", F.lit("")))
    else:
        words = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
        half = F.ceil(F.size(words) / 2).cast("int")
        rest = F.slice(words, half + 1, F.greatest(F.size(words) - half, F.lit(0)))
        items = benchmark.select("item_id", F.array_join(F.slice(words, 1, half), " "), F.array_join(rest, " "))
    items = items.toDF("item", "question", "answer").where("item IS NOT NULL")
    rounds = -(-items.count() // INDEX_ITEMS)
    return [_finder(items.where(F.pmod(F.xxhash64("item"), F.lit(rounds)) == i)) for i in range(rounds)]


def _finder(items: DataFrame) -> Callable[[Column], Column]:
    rows = [tuple(row) for row in items.distinct().collect()]
    index = items.sparkSession.sparkContext.broadcast(rows)
    built: list[ItemIndex] = []

    @F.pandas_udf(FOUND)
    def found(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        built[:] = built or [ItemIndex(index.value)]
        for texts in parts:
            rows = [x for _, block in blocks(texts) for x in built[0].matches(hashed_words(block, ALPHANUMERIC))]
            yield pd.Series([[dict(zip(("item_id", "question", "answer"), x, strict=True)) for x in row] for row in rows], dtype=object)

    return found


def repeated_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and benchmark item that it repeats, with the overlaps of question and answer.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts repeat nothing; repeated rows are reported as often as they stand in the table.
    """
    rows = documents.select("doc_id", F.inline(F.lit(None).cast(FOUND)))
    for finder in item_finders(benchmark):
        rows = rows.union(documents.select("doc_id", F.inline(finder("text"))))
    return rows


def without_repeated_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that repeat no benchmark item."""
    for finder in item_finders(benchmark):
        documents = documents.where(F.size(finder("text")) == 0)
    return documents


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a data set that repeat items of its benchmark."""
    return repeated_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
