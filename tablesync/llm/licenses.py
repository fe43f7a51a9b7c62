"""License notices in documents: set phrases, and stretches of known notices.

A stretch of a notice shows as many matches between text and notice that lie on one
diagonal, that is, with the same distance between both positions. Words left out or put in
shift the diagonal a little, so close diagonals are joined. The words of such a span are then
held against all words of the clause, and where clauses overlap, the one that fits best counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.notices import CLAUSES
from tablesync.llm.tables import read
from tablesync.llm.words import ALPHANUMERIC, blocks, hashed_words, rolling

#: Phrases that name a license wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Words of a match, clause words for each step between joined diagonals, the widest such step, and the least fit.
GRAM, WORDS_A_STEP, WIDEST_STEP, LEAST_FIT = 3, 6, 8, 0.85

BASE = "n_words long, n_base long, first_word long, last_word long, base_labels array<string>"


def _word_hashes(text: str) -> np.ndarray:
    return hashed_words([text.encode()], ALPHANUMERIC).hashes


def phrase_places(texts: pd.Series) -> pd.DataFrame:
    """Number of words and of phrases, first and last place of any phrase (from 0), and their labels."""
    phrases = [(_word_hashes(phrase), label) for phrase, label in PHRASES.items()]
    rows = []
    for _, block in blocks(texts):
        words = hashed_words(block, ALPHANUMERIC)
        found = []
        for phrase, label in phrases:
            places = np.flatnonzero(words.hashes == phrase[0])
            for i in range(1, len(phrase)):
                places = places[np.append(words.hashes, np.zeros(i, np.uint64))[places + i] == phrase[i]]
            owners = np.searchsorted(words.bounds, places, "right") - 1
            inside = places + len(phrase) <= words.bounds[owners + 1]
            found += [(int(o), int(p - words.bounds[o]), label) for o, p in zip(owners[inside], places[inside], strict=True)]
        by_text: dict[int, list[tuple[int, str]]] = {}
        for owner, place, label in found:
            by_text.setdefault(owner, []).append((place, label))
        for i, n_words in enumerate(np.diff(words.bounds).tolist()):
            places, labels = zip(*by_text.get(i, [(None, None)]), strict=True)
            any_found = places[0] is not None
            ends = (min(places), max(places)) if any_found else (None, None)
            rows.append((n_words, len(places) if any_found else 0, *ends, sorted(set(labels)) if any_found else []))
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
    return pd.DataFrame(rows, columns=names).astype({"first_word": "Int64", "last_word": "Int64"})


def _grams(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hashes of all ``GRAM`` consecutive words of each text."""
    for part in parts:
        found = []
        for _, block in blocks(part["text"]):
            words = hashed_words(block, ALPHANUMERIC)
            grams = rolling(words.hashes, GRAM).view(np.int64)
            found += [grams[a : max(b - GRAM + 1, a)] for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)]
        yield pd.DataFrame({"text_hash": part["text_hash"], "grams": found})


def notice_spans(texts: DataFrame) -> DataFrame:
    """``text_hash``, ``label``, ``first_word``, ``last_word`` and ``fit`` of every clause found.

    ``texts`` has ``text_hash`` and ``text``; copies of one text give one result. ``fit`` is the
    share of the words of span and clause that both have in the same order, in runs of at least
    ``GRAM`` words. Of spans that overlap, the best fitting one stays, then the longest.
    """
    clauses, rows = [(label, _word_hashes(clause)) for label, found in CLAUSES.items() for clause in found], []
    for clause, (label, words) in enumerate(clauses):
        rows += [(int(gram), clause, i, len(words), label) for i, gram in enumerate(rolling(words, GRAM).view(np.int64))]
    notices = texts.sparkSession.createDataFrame(rows, "gram long, clause int, place int, words int, label string")
    grams = texts.where("text IS NOT NULL").mapInPandas(_grams, "text_hash long, grams array<long>")
    places = grams.select("text_hash", F.posexplode("grams").alias("at", "gram"))
    votes = places.join(F.broadcast(notices), "gram").drop("gram").distinct().withColumn("diagonal", F.col("at") - F.col("place"))
    by_clause = Window.partitionBy("text_hash", "clause").orderBy("diagonal")
    step = F.least(F.floor(F.col("words") / WORDS_A_STEP), F.lit(WIDEST_STEP))
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_clause) > step, F.lit(True)).cast("int")
    joined = votes.withColumn("apart", apart).withColumn("span", F.sum("apart").over(by_clause))
    spans = joined.groupBy("text_hash", "clause", "label", "words", "span").agg(
        F.min("at").alias("first_word"), (F.max("at") + GRAM - 1).alias("last_word"), *(F.collect_set(c).alias(c) for c in ("at", "place"))
    )
    common = F.least(*(F.size(F.array_distinct(F.flatten(F.transform(c, lambda x: F.sequence(x, x + GRAM - 1))))) for c in ("at", "place")))
    fit = 2 * common / (F.col("words") + F.col("last_word") - F.col("first_word") + 1)
    return _best(spans.withColumn("fit", fit).where(F.col("fit") >= LEAST_FIT))


def _best(spans: DataFrame) -> DataFrame:
    """The spans without those that overlap a better one that stays."""
    by_text = Window.partitionBy("text_hash").orderBy("first_word", "last_word", "clause")
    reached = F.max("last_word").over(by_text.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("apart", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int"))
    spans = spans.withColumn("heap", F.sum("apart").over(by_text.rowsBetween(Window.unboundedPreceding, 0)))
    order = F.struct((-F.col("fit")).alias("misfit"), (-F.col("words")).alias("shortness"), "clause", "first_word", "last_word", "label", "fit")
    heaps = spans.groupBy("text_hash", "heap").agg(F.array_sort(F.collect_list(order)).alias("spans"))
    best = F.expr("""
        aggregate(spans, slice(spans, 1, 0), (kept, x) -> if(
            exists(kept, k -> k.first_word <= x.last_word AND x.first_word <= k.last_word), kept, concat(kept, array(x))))""")
    return heaps.select("text_hash", F.explode(best).alias("x")).select("text_hash", "x.label", "x.first_word", "x.last_word", "x.fit")


def license_labels(documents: DataFrame) -> DataFrame:
    """Words, set phrases and license labels of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored and repeated rows
    all returned. A-Z count as a-z; words are runs of letters, digits and characters beyond
    ASCII. Returns ``n_words``, ``n_base`` (places of set phrases), ``first_word`` and
    ``last_word`` (of those places; else null), ``base_labels`` and ``labels`` (with those of
    notices; both distinct, sorted and joined by commas), and ``score``: 1 with a set phrase,
    else the best fit of a clause. Null and empty texts have no words and no labels.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = notice_spans(texts).groupBy("text_hash").agg(F.collect_set("label").alias("more"), F.max("fit").alias("fit"))
    rows = texts.select("doc_id", "text_hash", F.pandas_udf(phrase_places, BASE)("text").alias("base")).select("doc_id", "text_hash", "base.*")
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>"))))
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("fit", F.lit(0.0)))
    return rows.join(found, "text_hash", "left").select(
        *("doc_id", "n_words", "n_base", "first_word", "last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        score.alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document of a data set."""
    return license_labels(read(spark, folder, "documents"))
