"""Toxicity of texts from their most telling passages.

Every word weighs as much as it tells toxic from harmless texts; an unknown or ordinary
word weighs a little less than nothing. The passages with the highest sums are found in one
pass, however many there are. How unusual a sum is in harmless text of the same length
follows the extreme-value distribution of such sums, and the surprise of all passages
together gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.language_id import held_out
from tablesync.llm.tables import read
from tablesync.llm.words import ALPHANUMERIC, blocks, hashed_words

#: Number of hashed words.
WORDS = 1 << 18
#: Labelled documents that the weights are fitted on, chosen by hash.
TRAINING_LABELS = 50_000
#: Parts of the labelled documents that are judged by what the others teach.
FOLDS = 3
#: Settings to choose from: documents' worth of prior belief that a word is as common in toxic texts as in
#: all, standard errors taken off the log-odds, and the least that must be left for a word to count.
SETTINGS = list(product((10.0, 100.0), (1.0, 2.0), (0.5, 1.0)))
#: Weight of any other word.
ORDINARY = -0.05
#: Letters of scripts without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED = "฀-໿က-႟ក-៿ぁ-ヿ㐀-䶿一-鿿\U00020000-\U0003ffff"

RESULT = "score double, first_word array<int>, last_word array<int>, surprise array<double>"

#: Numbers of harmless and toxic texts by fold.
_TEXTS = [f"texts_{fold}_{toxic}" for fold in range(FOLDS) for toxic in (0, 1)]
_PAIR = re.compile(f"(?=([{UNSPACED}]{{1,2}}))[{UNSPACED}]")


def _words(texts: pd.Series) -> Iterator[np.ndarray]:
    """The hashed words of each text, in order; a letter of a script without spaces is a word with its successor."""
    spaced = (_PAIR.sub(r" \1 ", text) if isinstance(text, str) and not text.isascii() else text for text in texts)
    for _, block in blocks(spaced):
        words = hashed_words(block, ALPHANUMERIC)
        yield from np.split((words.hashes % np.uint64(WORDS)).astype(np.int64), words.bounds[1:-1])


def top_passages(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal passages as first word, word after the last, and sum, in linear time.

    No passage can be made longer or shorter at either end for a higher sum, and none overlap.
    """
    before = np.concatenate([[0.0], np.cumsum(weights)]).tolist()
    # First word, word after the last, sums before and after, and the last passage that starts from a lower sum.
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(weights > 0).tolist():
        first, low, high, at = i, before[i], before[i + 1], len(found) - 1
        while at >= 0:
            other = found[at]
            if other[2] < low:
                if other[3] >= high:
                    break
                first, low = other[0], other[2]
                del found[at:]
            at = other[4]
        found.append((first, i + 1, low, high, at))
    return [(first, last, high - low) for first, last, low, high, _ in found]


class Model:
    """Weights of the telling words, and how high sums rise by chance in harmless text."""

    def __init__(self, counts: np.ndarray, prior: float, caution: float, telling: float):
        """``counts``: harmless and toxic texts (rows) with each word, then the words of all texts and the texts."""
        texts, held = counts[:, -1], np.flatnonzero(counts[:, :-2].any(axis=0))
        there, here = counts[:, held]
        share = prior * (here + there) / max(texts.sum(), 1)
        log_odds = np.log((here + share) / (texts[1] + prior - here - share + 1e-9))
        log_odds -= np.log((there + share) / (texts[0] + prior - there - share + 1e-9))
        log_odds -= caution * np.sqrt(1 / (here + share) + 1 / (there + share))
        kept = log_odds > telling
        self.words, self.weights = np.append(held[kept], WORDS), np.append(log_odds[kept], ORDINARY)
        length = max(counts[0, -2] / max(texts[0], 1), 1)
        rates, sums = ((there + share) / (texts[0] + prior) / length)[kept], log_odds[kept]
        self.rate = float(rates.sum())
        low, high = 0.0, 50.0
        for _ in range(60):
            self.slope = (low + high) / 2
            mean = (rates * np.exp(np.minimum(self.slope * sums, 500))).sum() + (1 - self.rate) * np.exp(self.slope * ORDINARY)
            low, high = (self.slope, high) if mean < 1 else (low, self.slope)
        self.intercept, self.gain = -20.0, 0.0

    def passages(self, words: np.ndarray) -> list[tuple[int, int, float]]:
        """The passages with the surprise of finding such a sum in harmless text of this length."""
        at = np.searchsorted(self.words, words)
        found = []
        for first, last, total in top_passages(np.where(self.words[at] == words, self.weights[at], ORDINARY)):
            expected = len(words) * self.rate * np.exp(-self.slope * total)
            found.append((first, last, float(-np.log(max(-np.expm1(-expected), 1e-300)))))
        return found

    def surprise(self, words: np.ndarray) -> float:
        """The surprise of all passages together."""
        return sum(p[2] for p in self.passages(words))

    def score(self, surprise: float) -> float:
        """The chance that a text of this whole surprise is labelled toxic."""
        return float(1 / (1 + np.exp(-self.intercept - self.gain * np.sqrt(surprise))))


def _calibrated(surprises: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Intercept and gain of the chance of label 1 by the root of the surprise, and the mean log loss."""
    inputs = np.column_stack([np.ones(len(surprises)), np.sqrt(surprises)])
    fitted = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ fitted))
        slope = inputs.T @ (toxic - chance) - 0.01 * fitted
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.01 * np.eye(2)
        fitted += np.clip(np.linalg.solve(curve, slope), -2, 2)
    loss = np.logaddexp(0, np.where(toxic == 1, -1, 1) * (inputs @ fitted)).mean()
    return float(fitted[0]), max(float(fitted[1]), 0.0), float(loss)


def _counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word the texts of each fold and kind that hold it; then the words of all texts, and the texts."""
    found = np.zeros((FOLDS, 2, WORDS + 2), np.int64)
    for part in parts:
        for words, toxic, fold in zip(_words(part["text"]), part["toxic"], part["fold"], strict=True):
            found[fold, toxic, np.unique(words)] += 1
            found[fold, toxic, -2:] += [len(words), 1]
    word = np.flatnonzero(found.any(axis=(0, 1)))
    yield pd.DataFrame({"word": word} | dict(zip(_TEXTS, found.reshape(-1, WORDS + 2)[:, word], strict=True)))


def fitted(labelled: DataFrame) -> Model | None:
    """A model from ``text`` and ``toxic`` (0 or 1); null where a kind is missing.

    Every text is judged by models that learnt from other folds, one for each of ``SETTINGS``.
    These judgements choose the setting and tie surprise to the chance of label 1. Copies of a
    text are in one fold.
    """
    labelled = labelled.select("text", "toxic", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold"))
    parts = labelled.mapInPandas(_counted, ", ".join(["word int", *(f"{c} long" for c in _TEXTS)]))
    rows = parts.groupBy("word").agg(*(F.sum(c).alias(c) for c in _TEXTS))
    # A word that no toxic text holds never counts as telling.
    rows = rows.where(" + ".join(_TEXTS[1::2]) + " > 0").toPandas()
    counts = np.zeros((FOLDS, 2, WORDS + 2))
    counts[:, :, rows["word"]] = rows[_TEXTS].to_numpy().T.reshape(FOLDS, 2, -1)
    total = counts.sum(axis=0)
    if not total[:, -1].all():
        return None
    models = [[Model(total - counts[fold], *setting) for setting in SETTINGS] for fold in range(FOLDS)]

    def surprised(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [[m.surprise(words) for m in models[fold]] for words, fold in zip(_words(part["text"]), part["fold"], strict=True)]
            yield pd.DataFrame({"surprises": found, "toxic": part["toxic"].to_numpy()})

    seen = labelled.mapInPandas(surprised, "surprises array<double>, toxic int").toPandas()
    surprises, toxic = np.array(seen["surprises"].tolist()), seen["toxic"].to_numpy()
    choices = [_calibrated(surprises[:, i], toxic) for i in range(len(SETTINGS))]
    best = min(range(len(SETTINGS)), key=lambda i: choices[i][2])
    model = Model(total, *SETTINGS[best])
    model.intercept, model.gain, _ = choices[best]
    return model


def scorer(documents: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A column function from text to ``score`` (0 to 1) and its toxic passages.

    ``labels`` gives ``toxic`` (0 or 1) for some ``doc_id`` of ``documents``; at most
    ``TRAINING_LABELS`` are used, so that they can be sent to every task. Ids with unlike
    labels and rows with nulls are ignored, and so are other columns. A text that stands on
    several rows is learnt as often as it stands there. Passages are given by their first and
    last word (from 0) and their surprise; in scripts without spaces, every letter counts as a
    word. Null and empty texts have none and get the lowest score. Without labels of both
    kinds every score is 0.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id")
    known = known.agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most")
    known = known.orderBy(F.xxhash64("doc_id")).limit(TRAINING_LABELS)
    model = fitted(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"))

    @F.pandas_udf(RESULT)
    def toxicity(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for words in _words(texts):
            passages = model.passages(words) if model else []
            score = model.score(sum(p[2] for p in passages)) if model else 0.0
            rows.append((score, [p[0] for p in passages], [p[1] - 1 for p in passages], [p[2] for p in passages]))
        return pd.DataFrame(rows, columns=["score", "first_word", "last_word", "surprise"])

    return toxicity


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of a data set, learnt from four fifths of the labels."""
    documents = read(spark, folder, "documents")
    toxicity = scorer(documents, read(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity("text").alias("found"))
    return rows.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"))
