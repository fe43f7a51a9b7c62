"""Language of a text by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.byte_pairs import LETTER, code_point_classes, text_blocks
from tablesync.llm.tables import read

#: Hashed features; n-grams have one to three letters.
FEATURES, LONGEST_GRAM = 4096, 3
#: Labelled documents that the centroids are fitted on, dealt evenly to the languages.
TRAINING_DOCUMENTS = 4000
#: Centroids of a language, and the turns that place them.
CENTROIDS, TURNS = 4, 10
#: Least share of a language's texts near a centroid; a smaller cluster is taken for mislabelled texts.
LEAST_SHARE = 0.1
#: A text is rejected when its nearest centroid is less similar than this share of what a
#: hundredth of the training texts of that language fall below.
REJECTED_SHARE = 0.25
#: Texts handled at once.
TEXTS = 512

RESULT = "lang string, similarity double, rejected boolean"


def gram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed letter n-grams, a row for each text; everything but letters reads as one gap."""
    points = np.frombuffer("\0".join(["", *texts, ""]).lower().encode("utf-32-le"), np.uint32)
    owners = np.cumsum(points == 0) - 1
    letters = code_point_classes()[points] == LETTER
    kept = letters | np.append(True, letters[:-1])
    points, owners = np.where(letters, points, 0)[kept].astype(np.uint64), owners[kept]
    found = np.zeros(len(texts) * FEATURES, np.float32)
    grams = np.zeros(len(points), np.uint64)
    for size in range(LONGEST_GRAM):
        grams = grams[: len(points) - size] * np.uint64(0x100000001B3) + points[size:] + np.uint64(1)
        inside = points[size:] > 0 if size == 0 else owners[: len(grams)] == owners[size:]
        slots = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURES.bit_length() + 1)
        places = owners[: len(grams)][inside] * FEATURES + slots[inside].astype(np.int64)
        found += np.bincount(places, minlength=len(found))[: len(found)]
    return found.reshape(len(texts), FEATURES)


def _counted(texts: pd.Series) -> Iterator[np.ndarray]:
    for block in text_blocks(texts):
        for i in range(0, len(block), TEXTS):
            yield gram_counts([x.replace("\0", " ") for x in block[i : i + TEXTS]])


def _directions(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Unit vectors of damped counts times rarity; all zero for a text without letters."""
    weights = np.sqrt(counts) * rarity
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)


def _rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature over all texts."""

    def present(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, found = 0, np.zeros(FEATURES, np.int64)
        for part in parts:
            for counts in _counted(part["text"]):
                total += len(counts)
                found += (counts > 0).sum(axis=0)
        yield pd.DataFrame({"feature": range(-1, FEATURES), "texts": [total, *found]})

    sums = texts.select("text").mapInPandas(present, "feature int, texts long").groupBy("feature").sum("texts").toPandas()
    found = np.zeros(FEATURES + 1)
    found[sums.iloc[:, 0] + 1] = sums.iloc[:, 1]
    return (np.log((1 + found[0]) / (1 + found[1:])) + 1).astype(np.float32)


def _centroids(vectors: np.ndarray) -> np.ndarray:
    """Unit centres of the vectors by spherical k-means from mutually distant starts, without small clusters."""
    centres = vectors[:1]
    while len(centres) < min(CENTROIDS, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(TURNS):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.array([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    near = np.bincount((vectors @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[near >= LEAST_SHARE * len(vectors)]


def classifier(labelled: DataFrame) -> Callable[[Column], Column]:
    """A column function from text to ``lang``, ``similarity`` (0 to 1) and ``rejected``.

    ``labelled`` needs ``text`` and ``lang``. Rarity is taken over all its rows, centroids
    from about ``TRAINING_DOCUMENTS`` distinct texts, chosen by hash. A text that is null or has no letter gives
    ``und``, similarity 0, and is rejected. So is a text that is far from every centroid,
    though its nearest language is returned. Without labelled texts everything is ``und``.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    distinct = labelled.select("lang", F.xxhash64("text")).distinct()
    sizes = {row["lang"]: row["count"] for row in distinct.groupBy("lang").count().collect()}
    rarity = _rarity(labelled)
    quota = TRAINING_DOCUMENTS / max(len(sizes), 1)

    def vectors(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [x for counts in _counted(part["text"]) for x in _directions(counts, rarity)]
            yield pd.DataFrame({"lang": part["lang"], "vector": [x.tobytes() for x in rows]})

    names, centres, least = [], [np.zeros((0, FEATURES), np.float32)], []
    if sizes:
        share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, quota / n)))[F.col("lang")]
        chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
        sample = chosen.mapInPandas(vectors, "lang string, vector binary").toPandas()
        for lang, rows in sample.groupby("lang"):
            known = np.array([np.frombuffer(x, np.float32) for x in rows["vector"]])
            if len(known := known[known.any(axis=1)]):
                centres.append(_centroids(known))
                names += [lang] * len(centres[-1])
                least += [REJECTED_SHARE * np.quantile((known @ centres[-1].T).max(axis=1), 0.01)] * len(centres[-1])
    model = np.vstack(centres).T.astype(np.float32), np.array([*names, "und"], object), np.array([*least, np.inf])

    @F.pandas_udf(RESULT)
    def language(texts: pd.Series) -> pd.DataFrame:
        centres, names, least = model
        nearest, similarity = [], []
        for counts in _counted(texts):
            cosines = np.hstack([_directions(counts, rarity) @ centres, np.zeros((len(counts), 1), np.float32)])
            nearest.append(np.where(counts.any(axis=1), cosines.argmax(axis=1), len(names) - 1))
            similarity.append(cosines[np.arange(len(counts)), nearest[-1]])
        nearest, similarity = np.concatenate([[], *nearest]).astype(int), np.concatenate([[], *similarity])
        return pd.DataFrame({"lang": names[nearest], "similarity": similarity.clip(0, 1), "rejected": similarity < least[nearest]})

    return language


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: every fifth by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of a data set, learnt from four fifths of them."""
    documents = read(spark, folder, "documents")
    language = classifier(documents.where(~held_out(F.col("doc_id"))))
    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language("text").alias("found"))
    found = [F.col("found.lang").alias("lang_pred"), F.col("found.similarity").alias("score"), "found.rejected"]
    return rows.select("doc_id", "held_out", *found)
