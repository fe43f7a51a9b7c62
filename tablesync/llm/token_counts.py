"""Token counts of documents, each distinct text counted once and remembered in a stored table."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.byte_pairs import BytePairs, text_blocks
from tablesync.llm.tables import new_folder, read

#: Name of the vocabulary in the tokenizer folder, and the length that ``over_limit`` reports.
VOCABULARY, LONGEST = "byte_bpe_50k.json", 512

Counter = Callable[[Sequence[str]], list[int]]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def _byte_level_counter(vocabulary: dict) -> Counter | None:
    """A counter for a plain byte-level vocabulary whose ids follow the order of its merges; else null."""
    pieces, model = vocabulary["pre_tokenizer"] or {}, vocabulary["model"]
    plain = pieces.get("type") == "ByteLevel" and pieces.get("use_regex", True) and not pieces.get("add_prefix_space", True)
    merged = [x if isinstance(x, str) else " ".join(x) for x in model.get("merges", ())]
    ids = [model["vocab"].get(x.replace(" ", "")) for x in merged]
    added = vocabulary["added_tokens"]
    simple = not any(x["single_word"] or x["lstrip"] or x["rstrip"] or x["normalized"] for x in added)
    if not plain or vocabulary["normalizer"] or model["type"] != "BPE" or ids != list(range(256, 256 + len(ids))) or not simple:
        return None
    letters, special = _byte_letters(), [x["content"] for x in added]
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    pairs = BytePairs(ranks)
    between = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def count(texts: Sequence[str]) -> list[int]:
        parts = [between.split(text) for text in texts]
        flat = [part for text in parts for part in text]
        sizes = iter([len(ids) for block in text_blocks(flat) for ids in pairs.encode(block)])
        return [sum(next(sizes) for _ in text) + len(text) - 1 for text in parts]

    return count


@lru_cache(2)
def counter(path: str) -> Counter:
    """Counts of tokens as the tokenizer's own library gives them, without tokens around the text."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in model.encode(list(texts), num_threads=1)]
    with open(path, encoding="utf-8") as file:
        fast = _byte_level_counter(json.load(file))
    if fast:
        return fast
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch(list(texts), add_special_tokens=False)]


def token_counts(documents: DataFrame, path: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document; a null text counts as empty.

    ``path`` names the tokenizer's file, ``cache`` a folder of counts by digest of text and
    tokenizer, which is made if missing. Only texts that it lacks are counted, each once,
    and then added. Two jobs that add the same text at once do no harm. Other columns of
    ``documents`` are ignored, and repeated rows are all returned.
    """
    spark = documents.sparkSession
    with open(path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    spark.createDataFrame([], "digest string, n_tokens long, tokenizer string").write.mode("ignore").parquet(cache)

    def known() -> DataFrame:
        stored = spark.read.parquet(cache).where(F.col("tokenizer") == version)
        return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"digest": part["digest"], "n_tokens": counter(path)(part["text"])})

    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("digest"))
    missing = texts.join(known(), "digest", "left_anti").groupBy("digest").agg(F.first("text").alias("text"))
    new = missing.mapInPandas(counted, "digest string, n_tokens long").withColumn("tokenizer", F.lit(version))
    new.write.mode("append").parquet(cache)
    rows = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
    return rows.join(known(), "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents of a data set, starting from an empty cache."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counts = token_counts(read(spark, folder, "documents"), path, new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONGEST)
