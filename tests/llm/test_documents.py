"""Operators on single documents: tokens, licenses, shards, benchmark items."""

import base64
import os
import random
from collections import Counter

import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablesync.llm import byte_pairs, decontamination, licenses, shards, token_counts
from tablesync.llm.notices import CLAUSES

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "byte_bpe_50k.json")
#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def random_texts(count):
    choice = random.Random(5)
    return ["".join(choice.choices("ab1 \n\t'  '!.sdtmrevl é漢\0🎉", k=choice.randrange(30))) for _ in range(count)]


def test_tokens_equal_the_library_and_decode_to_the_text():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pairs, texts = byte_pairs.byte_pairs(RANKS), ["", "don't we'll 'tis", "a" * 3000, *random_texts(5000)]
    for text, ids in zip(texts, pairs.encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text), text
        assert pairs.decode(ids, pairs.offsets(ids)) == text.encode()


def test_different_pieces_with_equal_hashes_keep_their_tokens(spark):
    letters = "a"
    while len(letters) < 2048:  # a sequence and its mirror, which polynomial hashes cannot tell apart
        letters += letters.translate(str.maketrans("ab", "ba"))
    texts = [letters, letters.translate(str.maketrans("ab", "ba")), letters, "a b"]
    pairs = byte_pairs.byte_pairs(RANKS)
    assert [x.tolist() for x in pairs.encode(texts)] == [pairs.merge(t) for t in texts[:3]] + [pairs.merge("a") + pairs.merge(" b")]
    assert [pairs.decode(x, pairs.offsets(x)).decode() for x in pairs.encode(texts)] == texts


def test_round_trip_keeps_large_ids_beside_a_missing_one(spark):
    ids = [2**60 + 1, None, 2**60 + 3]
    documents = spark.createDataFrame([(i, "x") for i in ids], "doc_id long, text string").coalesce(1)
    assert [r.doc_id for r in byte_pairs.round_trip(documents, RANKS).collect()] == ids


def test_round_trip_of_odd_documents(spark, odd_documents, no_documents):
    rows = byte_pairs.round_trip(odd_documents, RANKS).collect()
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in rows) == Counter((r.doc_id, r.text or "") for r in odd_documents.collect())
    both = odd_documents.select("text", byte_pairs.encoder(RANKS)("text").alias("t"))
    both = both.select("text", byte_pairs.decoder(RANKS)("t.ids", "t.offsets").alias("decoded")).collect()
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in both)
    assert byte_pairs.round_trip(no_documents, RANKS).count() == 0


def test_counts_come_from_the_cache_when_known(spark, tmp_path, odd_documents, no_documents):
    cache = str(tmp_path / "cache")
    library = Tokenizer.from_file(VOCABULARY)
    texts = ["<|endoftext|> a", "<|endoftext|><|endoftext|>", *random_texts(300)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for _ in range(2):
        found = {r.doc_id: r.n_tokens for r in token_counts.token_counts(documents, VOCABULARY, cache).collect()}
        assert found == {i: len(x.ids) for i, x in enumerate(library.encode_batch(texts, add_special_tokens=False))}
        assert spark.read.parquet(cache).count() == len(set(texts))
    assert token_counts.token_counts(odd_documents, VOCABULARY, cache).count() == 8
    assert token_counts.token_counts(no_documents, VOCABULARY, cache).count() == 0


def test_license_phrases_and_notices(spark, odd_documents, no_documents):
    # Made-up documents; the third quotes a notice with one word left out.
    rows = [(1, "The MIT License, not the Apache-License"), (2, "mit. license? MIT"), (3, "x Permission is hereby granted, free of charge, to any obtaining a copy of this software"), (4, "permission granted")]
    found = licenses.license_labels(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found] == [
        (7, 2, 1, 5, "apache,mit", "apache,mit"),
        (3, 1, 0, 0, "mit", "mit"),
        (16, 0, None, None, "", "mit"),
        (2, 0, None, None, "", ""),
    ]
    assert licenses.license_labels(odd_documents).count() == 8 and licenses.license_labels(no_documents).count() == 0


def test_license_clauses_are_verified(spark):
    # Made-up documents around clauses of real licenses.
    mit, bsd = CLAUSES["mit"], CLAUSES["bsd"]
    changed = bsd[4].replace("contributors", "authors").replace("particular", "special")
    texts = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "cc-by-nc-nd",
        "Visits are permitted provided that the following conditions are met: no dogs.": "",
        f"{CLAUSES['boost'][1]} {CLAUSES['boost'][2]}": "boost",
        f"Notes. {mit[0]} (the \"Software\"), {mit[1]}, and so on. {mit[2]}": "mit",
        changed: "bsd",
        f"{mit[2]} {bsd[0]}": "bsd,mit",
        "Licensed under CC BY-SA 4.0. " + "All rights reserved. " * 2000: "all-rights-reserved,cc-by-sa",
        " ".join(reversed(bsd[0].split())): "",
        **{clause: f"gpl,{label}" if label == "lgpl" else label for label, clauses in CLAUSES.items() for clause in clauses},
        **{clause: "agpl,gpl" for clause in CLAUSES["agpl"]},
    }
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.license_labels(documents).collect()}
    assert [(text, found[i]) for i, text in enumerate(texts)] == list(texts.items())


def test_small_sources_are_spread_over_all_shards(spark):
    rows = spark.range(4800).selectExpr("id AS doc_id", "'x' AS text", "if(id % 2 = 0, 'large', concat('s', id)) AS source")
    found = shards.mixed_shards(rows, 24).join(rows, "doc_id").groupBy("shard").agg(F.count_if(F.col("source") == "large"), F.count("*")).collect()
    assert all(total == 200 and 70 <= large <= 130 for _, large, total in found)


def test_shards_are_even_and_hold_every_source(spark, tmp_path, odd_documents, no_documents):
    rows = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', int(id % 50)) AS text", "if(id % 3 = 0, 'hot', concat('s', id % 5)) AS source")
    found = shards.mixed_shards(rows, 7, seed=3).join(rows.select("doc_id", "source"), "doc_id").collect()
    sizes = Counter(r.shard for r in found)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}
    for source in {r.source for r in found}:
        held = Counter(r.shard for r in found if r.source == source)
        assert max(held.values()) - min(held[s] for s in range(7)) <= 2
    written = str(tmp_path / "shards")
    shards.write_shards(rows.withColumn("slot", F.lit("x")), shards.mixed_shards(rows, 7, seed=3), written)
    assert Counter(r.shard for r in spark.read.parquet(written).collect()) == sizes
    assert shards.mixed_shards(odd_documents, 3).count() == 8 and shards.mixed_shards(no_documents, 3).count() == 0


def test_benchmark_items_are_found_and_others_left(spark, odd_documents, no_documents):
    choice = random.Random(9)
    words = ["".join(choice.choices("abcdefgh", k=5)) for _ in range(400)]
    items = [" ".join(choice.choices(words, k=choice.randrange(8, 90))) for _ in range(60)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, ""), (99, None)], "item_id long, text string")
    text = lambda n: " ".join(choice.choices(words, k=n))
    rows = [(i, f"{text(150)}. {item.upper()} {text(70)}") for i, item in enumerate(items)]
    rows += [(100 + i, f"{text(50)} {' '.join(item.split()[: len(item.split()) // 3])} {text(50)}") for i, item in enumerate(items)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.repeated_items(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(60)}
    assert decontamination.without_repeated_items(documents, benchmark).count() == 60
    assert decontamination.repeated_items(documents, benchmark.limit(0)).count() == 0
    assert decontamination.without_repeated_items(odd_documents, benchmark).columns == odd_documents.columns
    assert decontamination.repeated_items(no_documents, benchmark).count() == 0


def test_long_benchmark_items_are_found(spark):
    # Made-up texts: each item is repeated once word for word and once with every twelfth word replaced.
    choice = random.Random(10)
    words = ["".join(choice.choices("abcdefgh", k=5)) for _ in range(4000)]
    items = [choice.choices(words, k=length) for length in (65, 200, 320, 500, 2000)]
    copies = items + [["new" if i % 12 == 5 else word for i, word in enumerate(item)] for item in items]
    rows = [(i, " ".join(choice.choices(words, k=45) + copy + choice.choices(words, k=70))) for i, copy in enumerate(copies)]
    rows += [(10 + i, " ".join(item[: len(item) // 2])) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.repeated_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i % 5) for i in range(10)]
