"""Collocations against a plain version that counts every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tablesync.llm import collocations as module
from tablesync.llm.collocations import collocations


def expected(rows, least, best):
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            for length in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    for lang, f in counts.items():
        n = sum(v for k, v in f.items() if len(k) == 1)
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {p[i:j] for p in candidates for i in range(5) for j in range(i + 2, len(p) + 1) if p[i:j] != p and f[p] >= f[p[i:j]]}
        scored = []
        for p in set(candidates) - inside:
            cuts = [(1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n, -score


def random_rows(seed):
    choice = random.Random(seed)
    common = [f"w{i}" for i in range(12)] + ["é", "漢字", "A", "a"]
    phrases = [choice.choices([f"R{i}" for i in range(40)] + common, k=choice.randrange(2, 8)) for _ in range(30)]
    for i in range(400):
        words = []
        for _ in range(choice.randrange(12)):
            words += choice.choice(phrases) if choice.random() < 0.4 else choice.choices(common, k=3)
            words += choice.choice([[], [], [","], ["\n"], ["x.y"]])
        yield choice.choice([" ", "  ", " \t"]).join(words), choice.choice(["en", "en", "fr", None])


@pytest.mark.parametrize(("bits", "least", "best"), [(24, 5, 40), (10, 3, 15), (24, 4, 100_000)])
def test_phrases_equal_the_plain_version(spark, monkeypatch, bits, least, best):
    monkeypatch.setattr(module, "TABLE_BITS", bits)
    rows = list(random_rows(bits + least))
    documents = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    found = [tuple(r) for r in collocations(documents, least, best).collect()]
    assert sorted(found) == sorted(expected(rows, least, best)) and found


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 10**14 + 7, 10**15 + 11, 10**15 - 1, 10**14 + 9
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert row.select(module._score(row.a, row.n, row.l, row.r)).first()[0] == 1000 * a * n // (left * right)


def test_odd_documents(odd_documents, no_documents):
    rows = [(r.text, r.lang) for r in odd_documents.collect()]
    found = [tuple(r) for r in collocations(odd_documents, 2).collect()]
    assert sorted(found) == sorted(expected(rows, 2, 2000)) and found
    assert collocations(no_documents).collect() == []
