"""Near-duplicate documents and vectors against all pairs compared one by one."""

import random
import time

import numpy as np
import pytest

from tablesync.llm import near_duplicates, vector_duplicates
from tablesync.llm.components import connected_components


def components(count, linked):
    """The smallest position that each one can reach."""
    group = list(range(count))
    for a in range(count):
        for b in range(a):
            if linked(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 150)}}


@pytest.mark.parametrize(("task_shingles", "exact"), [(near_duplicates.TASK_SHINGLES, False), (400, False), (400, True)])
def test_documents_against_all_pairs(spark, monkeypatch, task_shingles, exact):
    monkeypatch.setattr(near_duplicates, "TASK_SHINGLES", task_shingles)
    choice, texts = random.Random(2), []
    shared = " ".join(f"quoted{i}" for i in range(40))
    for length in (3, 5, 8, 9, 12, 30, 80, 200):
        base = [f"w{choice.randrange(9999)}" for _ in range(length)]
        for _ in range(12):
            words = list(base)
            for _ in range(choice.randrange(4)):
                words[choice.randrange(len(words))] = f"n{choice.randrange(99)}"
            texts.append(" ".join(words[: choice.randrange(length - 2, length + 1)]) + (f"\n{shared}" if length == 200 else ""))

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    sets = [shingles(t) for t in texts]
    expected = components(len(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    documents = spark.createDataFrame([(i, t.upper() if i % 2 else t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(documents, exact).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), c) for s, c in zip(sets, expected, strict=True)]
    assert near_duplicates.without_near_duplicates(documents).count() == len(set(expected))


@pytest.mark.parametrize("others", [2, 3, 20, 500])
def test_exact_keys_meet_where_all_differences_come_first(others):
    # Every third shingle in hash order differs until all differences are used up.
    union = np.arange(5 * others, dtype=np.uint64) * np.uint64(10**15)
    different = np.isin(np.arange(5 * others), np.arange(others) * 3 + 2)
    for first, second in ((union, union[~different]), (union[~different], union)):
        shared = np.intersect1d(near_duplicates._keys(first, True), near_duplicates._keys(second, True))
        assert len(shared) and (others < 30 or not np.intersect1d(near_duplicates._keys(first, False), near_duplicates._keys(second, False)).size)


def test_odd_documents(odd_documents, no_documents):
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(odd_documents).collect()}
    assert found == {(1, 0, 1), (2, 0, 2), (3, 0, 3), (None, 2, 5), (5, 2, 5), (5, 1, 5), (6, 1, 6)}
    left = near_duplicates.without_near_duplicates(odd_documents)
    assert left.count() == 7 and near_duplicates.without_near_duplicates(odd_documents.selectExpr("*", "1 AS _id", "2 AS _hash")).count() == 7
    assert left.columns == odd_documents.columns and near_duplicates.without_near_duplicates(no_documents).count() == 0


def test_large_ids_stay_exact_beside_a_missing_one(spark):
    rows = [(2**60 + i, f"text number {i}") for i in (1, 3, 5)] + [(None, "no id")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = near_duplicates.near_duplicates(documents).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i) for i, _ in rows}


def test_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CELL_VECTORS", 20)
    random_numbers = np.random.default_rng(4)
    vectors = random_numbers.standard_normal((160, 12))
    vectors[60:] = vectors[random_numbers.integers(0, 12, 100)] + random_numbers.standard_normal((100, 12)) * 0.25
    vectors[150:] = vectors[60]
    labels = [int(i % 2) for i in range(160)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)
    rows = [(i, v.tolist(), label, True) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    # Made-up vectors that are linked with nothing.
    odd = [None, [], [0.0] * 12, [1.0, None], [float("nan")] * 12, [float("inf")] * 12]
    rows += [(200 + i, v, 1, True) for i, v in enumerate(odd)] + [(300, vectors[0].tolist(), None, True)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, kept boolean")
    found = vector_duplicates.vector_groups(table).orderBy("vec_id").collect()
    expected = components(160, lambda a, b: links[a, b])
    assert [(r.n_links, r.component_id) for r in found[:160]] == list(zip(links.sum(1) - 1, expected, strict=True))
    assert all(r.n_links == 0 and r.component_id == r.vec_id and r.kept for r in found[160:])
    assert vector_duplicates.vector_groups(table.limit(0)).count() == 0


def test_many_alike_documents_without_links_are_searched_fast():
    choice = np.random.default_rng(3)
    common = choice.integers(1, 2**63, 150, dtype=np.uint64)
    sets = [np.unique(np.r_[common[choice.random(150) < 0.87], choice.integers(1, 2**63, 20, dtype=np.uint64)]) for _ in range(1500)]
    sets += sets[:2]
    start = time.process_time()
    groups = near_duplicates.linked_groups(sets).tolist()
    assert time.process_time() - start < 10
    assert groups == [*range(1500), 0, 1]
