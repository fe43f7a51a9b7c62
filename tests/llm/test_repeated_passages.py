"""Removal of repeated passages against a plain version that compares all windows."""

import random

import pytest

from tablesync.llm import repeated_passages
from tablesync.llm.repeated_passages import SuffixAutomaton, without_repeated_passages


def expected(rows):
    """(id, words, removed words, text left) of every row, by a table of all windows."""
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - 49 if doc_id is not None else 0):
            window = tuple(words[i : i + 50])
            first[window] = min(doc_id, first.get(window, doc_id))
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 49 if doc_id is not None else 0):
            if first[tuple(words[i : i + 50])] < doc_id:
                gone.update(range(i, i + 50))
        yield str(doc_id), len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def found(documents):
    return [(str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(documents).collect()]


@pytest.mark.parametrize("task_documents", [2000, 3])
def test_removed_words_equal_the_plain_version(spark, monkeypatch, task_documents):
    monkeypatch.setattr(repeated_passages, "TASK_DOCUMENTS", task_documents)
    choice = random.Random(task_documents)
    passages = [choice.choices(["Ab", "ab", "é", "漢", "x,", "y"], k=k) for k in (48, 49, 50, 51, 60, 75, 76, 130, 400)]
    passages.append(["again"] * 90)  # a text that repeats itself
    rows = []
    for i in range(150):  # a third of the texts are near copies of one, the others quote parts of passages
        words = list(passages[-2]) if i % 3 == 0 else []
        for _ in range(choice.randrange(3)):
            passage = choice.choice(passages)
            start = choice.randrange(len(passage) // 3)
            words += [f"own{choice.randrange(10**6)}" for _ in range(choice.randrange(30))] + passage[start:]
        for _ in range(choice.randrange(3) if words else 0):
            words[choice.randrange(len(words))] = choice.choice(["p", "q"])
        rows.append(((1 << 60) + i * 7 % 150, choice.choice([" ", "\t\n "]).join(words)))
    rows += [rows[3], (rows[3][0], rows[6][1]), (None, rows[0][1]), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(found(documents)) == sorted(expected(rows))


def test_passages_in_other_case_are_not_repeated(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (2, text.upper()), (3, text.replace("word30", "Word30")), (4, text)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r[2] for r in sorted(found(documents))] == [0, 0, 0, 60]
    assert sorted(found(documents)) == sorted(expected(rows))


def test_odd_documents(odd_documents, no_documents):
    assert sorted(found(odd_documents)) == sorted(expected([(r.doc_id, r.text) for r in odd_documents.collect()]))
    assert found(no_documents) == []


def test_automaton_finds_the_longest_match_at_each_word():
    choice = random.Random(1)
    texts = [choice.choices(range(3), k=60) for _ in range(5)]
    automaton = SuffixAutomaton()
    for text in texts:
        automaton.add(text)
    held = {tuple(t[i:j]) for t in texts for i in range(61) for j in range(i, 61)}
    query = choice.choices(range(4), k=300)
    longest = [max(n for n in range(i + 2) if tuple(query[i + 1 - n : i + 1]) in held) for i in range(300)]
    assert automaton.matches(query) == longest
