"""Fill-in-the-middle texts against a plain version, one text at a time."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tablesync.llm.fill_in_middle import fill_in_middle, original


def expected(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, plain, order = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return len(units), "plain", None, None, text
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_the_plain_version_and_can_be_restored(spark):
    choice = random.Random(4)
    texts = ["".join(choice.choices("abZ <>PSM\n\r\té漢🎉\0.$\\", k=choice.randrange(60))) for _ in range(2000)]
    texts += ["<P>", "a<S>b", "x" * 100_000, "é漢 " * 50_000, "\n", "a\n"]
    documents = spark.createDataFrame(list(enumerate(texts, 1 << 60)), "doc_id long, text string").repartition(3)
    rows = fill_in_middle(documents).withColumn("text", original(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id - (1 << 60)]
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text)
        assert r.text == text


def test_odd_documents(odd_documents, no_documents):
    rows = fill_in_middle(odd_documents).collect()
    found = sorted((str(r.doc_id), r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows)
    assert found == sorted((str(r.doc_id), *expected(r.doc_id, r.text)) for r in odd_documents.collect())
    assert fill_in_middle(no_documents).count() == 0
    assert fill_in_middle(odd_documents, plain_percent=100).where("form != 'plain'").count() == 0
