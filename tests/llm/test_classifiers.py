"""Trained classifiers on documents and addresses that they have not seen."""

import time

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tablesync.llm import language_id, toxicity, url_filter
from tablesync.llm.tables import read


def test_languages(spark, sf001, odd_documents, no_documents):
    found = language_id.document_languages(spark, sf001).join(read(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert found.where("rejected").isEmpty()
    language = language_id.classifier(read(spark, sf001, "documents"))
    odd = {r.text: r.found for r in odd_documents.select("text", language("text").alias("found")).collect()}
    assert odd[None].lang == odd[""].lang == "und" and odd[""].rejected
    assert language_id.classifier(no_documents) and odd_documents.select(language_id.classifier(no_documents)("text")["lang"]).distinct().count() == 1


def test_language_of_mostly_copies_is_learnt(spark, monkeypatch):
    # Made-up sentences: nearly all texts of one language are copies of a single page.
    monkeypatch.setattr(language_id, "TRAINING_DOCUMENTS", 40)
    copies = spark.range(20_000).selectExpr("'der Hund und die Katze schlafen' AS text", "'de' AS lang")
    others = spark.range(20).selectExpr("concat('wir gehen heute durch den Wald ', repeat('und weiter ', int(id))) AS text", "'de' AS lang")
    english = spark.range(20).selectExpr("concat('we are walking through the forest ', repeat('and further ', int(id))) AS text", "'en' AS lang")
    language = language_id.classifier(copies.union(others).union(english))
    assert {r[0] for r in others.select(language("text")["lang"]).collect()} == {"de"}


def test_toxicity(spark, sf001, odd_documents, no_documents):
    labels = read(spark, sf001, "labels")
    found = toxicity.document_toxicity(spark, sf001).join(labels, "doc_id")
    right = found.where("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    assert dict(map(tuple, right))[1] > 0.5 and dict(map(tuple, right))[0] < 0.05
    scorer = toxicity.scorer(no_documents, labels)
    assert {r[0] for r in odd_documents.select(scorer("text")["score"]).collect()} == {0.0}


def test_passages_are_maximal():
    # Sums from each start: the middle is joined over a small dip, not over a large one.
    assert toxicity.top_passages(np.array([2.0, -1.0, 3.0, -9.0, 1.0])) == [(0, 3, 4.0), (4, 5, 1.0)]
    assert toxicity.top_passages(np.array([-1.0, -2.0])) == [] and toxicity.top_passages(np.zeros(0)) == []


def _best_first(weights, first, end):
    """The maximal passages by definition: the highest sum, then those to its left and right."""
    sums = [(weights[a:b].sum(), a, b) for a in range(first, end) for b in range(a + 1, end + 1)]
    total, a, b = max(sums, default=(0, 0, 0))
    return [*_best_first(weights, first, a), (a, b), *_best_first(weights, b, end)] if total > 0 else []


def test_passages_equal_their_definition():
    random = np.random.default_rng(1)
    for length in range(300):
        weights = random.normal(-0.2, 1, length % 15)
        assert [(a, b) for a, b, _ in toxicity.top_passages(weights)] == _best_first(weights, 0, len(weights))


def test_passage_search_is_linear():
    start = time.perf_counter()
    for dip in (-3.0, -0.5):
        toxicity.top_passages(np.tile([2.0, dip, 1.0, dip], 50_000))
    assert time.perf_counter() - start < 10  # a quadratic search takes many minutes


def test_toxic_words_are_found_in_scripts_without_spaces_and_behind_equal_beginnings(spark):
    # Made-up sentences; the toxic ones hold one more word, which starts like a harmless one.
    harmless, toxic = "今日は天気がいいので散歩に行きます。", "今日は天気がいい馬鹿野郎ので散歩に行きます。"
    rows = [(i, f"{harmless * (i % 7 + 1)}{toxic * (i % 2)} interest{'ingly' if i % 4 else ''} {i}", i % 2) for i in range(400)]
    rows += [(1000 + i, f"we saw {i} comparab{'shame' if i % 2 else 'le'} houses", i % 2) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.scorer(documents, documents)
    unseen = [harmless * 50, harmless * 20 + toxic + harmless * 20, "many comparable trees", "many comparabshame trees"]
    found = spark.createDataFrame(list(enumerate(unseen)), "id int, text string").select("id", score("text")["score"]).collect()
    assert [chance >= 0.5 for _, chance in sorted(found)] == [False, True, False, True]


def test_urls(spark):
    urls = {
        "http://A.example.NET/x?y": ("a.example.net", "/x", "net/", "block"),
        "https://example.net/en/1#t": ("example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "http://b.org/fr/x": ("b.org", "/fr/x", "org/fr/", "allow"),
        "http://b.net?x://y/": ("b.net", "", None, None),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    for row, (host, path, rule, verdict) in zip(url_filter.judged(pages, url_filter.RULES).orderBy("page_id").collect(), urls.values(), strict=True):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict or (verdict is None and row["verdict"] in ("allow", "block"))
    assert url_filter.judged(pages.limit(0), url_filter.RULES).count() == 0


def test_url_classifier_on_unseen_urls(spark):
    # Made-up addresses: spam hosts are to be blocked. Metrics observed before must not keep the model from its tasks.
    spark.range(5).observe(Observation(), F.count("*").alias("rows")).collect()
    urls = spark.range(600).selectExpr("id AS page_id", "concat('http://', if(id % 2 = 0, 'casino', 'library'), id, '.test/', id * 7) AS url", "double(id % 2 = 0) AS label")
    found = url_filter.judged(urls.where("page_id >= 400"), {}, urls.where("page_id < 400")).join(urls, "page_id")
    assert found.where("(verdict = 'block') != (label = 1)").count() <= 4
