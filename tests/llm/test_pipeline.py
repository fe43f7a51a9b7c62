"""The whole way from raw documents to tokens, with planted documents that have to go."""

from pyspark.sql import functions as F

import corpus_pipeline
from tablesync.llm.tables import read


def test_planted_documents_are_dropped_and_others_keep_their_text(spark, sf0001, tmp_path):
    documents, labels, benchmark = (read(spark, sf0001, table) for table in ("documents", "labels", "benchmark"))
    harmless = documents.join(labels.where("toxic = 0"), "doc_id", "left_semi").where("lang = 'en' AND length(text) > 300")
    first, second = harmless.orderBy("doc_id").limit(2).collect()
    item = benchmark.orderBy(F.length("text").desc(), "item_id").first()["text"]
    planted = [
        {**first.asDict(), "doc_id": 10**9},  # a copy
        {**second.asDict(), "doc_id": 10**9 + 1, "text": f"{second.text} {item}"},  # holds a benchmark item
        {**first.asDict(), "doc_id": 10**9 + 2, "text": None},
    ]
    changed = documents.union(spark.createDataFrame(planted, documents.schema))
    for name, table in {"documents": changed, "labels": labels, "benchmark": benchmark}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.doc_id: (r.text, r.n_tokens) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not found.keys() & {10**9 + 1, 10**9 + 2} and len(found.keys() & {first.doc_id, 10**9}) <= 1
    texts = {r.doc_id: r.text for r in changed.collect()}
    assert len(found) > len(texts) / 2 and all(text == texts[i] and tokens > 0 for i, (text, tokens) in found.items())
