"""The corpus pipeline on a small table made up for this test."""

import corpus_pipeline
from airseries.sources.tables import read_table
from pyspark.sql import functions as F


def test_stages_clean_a_small_corpus(spark, sf0001, tmp_path):
    docs = read_table(spark, sf0001, "documents")
    benchmark = read_table(spark, sf0001, "benchmark")
    passage = benchmark.where(F.length("text") > 100).first().text
    # Of a text in one line, an edited copy is whole when near copies are sought.
    clean = docs.where("n_chars > 400 and lang = 'en' and not contains(text, '\\n')").orderBy("doc_id").first()
    added = [(10**9, clean.text + " copy"), (10**9 + 1, passage + " " + clean.text[::-1]), (10**9 + 2, None), (10**9 + 3, "12 34 56")]
    more = spark.createDataFrame(added, "doc_id long, text string")
    folder = str(tmp_path)
    docs.unionByName(more, allowMissingColumns=True).write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert clean.doc_id in kept
    assert not kept & {i for i, _ in added}
    assert len(kept) > docs.count() / 2


def test_stages_accept_an_empty_table(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").where("false")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf0001)
        assert out.count() == 0, name
        assert name == "pieces" or out.columns == docs.columns
