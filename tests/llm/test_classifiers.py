"""Held-out accuracy of the classifiers, and their treatment of odd texts."""

from airseries.llm import language, quality
from airseries.llm.queries import document_languages, document_quality
from airseries.sources.tables import read_table
from pyspark.sql import functions as F


def test_languages_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null")
    right, kept = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg((~F.col("rejected")).cast("int"))).first()
    assert right > 0.98 and kept > 0.98


def test_quality_of_held_out_documents(spark, sf001):
    found = document_quality(spark, sf001).where("held_out").join(read_table(spark, sf001, "labels"), "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (3, "12 !?", "x"), (4, "\0the and", "x")], "doc_id long, text string, score string")
    got = language.identify(odd, language.train(docs, sample=300, epochs=4), keep=["doc_id", "text"]).collect()
    assert [(r.doc_id, r.lang_pred, r.score, r.rejected) for r in got[:4]] == [(i, "und", 0.0, True) for i in (1, 2, 3, 3)]
    assert got[4].lang_pred != "und"
    model = quality.train(docs, read_table(spark, sf001, "labels"), sample=200, epochs=3)
    scores = quality.score_quality(odd, model).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    assert quality.score_quality(odd.where("false"), model).count() == 0


def test_tables_without_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    got = language.identify(docs, language.train(docs)).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in got] == [("und", 0.0, True)] * 2
    assert language.identify(docs.where("false"), language.train(docs.where("false"))).count() == 0
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert {round(r.score, 3) for r in quality.score_quality(docs, quality.train(docs, labels)).collect()} == {0.75}
    assert {r.score for r in quality.score_quality(docs, quality.train(docs, labels.where("false"))).collect()} == {0.5}


def test_rare_scripts_have_letters(spark):
    rare = "".join(map(chr, range(0x20000, 0x20020)))
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([(rare, "rare"), ("the words of it", "plain")] * 20)], "doc_id long, text string, lang string")
    got = language.identify(docs, language.train(docs)).collect()
    assert {r.lang_pred for r in got if r.doc_id % 2 == 0} == {"rare"}
