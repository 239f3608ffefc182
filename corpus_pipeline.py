"""Prepares a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  All but the last return the columns of
``docs``.  ``folder`` holds the other tables that a stage needs.  Every stage returns an empty table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airseries.llm import contamination, language, lines, near_copies, sentencepiece
from airseries.session import new_work_dir
from airseries.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language is recognised, learned from the labelled ones.

    Null texts and texts without letters go.  Repeated rows are judged alike; without labelled texts nothing is recognised.
    """
    found = language.identify(docs, language.train(docs), keep=docs.columns)
    return found.where("not rejected").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete repeated runs of lines, and documents of which nothing else is left.

    The copy in the smallest ``doc_id`` stays.  An edited copy of a document keeps only the lines that differ.
    """
    cut = lines.delete_repeated_lines(docs).where("lines_deleted = 0 or trim(text) != ''")
    return cut.withColumn("n_chars", F.when(F.col("lines_deleted") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest ``doc_id``.

    Null texts and rows without an id are alone and stay; rows repeated under one id stay or go together.
    """
    return docs.join(near_copies.near_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage, also with small edits.  Null and empty texts hold none."""
    found = contamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document; a null text has none."""
    return sentencepiece.encode_pieces(docs)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents.  Each result is written to the shared work folder and read again."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        out = new_work_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
