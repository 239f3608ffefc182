"""Ready-made jobs over a folder of text tables, one function ``job(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airseries.llm import chat, contamination, embeddings, language, lines, near_copies, pseudonyms, quality, repeats, sentencepiece, tokens, whitening
from airseries.sources.tables import read_table


def held_out() -> Column:
    """Whether a document is kept for testing classifiers: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, also with small edits, and which."""
    return contamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Counts and digests of all conversations, read back from their formatted texts."""
    return chat.conversation_digests(chat.format_conversations(conversations))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and which exceed 512 tokens."""
    return tokens.token_counts(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; the held-out ones were not learned from."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.where(~held_out()))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, checked by decoding them."""
    return sentencepiece.encode_pieces(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat longer runs of earlier ones."""
    return lines.delete_repeated_lines(read_table(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.95."""
    return embeddings.near_vectors(read_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; the held-out ones were not learned from."""
    docs = read_table(spark, folder, "documents")
    model = quality.train(docs, read_table(spark, folder, "labels").where(~held_out()))
    return quality.score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return near_copies.near_groups(read_table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, under the key set as ``spark.airseries.pseudonymKey``.

    Without that setting a fixed key is used, which anyone can undo; set a secret one for real data.
    """
    key = spark.conf.get("spark.airseries.pseudonymKey", "not secret")
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), key)


def documents_without_long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when all strings of 400 bytes that occur elsewhere are removed: counts and a digest."""
    out = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
