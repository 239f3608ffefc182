"""Language identification learned from labelled texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airseries.llm.batches import by_bytes
from airseries.llm.ngrams import code_points, labelled_sample, letters, ngram_buckets
from airseries.session import ensure_on_executors

ORDERS = (1, 2, 3)
BATCH_BYTES = 1 << 20


def subwords(texts: list[str | None], buckets: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the letter n-grams at each position, one array per order; text starts; whether texts have letters."""
    points, starts = code_points(texts)
    letter, lower = letters()
    is_letter = letter[points]
    points = np.where(is_letter, lower[points], np.where(points == 0, 0, ord(" "))).astype(np.uint32)
    grams = []
    for n in ORDERS:
        own = ngram_buckets(points, n, buckets)
        own[~is_letter] = buckets  # subwords start with a letter
        grams.append(own)
    return grams, starts, np.add.reduceat(is_letter, starts) > 0


@dataclass
class LanguageModel:
    """A linear softmax over averaged subword embeddings, folded into one table of bucket scores."""

    languages: list[str]
    table: np.ndarray  # (buckets + 1) x languages; the last row is zero
    bias: np.ndarray
    temperature: float
    threshold: float

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the likeliest language, its probability, and whether a text has letters at all."""
        buckets = len(self.table) - 1
        grams, starts, worded = subwords(texts, buckets)
        count = sum(np.add.reduceat(g != buckets, starts, dtype=np.float64) for g in grams)
        logits = np.empty((len(texts), len(self.languages)))
        for k, column in enumerate(np.ascontiguousarray(self.table.T)):
            logits[:, k] = sum(np.add.reduceat(column[g], starts, dtype=np.float64) for g in grams) / np.maximum(count, 1)
        logits = (logits + self.bias) / self.temperature
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        return odds.argmax(axis=1), odds.max(axis=1), worded


def _frequencies(rows: DataFrame, label: str, buckets: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Per labelled text its buckets and their shares.  Texts stay on the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, BATCH_BYTES):
            grams, starts, _ = subwords(batch.column("text").to_pylist(), buckets)
            ends = np.append(starts[1:], len(grams[0]))
            ids, shares = [], []
            for a, b in zip(starts, ends):
                own, n = np.unique(np.concatenate([g[a:b] for g in grams]), return_counts=True)
                kept = own < buckets
                ids.append(own[kept].astype(np.int32))
                shares.append((n[kept] / max(1, n[kept].sum())).astype(np.float32))
            arrays = [batch.column("label"), pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(arrays, ["label", "ids", "shares"])

    found = rows.select(F.col(label).cast("string").alias("label"), "text")
    got = found.mapInArrow(count, "label string, ids array<int>, shares array<float>").toArrow()
    order = np.argsort(got["label"].to_pylist(), kind="stable")
    ids = got["ids"].to_pandas().to_numpy()
    shares = got["shares"].to_pandas().to_numpy()
    labels = np.array(got["label"].to_pylist())
    full = [i for i in order if len(ids[i])]
    return [ids[i] for i in full], [shares[i] for i in full], labels[full]


def train(
    docs: DataFrame, label: str = "lang", sample: int = 2500, buckets: int = 1 << 14, size: int = 16, epochs: int = 12, max_rejected: float = 0.001
) -> LanguageModel:
    """Learn languages from labelled texts.

    ``sample`` bounds the number of texts learned from, spread evenly over the languages.  Their subword
    shares (at most ``buckets`` numbers each) reach the driver, not the texts.  A fifth of them sets the
    temperature, so that scores are probabilities, and the score below which a text is rejected: at most
    ``max_rejected`` of rightly recognised texts fall below it, and never one with a score above one half.
    Without labelled texts that have letters, nothing is learned and every text is ``und``.
    """
    ensure_on_executors(docs.sparkSession)
    ids, shares, labels = _frequencies(labelled_sample(docs, label, "doc_id", sample), label, buckets)
    if not ids:
        return LanguageModel(["und"], np.zeros((buckets + 1, 1), np.float32), np.zeros(1, np.float32), 1.0, 0.0)
    languages, target = np.unique(labels, return_inverse=True)
    random = np.random.default_rng(7)
    order = random.permutation(len(ids))
    checked, learned = np.split(order, [len(order) // 5])

    def dense(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), buckets), np.float32)
        for k, row in enumerate(rows):
            out[k, ids[row]] = shares[row]
        return out

    embedding = random.normal(0, 0.1, (buckets, size)).astype(np.float32)
    weights = np.zeros((size, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for rows in np.array_split(random.permutation(learned), max(1, len(learned) // 32)):
            x = dense(rows)
            mean = x @ embedding
            logits = mean @ weights + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), target[rows]] -= 1
            back = error @ weights.T
            weights -= 2 * rate * mean.T @ error / len(rows)
            bias -= 0.1 * rate * error.mean(axis=0)
            embedding -= 50 * rate * x.T @ back / len(rows)
    table = np.vstack([embedding @ weights, np.zeros((1, len(languages)), np.float32)]).astype(np.float32)

    rows = checked if len(checked) else learned
    logits = np.vstack([dense(part) @ table[:-1] for part in np.array_split(rows, len(rows) // 64 + 1)]) + bias

    def log_odds(temperature: float) -> np.ndarray:
        scaled = logits / temperature
        scaled = scaled - scaled.max(axis=1, keepdims=True)
        return scaled - np.log(np.exp(scaled).sum(axis=1, keepdims=True))

    loss = lambda t: -log_odds(t)[np.arange(len(rows)), target[rows]].mean()
    temperature = float(min(np.geomspace(0.2, 5, 40), key=loss))
    odds = np.exp(log_odds(temperature))
    right = odds.argmax(axis=1) == target[rows]
    threshold = min(0.5, float(np.quantile(odds.max(axis=1)[right], max_rejected))) if right.any() else 0.0
    return LanguageModel(languages.tolist(), table, bias, temperature, threshold)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` needs ``text``; the columns in ``keep`` (by default ``doc_id``) are passed on.  Null texts and
    texts without letters get ``und`` with score 0.  Repeated rows get equal predictions.

    Adds ``lang_pred``, ``score`` (its probability) and ``rejected``: no letters, or a score below the model's threshold.
    """
    ensure_on_executors(docs.sparkSession)
    kept = ["doc_id"] if keep is None else keep
    rows = docs.select(*[F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(kept)], F.col("text").cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, "und"])
        for batch in by_bytes(batches, BATCH_BYTES):
            best, score, worded = shared.value.predict(batch.column("text").to_pylist())
            best = np.where(worded, best, len(names) - 1)
            arrays = [*batch.columns[:-1], pa.array(names[best].tolist()), pa.array(np.where(names[best] == "und", 0.0, score))]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[:-1], "lang_pred", "score"])

    schema = ", ".join([f"kept_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(kept)] + ["lang_pred string", "score double"])
    out = rows.mapInArrow(predict, schema)
    rejected = (F.col("lang_pred") == "und") | (F.col("score") < model.threshold)
    return out.select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(kept)], "lang_pred", "score", rejected.alias("rejected"))
