"""Text quality scores learned from labelled texts."""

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

BATCH_BYTES = 1 << 20
ORDERS = (2, 3, 4)
RUNS, SHARES = 8, 8
REPEATS = RUNS + SHARES  # indicators of words that come again and again


def indicators(texts: list[str | None], buckets: int) -> list[np.ndarray]:
    """The distinct feature ids of each text.

    Features are n-grams of letter shapes (capital, small, digit, other characters as they are) and, after
    them, how long one word runs on and what share of words equals the word before.  Shapes show layout and
    noise in any language.
    """
    points, starts = code_points(texts)
    letter, lower = letters()
    shape = np.where(letter[points], np.where(lower[points] == points, ord("a"), ord("A")), points).astype(np.uint32)
    shape[(points >= ord("0")) & (points <= ord("9"))] = ord("9")
    grams = [ngram_buckets(shape, n, buckets) for n in ORDERS]
    found = []
    seen = np.zeros(buckets + 1, bool)
    for text, a, b in zip(texts, starts, np.append(starts[1:], len(points))):
        for g in grams:
            seen[g[a:b]] = True
        seen[buckets] = False
        own = np.flatnonzero(seen)
        seen[own] = False
        words = (text or "").split()
        run = longest = same = 0
        for left, right in zip(words, words[1:]):
            run = run + 1 if left == right else 0
            same += left == right
            longest = max(longest, run)
        runs = buckets + np.arange(min(longest, RUNS))
        shares = buckets + RUNS + np.arange(SHARES * same // max(1, len(words) - 1))
        found.append(np.concatenate([own, runs, shares]).astype(np.int32))
    return found


@dataclass
class QualityModel:
    """A linear model over indicators scaled by class log-count ratios, with a calibrated probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, features: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[own].sum() / np.sqrt(max(1, len(own))) for own in features]) + self.bias

    def score(self, features: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(features) + self.offset, -30, 30)))


def fit_hinge(features: list[np.ndarray], ratio: np.ndarray, target: np.ndarray, penalty: float, epochs: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the squared hinge loss; a constant feature holds the bias.

    ``target`` is -1 or 1.  Each text is the vector of its features' ratios, divided by the root of their number.
    """
    random = np.random.default_rng(3)
    values = [ratio[own] / np.sqrt(max(1, len(own))) for own in features]
    weights, bias = np.zeros(len(ratio)), 0.0
    duals = np.zeros(len(features))
    own_norms = np.array([v @ v for v in values]) + 1 + 0.5 / penalty
    for _ in range(epochs):
        for i in random.permutation(len(features)):
            own, value = features[i], values[i]
            gradient = target[i] * (weights[own] @ value + bias) - 1 + duals[i] * 0.5 / penalty
            new = max(duals[i] - gradient / own_norms[i], 0.0)
            if new != duals[i]:
                step = (new - duals[i]) * target[i]
                weights[own] += step * value
                bias += step
                duals[i] = new
    return weights, bias


def train(
    docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 6000, buckets: int = 1 << 14, penalty: float = 1.0, epochs: int = 15
) -> QualityModel:
    """Learn from texts that ``labels`` (``doc_id`` and ``label``) marks 1 (good) or 0; other marks are ignored.

    ``sample`` bounds the number of texts learned from, as many of either label as there are.  Only their
    feature ids reach the driver.  A quarter of them calibrates the scores, weighted so that either label
    counts as often as in the whole table.  Without texts of both labels, every text scores the share of good labels.
    """
    ensure_on_executors(docs.sparkSession)
    labels = labels.select(F.col("doc_id").cast("long").alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    totals = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, BATCH_BYTES):
            own = pa.array(indicators(batch.column("text").to_pylist(), buckets), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), own], ["id", "label", "ids"])

    chosen = F.broadcast(labelled_sample(labels, "label", "id", sample))  # bounded by the sample's size
    rows = docs.join(chosen, docs["doc_id"] == chosen["id"]).select("id", "label", docs["text"].cast("string").alias("text"))
    got = rows.mapInArrow(extract, "id long, label int, ids array<int>").toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    size = buckets + REPEATS
    if len(totals) < 2 or len(set(got["label"].to_pylist())) < 2:
        share = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
        return QualityModel(np.zeros(size), 0.0, 1.0, float(np.log(share / (1 - share))))
    features = got["ids"].to_pandas().to_list()
    good = got["label"].to_numpy() == 1
    order = np.random.default_rng(5).permutation(len(features))
    checked, learned = np.split(order, [len(order) // 4])

    count = lambda which: np.bincount(np.concatenate([features[i] for i in learned if good[i] == which] or [np.zeros(0, int)]), minlength=size) + 1.0
    ratio = np.log(count(True) / count(True).sum()) - np.log(count(False) / count(False).sum())
    weights, bias = fit_hinge([features[i] for i in learned], ratio, np.where(good[learned], 1.0, -1.0), penalty, epochs)
    model = QualityModel(weights * ratio, bias, 1.0, 0.0)

    margins, truth = model.margins([features[i] for i in checked]), good[checked]
    weight = np.where(truth, totals[1] / max(1, truth.sum()), totals[0] / max(1, (~truth).sum()))
    weight = weight / weight.sum()
    prior = (truth * weight).sum()
    truth = np.where(truth, 1 - 0.01 * (1 - prior), 0.01 * prior)  # keeps the slope finite where the labels part cleanly
    slope, offset = 1.0, 0.0
    for _ in range(50):  # Newton steps of a logistic fit with two parameters
        odds = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        spread = weight * odds * (1 - odds)
        hessian = np.array([[(spread * margins**2).sum(), (spread * margins).sum()], [(spread * margins).sum(), spread.sum()]]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, [(weight * (odds - truth) * margins).sum(), (weight * (odds - truth)).sum()])
        slope, offset = slope - np.clip(step[0], -1, 1), offset - np.clip(step[1], -1, 1)
    return QualityModel(model.weights, bias, float(slope), float(offset))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: the probability that it is good.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and empty texts get the score
    of a text without n-grams.  Repeated rows get equal scores.

    Returns ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0).
    """
    ensure_on_executors(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    buckets = len(model.weights) - REPEATS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, BATCH_BYTES):
            scores = shared.value.score(indicators(batch.column("text").to_pylist(), buckets))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = rows.mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
