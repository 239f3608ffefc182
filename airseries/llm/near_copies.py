"""Groups of nearly equal documents, by weighted word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airseries.llm.batches import by_bytes
from airseries.llm.components import components
from airseries.llm.ngrams import code_points, letters
from airseries.session import durable, ensure_on_executors, new_work_dir, release_unused

WORDS = 5  # in a shingle
WORD_BUCKETS = 1 << 18
BANDS, ROWS = 12, 4  # a pair of similarity 0.8 shares a band with probability 0.998
BATCH_BYTES = 1 << 20
DRAWS = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, lower-cased, and the number of words of each text."""
    points, starts = code_points(texts)
    space = (points <= 32) | (points == 0xA0)
    first = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    counts = np.diff(np.searchsorted(first, np.append(starts, len(points))))
    if not len(first):
        return np.zeros(0, np.uint64), counts
    lengths = np.diff(np.append(first, len(points)))
    place = np.arange(first[0], len(points)) - np.repeat(first, lengths)
    letter = mix(letters()[1][points[first[0] :]].astype(np.uint64) << np.uint64(32) | place.astype(np.uint64))
    letter[space[first[0] :]] = 0
    return mix(np.add.reduceat(letter, first - first[0])), counts


def shingles(texts: list[str | None], rarity: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct shingles of each text, in order, with their weights: occurrences times the words' mean rarity.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words, counts = word_hashes(texts)
    weight = rarity[words % np.uint64(WORD_BUCKETS)]
    found = []
    for end, n in zip(np.cumsum(counts), counts):
        own, value = words[end - n : end], weight[end - n : end]
        width = min(WORDS, n)
        if not n:
            found.append((np.zeros(0, np.uint64), np.zeros(0)))
            continue
        joined, total = np.zeros(n - width + 1, np.uint64), np.zeros(n - width + 1)
        for k in range(width):
            joined = mix(joined + own[k : n - width + 1 + k])
            total += value[k : n - width + 1 + k]
        distinct, at, times = np.unique(joined, return_index=True, return_counts=True)
        found.append((distinct, times * total[at] / width))
    return found


def draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers of the sampler: two gamma variables (one as its logarithm) and a uniform one."""
    random = np.random.default_rng(11)
    return random.gamma(2, 1, DRAWS), np.log(random.gamma(2, 1, DRAWS)), random.random(DRAWS)


def band_keys(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Improved consistent weighted sampling of each set that isn't empty; a key per band of samples.

    Two sets agree on a sample with a probability equal to their weighted Jaccard similarity.
    """
    names = np.concatenate([s for s, _ in sets])
    log_weight = np.log(np.concatenate([w for _, w in sets]))
    sizes = np.array([len(s) for s, _ in sets])
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sets)), sizes)
    rate, log_c, shift = draws()
    keys = np.empty((len(sets), BANDS), np.int64)
    for band in range(BANDS):
        key = np.full(len(sets), band, np.uint64)
        for row in range(ROWS):
            salt = (band * ROWS + row + 1) * 0xD1B54A32D192ED03 % (1 << 64)
            own = mix(names + np.uint64(salt)) >> np.uint64(48)
            r, b = rate[own], shift[own]
            level = np.floor(log_weight / r + b)
            value = log_c[own] - r * (level - b + 1)
            least = np.flatnonzero(value == np.minimum.reduceat(value, starts)[owner])
            chosen = np.zeros(len(sets), np.int64)
            chosen[owner[least[::-1]]] = least[::-1]  # the first of equals
            key = mix(key ^ mix(names[chosen] + level[chosen].astype(np.int64).astype(np.uint64)))
        keys[:, band] = key.view(np.int64)
    return keys


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: the sum of the lesser weights over the sum of the greater."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][i], b[1][j]).sum()
    return float(common / (a[1].sum() + b[1].sum() - common))


def word_rarity(docs: DataFrame) -> np.ndarray:
    """``log(1 + documents / documents with the word)`` per bucket of hashed words, over all documents.

    Only the counts of 262,144 buckets reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(WORD_BUCKETS + 1, np.int64), 0
        for batch in by_bytes(batches, BATCH_BYTES):
            words, counts = word_hashes(batch.column("text").to_pylist())
            in_text = np.unique(np.repeat(np.arange(len(counts)), counts) * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64))
            found[:-1] += np.bincount(in_text % WORD_BUCKETS, minlength=WORD_BUCKETS)
            found[-1] += len(counts)
        own = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(found[own])], ["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(WORD_BUCKETS + 1)
    n[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return np.log1p(max(1.0, n[-1]) / np.maximum(n[:-1], 1))


def _sampled(docs: DataFrame, rarity) -> DataFrame:
    """``doc_id``, ``copy`` (equal for equal texts) and ``bands`` of every text with words."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, BATCH_BYTES):
            sets = shingles(batch.column("text").to_pylist(), rarity.value)
            full = np.flatnonzero([len(names) > 0 for names, _ in sets])
            if len(full):
                bands = pa.array(list(band_keys([sets[i] for i in full])), pa.list_(pa.int64()))
                own = batch.take(pa.array(full))
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("copy"), bands], ["doc_id", "copy", "bands"])

    copy = F.struct(F.xxhash64("text").alias("hash"), F.length("text").alias("chars"))
    return docs.select("doc_id", copy.alias("copy"), "text").mapInArrow(sample, "doc_id long, copy struct<hash:long,chars:int>, bands array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, BATCH_BYTES, ("text_a", "text_b")):
            left = batch.column("text_a").to_pylist()
            right = batch.column("text_b").to_pylist()
            distinct = list(dict.fromkeys(left + right))
            sets = dict(zip(distinct, shingles(distinct, rarity.value)))
            alike = pa.array([similarity(sets[a], sets[b]) >= threshold for a, b in zip(left, right)], pa.bool_())
            yield batch.select(["a", "b"]).filter(alike)

    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _rare_shingles(members: DataFrame, texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """The rarest shingles of each text, at which it must meet every similar one: ``id``, ``group``, ``bucket``, ``weight``, ``rest``.

    ``members`` has ``id`` and ``group``.  Shingles are put in order from rare to common among all members.  Similar texts
    share at least ``threshold`` of each one's weight, so the first shingle they share comes while that much is left.
    ``rest`` is what the text still has from that shingle on.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, BATCH_BYTES):
            sets = shingles(batch.column("text").to_pylist(), rarity.value)
            sizes = [len(names) for names, _ in sets]
            total = np.repeat([weights.sum() for _, weights in sets], sizes)
            own = [batch.column(c).take(pa.array(np.repeat(np.arange(len(sets)), sizes))) for c in ("id", "group")]
            names, weights = (np.concatenate(part) for part in zip(*sets))
            yield pa.RecordBatch.from_arrays([*own, pa.array(names.view(np.int64)), pa.array(weights), pa.array(total)], ["id", "group", "bucket", "own", "weight"])

    rows = members.join(texts.toDF("id", "text"), "id").select("id", "group", "text")
    rows = rows.mapInArrow(weigh, "id long, group long, bucket long, own double, weight double")
    common = rows.groupBy("bucket").count().where("count > 1")
    shared = rows.join(common, "bucket")
    in_text = Window.partitionBy("id").orderBy(F.desc("count"), "bucket")
    # What the text still has from here on: this shingle and all more common ones.
    rest = F.sum("own").over(in_text) * (1 + 1e-9)
    return shared.select("id", "group", "bucket", "weight", rest.alias("rest")).where(F.col("rest") >= threshold * F.col("weight"))


def near_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents that are linked by a weighted Jaccard similarity of at least ``threshold``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are compared by their shingles of
    five words, in lower case, weighted by occurrences and the rarity of their words.  Equal texts are
    compared once.  Null texts and texts without words are alone, and so are rows without an id.

    Texts that share a band of samples are candidates.  The most central text of each bucket, the one with the most
    candidates in all, is compared with the others, which joins large groups by few comparisons.  Where a bucket still
    holds several groups, its texts are compared with all those of other groups that share one of their rarest
    shingles, as two similar texts must.  Texts that only share common passages never meet.

    Returns per row of ``docs``: ``doc_id``, ``group_id`` (the smallest id of its group) and ``kept``
    (``doc_id`` is that id).
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rarity = spark.sparkContext.broadcast(word_rarity(docs))
    sampled = durable(_sampled(docs.where("doc_id is not null"), rarity))
    distinct = durable(sampled.groupBy("copy").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")))

    members = distinct.select("id", "copy.chars", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").count().where("count > 1")
    members = members.join(sizes, "bucket")
    central = members.groupBy("id").agg(F.sum("count").alias("central"))
    members = durable(members.select("id", "bucket", "chars").join(central, "id"))
    folder = new_work_dir(spark, "near-copies")
    docs.join(central.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]).write.parquet(folder)
    texts = spark.read.schema("doc_id long, text string").parquet(folder)


    def with_groups(rows: DataFrame) -> DataFrame:
        grouped = rows.join(groups, F.col("id") == F.col("node"), "left")
        return durable(grouped.withColumn("group", F.coalesce("component", "id")).drop("node", "component"))

    leader = F.max(F.struct("central", "id")).alias("leader")
    pairs = members.join(members.groupBy("bucket").agg(leader), "bucket").where("id != leader.id")
    links = durable(_verified(pairs.select(F.col("id").alias("a"), F.col("leader.id").alias("b")).distinct(), texts, rarity, threshold))
    groups = durable(components(links))
    release_unused(spark)

    members = with_groups(members)
    mixed = members.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    left = members.join(mixed, "bucket", "left_semi").select("id", "group").distinct()
    rare = durable(_rare_shingles(left, texts, rarity, threshold))
    release_unused(spark)
    # At the first shingle that two texts share, neither can have less left than they must have in common.
    other = {c: f"other_{c}" for c in ("id", "group", "weight", "rest")}
    enough = F.least("rest", "other_rest") * (1 + threshold) >= threshold * (F.col("weight") + F.col("other_weight")) * (1 - 1e-9)
    near = (F.col("group") != F.col("other_group")) & enough
    pair = [F.col("id").alias("a"), F.col("other_id").alias("b")]
    # First with one text of each shingle's, so that large groups of similar texts become one before pairs are listed.
    chosen = F.max(F.struct("weight", "id", "group", "rest")).alias("chosen")
    leaders = rare.groupBy("bucket").agg(chosen).select("bucket", *[F.col(f"chosen.{c}").alias(o) for c, o in other.items()])
    links = links.unionByName(durable(_verified(rare.join(leaders, "bucket").where(near).select(pair).distinct(), texts, rarity, threshold)))
    groups = durable(components(links))
    rare = with_groups(rare.drop("group"))
    release_unused(spark)
    pairs = rare.join(rare.withColumnsRenamed(other), "bucket").where(near & (F.col("id") < F.col("other_id"))).select(pair).distinct()
    found = durable(_verified(pairs, texts, rarity, threshold))
    if not found.isEmpty():
        groups = durable(components(links.unionByName(found)))
    own = distinct.join(groups, F.col("id") == F.col("node"), "left").select("copy", F.coalesce("component", "id").alias("group_id"))
    grouped = sampled.select("doc_id", "copy").join(own, "copy").select("doc_id", "group_id").distinct()
    out = docs.select("doc_id").join(grouped, "doc_id", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))
