"""Hashed character n-grams of many texts at once, and bounded samples of labelled rows, for classifiers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = 0  # stands after every text
POINTS = 0x34000  # no letter has a higher code point


@lru_cache(maxsize=1)
def letters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: whether it is a letter, and its lower-case form (itself where that isn't one character)."""
    points = range(POINTS)
    lower = np.array([ord(c) if len(c := chr(p).lower()) == 1 else p for p in points], dtype=np.uint32)
    return np.array([chr(p).isalpha() for p in points]), lower


def code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' code points in one array, each text followed by ``END``, and the start of each text."""
    joined = "\0".join([(text or "").replace("\0", " ") for text in texts]) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = np.where(points < POINTS, points, ord("?")).astype(np.uint32)
    ends = np.flatnonzero(points == END)
    return points, np.concatenate([[0], ends[:-1] + 1])


def ngram_buckets(points: np.ndarray, n: int, buckets: int) -> np.ndarray:
    """The hash bucket of the n-gram that starts at each position; ``buckets`` itself where a text ends within it."""
    mixed = np.full(len(points), n, dtype=np.uint32)
    whole = np.ones(len(points), dtype=bool)
    padded = np.pad(points, (0, n))
    for k in range(n):
        here = padded[k : k + len(points)]
        whole &= here != END
        mixed = (mixed ^ here) * np.uint32(2654435761)
        mixed ^= mixed >> np.uint32(15)
    return np.where(whole, mixed % np.uint32(buckets), buckets).astype(np.int32)


def labelled_sample(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """At most about ``size`` rows, as even over the labels as their counts allow, chosen by a hash of ``key``.

    Rows without a label are left out.  The same rows are chosen however the table is partitioned.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {row[label]: row["count"] for row in rows.groupBy(label).count().orderBy(F.desc("count")).limit(size).collect()}
    share = size / max(1, len(counts))
    place: Column = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(label) == value) & (place < share / count))
    return rows.where(chosen)
