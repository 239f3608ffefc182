"""Links between vectors that are nearly the same, found exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from airseries.llm.components import components
from airseries.session import durable, ensure_on_executors

MOST_PIVOTS = 1024


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.vstack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pack(vectors: DataFrame, pivots: Broadcast, cell_rows: int) -> DataFrame:
    """Blocks of about ``cell_rows`` vectors each, all nearest to the same pivot (``cell``).

    One row per block: the ids, copies and unit vectors as arrays of bytes, and ``radius``, the largest angle to the pivot.
    """

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for start in range(0, len(frame), 1024):
                part = frame.iloc[start : start + 1024]
                yield part.assign(cell=(_unit_rows(part.vector) @ pivots.value.T).argmax(axis=1))

    def block(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id")
        rows, cell = _unit_rows(frame.vector), frame.cell.iloc[0]
        packed = [x.astype(kind).tobytes() for x, kind in ((frame.id.to_numpy(), np.int64), (frame.copies.to_numpy(), np.int64), (rows, np.float64))]
        return pd.DataFrame([[cell, frame.part.iloc[0], _angles(rows, pivots.value[cell]).max(), *packed]])

    placed = durable(vectors.select("id", "copies", "vector").mapInPandas(nearest, "id long, copies long, vector array<double>, cell int"))
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / cell_rows).alias("parts"))  # one row per pivot at most
    placed = placed.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).drop("parts")
    return placed.groupBy("cell", "part").applyInPandas(block, "cell int, part int, radius double, ids binary, copies binary, rows binary")


def _angles(rows: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ pivot, -1, 1))


def near_vectors(vectors: DataFrame, threshold: float = 0.95, cell_rows: int = 2048) -> DataFrame:
    """Link all pairs of vectors whose cosine, in double precision, is at least ``threshold``.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other columns are ignored.  Vectors
    that are null, empty, zero, or hold null or non-finite numbers link with nothing; nor do vectors of
    different lengths.  Equal vectors are compared once and counted each.  Pivots are a sample of the
    vectors and only decide which are compared together; all pairs within reach are.  Vectors are compared in
    blocks of about ``cell_rows``, every block with every other.  Time grows with the square of the distinct
    vectors, disk use only with their number.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (``vec_id`` is that id).
    """
    spark = vectors.sparkSession
    ensure_on_executors(spark)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, vector).alias("vector"))
    rows = durable(rows.withColumn("key", F.sha2(F.to_json("vector"), 256)))
    distinct = durable(
        rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )
    linked = spark.createDataFrame([], "id long, links long, least long")
    for row in distinct.groupBy(F.size("vector").alias("size")).count().collect():
        linked = linked.unionByName(_links(distinct.where(F.size("vector") == row["size"]), row["count"], threshold, cell_rows))
    linked = durable(linked)
    classes = components(linked.select("id", "least"))
    totals = linked.groupBy("id").agg(F.sum("links").alias("links"))
    found = distinct.select("key", "id", "copies").join(totals, "id", "left").join(classes, F.col("id") == F.col("node"), "left")
    found = found.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    out = rows.select("vec_id", "key").join(found, "key", "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def _links(distinct: DataFrame, count: int, threshold: float, cell_rows: int) -> DataFrame:
    """Links of distinct vectors of one length: ``id``, ``links`` (copies counted) and ``least``, a linked id.

    Every two blocks meet in a task that reads them from the checkpoint folder, so nothing is written per pair of
    blocks.  It reports how many vectors each vector is linked with, and the links of a spanning forest of what it
    found, never all pairs.
    """
    spark = distinct.sparkSession
    blocks = -(-count // cell_rows)
    sample = distinct.orderBy(F.xxhash64("id")).limit(min(MOST_PIVOTS, blocks)).select("vector").toPandas()
    pivots = spark.sparkContext.broadcast(_unit_rows(sample.vector))
    angle = math.acos(min(1.0, max(-1.0, threshold))) + 1e-6
    # Tasks are pairs of partitions: a few for every core, of a few blocks each.
    partitions = min(blocks, max(math.ceil(math.sqrt(8 * spark.sparkContext.defaultParallelism)), blocks // 8))
    packed = durable(pack(distinct, pivots, cell_rows).repartition(partitions)).rdd

    def reachable(block: Row, other: Row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids, copies and vectors of ``block`` that may have a partner in ``other``, by the triangle inequality."""
        ids, copies = np.frombuffer(block.ids, np.int64), np.frombuffer(block.copies, np.int64)
        rows = np.frombuffer(block.rows).reshape(len(ids), -1)
        near = _angles(rows, pivots.value[other.cell]) <= other.radius + angle
        return (ids, copies, rows) if near.all() else (ids[near], copies[near], rows[near])

    def compare(pair: tuple[Row, Row]) -> Iterator[tuple[int, int, int]]:
        one, two = pair
        same = (one.cell, one.part) == (two.cell, two.part)
        if (one.cell, one.part) > (two.cell, two.part):
            return  # these two also meet the other way round
        (a, a_copies, left), (b, b_copies, right) = reachable(one, two), reachable(two, one)
        near = left @ right.T >= threshold
        if same:
            np.fill_diagonal(near, False)
        if not near.any():
            return
        for ids, links in [(a, near @ b_copies)] + ([] if same else [(b, a_copies @ near)]):
            linked = links > 0
            yield from zip(ids[linked].tolist(), links[linked].tolist(), ids[linked].tolist())
        for ids in groups(near, a, b):
            yield from ((i, 0, least) for least in [int(ids.min())] for i in ids.tolist())

    return spark.createDataFrame(packed.cartesian(packed).flatMap(compare), "id long, links long, least long", verifySchema=False)


def groups(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """The ids of the rows (``a``) and columns (``b``) that hang together by true cells."""
    left = near.any(axis=1)
    while left.any():
        rows = np.array([left.argmax()])
        while True:
            columns = np.flatnonzero(near[rows].any(axis=0))
            more = np.flatnonzero(near[:, columns].any(axis=1))
            if len(more) == len(rows):
                break
            rows = more
        left[rows] = False
        yield np.concatenate([a[rows], b[columns]])
