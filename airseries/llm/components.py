"""Connected components of links between rows, in the manner of alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airseries.session import durable, release_unused


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of each node to the smallest of them, the node included.

    ``larger`` moves each node's larger neighbours, otherwise its smaller ones and the node itself.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, the smallest node it is linked with.

    ``links`` has two columns of integers, in either order and possibly repeated; links with null or of a
    node with itself say nothing.  Each round only moves links towards smaller nodes and never adds any, so
    a node with very many links stays cheap.  Rounds grow with the logarithm of a component's length and
    are kept in the checkpoint folder.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b"), F.col(b).isNotNull().alias("whole"))
    links = durable(links.where("whole and a > b").select("a", "b").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first()
        if now == state or not now[0]:
            break
        state = now
        links = durable(_stars(_stars(links, True), False))
        release_unused(links.sparkSession)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
