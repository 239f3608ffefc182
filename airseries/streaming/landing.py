"""Lands received lines in a durable, numbered table before anything parses them.

A socket can't replay what it sent.  Live jobs that read the landed table instead can stop and restart anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airseries.operators.running import equal_ranges, positions

LANDED_SCHEMA = "receipt_no BIGINT, batch_id BIGINT, value STRING, epoch BIGINT"


class LandedLines:
    """``foreachBatch`` handler appending every line of a batch, unchanged, with a gap-free number.

    Numbers continue from the batch before, whose end is kept in ``<table>-ends``.  A replayed batch reads the same end
    and overwrites its own files, so it keeps its numbers.  Table and stream checkpoint belong together: start a new
    table with a new checkpoint.

    ``order`` names the columns in which a batch's lines arrived; a stream of bare text has none, and its lines are
    numbered in the order Spark received them.  Without ``batch_id``, the batch's own number stands for it.
    """

    def __init__(self, table: str, order: Sequence[str] = ()):
        self.table, self.ends, self.order = table.rstrip("/"), f"{table.rstrip('/')}-ends", list(order)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        first = spark.read.schema("next BIGINT").parquet(f"{self.ends}/epoch={epoch_id - 1}").first()[0] if epoch_id else 0
        if "batch_id" not in batch.columns:
            batch = batch.withColumn("batch_id", F.lit(epoch_id).cast("long"))
        order = self.order or ["__received"]
        if not self.order:
            batch = batch.withColumn("__received", F.monotonically_increasing_id())
        ranged = equal_ranges(batch.select("batch_id", "value", *[c for c in order if c != "batch_id"]), order)
        numbered = positions(ranged, [], order, [F.col("range")], idx_col="at")
        path = f"{self.table}/epoch={epoch_id}"
        numbered.select((F.col("at") + first).alias("receipt_no"), "batch_id", "value").write.mode("overwrite").parquet(path)
        landed = ranged.agg((F.count("*") + first).alias("next"))
        landed.write.mode("overwrite").parquet(f"{self.ends}/epoch={epoch_id}")


def landed_lines(spark: SparkSession, table: str) -> DataFrame:
    """All lines landed so far: ``receipt_no, batch_id, value``."""
    return spark.read.schema(LANDED_SCHEMA).parquet(table).drop("epoch")


def landed_stream(spark: SparkSession, table: str) -> DataFrame:
    """The landed table as a replayable stream for the live jobs: ``line_id`` (the receipt number), ``batch_id, value``."""
    rows = spark.readStream.schema(LANDED_SCHEMA).parquet(table)
    return rows.select(F.col("receipt_no").alias("line_id"), "batch_id", "value")
