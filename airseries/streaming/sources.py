"""Streaming inputs of the live jobs.

All sources produce a feed stream with an explicit schema.  The live jobs need ``line_id`` (receipt
order), ``batch_id`` (arrival batch) and ``value`` (the line as received); sources that carry only
text (socket, text files) get ``batch_id`` from the micro-batch and ``line_id`` from the position of
the line in it, see ``number_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airseries.operators.running import positions

FEED_SCHEMA = "line_id BIGINT, batch_id BIGINT, arrived_at TIMESTAMP, value STRING"


def feed_table_stream(
    spark: SparkSession,
    folder: str,
    table: str = "reading_lines",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of a stored feed table, oldest first; replayable, so restarts lose nothing.

    The table ``<folder>/<table>.parquet`` is one file or, as Spark writes it, a folder of files that may
    grow.  Files beside it are never read.
    """
    name = f"{table}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(path).isDirectory():
        return reader.parquet(f"{folder}/{name}")
    return reader.option("pathGlobFilter", name).parquet(folder)


def feed_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream a folder of feed Parquet files (``line_id, batch_id, arrived_at, value``), oldest first."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(folder)
    )


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the lines of text files arriving in ``folder``: one row ``value STRING`` per line.

    Lines are split at ``\\n`` only, so a carriage return or white space stays part of the value.
    """
    return (
        spark.readStream.schema("value STRING")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("lineSep", "\n")
        .text(folder)
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream text lines from a TCP socket: one row ``value STRING`` per line.

    The socket source is not replayable; use it for live feeds and keep a replayable copy (for
    example ``stream_readings_to_table``) for recovery.
    """
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


LINES_PER_BATCH = 1 << 32


def number_lines(batch: DataFrame, epoch_id: int) -> DataFrame:
    """Give a micro-batch of bare text lines a ``batch_id`` (the epoch) and a unique ``line_id``.

    Lines are numbered without gaps across the batch's partitions, from ``epoch_id * 2**32``, so ids of
    different batches never meet.
    """
    raw = batch.select("value", F.monotonically_increasing_id().alias("__raw"))
    partition = F.shiftright("__raw", 33)  # the upper bits of Spark's ids
    numbered = positions(raw, [], ["__raw"], [partition], idx_col="__at")
    return numbered.select(
        (F.lit(epoch_id * LINES_PER_BATCH) + F.col("__at")).cast("long").alias("line_id"),
        F.lit(epoch_id).cast("long").alias("batch_id"),
        "value",
    )


def archive_text(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> None:
    """Write a stream of ``value`` lines to text files in ``output`` exactly once.

    Uses the built-in file sink: each micro-batch's files are listed in the sink's commit log, so
    readers of ``output`` (``spark.read.text``) see only committed batches, and a restart from
    ``checkpoint`` neither drops nor repeats a line.
    """
    writer = (
        lines.select("value")
        .writeStream.format("text")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .option("lineSep", "\n")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    writer.start().awaitTermination()
