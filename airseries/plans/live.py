"""Streaming jobs run over a stored feed table, and the HTTP delivery of reports.

Each job reads ``reading_lines`` as a replayable Parquet stream, runs to the end of the available
input (``trigger(availableNow=True)``, the backfill form of the one-second live trigger), and
returns what its sink holds afterwards.  Checkpoints, state and outputs live in a fresh folder under
the session's checkpoint folder, so every run starts clean and a rerun with the same folders resumes.

Reports are posted through the retry loop with a dry-run transport.  Live deployments send with an ``HttpTransport`` (see ``airseries.streaming.jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airseries.functions.parse import accepted_readings, rejected_lines
from airseries.plans.feed import FEED_REPORTS_BY_CITY_SQL, FEED_REPORTS_SQL, feed_reports, parse_readings_valid
from airseries.session import durable, ensure_on_executors, new_work_dir
from airseries.sources import tables
from airseries.streaming import delivery
from airseries.streaming.forecasts import ForecastLog
from airseries.streaming.landing import LandedLines, landed_lines
from airseries.streaming.running import RunningReportBatches, read_epochs
from airseries.streaming.sources import archive_text, feed_table_stream, text_stream

# Destination of deliveries that are only tried out.
RECORDED_HOST = "localhost"
RECORDED_PORT = 8080

REPORT_COLUMNS = ["line_id", "batch_id", "time", "name", "pm", "n", "avg_pm", "report"]
READING_COLUMNS = ["line_id", "batch_id", "time", "name", "dewp", "humi", "pres", "temp", "pm"]


def run_to_end(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None) -> None:
    """Run ``stream`` through the ``foreachBatch`` handler until the available input is consumed."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()


def _reports_job(spark: SparkSession, folder: str, keys, deliver: bool, text: bool = False):
    work = new_work_dir(spark, "live-report")
    handler = RunningReportBatches(
        f"{work}/state",
        f"{work}/reports",
        keys=keys,
        url=delivery.submit_url(RECORDED_HOST, RECORDED_PORT) if deliver else None,
        transport=delivery.DryRunTransport(),
        text_dir=f"{work}/jsonl" if text else None,
        quarantine_dir=f"{work}/quarantine" if deliver else None,
    )
    run_to_end(feed_table_stream(spark, folder), handler, f"{work}/checkpoint")
    return work


def live_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    """The live job over the feed stream: running mean over all cities, report, delivery; rejected lines are kept apart."""
    work = _reports_job(spark, folder, (), deliver=True)
    return read_epochs(spark, f"{work}/reports").select(*REPORT_COLUMNS)


def live_reading_report_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """The live job with each city's own running mean, state kept per city across batches."""
    work = _reports_job(spark, folder, ("name",), deliver=True)
    return read_epochs(spark, f"{work}/reports").select(*REPORT_COLUMNS)


def stream_running_mean_global(spark: SparkSession, folder: str) -> DataFrame:
    """Running count, sum and mean PM2.5 over all cities, carried across micro-batches."""
    work = _reports_job(spark, folder, (), deliver=False)
    return read_epochs(spark, f"{work}/reports").select("line_id", "batch_id", "n", "total", "avg_pm")


def stream_running_mean_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Running count, sum and mean PM2.5 per city, carried across micro-batches."""
    work = _reports_job(spark, folder, ("name",), deliver=False)
    return read_epochs(spark, f"{work}/reports").select("line_id", "batch_id", "name", "n", "total", "avg_pm")


def reports_to_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Live reports written as JSON-lines text files, one folder per epoch, read back.

    The text files hold only the reports. Reading back pairs each line with the reading it reports
    by matching equal report texts. Equal texts are interchangeable, so the pairing is exact. A line
    repeated in the folder shows with a NULL ``line_id``; a missing line leaves its reading out.

    Most texts occur as often in the folder as in the produced reports. One count over both finds
    the others, and only these are paired row by row.
    """
    work = _reports_job(spark, folder, (), deliver=False, text=True)
    lines = spark.read.option("lineSep", "\n").text(f"{work}/jsonl").select(F.col("value").alias("report"))
    produced = read_epochs(spark, f"{work}/reports").select("line_id", "report")
    return pair_report_lines(lines, produced)


def pair_report_lines(lines: DataFrame, produced: DataFrame) -> DataFrame:
    """Pair report lines read back (``report``) with produced reports (``line_id, report``).

    Returns ``line_id, report``: exactly one row per line, with ``line_id`` NULL for a line that no
    produced report accounts for (a repeat). A produced report missing from the lines has no row.
    """
    produced = produced.select("line_id", "report").where("report is not null")
    both = lines.select("report", F.lit(1).alias("__more")).unionByName(produced.select("report", F.lit(-1).alias("__more")))
    unequal = durable(both.where("report is not null").groupBy("report").agg(F.sum("__more").alias("__more")).where("__more != 0").select("report"))
    if unequal.isEmpty():
        return produced
    matched = produced.join(unequal, on="report", how="left_anti")
    left = lines.join(unequal, on="report", how="left_semi")
    right = produced.join(unequal, on="report", how="left_semi")
    left = left.withColumn("__k", F.row_number().over(Window.partitionBy("report").orderBy(F.lit(0))))
    right = right.withColumn("__k", F.row_number().over(Window.partitionBy("report").orderBy("line_id")))
    paired = left.join(right, on=["report", "__k"], how="left").select("line_id", "report")
    return matched.select("line_id", "report").unionByName(paired)


def stream_readings_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed stream into a readings table and a quarantine table, exactly once."""
    work = new_work_dir(spark, "ingest")
    tables = IngestBatches(f"{work}/readings", f"{work}/quarantine")
    run_to_end(feed_table_stream(spark, folder), tables, f"{work}/checkpoint")
    return tables.readings(spark).select(*READING_COLUMNS)


class IngestBatches:
    """``foreachBatch`` handler appending accepted readings and rejected lines, one folder per epoch.

    A replayed epoch overwrites its own folders, so each line lands exactly once in one of the two.
    """

    READINGS_SCHEMA = (
        "line_id BIGINT, batch_id BIGINT, time TIMESTAMP_NTZ, name STRING, dewp INT, humi INT, "
        "pres INT, temp INT, pm INT, epoch BIGINT"
    )
    QUARANTINE_SCHEMA = "line_id BIGINT, batch_id BIGINT, value STRING, epoch BIGINT"

    def __init__(self, readings_dir: str, quarantine_dir: str):
        self.readings_dir = readings_dir.rstrip("/")
        self.quarantine_dir = quarantine_dir.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        lines = batch.select("line_id", "batch_id", "value").persist()
        try:
            accepted_readings(lines).write.mode("overwrite").parquet(f"{self.readings_dir}/epoch={epoch_id}")
            rejected_lines(lines).write.mode("overwrite").parquet(f"{self.quarantine_dir}/epoch={epoch_id}")
        finally:
            lines.unpersist()

    def readings(self, spark) -> DataFrame:
        return spark.read.schema(self.READINGS_SCHEMA).parquet(self.readings_dir).drop("epoch")

    def quarantine(self, spark) -> DataFrame:
        return spark.read.schema(self.QUARANTINE_SCHEMA).parquet(self.quarantine_dir).drop("epoch")


def stream_latest_mean_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Always-current table of each city's reading count and mean PM2.5, a new version every batch.

    Readers take the latest complete version (``latest_version``), so they never meet a half-written one.
    A native streaming aggregation (state store, partial aggregation before the shuffle) in
    complete mode, with no watermark: late readings count when they arrive.
    """
    work = new_work_dir(spark, "latest-mean")
    lines = feed_table_stream(spark, folder)
    readings = accepted_readings(lines.select("line_id", "batch_id", "value"))
    agg = readings.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.sum("pm").alias("__total"))
    table = f"{work}/table"

    def rewrite(batch: DataFrame, epoch_id: int) -> None:
        means = batch.select("name", "n", (F.col("__total") / F.col("n")).alias("mean_pm"))
        means.write.mode("overwrite").parquet(f"{table}/version={epoch_id}")

    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(rewrite)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("name STRING, n BIGINT, mean_pm DOUBLE").parquet(latest_version(spark, table))


def latest_version(spark: SparkSession, table: str) -> str:
    """The folder of the newest version of ``table`` that was written to its end."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*/_SUCCESS")
    complete = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
    versions = [int(status.getPath().getParent().getName().split("=")[1]) for status in complete]
    return f"{table}/version={max(versions)}"


def land_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the feed stream in a durable table, numbered in order of arrival, before anything parses it."""
    work = new_work_dir(spark, "landing")
    run_to_end(feed_table_stream(spark, folder), LandedLines(f"{work}/lines", ["batch_id", "line_id"]), f"{work}/checkpoint")
    return landed_lines(spark, f"{work}/lines")


def live_forecast_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's next ten hours, forecast at the end of every day of the feed stream, beside what was observed later."""
    work = new_work_dir(spark, "forecast-log")
    log = ForecastLog(work)
    run_to_end(feed_table_stream(spark, folder), log, f"{work}/checkpoint")
    log.close(spark)
    return log.read(spark)


def store_as_text(spark: SparkSession, folder: str) -> str:
    """Write the stored feed's lines to text files, as a sensor gateway would; returns their folder."""
    path = new_work_dir(spark, "feed-text")
    tables.reading_lines(spark, folder).select("value").write.option("lineSep", "\n").text(path)
    return path


def text_stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the feed's text files, streamed a file at a time into a folder of text."""
    work = new_work_dir(spark, "text-stream")
    archive_text(text_stream(spark, store_as_text(spark, folder)), f"{work}/lines", f"{work}/checkpoint")
    return spark.read.option("lineSep", "\n").text(f"{work}/lines")


def shipped_line_marker_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every received line paired with the count 1; one marker ``a`` written per line."""
    work = new_work_dir(spark, "markers")
    handler = LineMarkerBatches(f"{work}/pairs", f"{work}/markers")
    run_to_end(feed_table_stream(spark, folder), handler, f"{work}/checkpoint")
    return spark.read.schema("line_id BIGINT, line STRING, n INT, epoch BIGINT").parquet(f"{work}/pairs").drop("epoch")


class LineMarkerBatches:
    """``foreachBatch`` handler: pair each line with 1 and write the marker ``a`` once per line.

    With ``marker_dir`` the markers are a text table written by Spark, one folder per epoch and
    replaced on replay, so each line's marker is there exactly once on any file system. Without a
    folder, each task prints its markers to its executor's stdout.
    """

    def __init__(self, pairs_dir: str, marker_dir: str | None = None, marker: str = "a"):
        self.pairs_dir = pairs_dir.rstrip("/")
        self.marker_dir = marker_dir.rstrip("/") if marker_dir else None
        self.marker = marker

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        pairs = pair_with_one(batch)
        pairs.write.mode("overwrite").parquet(f"{self.pairs_dir}/epoch={epoch_id}")
        markers = pairs.select(F.lit(self.marker).alias("value"))
        if self.marker_dir:
            markers.write.mode("overwrite").option("lineSep", "\n").text(f"{self.marker_dir}/epoch={epoch_id}")
        else:
            ensure_on_executors(batch.sparkSession)
            markers.foreachPartition(_print_markers(self.marker))


def pair_with_one(lines: DataFrame) -> DataFrame:
    """Each line with the count 1: ``line_id, line, n``."""
    return lines.select("line_id", F.col("value").alias("line"), F.lit(1).alias("n"))


def _print_markers(marker: str):
    def write(rows):
        import sys

        for _ in rows:
            sys.stdout.write(marker + "\n")
        sys.stdout.flush()

    return write


def http_report_delivery(
    spark: SparkSession, folder: str, host: str = RECORDED_HOST, port: int = RECORDED_PORT, transport=None
) -> DataFrame:
    """POST every report of the batch feed report to ``/submit``; returns the acknowledged requests.

    The idempotency key is ``report-<line_id>``: the same on every retry of one report, different
    between reports.  Without a ``transport`` this is a dry run in which every request is accepted.
    """
    work = new_work_dir(spark, "delivery")
    reports = feed_reports(parse_readings_valid(spark, folder)).withColumn(
        "idempotency_key", F.concat_ws("-", F.lit("report"), F.col("line_id").cast("string"))
    )
    transport = transport or delivery.DryRunTransport()
    delivery.acknowledged_requests(reports, delivery.submit_url(host, port), transport).write.parquet(work)
    return spark.read.parquet(work)


# --- The same results in SQL (DuckDB dialect) -------------------------------------------------

LIVE_READING_REPORT_BY_CITY_SQL = f"""
SELECT line_id, batch_id, time, name, pm, n, avg_pm, report FROM ({FEED_REPORTS_BY_CITY_SQL})
"""
STREAM_RUNNING_MEAN_GLOBAL_SQL = f"SELECT line_id, batch_id, n, total, avg_pm FROM ({FEED_REPORTS_SQL})"
STREAM_RUNNING_MEAN_BY_CITY_SQL = f"SELECT line_id, batch_id, name, n, total, avg_pm FROM ({FEED_REPORTS_BY_CITY_SQL})"
TEXT_STREAM_LINES_SQL = "SELECT value FROM reading_lines"
SHIPPED_LINE_MARKER_STREAM_SQL = "SELECT line_id, value AS line, 1 AS n FROM reading_lines"
REPORTS_TO_FOLDER_SQL = f"SELECT line_id, report FROM ({FEED_REPORTS_SQL})"
HTTP_REPORT_DELIVERY_SQL = f"""
SELECT line_id, 'report-' || CAST(line_id AS VARCHAR) AS idempotency_key,
       'http://{RECORDED_HOST}:{RECORDED_PORT}/submit' AS url,
       'application/json; charset=utf-8' AS content_type, report AS body
FROM ({FEED_REPORTS_SQL})
"""
LAND_FEED_LINES_SQL = """
SELECT row_number() OVER (ORDER BY batch_id, line_id) - 1 AS receipt_no, batch_id, value FROM reading_lines
"""
