"""Batch jobs over the raw feed (``reading_lines``): decoding, quarantine, counts, reports.

Accepted readings are the feed lines that decode as well-formed readings (see
``airseries.functions.parse``); a re-sent line counts each time it arrived.  Running figures follow
the arrival order ``batch_id, time, line_id``, which is also the order the live job counts in, so the
batch report equals what the stream delivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airseries.functions.parse import MEASURES, accepted_readings, decode_lines, rejected_lines
from airseries.functions.report import report_json
from airseries.operators import means
from airseries.operators.running import equal_ranges, running_mean
from airseries.session import stored
from airseries.sources import tables

FEED_ORDER = ["batch_id", "time", "line_id"]


def parse_readings_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of every well-formed feed line: ``line_id, batch_id, time, name, measures, pm``."""
    lines = tables.reading_lines(spark, folder).select("line_id", "batch_id", "value")
    return accepted_readings(lines)


def parse_readings_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines that are not well-formed readings, unchanged, stored as a quarantine table."""
    lines = tables.reading_lines(spark, folder).select("line_id", "batch_id", "value")
    return spark.read.parquet(stored(rejected_lines(lines), "quarantine"))


def batch_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed batch with lines: lines received, accepted and rejected."""
    lines = tables.reading_lines(spark, folder).select("line_id", "batch_id", "value")
    decoded = decode_lines(lines)
    return decoded.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )


def mean_lines_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Reading count and mean PM2.5 per city over every accepted feed line."""
    return means.mean(parse_readings_valid(spark, folder), "pm", ["name"], "n", "mean_pm")


READING = ["time", "name", "dewp", "humi", "pres", "temp", "pm"]


def merge_into_archive(archive: DataFrame, delivered: DataFrame) -> DataFrame:
    """The archive with delivered readings added: each distinct reading once, with ``archived`` and ``deliveries``.

    Two readings are the same if all seven values are, NULL being equal to NULL.  ``archived`` tells whether the archive
    held the reading before, ``deliveries`` how many delivered ones carried it.  Merging the same deliveries again
    adds no reading.
    """
    held = archive.select(*READING, F.lit(True).alias("archived"), F.lit(0).alias("deliveries"))
    sent = delivered.select(*READING, F.lit(False).alias("archived"), F.lit(1).alias("deliveries"))
    return held.unionByName(sent).groupBy(*READING).agg(F.max("archived").alias("archived"), F.sum("deliveries").alias("deliveries"))


def archive_feed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings archive brought up to date with the feed's accepted lines, stored as a new table."""
    merged = merge_into_archive(tables.readings(spark, folder), parse_readings_valid(spark, folder))
    return spark.read.parquet(stored(merged, "archive"))


def feed_daily_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Mergeable partial means of the accepted feed readings: ``name, day, n, mean`` per city and day.

    The result has the layout of the stored partial means, so what the feed delivered can be merged
    with them (see ``airseries.operators.means.upsert_partials``).
    """
    return means.daily_partials(parse_readings_valid(spark, folder))


def feed_reports(readings: DataFrame, by_city: bool = False, offsets: DataFrame | None = None) -> DataFrame:
    """Running count and mean PM2.5 in feed order plus the JSON report of each accepted reading.

    ``offsets`` (``[name,] _rows, n, total``) carries totals from earlier micro-batches.  The readings are cut into
    equally large ranges of the feed order, so a large micro-batch spreads over all tasks.
    """
    keys = ["name"] if by_city else []
    ranged = equal_ranges(readings, FEED_ORDER)
    out = running_mean(ranged, "pm", FEED_ORDER, [F.col("range")], keys=keys, offsets=offsets)
    return out.select(
        "line_id",
        "batch_id",
        "time",
        "name",
        "pm",
        "n",
        "total",
        "avg_pm",
        report_json(F.col("time"), F.col("name"), F.col("temp"), F.col("humi"), F.col("pm"), F.col("avg_pm")).alias(
            "report"
        ),
    )


def reading_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted feed reading with the running mean PM2.5 over all cities and its JSON report."""
    out = feed_reports(parse_readings_valid(spark, folder))
    return out.select("line_id", "batch_id", "time", "name", "pm", "n", "avg_pm", "report")


# --- The same results in SQL (DuckDB dialect), used by the tests ---------------------------------

_INT32 = "(json_type(j, '$.{k}') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j->>'$.{k}' AS INTEGER) IS NOT NULL)"
_MEASURE_OK = "(json_type(j, '$.{k}') IS NULL OR json_type(j, '$.{k}') = 'NULL' OR " + _INT32 + ")"

DECODED_LINES_SQL = f"""
WITH src AS (
  SELECT line_id, batch_id, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM reading_lines
), fields AS (
  SELECT line_id, batch_id, value, j,
         CASE WHEN json_type(j, '$.time') = 'VARCHAR'
               AND regexp_full_match(j->>'$.time',
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}(:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?)?')
              THEN TRY_CAST(
                CASE length(j->>'$.time')
                  WHEN 13 THEN replace(j->>'$.time', 'T', ' ') || ':00:00'
                  WHEN 16 THEN replace(j->>'$.time', 'T', ' ') || ':00'
                  ELSE replace(j->>'$.time', 'T', ' ') END AS TIMESTAMP) END AS time,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
         {" AND ".join(_MEASURE_OK.format(k=m) for m in MEASURES)} AS measures_ok,
         {_INT32.format(k="pm")} AS pm_ok
  FROM src
)
SELECT line_id, batch_id, value, time, name,
       TRY_CAST(j->>'$.dewp' AS INTEGER) AS dewp, TRY_CAST(j->>'$.humi' AS INTEGER) AS humi,
       TRY_CAST(j->>'$.pres' AS INTEGER) AS pres, TRY_CAST(j->>'$.temp' AS INTEGER) AS temp,
       TRY_CAST(j->>'$.pm' AS INTEGER) AS pm,
       coalesce(j IS NOT NULL AND time IS NOT NULL AND name IS NOT NULL AND measures_ok AND pm_ok, false)
         AS accepted
FROM fields
"""

PARSE_READINGS_VALID_SQL = f"""
SELECT line_id, batch_id, time, name, dewp, humi, pres, temp, pm
FROM ({DECODED_LINES_SQL}) WHERE accepted
"""

PARSE_READINGS_REJECTED_SQL = f"""
SELECT line_id, batch_id, value FROM ({DECODED_LINES_SQL}) WHERE NOT accepted
"""

BATCH_LINE_COUNTS_SQL = f"""
SELECT batch_id, count(*)::BIGINT AS lines, count(*) FILTER (WHERE accepted)::BIGINT AS accepted,
       count(*) FILTER (WHERE NOT accepted)::BIGINT AS rejected
FROM ({DECODED_LINES_SQL}) GROUP BY batch_id
"""

MEAN_LINES_BY_CITY_SQL = f"""
SELECT name, count(*)::BIGINT AS n, avg(pm)::DOUBLE AS mean_pm
FROM ({PARSE_READINGS_VALID_SQL}) GROUP BY name
"""

FEED_DAILY_PARTIALS_SQL = f"""
SELECT name, CAST(time AS DATE) AS day, count(pm)::BIGINT AS n, avg(pm)::DOUBLE AS mean
FROM ({PARSE_READINGS_VALID_SQL}) GROUP BY name, CAST(time AS DATE)
"""

_FEED_REPORT_SQL = """
'{"time":"' || strftime(time, '%Y-%m-%d %H') || '","city name":' || to_json(name)
  || ',"temperature":' || coalesce(CAST(temp AS VARCHAR), 'null')
  || ',"humidity":' || coalesce(CAST(humi AS VARCHAR), 'null')
  || ',"pm2.5":' || coalesce(CAST(pm AS VARCHAR), 'null')
  || ',"average pm2.5":' || coalesce(printf('%.6f', round(avg_pm, 6)), 'null') || '}'
"""


def _feed_report_sql(partition: str) -> str:
    return f"""
WITH r AS (
  SELECT line_id, batch_id, time, name, temp, humi, pm,
         CAST(count(*) OVER w AS BIGINT) AS n, CAST(sum(pm) OVER w AS BIGINT) AS total, CAST(avg(pm) OVER w AS DOUBLE) AS avg_pm
  FROM ({PARSE_READINGS_VALID_SQL})
  WINDOW w AS ({partition} ORDER BY batch_id, time, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT line_id, batch_id, time, name, pm, n, total, avg_pm, {_FEED_REPORT_SQL} AS report FROM r
"""


FEED_REPORTS_SQL = _feed_report_sql("")
FEED_REPORTS_BY_CITY_SQL = _feed_report_sql("PARTITION BY name")

READING_REPORT_BATCH_SQL = f"""
SELECT line_id, batch_id, time, name, pm, n, avg_pm, report FROM ({FEED_REPORTS_SQL})
"""

ARCHIVE_FEED_READINGS_SQL = f"""
SELECT time, name, dewp, humi, pres, temp, pm, bool_or(archived) AS archived, CAST(sum(deliveries) AS BIGINT) AS deliveries
FROM (SELECT time, name, dewp, humi, pres, temp, pm, TRUE AS archived, 0 AS deliveries FROM readings
      UNION ALL SELECT time, name, dewp, humi, pres, temp, pm, FALSE, 1 FROM ({PARSE_READINGS_VALID_SQL}))
GROUP BY ALL
"""
