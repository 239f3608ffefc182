"""Jobs over the typed archive of readings (``readings``).

Cities are compared by exact name (case, spaces and Unicode form matter) and repeated rows count
each time, as the archive stores re-delivered readings as copies.  Running figures follow the order
``time, reading_id``; rows equal in both are identical copies, so their mutual order cannot change
the output.

The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect) over tables registered
under their own names; the test suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airseries.functions.clock import hour_number, minute_number
from airseries.functions.report import report_json
from airseries.operators import means
from airseries.operators.running import positions, running_mean
from airseries.sources import tables

# Buckets for running figures over the archive: an hour of reading time per city, a minute of
# reading time over all cities (see airseries.operators.running).
def city_buckets():
    return [hour_number(F.col("time"))]


def global_buckets():
    return [minute_number(F.col("time"))]


def mean_pm_global(spark: SparkSession, folder: str) -> DataFrame:
    """Overall reading count (pm present) and mean PM2.5 of the whole archive."""
    return means.mean(tables.readings(spark, folder), "pm", (), "n", "mean_pm")


MEAN_PM_GLOBAL_SQL = """
SELECT count(pm)::BIGINT AS n, avg(pm)::DOUBLE AS mean_pm FROM readings
"""


def mean_pm_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Reading count (pm present) and mean PM2.5 per city; cities without pm keep a NULL mean."""
    return means.mean(tables.readings(spark, folder), "pm", ["name"], "n", "mean_pm")


MEAN_PM_BY_CITY_SQL = """
SELECT name, count(pm)::BIGINT AS n, avg(pm)::DOUBLE AS mean_pm FROM readings GROUP BY name
"""


def daily_partials_from_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Mergeable partial means per city and calendar day: ``name, day, n, mean``."""
    return means.daily_partials(tables.readings(spark, folder))


DAILY_PARTIALS_FROM_READINGS_SQL = """
SELECT name, CAST(time AS DATE) AS day, count(pm)::BIGINT AS n, avg(pm)::DOUBLE AS mean
FROM readings GROUP BY name, CAST(time AS DATE)
"""


def running_mean_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Running count and mean PM2.5 of each city along time, one value per archived reading."""
    r = tables.readings(spark, folder).select("reading_id", "name", "time", "pm")
    out = running_mean(r, "pm", ["time", "reading_id"], city_buckets(), keys=["name"])
    return out.select("reading_id", "name", "time", "n", "avg_pm")


RUNNING_MEAN_BY_CITY_SQL = """
SELECT reading_id, name, time,
       CAST(count(pm) OVER w AS BIGINT) AS n,
       CAST(avg(pm) OVER w AS DOUBLE) AS avg_pm
FROM readings
WINDOW w AS (PARTITION BY name ORDER BY time, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _archive_reports(spark: SparkSession, folder: str, by_city: bool) -> DataFrame:
    r = tables.readings(spark, folder).select("reading_id", "time", "name", "temp", "humi", "pm")
    keys = ["name"] if by_city else []
    buckets = city_buckets() if by_city else global_buckets()
    out = running_mean(r, "pm", ["time", "reading_id"], buckets, keys=keys)
    return out.select(
        "reading_id",
        "time",
        "name",
        "pm",
        "n",
        "avg_pm",
        report_json(F.col("time"), F.col("name"), F.col("temp"), F.col("humi"), F.col("pm"), F.col("avg_pm")).alias(
            "report"
        ),
    )


def reading_report_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived reading with the running mean PM2.5 over all cities and its JSON report."""
    return _archive_reports(spark, folder, by_city=False)


def reading_report_archive_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived reading with the running mean PM2.5 of its own city and its JSON report."""
    return _archive_reports(spark, folder, by_city=True)


# Report text in SQL: keys in order, six decimals rounded half away from zero, NULL as null.
_REPORT_SQL = """
'{"time":"' || strftime(time, '%Y-%m-%d %H') || '","city name":' || to_json(name)
  || ',"temperature":' || coalesce(CAST(temp AS VARCHAR), 'null')
  || ',"humidity":' || coalesce(CAST(humi AS VARCHAR), 'null')
  || ',"pm2.5":' || coalesce(CAST(pm AS VARCHAR), 'null')
  || ',"average pm2.5":' || coalesce(printf('%.6f', round(avg_pm, 6)), 'null') || '}'
"""

READING_REPORT_ARCHIVE_SQL = f"""
WITH r AS (
  SELECT reading_id, time, name, temp, humi, pm,
         CAST(count(pm) OVER w AS BIGINT) AS n, CAST(avg(pm) OVER w AS DOUBLE) AS avg_pm
  FROM readings
  WINDOW w AS (ORDER BY time, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT reading_id, time, name, pm, n, avg_pm, {_REPORT_SQL} AS report FROM r
"""

READING_REPORT_ARCHIVE_BY_CITY_SQL = f"""
WITH r AS (
  SELECT reading_id, time, name, temp, humi, pm,
         CAST(count(pm) OVER w AS BIGINT) AS n, CAST(avg(pm) OVER w AS DOUBLE) AS avg_pm
  FROM readings
  WINDOW w AS (PARTITION BY name ORDER BY time, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT reading_id, time, name, pm, n, avg_pm, {_REPORT_SQL} AS report FROM r
"""


def index_readings_series(spark: SparkSession, folder: str) -> DataFrame:
    """Positional PM2.5 series per city: readings ordered by time, reading_id, numbered from 0."""
    r = tables.readings(spark, folder).select("name", "reading_id", "time", "pm")
    out = positions(r, ["name"], ["time", "reading_id"], city_buckets())
    return out.select("name", "idx", "reading_id", "time", F.col("pm").cast("double").alias("y"))


INDEX_READINGS_SERIES_SQL = """
SELECT name, (row_number() OVER (PARTITION BY name ORDER BY time, reading_id) - 1)::BIGINT AS idx,
       reading_id, time, pm::DOUBLE AS y
FROM readings
"""
