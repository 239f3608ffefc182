"""Upkeep of the collected readings: faulty values, spellings of cities, and rejected lines that can still be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airseries.functions.names import city_names
from airseries.functions.recover import FIELDS, judge_again
from airseries.operators.outliers import mark_outliers
from airseries.plans.feed import PARSE_READINGS_VALID_SQL, parse_readings_valid
from airseries.plans.live import IngestBatches
from airseries.session import new_work_dir, stored
from airseries.sources import tables


def suspect_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each archived reading next to the median of its city's readings around the same time; far ones are ``suspect``.

    Copies of a reading count once, and readings without PM2.5 are left out.
    """
    readings = tables.readings(spark, folder).select("reading_id", "name", "time", "pm").dropDuplicates(["reading_id"])
    marked = mark_outliers(readings, "name", ["time", "reading_id"], "pm")
    return marked.select("reading_id", "name", "time", "pm", "neighbours", F.col("median").alias("median_pm"), "spread", "suspect")


def unify_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """A stored table that maps every spelling of a city in feed and archive to its most frequent one.

    Join it with ``airseries.functions.names.with_city_names`` to keep means and forecasts from splitting a city.
    """
    counts = [rows.groupBy("name").agg(F.count("*").alias("readings")) for rows in (tables.readings(spark, folder), parse_readings_valid(spark, folder))]
    return spark.read.parquet(stored(city_names(counts[0].unionByName(counts[1])), "city-names"))


def replay_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Why each feed line was rejected, and its reading where the values are clear; these join the readings table."""
    work = new_work_dir(spark, "replay")
    ingest = IngestBatches(f"{work}/readings", f"{work}/quarantine")
    ingest(tables.reading_lines(spark, folder), 0)
    judged = replay_quarantine(ingest.quarantine(spark), f"{work}/readings")
    return judged.select("line_id", "batch_id", "reason", "recovered", *FIELDS)


def replay_quarantine(quarantine: DataFrame, readings: str) -> DataFrame:
    """Append what can be recovered from ``quarantine`` (``line_id, batch_id, value``) to the table at ``readings``.

    A line whose reading is already in the table is not appended again, so a second run, or one after a failure, repeats
    nothing.  Returns every line with its judgement, as stored; those not ``recovered`` are the new quarantine, unchanged.
    The table is one of ``IngestBatches``: recovered readings go to epoch -1.
    """
    spark = quarantine.sparkSession
    judged = spark.read.parquet(stored(judge_again(quarantine), "judged"))
    held = spark.read.schema(IngestBatches.READINGS_SCHEMA).parquet(readings).select("line_id")
    new = judged.where("recovered").join(held, "line_id", "left_anti")
    new.select("line_id", "batch_id", *FIELDS).write.mode("append").parquet(f"{readings}/epoch=-1")
    return judged


# --- The same results in SQL (DuckDB dialect) -------------------------------------------------

SUSPECT_READINGS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, name, time, pm FROM readings WHERE pm IS NOT NULL),
n AS (SELECT *, list(pm) OVER (PARTITION BY name ORDER BY time, reading_id ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) AS near FROM r),
m AS (SELECT *, CAST(list_median(near) AS DOUBLE) AS median_pm FROM n),
s AS (SELECT *, CAST(list_median(list_transform(near, lambda v: abs(v - median_pm))) AS DOUBLE) AS spread FROM m)
SELECT reading_id, name, time, pm, len(near) AS neighbours, median_pm, spread, abs(pm - median_pm) > 3 * 1.4826 * spread AS suspect FROM s
"""

UNIFY_CITY_NAMES_SQL = f"""
WITH n AS (
  SELECT name, count(*) AS readings FROM (SELECT name FROM readings UNION ALL SELECT name FROM ({PARSE_READINGS_VALID_SQL})) GROUP BY name
), p AS (SELECT *, lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g'))) AS plain FROM n)
SELECT name, first_value(name) OVER (PARTITION BY plain ORDER BY readings DESC, name) AS city, readings FROM p
"""
