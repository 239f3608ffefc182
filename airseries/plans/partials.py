"""Jobs over stored partial means (``mean_partials``) and their upkeep from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airseries import session
from airseries.operators import means
from airseries.sources import tables


def merge_means_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """One count-weighted mean PM2.5 per city from all stored partials."""
    return means.merge_means(tables.mean_partials(spark, folder), ["name"])


def merge_means_global(spark: SparkSession, folder: str) -> DataFrame:
    """One count-weighted mean PM2.5 over all stored partials."""
    return means.merge_means(tables.mean_partials(spark, folder))


def merge_means_by_city_day(spark: SparkSession, folder: str) -> DataFrame:
    """One count-weighted mean PM2.5 per city and day, merging the partials of all tasks."""
    return means.merge_means(tables.mean_partials(spark, folder), ["name", "day"])


def merge_means_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """One count-weighted mean PM2.5 per day over all cities and tasks."""
    return means.merge_means(tables.mean_partials(spark, folder), ["day"])


def upsert_daily_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Per-city, per-day partials with the archive's daily partials folded in by (name, day), stored as a new table."""
    stored = tables.mean_partials(spark, folder)
    fresh = means.daily_partials(tables.readings(spark, folder))
    return spark.read.parquet(session.stored(means.upsert_partials(stored, fresh), "partials"))


def _merge_sql(keys: str) -> str:
    group = f"GROUP BY {keys}" if keys else ""
    select_keys = f"{keys}, " if keys else ""
    return f"""
SELECT {select_keys}coalesce(sum(n), 0)::BIGINT AS n,
       CASE WHEN coalesce(sum(n), 0) = 0 OR count(*) FILTER (WHERE n > 0 AND mean IS NULL) > 0 THEN NULL
            ELSE (sum(n * mean) FILTER (WHERE n > 0)) / sum(n) END::DOUBLE AS mean
FROM {{source}} {group}
"""


MERGE_MEANS_BY_CITY_SQL = _merge_sql("name").format(source="mean_partials")
MERGE_MEANS_GLOBAL_SQL = _merge_sql("").format(source="mean_partials")
MERGE_MEANS_BY_CITY_DAY_SQL = _merge_sql("name, day").format(source="mean_partials")
MERGE_MEANS_BY_DAY_SQL = _merge_sql("day").format(source="mean_partials")
UPSERT_DAILY_PARTIALS_SQL = _merge_sql("name, day").format(
    source="""(SELECT name, day, n, mean FROM mean_partials
               UNION ALL
               SELECT name, CAST(time AS DATE) AS day, count(pm) AS n, avg(pm) AS mean
               FROM readings GROUP BY name, CAST(time AS DATE))"""
)
