"""Hourly PM2.5 forecasts and backtests per city, from the archive or from the ingested feed.

The hourly series (see ``airseries.operators.series.hourly_series``) has no gaps, so a city is either
``too_short`` (fewer than 48 hours), ``ok`` or ``fit_failed``.  Forecast hours continue the series:
``hour = last hour + step hours``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airseries.operators import backtest as BT
from airseries.operators import holt_winters as HW
from airseries.operators.series import hourly_series
from airseries.plans.feed import parse_readings_valid
from airseries.session import durable
from airseries.sources import tables

PERIOD = 24
HORIZON = 10
# Day-sized rolling windows for hourly backtests: 240 hours of training, step 20, horizon 10.
HOURLY_WIDTH = 240
HOURLY_STEP = 20
# A range holds the middle eight tenths of past misses, and needs ten of them.
LOW, HIGH = 0.1, 0.9
LEAST_MISSES = 10
TIE = 1e-9


def forecast_hours(series: DataFrame, key: str = "name") -> DataFrame:
    """Fit each hourly series (period 24) and forecast the next ten hours."""
    series = durable(series)
    models = HW.holt_winters_fit(series.select(key, "idx", "y"), key, PERIOD)
    fc = HW.holt_winters_forecast(models, key, HORIZON, PERIOD)
    last = series.groupBy(key).agg(F.max("hour").alias("__last"))
    return fc.join(last, on=key).select(
        key,
        "step",
        (F.col("__last") + F.make_dt_interval(hours=F.col("step"))).cast("timestamp_ntz").alias("hour"),
        "yhat",
        "status",
        "alpha",
        "beta",
        "gamma",
    )


def hourly_city_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next ten hours of PM2.5 for every city, from the archive's hourly series."""
    return forecast_hours(hourly_series(tables.readings(spark, folder)))


def feed_hourly_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next ten hours of PM2.5 for every city, from the hourly series of the accepted feed readings."""
    return forecast_hours(hourly_series(durable(parse_readings_valid(spark, folder))))


def hourly_backtest_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling-origin backtest of hourly Holt-Winters forecasts per city with day-sized windows."""
    series = hourly_series(tables.readings(spark, folder)).select("name", "idx", "y")
    steps = BT.backtest_steps(
        series, "name", BT.holt_winters_forecaster(PERIOD), HOURLY_WIDTH, HORIZON, HOURLY_STEP
    )
    scores = BT.fold_scores(steps, "name", HORIZON, HOURLY_STEP)
    return scores.select("name", "fold", "train_start", "status", "alpha", "beta", "gamma", "sse", "mean_abs_ratio")


def hourly_forecast_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's next ten hours with the range that the value should fall in, from how far past forecasts missed."""
    return forecast_ranges(hourly_series(tables.readings(spark, folder)))


def forecast_ranges(series: DataFrame) -> DataFrame:
    """``name, step, hour, yhat, low, high, misses, status`` from hourly series (``name, idx, hour, y, filled``).

    Forecasts come from the last 240 hours, as each fold of the backtest does.  ``low`` and ``high`` add the first and last
    tenth of the backtest's misses at the same step.  Hours that were only filled in give no miss; with fewer than ten
    misses there is no range.
    """
    series = durable(series)
    forecaster = BT.holt_winters_forecaster(PERIOD, HW.SMALL_GRID_VALUES, refine=False, tie=TIE)
    steps = BT.backtest_steps(series.select("name", "idx", "y"), "name", forecaster, HOURLY_WIDTH, HORIZON, HOURLY_STEP)
    measured = steps.join(series.where("not filled").select("name", "idx"), ["name", "idx"], "left_semi")
    miss = F.col("y") - F.col("yhat")
    missed = measured.where(miss.isNotNull()).groupBy("name", "step").agg(
        F.count("*").alias("misses"), F.percentile(miss, F.lit(LOW)).alias("under"), F.percentile(miss, F.lit(HIGH)).alias("over")
    )
    ends = series.groupBy("name").agg(F.max("idx").alias("last"), F.max("hour").alias("end"))
    start = F.greatest(F.col("last") - (HOURLY_WIDTH - 1), F.lit(0))
    recent = series.join(ends, "name").where(F.col("idx") >= start).select("name", (F.col("idx") - start).alias("idx"), "y")
    models = HW.holt_winters_fit(recent, "name", PERIOD, HW.SMALL_GRID_VALUES, refine=False, tie=TIE)
    ahead = HW.holt_winters_forecast(models, "name", HORIZON, PERIOD).join(ends, "name").join(missed, ["name", "step"], "left")
    bound = lambda c: F.when(F.col("misses") >= LEAST_MISSES, F.col("yhat") + F.col(c))
    return ahead.select(
        "name", "step", (F.col("end") + F.make_dt_interval(hours=F.col("step"))).cast("timestamp_ntz").alias("hour"), "yhat",
        bound("under").alias("low"), bound("over").alias("high"), F.coalesce("misses", F.lit(0)).cast("long").alias("misses"), "status",
    )
