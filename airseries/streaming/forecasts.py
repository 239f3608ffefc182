"""A log of daily forecasts made from a live feed, with the observed values beside them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airseries.functions.clock import hour_number, hour_start
from airseries.functions.parse import accepted_readings
from airseries.operators import holt_winters as HW
from airseries.session import durable, ensure_on_executors

DAY = 86400  # one-second batches
PERIOD, HORIZON, WIDTH = 24, 10, 4320
TIE = 1e-9


def forecasts_by_day(hours: DataFrame, days: DataFrame, width: int = WIDTH, days_together: int = 64) -> DataFrame:
    """``name, day, step, hour, yhat, status``: a forecast for each city and day of ``days``, from what had arrived by its end.

    ``hours`` has ``name, hour, day, n, total``: count and sum of the readings for a numbered hour that arrived on a day.
    A task takes ``days_together`` days of a city, or fewer days of several cities, and builds each day's series (at most
    the last ``width`` hours) from hourly sums that are sent to it once.
    """
    spark = hours.sparkSession
    ensure_on_executors(spark)
    block = F.floor(F.col("day") / days_together).alias("block")
    days = durable(days.select("name", "day", block).distinct())
    blocks = days.groupBy("name", "block").agg(F.min("day").alias("opens"), F.max("day").alias("closes"))
    known = hours.join(blocks, "name").where("day <= closes")
    # No series of a block starts before the first day's. Of all earlier hours, only the last one's value is carried on.
    ends = known.where("day <= opens").groupBy("name", "block").agg((F.max("hour") - (width - 1)).alias("start"))
    known = known.join(ends, ["name", "block"])
    carried = known.where("day <= opens and hour < start").groupBy("name", "block").agg(F.max("hour").alias("carried"))
    known = known.join(carried, ["name", "block"], "left").where("carried is null or hour >= carried")
    rows = known.select("name", "block", "day", "hour", "n", "total").unionByName(days, allowMissingColumns=True)  # a row without hour asks for a forecast
    parts = days.groupBy("block").agg(F.ceil(F.count("*") / HW.FIT_TOGETHER).alias("parts"))
    rows = rows.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("name"), F.col("parts")))

    def fit_days(frame: pd.DataFrame) -> pd.DataFrame:
        made, series = [], []
        for name, city in frame.groupby("name"):
            asked = np.sort(city["day"][city["hour"].isna()].to_numpy())
            city = city.dropna(subset=["hour"]).sort_values("day")
            arrived, hour, n, total = (city[c].to_numpy(dtype=np.int64) for c in ("day", "hour", "n", "total"))
            for day, count in zip(asked, np.searchsorted(arrived, asked, side="right")):
                at, place = np.unique(hour[:count], return_inverse=True)
                mean = np.bincount(place, total[:count]) / np.bincount(place, n[:count])
                every = np.arange(max(at[0], at[-1] - (width - 1)), at[-1] + 1)
                series.append(mean[np.searchsorted(at, every, side="right") - 1])
                made.append((name, day, at[-1]))
        models = HW.fit_together(series, PERIOD, tie=TIE)
        return pd.concat([pd.DataFrame(made, columns=["name", "day", "end"]), models], axis=1)

    staged = rows.repartition(HW.fit_partitions(spark), "block", "part").groupBy("block", "part")
    models = staged.applyInPandas(fit_days, f"name string, day long, end long, {HW.MODEL_FIELDS}")
    models = durable(models.withColumn("key", F.struct("name", "day", "end")))
    return HW.holt_winters_forecast(models, "key", HORIZON, PERIOD).select(
        "key.name", "key.day", "step", hour_start(F.col("key.end") + F.col("step")).alias("hour"), "yhat", "status"
    )


class ForecastLog:
    """``foreachBatch`` handler that forecasts every city's next ten hours at the end of each day of the feed.

    A day has ended once a line of a later day arrives, or when ``close`` is called.  Each epoch has its own folders, which a
    replay writes again from the same readings, so a restart neither loses nor repeats a forecast, and later lines
    change none.  Only hourly sums are kept of the readings.
    """

    HOURS = "name STRING, hour BIGINT, day BIGINT, n BIGINT, total BIGINT, epoch BIGINT"
    FORECASTS = "name STRING, day BIGINT, step INT, hour TIMESTAMP_NTZ, yhat DOUBLE, status STRING, epoch BIGINT"

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        readings = accepted_readings(batch.select("batch_id", "value")).withColumn("day", F.floor(F.col("batch_id") / DAY))
        sums = readings.groupBy("name", hour_number(F.col("time")).alias("hour"), "day").agg(F.count("pm").alias("n"), F.sum("pm").alias("total"))
        sums.write.mode("overwrite").parquet(f"{self.folder}/hours/epoch={epoch_id}")
        hours = self.hours(batch.sparkSession)
        before, now = hours.agg(F.max(F.when(F.col("epoch") < epoch_id, F.col("day"))), F.max("day")).first()
        if now is not None:
            self._forecast(hours, -1 if before is None else before, now, epoch_id)

    def close(self, spark: SparkSession) -> None:
        """Forecast at the end of the last day, when no more lines will come."""
        hours = self.hours(spark)
        last, epoch = hours.agg(F.max("day"), F.max("epoch")).first()
        if last is not None:
            self._forecast(hours, last, last + 1, epoch + 1)

    def _forecast(self, hours: DataFrame, first: int, end: int, epoch: int) -> None:
        days = hours.where((F.col("day") >= first) & (F.col("day") < end)).select("name", "day").distinct()
        forecasts_by_day(hours.drop("epoch"), days).write.mode("overwrite").parquet(f"{self.folder}/forecasts/epoch={epoch}")

    def hours(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.HOURS).parquet(f"{self.folder}/hours")

    def read(self, spark: SparkSession) -> DataFrame:
        """Every forecast with ``y``, the mean of the readings for its hour that have arrived so far."""
        seen = self.hours(spark).groupBy("name", hour_start(F.col("hour")).alias("hour")).agg((F.sum("total") / F.sum("n")).alias("y"))
        made = spark.read.schema(self.FORECASTS).parquet(f"{self.folder}/forecasts")
        return made.join(seen, ["name", "hour"], "left").select("name", "day", "step", "hour", "yhat", "y", "status")
