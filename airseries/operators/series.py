"""Positional series and rolling-origin folds.

A *series* is a long table ``(key, idx, y)``: ``idx`` is the zero-based position (time step) and ``y``
the value.  Its length ``N`` is ``max(idx) + 1``; positions may be missing and values may be NULL or
NaN, which all count as "no value" (NULL) downstream, keeping their place so seasons do not shift.

Rolling-origin folds with width ``W``, horizon ``H`` and step ``S``: fold ``f`` trains on positions
``[f*S, f*S + W)`` and holds out the ``H`` positions after it.  Fold ``f`` exists while
``f*S + W + H < N`` (strictly), so there are ``floor((N - W - H - 1) / S) + 1`` folds when
``N > W + H``, else none.

Windows are produced by expanding each position into the (few) folds that contain it
(``explode(sequence(lo, hi))``), never by looping over folds or collecting a series, so a long series
spreads over as many tasks as its positions do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airseries.functions.clock import hour_number, hour_start

# Window settings of the rolling-origin backtest: training width, horizon and step (points).
DEFAULT_WIDTH = 4320
DEFAULT_HORIZON = 10
DEFAULT_STEP = 20

# Positions are generated in chunks of this many, one task per chunk.
POSITION_CHUNK = 8192


def clean(y: Column) -> Column:
    """The value as a double, NULL when it is NULL, NaN or infinite."""
    d = y.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def fold_count(n: Column, width: int, horizon: int, step: int) -> Column:
    """Number of folds of a series of length ``n``."""
    return F.when(n > F.lit(width + horizon), F.floor((n - F.lit(width + horizon + 1)) / F.lit(step)) + 1).otherwise(
        F.lit(0)
    ).cast("long")


def series_lengths(points: DataFrame, key: str) -> DataFrame:
    """``key, n_points`` with ``n_points = max(idx) + 1`` per series."""
    return points.groupBy(key).agg((F.max("idx") + 1).cast("long").alias("n_points"))


def complete_series(points: DataFrame, key: str, lengths: DataFrame | None = None) -> DataFrame:
    """Every position ``0 .. N-1`` of every series with its cleaned value (NULL where missing).

    Positions are generated from the per-series lengths in chunks of ``POSITION_CHUNK``; the chunks
    are spread by hash before expansion, so a very long series is generated by many tasks.  The
    values are attached with an equi-join on ``(key, idx)``, which has no hot key.
    """
    lengths = lengths if lengths is not None else series_lengths(points, key)
    chunks = lengths.select(
        key,
        "n_points",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_points") - 1) / POSITION_CHUNK).cast("long"))).alias(
            "__chunk"
        ),
    ).repartition(key, "__chunk")
    positions = chunks.select(
        key,
        F.explode(
            F.sequence(
                F.col("__chunk") * POSITION_CHUNK,
                F.least(F.col("n_points"), (F.col("__chunk") + 1) * POSITION_CHUNK) - 1,
            )
        ).alias("idx"),
    )
    values = points.select(key, "idx", clean(F.col("y")).alias("y"))
    return positions.join(values, on=[key, "idx"], how="left")


def _floor_div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("long")


def _ceil_div(a: Column, b: int) -> Column:
    return F.ceil(a / F.lit(b)).cast("long")


def training_windows(
    complete: DataFrame,
    key: str,
    folds: DataFrame,
    width: int = DEFAULT_WIDTH,
    step: int = DEFAULT_STEP,
) -> DataFrame:
    """``key, fold, pos, idx, y``: every training position of every fold.

    ``complete`` holds every position (see ``complete_series``); ``folds`` holds ``key, folds``.
    A position ``idx`` is in the folds ``f`` with ``0 <= idx - f*S < W`` and ``f < folds``.
    """
    j = complete.join(folds.select(key, "folds"), on=key).where(F.col("folds") > 0)
    lo = F.greatest(F.lit(0).cast("long"), _ceil_div(F.col("idx") - F.lit(width - 1), step))
    hi = F.least(F.col("folds") - 1, _floor_div(F.col("idx"), step))
    expanded = j.where(lo <= hi).select(key, "idx", "y", F.explode(F.sequence(lo, hi)).alias("fold"))
    return expanded.select(
        key, "fold", (F.col("idx") - F.col("fold") * step).cast("int").alias("pos"), "idx", "y"
    )


def holdout_windows(
    complete: DataFrame,
    key: str,
    folds: DataFrame,
    width: int = DEFAULT_WIDTH,
    horizon: int = DEFAULT_HORIZON,
    step: int = DEFAULT_STEP,
) -> DataFrame:
    """``key, fold, step, idx, y``: the ``H`` held-out positions after each fold's training window."""
    j = complete.join(folds.select(key, "folds"), on=key).where(F.col("folds") > 0)
    lo = F.greatest(F.lit(0).cast("long"), _ceil_div(F.col("idx") - F.lit(width + horizon - 1), step))
    hi = F.least(F.col("folds") - 1, _floor_div(F.col("idx") - F.lit(width), step))
    expanded = j.where(lo <= hi).select(key, "idx", "y", F.explode(F.sequence(lo, hi)).alias("fold"))
    return expanded.select(
        key,
        "fold",
        (F.col("idx") - F.col("fold") * step - F.lit(width - 1)).cast("int").alias("step"),
        "idx",
        "y",
    )


def last_training_values(
    complete: DataFrame,
    key: str,
    folds: DataFrame,
    width: int = DEFAULT_WIDTH,
    step: int = DEFAULT_STEP,
) -> DataFrame:
    """``key, fold, last_y``: the value at each fold's last training position ``f*S + W - 1``."""
    j = complete.join(folds.select(key, "folds"), on=key)
    offset = F.col("idx") - F.lit(width - 1)
    fold = _floor_div(offset, step)
    return j.where((offset >= 0) & (F.pmod(offset, F.lit(step)) == 0) & (fold < F.col("folds"))).select(
        key, fold.alias("fold"), F.col("y").alias("last_y")
    )


def hourly_series(readings: DataFrame, key: str = "name", time_col: str = "time", value: str = "pm") -> DataFrame:
    """Evenly spaced hourly series per key, gaps filled with the last known value.

    An hour's value is the mean of the key's non-NULL values in that hour.  The series runs from the
    key's first to its last hour with a value; hours without one take the previous hour's value and
    are marked ``filled``.  Returns ``key, idx, hour, y, filled``; keys without any value are absent.
    """
    hourly = (
        readings.where(F.col(value).isNotNull())
        .groupBy(key, hour_number(F.col(time_col)).alias("__hour"))
        .agg(F.avg(F.col(value).cast("double")).alias("y"))
    )
    return fill_hours(hourly, key)


def fill_hours(hourly: DataFrame, key: str) -> DataFrame:
    """The series of ``hourly_series`` from one row per key and hour with a value: ``key, __hour, y``.

    Each hour with a value is followed by the hours that repeat it, up to the next such hour.  Long gaps are cut into
    chunks of ``POSITION_CHUNK`` hours that spread over all tasks, so a reading from a wrong century fills no single one.
    """
    in_order = Window.partitionBy(key).orderBy("__hour")
    known = hourly.select(
        key,
        "y",
        "__hour",
        F.first("__hour").over(in_order).alias("__first"),
        F.coalesce(F.lead("__hour").over(in_order) - 1, F.col("__hour")).alias("__until"),
    )
    chunks = known.withColumn("__from", F.explode(F.sequence("__hour", "__until", F.lit(POSITION_CHUNK).cast("long"))))
    to = F.least(F.col("__until"), F.col("__from") + POSITION_CHUNK - 1)
    # A fixed number of partitions, as the few rows before the hours are generated would be put together again.
    parts = int(hourly.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hours = chunks.repartition(parts, key, "__from").withColumn("__at", F.explode(F.sequence("__from", to)))
    return hours.select(
        key,
        (F.col("__at") - F.col("__first")).alias("idx"),
        hour_start(F.col("__at")).alias("hour"),
        "y",
        (F.col("__at") != F.col("__hour")).alias("filled"),
    )
