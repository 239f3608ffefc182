"""Additive Holt-Winters fits and forecasts for many series at once.

``holt_winters_fit`` fits one model per series with ``groupBy(key).applyInPandas``: each task gets a
series' points through Arrow, checks them, and searches the smoothing parameters with the NumPy
kernel (vectorised over all candidates).  The fitted model is one row per series:
``status, n_points, alpha, beta, gamma, level, trend, season ARRAY<DOUBLE>, train_sse``.

``holt_winters_forecast`` turns models into forecasts with native expressions only
(``explode(sequence(1, H))`` and ``element_at`` on the season array), so predicting is a narrow,
codegen'd projection.

Status per series: ``too_short`` when ``N < 2m``; ``invalid_input`` when a position is missing or a
value is NULL, NaN or infinite; ``fit_failed`` when no candidate has a finite error; else ``ok``.
Model columns are NULL unless ``ok``; a failing series never affects another.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airseries.operators import _hw_kernel as K
from airseries.session import durable, ensure_on_executors

# Parameter grids: the fine search grid (0, 0.05, ..., 1 for each parameter) and the small grid
# (0.2, 0.5, 0.8) used for exactly reproducible fits.
FINE_GRID_VALUES = tuple(round(i * 0.05, 10) for i in range(21))
SMALL_GRID_VALUES = (0.2, 0.5, 0.8)
REFINE_ROUNDS = 6
FIT_TOGETHER = 64

MODEL_FIELDS = (
    "status string, n_points bigint, alpha double, beta double, gamma double, "
    "level double, trend double, season array<double>, train_sse double"
)


def fit_partitions(spark) -> int:
    """Partitions for CPU-heavy per-group fits: at least four per core.

    Groups (series or fold blocks) are few and heavy compared with rows; with several partitions per
    core, unlucky hash placements of groups even out instead of leaving cores idle.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism * 4)


def _fit_one(y: np.ndarray, positions: np.ndarray, period: int, params: np.ndarray, refine: bool, tie: float = 0.0) -> dict:
    n = int(positions.max()) + 1 if len(positions) else 0
    row = {"n_points": n, "status": "ok"}
    if n < 2 * period:
        row["status"] = "too_short"
        return row
    # A position may be a time stamp by mistake; compare the counts before making room for all positions.
    if len(positions) != n or len(np.unique(positions)) != n or not np.isfinite(y).all():
        row["status"] = "invalid_input"
        return row
    dense = np.empty(n)
    dense[positions] = y
    res = K.fit(dense[:, None], period, params, REFINE_ROUNDS if refine else 0, tie=tie)
    if not res["ok"][0]:
        row["status"] = "fit_failed"
        return row
    row.update(
        alpha=float(res["alpha"][0]),
        beta=float(res["beta"][0]),
        gamma=float(res["gamma"][0]),
        level=float(res["level"][0]),
        trend=float(res["trend"][0]),
        season=[float(v) for v in res["season"][0]],
        train_sse=float(res["sse"][0]),
    )
    return row


def holt_winters_fit(
    series: DataFrame,
    key: str,
    period: int = 24,
    grid_values=FINE_GRID_VALUES,
    refine: bool = True,
    value: str = "y",
    index: str = "idx",
    tie: float = 0.0,
) -> DataFrame:
    """One fitted model per series of ``series`` (``key, idx, y``).

    The chosen parameters minimise the training error over ``grid_values`` for each parameter (ties
    to the smallest alpha, then beta, then gamma); with ``refine`` a local search may lower the error
    further.  A single-point grid fits at fixed parameters.  On a small grid, errors within ``tie`` count as equal.
    """
    params = K.grid(grid_values)
    key_type = series.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, {MODEL_FIELDS}"
    columns = [c.split()[0] for c in MODEL_FIELDS.split(", ")]

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf[value].to_numpy(dtype=np.float64, na_value=np.nan)
        pos = pdf[index].to_numpy(dtype=np.int64)
        row = _fit_one(y, pos, period, params, refine, tie)
        out = {c: [row.get(c)] for c in columns}
        out[key] = [pdf[key].iloc[0]]
        return pd.DataFrame(out)[[key, *columns]]

    spark = series.sparkSession
    ensure_on_executors(spark)
    staged = series.select(key, index, value).repartition(fit_partitions(spark), key)
    return durable(staged.groupBy(key).applyInPandas(fit_group, schema))


def fit_together(series: list[np.ndarray], period: int, grid_values=SMALL_GRID_VALUES, tie: float = 0.0) -> pd.DataFrame:
    """Models as those of ``holt_winters_fit`` on a small grid, one row for each of many complete series, for use inside a task.

    About ``FIT_TOGETHER`` series are fitted at a time, which takes little longer than one.  Series of similar length go together.
    """
    columns = [c.split()[0] for c in MODEL_FIELDS.split(", ")]
    lengths = np.array([len(y) for y in series], dtype=np.int64)
    out = {c: np.full(len(series), None, dtype=object) for c in columns}
    out["status"][:] = "too_short"
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] >= 2 * period]
    for i in range(0, len(order), FIT_TOGETHER):
        some = order[i : i + FIT_TOGETHER]
        values = np.zeros((lengths[some[0]], len(some)))
        for column, s in enumerate(some):
            values[: lengths[s], column] = series[s]
        fit = K.fit(values, period, K.grid(grid_values), tie=tie, ends=lengths[some])
        out["status"][some] = np.where(fit["ok"], "ok", "fit_failed")
        good = some[fit["ok"]]
        for name, field in (("alpha", "alpha"), ("beta", "beta"), ("gamma", "gamma"), ("level", "level"), ("trend", "trend"), ("train_sse", "sse")):
            out[name][good] = fit[field][fit["ok"]]
        for s, season in zip(good, fit["season"][fit["ok"]]):
            out["season"][s] = season.tolist()
    return pd.DataFrame({**out, "n_points": lengths})[columns]


def holt_winters_forecast(models: DataFrame, key: str, horizon: int, period: int) -> DataFrame:
    """Forecasts ``key, step, yhat, status, alpha, beta, gamma`` for ``step = 1..horizon``.

    ``yhat = level + step * trend + season[(step - 1) mod m]``, not clipped; NULL unless ``ok``.
    """
    steps = models.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    ok = F.col("status") == F.lit("ok")
    phase = F.pmod(F.col("step") - 1, F.lit(period)) + 1
    yhat = F.col("level") + F.col("step") * F.col("trend") + F.element_at(F.col("season"), phase)
    return steps.select(
        key,
        F.col("step").cast("int").alias("step"),
        F.when(ok, yhat).alias("yhat"),
        "status",
        F.when(ok, F.col("alpha")).alias("alpha"),
        F.when(ok, F.col("beta")).alias("beta"),
        F.when(ok, F.col("gamma")).alias("gamma"),
    )
