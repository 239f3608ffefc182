"""Holt-Winters fits, forecasts and backtests over stored series (``series_points``).

Settings: period 24 for whole-series fits and forecasts, horizon 10; backtests use the rolling-origin
windows of width 4320, step 20 and period 72.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airseries.operators import backtest as BT
from airseries.operators import holt_winters as HW
from airseries.operators import series as S
from airseries.plans.series import score_steps
from airseries.sources import tables

PERIOD = 24
HORIZON = 10
BACKTEST_PERIOD = 72
FIXED_PARAMETERS = (0.5,)

MODEL_COLUMNS = ["series", "status", "n_points", "alpha", "beta", "gamma", "level", "trend", "season", "train_sse"]


def holt_winters_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored series, the additive model (period 24) with smoothing parameters minimising training error."""
    models = HW.holt_winters_fit(tables.series_points(spark, folder), "series", PERIOD)
    return models.select(*MODEL_COLUMNS)


def holt_winters_fit_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored series, the best model over the grid {0.2, 0.5, 0.8}^3, exactly reproducible."""
    models = HW.holt_winters_fit(
        tables.series_points(spark, folder), "series", PERIOD, HW.SMALL_GRID_VALUES, refine=False
    )
    return models.select(*MODEL_COLUMNS)


def holt_winters_fixed_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-step forecasts of every stored series at alpha = beta = gamma = 0.5."""
    models = HW.holt_winters_fit(tables.series_points(spark, folder), "series", PERIOD, FIXED_PARAMETERS, refine=False)
    return HW.holt_winters_forecast(models, "series", HORIZON, PERIOD).select("series", "step", "yhat", "status")


def holt_winters_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-step forecasts of every stored series from its fitted model; failures reported per series."""
    models = HW.holt_winters_fit(tables.series_points(spark, folder), "series", PERIOD)
    return HW.holt_winters_forecast(models, "series", HORIZON, PERIOD)


def _hw_backtest_steps(spark: SparkSession, folder: str, grid_values, refine: bool) -> DataFrame:
    forecaster = BT.holt_winters_forecaster(BACKTEST_PERIOD, grid_values, refine)
    return BT.backtest_steps(
        tables.series_points(spark, folder), "series", forecaster, S.DEFAULT_WIDTH, S.DEFAULT_HORIZON, S.DEFAULT_STEP
    )


def backtest_holt_winters_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling-origin backtest of Holt-Winters (period 72), one error score per series and fold."""
    steps = _hw_backtest_steps(spark, folder, HW.FINE_GRID_VALUES, True)
    scores = BT.fold_scores(steps, "series", S.DEFAULT_HORIZON, S.DEFAULT_STEP)
    return scores.select("series", "fold", "train_start", "status", "alpha", "beta", "gamma", "train_sse", "sse")


def backtest_holt_winters_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Per-step forecasts and error ratios of the Holt-Winters rolling-origin backtest."""
    steps = _hw_backtest_steps(spark, folder, HW.FINE_GRID_VALUES, True)
    scored = score_steps(steps, ["series", "fold"], S.DEFAULT_HORIZON)
    return scored.select("series", "fold", "step", "idx", "y", "yhat", "diff_ratio", "status", "alpha", "beta", "gamma")


def backtest_holt_winters_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible Holt-Winters backtest: each fold fitted over the grid {0.2, 0.5, 0.8}^3."""
    steps = _hw_backtest_steps(spark, folder, HW.SMALL_GRID_VALUES, False)
    scored = score_steps(steps, ["series", "fold"], S.DEFAULT_HORIZON)
    return scored.select("series", "fold", "step", "y", "yhat", "diff_ratio", "sse", "status")


# --- Exactly reproducible Holt-Winters results in SQL (DuckDB dialect) -------------------------
#
# A recursive CTE runs the recursion for every unit (a whole series, or one fold's training window)
# and every candidate of a fixed grid, keeping only the latest state per key; the winner per unit
# has the smallest finite error, ties to the smallest alpha, then beta, then gamma.


def _hw_recursion_sql(period: int, values, units: str) -> str:
    m = period
    half = (m - 1) / 2
    grid_rows = ", ".join(f"({a}::DOUBLE, {b}::DOUBLE, {g}::DOUBLE)" for a in values for b in values for g in values)
    return f"""
p AS (SELECT series, idx, y FROM series_points),
{units},
ok AS (SELECT * FROM u WHERE status = 'ok'),
mm AS (
  SELECT ok.series, ok.fold, ok.base, ok.n,
         avg(p.y) FILTER (WHERE p.idx - ok.base < {m}) AS m1,
         avg(p.y) FILTER (WHERE p.idx - ok.base >= {m}) AS m2
  FROM ok JOIN p ON p.series = ok.series AND p.idx >= ok.base AND p.idx < ok.base + {2 * m}
  GROUP BY ok.series, ok.fold, ok.base, ok.n
),
init AS (
  SELECT mm.series, mm.fold, mm.base, mm.n, mm.m1, (mm.m2 - mm.m1) / {m} AS b0,
         list(((p1.y - (mm.m1 + (mm.m2 - mm.m1) / {m} * (p1.idx - mm.base - {half})))
              + (p2.y - (mm.m1 + (mm.m2 - mm.m1) / {m} * (p2.idx - mm.base - {half})))) / 2
              ORDER BY p1.idx) AS s0
  FROM mm JOIN p p1 ON p1.series = mm.series AND p1.idx >= mm.base AND p1.idx < mm.base + {m}
          JOIN p p2 ON p2.series = mm.series AND p2.idx = p1.idx + {m}
  GROUP BY mm.series, mm.fold, mm.base, mm.n, mm.m1, mm.m2
),
params(pa, pb, pg) AS (VALUES {grid_rows}),
rec(series, fold, base, n, pa, pb, pg, t, lv, tr, sv, sse) USING KEY (series, fold, pa, pb, pg) AS (
  SELECT series, fold, base, n, pa, pb, pg, {m - 1}, m1 + b0 * {half}, b0, s0, 0.0::DOUBLE
  FROM init CROSS JOIN params
  UNION ALL
  SELECT series, fold, base, n, pa, pb, pg, t1, ln, pb * (ln - lv) + (1 - pb) * tr,
         list_append(sv[2:], pg * (y - ln) + (1 - pg) * sv[1]),
         sse + (y - lv - tr - sv[1]) * (y - lv - tr - sv[1])
  FROM (
    SELECT r.series, r.fold, r.base, r.n, r.pa, r.pb, r.pg, r.t + 1 AS t1, r.lv, r.tr, r.sv, r.sse, p.y,
           r.pa * (p.y - r.sv[1]) + (1 - r.pa) * (r.lv + r.tr) AS ln
    FROM rec r JOIN p ON p.series = r.series AND p.idx = r.base + r.t + 1
    WHERE r.t + 1 < r.n
  ) q
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series, fold ORDER BY sse, pa, pb, pg) AS rk
    FROM rec WHERE isfinite(sse)
  ) WHERE rk = 1
),
fits AS (
  SELECT u.series, u.fold, u.base, u.n,
         CASE WHEN u.status <> 'ok' THEN u.status WHEN best.sse IS NULL THEN 'fit_failed' ELSE 'ok' END AS status,
         best.pa AS alpha, best.pb AS beta, best.pg AS gamma, best.lv AS level, best.tr AS trend,
         best.sv AS season, best.sse AS train_sse
  FROM u LEFT JOIN best ON best.series = u.series AND best.fold = u.fold
)
"""


def _whole_series_units(period: int) -> str:
    return f"""
info AS (
  SELECT series, max(idx) + 1 AS n, count(*) FILTER (WHERE isfinite(y)) AS v FROM series_points GROUP BY series
),
u AS (
  SELECT series, 0 AS fold, 0 AS base, n,
         CASE WHEN n < {2 * period} THEN 'too_short' WHEN v <> n THEN 'invalid_input' ELSE 'ok' END AS status
  FROM info
)"""


def _fold_units(width: int, horizon: int, step: int) -> str:
    return f"""
info AS (SELECT series, max(idx) + 1 AS n FROM series_points GROUP BY series),
fc AS (
  SELECT series, CASE WHEN n > {width + horizon} THEN (n - {width + horizon + 1}) // {step} + 1 ELSE 0 END AS folds
  FROM info
),
fl AS (SELECT series, unnest(range(folds)) AS fold FROM fc WHERE folds > 0),
win AS (
  SELECT fl.series, fl.fold, count(*) FILTER (WHERE isfinite(s.y)) AS v
  FROM fl JOIN series_points s ON s.series = fl.series AND s.idx >= fl.fold * {step} AND s.idx < fl.fold * {step} + {width}
  GROUP BY fl.series, fl.fold
),
u AS (
  SELECT fl.series, fl.fold, fl.fold * {step} AS base, {width} AS n,
         CASE WHEN coalesce(win.v, 0) = {width} THEN 'ok' ELSE 'invalid_input' END AS status
  FROM fl LEFT JOIN win ON win.series = fl.series AND win.fold = fl.fold
)"""


def _forecast_expr(period: int) -> str:
    return f"level + h.step * trend + season[((h.step - 1) % {period}) + 1]"


HOLT_WINTERS_FIXED_FORECAST_SQL = f"""
WITH RECURSIVE {_hw_recursion_sql(PERIOD, FIXED_PARAMETERS, _whole_series_units(PERIOD))}
SELECT f.series, h.step::INTEGER AS step,
       CASE WHEN f.status = 'ok' THEN {_forecast_expr(PERIOD)} END AS yhat, f.status
FROM fits f CROSS JOIN (SELECT unnest(range(1, {HORIZON + 1})) AS step) h
"""

HOLT_WINTERS_FIT_GRID_SQL = f"""
WITH RECURSIVE {_hw_recursion_sql(PERIOD, HW.SMALL_GRID_VALUES, _whole_series_units(PERIOD))}
SELECT series, status, n::BIGINT AS n_points, alpha, beta, gamma, level, trend, season, train_sse FROM fits
"""

BACKTEST_HOLT_WINTERS_GRID_SQL = f"""
WITH RECURSIVE {_hw_recursion_sql(BACKTEST_PERIOD, HW.SMALL_GRID_VALUES,
                                  _fold_units(S.DEFAULT_WIDTH, S.DEFAULT_HORIZON, S.DEFAULT_STEP))},
steps AS (
  SELECT f.series, f.fold, h.step,
         CASE WHEN isfinite(s.y) THEN s.y END AS y,
         CASE WHEN f.status = 'ok' THEN {_forecast_expr(BACKTEST_PERIOD)} END AS yhat, f.status
  FROM fits f CROSS JOIN (SELECT unnest(range(1, {S.DEFAULT_HORIZON + 1})) AS step) h
  LEFT JOIN series_points s ON s.series = f.series AND s.idx = f.base + {S.DEFAULT_WIDTH} + h.step - 1
)
SELECT series, fold::BIGINT AS fold, step::INTEGER AS step, y, yhat,
       abs(y - yhat) / nullif(y + yhat, 0) * 2 AS diff_ratio,
       CASE WHEN count((y - yhat) * (y - yhat)) OVER (PARTITION BY series, fold) = {S.DEFAULT_HORIZON}
            THEN sum((y - yhat) * (y - yhat)) OVER (PARTITION BY series, fold) / {S.DEFAULT_HORIZON - 1} END AS sse,
       status
FROM steps
"""
