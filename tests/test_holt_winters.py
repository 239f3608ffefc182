"""Holt-Winters jobs against the SQL recursion, a brute-force grid and the hand-computed fixtures."""

import math

import numpy as np
import pytest

from airseries.operators import _hw_kernel as K
from airseries.operators import holt_winters as HW
from airseries.plans import forecast as plans
from support import assert_same, duck

CASES = [
    (plans.holt_winters_fixed_forecast, plans.HOLT_WINTERS_FIXED_FORECAST_SQL),
    (plans.holt_winters_fit_grid, plans.HOLT_WINTERS_FIT_GRID_SQL),
    (plans.backtest_holt_winters_grid, plans.BACKTEST_HOLT_WINTERS_GRID_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    from conftest import data_dir

    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder, sql), rtol=1e-9)


def _scalar_recursion(y, m, a, b, g):
    """Plain loop over the textbook recursion: (sse, level, trend, last m seasonals)."""
    m1 = sum(y[:m]) / m
    m2 = sum(y[m : 2 * m]) / m
    b0 = (m2 - m1) / m

    def c(t):
        return m1 + b0 * (t - (m - 1) / 2)

    s = [((y[j] - c(j)) + (y[j + m] - c(j + m))) / 2 for j in range(m)]
    level, trend, sse = c(m - 1), b0, 0.0
    for t in range(m, len(y)):
        s_old = s[t - m]
        sse += (y[t] - (level + trend + s_old)) ** 2
        new_level = a * (y[t] - s_old) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        s.append(g * (y[t] - new_level) + (1 - g) * s_old)
        level = new_level
    return sse, level, trend, s[-m:]


def _grid_sse(y, m, values):
    v = np.asarray(values)
    A, B, G = (x.ravel() for x in np.meshgrid(v, v, v, indexing="ij"))
    m1, m2 = y[:m].mean(), y[m : 2 * m].mean()
    b0 = (m2 - m1) / m
    c = m1 + b0 * (np.arange(2 * m) - (m - 1) / 2)
    s = [np.full(A.shape, ((y[j] - c[j]) + (y[j + m] - c[j + m])) / 2) for j in range(m)]
    level, trend, sse = np.full(A.shape, c[m - 1]), np.full(A.shape, b0), np.zeros(A.shape)
    for t in range(m, len(y)):
        s_old = s[t - m]
        sse += (y[t] - (level + trend + s_old)) ** 2
        new_level = A * (y[t] - s_old) + (1 - A) * (level + trend)
        trend = B * (new_level - level) + (1 - B) * trend
        s.append(G * (y[t] - new_level) + (1 - G) * s_old)
        level = new_level
    return np.where(np.isfinite(sse), sse, np.inf)


def test_fit_meets_the_fine_grid_bound(spark, sf001):
    models = {r.series: r for r in plans.holt_winters_fit(spark, sf001).collect()}
    points = spark.read.parquet(f"{sf001}/series_points.parquet").toPandas()
    checked = 0
    for name, grp in points.groupby("series"):
        model = models[name]
        if model.status != "ok":
            continue
        y = grp.sort_values("idx")["y"].to_numpy()
        best = _grid_sse(y, plans.PERIOD, HW.FINE_GRID_VALUES).min()
        assert model.train_sse <= best * (1 + 1e-9) + 1e-9
        sse, level, trend, season = _scalar_recursion(list(y), plans.PERIOD, model.alpha, model.beta, model.gamma)
        assert model.train_sse == pytest.approx(sse, rel=1e-9, abs=1e-9)
        assert model.level == pytest.approx(level, rel=1e-9)
        assert model.trend == pytest.approx(trend, rel=1e-9, abs=1e-12)
        assert list(model.season) == pytest.approx(season, rel=1e-9, abs=1e-9)
        checked += 1
    assert checked >= 1


def test_hopeless_candidates_are_left_out_early():
    draw = np.random.default_rng(4)
    t = np.arange(1200)[:, None]
    Y = 60 + 9 * np.sin(t * 2 * math.pi / 24) + draw.normal(0, [1.0, 4.0, 0.1], (1200, 3)).cumsum(axis=0) * [0.1, 0.0, 1.0] + draw.normal(0, 2, (1200, 3))
    params = K.grid(HW.FINE_GRID_VALUES)
    assert np.isinf(K.screen(Y, 24, params)).mean() > 0.5
    chosen, error = K.best_on_grid(Y, 24, params, use_screen=True)
    for column in range(3):
        every = _grid_sse(Y[:, column], 24, HW.FINE_GRID_VALUES)
        assert chosen[column] == every.argmin() and error[column] == pytest.approx(every.min(), rel=1e-12)


def _series_df(spark, rows):
    return spark.createDataFrame(rows, "series string, idx bigint, y double")


def test_fixture_series(spark):
    # Small made-up series with hand-computed results.
    trend_season = [("ts", t, 50 + 0.5 * t + [3, -1, -4, 2][t % 4]) for t in range(16)]
    fixed = [("fx", t, float(v)) for t, v in enumerate([10, 20, 14, 22, 15, 27])]
    short = [("short", t, float(t)) for t in range(7)]
    gap = [("gap", t, None if t == 5 else 1.0 + t) for t in range(20)]
    const = [("const", t, 42.0) for t in range(30)]
    df = _series_df(spark, trend_season + short + gap + const)
    models = {r.series: r for r in HW.holt_winters_fit(df, "series", period=4).collect()}
    fc = {}
    for r in HW.holt_winters_forecast(HW.holt_winters_fit(df, "series", period=4), "series", 6, 4).collect():
        fc.setdefault(r.series, {})[r.step] = r.yhat
    assert models["ts"].train_sse == pytest.approx(0.0, abs=1e-18)
    assert [fc["ts"][h] for h in range(1, 7)] == pytest.approx([61, 57.5, 55, 61.5, 63, 59.5])
    assert models["short"].status == "too_short" and models["short"].alpha is None
    assert models["gap"].status == "invalid_input"
    assert all(v == pytest.approx(42.0) for v in fc["const"].values())

    m = HW.holt_winters_fit(_series_df(spark, fixed), "series", period=2, grid_values=(0.5,), refine=False).first()
    assert m.level == 21.93359375 and m.trend == 1.806640625 and m.train_sse == 12.59967041015625
    f = sorted(HW.holt_winters_forecast(
        HW.holt_winters_fit(_series_df(spark, fixed), "series", period=2, grid_values=(0.5,), refine=False),
        "series", 3, 2).collect(), key=lambda r: r.step)
    assert [r.yhat for r in f] == [19.748046875, 29.845703125, 23.361328125]


def test_adding_a_constant_shifts_fixed_forecasts(spark):
    rng = np.random.default_rng(3)
    y = 40 + 5 * np.sin(np.arange(200) * 2 * math.pi / 24) + rng.normal(0, 1, 200)
    rows = [("a", i, float(v)) for i, v in enumerate(y)] + [("b", i, float(v) + 100.0) for i, v in enumerate(y)]
    models = HW.holt_winters_fit(_series_df(spark, rows), "series", 24, grid_values=(0.3,), refine=False)
    fc = {(r.series, r.step): r.yhat for r in HW.holt_winters_forecast(models, "series", 10, 24).collect()}
    for h in range(1, 11):
        assert fc[("b", h)] == pytest.approx(fc[("a", h)] + 100.0, rel=1e-9)


def test_small_grid_fit_takes_its_states_from_the_pass_that_scored_them(monkeypatch):
    # Made-up series of unequal length: ordinary ones, a constant one, where all candidates tie, and one that overflows.
    draw = np.random.default_rng(6)
    Y = 40 + draw.normal(0, 3, (300, 4)).cumsum(axis=0)
    Y[:, 1] = 42.0
    Y[:, 2] *= 1e160
    ends = np.array([300, 300, 220, 90])
    params, recursion, passes = K.grid((0.2, 0.5, 0.8)), K.run, []
    monkeypatch.setattr(K, "run", lambda *args: passes.append(args) or recursion(*args))
    fit = K.fit(Y, 24, params, tie=1e-9, ends=ends)
    assert len(passes) == 1
    assert fit["ok"].tolist() == [True, True, False, True]
    assert [fit[p][1] for p in ("alpha", "beta", "gamma")] == [0.2, 0.2, 0.2]
    chosen = np.stack([fit[p] for p in ("alpha", "beta", "gamma")], axis=1)
    alone = recursion(Y, 24, chosen[:, None], ends)
    for column in (0, 1, 3):
        least = _grid_sse(Y[: ends[column], column], 24, (0.2, 0.5, 0.8)).min()
        assert fit["sse"][column] == pytest.approx(least, rel=1e-9, abs=1e-9)
        for field, states in zip(("sse", "level", "trend", "season"), alone):
            assert np.array_equal(fit[field][column], states[column, 0])
