"""Series lengths, folds, windows and the baseline backtest against SQL and a brute-force loop."""

import pytest
from pyspark.sql import functions as F

from airseries.operators import series as S


@pytest.mark.parametrize(
    "n,width,horizon,step,expected",
    [(12, 4, 2, 3, 2), (13, 4, 2, 3, 3), (720, 240, 10, 20, 24), (4330, 4320, 10, 20, 0),
     (4331, 4320, 10, 20, 1), (4350, 4320, 10, 20, 1), (4351, 4320, 10, 20, 2), (8760, 4320, 10, 20, 222)],
)
def test_fold_count_formula(spark, n, width, horizon, step, expected):
    got = spark.range(1).select(S.fold_count(F.lit(n), width, horizon, step).alias("f")).first()["f"]
    assert got == expected


def _brute_windows(n, width, horizon, step):
    train, hold = [], []
    f = 0
    while f * step + width + horizon < n:
        train += [(f, p, f * step + p) for p in range(width)]
        hold += [(f, h, f * step + width + h - 1) for h in range(1, horizon + 1)]
        f += 1
    return sorted(train), sorted(hold)


@pytest.mark.parametrize("n,width,horizon,step", [(12, 4, 2, 3), (13, 4, 2, 3), (40, 7, 3, 5), (25, 6, 4, 1)])
def test_windows_equal_naive_loop(spark, n, width, horizon, step):
    # A small made-up series with one missing position and one NaN value.
    pts = [("s", i, float(i)) for i in range(n) if i != 5]
    pts[2] = ("s", 2, float("nan"))
    points = spark.createDataFrame(pts, "series string, idx bigint, y double")
    lengths = S.series_lengths(points, "series")
    folds = lengths.withColumn("folds", S.fold_count(F.col("n_points"), width, horizon, step))
    complete = S.complete_series(points, "series", lengths)
    tw = S.training_windows(complete, "series", folds, width, step).collect()
    hw = S.holdout_windows(complete, "series", folds, width, horizon, step).collect()
    train, hold = _brute_windows(n, width, horizon, step)
    assert sorted((r.fold, r.pos, r.idx) for r in tw) == train
    assert sorted((r.fold, r.step, r.idx) for r in hw) == hold
    for r in tw + hw:
        if r.idx in (2, 5):
            assert r.y is None
        else:
            assert r.y == float(r.idx)
