"""The daily forecast log against a plain loop, over restarts and late readings."""

import datetime

import numpy as np
import pytest

from airseries.operators import _hw_kernel as K
from airseries.streaming.forecasts import DAY, ForecastLog, forecasts_by_day

START = datetime.datetime(2023, 1, 1)


def made_up_feed():
    """``(batch_id, city, hour, pm)``: invented hourly readings of two cities over four days; every ninth arrives a day late."""
    rng = np.random.default_rng(9)
    rows = []
    for city, hours in (("A b", range(0, 96)), ("B", range(30, 70))):
        for h in hours:
            late = DAY if h % 9 == 4 else 0
            rows.append((h * 3600 + 5 + late, city, h, int(60 + 20 * np.sin(h * np.pi / 12) + rng.integers(0, 9))))
    return sorted(rows)


def lines(spark, rows):
    values = [(b, f'{{"time":"{START + datetime.timedelta(hours=h)}","name":"{c}","pm":{pm}}}') for b, c, h, pm in rows]
    return spark.createDataFrame(values, "batch_id long, value string")


def expected(rows):
    out = {}
    observed = {(c, h): pm for _, c, h, pm in rows}
    for city, day in {(c, b // DAY) for b, c, _, _ in rows}:
        known = {h: pm for b, c, h, pm in rows if c == city and b // DAY <= day}
        y = []
        for h in range(min(known), max(known) + 1):
            y.append(float(known[h]) if h in known else y[-1])
        fit = K.fit(np.array(y)[:, None], 24, K.grid((0.2, 0.5, 0.8)), tie=1e-9) if len(y) >= 48 else None
        for step in range(1, 11):
            hour = max(known) + step
            yhat = fit and K.forecast(fit["level"], fit["trend"], fit["season"], 10)[0][step - 1]
            out[city, day, step] = (START + datetime.timedelta(hours=hour), yhat, observed.get((city, hour)), "ok" if fit else "too_short")
    return out


def test_forecasts_equal_a_plain_loop_and_survive_a_replay(spark, tmp_path):
    rows = made_up_feed()
    log = ForecastLog(str(tmp_path))
    parts = [rows[:50], [], rows[50:110], rows[110:]]
    for epoch, part in enumerate(parts):
        log(lines(spark, part), epoch)
        if epoch == 2:
            log(lines(spark, part), epoch)  # as after a restart
    log.close(spark)
    got = log.read(spark).collect()
    want = expected(rows)
    assert len(got) == len(want)
    for r in got:
        hour, yhat, y, status = want[r.name, r.day, r.step]
        assert (r.hour, r.y, r.status) == (hour, y, status)
        assert r.yhat == (None if yhat is None else pytest.approx(yhat))


def test_days_fitted_together_equal_single_days(spark):
    # Invented sums: a gap longer than the window, late hours, and an hour that arrives long before the others.
    rng = np.random.default_rng(2)
    hours = [h for h in range(24 * 14) if not 100 <= h < 200]
    rows = [(c, h, h // 24 + (2 if h % 7 == 3 else 0), 2, int(rng.integers(50, 90))) for c in ("A", "B") for h in hours] + [("B", -500, 9, 1, 70)]
    sums = spark.createDataFrame(rows, "name string, hour long, day long, n long, total long")
    days = sums.select("name", "day").distinct()
    got = forecasts_by_day(sums, days, width=60, days_together=4).collect()
    assert len(got) == 10 * days.count()
    for name, day in {(r.name, r.day) for r in got}:
        known = {}
        for c, h, d, n, total in rows:
            if c == name and d <= day:
                known.setdefault(h, []).append(total / n)
        y = []
        for h in range(min(known), max(known) + 1):
            y.append(np.mean(known[h]) if h in known else y[-1])
        y = np.array(y[-60:])
        mine = sorted((r.step, r.yhat, r.status) for r in got if (r.name, r.day) == (name, day))
        if len(y) < 48:
            assert {s for _, _, s in mine} == {"too_short"}
            continue
        fit = K.fit(y[:, None], 24, K.grid((0.2, 0.5, 0.8)), tie=1e-9)
        assert [v for _, v, _ in mine] == pytest.approx(list(K.forecast(fit["level"], fit["trend"], fit["season"], 10)[0]))
