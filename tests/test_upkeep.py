"""Faulty values, city spellings, recovered lines, exported files and forecast ranges."""

import datetime
import statistics

import numpy as np
import pytest

from airseries.functions.names import with_city_names
from airseries.functions.recover import judge_again
from airseries.operators import _hw_kernel as K
from airseries.operators import outliers
from airseries.operators.series import hourly_series
from airseries.plans import hourly, upkeep
from airseries.plans.live import IngestBatches, latest_version


def test_outliers_equal_a_plain_loop_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(outliers, "BLOCK", 16)
    rng = np.random.default_rng(3)
    values = {"hot": rng.integers(0, 9, 203), "few": rng.integers(0, 9, 2)}
    values["hot"][77] = 500
    rows = [(k, i, int(v)) for k, series in values.items() for i, v in enumerate(series)]
    got = outliers.mark_outliers(spark.createDataFrame([*rows, ("hot", 999, None)], "k string, i long, v int"), "k", ["i"], "v").collect()
    assert len(got) == len(rows)
    for r in got:
        near = [int(v) for v in values[r.k][max(0, r.i - 12) : r.i + 13]]
        median = statistics.median(near)
        spread = statistics.median(abs(v - median) for v in near)
        assert (r.neighbours, r.median, r.spread) == (len(near), median, spread)
        assert r.suspect == (abs(r.v - median) > 3 * 1.4826 * spread)
    assert [r.suspect for r in got if r.v == 500] == [True]


def test_city_names_meet_across_case_space_and_composition(spark):
    # Made-up spellings: composed and decomposed letters, a no-break space, and an accent that matters.
    counts = [("Junø Å", 2), ("JUNØ Å ", 3), ("Juno Å", 9), (" junø  å", 3), ("", 1), (None, 4)]
    names = upkeep.city_names(spark.createDataFrame(counts, "name string, readings long"))
    got = {r.name: r.city for r in names.collect()}
    assert got == {counts[0][0]: " junø  å", counts[1][0]: " junø  å", counts[3][0]: " junø  å", counts[2][0]: counts[2][0], "": ""}
    rows = spark.createDataFrame([("Junø Å", 1), ("new", 2), (None, 3)], "name string, pm int")
    assert sorted((r.pm, r.name) for r in with_city_names(rows, names).collect()) == [(1, " junø  å"), (2, "new"), (3, None)]


# Made-up feed lines, most of them broken on purpose, with the expected reason and PM2.5 value.
REJECTED = [
    ('{"time":"2023-03-14 05","name":"V","pm":2.5}', "pm", 3),
    ('{"time":"2023-03-14 05","name":"V","pm":-2.5}', "pm", -3),
    ('{"time":"2023-03-14 05","name":"V","pm":"5.7e1","humi":null}', "pm", 57),
    ('{"time":"2023-03-14 05","name":"V","pm":"1e-999999999"}', "pm", 0),
    ('{"time":"2023-03-14 05","name":"V","pm":"1e999999999"}', "pm", None),
    ('{"time":"2023-03-14 05","name":"V","pm":2147483648}', "pm", None),
    ('{"time":"2023-03-14 05","name":"V","pm":" 57"}', "pm", None),
    ('{"time":"2023-03-14 05","name":"V","pm":true}', "pm", None),
    ('{"time":"2023-03-14 05","name":"V","pm":5,"humi":"61"}', "measure", 5),
    ('{"time":"2023-03-14 05","name":"V","pm":5,"humi":"wet"}', "measure", None),
    ('{"time":"14/03/2023 05:00","name":"V","pm":5}', "time", 5),
    ('{"time":"30/02/2023 05:00","name":"V","pm":5}', "time", None),
    ('{"time":"2023-03-14 05","name":7,"pm":5}', "name", None),
    ('{"time":"2023-03-14 05","name":"V"}', "pm", None),
    ('{"time":"2023-03-14 05","name":"V","pm":5', "not_object", None),
    ('[{"time":"2023-03-14 05","name":"V","pm":5}]', "not_object", None),
    ("", "not_object", None),
]


def test_rejected_lines_are_explained_and_recovered(spark):
    lines = spark.createDataFrame([(i, 0, v) for i, (v, _, _) in enumerate(REJECTED)], "line_id long, batch_id long, value string")
    for r in judge_again(lines).collect():
        _, reason, pm = REJECTED[r.line_id]
        assert (r.reason, r.pm, r.recovered) == (reason, pm, pm is not None), r.value
        assert r.recovered or (r.time, r.name, r.humi) == (None, None, None)


def test_replaying_the_quarantine_again_appends_nothing(spark, odd, tmp_path):
    from airseries.sources import tables

    ingest = IngestBatches(f"{tmp_path}/readings", f"{tmp_path}/quarantine")
    ingest(tables.reading_lines(spark, odd), 0)
    before, rejected = ingest.readings(spark).count(), ingest.quarantine(spark)
    judged = upkeep.replay_quarantine(rejected, ingest.readings_dir)
    assert judged.count() == rejected.count() and judged.where("reason is null").isEmpty()
    after = before + judged.where("recovered").count()
    assert before < after == ingest.readings(spark).count()
    upkeep.replay_quarantine(rejected, ingest.readings_dir)
    assert ingest.readings(spark).count() == after
    left = judged.where("not recovered").select("line_id", "value")
    assert left.exceptAll(rejected.select("line_id", "value")).isEmpty()


def test_long_gaps_are_filled_in_chunks(spark):
    # One made-up reading has a mistyped year.
    times = [(datetime.datetime(1990, 1, 1, 5), 7), (datetime.datetime(2023, 1, 1, 5), 9)]
    series = hourly_series(spark.createDataFrame([("A", t, pm) for t, pm in times], "name string, time timestamp_ntz, pm int"))
    hours = int((times[1][0] - times[0][0]).total_seconds()) // 3600 + 1
    got = series.selectExpr("count(distinct idx)", "max(idx) + 1", "count_if(filled)", "sum(y)", "count(distinct hour)").first()
    assert tuple(got) == (hours, hours, hours - 2, 7 * (hours - 1) + 9, hours)
    sizes = [r["count"] for r in series.groupBy(upkeep.F.spark_partition_id()).count().collect()]
    assert max(sizes) < hours / 2


def test_forecast_ranges_equal_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    n = 480
    y = np.round(50 + 10 * np.sin(np.arange(n) * np.pi / 12) + rng.normal(0, 3, n), 3)
    filled = rng.random(n) < 0.1
    start = datetime.datetime(2023, 1, 1)
    rows = [("A", i, start + datetime.timedelta(hours=i), float(y[i]), bool(filled[i])) for i in range(n)]
    rows += [("short", i, start + datetime.timedelta(hours=i), 1.0, False) for i in range(30)]
    got = hourly.forecast_ranges(spark.createDataFrame(rows, "name string, idx long, hour timestamp_ntz, y double, filled boolean")).collect()

    def ahead(window):
        fit = K.fit(window[:, None], 24, K.grid((0.2, 0.5, 0.8)), tie=1e-9)
        return K.forecast(fit["level"], fit["trend"], fit["season"], 10)[0]

    misses = {h: [] for h in range(10)}
    for begin in range(0, n - 250, 20):
        yhat = ahead(y[begin : begin + 240])
        for h in range(10):
            if not filled[begin + 240 + h]:
                misses[h].append(y[begin + 240 + h] - yhat[h])
    last = ahead(y[-240:])
    for r in got:
        if r.name == "short":
            assert (r.status, r.yhat, r.low, r.high, r.misses) == ("too_short", None, None, None, 0)
            continue
        own = misses[r.step - 1]
        assert r.misses == len(own) and r.yhat == pytest.approx(last[r.step - 1])
        assert r.hour == start + datetime.timedelta(hours=n - 1 + r.step)
        expected = [last[r.step - 1] + np.quantile(own, q) for q in (0.1, 0.9)] if len(own) >= 10 else [None, None]
        assert [r.low, r.high] == (pytest.approx(expected) if expected[0] is not None else expected)
    assert len(got) == 20
