"""Small hand-computed cases: reading decoding, reports, running means, merged means, metrics."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from airseries.functions.parse import accepted_readings, rejected_lines
from airseries.operators import means
from airseries.plans.feed import feed_reports

# Made-up readings for the tests.
GOOD = [
    '{"time":"2015-01-01T00:00:00","name":"Beijing","dewp":-21,"humi":29,"pres":1034,"temp":-6,"pm":10}',
    '{"time":"2015-01-01T01:30:00","name":"Shanghai","dewp":-6,"humi":55,"pres":1030,"temp":2,"pm":20}',
    '{"time":"2015-01-01 02","name":"Beijing","dewp":-20,"humi":31,"pres":1033,"temp":-5,"pm":70}',
]
# Made-up malformed lines, one per rejection rule.
BAD = [
    "{bad",
    "",
    '{"time":"2015-01-01T03:00:00","name":"Beijing","pm":12.7}',
    '{"time":"2015-01-01T03:00:00","name":"Beijing","pm":"12"}',
    '{"name":"Beijing","pm":5}',
    '{"time":"2015-01-01T03:00:00","pm":5}',
    '{"time":"2015-01-01T03:00:00","name":"Beijing"}',
    '{"time":"14/03/2023 05:00","name":"Beijing","pm":5}',
    '{"time":"2015-02-30T03:00:00","name":"Beijing","pm":5}',
    "null",
    "[]",
]
# Made-up lines that are accepted despite oddities.
ODD_OK = [
    '{"time":"2015-01-01T04:00:00","name":"a\\"b","temp":1,"pm":8}',
    '{"time":"2015-01-01T05:00:00","name":"北京","temp":1,"humi":null,"pm":9,"extra":"x"}',
]


def _lines(spark, values):
    rows = [(i, 0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, batch_id bigint, value string")


def test_decoding_accepts_and_rejects(spark):
    lines = _lines(spark, GOOD + BAD + ODD_OK)
    accepted = {r.line_id for r in accepted_readings(lines).collect()}
    rejected = {r.line_id for r in rejected_lines(lines).collect()}
    n_good, n_bad = len(GOOD), len(BAD)
    assert accepted == set(range(n_good)) | {n_good + n_bad, n_good + n_bad + 1}
    assert rejected == set(range(n_good, n_good + n_bad))


def test_reports_and_running_means(spark):
    readings = accepted_readings(_lines(spark, GOOD))
    rows = sorted(feed_reports(readings).collect(), key=lambda r: r.line_id)
    assert [round(r.avg_pm, 6) for r in rows] == [10.0, 15.0, 33.333333]
    assert [r.report for r in rows] == [
        '{"time":"2015-01-01 00","city name":"Beijing","temperature":-6,"humidity":29,"pm2.5":10,"average pm2.5":10.000000}',
        '{"time":"2015-01-01 01","city name":"Shanghai","temperature":2,"humidity":55,"pm2.5":20,"average pm2.5":15.000000}',
        '{"time":"2015-01-01 02","city name":"Beijing","temperature":-5,"humidity":31,"pm2.5":70,"average pm2.5":33.333333}',
    ]
    by_city = sorted(feed_reports(readings, by_city=True).collect(), key=lambda r: r.line_id)
    assert [r.avg_pm for r in by_city] == [10.0, 20.0, 40.0]


def test_reports_of_odd_names_are_valid_json(spark):
    readings = accepted_readings(_lines(spark, ODD_OK))
    reports = [json.loads(r.report) for r in feed_reports(readings).orderBy("line_id").collect()]
    assert [r["city name"] for r in reports] == ['a"b', "北京"]
    assert reports[0]["humidity"] is None and reports[1]["humidity"] is None
    assert list(reports[0]) == ["time", "city name", "temperature", "humidity", "pm2.5", "average pm2.5"]


@pytest.mark.parametrize(
    "partials,expected",
    [
        ([(2, 15.0), (1, 30.0)], (3, 20.0)),
        ([(2, 0.0), (2, 10.0)], (4, 5.0)),
        ([(0, None), (3, 7.0)], (3, 7.0)),
        ([(0, None), (0, None)], (0, None)),
        ([(0, 0.0), (2, 4.0)], (2, 4.0)),
    ],
)
def test_merged_means(spark, partials, expected):
    df = spark.createDataFrame(partials, "n bigint, mean double")
    got = means.merge_means(df).first()
    assert (got.n, got.mean) == expected


def test_merging_any_split_equals_the_plain_mean(spark):
    rng = np.random.default_rng(5)
    values, parts = [], []
    for key in range(30):
        xs = rng.integers(0, 500, size=int(rng.integers(1, 60)))
        cuts = sorted(rng.choice(np.arange(len(xs) + 1), size=int(rng.integers(0, 5)), replace=True))
        bounds = [0, *cuts, len(xs)]
        for a, b in zip(bounds, bounds[1:]):
            chunk = xs[a:b]
            parts.append((key, len(chunk), float(chunk.mean()) if len(chunk) else None))
        values += [(key, int(x)) for x in xs]
    merged = {r.k: r for r in means.merge_means(spark.createDataFrame(parts, "k int, n bigint, mean double"), ["k"]).collect()}
    plain = {r.k: r for r in means.mean(spark.createDataFrame(values, "k int, x int"), "x", ["k"]).collect()}
    for k, r in plain.items():
        assert merged[k].n == r.n and merged[k].mean == pytest.approx(r.mean, rel=1e-12)


def test_running_means_do_not_depend_on_partitioning_or_order(spark):
    from airseries.operators.running import running_mean
    from airseries.plans.archive import city_buckets, global_buckets

    rng = np.random.default_rng(9)
    # Made-up readings: three cities, one hot, repeated times and exact copies of some rows.
    rows = []
    for rid in range(600):
        name = "hot" if rid % 3 else ["a", "b"][rid % 2]
        minute = int(rng.integers(0, 300))
        pm = None if rid % 17 == 0 else int(rng.integers(0, 200))
        rows.append((rid, name, minute, pm))
    rows += rows[::25]
    schema = "reading_id bigint, name string, minute int, pm int"
    base = spark.createDataFrame(rows, schema).withColumn(
        "time", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("minute") * 60).cast("timestamp_ntz")
    )
    variants = [base.repartition(1), base.repartition(7, "reading_id"), base.orderBy(F.rand(3)).repartition(3)]
    for keys, buckets in ((["name"], city_buckets()), ([], global_buckets())):
        results = []
        for df in variants:
            out = running_mean(df, "pm", ["time", "reading_id"], buckets, keys=keys)
            results.append(sorted((r.reading_id, r.n, r.total, r.avg_pm) for r in out.collect()))
        assert results[0] == results[1] == results[2]
        # The same figures by a plain loop in time order.
        ordered = sorted(rows, key=lambda r: (r[2], r[0]))
        n, total, expected = {}, {}, []
        for rid, name, _, pm in ordered:
            k = name if keys else None
            if pm is not None:
                n[k] = n.get(k, 0) + 1
                total[k] = total.get(k, 0) + pm
            c, t = n.get(k, 0), total.get(k)
            expected.append((rid, c, t, t / c if c else None))
        assert results[0] == sorted(expected, key=lambda e: (e[0], e[1]))


def test_collapsing_copies_gives_every_copy_its_own_figures(spark):
    from airseries.operators.running import running_totals
    from airseries.plans.archive import city_buckets

    # Made-up readings: one reading copied 3,000 times (a hot group of copies), others copied a few times.
    rows = [(1, "hot", 5, 40)] * 3000 + [(2, "hot", 3, None)] * 3 + [(3, "hot", 9, 7), (4, "cold", 1, 2)] * 2
    rows += [(5, "hot", 5, 11), (6, "cold", 2, None)]
    df = spark.createDataFrame(rows, "reading_id bigint, name string, minute int, pm int").withColumn(
        "time", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("minute") * 60).cast("timestamp_ntz")
    )
    for keys in (["name"], []):
        plain = running_totals(df, keys, ["time", "reading_id"], city_buckets(), value="pm")
        collapsed = running_totals(
            df, keys, ["time", "reading_id"], city_buckets(), value="pm", collapse_copies=True, copy_chunk=7
        )
        cols = ["reading_id", "name", "_rows", "_n", "_sum"]
        a = sorted(tuple(r) for r in plain.select(*cols).collect())
        b = sorted(tuple(r) for r in collapsed.select(*cols).collect())
        assert a == b and len(b) == len(rows)
    from airseries.operators.running import positions

    order = ["time", "reading_id"]
    plain = positions(df, ["name"], order, city_buckets()).select("reading_id", "idx")
    collapsed = positions(df, ["name"], order, city_buckets(), collapse_copies=True).select("reading_id", "idx")
    assert sorted(tuple(r) for r in collapsed.collect()) == sorted(tuple(r) for r in plain.collect())
