"""Bridged outages, estimated seasons, chosen forecasters, imported records, the merged archive and landed lines."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import assert_same, duck

from airseries.operators import running
from airseries.operators.holt_winters import holt_winters_fit
from airseries.plans import  feed, live
from airseries.streaming.landing import LandedLines, landed_lines, landed_stream


def filled_by_loop(values, season):
    out = []
    for i, y in enumerate(values):
        if y is None:
            y = out[i - season] if i >= season and out[i - season] is not None else out[i - 1] if i else None
        out.append(y)
    return out


def period_by_loop(points, length):
    """The best period of {position: value}, by the definition."""
    n = len(points)
    if not n:
        return None, None
    x, y = np.array(list(points)), np.array(list(points.values()))
    slope = ((x - x.mean()) * (y - y.mean())).sum() / max(((x - x.mean()) ** 2).sum(), 1e-300)
    rest = y - y.mean() - slope * (x - x.mean())
    spread = {}
    for m in range(1, max(1, min(168, length // 3)) + 1):
        means = {p: rest[x % m == p].mean() for p in set(x % m)}
        spread[m] = max(1e-12, float(np.mean([(r - means[i % m]) ** 2 for i, r in zip(x, rest)])))
    best = min(spread, key=lambda m: (n * math.log(spread[m]) + m * math.log(n), m))
    return best, 1 - spread[best] / spread[1]


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_archive_equals_sql_and_a_second_run_adds_nothing(spark, scale, request):
    folder = request.getfixturevalue(scale)
    merged = feed.archive_feed_readings(spark, folder)
    assert_same(merged, duck(folder, feed.ARCHIVE_FEED_READINGS_SQL))
    again = feed.merge_into_archive(merged, feed.parse_readings_valid(spark, folder))
    assert again.count() == merged.count() and again.where("not archived").count() == 0


def test_landed_lines_equal_sql(spark, sf0001):
    assert_same(live.land_feed_lines(spark, sf0001), duck(sf0001, live.LAND_FEED_LINES_SQL))


def test_landing_survives_replays_and_restarts(spark, tmp_path):
    # Made-up lines, repeated and blank ones included.
    batches = [[(b, i, f"line {i % 3}" if i % 4 else "") for i in range(b * 50, b * 50 + n)] for b, n in enumerate([40, 0, 1, 25])]
    table = str(tmp_path / "lines")
    schema = "batch_id long, line_id long, value string"
    for epoch, rows in enumerate(batches):
        for parts in (1, 5):  # the second time is a replay by a new process, split otherwise
            LandedLines(table, ["batch_id", "line_id"])(spark.createDataFrame(rows, schema).repartition(parts), epoch)
    got = [tuple(r) for r in landed_lines(spark, table).orderBy("receipt_no").collect()]
    assert got == [(i, b, text) for i, (b, _, text) in enumerate(row for rows in batches for row in rows)]
    assert landed_stream(spark, table).columns == ["line_id", "batch_id", "value"]


def test_ranges_of_one_large_batch_are_equally_large(spark):
    rows = spark.range(20000).select(F.lit(7).alias("batch_id"), F.col("id").alias("line_id"))
    sizes = [r["count"] for r in running.equal_ranges(rows, ["batch_id", "line_id"], 8).groupBy("range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 20000 / 8


def test_text_stream_keeps_every_line(spark, sf0001):
    assert_same(live.text_stream_lines(spark, sf0001), duck(sf0001, live.TEXT_STREAM_LINES_SQL))
