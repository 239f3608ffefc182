"""Inputs that real feeds bring: tables of many files, other time zones, repeated positions, stray text."""

import datetime

import pytest

from airseries.functions.parse import decode_lines
from airseries.operators.holt_winters import holt_winters_fit
from airseries.operators.running import running_mean
from airseries.operators.series import hourly_series
from airseries.plans import archive, live
from airseries.sources.tables import reading_lines
from airseries.streaming.running import RunningReportBatches
from airseries.streaming.sources import number_lines
from pyspark.sql import functions as F


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_streams_read_tables_of_several_files_and_no_neighbours(spark, sf0001, tmp_path):
    lines = reading_lines(spark, sf0001)
    lines.repartition(3).write.parquet(f"{tmp_path}/reading_lines.parquet")
    lines.write.parquet(f"{tmp_path}/reading_lines_old.parquet")
    for job in (live.stream_readings_to_table, live.stream_latest_mean_by_city, live.live_reading_report):
        many, one = job(spark, str(tmp_path)), job(spark, sf0001)
        assert many.count() > 0 and many.exceptAll(one).isEmpty() and one.exceptAll(many).isEmpty()


def test_line_ids_are_unique_over_batches_and_partitions(spark):
    ids = []
    for epoch in range(3):
        ids += [r.line_id for r in number_lines(spark.range(40).select(F.lit("x").alias("value")).repartition(5), epoch).collect()]
    assert len(set(ids)) == 120


def test_delivery_names_differ_between_runs_only(spark, tmp_path):
    run = lambda name: RunningReportBatches(f"{tmp_path}/{name}/state", f"{tmp_path}/{name}/out")._run_id(spark)
    assert run("a") == run("a") != run("b")


@pytest.mark.parametrize("tail", [" junk", "{}", "}", "] junk", "] }", "]"])
def test_text_after_the_object_is_rejected(spark, tail):
    # Invented feed lines, deliberately damaged.
    good = '{"time":"2023-03-14T05:00:00","name":"A ]","pm":5}'
    rows = spark.createDataFrame([(good,), (good + " ",), (good + tail,)], "value string")
    assert [r.accepted for r in decode_lines(rows).collect()] == [True, True, False]


def test_time_ending_in_a_newline_is_rejected(spark):
    rows = spark.createDataFrame([('{"time":"2023-03-14T05\\n","name":"A","pm":5}',)], "value string")
    assert not decode_lines(rows).first().accepted


def test_local_times_do_not_depend_on_the_session(new_york):
    at = lambda h, m: datetime.datetime(2023, 3, 12, h, m)
    times = [at(1, 10), at(2, 30), at(3, 15)]  # in New York the clock skips the hour from 2
    rows = new_york.createDataFrame([(i, t, "A", i, i) for i, t in enumerate(times)], "reading_id long, time timestamp_ntz, name string, temp int, pm int")
    series = hourly_series(rows, "name", "time", "pm").orderBy("idx").collect()
    assert [(r.idx, r.hour.hour, r.y) for r in series] == [(0, 1, 0.0), (1, 2, 1.0), (2, 3, 2.0)]
    running = running_mean(rows, "pm", ["time"], archive.global_buckets()).orderBy("time").collect()
    assert [r.total for r in running] == [0, 1, 3]
    assert [r[0] for r in rows.select(archive.report_json(*map(F.col, ["time", "name", "temp", "temp", "pm"]), F.lit(1.0))).collect()][1][9:22] == "2023-03-12 02"


def test_running_mean_keeps_null_keys(spark):
    rows = spark.createDataFrame([("a", 1, 2), (None, 1, 3), (None, None, 4)], "name string, t int, pm int")
    got = running_mean(rows, "pm", ["t"], [F.col("t")], keys=["name"]).collect()
    assert sorted((r.pm, r.total) for r in got) == [(2, 2), (3, 7), (4, 4)]
