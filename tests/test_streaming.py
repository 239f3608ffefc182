"""Streaming jobs: several batches and a restart give the batch result; replays count once."""

import io
import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airseries.plans import feed, live
from airseries.streaming import delivery, jobs, running
from airseries.streaming.running import RunningReportBatches, read_epochs
from airseries.streaming.sources import feed_folder_stream, socket_lines


def _stage_feed(source_folder, target, parts):
    """Split the stored feed into ``parts`` files by batch_id range, written oldest first."""
    table = pq.read_table(os.path.join(source_folder, "reading_lines.parquet"))
    ids = table.column("batch_id").to_pylist()
    lo, hi = min(ids), max(ids) + 1
    edges = [lo + (hi - lo) * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        mask = pc.and_(pc.greater_equal(table["batch_id"], edges[i]), pc.less(table["batch_id"], edges[i + 1]))
        path = os.path.join(target, f"part-{i:03d}.parquet")
        paths.append((path, table.filter(mask)))
    return paths


def _write(paths, target):
    os.makedirs(target, exist_ok=True)
    for path, t in paths:
        pq.write_table(t, path)
        time.sleep(0.05)


@pytest.mark.parametrize("keys", [(), ("name",)])
def test_stream_with_restart_equals_batch(spark, sf001, tmp_path, keys):
    feed_dir = str(tmp_path / "feed")
    work = str(tmp_path / "work")
    staged = _stage_feed(sf001, feed_dir, 6)
    _write(staged[:3], feed_dir)
    handler = RunningReportBatches(f"{work}/state", f"{work}/reports", keys=keys)
    live.run_to_end(feed_folder_stream(spark, feed_dir, 1), handler, f"{work}/ckpt")
    _write(staged[3:], feed_dir)
    handler = RunningReportBatches(f"{work}/state", f"{work}/reports", keys=keys)
    live.run_to_end(feed_folder_stream(spark, feed_dir, 1), handler, f"{work}/ckpt")

    got = {r.line_id: r for r in read_epochs(spark, f"{work}/reports").collect()}
    batch = feed.feed_reports(feed.parse_readings_valid(spark, sf001), by_city=bool(keys)).collect()
    assert len(got) == len(batch)
    for r in batch:
        g = got[r.line_id]
        assert (g.n, g.total, g.report) == (r.n, r.total, r.report)
        assert g.avg_pm == pytest.approx(r.avg_pm, rel=1e-12)
    assert len(os.listdir(f"{work}/state")) >= 6


def test_replayed_epoch_is_not_counted_twice(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/reading_lines.parquet")
    first = lines.where("batch_id < 1000000")
    second = lines.where("batch_id >= 1000000")
    work = str(tmp_path)
    h = RunningReportBatches(f"{work}/state", f"{work}/reports")
    h(first, 0)
    h(second, 1)
    h(second, 1)  # replay of epoch 1
    h(lines.limit(0), 2)  # an empty epoch carries the totals forward
    out = read_epochs(spark, f"{work}/reports")
    assert out.count() == feed.parse_readings_valid(spark, sf001).count()
    s1 = spark.read.parquet(f"{work}/state/epoch=1").first()
    s2 = spark.read.parquet(f"{work}/state/epoch=2").first()
    assert (s1.n, s1.total) == (s2.n, s2.total) == (out.count(), out.agg(F.sum("pm")).first()[0])


def test_ingest_exactly_once_across_restart(spark, sf001, tmp_path):
    feed_dir = str(tmp_path / "feed")
    staged = _stage_feed(sf001, feed_dir, 4)
    _write(staged[:2], feed_dir)
    h = live.IngestBatches(str(tmp_path / "readings"), str(tmp_path / "quarantine"))
    live.run_to_end(feed_folder_stream(spark, feed_dir, 1), h, str(tmp_path / "ckpt"))
    _write(staged[2:], feed_dir)
    live.run_to_end(feed_folder_stream(spark, feed_dir, 1), h, str(tmp_path / "ckpt"))
    readings = h.readings(spark)
    quarantine = h.quarantine(spark)
    total = spark.read.parquet(f"{sf001}/reading_lines.parquet").count()
    assert readings.count() + quarantine.count() == total
    assert readings.select("line_id").distinct().count() == readings.count()
    assert readings.count() == feed.parse_readings_valid(spark, sf001).count()


def test_delivery_retries_and_keys(spark, sf0001, tmp_path):
    folder = str(tmp_path / "requests")

    class FlakyTransport(delivery.FolderTransport):
        """Fails every request once before recording it (made-up receiver for the test)."""

        def open(self):
            super().open()
            self.seen = set()
            return self

        def send(self, url, body, headers):
            key = headers["Idempotency-Key"]
            if key not in self.seen:
                self.seen.add(key)
                super().send(url, body, headers)
                raise OSError("connection reset")
            return super().send(url, body, headers)

    reports = feed.feed_reports(feed.parse_readings_valid(spark, sf0001)).withColumn(
        "idempotency_key", F.concat_ws("-", F.lit("report"), F.col("line_id").cast("string"))
    )
    delivery.deliver(reports, delivery.submit_url("h", 1), FlakyTransport(folder), backoff=0.0)
    got = delivery.read_requests(spark, folder)
    assert got.count() == 2 * reports.count()
    dedup = got.dropDuplicates(["idempotency_key"])
    expected = {(r.line_id, r.report) for r in reports.collect()}
    assert {(r.line_id, r.body) for r in dedup.collect()} == expected
    assert {r.content_type for r in got.collect()} == {"application/json; charset=utf-8"}
    assert {r.url for r in got.collect()} == {"http://h:1/submit"}


def test_delivery_gives_up_after_bounded_retries(spark, tmp_path):
    class DownTransport(delivery.FolderTransport):
        """A receiver that always refuses (made up for the test)."""

        def send(self, url, body, headers):
            raise OSError("refused")

    df = spark.createDataFrame([("k1", "{}", 1)], "idempotency_key string, report string, line_id long")
    with pytest.raises(Exception):
        delivery.deliver(df, "http://h:1/submit", DownTransport(str(tmp_path)), retries=1, backoff=0.0)


def test_report_delivery_returns_what_was_acknowledged(spark, sf0001):
    class BusyTransport(delivery.DryRunTransport):
        """Answers 503 to the first try of every request (made-up receiver for the test)."""

        def open(self):
            self.tried = set()
            return self

        def send(self, url, body, headers):
            key = headers["Idempotency-Key"]
            first = key not in self.tried
            self.tried.add(key)
            return 503 if first else 202

    class DownTransport(delivery.DryRunTransport):
        """A receiver that always answers 500 (made up for the test)."""

        def send(self, url, body, headers):
            return 500

    reports = feed.reading_report_batch(spark, sf0001).limit(20).withColumn("idempotency_key", F.col("line_id").cast("string"))
    sent = delivery.acknowledged_requests(reports, "http://h:1/submit", BusyTransport(), backoff=0.0).collect()
    assert len({r.idempotency_key for r in sent}) == len(sent) == 20
    with pytest.raises(Exception, match="failed after 2 attempts"):
        delivery.acknowledged_requests(reports, "http://h:1/submit", DownTransport(), retries=1, backoff=0.0).collect()
    batch = {(r.line_id, r.report) for r in feed.reading_report_batch(spark, sf0001).collect()}
    assert {(r.line_id, r.body) for r in live.http_report_delivery(spark, sf0001).collect()} == batch


def test_http_transport_keeps_its_connection_until_a_request_fails(monkeypatch):
    opened = []

    class Connection:
        """A made-up connection whose third request is cut off."""

        def __init__(self, host, port, timeout):
            opened.append((host, port, timeout))

        def request(self, method, path, body, headers):
            self.count = getattr(self, "count", 0) + 1
            if self.count == 3:
                raise ConnectionResetError

        def getresponse(self):
            return Response(b"ok")

        def close(self):
            pass

    class Response(io.BytesIO):
        status = 200

    monkeypatch.setattr(delivery.http.client, "HTTPConnection", Connection)
    transport = delivery.HttpTransport(5.0).open()
    for _ in range(4):
        delivery.post_with_retries(transport, "http://h:81/submit", b"{}", {}, retries=1, backoff=0.0)
    assert opened == [("h", 81, 5.0)] * 2


def test_old_totals_are_removed(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(running, "SNAPSHOTS_KEPT", 2)
    lines = spark.read.parquet(f"{sf0001}/reading_lines.parquet")
    handler = RunningReportBatches(str(tmp_path / "state"), str(tmp_path / "reports"))
    for epoch in (0, 1, 1, 2, 3):
        handler(lines.where(F.col("line_id") % 4 == epoch), epoch)
    assert {p.name for p in (tmp_path / "state").iterdir()} == {"epoch=2", "epoch=3"}
    assert read_epochs(spark, str(tmp_path / "reports")).agg(F.max("n")).first()[0] == feed.parse_readings_valid(spark, sf0001).where("pm is not null").count()


def test_readers_get_the_latest_complete_version(spark, tmp_path):
    for version in (2, 9, 10):
        spark.range(version).write.parquet(str(tmp_path / f"version={version}"))
    (tmp_path / "version=11").mkdir()  # still being written
    assert spark.read.parquet(live.latest_version(spark, str(tmp_path))).count() == 10


def test_city_means_of_the_stream_equal_the_batch(spark, sf0001):
    batch = {tuple(r) for r in feed.mean_lines_by_city(spark, sf0001).collect()}
    assert {tuple(r) for r in live.stream_latest_mean_by_city(spark, sf0001).collect()} == batch


def test_live_entry_point_requires_four_arguments(capsys):
    with pytest.raises(SystemExit) as exc:
        jobs.main(["host", "9999", "dest"])
    assert exc.value.code == 1
    assert "Usage" in capsys.readouterr().err
    args = jobs.parse_args(["a", "1", "b", "2", "--by-city"])
    assert args["by_city"] and args["dest_port"] == 2


def test_socket_source_is_a_text_stream(spark):
    df = socket_lines(spark, "localhost", 9)
    assert df.isStreaming and df.columns == ["value"]


def test_reports_to_folder_and_markers_match_batch(spark, sf0001):
    batch = {(r.line_id, r.report) for r in feed.reading_report_batch(spark, sf0001).collect()}
    folder_rows = live.reports_to_folder(spark, sf0001).collect()
    assert {(r.line_id, r.report) for r in folder_rows} == batch and len(folder_rows) == len(batch)
    pairs = live.shipped_line_marker_stream(spark, sf0001)
    total = spark.read.parquet(f"{sf0001}/reading_lines.parquet").count()
    assert pairs.count() == total and pairs.where("n != 1").count() == 0


def test_foreach_sink_runs_once_per_row_and_skips_empty_batches(spark, sf0001, tmp_path):
    from airseries.streaming.sinks import foreach_sink, skip_empty, trigger_options

    out = tmp_path / "sink"
    out.mkdir()
    target = str(out)

    def record(row):
        with open(os.path.join(target, f"{os.getpid()}.txt"), "a", encoding="utf-8") as fh:
            fh.write(f"{row.line_id}\n")

    lines = spark.read.parquet(f"{sf0001}/reading_lines.parquet")
    foreach_sink(record, ["line_id"])(lines, 0)
    seen = [int(x) for f in out.iterdir() for x in f.read_text().split()]
    assert sorted(seen) == sorted(r.line_id for r in lines.select("line_id").collect())

    calls = []
    guarded = skip_empty(lambda batch, epoch: calls.append(epoch))
    guarded(lines.limit(0), 1)
    guarded(lines.limit(1), 2)
    assert calls == [2]
    assert trigger_options() == {"processingTime": "1 second"}
    assert trigger_options(backfill=True) == {"availableNow": True}


def test_report_lines_pair_with_their_readings(spark):
    # Made-up report texts: "x" three times (a common text), "y" repeated in the folder, "z" lost.
    produced = spark.createDataFrame(
        [(1, "x"), (2, "x"), (3, "x"), (4, "y"), (5, "z"), (6, "w")], "line_id bigint, report string"
    )
    lines = spark.createDataFrame([("x",), ("x",), ("x",), ("y",), ("y",), ("w",)], "report string")
    got = sorted(live.pair_report_lines(lines, produced).collect(), key=lambda r: (r.report, r.line_id or 0))
    assert [(r.line_id, r.report) for r in got] == [(6, "w"), (1, "x"), (2, "x"), (3, "x"), (None, "y"), (4, "y")]


def test_report_lines_that_all_match_are_read_once_more_and_not_shuffled(spark):
    # Made-up reports: repeated texts, an empty one, and rows without a report, which no line can show.
    rows = [(1, "x"), (2, "x"), (3, ""), (None, "z"), (5, None)]
    produced = spark.createDataFrame(rows, "line_id long, report string")
    for lines in (produced.select("report"), produced.select("report").where("report is not null")):
        out = live.pair_report_lines(lines, produced)
        assert sorted(map(tuple, out.collect()), key=str) == sorted(rows[:4], key=str)
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Exchange" not in plan
    none = produced.limit(0)
    assert live.pair_report_lines(none.select("report"), none).collect() == []
    assert live.pair_report_lines(none.select("report"), produced).collect() == []


def test_markers_once_per_line_and_replay_safe(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/reading_lines.parquet")
    handler = live.LineMarkerBatches(str(tmp_path / "pairs"), str(tmp_path / "markers"))
    handler(lines, 0)
    handler(lines, 0)  # a replayed epoch replaces its own markers
    markers = spark.read.text(str(tmp_path / "markers"))
    assert markers.count() == lines.count()
    assert markers.where("value != 'a'").count() == 0
