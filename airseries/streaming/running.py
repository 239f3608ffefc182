"""Running means carried across micro-batches, replay-safe, without a single hot task.

Structured Streaming has no analytic windows on streams, and a constant state key (for the mean over
all cities) would send every reading through one task.  ``RunningReportBatches`` is instead a
``foreachBatch`` handler:

* the state is the table of totals ``(keys..., _rows, n, total)`` after each epoch, written as a
  snapshot ``<state>/epoch=<id>``; epoch ``e`` reads the snapshot of ``e - 1`` and overwrites its own,
  so a replayed epoch (after a failure or restart) reads the same offsets and writes the same
  results: nothing is double-counted, and an empty epoch carries the totals forward unchanged;
* within the epoch, readings are ordered by ``batch_id, time, line_id`` and the running figures come
  from the two-level running totals of ``airseries.operators.running``, offset by the state;
* results go to ``<output>/epoch=<id>`` with overwrite, which the file commit protocol makes
  all-or-nothing; optional delivery (HTTP or any transport) follows, at least once.

Only the latest snapshots of the totals are kept; a restart needs the last one or two.

The handler reads state from files, never from the previous batch's lineage, so the plan of each
epoch stays the same size however long the stream runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airseries.functions.parse import accepted_readings, rejected_lines
from airseries.plans.feed import feed_reports
from airseries.streaming import delivery
from airseries.streaming.sources import number_lines

SNAPSHOTS_KEPT = 10
STATE_COLUMNS = ("_rows", "n", "total")
REPORT_SCHEMA = (
    "line_id BIGINT, batch_id BIGINT, time TIMESTAMP_NTZ, name STRING, pm INT, "
    "n BIGINT, total BIGINT, avg_pm DOUBLE, report STRING"
)


class RunningReportBatches:
    """``foreachBatch`` handler computing per-reading running means and reports of a feed stream.

    ``keys`` is ``()`` for the mean over all cities or ``("name",)`` per city.  Each epoch writes the
    rows ``line_id, batch_id, time, name, pm, n, total, avg_pm, report`` to ``output``.  With ``url``
    each report is POSTed through ``transport``, or, with ``record_dir``, its request is recorded
    there per epoch instead of sent.  Lines that are no readings are kept in ``quarantine_dir``, if given.
    """

    def __init__(
        self,
        state_dir: str,
        output_dir: str,
        keys: Sequence[str] = (),
        url: str | None = None,
        transport=None,
        key_prefix: str = "report",
        text_dir: str | None = None,
        record_dir: str | None = None,
        quarantine_dir: str | None = None,
    ):
        self.state_dir = state_dir.rstrip("/")
        self.output_dir = output_dir.rstrip("/")
        self.keys = list(keys)
        self.url = url
        self.transport = transport
        self.key_prefix = key_prefix
        self.text_dir = text_dir.rstrip("/") if text_dir else None
        self.quarantine_dir = quarantine_dir.rstrip("/") if quarantine_dir else None
        self.record_dir = record_dir.rstrip("/") if record_dir else None
        self._snapshots: list[str] = []  # written by this handler, oldest first

    def _state(self, spark, epoch_id: int) -> DataFrame | None:
        if epoch_id == 0:
            return None
        schema = ", ".join([f"{k} STRING" for k in self.keys] + ["_rows BIGINT", "n BIGINT", "total BIGINT"])
        return spark.read.schema(schema).parquet(f"{self.state_dir}/epoch={epoch_id - 1}")

    def _save_state(self, totals: DataFrame, epoch_id: int) -> None:
        """Write the snapshot of an epoch and remove the oldest ones that this handler has written."""
        spark, folder = totals.sparkSession, f"{self.state_dir}/epoch={epoch_id}"
        totals.write.mode("overwrite").parquet(folder)
        if folder not in self._snapshots:
            self._snapshots.append(folder)
        while len(self._snapshots) > SNAPSHOTS_KEPT:
            path = spark._jvm.org.apache.hadoop.fs.Path(self._snapshots.pop(0))
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    def _run_id(self, spark) -> str:
        """A random name of this stream, kept with its state: equal in retries and restarts, new in a new run."""
        folder = f"{self.state_dir}-run"
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        if not path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path):
            spark.createDataFrame([(uuid.uuid4().hex[:12],)], "id string").coalesce(1).write.mode("overwrite").text(folder)
        return spark.read.text(folder).first()[0]

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if "line_id" not in batch.columns:
            batch = number_lines(batch, epoch_id)
        offsets = self._state(spark, epoch_id)
        lines = batch.select("line_id", "batch_id", "value")
        readings = accepted_readings(lines).persist()
        try:
            if self.quarantine_dir:
                rejected_lines(lines).write.mode("overwrite").parquet(f"{self.quarantine_dir}/epoch={epoch_id}")
            reports = feed_reports(readings, by_city=bool(self.keys), offsets=offsets)
            reports.write.mode("overwrite").parquet(f"{self.output_dir}/epoch={epoch_id}")
            written = spark.read.schema(REPORT_SCHEMA).parquet(f"{self.output_dir}/epoch={epoch_id}")
            if self.text_dir:
                written.select("report").write.mode("overwrite").option("lineSep", "\n").text(
                    f"{self.text_dir}/epoch={epoch_id}"
                )
            if self.url:
                keyed = written.withColumn(
                    "idempotency_key", F.concat_ws("-", F.lit(self.key_prefix), F.lit(self._run_id(spark)), F.col("line_id").cast("string"))
                )
                if self.record_dir:
                    delivery.record_requests(keyed, self.url, f"{self.record_dir}/epoch={epoch_id}")
                else:
                    delivery.deliver(keyed, self.url, self.transport)
            totals = readings.groupBy(*self.keys).agg(
                F.count(F.lit(1)).alias("_rows"),
                F.count("pm").alias("n"),
                F.sum("pm").alias("total"),
            )
            if offsets is not None:
                totals = totals.unionByName(offsets.select(*self.keys, *STATE_COLUMNS)).groupBy(*self.keys).agg(
                    *[F.sum(c).alias(c) for c in STATE_COLUMNS]
                )
            self._save_state(totals, epoch_id)
        finally:
            readings.unpersist()


def read_epochs(spark, folder: str) -> DataFrame:
    """All rows written by the epochs of a handler (the ``epoch`` column is dropped)."""
    return spark.read.schema(REPORT_SCHEMA + ", epoch BIGINT").parquet(folder).drop("epoch")
