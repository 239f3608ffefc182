"""Micro-batch plumbing for live jobs: trigger settings, an empty-batch guard and a per-record sink.

* ``trigger_options`` gives the writer's trigger: one-second micro-batches for live input, or
  ``availableNow`` to work through everything already available (backfill) and stop.
* ``skip_empty`` wraps a ``foreachBatch`` handler so that a batch without rows starts no work.
  ``isEmpty`` runs a one-row job, far cheaper than a full write. Do not use it for handlers that
  carry state from epoch to epoch (such as the running means), which must also see empty epochs.
* ``foreach_sink`` turns a per-record function into a ``foreachBatch`` handler. The function runs on
  the executors, one task per partition, so records never pass through the Spark driver. Tasks may be
  retried, so the side effect happens at least once per record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

LIVE_INTERVAL = "1 second"


def trigger_options(interval: str = LIVE_INTERVAL, backfill: bool = False) -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``."""
    return {"availableNow": True} if backfill else {"processingTime": interval}


def skip_empty(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that calls ``handler`` only for batches with at least one row."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            handler(batch, epoch_id)

    return run


def foreach_sink(
    fn: Callable[[object], None],
    columns: Sequence[str] | None = None,
    skip_empty_batches: bool = True,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler running ``fn(row)`` on the executors for every row of a batch.

    ``columns`` limits the rows to those columns (fewer bytes shipped to the Python workers).
    """

    def run(batch: DataFrame, epoch_id: int) -> None:
        from airseries.session import ensure_on_executors

        rows = batch.select(*columns) if columns else batch
        ensure_on_executors(rows.sparkSession)

        def each(partition):
            for row in partition:
                fn(row)

        rows.foreachPartition(each)

    return skip_empty(run) if skip_empty_batches else run


def start_micro_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str = LIVE_INTERVAL,
    backfill: bool = False,
) -> StreamingQuery:
    """Start ``stream`` through ``handler`` in micro-batches, recovering from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger_options(interval, backfill)).start()
