"""Arrow batches of texts, cut by their size in bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_bytes(batches: Iterator[pa.RecordBatch], max_bytes: int, columns: tuple[str, ...] = ("text",)) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of a part hold at most ``max_bytes``; a longer text stands alone.

    Rows keep their order.  Memory then depends on ``max_bytes`` and the longest text, not on the row count.
    """
    for batch in batches:
        sizes = [pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False) for c in columns]
        ends = np.cumsum(sum(sizes), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
