"""Token counts of whole texts."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airseries.llm.batches import by_bytes
from airseries.session import ensure_on_executors

BATCH_BYTES = 1 << 20
#: Parts whose counts a worker remembers; the memory is emptied when full.
REMEMBERED = 500_000
#: Unicode's white space, as the tokenizers' patterns understand it.
WHITE = " \t-\r\x85\xa0  -     　"
#: No token of a byte-level BPE reaches from other characters into white space after them.
SAFE_PARTS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


class TokenCounter:
    """Counts tokens batch by batch; equal parts of texts are encoded once while they are remembered."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(tokenizer)
        self.encoder.no_truncation()
        self.encoder.no_padding()
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        parts = [SAFE_PARTS.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*parts).difference(self.known))
        self.known.update(zip(new, map(len, self.encoder.encode_batch_fast(new, add_special_tokens=False))))
        counts = [sum(map(self.known.__getitem__, own)) for own in parts]
        for part in new:
            if len(part) > 100:  # rare, and large to keep
                del self.known[part]
        return counts


@lru_cache(maxsize=1)
def _counter(tokenizer: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return TokenCounter(tokenizer)


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Count the tokens of every text with a byte-level BPE stored for the ``tokenizers`` library.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer`` is a file that every
    executor can read, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.  Nothing
    is truncated or added; special strings in a text count as the library treats them by default.
    Null and empty texts have no bytes and no tokens; repeated rows are counted each.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).
    """
    ensure_on_executors(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for batch in by_bytes(batches, BATCH_BYTES):
            texts = batch.column("text")
            n_tokens = np.array(counter.count([text or "" for text in texts.to_pylist()]), dtype=np.int64)
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, pa.array(n_tokens)], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
