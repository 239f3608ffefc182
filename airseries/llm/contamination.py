"""Finds passages of evaluation sets in a corpus, also with small edits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airseries.llm.batches import by_bytes
from airseries.session import ensure_on_executors

Q = 8  # characters in a q-gram
BATCH_BYTES = 1 << 20
BLOCK_CHARS = 8 << 20  # passages searched for in one pass over the corpus
SLOT_BITS = 22
HITS = 1 << 20  # shared q-grams listed at once
ALIGNED_AT_ONCE = 256


def normalise(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def qgrams(text: str) -> np.ndarray:
    """The q-gram at each position, as a number made of the low byte of each character.

    Different q-grams may look alike, equal ones never differ, so no shared q-gram is missed.
    """
    low = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint8)[::4].copy()
    if len(low) < Q:
        return np.zeros(0, np.uint64)
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(low, Q)).view("<u8").ravel()


def slots(grams: np.ndarray) -> np.ndarray:
    """A small hash of each q-gram, for a first look-up."""
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


@dataclass
class PassageIndex:
    """The q-grams of a block of passages, with the edits that each passage may have."""

    items: np.ndarray
    texts: list[str]
    edits: np.ndarray
    needed: np.ndarray  # shared q-grams that a match within the edits must have
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    present: np.ndarray
    longest: int

    @classmethod
    def build(cls, items: list[int], texts: list[str], edit_share: float) -> PassageIndex:
        """By the q-gram lemma, ``k`` edits destroy at most ``k * Q`` of a passage's q-grams.

        A passage too short for its share of edits is allowed as many as leave it one q-gram.
        """
        own = [qgrams(text) for text in texts]
        total = np.array([len(g) for g in own], dtype=np.int64)
        edits = np.minimum((np.array([len(t) for t in texts]) * edit_share).astype(np.int64), np.maximum(total - 1, 0) // Q)
        grams = np.concatenate([*own, np.zeros(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        owner = np.repeat(np.arange(len(texts)), total)[order]
        place = np.concatenate([*[np.arange(n) for n in total], np.zeros(0, np.int64)]).astype(np.int64)[order]
        present = np.zeros(1 << SLOT_BITS, bool)
        present[slots(grams)] = True
        return cls(np.array(items), texts, edits, total - edits * Q, grams[order], owner, place, present, max(map(len, texts)))

    def _bands(self, at: np.ndarray, left: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bands of the text's q-grams ``at`` that have ``hits`` in the index from ``left`` on, and their counts."""
        entry = np.repeat(left - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
        owner = self.owner[entry]
        diagonal = np.repeat(at, hits) - self.place[entry] + self.longest
        half = diagonal // (self.edits[owner] + 1)
        return np.unique(np.concatenate([owner << 40 | half, owner << 40 | half + 1]), return_counts=True)

    def candidates(self, text: str) -> list[tuple[int, int]]:
        """(passage, start) of text regions that share enough q-grams with a passage.

        The diagonal of a shared q-gram is the text position where the passage would start.  A match with
        ``k`` edits keeps to ``k + 1`` neighbouring diagonals.  Bands hold twice as many and overlap by half,
        so each match lies whole in one band, which starts at ``start``.
        """
        grams = qgrams(text)
        at = np.flatnonzero(self.present[slots(grams)])
        left = np.searchsorted(self.grams, grams[at], "left")
        hits = np.searchsorted(self.grams, grams[at], "right") - left
        # Long separator lines in text and passage have very many hits, so they are counted a part at a time.
        ends = np.cumsum(hits)
        cuts = np.unique(np.searchsorted(ends, np.arange(HITS, ends[-1] if len(ends) else 0, HITS)))
        counted = [self._bands(at[part], left[part], hits[part]) for part in map(slice, [0, *cuts], [*cuts, len(at)])]
        band, which = np.unique(np.concatenate([bands for bands, _ in counted]), return_inverse=True)
        count = np.bincount(which, np.concatenate([n for _, n in counted]), len(band))
        owner, half = band >> 40, band & (1 << 40) - 1
        enough = count >= self.needed[owner]
        start = (half - 1) * (self.edits[owner] + 1) - self.longest
        return list(zip(owner[enough].tolist(), start[enough].tolist()))


def banded_edits(pairs: list[tuple[str, str, int]], edits: int) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of a passage and a text with the start of a diagonal band: the fewest edits, and the match's end.

    Only cells within the band are computed, for all pairs at once: row by row of the passages, with the
    band's cells side by side.  ``edits`` is the most that any of the passages may have.
    """
    width = 2 * (edits + 1)
    lengths = np.array([len(passage) for passage, _, _ in pairs])
    rows = lengths.max()
    passages = np.zeros((len(pairs), rows), np.uint32)
    texts = np.full((len(pairs), rows + width), 0xFFFFFFFF, np.uint32)  # no character outside the text
    for k, (passage, text, start) in enumerate(pairs):
        passages[k, : len(passage)] = np.frombuffer(passage.encode("utf-32-le", "surrogatepass"), np.uint32)
        part = np.frombuffer(text[max(0, start) : max(0, start + rows + width)].encode("utf-32-le", "surrogatepass"), np.uint32)
        texts[k, max(0, -start) :][: len(part)] = part
    steps = np.arange(width)
    cost = np.zeros((len(pairs), width), np.int64)  # after i characters of a passage, cell c is text position start + i + c
    best, end = np.zeros(len(pairs), np.int64), np.array([start for _, _, start in pairs])
    for i in range(1, rows + 1):
        replaced = cost + (texts[:, i - 1 : i - 1 + width] != passages[:, i - 1 : i])
        missing = np.pad(cost[:, 1:] + 1, ((0, 0), (0, 1)), constant_values=1 << 30)
        cost = np.minimum.accumulate(np.minimum(replaced, missing) - steps, axis=1) + steps  # and characters too many
        done = lengths == i
        best[done] = cost[done].min(axis=1)
        end[done] += i + cost[done].argmin(axis=1)
    return best, end


def matches(index: PassageIndex, texts: list[str]) -> list[tuple[int, int, int, int]]:
    """(text, item id, fewest edits, end of the match) of each passage found in each text."""
    regions = [(row, passage, start) for row, text in enumerate(texts) for passage, start in index.candidates(text)]
    regions.sort(key=lambda region: len(index.texts[region[1]]))  # so that passages aligned together are alike in length
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for k in range(0, len(regions), ALIGNED_AT_ONCE):
        some = regions[k : k + ALIGNED_AT_ONCE]
        pairs = [(index.texts[passage], texts[row], start) for row, passage, start in some]
        best, end = banded_edits(pairs, int(max(index.edits[passage] for _, passage, _ in some)))
        for (row, passage, _), edits, stop in zip(some, best.tolist(), end.tolist()):
            if edits <= index.edits[passage]:
                found[row, passage] = min(found.get((row, passage), (edits, stop)), (edits, stop))
    return [(row, int(index.items[passage]), *match) for (row, passage), match in found.items()]


def passage_blocks(passages: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and normalised texts of the passages, in blocks of about ``BLOCK_CHARS`` characters."""
    items, texts, size = [], [], 0
    for row in passages.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        text = normalise(row.text)
        if len(text) >= Q:
            items.append(row.item_id)
            texts.append(text)
            size += len(text)
        if size >= BLOCK_CHARS:
            yield items, texts
            items, texts, size = [], [], 0
    if texts:
        yield items, texts


def find_passages(docs: DataFrame, passages: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """Find every document that holds a passage with at most ``edit_share`` of its characters edited.

    ``docs`` needs ``doc_id`` and ``text``, ``passages`` needs ``item_id`` and ``text``; other columns are
    ignored.  Case and white space don't matter.  Null and empty texts match nothing, nor do passages
    shorter than 8 characters.  Equal passages each match, and repeated document rows each report.  The passages are searched for in blocks of
    bounded size, each in one pass over the documents.

    Returns one row per document row and passage found: ``doc_id``, ``item_id``, ``edits`` (the fewest) and
    ``position`` (end of the match in the text, lower-cased and with single spaces).
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, edits long, position long"

    def search(index: PassageIndex) -> DataFrame:
        shared = spark.sparkContext.broadcast(index)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in by_bytes(batches, BATCH_BYTES):
                found = matches(shared.value, [normalise(text) for text in batch.column("text").to_pylist()])
                ids = batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64()))
                rest = [pa.array([f[k] for f in found], pa.int64()) for k in (1, 2, 3)]
                yield pa.RecordBatch.from_arrays([ids, *rest], ["doc_id", "item_id", "edits", "position"])

        return rows.mapInArrow(find, schema)

    found = spark.createDataFrame([], schema)
    for items, texts in passage_blocks(passages):
        found = found.unionByName(search(PassageIndex.build(items, texts, edit_share)))
    return found
