"""Removes every byte of long strings that occur more than once, by suffix arrays of the parts that may repeat."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airseries.llm import suffixes
from airseries.llm.batches import by_bytes
from airseries.session import durable, ensure_on_executors, release_unused

GRAM = 16  # bytes that anchor a string, two machine words
STEP = 128  # starts of strings that one excerpt covers at most
CROWD = 4096  # excerpts with a common core that are sorted together; more are cut finer
SHARD_BYTES = 3 << 19  # three ranks fit into one number when up to 2 MB are sorted
BATCH_BYTES = 1 << 20
SEGMENT = 1 << 22
PLACE_BITS = np.uint64(24)
CUT = "id binary, core long, at long, n int, reach int, content binary, several boolean"


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For each start of a string of ``length`` bytes, the place of its anchor: the 16 bytes with the least hash.

    Equal strings have their anchor at the same distance, wherever they stand.
    """
    # The eight bytes from every place on, as one number each.
    eight = np.ndarray(len(data) - 7, np.dtype("<u8"), data, strides=(1,)).copy()
    mixed = eight[:-8] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += eight[8:]
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x94D049BB133111EB)
    least = (mixed >> PLACE_BITS << PLACE_BITS) | np.arange(len(mixed), dtype=np.uint64)
    window, width = length - GRAM + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    return (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)


def cut_excerpts(data: bytes, reach: int | None, length: int, step: int, whole: bool = True) -> Iterator[tuple]:
    """Cut the starts of all strings of ``length`` bytes into excerpts: ``core``, ``at`` and, if ``whole``, ``n`` starts, ``reach``, ``content``.

    ``reach`` is the distance of the first start from its anchor.  Starts are cut where that distance passes a multiple
    of ``step``, so equal strings are in excerpts with an equal core: the bytes that all starts there have in common.
    """
    view = memoryview(data)
    for begin in range(0, max(0, len(data) - length + 1), SEGMENT):
        part = np.frombuffer(view[begin : begin + SEGMENT + length - 1], np.uint8)
        starts = np.arange(len(part) - length + 1)
        distance = anchors(part, length) - starts if reach is None else reach - begin - starts
        cell, anchor = distance // step, distance + starts
        first = np.flatnonzero(np.concatenate([[True], (cell[1:] != cell[:-1]) | (anchor[1:] != anchor[:-1])]))
        sizes = np.diff(np.append(first, len(starts)))
        cores = begin + anchor[first] - cell[first] * step
        for at, n, far, core in zip((begin + first).tolist(), sizes.tolist(), distance[first].tolist(), cores.tolist()):
            name = xxhash.xxh3_64_intdigest(view[core : core + length - step + 1]) - (1 << 63)
            yield (name, at, n, far, xxhash.xxh3_128_digest(view[at : at + n + length - 1])) if whole else (name, at)


def repeated_starts(texts: list[bytes], starts: np.ndarray, several: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """Runs of starts whose strings of ``length`` bytes occur more than once: the text's number, first and last start.

    Of each text only the first ``starts`` strings count, and all of them occur more than once if ``several`` says so.
    The suffix array of all texts has equal strings side by side, with a common prefix of at least their length.  Texts
    that fit into memory together are sorted there, by the strings that count only.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    joined = np.frombuffer(b"".join([*texts, b"\xff"]), np.uint8) + np.uint8(1)  # no UTF-8 text has the byte 255
    if len(joined) <= suffixes.IN_MEMORY:
        edges = np.zeros(len(joined) + 1, np.int8)
        edges[begins] = 1
        edges[begins + starts] -= 1
        order, common = suffixes.sparse_suffix_array(joined, np.cumsum(edges[:-1], dtype=np.int8) > 0, length)
    else:
        scratch = suffixes.Scratch()
        order, common = suffixes.suffix_array(scratch.array(joined), 256, length, scratch)
    repeated = np.zeros(len(joined) + 1, bool)
    start = 0
    while start < len(order):
        end = min(start + BATCH_BYTES, len(order))
        while end < len(order) and common[end] >= length:
            end += 1
        place = order[start:end].astype(np.int64)
        owner = np.searchsorted(begins, place, side="right") - 1
        counts = (place - begins[owner] < starts[owner]).astype(np.int64)
        groups = np.flatnonzero(np.append(True, common[start + 1 : end] < length))
        total = np.add.reduceat(counts * (1 + several[owner]), groups)
        repeated[place] = (np.repeat(total, np.diff(np.append(groups, len(place)))) > 1) & (counts > 0)
        start = end
    edges = np.flatnonzero(repeated[1:] != repeated[:-1]) + 1
    if repeated[0]:
        edges = np.append(0, edges)
    owner = np.searchsorted(begins, edges[::2], side="right") - 1
    yield from zip(owner.tolist(), (edges[::2] - begins[owner]).tolist(), (edges[1::2] - 1 - begins[owner]).tolist())


def find_repeats(texts: DataFrame, length: int, step: int = STEP) -> DataFrame:
    """Where strings of ``length`` bytes that occur more than once start: ``id``, ``first``, ``last``.

    ``texts`` has ``id`` and ``text`` (both binary), ``several`` (whether the text stands in several places) and
    ``reach`` (null for whole texts; for excerpts, see ``cut_excerpts``).

    Only excerpts whose core occurs elsewhere are kept, one of each content.  Those with an equal core go to the same
    shard, which is sorted by itself.  Where very many excerpts share a core, as around a common passage, they are cut
    again, with fewer starts and longer cores, until few are left or all are equal.
    """

    def cores_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, BATCH_BYTES):
            cores, places, several = [], [], []
            for row in batch.to_pylist():
                own = list(cut_excerpts(row["text"], row["reach"], length, step, whole=False))
                if own:
                    core, at = np.array(own, np.int64).T
                    cores.append(core)
                    places.append(at + np.int64(xxhash.xxh3_64_intdigest(row["id"]) >> 1))
                    several.append(np.full(len(own), row["several"]))
            if cores:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (cores, places, several)], ["core", "place", "several"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, BATCH_BYTES):
            rows = []
            for row in batch.to_pylist():
                rows += [(row["id"], *piece, row["several"]) for piece in cut_excerpts(row["text"], row["reach"], length, step)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is not None and rows.num_rows:
            contents = rows["content"].to_pylist()
            found = list(repeated_starts(rows["text"].to_pylist(), rows["n"].to_numpy().astype(np.int64), rows["several"].to_numpy(), length))
            if found:
                owner, first, last = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array([contents[i] for i in owner], pa.binary()), pa.array(first, pa.int64()), pa.array(last, pa.int64())], ["content", "first", "last"])

    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()]
    schema = pa.schema(list(zip(["id", "core", "at", "n", "reach", "content", "several"], kinds)))
    texts = texts.select("id", "text", "several", "reach")
    repeated = lambda place: (F.min(place) != F.max(place)) | F.max("several")
    cores = texts.mapInArrow(cores_of, "core long, place long, several boolean").groupBy("core").agg(repeated("place").alias("repeated"))
    live = durable(texts.mapInArrow(cut, CUT).join(cores.where("repeated").select("core"), "core"))
    release_unused(texts.sparkSession)
    distinct = live.groupBy("core", "content").agg(F.min(F.struct("id", "at", "n", "reach")).alias("own"), repeated(F.xxhash64("id", "at")).alias("several"))
    crowds = distinct.groupBy("core").agg(F.count("*").alias("crowd"))
    distinct = distinct.join(crowds, "core").select("core", "content", "several", "own.*", "crowd")
    text = F.substring("text", (F.col("at") + 1).cast("int"), F.col("n") + length - 1)
    excerpts = durable(distinct.join(texts.select("id", "text"), "id").select("core", "content", "several", "n", "reach", "crowd", text.alias("text")))
    release_unused(texts.sparkSession)
    size, crowd = excerpts.agg(F.sum(F.length("text")), F.max("crowd")).first()
    shards = max(texts.sparkSession.sparkContext.defaultParallelism, (size or 0) // SHARD_BYTES + 1)
    found = excerpts.where(F.col("crowd") <= CROWD).select("core", "content", "several", "n", "text").repartition(shards, "core").mapInArrow(sort, "content binary, first long, last long")
    if (crowd or 0) > CROWD:
        finer = excerpts.where(F.col("crowd") > CROWD).select(F.col("content").alias("id"), "text", "several", "reach")
        found = found.unionByName(find_repeats(finer, length, max(1, step // 8)).withColumnRenamed("id", "content"))
    return live.select("id", "at", "content").join(durable(found), "content").select("id", (F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("last")).alias("last"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts elsewhere, in any text.

    ``docs`` needs ``doc_id`` and ``text``; texts are UTF-8 bytes.  All copies go, the first one too; strings may overlap,
    and are judged on the texts as given.  Null texts count as empty; texts shorter than ``length`` stay.  Rows equal in
    ``doc_id`` and text are one document; rows without an id count as documents of the id null.

    Returns all columns of ``docs`` and ``kept`` (the remaining bytes; cuts may split a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal runs removed), in place of columns of these names.
    """
    if length < GRAM + STEP:
        raise ValueError(f"strings must have at least {GRAM + STEP} bytes")
    ensure_on_executors(docs.sparkSession)
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.encode(F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text"))), "utf-8")
    texts = docs.select(key.alias("id"), F.encode(text, "utf-8").alias("text"), F.lit(False).alias("several"), F.lit(None).cast("int").alias("reach"))
    found = find_repeats(texts.where(F.length("text") >= length), length)
    spans = durable(found.distinct()).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, BATCH_BYTES, ("bytes",)):
            kept, counts = [], []
            for data, own in zip(batch.column("bytes").to_pylist(), batch.column("spans").to_pylist()):
                n = runs = 0
                if own:
                    edges = np.zeros(len(data) + 1, np.int64)
                    np.add.at(edges, [s["first"] for s in own], 1)
                    np.add.at(edges, [s["last"] + length for s in own], -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    n, runs = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                kept.append(data)
                counts.append((len(data) + n, n, runs))
            columns = [batch.column("row"), pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in zip(*counts)]]
            yield pa.RecordBatch.from_arrays(columns, ["row", *added])

    release_unused(docs.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("row")
    data = F.encode(F.coalesce(F.col("row.text").cast("string"), F.lit("")), "utf-8").alias("bytes")
    rows = docs.select(row, key.alias("id")).join(spans, "id", "left").select("row", data, "spans")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(remove, f"row {kind}, kept binary, n_bytes long, n_removed long, n_spans long").select("row.*", *added)
