"""The tree of all conversation beginnings, with what their shared turns save, from compact tries built in parallel."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airseries.session import durable, ensure_on_executors

ROOT = b""
HELD = 1 << 19  # turns that a task's trie refers to before it is handed on
ROWS = 1 << 14
JOINED = 1 << 16  # conversation ids in one piece of text
NODE = "node binary, parent binary, depth long, before long, chars long, n long, total long, owned long, leaves long, first struct<conv_id:long,total:long,owned:long>"


def two_fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the greatest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """A branching or end point; its edge holds the turns after ``top`` up to ``depth``."""

    __slots__ = ("path", "sums", "top", "depth", "parent", "counts", "first")

    def __init__(self, path: list[bytes], sums: list[int], top: int, depth: int, parent: Node | None) -> None:
        self.path, self.sums, self.top, self.depth, self.parent = path, sums, top, depth, parent
        self.counts, self.first = [0, 0, 0, 0], None

    def add(self, counts: list[int], first: tuple) -> None:
        self.counts = [a + b for a, b in zip(self.counts, counts)]
        self.first = first if self.first is None else min(self.first, first)


class Trie:
    """Z-fast trie of conversations, each given by the hashes of its beginnings of 1, 2, 3, ... turns.

    ``handles`` finds a node by the hash at the two-fattest depth of its edge, ``edges`` by the hash of its first turn.
    """

    def __init__(self) -> None:
        self.root = Node([], [0], 0, 0, None)
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}
        self.held = 0

    def _hang(self, node: Node) -> Node:
        self.edges[node.path[node.top]] = node
        self.handles[node.path[two_fattest(node.top, node.depth) - 1]] = node
        return node

    def exit_node(self, path: list[bytes]) -> Node:
        """The node on whose edge the conversation leaves the trie or ends, by a binary search for handles."""
        node, low, high = self.root, 0, len(path)
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[middle - 1])
            if found is None:
                high = middle - 1
            elif found.depth <= len(path) and found.path[found.depth - 1] == path[found.depth - 1]:
                node, low = found, found.depth
            else:
                return found
        return self.edges.get(path[node.depth], node) if node.depth < len(path) else node

    def insert(self, path: list[bytes], sums: list[int], counts: list[int], first: tuple) -> None:
        """Add a conversation; an edge that it leaves halfway is cut there."""
        node = self.exit_node(path)
        same, end = node.top, min(node.depth, len(path))
        while same < end:
            middle = (same + end + 1) // 2
            if node.path[middle - 1] == path[middle - 1]:
                same = middle
            else:
                end = middle - 1
        if same < node.depth:
            del self.handles[node.path[two_fattest(node.top, node.depth) - 1]]
            upper = self._hang(Node(node.path, node.sums, node.top, same, node.parent))
            node.top, node.parent = same, upper
            self._hang(node)
            node = upper
        if same < len(path):
            node = self._hang(Node(path, sums, same, len(path), node))
            self.held += len(path)
        node.add(counts, first)

    def rows(self) -> Iterator[tuple]:
        """One row for each beginning: edges are expanded into their turns."""
        for node in sorted({id(n): n for n in self.edges.values()}.values(), key=lambda n: -n.depth):
            first = dict(zip(("conv_id", "total", "owned"), node.first))
            for depth in range(node.top + 1, node.depth + 1):
                before = node.sums[depth - 1]
                parent = node.path[depth - 2] if depth > 1 else ROOT
                yield node.path[depth - 1], parent, depth, before, node.sums[depth] - before, *node.counts, first
            node.parent.add(node.counts, node.first)
        if self.root.first:
            yield ROOT, None, 0, 0, 0, *self.root.counts, dict(zip(("conv_id", "total", "owned"), self.root.first))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation, a hash for each of its beginnings (``path``) and the code points up to there (``sums``).

    Texts are hashed before they are shuffled, so a task sees 16 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    schema = pa.schema([("conv_id", pa.int64()), ("path", pa.list_(pa.binary())), ("sums", pa.list_(pa.int64()))])

    def conversations_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        own, path, sums = None, [], [0]
        for batch in batches:
            for conv_id, digest, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "chars"))):
                if conv_id != own:
                    if own is not None:
                        yield own, path, sums
                    own, path, sums = conv_id, [], [0]
                if digest is not None:
                    path.append(hashlib.blake2b((path[-1] if path else ROOT) + digest, digest_size=16).digest())
                    sums.append(sums[-1] + chars)
        if own is not None:
            yield own, path, sums

    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    return ordered.mapInArrow(lambda batches: _batches(conversations_of(batches), schema), "conv_id long, path array<binary>, sums array<long>")


def _beginnings(paths: DataFrame) -> DataFrame:
    """All beginnings of ``paths`` with sums over the conversations that start so.

    Each task inserts its batches into a trie of its own, which joins what they share before anything is shuffled.
    """
    first = pa.struct([("conv_id", pa.int64()), ("total", pa.int64()), ("owned", pa.int64())])
    names = ["node", "parent", "depth", "before", "chars", "n", "total", "owned", "leaves", "first"]
    schema = pa.schema(list(zip(names, [pa.binary(), pa.binary(), *[pa.int64()] * 7, first])))

    def nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trie = Trie()
        for batch in batches:
            for conv_id, path, sums, owned, leaves in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sums", "owned", "leaves"))):
                trie.insert(path, sums, [1, sums[-1], owned, leaves], (conv_id, sums[-1], owned))
                if trie.held > HELD:
                    yield from trie.rows()
                    trie = Trie()
        yield from trie.rows()

    nodes = paths.mapInArrow(lambda batches: _batches(nodes_of(batches), schema), NODE)
    sums = [F.sum(c).alias(c) for c in ("n", "total", "owned", "leaves")]
    same = [F.min(c).alias(c) for c in ("parent", "depth", "before", "chars")]
    return nodes.groupBy("node").agg(*same, *sums, F.min("first").alias("first"))


def _digests_of_ends(paths: DataFrame) -> DataFrame:
    """Per beginning, the SHA-256 digest of the ids of the conversations that end there, ascending, joined by commas.

    A digest reads its text in order, so one task must see all of it.  Other tasks sort the ids and join them beforehand.
    """
    ends = paths.select(F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT)).alias("node"), "conv_id")
    pieces_schema = pa.schema([("node", pa.binary()), ("least", pa.int64()), ("ids", pa.string())])
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        node, ids = None, []
        for batch in batches:
            for own, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (own != node or len(ids) == JOINED):
                    yield node, ids[0], ",".join(map(str, ids))
                    ids = []
                node = own
                ids.append(conv_id)
        if ids:
            yield node, ids[0], ",".join(map(str, ids))

    def digests_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        node, digest = None, None
        for batch in batches:
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if own == node:
                    digest.update(b",")
                else:
                    if digest is not None:
                        yield node, digest.hexdigest()
                    node, digest = own, hashlib.sha256()
                digest.update(ids.encode())
        if digest is not None:
            yield node, digest.hexdigest()

    ordered = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ordered.mapInArrow(lambda batches: _batches(pieces_of(batches), pieces_schema), "node binary, least long, ids string")
    pieces = pieces.repartition("node").sortWithinPartitions("node", "least")
    return pieces.mapInArrow(lambda batches: _batches(digests_of(batches), schema), "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from none of their turns to all of them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are ordered by ``turn``,
    nulls first, ties by a hash of role and text; null roles and texts are empty.  Rows without an id are left out, and
    repeated rows are repeated turns.  ``conversations`` may name further ids, which have no turns if ``turns`` has none.
    Without conversations there is no row.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (beginnings below, itself included, that none continues), ``saved_tokens`` (code points saved below if
    each shared turn is kept once), ``ends_sha256`` (digest of the ids that end here) and ``node`` (a hash).

    A beginning belongs to its smallest conversation, so each conversation owns a last stretch of its own path.  What
    lies below a beginning is then a sum over its conversations, and no tree has to be walked across tasks.
    """
    ensure_on_executors(turns.sparkSession)
    paths = durable(conversation_paths(turns, conversations))
    plain = paths.withColumns({"owned": F.lit(0).cast("long"), "leaves": F.lit(0).cast("long")})
    nodes = durable(_beginnings(plain))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = durable(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))
    owners = nodes.groupBy(F.col("first.conv_id").alias("conv_id")).agg(F.sum("chars").alias("owned"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _beginnings(paths.join(owners, "conv_id")).select("node", "owned", "leaves", F.col("first.owned").alias("owned_by_first"))
    out = nodes.drop("owned", "leaves").join(below, "node").join(_digests_of_ends(paths), "node", "left")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("first.conv_id").alias("parent_conv_id"))
    distinct = F.col("first.total") - F.col("before") + F.col("owned") - F.col("owned_by_first")
    return out.join(parents, "parent", "left").select(
        F.col("first.conv_id").alias("conv_id"),
        "depth",
        "parent_conv_id",
        F.col("n").alias("n_convs"),
        "n_children",
        F.col("leaves").alias("n_leaves"),
        (F.col("total") - F.col("n") * F.col("before") - distinct).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        "node",
    )
