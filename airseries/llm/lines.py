"""Deletes runs of lines that repeat across or within documents, keeping the first copy.

All work is done by DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airseries.session import durable

POSITION = ["doc", "line"]


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that aren't blank: ``doc``, ``line`` (their number), ``at`` (with blank lines counted), ``name``, ``chars``."""
    described = F.transform(
        F.split("text", "\n"), lambda line, at: F.struct(at.alias("at"), F.xxhash64(F.trim(line)).alias("name"), F.length(F.trim(line)).alias("chars"))
    )
    exploded = docs.where("doc_id is not null").select(_doc_key().alias("doc"), F.posexplode(F.filter(described, lambda line: line.chars > 0)).alias("line", "own"))
    return exploded.select("doc", "line", "own.*")


def _doc_key() -> Column:
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def _repeated(blocks: DataFrame, *names: str) -> DataFrame:
    """Blocks whose ``names`` occur more than once, with ``later``: whether an earlier block has the same.

    Names are counted before blocks are joined with them, so a very common line is no burden.
    """
    place = F.struct(*POSITION)
    classes = blocks.groupBy(*names).agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    return blocks.join(classes, list(names)).withColumn("later", F.col("first") < place).drop("first", "copies")


def repeated_runs(docs: DataFrame, min_chars: int = 150) -> DataFrame:
    """Where documents repeat earlier ones: per document, ranges of lines that are later copies of a run.

    A suffix is the sequence of lines from some line to the document's end.  Prefix doubling names the first
    1, 2, 4, ... lines of each suffix, from the names of its halves, and drops suffixes as soon as no other
    starts alike.  Suffixes that share at least ``min_chars`` characters of whole lines form an interval of
    the suffix array with that common prefix.  All but the first of an interval start a later copy.  The
    same is done backwards for the last lines of each run.  The ranges of a document's later copies together
    are exactly its lines in runs of at least ``min_chars`` characters that occur before.

    "Earlier" means by ``doc_id``, then by line.  Returns ``doc_id``, ``text_hash`` and ``ranges``, an array
    of (from, to) line numbers from 0, blank lines counted.
    """
    # Rows equal in id and text have the same places, each of which counts once.
    shared = durable(_repeated(_lines(docs), "name", "chars").distinct())
    # Character totals run over repeated lines only; a run can't reach over any other line.
    in_doc = Window.partitionBy("doc").orderBy("line")
    own = F.struct("line", "at")
    runs = shared.withColumn("total", F.sum("chars").over(in_doc)).withColumn("number", F.row_number().over(in_doc))
    by_chars = Window.partitionBy("doc").orderBy("before")
    runs = runs.withColumn("before", F.col("total") - F.col("chars"))
    # The last line that starts min_chars before this line's end; from there on, the run is long enough.
    spots = runs.select("doc", "before", "total", "line", "at", "number", F.lit(True).alias("starts"))
    ends = runs.select("doc", F.col("total").alias("before"), "total", "line", "at", "number", F.lit(False).alias("starts"))
    marks = spots.unionByName(ends)
    line = F.struct("line", "at", "number")
    backward = F.last(F.when(F.col("starts"), line), True).over(by_chars.rangeBetween(Window.unboundedPreceding, -min_chars))
    forward = F.first(F.when(~F.col("starts"), line), True).over(by_chars.rangeBetween(min_chars, Window.unboundedFollowing))
    marks = marks.select("doc", "starts", line.alias("own"), backward.alias("from"), forward.alias("to"))
    windows = marks.select(
        "doc", F.when(F.col("starts"), F.col("own")).otherwise(F.col("from")).alias("a"), F.when(F.col("starts"), F.col("to")).otherwise(F.col("own")).alias("b")
    )
    windows = windows.where("b.line - a.line = b.number - a.number").select(
        "doc", F.col("a.line").alias("line"), F.col("b.line").alias("last"), F.col("a.at").alias("at"), F.col("b.at").alias("until")
    )
    windows = durable(windows.distinct())

    later, size = None, 1
    longest = windows.agg(F.max(F.col("last") - F.col("line") + 1)).first()[0] or 0
    blocks = shared.select("doc", "line", "name", "chars")
    while size <= longest:
        # A window of size to 2 * size lines is named by its first and its last block of that size.
        of_size = windows.where(F.col("last") - F.col("line") + 1 >= size).where(F.col("last") - F.col("line") + 1 < 2 * size)
        tail = blocks.select("doc", (F.col("line") + size - 1).alias("last"), F.col("name").alias("tail"))
        named = of_size.join(blocks, POSITION).join(tail, ["doc", "last"]).withColumn("lines", F.col("last") - F.col("line"))
        found = durable(_repeated(named, "lines", "name", "tail").where("later").select("doc", "at", "until"))
        later = found if later is None else later.unionByName(found)
        ahead = in_doc.rangeBetween(size, size)
        doubled = blocks.withColumn("next", F.first(F.struct("name", "chars")).over(ahead)).where("next is not null")
        doubled = doubled.select("doc", "line", F.xxhash64("name", "next.name").alias("name"), (F.col("chars") + F.col("next.chars")).alias("chars"))
        size *= 2
        if size <= longest:
            blocks = durable(_repeated(doubled, "name", "chars").drop("later"))
    if later is None:
        later = windows.select("doc", "at", "until")
    # Overlapping ranges become one.
    before = Window.partitionBy("doc").orderBy("at", "until")
    later = later.distinct().withColumn("reached", F.max("until").over(before.rowsBetween(Window.unboundedPreceding, -1)))
    later = later.withColumn("range", F.count_if(F.coalesce(F.col("at") > F.col("reached") + 1, F.lit(True))).over(before))
    ranges = later.groupBy("doc", "range").agg(F.min("at").alias("from"), F.max("until").alias("to"))
    return ranges.groupBy("doc").agg(F.collect_list(F.struct("from", "to")).alias("ranges")).select("doc.*", "ranges")


def delete_repeated_lines(docs: DataFrame, min_chars: int = 150) -> DataFrame:
    """Delete from every text the runs of lines that an earlier text, or the text itself, already has.

    ``docs`` needs ``doc_id`` and ``text``; all columns are kept, with their names.  Only runs of at least
    ``min_chars`` characters count, so short notices and headings stay.  Lines are equal if they are so
    without outer spaces.  Null and empty texts stay as they are; so do rows without an id, which count for nothing.  Rows that
    are equal in id and text count as one document.

    Adds ``lines_deleted``, in place of any column of that name.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "lines_deleted"]).alias("row"), "doc_id", "text")
    runs = repeated_runs(docs.select("doc_id", F.col("text").cast("string")), min_chars)
    rows = rows.withColumn("text_hash", F.xxhash64("text")).join(runs, ["doc_id", "text_hash"], "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, at: ~F.exists("ranges", lambda r: at.between(r["from"], r["to"])))
    text = F.when(F.col("ranges").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    deleted = F.coalesce(F.aggregate("ranges", F.lit(0), lambda n, r: n + r["to"] - r["from"] + 1), F.lit(0))
    return rows.select(F.col("row").withField("text", text).alias("row"), deleted.alias("lines_deleted")).select("row.*", "lines_deleted")
