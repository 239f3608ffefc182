"""Values that stand out from their neighbours in time, judged by medians, which single faults don't move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airseries.operators.running import equal_ranges, positions

REACH = 12  # neighbours on each side
LIMIT = 3 * 1.4826  # three standard deviations, as the median deviation of normal values is 1 / 1.4826 of one
BLOCK = 4096  # rows of one series that a task sorts together


def median_of(values: Column) -> Column:
    """The median of an array without NULLs; of an even number of values, the mean of the middle two."""
    ordered = F.array_sort(values)
    n = F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / F.lit(2.0)


def mark_outliers(rows: DataFrame, key: str, order: list[str], value: str, reach: int = REACH, limit: float = LIMIT) -> DataFrame:
    """Add ``neighbours, median, spread, suspect`` to each row; rows with a NULL value are left out.

    A row's neighbours are itself and up to ``reach`` rows before and after it in its key's ``order``, which should be
    unique.  ``spread`` is the median distance of their values from their ``median``.  A row is ``suspect`` if its value is
    further than ``limit`` spreads from the median.

    A key's rows are numbered and cut into blocks, each with ``reach`` rows of the blocks beside it, so a key that holds
    most rows still spreads over many tasks.
    """
    known = equal_ranges(rows.where(F.col(value).isNotNull()), [key, *order])
    numbered = positions(known, [key], order, [F.col("range")], idx_col="__idx").drop("range")
    block = lambda shift: F.floor((F.col("__idx") + shift) / BLOCK)
    blocks = numbered.withColumn("__block", F.explode(F.array_distinct(F.array(block(-reach), block(0), block(reach)))))
    near = Window.partitionBy(key, "__block").orderBy("__idx").rowsBetween(-reach, reach)
    judged = blocks.withColumn("__near", F.collect_list(value).over(near)).where(F.col("__block") == block(0))
    judged = judged.withColumn("median", median_of(F.col("__near")))
    spread = median_of(F.transform("__near", lambda v: F.abs(v - F.col("median"))))
    judged = judged.withColumn("neighbours", F.size("__near").cast("long")).withColumn("spread", spread)
    suspect = F.abs(F.col(value) - F.col("median")) > limit * F.col("spread")
    return judged.withColumn("suspect", suspect).drop("__idx", "__block", "__near")
