"""Running (cumulative) totals along an order, without sending a whole key through one task.

A plain ``Window.partitionBy(keys).orderBy(order)`` puts every row of a key in one task, and an
unkeyed window puts the whole table in one partition.  With a hot city holding a large share of all
readings that does not scale.  ``running_totals`` splits the order into *buckets* (for example the
hour of the reading time) and works in two levels:

1. aggregate rows per ``(keys, bucket)``: row count, count and sum of the measure
   (partial aggregation happens before the shuffle);
2. prefix-sum that bucket table per key (it is small: one row per key and bucket), giving each bucket
   the totals of all earlier buckets, plus optional starting offsets per key (stream state);
3. join the offsets back and finish with a window partitioned by ``(keys, bucket)``, so the rows of a
   hot key are spread over as many tasks as it has buckets.

Buckets must never decrease along the order: if row a precedes row b then bucket(a) <= bucket(b).
Truncations of the leading order column (an hour of ``time``) qualify, and so do ``equal_ranges``.
Adaptive execution decides at run time whether the bucket table is small enough to broadcast; if it
is not, the join falls back to a sort-merge join on ``(keys, bucket)``, whose partitioning the final
window then reuses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airseries.session import durable

# Copies of one row generated per chunk when identical rows are collapsed.
COPY_CHUNK = 4096


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    buckets: Sequence[Column],
    value: str | None = None,
    offsets: DataFrame | None = None,
    rows_col: str = "_rows",
    n_col: str = "_n",
    sum_col: str = "_sum",
    collapse_copies: bool = False,
    copy_chunk: int = COPY_CHUNK,
    weight: str | None = None,
) -> DataFrame:
    """Add cumulative totals, up to and including each row, within each key.

    Adds ``rows_col`` (rows so far, 1-based), and when ``value`` is given ``n_col`` (non-NULL values
    so far) and ``sum_col`` (their sum).  ``offsets`` may hold ``keys + [rows_col, n_col, sum_col]``
    to start from, e.g. totals carried from earlier micro-batches; keys without an offset start at 0.
    Rows equal in ``order`` and in every bucket are counted in an arbitrary but consistent order.

    ``collapse_copies`` first counts identical rows, runs the totals over distinct rows and then
    gives every copy its own figures (see ``_expand_copies``). That costs one more shuffle, and it
    keeps a row repeated millions of times out of a single window task. ``weight`` names a column of
    row multiplicities (each row counts that many times).
    """
    if collapse_copies:
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        totals = running_totals(
            counted, keys, order, buckets, value, offsets, rows_col, n_col, sum_col, weight="__copies"
        )
        return _expand_copies(totals, value, rows_col, n_col, sum_col, copy_chunk)
    keys = list(keys)
    bcols = [f"__bucket{i}" for i in range(len(buckets))]
    staged = df.select("*", *[b.alias(c) for b, c in zip(buckets, bcols)])
    v = F.col(value) if value else F.lit(None).cast("long")

    if weight:
        w = F.col(weight)
        n_rows, n_vals, total = F.sum(w), F.sum(F.when(v.isNotNull(), w)), F.sum(v * w)
    else:
        n_rows, n_vals, total = F.count(F.lit(1)), F.count(v), F.sum(v)
    per_bucket = staged.groupBy(*keys, *bcols).agg(
        n_rows.alias("__brows"),
        F.coalesce(n_vals, F.lit(0)).alias("__bn"),
        total.alias("__bsum"),
    )
    before = Window.partitionBy(*keys).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *keys,
        *bcols,
        F.coalesce(F.sum("__brows").over(before), F.lit(0)).alias("__orows"),
        F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__on"),
        F.sum("__bsum").over(before).alias("__osum"),
    )
    if offsets is not None:
        start = offsets.select(
            *keys,
            F.col(rows_col).alias("__srows"),
            F.col(n_col).alias("__sn"),
            F.col(sum_col).alias("__ssum"),
        )
        if keys:
            per_bucket = _join_null_safe(per_bucket, start, keys, "left")
        else:
            # One starting row for the whole table: an equi-join on a constant key.
            per_bucket = per_bucket.withColumn("__all", F.lit(0)).join(
                F.broadcast(start.withColumn("__all", F.lit(0))), on="__all", how="left"
            )
        per_bucket = per_bucket.select(
            *keys,
            *bcols,
            (F.col("__orows") + F.coalesce("__srows", F.lit(0))).alias("__orows"),
            (F.col("__on") + F.coalesce("__sn", F.lit(0))).alias("__on"),
            _add_nullable(F.col("__osum"), F.col("__ssum")).alias("__osum"),
        )

    joined = _join_null_safe(staged, per_bucket, [*keys, *bcols], "inner")
    within = Window.partitionBy(*keys, *bcols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumn(rows_col, F.col("__orows") + n_rows.over(within))
    if value:
        out = out.withColumn(n_col, F.col("__on") + F.coalesce(n_vals.over(within), F.lit(0)))
        out = out.withColumn(sum_col, _add_nullable(F.col("__osum"), total.over(within)))
    return out.drop(*bcols, "__orows", "__on", "__osum")


def equal_ranges(df: DataFrame, order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """``df`` with a column ``range`` that cuts ``order`` into about equally large parts, as buckets for running totals.

    Unlike an hour or a batch, such a bucket never holds most rows, unless these are equal in ``order``.  The result is
    saved (see ``airseries.session.durable``), as the order might be cut elsewhere if it were computed again.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return durable(df.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id()))


def _join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """An equi-join in which NULL keys meet; the key columns come from ``left``."""
    right = right.withColumnsRenamed({c: f"__right_{c}" for c in on})
    match = [F.col(c).eqNullSafe(F.col(f"__right_{c}")) for c in on]
    return left.join(right, on=match, how=how).drop(*[f"__right_{c}" for c in on])


def _expand_copies(totals: DataFrame, value, rows_col: str, n_col: str, sum_col: str, chunk: int) -> DataFrame:
    """One row per copy from distinct rows whose totals include all their ``__copies`` copies.

    Copy ``i`` of ``m`` comes ``m - i`` rows before the last one, so it takes the totals less
    ``m - i`` rows (and values). Copies are generated in chunks of ``chunk``, which bounds the
    arrays built per row.
    """
    m = F.col("__copies")
    chunks = totals.withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((m - 1) / chunk).cast("long"))))
    copies = chunks.withColumn(
        "__i",
        F.explode(F.sequence(F.col("__chunk") * chunk + 1, F.least(m, (F.col("__chunk") + 1) * chunk))),
    )
    later = m - F.col("__i")
    out = copies.withColumn(rows_col, F.col(rows_col) - later)
    if value:
        v = F.col(value)
        out = out.withColumn(n_col, F.col(n_col) - F.when(v.isNotNull(), later).otherwise(F.lit(0)))
        out = out.withColumn(sum_col, F.when(v.isNotNull(), F.col(sum_col) - later * v).otherwise(F.col(sum_col)))
    return out.drop("__copies", "__chunk", "__i")


def _add_nullable(a: Column, b: Column) -> Column:
    """a + b where a NULL side counts as 0, NULL only if both are NULL."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def running_mean(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    buckets: Sequence[Column],
    keys: Sequence[str] = (),
    offsets: DataFrame | None = None,
    n_col: str = "n",
    total_col: str = "total",
    avg_col: str = "avg_pm",
    collapse_copies: bool = False,
) -> DataFrame:
    """Running count, sum and mean of ``value`` within ``keys`` along ``order``.

    ``n`` counts non-NULL values up to and including the row, ``total`` is their sum and the mean is
    NULL while ``n`` is 0.  A row with a NULL value still gets the running figures.
    """
    out = running_totals(
        df, keys, order, buckets, value=value, offsets=offsets, n_col=n_col, sum_col=total_col,
        collapse_copies=collapse_copies,
    )
    return out.drop("_rows").withColumn(avg_col, F.try_divide(F.col(total_col).cast("double"), F.col(n_col)))


def positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    buckets: Sequence[Column],
    idx_col: str = "idx",
    collapse_copies: bool = False,
) -> DataFrame:
    """Number the rows of each key 0, 1, 2, ... along ``order``, without gaps."""
    out = running_totals(df, keys, order, buckets, collapse_copies=collapse_copies)
    return out.withColumn(idx_col, F.col("_rows") - 1).drop("_rows")
