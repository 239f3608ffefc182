"""Means and mergeable partial means.

A partial mean is a pair ``(n, mean)``.  Partials merge by count-weighted average:
``n = sum(n)`` and ``mean = sum(n * mean) / n`` over partials with ``n > 0``.  An empty partial
(``n = 0``) contributes nothing whatever its stored mean (NULL or 0.0); an empty merge has mean NULL
instead of 0.0 or NaN; a non-empty partial without a mean makes the merged mean unknown (NULL).
When exactly one non-empty partial contributes, its mean is kept as stored, so merging a merged table
again (or with nothing new) returns it unchanged.

All merges are ordinary grouped aggregations, so Spark combines partials map-side before the shuffle
and a hot city costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean(df: DataFrame, value: str, keys: Sequence[str] = (), n_col: str = "n", mean_col: str = "mean") -> DataFrame:
    """Count of non-NULL ``value`` and its mean per key (one row overall when ``keys`` is empty)."""
    return df.groupBy(*keys).agg(
        F.count(F.col(value)).alias(n_col),
        F.avg(F.col(value).cast("double")).alias(mean_col),
    )


def merged_mean(n: Column, mean_: Column) -> list[Column]:
    """Aggregate expressions ``[n, mean]`` merging partial means."""
    live = n > 0
    total_n = F.coalesce(F.sum(n), F.lit(0)).cast("long")
    unknown = F.count_if(live & mean_.isNull()) > 0
    contributors = F.count_if(live)
    weighted = F.sum(F.when(live, n.cast("double") * mean_))
    merged = (
        F.when(unknown | (total_n == 0), F.lit(None).cast("double"))
        .when(contributors == 1, F.max(F.when(live, mean_)))
        .otherwise(weighted / total_n)
    )
    return [total_n, merged]


def merge_means(
    partials: DataFrame,
    keys: Sequence[str] = (),
    n_col: str = "n",
    mean_col: str = "mean",
) -> DataFrame:
    """Merge partial means ``(n, mean)`` per key into one count-weighted mean."""
    total_n, merged = merged_mean(F.col(n_col), F.col(mean_col))
    return partials.groupBy(*keys).agg(total_n.alias(n_col), merged.alias(mean_col))


def daily_partials(
    readings: DataFrame,
    value: str = "pm",
    time_col: str = "time",
    keys: Sequence[str] = ("name",),
) -> DataFrame:
    """Partial means per key and calendar day of ``time_col``: ``keys..., day, n, mean``."""
    with_day = readings.withColumn("day", F.to_date(F.col(time_col)))
    return mean(with_day, value, [*keys, "day"])


def upsert_partials(
    stored: DataFrame,
    new: DataFrame,
    keys: Sequence[str] = ("name", "day"),
) -> DataFrame:
    """Fold new partial means into stored ones by key: matched keys are merged, new keys added.

    Both inputs carry ``keys + [n, mean]``.  The result has one row per key present in either input;
    merging it again with an empty ``new`` returns it unchanged.
    """
    cols = [*keys, "n", "mean"]
    return merge_means(stored.select(*cols).unionByName(new.select(*cols)), keys)
