"""Bounded-memory summaries that Spark builds per partition and merges.

Distinct counts and quantiles use Spark's own mergeable sketches (HLL and
KLL).  Each input task builds one sketch per key; merging all of them in the
key's single reducer would make a hot key (one movie, one age, or the one
group of a global count) receive a sketch from every task of the job.  The
merges therefore run in two levels: a task's sketches go to one of
``salt_buckets`` merge groups chosen by its partition number, and the few
merged sketches per key are combined last.

Spark's ``approx_top_k`` functions may return fewer items than asked for when
all are rare, so :func:`frequent_items` builds a Misra-Gries summary inside each partition with pandas and lets Spark shuffle
and merge the summaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Merge groups per key in the first level of a sketch merge.
SALT_BUCKETS = 64


def _task_bucket(salt_buckets: int) -> Column:
    """Merge group of a task's partial sketches: its partition number modulo the bucket count."""
    return F.spark_partition_id() % salt_buckets


def distinct_count_sketches(
    df: DataFrame, keys: Sequence[str], column: str, lg_k: int, salt_buckets: int = SALT_BUCKETS
) -> DataFrame:
    """One HLL sketch of ``column`` per key (``_sketch``), merged in two levels."""
    partial = df.groupBy(*keys, _task_bucket(salt_buckets).alias("_bucket")).agg(
        F.hll_sketch_agg(column, lg_k).alias("_sketch")
    )
    return partial.groupBy(*keys).agg(F.hll_union_agg("_sketch").alias("_sketch"))


def quantile_sketches(
    df: DataFrame, keys: Sequence[str], column: str, k: int, salt_buckets: int = SALT_BUCKETS
) -> DataFrame:
    """One KLL sketch of the integer ``column`` per key (``_sketch``) plus the exact row count ``_n``."""
    partial = df.groupBy(*keys, _task_bucket(salt_buckets).alias("_bucket")).agg(
        F.kll_sketch_agg_bigint(F.col(column).cast("long"), k).alias("_sketch"), F.count("*").alias("_n")
    )
    return partial.groupBy(*keys).agg(
        F.kll_merge_agg_bigint("_sketch").alias("_sketch"), F.sum("_n").alias("_n")
    )


def summary_capacity(error: float) -> int:
    """Counters per summary so that every count is under-estimated by at most ``error / 2`` of the total."""
    return math.ceil(2.0 / error)


def frequent_items(items: DataFrame, column: str, error: float, min_candidates: int = 0) -> DataFrame:
    """Approximate counts of the frequent values of a string column.

    Returns ``(value, n_approx)`` for every value kept by some partition's
    summary.  Each partition keeps at most ``summary_capacity(error)``
    counters, folding in Arrow batches with vectorised ``value_counts``;
    summed over partitions, every estimate lies in ``[c - error*N/2, c]``
    where ``c`` is the exact count and ``N`` the number of items, because the
    Misra-Gries summaries of disjoint inputs merge by addition.

    A decrement can empty a summary whose values are all rare; each
    partition therefore also keeps its ``min_candidates`` largest counters,
    floored at zero (still a valid lower bound), so that a top list of that
    length can always be filled.
    """
    capacity = max(summary_capacity(error), min_candidates)

    # Defined inside so that the task closure carries it by value and Python
    # workers need nothing but pandas.
    def prune(counters: pd.Series, keep: int) -> pd.Series:
        """Misra-Gries decrement: subtract the (keep+1)-th largest count, drop what reaches zero."""
        if len(counters) <= keep:
            return counters
        threshold = counters.nlargest(keep + 1).iloc[-1]
        kept = counters - threshold
        positive = kept[kept > 0]
        if len(positive) >= min_candidates:
            return positive
        return kept.nlargest(min_candidates).clip(lower=0)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].value_counts(dropna=True)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > 2 * capacity:
                counters = prune(counters, capacity)
        counters = prune(counters, capacity)
        yield pd.DataFrame({column: counters.index.astype(object), "n_approx": counters.values.astype("int64")})

    partial = items.select(column).mapInPandas(summarize, f"`{column}` STRING, n_approx BIGINT")
    return partial.groupBy(column).agg(F.sum("n_approx").alias("n_approx"))
