"""Keyed aggregation, lookups and top-k built from Spark's own operators.

Every function returns a lazy DataFrame; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def last_per_key(df: DataFrame, key: str | Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: the ``columns`` of its row with the largest ``order`` value.

    ``max_by`` over a struct keeps the winning row's values together and is
    merged partially on the map side, so a key with many rows never
    gathers them in one place.
    """
    keys = _cols(key)
    winner = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_last")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in columns])


def truncated_mean(total: str, count: str) -> Column:
    """Integer mean truncated toward zero, widened to double.

    2807 over 8 gives 350.0 and -7 over 2 gives -3.0; ``div`` truncates toward
    zero where ``floor`` would round negative means down.
    """
    return F.expr(f"CAST((`{total}` div `{count}`) AS DOUBLE)")


# Amounts that are a whole number of units of 1/AMOUNT_UNITS are summed as 64-bit counts.
AMOUNT_UNITS = 10_000
# Largest amount summed in units.
AMOUNT_UNITS_LIMIT = 1e11
# Up to this count a division of doubles rounds the exact total correctly.
_EXACT_DOUBLE = 1 << 53
# Other amounts are summed as decimals, by size: (name, from, below, decimals).  A double has up to 17 digits, so each
# sum holds all digits of its amounts and has room for 10 ** 10 of them.
_SIZES = (("huge", 1e11, 1e22, 5), ("large", 1.0, 1e11, 16), ("small", 1e-11, 1.0, 27), ("tiny", 1e-22, 1e-11, 38))
# Counts of units are summed as blocks of this many (a power of two) and the units beyond, so that neither sum overflows.
_BLOCK = 1 << 26
_PARTS = ("blocks", "units", *(name for name, *_ in _SIZES), "rest")


def amount_sum(amount: str, alias: str) -> list[Column]:
    """Aggregate expressions for an order-independent sum of a double money column.

    Every amount goes, exactly, into one sum: a 64-bit count of 1/10,000 units (all amounts
    with at most four decimals below 1e11) or a decimal for amounts of its size.  So the total does not depend
    on how rows are spread over partitions.  Only amounts under 1e-22 and from 1e22 up are
    summed as doubles.  Use with :func:`amount_total`.
    """
    value = F.col(amount)
    size = F.abs(value)
    units = F.rint(value * AMOUNT_UNITS)
    whole = (size < AMOUNT_UNITS_LIMIT) & (units / AMOUNT_UNITS == value)
    sized = [
        F.sum(F.when(~whole & (size >= least) & (size < below), value.try_cast(f"decimal(38,{decimals})"))).alias(f"_{alias}_{name}")
        for name, least, below, decimals in _SIZES
    ]
    count = F.when(whole, units.cast("long")).otherwise(F.lit(0))
    return [
        F.sum(F.shiftright(count, _BLOCK.bit_length() - 1)).alias(f"_{alias}_blocks"),
        F.sum(count.bitwiseAND(F.lit(_BLOCK - 1))).alias(f"_{alias}_units"),
        *sized,
        F.sum(F.when(~whole & ~size.between(_SIZES[-1][1], _SIZES[0][2]) | (size == _SIZES[0][2]), value)).alias(f"_{alias}_rest"),
    ]


def merge_amount_sums(alias: str) -> list[Column]:
    """Aggregate expressions that add up the helper columns of :func:`amount_sum` over groups."""
    return [F.sum(f"_{alias}_{part}").alias(f"_{alias}_{part}") for part in _PARTS]


def amount_total(alias: str) -> Column:
    """The total built from :func:`amount_sum`'s columns.

    Sums that fit into one decimal together are added exactly and rounded once; what is
    much larger or smaller is added to that, the largest first.
    """
    blocks, units, huge, large, small, tiny, rest = (F.col(f"_{alias}_{part}") for part in _PARTS)
    exact = "decimal(38,16)"
    few = (F.abs(blocks) < _EXACT_DOUBLE // _BLOCK - 1) & (units < _BLOCK)
    ordinary = F.coalesce(huge, large, small, tiny).isNull() & rest.isNull()
    counted = (blocks.cast("decimal(20,0)") * _BLOCK + units).cast("decimal(32,0)") * F.lit("0.0001").cast("decimal(5,4)")
    aligns = lambda part: part.try_cast(exact) == part
    middle = counted.cast(exact)
    beside = []
    for part in (huge, large, small):
        middle = F.when(aligns(part), middle + part.try_cast(exact)).otherwise(middle).cast(exact)
        beside.append(F.when(~F.coalesce(aligns(part), F.lit(False)), part.cast("double")))
    total = reduce(add, (F.coalesce(part, F.lit(0.0)) for part in (rest, *beside[:2], middle.cast("double"), beside[2], tiny.cast("double"))))
    return F.when(ordinary & few, (blocks * _BLOCK + units) / AMOUNT_UNITS).otherwise(total).alias(alias)


def with_amount_total(df: DataFrame, alias: str) -> DataFrame:
    """Replace :func:`amount_sum`'s helper columns by the total column ``alias``."""
    helpers = {f"_{alias}_{part}" for part in _PARTS}
    return df.select(*[c for c in df.columns if c not in helpers], amount_total(alias))


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    key: str | Sequence[str],
    defaults: Mapping[str, str],
) -> DataFrame:
    """Left-join attributes of a key-unique dimension, filling a default where it has no row.

    The row count of ``fact`` is preserved because ``dim`` has one row per
    key.  Spark picks a broadcast join only when the dimension's measured size
    is under ``spark.sql.autoBroadcastJoinThreshold``; beyond that it falls back
    to a shuffled join, which adaptive execution splits when a key is skewed.
    """
    joined = fact.join(dim, _cols(key), "left")
    return joined.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
            for c in joined.columns
        ]
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order``, optionally numbered 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each partition
    keeps its own best ``k`` rows and only those meet in the final task, so no
    full sort of the input happens.
    """
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """For each group, its first ``k`` rows by ``order``, numbered 1..k.

    A ``row_number() <= k`` filter over a partitioned window lets Spark insert a
    per-group limit before the shuffle, so a group holding a large share of the
    rows still sends at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def rank_per_group(
    df: DataFrame, group: str | Sequence[str], order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """Rank within each group where ties share a rank and the next rank skips (1, 1, 3)."""
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w))
