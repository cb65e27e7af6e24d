"""Reusable operators: exact amount sums, latest row per key, top-k, lookups."""

from __future__ import annotations

import functools
import math
import operator

import pytest
from pyspark.sql import functions as F

from feedlens.operators.aggregates import amount_sum, last_per_key, lookup, top_k, top_k_per_group, with_amount_total


def _total(spark, amounts, partitions=1):
    df = spark.createDataFrame([(1, a) for a in amounts], "k INT, amount DOUBLE").repartition(partitions)
    return with_amount_total(df.groupBy("k").agg(*amount_sum("amount", "total")), "total").first().total


def test_amount_sum_is_exact_and_order_free(spark):
    assert _total(spark, [0.1] * 10) == 1.0
    assert functools.reduce(operator.add, [0.1] * 10) != 1.0
    amounts = [0.07, 12.34, 99999.99, -5.55, 0.01] * 200
    assert _total(spark, amounts, 1) == _total(spark, amounts, 7) == round(sum(amounts), 2)


def test_amount_sum_falls_back_for_finer_amounts(spark):
    assert abs(_total(spark, [0.123456, 1.0]) - 1.123456) < 1e-12
    assert _total(spark, [1e12, 1.0]) == 1e12 + 1.0


def test_last_per_key_and_lookup(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (2, 5, "x")], "k INT, pos INT, v STRING")
    latest = sorted(map(tuple, last_per_key(df, "k", "pos", ["v"]).collect()))
    assert latest == [(1, "c"), (2, "x")]
    facts = spark.createDataFrame([(1,), (3,), (1,)], "k INT")
    out = sorted(map(tuple, lookup(facts, last_per_key(df, "k", "pos", ["v"]), "k", {"v": "none"}).collect()))
    assert out == [(1, "c"), (1, "c"), (3, "none")]


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(1, 5), (2, 7), (3, 7), (4, 1)], "id INT, n INT")
    assert list(map(tuple, top_k(df, 2, [F.desc("n"), F.asc("id")], "rank").collect())) == [(2, 7, 1), (3, 7, 2)]
    grouped = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 9), ("b", 4, 1)], "g STRING, id INT, n INT")
    ranked = sorted(map(tuple, top_k_per_group(grouped, "g", 2, [F.desc("n"), F.asc("id")]).collect()))
    assert ranked == [("a", 1, 5, 2), ("a", 3, 9, 1), ("b", 4, 1, 1)]


def test_amount_sum_rounds_large_totals_once(spark):
    from decimal import Decimal

    amounts = [99_999_999_999.99] * 300
    exact = Decimal("99999999999.99") * 300
    assert _total(spark, amounts) == float(exact)


def test_session_builder_settings(spark):
    from feedlens.session import build_session

    state_key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(state_key, None)
    try:
        built = build_session(shuffle_partitions=8)
        assert built.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert built.conf.get("spark.sql.shuffle.partitions") == "8"
        assert built.conf.get(state_key).endswith("RocksDBStateStoreProvider")
    finally:
        if before is None:
            spark.conf.unset(state_key)
        else:
            spark.conf.set(state_key, before)


def test_money_totals_do_not_depend_on_partitions(spark):
    """Made-up amounts with six decimals, beyond 1e11 and beyond 1e18 give one exact total."""
    amounts = [i / 7 // 1e-6 * 1e-6 for i in range(1500)] + [1e12 + i / 8 for i in range(1000)] + [0.1 * i for i in range(500)]
    for values in (amounts, [*amounts, 3e20, -1e20]):
        df = spark.createDataFrame([(v,) for v in values], "amount DOUBLE")
        totals = {
            with_amount_total(df.repartition(n).agg(*amount_sum("amount", "total")), "total").first().total for n in (1, 3, 7, 11)
        }
        assert len(totals) == 1
        assert totals.pop() == pytest.approx(math.fsum(values), rel=1e-15)
    tiny = spark.createDataFrame([(4e-12,), (4e-12,)], "amount DOUBLE").agg(*amount_sum("amount", "total"))
    assert with_amount_total(tiny, "total").first().total == 8e-12


@pytest.mark.parametrize(
    "amounts, total",
    [
        ([9e17] * 200, 1.8e20),
        ([1e-20] * 2, 2e-20),
        ([1e-30] * 2, 2e-30),
        ([1e22, 1e22, 5.0], 2e22),
        ([3e300, -1e300], 2e300),
        ([1e15, 0.1, -1e15], 0.1),
        ([0.123456, 1.1], 1.223456),
        ([1234567.891234, 0.000001], 1234567.891235),
        ([1e-12, -1.0, 1.0], 1e-12),
        ([99_999_999_999.99] * 20_000, 1_999_999_999_999_800.0),
        ([-99_999_999_999.99] * 20_000 + [0.01], -1_999_999_999_999_799.99),
    ],
    ids=str,
)
def test_amounts_of_any_size_count(spark, amounts, total):
    """Made-up amounts far above and below ordinary ones, and both together."""
    assert {_total(spark, amounts, n) for n in (1, 3, 7)} == {total}
