"""Products that the same customers buy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.feeds import Feeds
from feedlens.sources.layouts import TRANSACTIONS
from feedlens.sources.storage import stored


# A task counts about this many different sets, however many a feed has.
SETS_AT_ONCE = 500_000


def wider_sets(held: DataFrame, groups: int = 1) -> DataFrame:
    """Every set with one more item that a customer holds, made from two held sets that differ in their last item.

    ``held`` has ``cust_id``, the set's ``first`` items and its ``last``, the largest one.  With several ``groups``, the lists of
    items that sets are made from are dealt by the item that comes second to last, so that a task makes the sets of few groups.
    """
    lists = held.groupBy("cust_id", "first").agg(F.sort_array(F.collect_list("last")).alias("items")).filter(F.size("items") > 1)
    group = lambda item: F.pmod(F.hash(item), F.lit(groups))
    if groups > 1:
        own = F.array_distinct(F.transform(F.slice("items", 1, F.size("items") - 1), group))
        lists = lists.select("*", F.explode(own).alias("group")).hint("rebalance", "group")
    each = lists.select("*", F.posexplode("items").alias("at", "item"))
    if groups > 1:
        each = each.filter(group(F.col("item")) == F.col("group"))
    later = F.explode(F.slice("items", F.col("at") + 2, F.size("items")))
    return each.select("cust_id", F.concat("first", F.array("item")).alias("first"), later.alias("last"))


def frequent_product_sets(spark: SparkSession, folder: str, per_mille: int = 2, min_customers: int = 5) -> DataFrame:
    """All sets of two or more products that at least ``min_customers`` and ``per_mille`` of 1,000 customers bought.

    A customer's basket holds each product of all their valid transactions once.  Sets grow by one product at a
    time, from those frequent so far, so no pairs of rare products are made and no basket is too long.
    """
    bought = stored(Feeds.of(spark, folder).valid(TRANSACTIONS, "cust_id", "prod_id").distinct(), "baskets")
    n_customers = bought.agg(F.count_distinct("cust_id")).first()[0]
    least = max(min_customers, -(-n_customers * per_mille // 1000))
    frequent = lambda held: held.groupBy("first", "last").agg(F.count("*").alias("n_customers")).filter(F.col("n_customers") >= least)
    held = bought.select("cust_id", F.array().cast("array<int>").alias("first"), F.col("prod_id").alias("last"))
    sets, found = stored(frequent(held), "products"), []
    while not sets.isEmpty():
        # stored, so that the next step reads only what customers hold of the frequent sets
        held = stored(held.join(sets.select("first", "last"), ["first", "last"], "left_semi"), "held")
        n_wider = sets.groupBy("first").agg(F.count("*").alias("n")).agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0]
        sets = stored(frequent(wider_sets(held, -(-n_wider // SETS_AT_ONCE))), "sets")
        found.append(sets)
        held = wider_sets(held)
    found = found or [sets]
    return reduce(DataFrame.union, found).select(F.concat("first", F.array("last")).alias("products"), "n_customers")
