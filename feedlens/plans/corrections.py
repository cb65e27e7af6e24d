"""Purchase totals that follow repaired lines without a recount.

The stored table holds each customer's totals and, for every repaired line, the purchase that counts for it now.  A batch of repairs
takes out what its lines contributed so far and adds what they say now, so only the customers concerned change.  Both
kinds of rows are written as one version of one table: a job that stops halfway leaves the earlier version, and repairs
that were applied before change nothing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.aggregates import amount_sum, merge_amount_sums, with_amount_total
from feedlens.sources.feed_sql import with_feeds
from feedlens.sources.feeds import parse, read_lines
from feedlens.sources.layouts import PURCHASES
from feedlens.sources.storage import new_run_folder, read_current, write_next_version

REPAIRS = replace(PURCHASES, table="purchase_repairs")


def _sums(purchases: DataFrame) -> DataFrame:
    """Per customer: number of purchases (``sign`` is -1 for those taken out) and the parts of their total."""
    signed = purchases.withColumn("amount", F.col("amount") * F.col("sign"))
    return signed.groupBy("cust_id").agg(F.sum("sign").alias("n"), *amount_sum("amount", "total"))


def store_totals(spark: SparkSession, table: str, purchase_lines: DataFrame) -> int:
    """Write the totals of all valid purchases as the first version of ``table``."""
    totals = _sums(parse(purchase_lines, PURCHASES, "cust_id", "amount").withColumn("sign", F.lit(1)))
    return write_next_version(spark, table, totals.withColumns({"line_id": F.lit(None).cast("long"), "amount": F.lit(None).cast("double")}))


def apply_repairs(spark: SparkSession, table: str, purchase_lines: DataFrame, repairs: DataFrame) -> int:
    """Correct the stored totals by repaired lines and write them as the next version of ``table``.

    Repairs that aren't valid purchases or whose line doesn't exist change nothing.
    """
    stored = read_current(spark, table)
    totals, applied = stored.filter("line_id IS NULL"), stored.filter("line_id IS NOT NULL").select("line_id", "cust_id", "amount")
    new = parse(repairs, PURCHASES, "line_id", "cust_id", "amount").join(purchase_lines.select("line_id"), "line_id", "left_semi")
    touched = new.select("line_id")
    first = parse(purchase_lines, PURCHASES, "line_id", "cust_id", "amount").join(touched, "line_id", "left_semi").join(applied.select("line_id"), "line_id", "left_anti")
    old = first.unionByName(applied.join(touched, "line_id", "left_semi"))
    changes = _sums(new.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1))))
    merged = totals.select(changes.columns).unionByName(changes).groupBy("cust_id").agg(F.sum("n").alias("n"), *merge_amount_sums("total"))
    counted = applied.join(touched, "line_id", "left_anti").unionByName(new)
    return write_next_version(spark, table, merged.unionByName(counted, allowMissingColumns=True))


def read_totals(stored: DataFrame) -> DataFrame:
    """``cust_id``, ``n`` and ``total`` of the customers that have purchases in a version of the table."""
    totals = stored.filter("line_id IS NULL AND n > 0").drop("line_id", "amount")
    return with_amount_total(totals, "total")


def repaired_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase totals per customer before and after the operators' repairs: store them, apply the repairs, compare."""
    table = f"{new_run_folder(spark, 'repaired-totals')}/totals"
    lines, repairs = read_lines(spark, folder, PURCHASES.table), read_lines(spark, folder, REPAIRS.table)
    store_totals(spark, table, lines)
    before = read_totals(read_current(spark, table))
    apply_repairs(spark, table, lines, repairs)
    after = read_totals(read_current(spark, table))
    both = before.toDF("cust_id", "n_before", "total_before").join(after.toDF("cust_id", "n_after", "total_after"), "cust_id", "full")
    return both.fillna(0)


REPAIRED_TOTALS_SQL = with_feeds(purchases=PURCHASES, repairs=REPAIRS) + """
, fixed AS (SELECT * FROM repairs WHERE line_id IN (SELECT line_id FROM purchase_lines)),
after AS (
  SELECT cust_id, amount FROM fixed UNION ALL
  SELECT cust_id, amount FROM purchases WHERE line_id NOT IN (SELECT line_id FROM fixed)),
a AS (SELECT cust_id, count(*) AS n_before, fsum(amount) AS total_before FROM purchases GROUP BY cust_id),
b AS (SELECT cust_id, count(*) AS n_after, fsum(amount) AS total_after FROM after GROUP BY cust_id)
SELECT cust_id, coalesce(n_before, 0), coalesce(total_before, 0), coalesce(n_after, 0), coalesce(total_after, 0)
FROM a FULL JOIN b USING (cust_id)
"""
