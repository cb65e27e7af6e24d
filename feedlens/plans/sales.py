"""Sales reports over the purchase, transaction, customer and location feeds.

Purchases (``,``-separated, ids as text) are summed per customer and labelled
with customer names; transactions (space-separated, typed) are located through
the latest location line of their buyer and summed per location and product.

Each report is a folder-level function ``name(spark, folder)`` that reads the
line tables of a data folder; the DataFrame-level functions it is built from
(``*_outputs``, ``*_of``, ``location_sales_lines`` ...) take line tables,
typed rows or per-customer totals directly.  Money is summed exactly where possible (see
:func:`feedlens.operators.aggregates.amount_sum`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.fields import as_exact_decimal
from feedlens.functions.values import tuple_text, with_double_text
from feedlens.operators.aggregates import AMOUNT_UNITS, amount_sum, lookup, merge_amount_sums, top_k, top_k_per_group, with_amount_total
from feedlens.operators.sinks import write_text_lines
from feedlens.sources.dimensions import latest_customers, load_customers, load_user_locations
from feedlens.sources.feed_sql import with_feeds
from feedlens.sources.feeds import Feeds, ingest, rejected_lines
from feedlens.sources.layouts import CUSTOMERS, LOCATIONS, PURCHASE_TEXT, PURCHASES, TRANSACTIONS

# Location given to a buyer with no location line (this spelling is the report's).
UNKNOWN_LOCATION = "unkown"
# Name given to a customer with no usable customer line.
UNKNOWN_NAME = "unknown"


# ---------------------------------------------------------------- purchases


@dataclass(frozen=True)
class CustomerSales:
    """All outputs of the customer sales job."""

    valid: DataFrame
    rejected: DataFrame
    totals: DataFrame
    customers: DataFrame
    report: DataFrame


def purchase_totals(purchases: DataFrame) -> DataFrame:
    """Per integer ``cust_id``: number of valid purchases and the sum of amounts (see :func:`amount_sum`)."""
    totals = purchases.groupBy("cust_id").agg(F.count("*").alias("n_purchases"), *amount_sum("amount", "total_amount"))
    return with_amount_total(totals, "total_amount")


def shared_purchase_totals(f: Feeds) -> DataFrame:
    """Per-customer purchase totals, shared by every purchase report."""
    return f.shared("purchase_totals", lambda: purchase_totals(f.valid(PURCHASES, "cust_id", "amount")))


def name_customers(totals: DataFrame, customer_lines: DataFrame) -> DataFrame:
    """Label per-customer totals with every matching customer line, ordered by id."""
    return (
        totals.select("cust_id", "total_amount")
        .join(load_customers(customer_lines), "cust_id")
        .orderBy("cust_id", "line_id")
        .select("cust_id", "name", "total_amount")
    )


def customer_sales_outputs(purchase_lines: DataFrame, customer_lines: DataFrame) -> CustomerSales:
    """Valid purchases summed per customer, joined to every matching customer line.

    The totals are computed before the join, so the join sees one row per
    customer rather than one per purchase.  A customer id repeated in the
    customer feed yields one report row per line.
    """
    purchases = ingest(purchase_lines, PURCHASES)
    totals = purchase_totals(purchases.valid).select("cust_id", "total_amount")
    return CustomerSales(
        valid=purchases.valid,
        rejected=purchases.rejected,
        totals=totals.orderBy("cust_id"),
        customers=load_customers(customer_lines).select("cust_id", "name"),
        report=name_customers(totals, customer_lines),
    )


def customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase totals per customer, one row per matching customer line, by customer id."""
    f = Feeds.of(spark, folder)
    return name_customers(shared_purchase_totals(f), f.lines("customer_lines"))


def customer_purchase_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase count and total per customer id, before any name lookup, by id."""
    return shared_purchase_totals(Feeds.of(spark, folder)).orderBy("cust_id")


def top_customers_of(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest per-customer totals, ranked 1..k, ties by smaller id."""
    ranked = top_k(totals, k, [F.desc("total_amount"), F.asc("cust_id")], rank_col="rank")
    return ranked.select("cust_id", "total_amount", F.col("rank").cast("int"))


def top_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest purchase totals, ranked 1..k."""
    return top_customers_of(shared_purchase_totals(Feeds.of(spark, folder)), k)


def named_customer_totals_of(totals: DataFrame, customer_lines: DataFrame) -> DataFrame:
    """Per-customer totals named from the latest customer line, or ``unknown``."""
    named = lookup(totals, latest_customers(customer_lines), "cust_id", {"name": UNKNOWN_NAME})
    return named.select("cust_id", "name", "n_purchases", "total_amount")


def named_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchasing customer with the name of its latest customer line, or ``unknown``."""
    f = Feeds.of(spark, folder)
    return named_customer_totals_of(shared_purchase_totals(f), f.lines("customer_lines"))


def unmatched_purchase_customers_of(totals: DataFrame, customer_lines: DataFrame) -> DataFrame:
    """Per-customer totals of ids that no usable customer line names."""
    # One row per known id: an id repeated on many customer lines must not become
    # a skewed partition on the side of an anti join that cannot be split.
    known = load_customers(customer_lines).select("cust_id").distinct()
    return totals.join(known, "cust_id", "left_anti").select("cust_id", "n_purchases", "total_amount")


def unmatched_purchase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Purchasing customers that no usable customer line names, with their totals."""
    f = Feeds.of(spark, folder)
    return unmatched_purchase_customers_of(shared_purchase_totals(f), f.lines("customer_lines"))


def purchase_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines the customer sales job sets aside, verbatim, by ``line_id``."""
    return rejected_lines(Feeds.of(spark, folder).tagged(PURCHASES)).orderBy("line_id")


def repeated_purchase_ids_of(well_formed: DataFrame) -> DataFrame:
    """Transaction ids on two or more well-formed purchase rows (given with their ``line``)."""
    return (
        well_formed.groupBy("tran_id")
        .agg(F.count("*").alias("n_lines"), F.countDistinct("line").alias("n_texts"))
        .filter(F.col("n_lines") >= 2)
    )


def repeated_purchase_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids on more than one well-formed purchase line, with their distinct texts."""
    return repeated_purchase_ids_of(Feeds.of(spark, folder).valid_with_line(PURCHASE_TEXT))


# ---------------------------------------------------------------- transactions


def locate(transactions: DataFrame, location_lines: DataFrame) -> DataFrame:
    """Each transaction with its buyer's latest location, or ``unkown``."""
    return lookup(transactions, load_user_locations(location_lines), "cust_id", {"location": UNKNOWN_LOCATION})


def location_product_totals(transactions: DataFrame, location_lines: DataFrame) -> DataFrame:
    """Sum of amounts per (location, prod_id); buyers without a location count under ``unkown``."""
    located = locate(transactions.select("cust_id", "prod_id", "amount"), location_lines)
    totals = located.groupBy("location", "prod_id").agg(*amount_sum("amount", "total_amount"))
    return with_amount_total(totals, "total_amount")


def shared_location_product_totals(f: Feeds) -> DataFrame:
    """Per (location, product) totals, shared by the location and product reports."""
    return f.shared(
        "location_product_totals",
        lambda: location_product_totals(f.valid(TRANSACTIONS, "cust_id", "prod_id", "amount"), f.lines("location_lines")),
    )


def location_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per buyer location and product; see :func:`export_location_product_sales` for the text export."""
    return shared_location_product_totals(Feeds.of(spark, folder))


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer that any sales or customer feed mentions: name, location and totals of both sales feeds.

    Each feed is reduced to one row per customer before the joins, so no customer's
    sales meet in one task.
    """
    f = Feeds.of(spark, folder)
    purchases = shared_purchase_totals(f).withColumnRenamed("total_amount", "purchase_total")
    transactions = f.valid(TRANSACTIONS, "cust_id", "amount").groupBy("cust_id").agg(
        F.count("*").alias("n_transactions"), *amount_sum("amount", "transaction_total")
    )
    profiles = (
        purchases.join(with_amount_total(transactions, "transaction_total"), "cust_id", "full")
        .join(latest_customers(f.lines("customer_lines")), "cust_id", "full")
        .join(load_user_locations(f.lines("location_lines")), "cust_id", "full")
    )
    missing = {
        "name": UNKNOWN_NAME, "location": UNKNOWN_LOCATION,
        "n_purchases": 0, "purchase_total": 0.0, "n_transactions": 0, "transaction_total": 0.0,
    }
    return profiles.select("cust_id", *[F.coalesce(c, F.lit(default)).alias(c) for c, default in missing.items()])


# Amount texts with at most 11 integer digits and 4 decimals: their double times 10^4,
# rounded, is exactly their number of 1/10,000 units.
SHORT_AMOUNT_PATTERN = r"^[+-]?[0-9]{1,11}(\.[0-9]{1,4})?\z"


def location_sales_lines(valid_transactions: DataFrame, location_lines: DataFrame) -> DataFrame:
    """``((location,prod_id),total)`` text per location and product, from valid transactions with their line.

    The total is the exact decimal sum of the amounts, rounded once to the
    nearest double and printed in shortest round-trip form, so the text does
    not depend on how rows were spread over partitions.  Amounts with at most
    four decimals are summed as 64-bit counts of 1/10,000 units; only other
    amounts are parsed and summed as decimals, and the two parts are added
    exactly.  Where an amount or total has digits beyond 18 decimals or the decimal range,
    the total is that of :func:`amount_sum`.
    """
    amount_text = F.get(F.split(F.col("line"), " ", -1), 3)
    short = amount_text.rlike(SHORT_AMOUNT_PATTERN)
    rows = valid_transactions.select(
        "cust_id",
        "prod_id",
        "amount",
        F.when(short, F.rint(F.col("amount") * AMOUNT_UNITS).cast("long")).alias("units"),
        F.when(~short, as_exact_decimal(amount_text)).alias("exact"),
        (~short).alias("other"),
    )
    totals = locate(rows, location_lines).groupBy("location", "prod_id").agg(
        F.try_sum("units").alias("units_total"),
        F.count_if(~F.col("other")).alias("n_short"),
        F.try_sum("exact").alias("exact_total"),
        F.count_if("other").alias("n_other"),
        F.count_if(F.col("other") & ~F.equal_null(F.col("exact").cast("double"), F.col("amount"))).alias("n_unparsed"),
        *amount_sum("amount", "double_total"),
    )
    totals = with_amount_total(totals, "double_total")
    units_part = (F.coalesce(F.col("units_total"), F.lit(0)).cast("decimal(37,0)") / AMOUNT_UNITS).try_cast(
        "decimal(37,18)"
    )
    other_part = F.coalesce(F.col("exact_total"), F.lit(0)).try_cast("decimal(37,18)")
    exact_ok = (
        ((F.col("n_short") == 0) | F.col("units_total").isNotNull())
        & ((F.col("n_other") == 0) | F.col("exact_total").isNotNull())
        & (F.col("n_unparsed") == 0)
        & units_part.isNotNull()
        & other_part.isNotNull()
    )
    total = F.when(exact_ok, (units_part + other_part).cast("double")).otherwise(F.col("double_total"))
    rendered = with_double_text(totals.select("location", "prod_id", total.alias("total")), "total", "total_text")
    line = tuple_text(tuple_text(F.col("location"), F.col("prod_id").cast("string")), F.col("total_text"))
    return rendered.select("location", "prod_id", line.alias("line"))


def location_sales_text(spark: SparkSession, folder: str) -> DataFrame:
    """Location and product totals as nested tuple text lines."""
    f = Feeds.of(spark, folder)
    return location_sales_lines(f.valid_with_line(TRANSACTIONS), f.lines("location_lines"))


def export_location_product_sales(spark: SparkSession, folder: str, output: str) -> None:
    """Write the location and product totals as a folder of tuple text lines.

    Fails if ``output`` already exists, like Spark's default save mode.
    """
    write_text_lines(location_sales_text(spark, folder).select("line"), output)


def transactions_located(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid transaction with its buyer's latest location, or ``unkown``."""
    f = Feeds.of(spark, folder)
    located = locate(f.valid(TRANSACTIONS), f.lines("location_lines"))
    return located.select("line_id", "tran_id", "prod_id", "cust_id", "amount", "item_desc", "location")


def product_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction count and amount per product."""
    totals = (
        Feeds.of(spark, folder)
        .valid(TRANSACTIONS, "prod_id", "amount")
        .groupBy("prod_id")
        .agg(F.count("*").alias("n_transactions"), *amount_sum("amount", "total_amount"))
    )
    return with_amount_total(totals, "total_amount")


def location_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction count and amount per buyer location."""
    f = Feeds.of(spark, folder)
    per_customer = f.valid(TRANSACTIONS, "cust_id", "amount").groupBy("cust_id").agg(
        F.count("*").alias("n_transactions"), *amount_sum("amount", "total_amount")
    )
    totals = locate(per_customer, f.lines("location_lines")).groupBy("location").agg(
        F.sum("n_transactions").alias("n_transactions"), *merge_amount_sums("total_amount")
    )
    return with_amount_total(totals, "total_amount")


def top_products_per_location(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """In each buyer location, the ``k`` products with the largest sales, ranked 1..k."""
    totals = location_product_sales(spark, folder)
    ranked = top_k_per_group(totals, "location", k, [F.desc("total_amount"), F.asc("prod_id")])
    return ranked.select("location", "prod_id", "total_amount", F.col("rank").cast("int"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PURCHASE_TOTALS = (
    "purchase_totals AS (SELECT cust_id, count(*) AS n_purchases, sum(amount) AS total_amount "
    "FROM purchases GROUP BY cust_id)\n"
)
_LOCATED = (
    "located AS (SELECT t.*, coalesce(l.location, 'unkown') AS location "
    "FROM transactions t LEFT JOIN locations_latest l USING (cust_id))\n"
)

CUSTOMER_SALES_SQL = with_feeds(purchases=PURCHASES, customers=CUSTOMERS) + ", " + _PURCHASE_TOTALS + """
SELECT t.cust_id, c.name, t.total_amount
FROM purchase_totals t JOIN customers c USING (cust_id)
ORDER BY t.cust_id
"""

CUSTOMER_PURCHASE_TOTALS_SQL = with_feeds(purchases=PURCHASES) + ", " + _PURCHASE_TOTALS + """
SELECT cust_id, n_purchases, total_amount FROM purchase_totals ORDER BY cust_id
"""

TOP_CUSTOMERS_SQL = with_feeds(purchases=PURCHASES) + ", " + _PURCHASE_TOTALS + """
SELECT cust_id, total_amount,
       CAST(row_number() OVER (ORDER BY total_amount DESC, cust_id) AS INTEGER) AS rank
FROM purchase_totals
QUALIFY rank <= 10
"""

NAMED_CUSTOMER_TOTALS_SQL = with_feeds(purchases=PURCHASES, customers=CUSTOMERS) + ", " + _PURCHASE_TOTALS + """
SELECT t.cust_id, coalesce(c.name, 'unknown') AS name, t.n_purchases, t.total_amount
FROM purchase_totals t LEFT JOIN customers_latest c USING (cust_id)
"""

UNMATCHED_PURCHASE_CUSTOMERS_SQL = with_feeds(purchases=PURCHASES, customers=CUSTOMERS) + ", " + _PURCHASE_TOTALS + """
SELECT t.cust_id, t.n_purchases, t.total_amount
FROM purchase_totals t
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.cust_id = t.cust_id)
"""

PURCHASE_REJECTS_SQL = with_feeds(purchases=PURCHASES) + """
SELECT line_id, line FROM purchases_tagged WHERE NOT is_valid ORDER BY line_id
"""

REPEATED_PURCHASE_IDS_SQL = with_feeds(purchases=PURCHASE_TEXT) + """
SELECT tran_id, count(*) AS n_lines, count(DISTINCT line) AS n_texts
FROM purchases GROUP BY tran_id HAVING count(*) >= 2
"""

LOCATION_PRODUCT_SALES_SQL = with_feeds(transactions=TRANSACTIONS, locations=LOCATIONS) + ", " + _LOCATED + """
SELECT location, prod_id, sum(amount) AS total_amount FROM located GROUP BY location, prod_id
"""

TRANSACTIONS_LOCATED_SQL = with_feeds(transactions=TRANSACTIONS, locations=LOCATIONS) + ", " + _LOCATED + """
SELECT line_id, tran_id, prod_id, cust_id, amount, item_desc, location FROM located
"""

PRODUCT_SALES_TOTALS_SQL = with_feeds(transactions=TRANSACTIONS) + """
SELECT prod_id, count(*) AS n_transactions, sum(amount) AS total_amount FROM transactions GROUP BY prod_id
"""

LOCATION_SALES_TOTALS_SQL = with_feeds(transactions=TRANSACTIONS, locations=LOCATIONS) + ", " + _LOCATED + """
SELECT location, count(*) AS n_transactions, sum(amount) AS total_amount FROM located GROUP BY location
"""

TOP_PRODUCTS_PER_LOCATION_SQL = with_feeds(transactions=TRANSACTIONS, locations=LOCATIONS) + ", " + _LOCATED + """
SELECT location, prod_id, total_amount,
       CAST(row_number() OVER (PARTITION BY location ORDER BY total_amount DESC, prod_id) AS INTEGER) AS rank
FROM (SELECT location, prod_id, sum(amount) AS total_amount FROM located GROUP BY location, prod_id)
QUALIFY rank <= 5
"""

LOCATION_SALES_TEXT_SQL = with_feeds(transactions=TRANSACTIONS, locations=LOCATIONS) + """
, located_text AS (
  SELECT coalesce(l.location, 'unkown') AS location, t.prod_id, t.f[4] AS amount_text
  FROM transactions_tagged t LEFT JOIN locations_latest l USING (cust_id)
  WHERE t.is_valid)
, sums AS (
  SELECT location, prod_id, CAST(sum(CAST(amount_text AS DECIMAL(38, 10))) AS DOUBLE) AS total
  FROM located_text GROUP BY location, prod_id)
, rendered AS (SELECT *, CAST(abs(total) AS VARCHAR) AS r FROM sums)
, parts AS (
  SELECT *,
    CASE WHEN contains(r, 'e') THEN replace(split_part(r, 'e', 1), '.', '')
         WHEN split_part(r, '.', 1) <> '0' THEN rtrim(split_part(r, '.', 1) || split_part(r, '.', 2), '0')
         ELSE rtrim(ltrim(split_part(r, '.', 2), '0'), '0') END AS digits,
    CASE WHEN contains(r, 'e') THEN CAST(split_part(r, 'e', 2) AS INTEGER)
         WHEN split_part(r, '.', 1) <> '0' THEN length(split_part(r, '.', 1)) - 1
         ELSE -(length(split_part(r, '.', 2)) - length(ltrim(split_part(r, '.', 2), '0')) + 1) END AS exp10
  FROM rendered)
SELECT location, prod_id,
  '((' || location || ',' || CAST(prod_id AS VARCHAR) || '),' ||
  CASE WHEN total = 0 THEN '0.0'
  ELSE (CASE WHEN total < 0 THEN '-' ELSE '' END) ||
    CASE WHEN abs(total) >= 0.001 AND abs(total) < 10000000 THEN
      CASE WHEN exp10 >= 0
           THEN left(rpad(digits, CAST(greatest(length(digits), exp10 + 1) AS INTEGER), '0'), exp10 + 1) || '.'
                || coalesce(nullif(substr(digits, exp10 + 2), ''), '0')
           ELSE '0.' || repeat('0', -exp10 - 1) || digits END
    ELSE left(digits, 1) || '.' || coalesce(nullif(substr(digits, 2), ''), '0') || 'E' || CAST(exp10 AS VARCHAR) END
  END || ')' AS line
FROM parts
"""

CUSTOMER_PROFILES_SQL = with_feeds(
    purchases=PURCHASES, transactions=TRANSACTIONS, customers=CUSTOMERS, locations=LOCATIONS
) + """
, known AS (
  SELECT cust_id FROM purchases UNION SELECT cust_id FROM transactions
  UNION SELECT cust_id FROM customers UNION SELECT cust_id FROM locations
)
, bought AS (SELECT cust_id, count(*) AS n, sum(amount) AS total FROM purchases GROUP BY cust_id)
, traded AS (SELECT cust_id, count(*) AS n, sum(amount) AS total FROM transactions GROUP BY cust_id)
SELECT k.cust_id, coalesce(c.name, 'unknown') AS name, coalesce(l.location, 'unkown') AS location,
       coalesce(b.n, 0) AS n_purchases, coalesce(b.total, 0) AS purchase_total,
       coalesce(t.n, 0) AS n_transactions, coalesce(t.total, 0) AS transaction_total
FROM known k LEFT JOIN customers_latest c USING (cust_id) LEFT JOIN locations_latest l USING (cust_id)
LEFT JOIN bought b USING (cust_id) LEFT JOIN traded t USING (cust_id)
"""
