"""Every location a customer has had, with the part of the feed for which it was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.sources.feed_sql import with_feeds
from feedlens.sources.feeds import parse
from feedlens.sources.layouts import LOCATIONS
from feedlens.sources.storage import read_current, write_next_version

# Lines are compared within ranges of so many line ids first, so a customer with a large share of them is spread over tasks.
RANGE_LINES = 1_000_000


def _changes(lines: DataFrame, *group: str | Column) -> DataFrame:
    """The lines whose location differs from that of the line before in their group, and the first."""
    order = Window.partitionBy(*group).orderBy("line_id")
    before = lines.withColumns({"_first": F.row_number().over(order) == 1, "_before": F.lag("location").over(order)})
    return before.filter(F.col("_first") | ~F.equal_null("location", "_before")).drop("_first", "_before")


def periods(lines: DataFrame) -> DataFrame:
    """Validity periods from (cust_id, line_id, location): cust_id, location, valid_from, valid_to (null while open)."""
    fewer = _changes(lines, "cust_id", F.expr(f"line_id div {RANGE_LINES}"))
    next_change = F.lead("line_id").over(Window.partitionBy("cust_id").orderBy("line_id"))
    return _changes(fewer, "cust_id").select("cust_id", "location", F.col("line_id").alias("valid_from"), next_change.alias("valid_to"))


def merge_locations(spark: SparkSession, table: str, batch_lines: DataFrame) -> int:
    """Merge a batch of location lines into the history at ``table`` and write it as the next version.

    A new location closes the customer's open period.  The starts of the periods stand for all earlier lines, so
    batches are merged without those, and a batch that was merged before changes nothing.
    """
    incoming = parse(batch_lines, LOCATIONS, "cust_id", "line_id", "location")
    current = read_current(spark, table)
    if current is not None:
        incoming = incoming.unionByName(current.select("cust_id", F.col("valid_from").alias("line_id"), "location"))
    return write_next_version(spark, table, periods(incoming))


LOCATION_HISTORY_SQL = with_feeds(locations=LOCATIONS) + """
, compared AS (
  SELECT *, lag(location) OVER w AS before, row_number() OVER w AS n FROM locations WINDOW w AS (PARTITION BY cust_id ORDER BY line_id))
SELECT cust_id, location, line_id AS valid_from, lead(line_id) OVER (PARTITION BY cust_id ORDER BY line_id) AS valid_to
FROM compared WHERE n = 1 OR location <> before
"""
