"""How late event-time data arrives in a feed, to choose a streaming watermark.

A rating line is *late* by how far its event time lies behind the largest
event time of all earlier valid lines (smaller ``line_id``).  The profile
counts lines per lateness band; the share of lines beyond a band is the share
a watermark of that delay would drop.

The running maximum over ``line_id`` order is computed as a distributed
prefix scan: lines are cut into consecutive ``line_id`` ranges, each range's
maximum is taken (one row per range), the maxima of all earlier ranges are
combined over that small table, and a window inside each range finishes the
scan.  No step orders the whole feed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.values import event_seconds
from feedlens.sources.feed_sql import with_feeds
from feedlens.sources.feeds import Feeds
from feedlens.sources.layouts import RATINGS

# Lines per range of the prefix scan; each range is ordered inside one task.
RANGE_LINES = 1_000_000
# Lateness bands: label and lower bound in seconds, in increasing order.
LATENESS_BANDS = (
    ("on time", 0),
    ("under 1 hour", 1),
    ("1 to 6 hours", 3_600),
    ("6 to 24 hours", 21_600),
    ("1 to 7 days", 86_400),
    ("7 to 30 days", 604_800),
    ("30 days or more", 2_592_000),
)


def lateness(
    events: DataFrame, order: str = "line_id", event: str = "event_seconds", range_lines: int = RANGE_LINES
) -> DataFrame:
    """Each row with ``lateness``: seconds behind the largest ``event`` of all rows earlier in ``order``."""
    ranged = events.withColumn("_range", F.floor(F.col(order) / range_lines))
    range_max = ranged.groupBy("_range").agg(F.max(event).alias("_range_max"))
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = range_max.select("_range", F.max("_range_max").over(earlier_ranges).alias("_before_range"))
    earlier_rows = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.col("_before_range"), F.max(event).over(earlier_rows))
    return (
        ranged.join(prefix, "_range")
        .withColumn("lateness", F.greatest(F.coalesce(seen - F.col(event), F.lit(0)), F.lit(0)))
        .drop("_range", "_before_range")
    )


def lateness_band(seconds: F.Column) -> F.Column:
    """Label of the lateness band a number of seconds falls in."""
    band = F.lit(LATENESS_BANDS[0][0])
    for label, lower in LATENESS_BANDS[1:]:
        band = F.when(seconds >= lower, F.lit(label)).otherwise(band)
    return band


def rating_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rating lines per lateness band, with the band's lower bound and share of lines.

    Lines whose ``ts`` is not a plausible number of seconds have no event time
    and are left out.
    """
    ratings = Feeds.of(spark, folder).valid(RATINGS)
    events = ratings.select("line_id", event_seconds(F.col("ts")).alias("event_seconds"))
    late = lateness(events.filter(F.col("event_seconds").isNotNull()))
    bounds = F.create_map(*[x for label, lower in LATENESS_BANDS for x in (F.lit(label), F.lit(lower))])
    counts = late.groupBy(lateness_band(F.col("lateness")).alias("band")).agg(
        F.count("*").alias("n_lines"), F.max("lateness").alias("max_lateness")
    )
    total = Window.partitionBy()
    return counts.select(
        "band",
        bounds[F.col("band")].cast("long").alias("min_seconds"),
        "n_lines",
        (F.col("n_lines") / F.sum("n_lines").over(total)).alias("share"),
        "max_lateness",
    )


RATING_LATENESS_PROFILE_SQL = with_feeds(ratings=RATINGS) + """
, events AS (
  SELECT line_id, TRY_CAST(ts AS BIGINT) AS t FROM ratings
  WHERE regexp_full_match(ts, '[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL),
late AS (
  SELECT greatest(coalesce(max(t) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0)
           AS lateness
  FROM events),
banded AS (
  SELECT lateness, CASE
      WHEN lateness >= 2592000 THEN '30 days or more' WHEN lateness >= 604800 THEN '7 to 30 days'
      WHEN lateness >= 86400 THEN '1 to 7 days' WHEN lateness >= 21600 THEN '6 to 24 hours'
      WHEN lateness >= 3600 THEN '1 to 6 hours' WHEN lateness >= 1 THEN 'under 1 hour' ELSE 'on time' END AS band
  FROM late)
SELECT band,
       CAST(CASE band WHEN 'on time' THEN 0 WHEN 'under 1 hour' THEN 1 WHEN '1 to 6 hours' THEN 3600
            WHEN '6 to 24 hours' THEN 21600 WHEN '1 to 7 days' THEN 86400 WHEN '7 to 30 days' THEN 604800
            ELSE 2592000 END AS BIGINT) AS min_seconds,
       count(*) AS n_lines,
       count(*) / sum(count(*)) OVER () AS share,
       max(lateness) AS max_lateness
FROM banded GROUP BY band
"""
