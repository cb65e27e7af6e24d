"""Friend-count reports over the social profile feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.values import ADULT_AGE, age_band
from feedlens.operators.aggregates import truncated_mean
from feedlens.operators.sketches import quantile_sketches
from feedlens.sources.feed_sql import with_feeds
from feedlens.sources.feeds import Feeds
from feedlens.sources.layouts import FRIENDS

# Size of the KLL quartile sketch; its normalized rank error is well under 0.5% at this size.
QUANTILE_SKETCH_K = 2_000


def friends_by_age(profiles: DataFrame) -> DataFrame:
    """Truncated mean friend count per age, largest mean first (ties by age)."""
    grouped = profiles.groupBy("age").agg(
        F.sum(F.col("num_friends").cast("long")).alias("_total"), F.count("*").alias("_n")
    )
    return grouped.select("age", truncated_mean("_total", "_n").alias("avg_friends")).orderBy(
        F.desc("avg_friends"), F.asc("age")
    )


def avg_friends_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated mean friend count per age, largest mean first."""
    return friends_by_age(Feeds.of(spark, folder).valid(FRIENDS, "age", "num_friends"))


def friends_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Number of adult profiles and truncated mean friend count per age band."""
    adults = Feeds.of(spark, folder).valid(FRIENDS, "age", "num_friends").filter(F.col("age") >= ADULT_AGE)
    grouped = adults.groupBy(age_band(F.col("age")).alias("age_band")).agg(
        F.count("*").alias("n_profiles"), F.sum(F.col("num_friends").cast("long")).alias("_total")
    )
    return grouped.select("age_band", "n_profiles", truncated_mean("_total", "n_profiles").alias("avg_friends"))


def approx_friends_quantiles_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of friend counts per age, from mergeable KLL sketches.

    Each input partition keeps a bounded sketch per age and the sketches are
    merged in two levels, so a very common age costs no more memory than a
    rare one and no task merges a sketch from every partition.  Each quartile
    is a value that occurs; ages with fewer values than the sketch holds are
    exact.
    """
    sketches = quantile_sketches(Feeds.of(spark, folder).valid(FRIENDS, "age", "num_friends"), ["age"], "num_friends", QUANTILE_SKETCH_K)
    quartile = {q: F.kll_sketch_get_quantile_bigint("_sketch", F.lit(q)).cast("int") for q in (0.25, 0.5, 0.75)}
    return sketches.select(
        "age",
        F.col("_n").alias("n_profiles"),
        quartile[0.25].alias("p25"),
        quartile[0.5].alias("p50"),
        quartile[0.75].alias("p75"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Integer division truncated toward zero, spelled out so it does not depend on the engine's operator.
_TRUNCATED = "CAST(CASE WHEN s >= 0 THEN s // n ELSE -((-s) // n) END AS DOUBLE)"

AVG_FRIENDS_BY_AGE_SQL = with_feeds(friends=FRIENDS) + f"""
SELECT age, {_TRUNCATED} AS avg_friends
FROM (SELECT age, CAST(sum(CAST(num_friends AS BIGINT)) AS BIGINT) AS s, count(*) AS n FROM friends GROUP BY age)
ORDER BY avg_friends DESC, age
"""

FRIENDS_BY_AGE_BAND_SQL = with_feeds(friends=FRIENDS) + f"""
SELECT age_band, n AS n_profiles, {_TRUNCATED} AS avg_friends
FROM (
  SELECT CASE WHEN age BETWEEN 18 AND 35 THEN '18-35' WHEN age BETWEEN 36 AND 50 THEN '36-50' ELSE '50+' END
           AS age_band,
         CAST(sum(CAST(num_friends AS BIGINT)) AS BIGINT) AS s, count(*) AS n
  FROM friends WHERE age >= 18 GROUP BY 1)
"""
