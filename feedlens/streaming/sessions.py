"""Sessions of activity per user, kept up to date while ratings arrive.

The result is a running table with one row per user and batch that changed them: the user's sessions.  A batch is merged with the
current sessions of its users only, so a late rating may extend a session or join two, however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.sources.feed_sql import with_feeds
from feedlens.sources.layouts import RATINGS
from feedlens.streaming.jobs import has_batches, read_running_table, run_batches

SESSION_KEYS = ("user_id",)
GAP_SECONDS = 24 * 3600


def merge_sessions(spans: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Join spans (user_id, first, last, n) that start less than ``gap`` seconds after all before have ended."""
    earlier = Window.partitionBy("user_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    until_now = Window.partitionBy("user_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("first") - F.max("last").over(earlier) >= gap, F.lit(True))
    numbered = spans.withColumn("apart", apart.cast("int")).withColumn("session", F.sum("apart").over(until_now))
    return numbered.groupBy("user_id", "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")).drop("session")


def _open(users: DataFrame) -> DataFrame:
    return users.select("user_id", F.explode("sessions").alias("s")).select("user_id", "s.*")


def run_sessions(ratings: DataFrame, table: str, checkpoint: str, gap: int = GAP_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Keep the sessions of all users in ``table``; see :func:`read_sessions`.

    Ratings count if their time is one to ten digits of Unix seconds.  They are first joined within each hour, so
    a very active user has few rows to merge.
    """

    def changed(batch: DataFrame) -> DataFrame:
        times = batch.filter(F.col("ts").rlike(r"^[0-9]{1,10}\z")).select("user_id", F.col("ts").cast("long").alias("t"))
        hours = times.groupBy("user_id", F.expr(f"t div {min(gap, 3600)}").alias("hour"))
        spans = hours.agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count("*").alias("n")).drop("hour")
        spark = batch.sparkSession
        if has_batches(spark, table):
            # a row per user holds the new spans until the known ones join them, so the batch is read only once
            new = spans.groupBy("user_id").agg(F.collect_list(F.struct("first", "last", "n")).alias("spans"))
            both = new.join(read_running_table(spark, table, SESSION_KEYS), "user_id", "left")
            spans = _open(both.select("user_id", F.concat("spans", F.coalesce("sessions", F.array())).alias("sessions")))
        return merge_sessions(spans, gap).groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("first", "last", "n"))).alias("sessions"))

    return run_batches(ratings.select("user_id", "ts"), changed, table, checkpoint, trigger)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Current sessions, open ones included: user_id, session_start, session_end, n_ratings."""
    time = lambda c, name: F.timestamp_seconds(c).alias(name)
    return _open(read_running_table(spark, table, SESSION_KEYS)).select("user_id", time("first", "session_start"), time("last", "session_end"), F.col("n").alias("n_ratings"))


RATING_SESSIONS_SQL = with_feeds(ratings=RATINGS) + """
, timed AS (SELECT user_id, CAST(ts AS BIGINT) AS t FROM ratings WHERE regexp_full_match(ts, '[0-9]{1,10}')),
apart AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) < 86400 THEN 0 ELSE 1 END AS apart FROM timed),
numbered AS (SELECT *, sum(apart) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM apart)
SELECT user_id, make_timestamp(min(t) * 1000000) AS session_start, make_timestamp(max(t) * 1000000) AS session_end, count(*) AS n_ratings
FROM numbered GROUP BY user_id, session
"""
