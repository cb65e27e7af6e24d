"""How the rating audience behaves: movies that share their fans, and users who come back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators.aggregates import last_per_key
from feedlens.sources.feed_sql import with_feeds
from feedlens.sources.feeds import Feeds
from feedlens.sources.layouts import RATINGS
from feedlens.sources.storage import stored

# A rating from this value up counts as liking the movie.
LIKED = 4
# Movies are dealt to groups with about this many likes each, which one task compares with all others.
GROUP_LIKES = 250_000
# Users' lists are counted in pieces of about this many movies.
PIECE = 4_000_000


def _occurrences(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_codes: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes in the given runs of ``codes``, ascending, and how often each occurs."""
    ends = np.cumsum(lengths)
    times = np.zeros(n_codes if ends[-1] * 8 > n_codes else 0, np.int64)
    for runs in np.split(np.arange(len(starts)), np.searchsorted(ends, np.arange(PIECE, ends[-1], PIECE))):
        before = np.cumsum(lengths[runs]) - lengths[runs]
        found = codes[np.repeat(starts[runs] - before, lengths[runs]) + np.arange(lengths[runs].sum())]
        if not len(times):
            return np.unique(found, return_counts=True)  # few: all in one piece
        times += np.bincount(found, minlength=n_codes)
    found = np.flatnonzero(times)
    return found, times[found]


def _compare(groups: int, k: int | None):
    """Compare the movies of one group with all others, from the lists of the users who like any of the group."""

    def compare(users: pa.Table, fans: pa.Table) -> pa.Table:
        fans = fans.sort_by("movie_id")
        ids, n_users = fans.column("movie_id").to_numpy(), fans.column("n_users").to_numpy()
        lists = users.column("movies")
        lengths = np.concatenate([np.zeros(0, np.int64), *(c.value_lengths().to_numpy() for c in lists.chunks)]).astype(np.int64)
        movies = np.concatenate([np.zeros(0, np.int32), *(c.flatten().to_numpy() for c in lists.chunks)])
        starts, codes = np.cumsum(lengths) - lengths, np.searchsorted(ids, movies).astype(np.int32)
        own = np.flatnonzero(movies % groups == users.column("part")[0].as_py()) if len(users) else np.zeros(0, np.int64)
        own = own[np.argsort(codes[own], kind="stable")]
        result = []
        for at in np.split(own, np.flatnonzero(np.diff(codes[own])) + 1) if len(own) else ():
            movie, rows = codes[at[0]], np.searchsorted(starts, at, "right") - 1
            other, both = _occurrences(codes, starts[rows], lengths[rows], len(ids))
            kept = other != movie if k else other > movie
            other, both = other[kept], both[kept]
            similarity = both / (n_users[movie] + n_users[other] - both)
            if k and len(other) > k:
                near = np.flatnonzero(similarity >= np.partition(similarity, -k)[-k])
                near = near[np.lexsort((other[near], -similarity[near]))][:k]
                other, both, similarity = other[near], both[near], similarity[near]
            result.append((np.full(len(other), ids[movie]), ids[other], both, similarity))
        columns = [np.concatenate(c) for c in zip(*result, strict=True)] or [np.zeros(0, t) for t in (np.int32, np.int32, np.int64, np.float64)]
        return pa.table(columns, ["movie_id", "similar_id", "n_both", "similarity"])

    return compare


def shared_fans(likes: DataFrame, groups: int, k: int | None = None) -> DataFrame:
    """``movie_id``, ``similar_id`` (the larger one), ``n_both``, the users who like both, and ``similarity`` for every pair with such users.

    With ``k``, each movie's ``k`` most similar ones instead, ties by smaller id.  The similarity is ``n_both`` over the number of
    users who like at least one.  ``likes`` has distinct (user_id, movie_id).  Movies are dealt to ``groups``; a user's list goes once
    to each group that it has movies of, so that lists are moved rather than pairs.
    """
    part = F.explode(F.array_distinct(F.transform("movies", lambda movie: F.pmod(movie, F.lit(groups))))).alias("part")
    users = likes.groupBy("user_id").agg(F.collect_list("movie_id").alias("movies")).select(part, "movies")
    fans = likes.groupBy("movie_id").agg(F.count("*").alias("n_users")).select("movie_id", "n_users", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    pairs = "movie_id INT, similar_id INT, n_both LONG, similarity DOUBLE"
    return users.groupBy("part").cogroup(fans.groupBy("part")).applyInArrow(_compare(groups, k), pairs)


def similar_movies(spark: SparkSession, folder: str, k: int = 10, min_users: int = 40) -> DataFrame:
    """For every movie that ``min_users`` like, the ``k`` movies that share most of its audience.

    A user's last rating of a movie counts, and every user counts, however active.  The similarity of two movies is the number
    of users who like both over the number who like at least one.
    """
    ratings = Feeds.of(spark, folder).valid(RATINGS, "line_id", "user_id", "movie_id", "rating")
    likes = last_per_key(ratings, ["user_id", "movie_id"], "line_id", ["rating"]).filter(F.col("rating") >= LIKED)
    likes = stored(likes.select("user_id", "movie_id"), "likes")
    fans = likes.groupBy("movie_id").agg(F.count("*").alias("n_users")).filter(F.col("n_users") >= min_users)
    n_likes = fans.agg(F.sum("n_users")).first()[0] or 0
    best = shared_fans(likes.join(fans, "movie_id", "left_semi"), -(-n_likes // GROUP_LIKES) or 1, k)
    rank = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_id"))
    return best.select("movie_id", rank.alias("rank"), "similar_id", "n_both", "similarity")


def rater_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users who gave their first rating in a month, how many rate in that and each later month.

    Ratings count if their time is one to ten digits of Unix seconds; months are those of UTC.
    """
    ratings = Feeds.of(spark, folder).valid(RATINGS, "user_id", "ts").filter(F.col("ts").rlike(r"^[0-9]{1,10}\z"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.expr("CAST(CAST(ts AS BIGINT) div 86400 AS INT)"))
    # one row per user and year, with the months as bits of a number: fewer rows to move than one per month
    seen = ratings.select("user_id", day.alias("day")).select("user_id", F.year("day").alias("year"), F.expr("1 << (month(day) - 1)").alias("month"))
    years = seen.groupBy("user_id", "year").agg(F.bit_or("month").alias("bits"))
    months = F.filter(F.array(*map(F.lit, range(12))), lambda month: F.getbit("bits", month) == 1)
    started = years.withColumn("start", F.min(12 * F.col("year") + F.array_min(months)).over(Window.partitionBy("user_id")))
    active = started.select("start", "year", F.explode(months).alias("month"))
    counts = active.groupBy("start", F.expr("12 * year + month - start").alias("months_later")).agg(F.count("*").alias("n_users"))
    counts = counts.select(F.expr("make_date(start div 12, start % 12 + 1, 1)").alias("cohort_month"), "months_later", "n_users")
    # everyone in a cohort is active in its first month; the table has one row per pair of months by now
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("n_users") / F.col("cohort_size"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SIMILAR_MOVIES_SQL = with_feeds(ratings=RATINGS) + """
, likes AS (SELECT user_id, movie_id FROM ratings GROUP BY ALL HAVING arg_max(rating, line_id) >= 4),
fans AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id HAVING count(*) >= 40),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_both
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  WHERE a.movie_id IN (SELECT movie_id FROM fans) AND b.movie_id IN (SELECT movie_id FROM fans) GROUP BY ALL)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY n_both / (f.n + g.n - n_both) DESC, similar_id) AS INTEGER) AS rank,
       similar_id, n_both, n_both / (f.n + g.n - n_both) AS similarity
FROM pairs JOIN fans f USING (movie_id) JOIN fans g ON g.movie_id = similar_id
QUALIFY rank <= 10
"""

RATER_RETENTION_SQL = with_feeds(ratings=RATINGS) + """
, active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(CAST(ts AS BIGINT) * 1000000)) AS DATE) AS month
  FROM ratings WHERE regexp_full_match(ts, '[0-9]{1,10}')),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       count(*) AS n_users, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""
