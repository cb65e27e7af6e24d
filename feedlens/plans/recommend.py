"""What to watch next: trending movies per month, and recommendations for every user."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators.aggregates import last_per_key, top_k_per_group
from feedlens.sources.feed_sql import with_feeds
from feedlens.sources.feeds import Feeds
from feedlens.sources.layouts import RATINGS
from feedlens.sources.storage import stored

log = logging.getLogger(__name__)

# Movies and users are judged as if they had this many further, average ratings.
DAMPING = 25
# Every so many lines, one rating is held out to measure the model.
HOLD_OUT = 10
SECONDS_PER_DAY = 86_400
# Movies are numbered in blocks of so many neighbouring ids.
BLOCK_IDS = 10_000


def trending_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per UTC month, the ``k`` movies whose number of ratings grew most over the month before.

    Ratings count if their time is one to ten digits of Unix seconds.  Movies that didn't grow are left out.
    """
    ratings = Feeds.of(spark, folder).valid(RATINGS).filter(F.col("ts").rlike(r"^[0-9]{1,10}\z"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.expr(f"CAST(CAST(ts AS BIGINT) div {SECONDS_PER_DAY} AS INT)"))
    counts = ratings.groupBy("movie_id", F.trunc(day, "month").alias("month")).agg(F.count("*").alias("n_ratings"))
    movie = Window.partitionBy("movie_id").orderBy("month")
    follows = F.lag("month").over(movie) == F.add_months("month", -1)
    gain = F.col("n_ratings") - F.when(follows, F.lag("n_ratings").over(movie)).otherwise(0)
    grown = counts.withColumn("gain", gain).filter(F.col("gain") > 0)
    best = top_k_per_group(grown, "month", k, [F.desc("gain"), F.asc("movie_id")])
    return best.select("month", F.col("rank").cast("int"), "movie_id", "n_ratings", "gain")


TRENDING_MOVIES_SQL = with_feeds(ratings=RATINGS) + """
, counts AS (
  SELECT movie_id, CAST(date_trunc('month', make_timestamp(CAST(ts AS BIGINT) * 1000000)) AS DATE) AS month, count(*) AS n_ratings
  FROM ratings WHERE regexp_full_match(ts, '[0-9]{1,10}') GROUP BY ALL
)
SELECT c.month, CAST(row_number() OVER (PARTITION BY c.month ORDER BY c.n_ratings - coalesce(p.n_ratings, 0) DESC, c.movie_id) AS INTEGER) AS rank,
       c.movie_id, c.n_ratings, c.n_ratings - coalesce(p.n_ratings, 0) AS gain
FROM counts c LEFT JOIN counts p ON p.movie_id = c.movie_id AND p.month = c.month - INTERVAL 1 MONTH
WHERE c.n_ratings > coalesce(p.n_ratings, 0)
QUALIFY rank <= 10
"""


def mean_rating(ratings: DataFrame) -> float:
    """The mean of all ratings; 0 without any."""
    return ratings.agg(F.avg("rating")).first()[0] or 0.0


def learn_offsets(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each movie is rated on average, and how far each user's ratings lie from those of their movies.

    Returns ``movie_id, movie_rating`` (to three decimals) and ``user_id, user_offset``.  Few
    ratings move either little (``DAMPING``).
    """
    mean = F.lit(mean_rating(ratings))
    n = F.count("*")
    movies = ratings.groupBy("movie_id").agg(
        F.round(mean + (F.sum("rating") - n * mean) / (n + DAMPING), 3).alias("movie_rating")
    )
    apart = F.sum(F.col("rating") - F.col("movie_rating")) / (n + DAMPING)
    return movies, ratings.join(movies, "movie_id").groupBy("user_id").agg(apart.alias("user_offset"))


def number_movies(movies: DataFrame) -> DataFrame:
    """Movies with their ``number`` from the best rated down, ties by smaller id.

    Counted per block of movies with equal ratings and neighbouring ids, so that only the blocks'
    sizes meet in one task.
    """
    blocks = movies.withColumn("ids", F.floor(F.col("movie_id") / BLOCK_IDS))
    earlier = Window.orderBy(F.desc("movie_rating"), "ids").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.groupBy("movie_rating", "ids").agg(F.count("*").alias("size"))
    starts = sizes.select("movie_rating", "ids", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("movie_rating", "ids").orderBy("movie_id"))
    return blocks.join(starts, ["movie_rating", "ids"]).select("movie_id", "movie_rating", (F.col("start") + place).alias("number"))


def held_out_error(ratings: DataFrame) -> DataFrame:
    """One row: ``n`` ratings held out, the model's root mean square ``error`` on them and that of the mean, ``mean_error``."""
    held = F.col("line_id") % HOLD_OUT == 0
    known = ratings.filter(~held)
    movies, users = learn_offsets(known)
    tested = ratings.filter(held).join(movies, "movie_id").join(users, "user_id")
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("rating") - guess, F.lit(2))))
    return tested.agg(
        F.count("*").alias("n"),
        error(F.col("movie_rating") + F.col("user_offset")).alias("error"),
        error(F.lit(mean_rating(known))).alias("mean_error"),
    )


def recommend(ratings: DataFrame, k: int = 10) -> DataFrame:
    """For every user the ``k`` best rated movies among those the user hasn't rated.

    ``ratings`` has one row per user and movie.  Movies are numbered from the best rated down.  If a
    user's rated movies have the numbers r1 < r2 < ..., the m-th unrated number is m plus the count of
    those with r_j - j < m, so unrated movies are found without pairing users with all movies.
    """
    movies, users = learn_offsets(ratings)
    numbered = number_movies(movies)
    rated = ratings.join(numbered.select("movie_id", "number"), "movie_id").select("user_id", "number")
    before = F.col("number") - F.row_number().over(Window.partitionBy("user_id").orderBy("number"))
    ranks = range(1, k + 1)
    skipped = rated.withColumn("free", before).groupBy("user_id").agg(
        F.array(*[F.lit(m) + F.count_if(F.col("free") < m) for m in ranks]).alias("numbers")
    )
    chosen = skipped.select("user_id", F.posexplode("numbers").alias("at", "number"))
    return chosen.join(numbered, "number").join(users, "user_id").select(
        "user_id", (F.col("at") + 1).alias("rank"), "movie_id", (F.col("movie_rating") + F.col("user_offset")).alias("predicted")
    )


def movie_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unrated movies for every user, after measuring the model on held-out ratings (logged).

    The expected rating is the movie's damped mean plus the user's offset; of repeated
    ratings the latest counts.
    """
    valid = Feeds.of(spark, folder).valid(RATINGS).select("line_id", "user_id", "movie_id", F.col("rating").cast("double").alias("rating"))
    # measuring and learning read the ratings several times
    ratings = stored(last_per_key(valid, ["user_id", "movie_id"], "line_id", ["line_id", "rating"]), "ratings")
    measured = held_out_error(ratings).first()
    log.info("Error on %s held-out ratings: %s; of the mean: %s", *measured)
    return recommend(ratings)
