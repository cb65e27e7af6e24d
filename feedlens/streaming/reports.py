"""Running reports: the streaming forms of the batch reports.

Each function turns a streaming line table (and, where needed, static
dimension tables) into a streaming aggregation with a single stateful
operator, ready for :func:`feedlens.streaming.jobs.run_running_aggregate`.
Static sides are derived from their feeds once and written as tables
(``freeze_*``), so a micro-batch joins against a stored table instead of
re-aggregating a whole dimension feed.  Once every line has been read, the
running table equals the batch report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.values import primary_genre
from feedlens.operators.aggregates import amount_sum, lookup, with_amount_total
from feedlens.plans.movies import adult_users, rating_sums
from feedlens.plans.sales import UNKNOWN_LOCATION, purchase_totals
from feedlens.plans.text import count_words
from feedlens.sources.dimensions import load_user_locations
from feedlens.sources.feeds import parse
from feedlens.sources.layouts import MARKS, MOVIES, PURCHASES, RATINGS, TRANSACTIONS, USERS

# Keys of each running table.
WORD_KEYS = ("word",)
MOVIE_KEYS = ("movie_id",)
CUSTOMER_KEYS = ("cust_id",)
STUDENT_KEYS = ("student_id",)
LOCATION_PRODUCT_KEYS = ("location", "prod_id")
GENRE_BAND_KEYS = ("age_band", "occupation_id", "genre")


def running_word_count(text_lines: DataFrame) -> DataFrame:
    """Running occurrences per token."""
    return count_words(text_lines)


def running_movie_rating_sums(rating_lines: DataFrame) -> DataFrame:
    """Running count and 64-bit sum of valid ratings per movie."""
    return rating_sums(parse(rating_lines, RATINGS))


def running_customer_totals(purchase_lines: DataFrame) -> DataFrame:
    """Running purchase count and total per customer."""
    return purchase_totals(parse(purchase_lines, PURCHASES))


def running_student_marks(mark_lines: DataFrame) -> DataFrame:
    """Running mark count, total and current standard per student, in the one aggregation that a stream allows."""
    return parse(mark_lines, MARKS).groupBy("student_id").agg(
        F.count("*").alias("n_marks"),
        F.sum(F.col("marks").cast("long")).alias("total_marks"),
        F.max_by("standard", "line_id").alias("standard"),
    )


def running_location_product_sales(tran_lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Transactions stream joined to a static key-unique location dimension, summed per location and product.

    ``locations`` is ``(cust_id, location)`` with one row per id, e.g. a table
    written by :func:`freeze_location_dimension`; buyers without a row get
    the default location.
    """
    located = lookup(
        parse(tran_lines, TRANSACTIONS).select("cust_id", "prod_id", "amount"),
        locations,
        "cust_id",
        {"location": UNKNOWN_LOCATION},
    )
    totals = located.groupBy("location", "prod_id").agg(*amount_sum("amount", "total_amount"))
    return with_amount_total(totals, "total_amount")


def running_genre_scores(rating_lines: DataFrame, movies: DataFrame, adult_users_table: DataFrame) -> DataFrame:
    """Rating stream joined to every valid movie line and adult user line, summed per band, occupation and genre.

    ``movies`` is ``(movie_id, genre)`` per valid movie line and
    ``adult_users_table`` is ``(user_id, age_band, occupation_id)`` per valid
    adult user line, as written by :func:`freeze_genre_dimensions`.  Both
    joins are stream-to-static and stateless; the only state is the final
    aggregation, whose keys are bounded by bands x occupations x genres.
    """
    ratings = parse(rating_lines, RATINGS).select("user_id", "movie_id", "rating")
    return (
        ratings.join(adult_users_table, "user_id")
        .join(movies, "movie_id")
        .groupBy("age_band", "occupation_id", "genre")
        .agg(F.sum(F.col("rating").cast("long")).alias("rating_sum"))
    )


def _freeze(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a static side once and read it back, so micro-batches scan a small table instead of re-deriving it."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def freeze_location_dimension(spark: SparkSession, location_lines: DataFrame, path: str) -> DataFrame:
    """The latest-location dimension of a location feed, written to ``path``."""
    return _freeze(spark, load_user_locations(location_lines), path)


def freeze_genre_dimensions(
    spark: SparkSession, movie_lines: DataFrame, user_lines: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Movie genres and adult user bands of every valid line, written under ``path``."""
    movies = parse(movie_lines, MOVIES).select("movie_id", primary_genre(F.col("genres")).alias("genre"))
    users = adult_users(parse(user_lines, USERS)).select("user_id", "age_band", "occupation_id")
    return _freeze(spark, movies, f"{path}/movies"), _freeze(spark, users, f"{path}/users")
