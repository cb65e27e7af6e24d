"""Ingest jobs: each feed into a typed table and a quarantine, and the dimension tables.

``ingest_<feed>(spark, folder)`` returns the typed valid rows of one feed;
:func:`write_ingested` writes a feed's typed table and quarantine in one pass
over its lines.  The ``load_*`` functions write the dimension tables and return what they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources import dimensions
from feedlens.sources.feed_sql import with_feeds
from feedlens.sources.feeds import Feeds, Ingested
from feedlens.sources.layouts import (
    CUSTOMERS,
    FRIENDS,
    LOCATIONS,
    MARKS,
    MOVIES,
    PURCHASE_TEXT,
    RATINGS,
    STUDENTS,
    TRANSACTIONS,
    USERS,
    Layout,
)
from feedlens.sources.storage import new_run_folder


def write_ingested(spark: SparkSession, folder: str, layout: Layout, output: str) -> None:
    """Write a feed's typed rows and quarantine under ``output`` in one pass over its lines.

    The tagged lines are written once, partitioned by ``is_valid``:
    ``output/is_valid=true`` is the typed table (typed columns; ``line`` is
    kept alongside for audits) and ``output/is_valid=false`` the quarantine,
    whose ``line_id`` and ``line`` are the rejected lines verbatim.  Valid
    plus rejected rows always equal the input lines.
    """
    Feeds.of(spark, folder).tagged(layout).write.mode("errorifexists").partitionBy("is_valid").parquet(output)


def read_ingested(spark: SparkSession, output: str, layout: Layout) -> Ingested:
    """The typed table and the quarantine written by :func:`write_ingested`.

    ``valid`` has ``line_id`` and the layout's typed fields; ``rejected`` has
    ``line_id`` and the raw ``line`` (null for a lost line).  Each reads only
    its own partition of the written files.
    """
    table = spark.read.parquet(output)
    flag = F.col("is_valid").cast("boolean")
    return Ingested(
        valid=table.filter(flag).select("line_id", *layout.fields),
        rejected=table.filter(~flag).select("line_id", "line"),
    )


def ingest_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines with exactly four fields, every field kept as text."""
    return Feeds.of(spark, folder).valid(PURCHASE_TEXT)


def ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid transaction lines."""
    return Feeds.of(spark, folder).valid(TRANSACTIONS)


def ingest_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid mark lines."""
    return Feeds.of(spark, folder).valid(MARKS)


def ingest_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid profile lines."""
    return Feeds.of(spark, folder).valid(FRIENDS)


def ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid rating lines."""
    return Feeds.of(spark, folder).valid(RATINGS)


def ingest_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid catalogue lines."""
    return Feeds.of(spark, folder).valid(MOVIES)


def ingest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid user lines."""
    return Feeds.of(spark, folder).valid(USERS)


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable customer line: ``line_id``, ``cust_id``, ``name``."""
    return dimensions.load_customers(Feeds.of(spark, folder).lines(CUSTOMERS.table))


#: Dimension tables by name: their feed, how they are built from its lines, and their key.
DIMENSIONS = {
    "students": (STUDENTS, dimensions.load_students, "student_id"),
    "user_locations": (LOCATIONS, dimensions.load_user_locations, "cust_id"),
}


def write_dimension(spark: SparkSession, folder: str, name: str, output: str) -> None:
    """Write a dimension as a Parquet table keyed by its id, failing if ``output`` exists.

    There is one row per id.  All files hold their rows in the order of the ids, so a lookup of a few ids reads few row groups.
    """
    layout, build, key = DIMENSIONS[name]
    rows = build(Feeds.of(spark, folder).lines(layout.table))
    rows.sortWithinPartitions(key).write.mode("errorifexists").parquet(output)


def _written(spark: SparkSession, folder: str, name: str, output: str | None) -> DataFrame:
    output = output or f"{new_run_folder(spark, f'dimension-{name}')}/{name}"
    write_dimension(spark, folder, name, output)
    return spark.read.parquet(output)


def load_students(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the student dimension, one row per id from its latest usable line, and return the table.

    Without ``output`` it goes to a new folder under the cluster's shared one.
    """
    return _written(spark, folder, "students", output)


def load_user_locations(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the customer location dimension, one row per id from its latest usable line, and return the table.

    Without ``output`` it goes to a new folder under the cluster's shared one.
    """
    return _written(spark, folder, "user_locations", output)


# ---------------------------------------------------------------- reference SQL (DuckDB)

INGEST_PURCHASES_SQL = with_feeds(purchases=PURCHASE_TEXT) + (
    "SELECT line_id, tran_id, cust_id, prod_id, amount FROM purchases"
)
INGEST_TRANSACTIONS_SQL = with_feeds(transactions=TRANSACTIONS) + (
    "SELECT line_id, tran_id, prod_id, cust_id, amount, item_desc FROM transactions"
)
INGEST_MARKS_SQL = with_feeds(marks=MARKS) + "SELECT line_id, student_id, subject, marks, standard FROM marks"
INGEST_FRIENDS_SQL = with_feeds(friends=FRIENDS) + "SELECT line_id, user_id, name, age, num_friends FROM friends"
INGEST_RATINGS_SQL = with_feeds(ratings=RATINGS) + "SELECT line_id, user_id, movie_id, rating, ts FROM ratings"
INGEST_MOVIES_SQL = with_feeds(movies=MOVIES) + "SELECT line_id, movie_id, title, genres FROM movies"
INGEST_USERS_SQL = with_feeds(users=USERS) + (
    "SELECT line_id, user_id, gender, age, occupation_id, zip_code FROM users"
)
LOAD_CUSTOMERS_SQL = with_feeds(customers=CUSTOMERS) + "SELECT line_id, cust_id, name FROM customers"
LOAD_STUDENTS_SQL = with_feeds(students=STUDENTS) + "SELECT student_id, name, city FROM students_latest"
LOAD_USER_LOCATIONS_SQL = with_feeds(locations=LOCATIONS) + "SELECT cust_id, location FROM locations_latest"
