"""Dimension tables built from the dimension feeds.

A dimension feed may repeat an id; a later line (larger ``line_id``) is a
correction.  Joins that must see every line (customer names in the sales
report, movie and user lines in the rating reports) use the *usable lines*;
lookups use the *latest line per id*, which is key-unique and so never
multiplies fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedlens.operators.aggregates import last_per_key
from feedlens.sources.feeds import parse
from feedlens.sources.layouts import CUSTOMERS, LOCATIONS, MOVIES, STUDENTS, USERS


def load_customers(customer_lines: DataFrame) -> DataFrame:
    """Every usable customer line: ``line_id``, ``cust_id``, ``name``; repeated ids kept."""
    return parse(customer_lines, CUSTOMERS, "line_id", "cust_id", "name")


def latest_customers(customer_lines: DataFrame) -> DataFrame:
    """One row per customer id: the name of its latest usable line."""
    return last_per_key(load_customers(customer_lines), "cust_id", "line_id", ["name"])


def load_students(student_lines: DataFrame) -> DataFrame:
    """One row per student id: name and city of its latest usable line."""
    return last_per_key(parse(student_lines, STUDENTS), "student_id", "line_id", ["name", "city"])


def load_user_locations(location_lines: DataFrame) -> DataFrame:
    """One row per customer id: the location of its latest usable line, case kept."""
    return last_per_key(parse(location_lines, LOCATIONS, "line_id", "cust_id", "location"), "cust_id", "line_id", ["location"])


def latest_movies(movie_lines: DataFrame) -> DataFrame:
    """One row per movie id: ``line_id``, title and genres of its latest valid line."""
    return last_per_key(parse(movie_lines, MOVIES), "movie_id", "line_id", ["line_id", "title", "genres"])


def latest_users(user_lines: DataFrame) -> DataFrame:
    """One row per user id: the fields of its latest valid line."""
    cols = ["line_id", "gender", "age", "occupation_id", "zip_code"]
    return last_per_key(parse(user_lines, USERS), "user_id", "line_id", cols)
