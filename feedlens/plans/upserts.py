"""Keyed dimension tables kept current by merging feed batches.

A dimension table holds one row per id: the fields and ``line_id`` of the
latest usable line seen for that id.  Merging a batch unions the current
table with the batch's usable lines and keeps the latest row per id; the
result is written as the table's next version (copy-on-write), so readers
always see a complete table and merging the same batch again changes no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.aggregates import last_per_key
from feedlens.sources.feeds import parse
from feedlens.sources.layouts import LOCATIONS, STUDENTS, Layout
from feedlens.sources.storage import read_current, write_next_version


def merge_latest(spark: SparkSession, table: str, batch_lines: DataFrame, layout: Layout) -> int:
    """Merge a batch of dimension lines into the keyed table at ``table``; returns the new version.

    The key is the layout's first field; every other field of the layout is
    kept, together with the ``line_id`` of the winning line.
    """
    key, *values = layout.fields
    incoming = parse(batch_lines, layout).select(key, *values, "line_id")
    current = read_current(spark, table)
    combined = incoming if current is None else current.select(key, *values, "line_id").unionByName(incoming)
    merged = last_per_key(combined, key, "line_id", [*values, "line_id"])
    return write_next_version(spark, table, merged)


def read_dimension(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a keyed dimension table."""
    current = read_current(spark, table)
    if current is None:
        raise FileNotFoundError(f"no committed version under {table}")
    return current


def merge_student_batch(spark: SparkSession, table: str, batch_lines: DataFrame) -> int:
    """Merge student lines: ``student_id``, ``name``, ``city``, ``line_id``."""
    return merge_latest(spark, table, batch_lines, STUDENTS)


def merge_location_batch(spark: SparkSession, table: str, batch_lines: DataFrame) -> int:
    """Merge location lines: ``cust_id``, ``email``, ``lang``, ``location``, ``line_id``."""
    return merge_latest(spark, table, batch_lines, LOCATIONS)
