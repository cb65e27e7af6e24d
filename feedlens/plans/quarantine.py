"""Typed tables with a quarantine, and re-ingest of repaired quarantined lines.

:func:`ingest_to_tables` writes a feed's valid rows and rejected lines as
versioned tables.  After people repair some quarantined lines (same
``line_id``, corrected text), :func:`reprocess_quarantine` validates the
repairs with the feed's layout, appends the now-valid rows to the typed
table unless their ``line_id`` is already there, and removes them from the
quarantine.  Lines whose repair is still invalid stay quarantined with their
original text.  Repaired rows are appended to the typed table's current version, whose
files stay as they are; the much smaller quarantine is written as a new version.  Running
the same repairs again, also after a stop in between, adds nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.feeds import rejected_lines, tag, valid_rows
from feedlens.sources.layouts import Layout
from feedlens.sources.storage import VERSION_PREFIX, committed_versions, read_current, write_next_version


@dataclass(frozen=True)
class FeedTables:
    """Locations of a feed's versioned typed table and quarantine."""

    layout: Layout
    typed: str
    quarantine: str


def ingest_to_tables(spark: SparkSession, lines: DataFrame, tables: FeedTables) -> None:
    """Ingest a line table into new versions of its typed table and quarantine."""
    tagged = tag(lines, tables.layout)
    write_next_version(spark, tables.typed, valid_rows(tagged, tables.layout))
    write_next_version(spark, tables.quarantine, rejected_lines(tagged))


def reprocess_quarantine(spark: SparkSession, tables: FeedTables, repairs: DataFrame) -> None:
    """Merge repaired quarantined lines into the typed table without duplicates.

    ``repairs`` has ``line_id`` and the corrected ``line``; repairs of lines
    that are not quarantined are ignored, and several repairs of one line
    resolve to the greatest text so the outcome does not depend on row order.
    """
    typed = read_current(spark, tables.typed)
    quarantine = read_current(spark, tables.quarantine)
    if typed is None or quarantine is None:
        raise FileNotFoundError("ingest the feed before reprocessing its quarantine")
    candidates = (
        repairs.groupBy("line_id")
        .agg(F.max("line").alias("line"))
        .join(quarantine.select("line_id"), "line_id", "left_semi")
    )
    fixed = valid_rows(tag(candidates, tables.layout), tables.layout)
    fresh = fixed.join(typed.select("line_id"), "line_id", "left_anti")
    current = committed_versions(spark, tables.typed)[-1]
    fresh.write.mode("append").parquet(f"{tables.typed}/{VERSION_PREFIX}{current}")
    write_next_version(
        spark, tables.quarantine, quarantine.join(fixed.select("line_id"), "line_id", "left_anti")
    )


def table_summary(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Row counts of a feed's current typed table and quarantine: ``dataset``, ``kind``, ``n_rows``."""
    rows = []
    for kind, path in (("typed", tables.typed), ("quarantine", tables.quarantine)):
        current = read_current(spark, path)
        rows.append(
            current.agg(F.count("*").alias("n_rows")).select(
                F.lit(tables.layout.table).alias("dataset"), F.lit(kind).alias("kind"), "n_rows"
            )
        )
    return rows[0].unionByName(rows[1])
