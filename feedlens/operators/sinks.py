"""Writers for reports, typed tables and quarantines.

All writers go through Spark's file committers, so a job that loses an
executor re-runs the lost tasks and the output appears whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as a folder of text part files.

    Uses the ``errorifexists`` save mode: writing to an existing folder fails
    instead of mixing two runs.
    """
    lines.write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a typed table as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
