"""Reading line tables and turning them into typed rows and a quarantine.

A line table has two columns: ``line_id`` (BIGINT, unique, larger is later)
and ``line`` (STRING, null for a line lost in transfer).  :func:`tag` adds the
split pieces, typed fields and a validity flag in one projection; valid rows
and rejected lines are two filters over it, so Spark reads and splits the
input once per action and pushes nothing through Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.fields import as_int, as_number, has_at_least, has_exactly, part, split_parts
from feedlens.sources.layouts import Layout

LINE_SCHEMA = "line_id BIGINT, line STRING"


def table_path(folder: str, table: str) -> str:
    """Location of a table inside a data folder: ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The ``(line_id, line)`` columns of a line table stored as Parquet.

    The schema is given rather than inferred, so no file footer is read while
    the plan is built and only these two columns are ever scanned.
    """
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(folder, table))


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as a line table.

    ``line_id`` follows file order: files in path order, lines in file order.
    Each input split counts its lines (a cheap partial aggregate with one row
    per split), the per-split counts are turned into running offsets, and each
    line's id is its split's offset plus its position inside the split.  Only
    the per-split counts (one row per split) meet in one task; Spark joins
    them back by broadcast while they are small and by shuffle beyond that.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    splits = raw.groupBy("_file", "_block").agg(F.min("_seq").alias("_first"), F.count("*").alias("_n"))
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset")
    )
    return raw.join(offsets, ["_file", "_block"]).select(
        (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).alias("line_id"), "line"
    )


def tag(lines: DataFrame, layout: Layout) -> DataFrame:
    """Every line with its typed fields and an ``is_valid`` flag.

    Output columns: ``line_id``, ``line``, one column per layout field (typed,
    null where the line is too short or the value does not parse) and
    ``is_valid``.  Casts sit inside the validity flag, so a bad number in a
    column that a later step prunes still rejects its line.

    The select names the split pieces and the field count check once and
    refers to them by name (lateral column aliases), which Spark plans as
    stacked projections: the split, the casts and the checks are each
    computed once per line instead of being inlined into every reference.
    """
    parts = F.col("_parts")
    typed: dict[str, Column] = {}
    for i, name in enumerate(layout.fields):
        text = part(parts, i)
        if name in layout.ints:
            typed[name] = as_int(text)
        elif name in layout.numbers:
            typed[name] = as_number(text)
        else:
            typed[name] = text
    shape = has_exactly(parts, layout.n_fields) if layout.exact else has_at_least(parts, layout.n_fields)
    valid = F.col("_shape")
    for name in (*layout.ints, *layout.numbers):
        valid = valid & F.col(name).isNotNull()
    return lines.select(
        "line_id",
        "line",
        split_parts(F.col("line"), layout.sep).alias("_parts"),
        *[typed[n].alias(n) for n in layout.fields],
        shape.alias("_shape"),
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
    ).drop("_parts", "_shape")


def _rows_where(tagged: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows meeting ``condition``, emitted by a generator over a zero-or-one element array.

    A plain filter on the derived flag would be pushed below the projections
    of :func:`tag` and re-split each line for every field it mentions; a
    generator is not a place Catalyst pushes filters into, so the split,
    casts and checks stay evaluated once per line.  Catalyst keeps every column
    that goes into the generator once two of them are used, so callers name those they need.
    """
    record = F.struct(*[F.col(c) for c in columns])
    return tagged.select(F.explode(F.when(condition, F.array(record))).alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in columns]
    )


def valid_rows(tagged: DataFrame, layout: Layout, *columns: str) -> DataFrame:
    """Typed rows of the valid lines: the named ``columns``, or else ``line_id`` and the layout's fields.

    Only the named columns are read and built; fields that decide on validity are still checked.
    """
    return _rows_where(tagged, F.col("is_valid"), list(columns) or ["line_id", *layout.fields])


def rejected_lines(tagged: DataFrame) -> DataFrame:
    """Rejected lines, verbatim, with their ``line_id``; null lines included."""
    return _rows_where(tagged, ~F.col("is_valid"), ["line_id", "line"])


@dataclass(frozen=True)
class Ingested:
    """Result of ingesting one feed: typed valid rows and the quarantine."""

    valid: DataFrame
    rejected: DataFrame


def ingest(lines: DataFrame, layout: Layout) -> Ingested:
    """Split, type and validate a line table; see :func:`tag`."""
    tagged = tag(lines, layout)
    return Ingested(valid_rows(tagged, layout), rejected_lines(tagged))


def parse(lines: DataFrame, layout: Layout, *columns: str) -> DataFrame:
    """Typed rows of the valid lines only; see :func:`valid_rows`.  Lines that come with their fields aren't split again."""
    if {"is_valid", *layout.fields} <= set(lines.columns):
        return lines.filter("is_valid").select(*(columns or ("line_id", *layout.fields)))
    return valid_rows(tag(lines, layout), layout, *columns)


def reject_count(tagged: DataFrame) -> DataFrame:
    """One row: number of rejected lines of a tagged feed."""
    return tagged.agg(F.count_if(~F.col("is_valid")).alias("n_rejected"))


class Feeds:
    """Typed access to the line tables of one data folder.

    ``Feeds(spark, folder).valid(RATINGS)`` gives the valid rating rows.  The
    line and tagged DataFrames of each feed are built once per ``Feeds`` and
    reused (they are lazy plans, not data), so a report that reads a feed
    twice plans it once, and Catalyst still prunes each use to the columns it
    needs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._lines: dict[str, DataFrame] = {}
        self._tagged: dict[Layout, DataFrame] = {}

    @staticmethod
    def of(spark: SparkSession, folder: str | Feeds) -> Feeds:
        """Feeds of a data folder, or the given ``Feeds`` itself (e.g. already ingested tables)."""
        return folder if isinstance(folder, Feeds) else Feeds(spark, folder)

    def lines(self, table: str) -> DataFrame:
        if table not in self._lines:
            self._lines[table] = read_lines(self.spark, self.folder, table)
        return self._lines[table]

    def tagged(self, layout: Layout) -> DataFrame:
        if layout not in self._tagged:
            self._tagged[layout] = tag(self.lines(layout.table), layout)
        return self._tagged[layout]

    def valid(self, layout: Layout, *columns: str) -> DataFrame:
        """Valid rows of a feed: the named ``columns``, or else ``line_id`` and all fields."""
        return valid_rows(self.tagged(layout), layout, *columns)

    def rejected(self, layout: Layout) -> DataFrame:
        return rejected_lines(self.tagged(layout))

    def valid_with_line(self, layout: Layout) -> DataFrame:
        """Valid rows with their raw ``line`` kept, for reports that also look at the text."""
        return valid_rows(self.tagged(layout), layout, "line_id", *layout.fields, "line")

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """An intermediate result that several reports start from (e.g. rating sums per movie).

        Built on demand here; a job that wrote it once (see
        :class:`IngestedFeeds`) reads it back instead, so the fact table is
        aggregated once for all those reports.
        """
        return build()


class IngestedFeeds(Feeds):
    """Feeds whose tagged tables were written once and are read back instead of re-split.

    ``tagged_tables`` maps a feed's table name to the folder holding its tagged
    rows, partitioned by ``is_valid`` so that reading the valid rows prunes the
    rejected ones at the file level.  Layouts without a written table fall
    back to splitting the raw lines.  ``shared_tables`` maps names of shared
    intermediate results to folders where they were written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tagged_tables: dict[Layout, str],
        shared_tables: dict[str, str] | None = None,
    ):
        super().__init__(spark, folder)
        self.tagged_tables = dict(tagged_tables)
        self.shared_tables = dict(shared_tables or {})
        self._shared: dict[str, DataFrame] = {}

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = self.shared_tables.get(name)
        if path is None:
            return build()
        if name not in self._shared:
            self._shared[name] = self.spark.read.parquet(path)
        return self._shared[name]

    def lines(self, table: str) -> DataFrame:
        """Lines of a feed, with their fields and validity where the feed was written in one layout only."""
        written = [layout for layout in self.tagged_tables if layout.table == table]
        return self.tagged(written[0]) if len(written) == 1 else super().lines(table)

    def tagged(self, layout: Layout) -> DataFrame:
        path = self.tagged_tables.get(layout)
        if path is None:
            return super().tagged(layout)
        if layout not in self._tagged:
            table = self.spark.read.parquet(path)
            # Partition values are read back as text; the cast still prunes partitions.
            self._tagged[layout] = table.select(
                "line_id", "line", *layout.fields, F.col("is_valid").cast("boolean").alias("is_valid")
            )
        return self._tagged[layout]

    def valid(self, layout: Layout, *columns: str) -> DataFrame:
        if layout not in self.tagged_tables:
            return super().valid(layout, *columns)
        # The flag is a stored partition column here, so a filter prunes whole files.
        return self.tagged(layout).filter("is_valid").select(*(columns or ("line_id", *layout.fields)))

    def rejected(self, layout: Layout) -> DataFrame:
        if layout not in self.tagged_tables:
            return super().rejected(layout)
        return self.tagged(layout).filter(~F.col("is_valid")).select("line_id", "line")

    def valid_with_line(self, layout: Layout) -> DataFrame:
        if layout not in self.tagged_tables:
            return super().valid_with_line(layout)
        return self.tagged(layout).filter("is_valid").select("line_id", *layout.fields, "line")
