"""Structured Streaming jobs over line feeds that land as Parquet files.

A feed is a folder into which files of ``(line_id, line)`` rows arrive; the
file source turns each trigger's new files into a micro-batch.  Progress
lives in a checkpoint folder, so a job stopped at any point resumes with the
next unprocessed file after a restart.

Two kinds of output are written, both keyed by micro-batch id:

* ingest jobs append each batch's typed rows and rejected lines under
  ``<table>/batch=<id>/attempt=<id>``;
* running aggregates run in ``update`` mode and append only the keys whose
  totals changed the same way; :func:`read_running_table`
  keeps, per key, the row of the latest batch, which is the current total,
  and :func:`compact_running_table` snapshots those totals so that reads
  only scan the batches written since.

A batch whose output is already complete is not written again; a replay of
a batch whose earlier attempt did not finish writes a new attempt folder, and
readers take exactly one finished attempt per batch.  A restart therefore
neither loses nor repeats lines, and no output is ever overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.values import LATEST_EVENT, event_seconds
from feedlens.sources.feeds import LINE_SCHEMA, rejected_lines, tag, valid_rows
from feedlens.sources.layouts import Layout
from feedlens.sources.storage import committed_attempts, finished_attempt, read_current, write_next_version

BATCH_COLUMN = "batch"
#: Keys of the running table of windowed counts.
WINDOW_KEYS = ("movie_id", "window_start")


def read_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming line table over the Parquet files arriving in ``landing``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _write_batch_once(df: DataFrame, table: str, batch_id: int) -> None:
    """Write a micro-batch's rows under ``<table>/batch=<id>/attempt=<new id>`` unless the batch is already written.

    A replayed batch whose earlier attempt finished is skipped; an earlier
    attempt that did not finish is left in place and ignored by readers, so
    nothing on disk is ever overwritten or removed.
    """
    spark = df.sparkSession
    if finished_attempt(spark, f"{table}/{BATCH_COLUMN}={batch_id}"):
        return
    df.write.mode("errorifexists").parquet(f"{table}/{BATCH_COLUMN}={batch_id}/attempt={uuid.uuid4().hex}")


def _read_batches(spark: SparkSession, table: str, after: int | None = None) -> DataFrame:
    """Rows of every finished batch (one attempt each), with the ``batch`` column; only batches after ``after``."""
    paths = [path for number, path in committed_attempts(spark, table, f"{BATCH_COLUMN}=") if after is None or number > after]
    if not paths:
        raise FileNotFoundError(f"no finished batch under {table}")
    return spark.read.option("basePath", table).parquet(*paths).drop("attempt")


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def ingest_stream(
    lines: DataFrame,
    layout: Layout,
    typed_table: str,
    quarantine_table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Continuously split, type and validate a line stream into a typed table and a quarantine.

    Each micro-batch is tagged once and kept in memory while its valid rows
    and rejected lines (``line_id``, raw ``line``, null lines included) are
    written.  The default trigger processes everything that has arrived and
    stops; pass e.g. ``{"processingTime": "1 minute"}`` to keep running.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = tag(batch, layout).persist()
        try:
            _write_batch_once(valid_rows(tagged, layout), typed_table, batch_id)
            _write_batch_once(rejected_lines(tagged), quarantine_table, batch_id)
        finally:
            tagged.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def read_appended_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows appended to a batch-keyed table, without the batch column."""
    return _read_batches(spark, table).drop(BATCH_COLUMN)


def run_running_aggregate(
    totals: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the running totals of a streaming aggregation up to date in ``table``.

    The aggregation state lives in the checkpoint's state store; each batch
    appends only the changed keys, so the work per batch follows the batch,
    not the size of the result.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        _write_batch_once(changed, table, batch_id)

    return _start(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def run_batches(
    rows: DataFrame, changed: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append ``changed(batch)`` of every micro-batch to the running table ``table``.

    For results that depend on their own current state: ``changed`` may read the table, which holds the
    batches before this one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if not finished_attempt(batch.sparkSession, f"{table}/{BATCH_COLUMN}={batch_id}"):
            _write_batch_once(changed(batch), table, batch_id)

    return _start(rows.writeStream.foreachBatch(write), checkpoint, trigger)


def has_batches(spark: SparkSession, table: str) -> bool:
    """Whether a running table holds any finished batch."""
    return bool(committed_attempts(spark, table, f"{BATCH_COLUMN}="))


def _snapshots(table: str) -> str:
    # A leading underscore keeps the snapshots out of the table's own partition listing.
    return f"{table}/_snapshots"


def _latest_rows(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the latest row with its batch number: the last snapshot plus the updates after it.

    A batch writes a key once, so the values of the latest batch belong to one row. Taken one by one, numbers
    and times are aggregated by hash; a struct of them would have all updates sorted.
    """
    snapshot = read_current(spark, _snapshots(table))
    covered = snapshot.agg(F.max(BATCH_COLUMN)).first()[0] if snapshot is not None else None
    if covered is None:
        updates = _read_batches(spark, table)
    else:
        newer = [n for n, _ in committed_attempts(spark, table, f"{BATCH_COLUMN}=") if n > covered]
        updates = snapshot.unionByName(_read_batches(spark, table, after=covered)) if newer else snapshot
    values = [c for c in updates.columns if c not in keys and c != BATCH_COLUMN]
    latest = [F.max_by(F.col(c), F.col(BATCH_COLUMN)).alias(c) for c in values]
    return updates.groupBy(*keys).agg(*latest, F.max(BATCH_COLUMN).alias(BATCH_COLUMN))


def read_running_table(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Current totals of a running aggregate: per key, the row written by the latest batch."""
    return _latest_rows(spark, table, keys).drop(BATCH_COLUMN)


def compact_running_table(spark: SparkSession, table: str, keys: Sequence[str]) -> int:
    """Write the current totals as a snapshot; later reads scan only the batches after it.

    Safe to run while the job is running: a batch that lands during the
    compaction has a larger batch number than the snapshot records and is
    still read from its own folder.  Returns the snapshot's version.
    """
    return write_next_version(spark, _snapshots(table), _latest_rows(spark, table, keys))


def event_time(latest: int = LATEST_EVENT) -> Column:
    """Event time of a rating from its Unix-seconds text; null when the text is not a plausible time up to ``latest``."""
    return F.timestamp_seconds(event_seconds(F.col("ts"), latest))


def run_untimed_ratings(
    ratings: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, latest: int = LATEST_EVENT
) -> StreamingQuery:
    """Append the ratings that :func:`windowed_counts` leaves out, those without a plausible time, to a side table."""
    writer = ratings.filter(event_time(latest).isNull()).writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, checkpoint, trigger)


def windowed_counts(
    ratings: DataFrame, window: str = "1 hour", lateness: str = "1 hour", latest: int = LATEST_EVENT
) -> DataFrame:
    """Ratings per movie and event-time window; rows later than the watermark are dropped.

    Ratings without a plausible time take no part; :func:`run_untimed_ratings` keeps them.

    The watermark trails the largest event time seen by ``lateness`` and
    moves at the end of each micro-batch.  Spark drops a row that is older
    than the watermark of the previous micro-batch (rows a single batch
    behind are still counted).  Once the watermark passes a window's end its state
    is removed, so state stays bounded however long the stream runs.

    :func:`run_windowed_counts` emits each window once, when it is finished.  For counts that are always up
    to date, open windows included, use :func:`run_running_aggregate` with WINDOW_KEYS.
    """
    timed = ratings.select("movie_id", event_time(latest).alias("event_time")).filter(F.col("event_time").isNotNull())
    return (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window).alias("w"), "movie_id")
        .agg(F.count("*").alias("n_ratings"))
        .select("movie_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_ratings")
    )


def run_windowed_counts(
    counts: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append finished windows to a Parquet table with Spark's exactly-once file sink."""
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, checkpoint, trigger)


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a job and wait until it has processed what is available, raising its error if it failed."""
    query = start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
