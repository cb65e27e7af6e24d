"""One job that ingests every feed once and writes every report.

Each delimited feed is split, typed and validated in a single pass and
written as a tagged table partitioned by ``is_valid``: the valid partition is
the typed table and the other one the quarantine.  Reports then read those
written tables instead of the raw lines, which both avoids splitting a feed
once per report and cuts the lineage, so a lost executor costs a re-read of
written files, not a re-run of the ingest.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans import arrival, movies, quality, sales, social, students, text
from feedlens.sources.feeds import Feeds, IngestedFeeds
from feedlens.sources.layouts import PURCHASE_TEXT, QUALITY_RULES, TRANSACTIONS, Layout
from feedlens.sources.storage import exists, new_run_folder

Report = Callable[[SparkSession, Feeds], DataFrame]

# Every report written by the batch job, by output name.
REPORTS: dict[str, Report] = {
    "customer_sales": sales.customer_sales,
    "customer_purchase_totals": sales.customer_purchase_totals,
    "top_customers": sales.top_customers,
    "named_customer_totals": sales.named_customer_totals,
    "unmatched_purchase_customers": sales.unmatched_purchase_customers,
    "repeated_purchase_ids": sales.repeated_purchase_ids,
    "location_product_sales": sales.location_product_sales,
    "product_sales_totals": sales.product_sales_totals,
    "location_sales_totals": sales.location_sales_totals,
    "top_products_per_location": sales.top_products_per_location,
    "student_totals": students.student_totals,
    "student_mark_summary": students.student_mark_summary,
    "subject_mark_summary": students.subject_mark_summary,
    "top_students_per_standard": students.top_students_per_standard,
    "avg_friends_by_age": social.avg_friends_by_age,
    "friends_by_age_band": social.friends_by_age_band,
    "approx_friends_quantiles_by_age": social.approx_friends_quantiles_by_age,
    "top_movies": movies.top_movies,
    "top_movies_min_ratings": movies.top_movies_min_ratings,
    "movies_min_ratings": movies.movies_min_ratings,
    "movie_rating_stats": movies.movie_rating_stats,
    "user_rating_totals": movies.user_rating_totals,
    "rating_value_profile": movies.rating_value_profile,
    "untitled_rated_movies": movies.untitled_rated_movies,
    "approx_distinct_raters_per_movie": movies.approx_distinct_raters_per_movie,
    "genre_scores": movies.genre_scores,
    "genre_ranks": movies.genre_ranks,
    "genre_rating_totals": movies.genre_rating_totals,
    "top_movies_per_genre": movies.top_movies_per_genre,
    "occupation_rating_totals": movies.occupation_rating_totals,
    "gender_genre_scores": movies.gender_genre_scores,
    "word_count": text.word_count,
    "top_words": text.top_words,
    "approx_distinct_words": text.approx_distinct_words,
    "approx_top_words": text.approx_top_words,
    "reject_counts": quality.reject_counts,
    "field_count_profile": quality.field_count_profile,
    "repeated_dimension_ids": quality.repeated_dimension_ids,
    "invalid_value_profile": quality.invalid_value_profile,
    "rating_lateness_profile": arrival.rating_lateness_profile,
}

# Intermediate results that several reports start from, written once per run.
SHARED: dict[str, Callable[[Feeds], DataFrame]] = {
    "purchase_totals": sales.shared_purchase_totals,
    "location_product_totals": sales.shared_location_product_totals,
    "mark_summary": students.shared_mark_summary,
    "rating_sums": movies.shared_rating_sums,
    "genre_band_sums": movies.shared_genre_band_sums,
    "word_counts": text.shared_word_counts,
}

# Feeds ingested once up front: every validated layout plus the count-only purchase layout.
INGESTED_LAYOUTS: tuple[Layout, ...] = (*QUALITY_RULES, PURCHASE_TEXT)


def _folder_name(layout: Layout) -> str:
    suffix = "" if layout.ints or layout.numbers or not layout.exact else "_shape"
    return f"{layout.table}{suffix}"


def _run_concurrently(actions: list[Callable[[], None]], parallel: int) -> None:
    """Run independent Spark actions from a few driver threads so their jobs share the cluster."""
    if parallel <= 1:
        for action in actions:
            action()
        return
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()


def ingest_all(spark: SparkSession, folder: str, output: str, parallel: int = 4) -> IngestedFeeds:
    """Tag every delimited feed once and write it under ``output/ingest``, split by validity."""
    base = Feeds(spark, folder)
    written = {layout: f"{output}/ingest/{_folder_name(layout)}" for layout in INGESTED_LAYOUTS}

    def write(layout: Layout) -> Callable[[], None]:
        return lambda: base.tagged(layout).write.mode("errorifexists").partitionBy("is_valid").parquet(written[layout])

    _run_concurrently([write(layout) for layout in INGESTED_LAYOUTS], parallel)
    return IngestedFeeds(spark, folder, written)


def run_all_reports(
    spark: SparkSession,
    folder: str,
    output: str,
    reports: dict[str, Report] | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Ingest all feeds of ``folder`` once and write every report under ``output/reports``.

    After the ingest, the intermediate results several reports share (per
    customer, per movie, per student, per word ...) are written once under
    ``output/shared``, and the reports start from those.  Up to ``parallel``
    writes run at a time; each is an ordinary Spark job, so
    a failed task is retried by Spark and a failed report fails the run.
    Returns a manifest with one row per written table: ``kind`` (``ingest``,
    ``quarantine`` or ``report``), ``name``, ``path`` and ``n_rows``.  Row
    counts come from the written Parquet files.
    """
    ingested = ingest_all(spark, folder, output, parallel)
    shared_paths = {name: f"{output}/shared/{name}" for name in SHARED}

    def build(name: str) -> Callable[[], None]:
        return lambda: SHARED[name](ingested).write.mode("errorifexists").parquet(shared_paths[name])

    _run_concurrently([build(name) for name in SHARED], parallel)
    feeds = IngestedFeeds(spark, folder, ingested.tagged_tables, shared_paths)
    chosen = REPORTS if reports is None else reports

    def write(name: str, report: Report) -> Callable[[], None]:
        return lambda: report(spark, feeds).write.mode("errorifexists").parquet(f"{output}/reports/{name}")

    def export() -> None:
        lines = sales.location_sales_lines(feeds.valid_with_line(TRANSACTIONS), feeds.lines("location_lines"))
        lines.select("line").write.mode("errorifexists").text(f"{output}/exports/location_sales_text")

    _run_concurrently([write(name, report) for name, report in chosen.items()] + [export], parallel)

    parts: list[DataFrame] = []
    for layout, path in feeds.tagged_tables.items():
        for kind, flag in (("ingest", True), ("quarantine", False)):
            parts.append(_count(spark, f"{path}/is_valid={str(flag).lower()}", kind, _folder_name(layout)))
    for name in chosen:
        parts.append(_count(spark, f"{output}/reports/{name}", "report", name))
    manifest = parts[0]
    for part in parts[1:]:
        manifest = manifest.unionByName(part)
    return manifest


def _count(spark: SparkSession, path: str, kind: str, name: str) -> DataFrame:
    """One manifest row; a partition that received no rows has no folder and counts zero."""
    label = [F.lit(kind).alias("kind"), F.lit(name).alias("name"), F.lit(path).alias("path")]
    if not exists(spark, path):
        return spark.range(1).select(*label, F.lit(0).cast("long").alias("n_rows"))
    return spark.read.parquet(path).agg(F.count("*").alias("n_rows")).select(*label, "n_rows")


def all_reports_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`run_all_reports` into a fresh folder under the session's shared checkpoint folder."""
    return run_all_reports(spark, folder, new_run_folder(spark, "all-reports"))
