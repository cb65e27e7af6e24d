"""Command line for running the jobs, locally or with ``spark-submit``.

    python -m feedlens.cli report top_movies --input /data/feeds --output /data/reports/top_movies
    python -m feedlens.cli ingest rating_lines --input /data/feeds --output /data/typed/rating_lines
    python -m feedlens.cli dimension students --input /data/feeds --output /data/dimensions/students
    python -m feedlens.cli all-reports --input /data/feeds --output /data/out/2027-01-09
    python -m feedlens.cli export-location-sales --input /data/feeds --output /data/exports/location_sales
    python -m feedlens.cli text-to-lines --input /landing/ratings/*.dat --output /data/feeds/rating_lines.parquet

On a cluster, ship the package (e.g. ``--py-files feedlens.zip``) and run
this file with ``spark-submit``; the session takes its master and resources
from ``spark-submit``.  Outputs are written as Parquet (text for the export)
and an existing output path is an error.
"""

from __future__ import annotations

import argparse
import sys

from feedlens.operators.sinks import write_table
from feedlens.plans import batch, ingest, movies, sales, students, text
from feedlens.session import build_session
from feedlens.sources.feeds import scan_text
from feedlens.sources.layouts import PURCHASE_TEXT, QUALITY_RULES

# Reports the report command can write: everything the all-reports job writes plus the
# row-level and diagnostic reports it leaves out.
CLI_REPORTS = {
    **batch.REPORTS,
    "ratings_enriched": movies.ratings_enriched,
    "transactions_located": sales.transactions_located,
    "purchase_rejects": sales.purchase_rejects,
    "mark_rejects": students.mark_rejects,
    "tag_rating_lines": movies.tag_rating_lines,
    "primary_genres": movies.primary_genres,
    "adult_user_age_bands": movies.adult_user_age_bands,
    "word_tokens": text.word_tokens,
    "location_sales_text": sales.location_sales_text,
}

# Feeds the ingest command knows, by table name; purchases are ingested by field count only.
INGEST_LAYOUTS = {layout.table: layout for layout in QUALITY_RULES}
INGEST_LAYOUTS[PURCHASE_TEXT.table] = PURCHASE_TEXT


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="feedlens", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="write one report")
    report.add_argument("name", choices=sorted(CLI_REPORTS))
    feed = sub.add_parser("ingest", help="write a feed's typed table and quarantine")
    feed.add_argument("feed", choices=sorted(INGEST_LAYOUTS))
    dimension = sub.add_parser("dimension", help="write a dimension table with the latest line of every id")
    dimension.add_argument("name", choices=sorted(ingest.DIMENSIONS))
    sub.add_parser("all-reports", help="ingest every feed once and write every report")
    sub.add_parser("export-location-sales", help="write location and product totals as tuple text")
    sub.add_parser("text-to-lines", help="turn raw text files into a line table numbered in file order")
    for cmd in sub.choices.values():
        cmd.add_argument("--input", required=True, help="folder holding the line tables (text files for text-to-lines)")
        cmd.add_argument("--output", required=True, help="path to write; must not exist")
        cmd.add_argument("--shuffle-partitions", type=int, default=None)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(shuffle_partitions=args.shuffle_partitions)
    if args.command == "report":
        write_table(CLI_REPORTS[args.name](spark, args.input), args.output)
    elif args.command == "ingest":
        ingest.write_ingested(spark, args.input, INGEST_LAYOUTS[args.feed], args.output)
    elif args.command == "dimension":
        ingest.write_dimension(spark, args.input, args.name, args.output)
    elif args.command == "all-reports":
        batch.run_all_reports(spark, args.input, args.output).show(200, truncate=False)
    elif args.command == "export-location-sales":
        sales.export_location_product_sales(spark, args.input, args.output)
    elif args.command == "text-to-lines":
        write_table(scan_text(spark, args.input), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
