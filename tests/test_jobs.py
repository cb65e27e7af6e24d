"""Streaming, upsert, quarantine and all-reports jobs on small made-up feeds."""

from __future__ import annotations

import os

import pytest
from conftest import rows

from feedlens.plans import batch
from feedlens.plans.quarantine import FeedTables, ingest_to_tables, reprocess_quarantine, table_summary
from feedlens.plans.upserts import merge_location_batch, merge_student_batch, read_dimension
from feedlens.sources.layouts import MARKS, RATINGS
from feedlens.sources.storage import read_current
from feedlens.streaming import jobs, reports


def _land(spark, landing, first_id, lines):
    data = [(first_id + i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(data, "line_id BIGINT, line STRING").coalesce(1).write.mode("append").parquet(landing)


def test_stream_ingest_survives_restart(spark, tmp_path):
    # Made-up rating lines arriving in two files, with a restart in between.
    landing, typed, quarantine, ckpt = (str(tmp_path / p) for p in ("in", "typed", "q", "ckpt"))
    _land(spark, landing, 1, ["1::1::5::0", "bad", None])
    jobs.run_to_end(lambda: jobs.ingest_stream(jobs.read_line_stream(spark, landing), RATINGS, typed, quarantine, ckpt))
    _land(spark, landing, 4, ["2::1::4::9", "2::1::4::9", "3::x::1::0"])
    jobs.run_to_end(lambda: jobs.ingest_stream(jobs.read_line_stream(spark, landing), RATINGS, typed, quarantine, ckpt))
    # A third run with nothing new must not repeat any line.
    jobs.run_to_end(lambda: jobs.ingest_stream(jobs.read_line_stream(spark, landing), RATINGS, typed, quarantine, ckpt))
    assert sorted(rows(jobs.read_appended_table(spark, typed))) == [(1, 1, 1, 5, "0"), (4, 2, 1, 4, "9"), (5, 2, 1, 4, "9")]
    assert sorted(rows(jobs.read_appended_table(spark, quarantine)), key=str) == sorted(
        [(2, "bad"), (3, None), (6, "3::x::1::0")], key=str
    )


def test_running_totals_across_restarts(spark, tmp_path):
    # Made-up mark lines: the later line carries the student's new standard.
    landing, result, ckpt = (str(tmp_path / p) for p in ("in", "out", "ckpt"))

    def run():
        stream = jobs.read_line_stream(spark, landing, max_files_per_trigger=1)
        jobs.run_to_end(lambda: jobs.run_running_aggregate(reports.running_student_marks(stream), result, ckpt))

    _land(spark, landing, 1, ["1,Art,5,9th", "2,Art,7,8th"])
    run()
    jobs.compact_running_table(spark, result, reports.STUDENT_KEYS)
    _land(spark, landing, 3, ["1,Art,6,10th", "x,Art,1,9th"])
    run()
    current = sorted(rows(jobs.read_running_table(spark, result, reports.STUDENT_KEYS).select(
        "student_id", "n_marks", "total_marks", "standard")))
    assert current == [(1, 2, 11, "10th"), (2, 1, 7, "8th")]
    jobs.compact_running_table(spark, result, reports.STUDENT_KEYS)
    compacted = sorted(rows(jobs.read_running_table(spark, result, reports.STUDENT_KEYS).select(
        "student_id", "n_marks", "total_marks", "standard")))
    assert compacted == current


def test_current_counts_are_read_without_sorting_all_updates(spark, tmp_path):
    table = str(tmp_path / "running")
    for batch, updates in enumerate([[(1, 5, 10), (2, 5, None)], [(1, 6, None), (None, 1, 1)]]):
        jobs._write_batch_once(spark.createDataFrame(updates, "k INT, n LONG, m LONG"), table, batch)
    current = jobs.read_running_table(spark, table, ("k",))
    assert set(map(tuple, current.collect())) == {(1, 6, None), (2, 5, None), (None, 1, 1)}
    assert "SortAggregate" not in current._jdf.queryExecution().executedPlan().toString()


def test_windowed_counts_drop_late_rows(spark, tmp_path):
    # Made-up ratings: the last batch holds a row hours behind the watermark.
    landing, out, ckpt = (str(tmp_path / p) for p in ("in", "out", "ckpt"))
    hour = 3600
    batches = [
        ["1::7::5::0", f"1::7::4::{hour - 1}"],
        [f"1::7::3::{5 * hour}"],
        [f"1::7::2::{5 * hour + 10}"],
        [f"1::7::3::{hour + 5}", "1::8::1::x"],
    ]
    for i, lines in enumerate(batches):
        before = set(os.listdir(landing)) if os.path.isdir(landing) else set()
        _land(spark, landing, 10 * i + 1, lines)
        # The file source takes new files oldest first; give each arrival its own time.
        for name in set(os.listdir(landing)) - before:
            os.utime(os.path.join(landing, name), (1_000_000 + 100 * i, 1_000_000 + 100 * i))
    from feedlens.sources.feeds import parse

    stream = parse(jobs.read_line_stream(spark, landing, max_files_per_trigger=1), RATINGS)
    jobs.run_to_end(lambda: jobs.run_windowed_counts(jobs.windowed_counts(stream), out, ckpt))
    got = sorted((r.movie_id, r.window_start.hour, r.n_ratings) for r in spark.read.parquet(out).collect())
    assert got == [(7, 0, 2)]


def test_dimension_upserts_keep_latest_and_are_idempotent(spark, tmp_path):
    # Made-up student and location lines arriving in two batches.
    table = str(tmp_path / "students")
    first = spark.createDataFrame([(1, "1,A,X"), (2, "2,B,Y"), (3, "bad")], "line_id BIGINT, line STRING")
    second = spark.createDataFrame([(4, "1,A2,X2,extra"), (5, "3,C,Z")], "line_id BIGINT, line STRING")
    merge_student_batch(spark, table, first)
    merge_student_batch(spark, table, second)
    before = sorted(rows(read_dimension(spark, table).select("student_id", "name", "city", "line_id")))
    merge_student_batch(spark, table, first)
    after = sorted(rows(read_dimension(spark, table).select("student_id", "name", "city", "line_id")))
    assert before == after == [(1, "A2", "X2", 4), (2, "B", "Y", 2), (3, "C", "Z", 5)]
    locations = str(tmp_path / "locations")
    merge_location_batch(
        spark, locations, spark.createDataFrame([(1, "9 e l us"), (2, "9 e l US x")], "line_id BIGINT, line STRING")
    )
    assert rows(read_dimension(spark, locations).select("cust_id", "email", "lang", "location", "line_id")) == [
        (9, "e", "l", "US", 2)
    ]


def test_quarantine_reprocessing_merges_repairs_once(spark, tmp_path):
    # Made-up mark lines and made-up repairs of two of the quarantined ones.
    tables = FeedTables(MARKS, str(tmp_path / "typed"), str(tmp_path / "q"))
    lines = spark.createDataFrame([(1, "1,Art,5,9th"), (2, "2,Art,,9th"), (3, "3,Art,x,9th"), (4, None)],
                                  "line_id BIGINT, line STRING")
    ingest_to_tables(spark, lines, tables)
    repairs = spark.createDataFrame([(2, "2,Art,7,9th"), (3, "3,Art,y,9th"), (1, "1,Art,6,9th")], "line_id BIGINT, line STRING")
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    reprocess_quarantine(spark, tables, repairs)
    assert files == {p: p.stat().st_mtime_ns for p in files}  # repairs are added beside what is there
    reprocess_quarantine(spark, tables, repairs)
    typed = sorted(rows(read_current(spark, tables.typed)))
    assert typed == [(1, 1, "Art", 5, "9th"), (2, 2, "Art", 7, "9th")]
    assert sorted(rows(read_current(spark, tables.quarantine)), key=str) == sorted([(3, "3,Art,x,9th"), (4, None)], key=str)
    assert sorted(rows(table_summary(spark, tables))) == [("mark_lines", "quarantine", 2), ("mark_lines", "typed", 2)]


def test_all_reports_writes_every_report(spark, sf0001, tmp_path):
    out = str(tmp_path / "all")
    manifest = rows(batch.run_all_reports(spark, sf0001, out))
    reports_written = {r[1]: r[3] for r in manifest if r[0] == "report"}
    assert set(reports_written) == set(batch.REPORTS)
    assert reports_written["reject_counts"] == 10
    ingested = {r[1]: r[3] for r in manifest if r[0] == "ingest"}
    quarantined = {r[1]: r[3] for r in manifest if r[0] == "quarantine"}
    for name, n_valid in ingested.items():
        table = name.replace("_shape", "")
        assert n_valid + quarantined[name] == spark.read.parquet(f"{sf0001}/{table}.parquet").count()
    assert spark.read.text(f"{out}/exports/location_sales_text").count() == reports_written["location_product_sales"]
    # Reports built from the ingested tables and shared intermediates equal the
    # same reports computed straight from the raw feeds.
    for name, report in batch.REPORTS.items():
        if name.startswith("approx"):
            continue
        written = sorted(map(repr, map(tuple, spark.read.parquet(f"{out}/reports/{name}").collect())))
        direct = sorted(map(repr, map(tuple, report(spark, sf0001).collect())))
        assert written == direct, name


def test_reports_read_ingested_dimensions(spark, sf0001, tmp_path):
    feeds = batch.ingest_all(spark, sf0001, str(tmp_path / "all"))
    for name in ("student_totals", "named_customer_totals", "location_product_sales", "top_movies", "occupation_rating_totals"):
        files = batch.REPORTS[name](spark, feeds).inputFiles()
        assert files and all(str(tmp_path) in f for f in files), name


def test_write_ingested_splits_every_line_once(spark, sf001, tmp_path):
    from feedlens.plans.ingest import read_ingested, write_ingested

    out = str(tmp_path / "ratings")
    write_ingested(spark, sf001, RATINGS, out)
    n_lines = spark.read.parquet(f"{sf001}/rating_lines.parquet").count()
    ingested = read_ingested(spark, out, RATINGS)
    assert ingested.valid.columns == ["line_id", "user_id", "movie_id", "rating", "ts"]
    valid = ingested.valid.count()
    rejected = ingested.rejected
    assert valid + rejected.count() == n_lines
    assert rejected.filter("line IS NULL").count() == spark.read.parquet(f"{sf001}/rating_lines.parquet").filter(
        "line IS NULL"
    ).count()


def test_scan_text_numbers_lines_in_file_order(spark, tmp_path):
    from feedlens.sources.feeds import scan_text

    folder = tmp_path / "text"
    folder.mkdir()
    # Made-up text files; lines must be numbered across files in path order.
    (folder / "a.txt").write_text("".join(f"a{i}\n" for i in range(2000)))
    (folder / "b.txt").write_text("x,y,\n\nlast\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted(rows(scan_text(spark, str(folder))))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [(i + 1, f"a{i}") for i in range(2000)] + [(2001, "x,y,"), (2002, ""), (2003, "last")]
    assert got == want


def test_running_totals_with_rocksdb_state(spark, tmp_path):
    # Made-up purchase lines; the same job with state kept in RocksDB.
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        landing, result, ckpt = (str(tmp_path / p) for p in ("in", "out", "ckpt"))
        for first, lines in ((1, ["t,01,p,1.5", "t,2,p,1"]), (3, ["t,1,p,2.5", "bad"])):
            _land(spark, landing, first, lines)
            stream = jobs.read_line_stream(spark, landing)
            jobs.run_to_end(lambda s=stream: jobs.run_running_aggregate(reports.running_customer_totals(s), result, ckpt))
    finally:
        spark.conf.unset(key)
    current = sorted(rows(jobs.read_running_table(spark, result, reports.CUSTOMER_KEYS).select(
        "cust_id", "n_purchases", "total_amount")))
    assert current == [(1, 2, 4.0), (2, 1, 1.0)]


def test_windowed_counts_match_brute_force_on_real_ratings(spark, sf001, tmp_path):
    """The running table holds every rating up to the latest time, in finished and open windows, after a restart as well."""
    from collections import Counter

    from feedlens.sources.feeds import Feeds, parse

    landing, out, ckpt = (str(tmp_path / p) for p in ("in", "out", "ckpt"))
    latest = 1_672_531_199
    events = [(r.line_id, r.movie_id, r.ts) for r in Feeds(spark, sf001).valid(RATINGS, "line_id", "movie_id", "ts").collect()]
    lines = spark.read.parquet(f"{sf001}/rating_lines.parquet")
    middle = events[len(events) // 2][0]
    for part in (lines.filter(f"line_id <= {middle}"), lines.filter(f"line_id > {middle}")):
        part.coalesce(1).write.mode("append").parquet(landing)
        stream = parse(jobs.read_line_stream(spark, landing), RATINGS)
        counts = jobs.windowed_counts(stream, lateness="30 days", latest=latest)
        jobs.run_to_end(lambda c=counts: jobs.run_running_aggregate(c, out, ckpt))
    result = jobs.read_running_table(spark, out, jobs.WINDOW_KEYS)
    got = Counter({(r.movie_id, int(r.window_start.timestamp())): r.n_ratings for r in result.collect()})
    timed = [(m, int(ts)) for _, m, ts in events if ts.isascii() and ts.isdigit() and int(ts) <= latest]
    assert got == Counter((m, ts - ts % 3600) for m, ts in timed)


def test_command_line_writes_reports(spark, sf0001, tmp_path):
    from feedlens import cli

    out = str(tmp_path / "top_movies")
    assert cli.main(["report", "top_movies", "--input", sf0001, "--output", out]) == 0
    from feedlens.plans import movies

    assert sorted(rows(spark.read.parquet(out))) == sorted(rows(movies.top_movies(spark, sf0001)))
    typed = str(tmp_path / "ratings")
    assert cli.main(["ingest", "rating_lines", "--input", sf0001, "--output", typed]) == 0
    assert spark.read.parquet(typed).count() == spark.read.parquet(f"{sf0001}/rating_lines.parquet").count()


def test_stream_ingest_stopped_mid_run_loses_and_repeats_nothing(spark, sf001, tmp_path):
    import time

    landing, typed, quarantine, ckpt = (str(tmp_path / p) for p in ("in", "typed", "q", "ckpt"))
    lines = spark.read.parquet(f"{sf001}/rating_lines.parquet")
    lines.repartitionByRange(6, "line_id").write.parquet(landing)
    stream = jobs.read_line_stream(spark, landing, max_files_per_trigger=1)
    query = jobs.ingest_stream(stream, RATINGS, typed, quarantine, ckpt, trigger={"processingTime": "100 milliseconds"})
    deadline = time.time() + 120
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.05)
    query.stop()
    jobs.run_to_end(lambda: jobs.ingest_stream(jobs.read_line_stream(spark, landing), RATINGS, typed, quarantine, ckpt))
    got_typed = jobs.read_appended_table(spark, typed)
    got_rejected = jobs.read_appended_table(spark, quarantine)
    n_lines = lines.count()
    assert got_typed.count() + got_rejected.count() == n_lines
    assert got_typed.select("line_id").distinct().count() == got_typed.count()
    assert got_rejected.select("line_id").distinct().count() == got_rejected.count()
    from feedlens.sources.feeds import Feeds

    assert got_typed.count() == Feeds(spark, sf001).valid(RATINGS).count()


def test_unfinished_batch_attempt_is_ignored_not_overwritten(spark, tmp_path):
    import os

    landing, typed, quarantine, ckpt = (str(tmp_path / p) for p in ("in", "typed", "q", "ckpt"))
    # Made-up leftover of a crashed attempt at batch 0: data files but no success marker.
    leftover = f"{typed}/batch=0/attempt=0"
    spark.createDataFrame([(99, 9, 9, 9, "x")], "line_id BIGINT, user_id INT, movie_id INT, rating INT, ts STRING").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(leftover)
    assert not os.path.exists(f"{leftover}/_SUCCESS")
    _land(spark, landing, 1, ["1::1::5::0", "bad"])
    jobs.run_to_end(lambda: jobs.ingest_stream(jobs.read_line_stream(spark, landing), RATINGS, typed, quarantine, ckpt))
    assert rows(jobs.read_appended_table(spark, typed)) == [(1, 1, 1, 5, "0")]
    assert any(name.endswith(".parquet") for name in os.listdir(leftover))


def test_command_line_turns_text_files_into_a_line_table(spark, tmp_path):
    from feedlens import cli
    from feedlens.plans import movies

    # Made-up rating and movie text files.
    (tmp_path / "ratings.dat").write_text("1::1::5::0\n2::1::4::0\nbad\n3::2::1::0\n")
    (tmp_path / "movies.dat").write_text("1::Alpha::Drama\n2::Beta::Comedy\n")
    folder = tmp_path / "feeds"
    for name, table in (("ratings.dat", "rating_lines"), ("movies.dat", "movie_lines")):
        args = ["text-to-lines", "--input", str(tmp_path / name), "--output", str(folder / f"{table}.parquet")]
        assert cli.main(args) == 0
    assert rows(spark.read.parquet(str(folder / "rating_lines.parquet")).orderBy("line_id"))[2] == (3, "bad")
    assert rows(movies.top_movies(spark, str(folder))) == [(1, "Alpha", 9), (2, "Beta", 1)]


@pytest.mark.parametrize(
    "name, lines, expected",
    [
        ("students", ["1,Ann,Oslo", "2,Bo", "x,Cy,Rome", "1,Ann,Bergen,", None, "007,Di,Lima,more"], [(1, "Ann", "Bergen"), (7, "Di", "Lima")]),
        ("user_locations", ["1 a@b.c en us", "1 a@b.c en US", "2 a@b.c en", "3 a@b.c de DE x"], [(1, "US"), (3, "DE")]),
    ],
)
def test_dimension_command_writes_one_row_per_id(spark, make_folder, tmp_path, name, lines, expected):
    """Lines made up for the test; the table can't be written twice to one place."""
    from feedlens import cli
    from feedlens.plans import ingest

    layout = ingest.DIMENSIONS[name][0]
    folder, output = make_folder(**{layout.table: lines}), str(tmp_path / "dimension")
    assert cli.main(["dimension", name, "--input", folder, "--output", output]) == 0
    assert sorted(map(tuple, spark.read.parquet(output).collect())) == expected
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        ingest.write_dimension(spark, folder, name, output)
    load = {"students": ingest.load_students, "user_locations": ingest.load_user_locations}[name]
    assert sorted(map(tuple, load(spark, folder).collect())) == expected
