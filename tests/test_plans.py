"""Physical plans: pruning, pushdown, no Python in relational reports, bounded top-k."""

from __future__ import annotations

import re

from feedlens.plans import movies, sales, social, students, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_relational_reports_run_without_python(spark, sf001):
    for report in (sales.customer_sales, sales.location_product_sales, students.student_totals,
                   movies.genre_scores, movies.top_movies, text.word_count):
        plan = _plan(report(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, report.__name__


def test_top_movies_uses_bounded_top_k(spark, sf001):
    plan = _plan(movies.top_movies(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_the_needed_columns(spark, sf001):
    plan = _plan(movies.rating_value_profile(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


def test_reports_with_two_fields_build_only_those(spark, sf001):
    """Neither the line's number nor the texts that no report column needs are read or built."""
    for report in (movies.movie_rating_stats, sales.customer_purchase_totals, social.avg_friends_by_age, sales.product_sales_totals):
        plan = _plan(report(spark, sf001))
        assert "ReadSchema: struct<line:string>" in plan, report.__name__
    built = re.search(r"Generate explode.*", _plan(sales.customer_purchase_totals(spark, sf001)))[0]
    assert "cust_id" in built and "amount" in built and "tran_id" not in built and "prod_id" not in built


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(students.top_students_per_standard(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001, tmp_path):
    base = sorted(map(tuple, students.student_totals(spark, sf001).collect()))
    folder = str(tmp_path / "split")
    for table in ("mark_lines", "student_lines"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(13).write.parquet(f"{folder}/{table}.parquet")
    assert sorted(map(tuple, students.student_totals(spark, folder).collect())) == base


def test_top_movies_min_ratings_uses_bounded_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(movies.top_movies_min_ratings(spark, sf001))


def test_lookup_keeps_every_transaction(spark, sf001):
    from feedlens.sources.feeds import Feeds
    from feedlens.sources.layouts import TRANSACTIONS

    located = sales.transactions_located(spark, sf001)
    assert located.count() == Feeds(spark, sf001).valid(TRANSACTIONS).count()
    assert located.filter("location IS NULL").count() == 0


def test_money_totals_do_not_depend_on_partitioning(spark, sf001, tmp_path):
    base = sorted(map(tuple, sales.location_product_sales(spark, sf001).collect()))
    top = list(map(tuple, sales.top_customers(spark, sf001).collect()))
    folder = str(tmp_path / "split")
    for table in ("tran_lines", "location_lines", "purchase_lines"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(11).write.parquet(f"{folder}/{table}.parquet")
    assert sorted(map(tuple, sales.location_product_sales(spark, folder).collect())) == base
    assert list(map(tuple, sales.top_customers(spark, folder).collect())) == top


def test_hot_movie_join_is_split_by_adaptive_execution(spark, make_folder):
    # Made-up feeds: movie 1 holds a third of all ratings; dimensions are forced
    # to be shuffled rather than broadcast so the skewed join is visible.
    ratings = [f"{u % 500}::{1 if u % 3 == 0 else 2 + u % 400}::{1 + u % 5}::{u}" for u in range(60_000)]
    movies_lines = [f"{m}::Title {m}::Drama|War" for m in range(1, 402)]
    users = [f"{u}::F::{18 + u % 60}::{u % 21}::00000" for u in range(500)]
    folder = make_folder(movie_lines=movies_lines, user_lines=users)
    # Several files, as a large feed would have: adaptive execution splits a hot
    # partition by ranges of the map tasks that wrote it.
    spark.createDataFrame(list(enumerate(ratings, 1)), "line_id BIGINT, line STRING").repartition(16).write.parquet(
        f"{folder}/rating_lines.parquet"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = movies.ratings_enriched(spark, folder)
        assert len(df.collect()) == len(ratings)
        final = _plan(df)
        assert "isFinalPlan=true" in final and "skew=true" in final
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
