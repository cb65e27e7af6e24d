"""Results that change as batches arrive, on feeds made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from conftest import rows
from pyspark.sql import functions as F

from feedlens.plans import audience, baskets, corrections, history
from feedlens.sources.feeds import parse, read_lines
from feedlens.sources.layouts import RATINGS
from feedlens.sources.storage import read_current
from feedlens.streaming import jobs, sessions

LINES = "line_id BIGINT, line STRING"


def test_repairs_correct_totals_once(spark, make_folder, tmp_path):
    folder = make_folder(purchase_lines=["t,1,p,10.5", "t,1,p,9e17", "bad", None, "t,2,p,4", "t,3,p,1"])
    lines, table = read_lines(spark, folder, "purchase_lines"), str(tmp_path / "totals")
    totals = lambda: {r.cust_id: (r.n, r.total) for r in corrections.read_totals(read_current(spark, table)).collect()}
    corrections.store_totals(spark, table, lines)
    assert totals() == {1: (2, 9e17), 2: (1, 4.0), 3: (1, 1.0)}
    # a purchase moves to another customer, a lost line comes back; a bad repair, a null one and one for no line do nothing
    first = spark.createDataFrame([(2, "t,2,p,0.25"), (4, "t,4,p,2"), (5, "still bad"), (6, None), (99, "t,1,p,7")], LINES)
    expected = {1: (1, 10.5), 2: (2, 4.25), 3: (1, 1.0), 4: (1, 2.0)}
    for _ in range(2):
        corrections.apply_repairs(spark, table, lines, first)
        assert totals() == expected
    corrections.apply_repairs(spark, table, lines, spark.createDataFrame([(2, "t,2,p,0.5"), (6, "t,4,p,1")], LINES))
    assert totals() == {1: (1, 10.5), 2: (2, 4.5), 4: (2, 3.0)}


def test_location_periods_do_not_depend_on_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "RANGE_LINES", 7)
    rng = random.Random(6)
    lines = [(i, rng.choice([f"{rng.randrange(4)} a@b.c en {rng.choice(['us', 'US', 'DE'])}", "bad", None])) for i in range(120)]
    expected, last = [], {}
    for line_id, line in lines:
        if line and line != "bad":
            cust_id, location = int(line.split(" ")[0]), line.split(" ")[3]
            if cust_id not in last or last[cust_id][1] != location:
                last[cust_id] = [cust_id, location, line_id, None]
                for period in expected:
                    if period[0] == cust_id and period[3] is None:
                        period[3] = line_id
                expected.append(last[cust_id])
    for cuts in ([0, 120], [0, 10, 11, 60, 120]):
        table = str(tmp_path / f"history-{len(cuts)}")
        batches = [lines[a:b] for a, b in itertools.pairwise(cuts)]
        for batch in [*batches, batches[0]]:
            history.merge_locations(spark, table, spark.createDataFrame(batch, LINES))
        assert sorted(map(list, read_current(spark, table).collect())) == sorted(expected)


def test_late_ratings_join_sessions(spark, tmp_path):
    day = 86_400
    landing, table, checkpoint = (str(tmp_path / p) for p in ("in", "out", "state"))
    batches = [[(1, 0), (1, 2 * day - 1), (2, 5)], [(1, 3 * day - 1), (1, "x")], [(1, day - 1), (1, day - 1)]]
    seen = []
    for i, batch in enumerate(batches):
        data = [(10 * i + j, f"{user}::7::3::{ts}") for j, (user, ts) in enumerate(batch)]
        spark.createDataFrame(data, LINES).coalesce(1).write.mode("append").parquet(landing)
        stream = parse(jobs.read_line_stream(spark, landing), RATINGS)
        jobs.run_to_end(lambda s=stream: sessions.run_sessions(s, table, checkpoint))
        found = sessions.read_sessions(spark, table).selectExpr("user_id", "unix_timestamp(session_start)", "unix_timestamp(session_end)", "n_ratings")
        seen.append(sorted(rows(found)))
    assert seen[0] == [(1, 0, 0, 1), (1, 2 * day - 1, 2 * day - 1, 1), (2, 5, 5, 1)]
    assert seen[1] == [(1, 0, 0, 1), (1, 2 * day - 1, 2 * day - 1, 1), (1, 3 * day - 1, 3 * day - 1, 1), (2, 5, 5, 1)]
    assert seen[2] == [(1, 0, day - 1, 3), (1, 2 * day - 1, 2 * day - 1, 1), (1, 3 * day - 1, 3 * day - 1, 1), (2, 5, 5, 1)]


def test_sessions_read_each_batch_once(spark, tmp_path):
    """Made-up ratings: the second batch has known and new users, a null line and an odd time."""
    landing, table, checkpoint = (str(tmp_path / p) for p in ("in", "out", "state"))
    n_read = []
    for batch in (["1::7::3::0", "2::7::3::5"], ["1::7::3::9", "1::7::3::9", "3::7::3::4", "2::7::3::x", None]):
        data = [(10 * len(n_read) + i, line) for i, line in enumerate(batch)]
        spark.createDataFrame(data, LINES).coalesce(1).write.mode("append").parquet(landing)
        query = sessions.run_sessions(parse(jobs.read_line_stream(spark, landing), RATINGS), table, checkpoint)
        query.awaitTermination()
        n_read.append(sum(p.numInputRows for p in query.recentProgress))
    assert n_read == [2, 5]
    found = sessions.read_sessions(spark, table).selectExpr("user_id", "unix_timestamp(session_start)", "unix_timestamp(session_end)", "n_ratings")
    assert sorted(rows(found)) == [(1, 0, 9, 3), (2, 5, 5, 1), (3, 4, 4, 1)]


@pytest.mark.parametrize("n_customers", [0, 3, 90])
def test_frequent_sets_equal_counting_all(spark, make_folder, n_customers):
    rng = random.Random(n_customers)
    lines, bought = ["header"], defaultdict(set)
    for cust_id in range(n_customers):
        for product in rng.choices(range(9), weights=range(1, 10), k=6):
            bought[cust_id].add(product)
            lines += [f"1 {product} {cust_id} 2.5 x"] * rng.randrange(1, 3)
    folder = make_folder(tran_lines=lines)
    sets = Counter(s for items in bought.values() for size in range(2, 8) for s in itertools.combinations(sorted(items), size))
    found = {tuple(r.products): r.n_customers for r in baskets.frequent_product_sets(spark, folder, per_mille=100).collect()}
    assert found == {s: n for s, n in sets.items() if n >= max(5, n_customers / 10)}


def test_frequent_sets_with_a_very_long_basket(spark, make_folder):
    """Made-up sales: one customer buys 2,000 products that four others each buy too, and only two of them together."""
    lines = [f"1 {product} 0 2.5 x" for product in range(2_000)]
    lines += [f"1 {product} {4 * max(product, 1) + i} 2.5 x" for product in range(2_000) for i in range(4)]
    found = baskets.frequent_product_sets(spark, make_folder(tran_lines=lines), per_mille=0).collect()
    assert [tuple(r) for r in found] == [([0, 1], 5)]


def test_retention_moves_a_row_per_user_and_year(spark, make_folder):
    """Made-up ratings: one very active user, repeated, lost and odd lines; no row is moved for each month."""
    day = 86_400
    times = {1: [*range(0, 400 * day, 5 * day)], 2: [31 * day - 1, 31 * day, 31 * day], 3: [59 * day], -4: [9_999_999_999, 0], 5: ["", "1.5", "12345678901"]}
    lines = [f"{user}::7::3::{ts}" for user, seen in times.items() for ts in seen]
    found = audience.rater_retention(spark, make_folder(rating_lines=[*lines, None, "x::7::3::0", "::::::", *lines[:9]]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(user_id#\d+(?:, (\w+)#)?", plan) == ["", "year"]
    january = [(0, 3, 1.0), (1, 2, 2 / 3), *((m, 1, 1 / 3) for m in range(2, 13)), (12 * 316 + 10, 1, 1 / 3)]
    expected = [("1970-01-01", later, n, 3, share) for later, n, share in january] + [("1970-03-01", 0, 1, 1, 1.0)]
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == expected


def test_a_task_makes_the_sets_of_few_groups(spark, make_folder, monkeypatch):
    """Made-up sales: sets are the same when dealt to many groups, and all customers' sets with the same first items meet in one task."""
    lines = [f"1 {product} {cust_id} 2.5 x" for cust_id in range(40) for product in range(-3, 12) if (cust_id * (product + 4)) % 5 < 3]
    folder = make_folder(tran_lines=[*lines, *lines[:50], "header", None])
    found = lambda: sorted(map(tuple, baskets.frequent_product_sets(spark, folder, per_mille=300).collect()))
    at_once = found()
    monkeypatch.setattr(baskets, "SETS_AT_ONCE", 9)
    assert found() == at_once and max(len(products) for products, _ in at_once) > 3

    held = spark.createDataFrame([(c, [], p) for c in range(20) for p in range(30)], "cust_id INT, first ARRAY<INT>, last INT").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        made = baskets.wider_sets(held, groups=5).select("first", "last", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert Counter((r.first[0], r.last) for r in made) == {p: 20 for p in itertools.combinations(range(30), 2)}
    tasks = {(r.first[0], r.task) for r in made}
    assert len(tasks) == 29 and len({task for _, task in tasks}) > 1


def test_pairs_of_very_active_users_count_once(spark):
    """One user likes everything; pairs are the same however many groups the movies are dealt to."""
    likes = [(0, m) for m in range(40)] + [(u, m) for u in range(1, 9) for m in range(u, 40, u + 1)]
    expected = Counter(p for u in range(9) for p in itertools.combinations(sorted(m for v, m in likes if v == u), 2))
    for groups in (1, 7):
        found = audience.shared_fans(spark.createDataFrame(likes, "user_id INT, movie_id INT"), groups).collect()
        assert {(r.movie_id, r.similar_id): r.n_both for r in found} == expected


def test_most_similar_movies_come_from_whole_audiences(spark):
    """The nearest movies of each are the same as among all pairs, ties by smaller id."""
    likes = [(u, m) for u in range(60) for m in range(-20, 40) if (u * (m + 21)) % 7 < 3]
    fans = {m: {u for u, v in likes if v == m} for m in {m for _, m in likes}}
    near = lambda a, b: len(fans[a] & fans[b]) / len(fans[a] | fans[b])
    expected = {(a, b) for a in fans for b in sorted((b for b in fans if b != a and fans[a] & fans[b]), key=lambda b: (-near(a, b), b))[:3]}
    for groups in (1, 7):
        found = audience.shared_fans(spark.createDataFrame(likes, "user_id INT, movie_id INT"), groups, k=3).collect()
        assert {(r.movie_id, r.similar_id) for r in found} == expected and len(found) == len(expected)
        assert all(r.similarity == near(r.movie_id, r.similar_id) for r in found)
