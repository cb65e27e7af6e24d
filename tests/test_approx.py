"""Approximate reports stay within their stated error bounds on real tables."""

from __future__ import annotations

from collections import Counter

from feedlens.plans import movies, social, text
from feedlens.sources.feeds import Feeds
from feedlens.sources.layouts import FRIENDS, RATINGS


def test_distinct_raters_within_bounds(spark, sf001):
    approx = dict(movies.approx_distinct_raters_per_movie(spark, sf001).collect())
    ratings = Feeds(spark, sf001).valid(RATINGS).select("movie_id", "user_id").collect()
    users: dict[int, set] = {}
    for m, u in ratings:
        users.setdefault(m, set()).add(u)
    exact = {m: len(s) for m, s in users.items()}
    assert set(approx) == set(exact)
    errors = [abs(approx[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(approx[m] == exact[m] for m in exact if exact[m] < 100)


def test_distinct_words_and_top_words_within_bounds(spark, sf001):
    words = [r.word for r in text.words(Feeds(spark, sf001).lines("text_lines")).collect()]
    counts = Counter(words)
    n = len(words)
    row = text.approx_distinct_words(spark, sf001).first()
    assert row.n_tokens == n
    assert abs(row.n_words_approx - len(counts)) <= 0.05 * len(counts)
    top = text.approx_top_words(spark, sf001).collect()
    assert len(top) == min(100, len(counts)) and len({r.word for r in top}) == len(top)
    assert all(abs(r.n_approx - counts[r.word]) <= 0.001 * n for r in top)
    kth = sorted(counts.values(), reverse=True)[99]
    must = {w for w, c in counts.items() if c > kth + 0.002 * n}
    assert must <= {r.word for r in top}


def test_frequent_items_summary_under_pressure(spark):
    # Made-up tokens: a few heavy values among many rare ones, spread over many partitions.
    from pyspark.sql import functions as F

    from feedlens.operators.sketches import frequent_items

    items = spark.range(200_000).select(
        F.when(F.col("id") % 10 < 3, F.concat(F.lit("hot"), (F.col("id") % 3).cast("string")))
        .otherwise(F.concat(F.lit("w"), (F.col("id") % 50_000).cast("string")))
        .alias("word")
    ).repartition(16)
    summary = dict(frequent_items(items, "word", 0.001).collect())
    for hot in ("hot0", "hot1", "hot2"):
        assert 20_000 - 0.001 * 200_000 <= summary[hot] <= 20_000


def test_quartiles_are_occurring_values_near_their_rank(spark, sf001):
    values: dict[int, list[int]] = {}
    for age, nf in Feeds(spark, sf001).valid(FRIENDS).select("age", "num_friends").collect():
        values.setdefault(age, []).append(nf)
    for r in social.approx_friends_quantiles_by_age(spark, sf001).collect():
        v = sorted(values[r.age])
        assert r.n_profiles == len(v)
        for p, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - p * len(v)) for k in ranks) <= max(1, 0.01 * len(v)) + 1


def test_approx_top_words_fills_k_rows_when_all_words_are_rare(spark, make_folder):
    # Made-up text in which every token occurs once.
    lines = [" ".join(f"w{i}_{j}" for j in range(50)) for i in range(200)]
    folder = make_folder(text_lines=lines)
    top = text.approx_top_words(spark, folder).collect()
    assert len(top) == 100 and len({r.word for r in top}) == 100
    assert all(0 <= r.n_approx <= 1 for r in top)


def test_quantile_sketch_on_one_hot_group(spark):
    # Made-up counts: one key holds most rows, spread over many partitions.
    from pyspark.sql import functions as F

    from feedlens.operators.sketches import quantile_sketches

    n = 400_000
    df = spark.range(n).select(
        F.when(F.col("id") % 10 == 0, F.lit(2)).otherwise(F.lit(1)).alias("k"),
        ((F.col("id") * 7919) % 100_003).cast("int").alias("v"),
    ).repartition(32)
    sketches = quantile_sketches(df, ["k"], "v", 2_000, salt_buckets=4)
    row = sketches.filter("k = 1").select(
        "_n", *[F.kll_sketch_get_quantile_bigint("_sketch", F.lit(q)).alias(f"q{int(q * 100)}") for q in (0.25, 0.5, 0.75)]
    ).first()
    values = sorted(r.v for r in df.filter("k = 1").select("v").collect())
    assert row._n == len(values)
    import bisect

    for q, got in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
        target = q * len(values)
        assert lo <= target + 0.01 * len(values) and hi >= target - 0.01 * len(values)
