"""Recommendations against a search over all movies, on small ratings made up for the test."""

from __future__ import annotations

from collections import Counter

from feedlens.plans.recommend import held_out_error, learn_offsets, recommend

# Ratings follow the movie alone; user u has rated every u-th movie.
RATED = [(100 * u + m, u, m, float(1 + m % 7)) for u in range(1, 6) for m in range(1, 31) if m % u == 0]
SCHEMA = "line_id BIGINT, user_id INT, movie_id INT, rating DOUBLE"


def test_recommends_the_best_unrated_movies(spark):
    ratings = spark.createDataFrame(RATED, SCHEMA)
    rating = {r.movie_id: r.movie_rating for r in learn_offsets(ratings)[0].collect()}
    found = {(r.user_id, r.rank): r.movie_id for r in recommend(ratings, 10).collect()}
    expected = {}
    for user in range(1, 6):
        seen = {m for _, u, m, _ in RATED if u == user}
        best = sorted(set(rating) - seen, key=lambda m: (-rating[m], m))[:10]
        expected |= {(user, i + 1): m for i, m in enumerate(best)}
    assert found == expected
    assert 1 not in Counter(user for user, _ in found)  # the first user has rated every movie


def test_model_beats_the_mean_where_movies_differ(spark):
    rows = [(21 * u + m, u, m, 1.0 + 4 * (m % 2)) for u in range(1, 101) for m in range(1, 21)]
    measured = held_out_error(spark.createDataFrame(rows, SCHEMA)).first()
    assert measured.n == sum(row[0] % 10 == 0 for row in rows)
    assert measured.error < 0.5 * measured.mean_error


def test_no_ratings(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert recommend(none).count() == 0
    assert held_out_error(none).first().n == 0
