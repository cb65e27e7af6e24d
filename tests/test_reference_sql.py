"""Each report against its DuckDB reference query over the same line tables.

Rows are compared as multisets; doubles are compared after rounding, since
the two engines add floating-point amounts in different orders.  Ordered
reports are also checked for their order.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from feedlens.plans import arrival, audience, corrections, ingest, movies, quality, recommend, sales, social, students, text

PAIRS = {
    "ingest_purchases": (ingest.ingest_purchases, ingest.INGEST_PURCHASES_SQL),
    "ingest_transactions": (ingest.ingest_transactions, ingest.INGEST_TRANSACTIONS_SQL),
    "ingest_marks": (ingest.ingest_marks, ingest.INGEST_MARKS_SQL),
    "ingest_friends": (ingest.ingest_friends, ingest.INGEST_FRIENDS_SQL),
    "ingest_ratings": (ingest.ingest_ratings, ingest.INGEST_RATINGS_SQL),
    "ingest_movies": (ingest.ingest_movies, ingest.INGEST_MOVIES_SQL),
    "ingest_users": (ingest.ingest_users, ingest.INGEST_USERS_SQL),
    "load_customers": (ingest.load_customers, ingest.LOAD_CUSTOMERS_SQL),
    "load_students": (ingest.load_students, ingest.LOAD_STUDENTS_SQL),
    "load_user_locations": (ingest.load_user_locations, ingest.LOAD_USER_LOCATIONS_SQL),
    "customer_sales": (sales.customer_sales, sales.CUSTOMER_SALES_SQL),
    "customer_purchase_totals": (sales.customer_purchase_totals, sales.CUSTOMER_PURCHASE_TOTALS_SQL),
    "top_customers": (sales.top_customers, sales.TOP_CUSTOMERS_SQL),
    "named_customer_totals": (sales.named_customer_totals, sales.NAMED_CUSTOMER_TOTALS_SQL),
    "unmatched_purchase_customers": (sales.unmatched_purchase_customers, sales.UNMATCHED_PURCHASE_CUSTOMERS_SQL),
    "purchase_rejects": (sales.purchase_rejects, sales.PURCHASE_REJECTS_SQL),
    "customer_profiles": (sales.customer_profiles, sales.CUSTOMER_PROFILES_SQL),
    "trending_movies": (recommend.trending_movies, recommend.TRENDING_MOVIES_SQL),
    "similar_movies": (audience.similar_movies, audience.SIMILAR_MOVIES_SQL),
    "rater_retention": (audience.rater_retention, audience.RATER_RETENTION_SQL),
    "repaired_totals": (corrections.repaired_totals, corrections.REPAIRED_TOTALS_SQL),
    "repeated_purchase_ids": (sales.repeated_purchase_ids, sales.REPEATED_PURCHASE_IDS_SQL),
    "location_product_sales": (sales.location_product_sales, sales.LOCATION_PRODUCT_SALES_SQL),
    "location_sales_text": (sales.location_sales_text, sales.LOCATION_SALES_TEXT_SQL),
    "transactions_located": (sales.transactions_located, sales.TRANSACTIONS_LOCATED_SQL),
    "product_sales_totals": (sales.product_sales_totals, sales.PRODUCT_SALES_TOTALS_SQL),
    "location_sales_totals": (sales.location_sales_totals, sales.LOCATION_SALES_TOTALS_SQL),
    "top_products_per_location": (sales.top_products_per_location, sales.TOP_PRODUCTS_PER_LOCATION_SQL),
    "student_totals": (students.student_totals, students.STUDENT_TOTALS_SQL),
    "mark_rejects": (students.mark_rejects, students.MARK_REJECTS_SQL),
    "student_mark_summary": (students.student_mark_summary, students.STUDENT_MARK_SUMMARY_SQL),
    "subject_mark_summary": (students.subject_mark_summary, students.SUBJECT_MARK_SUMMARY_SQL),
    "top_students_per_standard": (students.top_students_per_standard, students.TOP_STUDENTS_PER_STANDARD_SQL),
    "avg_friends_by_age": (social.avg_friends_by_age, social.AVG_FRIENDS_BY_AGE_SQL),
    "friends_by_age_band": (social.friends_by_age_band, social.FRIENDS_BY_AGE_BAND_SQL),
    "top_movies": (movies.top_movies, movies.TOP_MOVIES_SQL),
    "top_movies_min_ratings": (movies.top_movies_min_ratings, movies.TOP_MOVIES_MIN_RATINGS_SQL),
    "movies_min_ratings": (movies.movies_min_ratings, movies.MOVIES_MIN_RATINGS_SQL),
    "movie_rating_stats": (movies.movie_rating_stats, movies.MOVIE_RATING_STATS_SQL),
    "user_rating_totals": (movies.user_rating_totals, movies.USER_RATING_TOTALS_SQL),
    "rating_value_profile": (movies.rating_value_profile, movies.RATING_VALUE_PROFILE_SQL),
    "untitled_rated_movies": (movies.untitled_rated_movies, movies.UNTITLED_RATED_MOVIES_SQL),
    "tag_rating_lines": (movies.tag_rating_lines, movies.TAG_RATING_LINES_SQL),
    "primary_genres": (movies.primary_genres, movies.PRIMARY_GENRES_SQL),
    "adult_user_age_bands": (movies.adult_user_age_bands, movies.ADULT_USER_AGE_BANDS_SQL),
    "genre_scores": (movies.genre_scores, movies.GENRE_SCORES_SQL),
    "genre_ranks": (movies.genre_ranks, movies.GENRE_RANKS_SQL),
    "genre_rating_totals": (movies.genre_rating_totals, movies.GENRE_RATING_TOTALS_SQL),
    "top_movies_per_genre": (movies.top_movies_per_genre, movies.TOP_MOVIES_PER_GENRE_SQL),
    "occupation_rating_totals": (movies.occupation_rating_totals, movies.OCCUPATION_RATING_TOTALS_SQL),
    "gender_genre_scores": (movies.gender_genre_scores, movies.GENDER_GENRE_SCORES_SQL),
    "ratings_enriched": (movies.ratings_enriched, movies.RATINGS_ENRICHED_SQL),
    "word_tokens": (text.word_tokens, text.WORD_TOKENS_SQL),
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "top_words": (text.top_words, text.TOP_WORDS_SQL),
    "reject_counts": (quality.reject_counts, quality.REJECT_COUNTS_SQL),
    "field_count_profile": (quality.field_count_profile, quality.FIELD_COUNT_PROFILE_SQL),
    "repeated_dimension_ids": (quality.repeated_dimension_ids, quality.REPEATED_DIMENSION_IDS_SQL),
    "rating_lateness_profile": (arrival.rating_lateness_profile, arrival.RATING_LATENESS_PROFILE_SQL),
    "invalid_value_profile": (quality.invalid_value_profile, quality.INVALID_VALUE_PROFILE_SQL),
}

# Reports whose row order is part of the result.
ORDERED = {"customer_purchase_totals", "purchase_rejects", "mark_rejects", "student_totals", "avg_friends_by_age",
           "top_movies", "top_movies_min_ratings"}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return _duck(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_reference_sql(spark, folder, con, name):
    report, sql = PAIRS[name]
    got = [_norm(tuple(r)) for r in report(spark, folder).collect()]
    want = [_norm(tuple(r)) for r in con.execute(sql).fetchall()]
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)
