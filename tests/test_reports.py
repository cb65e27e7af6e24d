"""Reports on small made-up feeds whose results are worked out by hand."""

from __future__ import annotations

import pytest
from conftest import rows

from feedlens.plans import movies, quality, sales, social, students, text


def test_customer_sales_sums_text_ids_and_keeps_repeated_names(spark, make_folder):
    # Made-up purchases: '01' and '1' are one customer; the repeated line counts twice.
    folder = make_folder(
        purchase_lines=["t,01,p,1.5", "t,1,p,2.0", "t,1,p,2.0", "t,2,p", "t,x,p,1", None, "t,3,p,1e2"],
        customer_lines=["1,A", "1,B,extra", "2,C", "x,D", "3"],
    )
    out = sales.customer_sales_outputs(
        spark.read.parquet(f"{folder}/purchase_lines.parquet"), spark.read.parquet(f"{folder}/customer_lines.parquet")
    )
    assert rows(out.report) == [(1, "A", 5.5), (1, "B", 5.5)]
    assert sorted(rows(out.rejected), key=lambda r: r[0]) == [(4, "t,2,p"), (5, "t,x,p,1"), (6, None)]
    assert rows(out.totals) == [(1, 5.5), (3, 100.0)]
    assert rows(sales.customer_purchase_totals(spark, folder)) == [(1, 3, 5.5), (3, 1, 100.0)]
    assert rows(sales.unmatched_purchase_customers(spark, folder)) == [(3, 1, 100.0)]
    assert sorted(rows(sales.named_customer_totals(spark, folder))) == [(1, "B", 3, 5.5), (3, "unknown", 1, 100.0)]
    assert rows(sales.purchase_rejects(spark, folder)) == [(4, "t,2,p"), (5, "t,x,p,1"), (6, None)]
    assert rows(sales.repeated_purchase_ids(spark, folder)) == [("t", 5, 4)]


def test_location_product_sales_defaults_and_text_export(spark, make_folder, tmp_path):
    # Made-up transactions; customer 9 has no location, customer 1 was corrected to 'us'.
    folder = make_folder(
        tran_lines=["1 7 9 2.5 x", "2 7 1 100 y", "3 7 1 200 z", "4 8 1 0.1 w", "5 8 1 0.2 w", "6 7 1 12,50 q"],
        location_lines=["1 a@x EN US", "1 a@x EN us extra", "2 b@x EN"],
    )
    totals = sorted(rows(sales.location_product_sales(spark, folder)))
    assert totals[0][:2] == ("unkown", 7) and totals[0][2] == pytest.approx(2.5)
    assert [t[:2] for t in totals] == [("unkown", 7), ("us", 7), ("us", 8)]
    text_rows = sorted(r.line for r in sales.location_sales_text(spark, folder).collect())
    assert text_rows == ["((unkown,7),2.5)", "((us,7),300.0)", "((us,8),0.3)"]
    out = str(tmp_path / "export")
    sales.export_location_product_sales(spark, folder, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == text_rows
    with pytest.raises(Exception):
        sales.export_location_product_sales(spark, folder, out)
    ranked = rows(sales.top_products_per_location(spark, folder, k=1))
    assert sorted(ranked) == [("unkown", 7, 2.5, 1), ("us", 7, 300.0, 1)]


def test_student_totals_latest_standard_and_lookup(spark, make_folder):
    # Made-up marks: promotion from 9th to 10th, a 64-bit total, an unknown student.
    folder = make_folder(
        mark_lines=["student_id,subject,marks,standard", "1,Art,5,9th", "1,Art,6,10th", "2,Math,2147483647,8th",
                    "2,Math,1,8th", "3,,4,7th", "4,Art,50,"],
        student_lines=["1,B,Y", "1,A,X", "2,C,Z,extra"],
    )
    report = rows(students.student_totals(spark, folder))
    assert report == [(2, "C", "Z", "8th", 2147483648), (1, "A", "X", "10th", 11), (3, "unknown", "unknown", "7th", 4)]
    assert rows(students.mark_rejects(spark, folder)) == [(1, "student_id,subject,marks,standard"), (7, "4,Art,50,")]
    summary = sorted(rows(students.subject_mark_summary(spark, folder)))
    assert summary[0] == ("10th", "Art", 1, 6, 6.0)
    top = rows(students.top_students_per_standard(spark, folder, k=1))
    assert sorted(top) == [("10th", 1, 11, 1), ("7th", 3, 4, 1), ("8th", 2, 2147483648, 1)]


def test_friend_means_truncate_toward_zero(spark, make_folder):
    # Made-up profiles: negative counts at one age, and 2807 over 8 at another.
    counts = [350, 351, 351, 351, 351, 351, 351, 351]
    lines = ["1,n,30,-3", "2,n,30,-4"] + [f"{i},n,21,{c}" for i, c in enumerate(counts, 3)] + ["9,n,17,5", "x,n,40,1"]
    folder = make_folder(friend_lines=lines)
    assert sum(counts) == 2807
    assert rows(social.avg_friends_by_age(spark, folder)) == [(21, 350.0), (17, 5.0), (30, -3.0)]
    assert sorted(rows(social.friends_by_age_band(spark, folder))) == [("18-35", 10, 280.0)]


MOVIE_LINES = ["1::Alpha::Drama|War", "2::Beta::Comedy", "3::Gamma::Film Noir|Crime"]
USER_LINES = ["1::F::17::4::00001", "2::M::18::4::00002", "3::F::35::4::00003",
              "4::M::36::7::00004", "5::F::50::7::00005", "6::M::51::7::00006"]
RATING_LINES = ["1::1::5::0", "2::1::4::0", "3::2::4::0", "4::2::2::0", "5::3::5::0", "6::3::1::0", "2::9::5::0", "3::9::5::0"]


@pytest.fixture
def movie_folder(make_folder):
    # Made-up catalogue, users and ratings; movie 9 has the largest sum but no title.
    return make_folder(movie_lines=MOVIE_LINES, user_lines=USER_LINES, rating_lines=RATING_LINES)


def test_top_movies_cut_before_titles(spark, movie_folder):
    assert rows(movies.top_movies(spark, movie_folder, k=3)) == [(1, "Alpha", 9), (2, "Beta", 6)]
    assert rows(movies.top_movies_min_ratings(spark, movie_folder, k=3, min_ratings=2)) == [(1, 9, "Alpha"), (2, 6, "Beta")]
    assert rows(movies.top_movies_min_ratings(spark, movie_folder, k=3, min_ratings=3)) == []
    assert rows(movies.untitled_rated_movies(spark, movie_folder)) == [(9, 2, 10)]


def test_genre_scores_and_ranks(spark, movie_folder):
    ranks = sorted(rows(movies.genre_ranks(spark, movie_folder)))
    assert ranks == [
        ("18-35", 4, "Comedy", 4, 1),
        ("18-35", 4, "Drama", 4, 1),
        ("36-50", 7, "Comedy", 2, 2),
        ("36-50", 7, "Film", 5, 1),
        ("50+", 7, "Film", 1, 1),
    ]
    nested = {(r.age_band, r.occupation_id): [tuple(g) for g in r.genres] for r in movies.genre_scores(spark, movie_folder).collect()}
    assert nested == {
        ("18-35", 4): [("Comedy", 4), ("Drama", 4)],
        ("36-50", 7): [("Comedy", 2), ("Film", 5)],
        ("50+", 7): [("Film", 1)],
    }


def test_repeated_dimension_lines_multiply_in_star_join(spark, make_folder):
    # Made-up feeds: movie 1 has two catalogue lines, so each of its ratings counts twice.
    folder = make_folder(
        movie_lines=["1::A::Drama", "1::A2::Comedy"], user_lines=["1::F::20::3::1"], rating_lines=["1::1::4::0"]
    )
    assert sorted(rows(movies.genre_ranks(spark, folder))) == [("18-35", 3, "Comedy", 4, 1), ("18-35", 3, "Drama", 4, 1)]
    assert len(rows(movies.ratings_enriched(spark, folder))) == 2
    # Reports that describe a movie by its latest line see only 'Comedy'.
    assert rows(movies.genre_rating_totals(spark, folder)) == [("Comedy", 1, 4)]


def test_word_count_keeps_empty_tokens(spark, make_folder):
    # Made-up prose lines with doubled, leading and trailing spaces and a tab.
    folder = make_folder(text_lines=["a  b ", " A a,", "", "  ", None, "x\ty"])
    counts = dict(rows(text.word_count(spark, folder)))
    assert counts == {"a": 1, "b": 1, "A": 1, "a,": 1, "": 3, "x\ty": 1}
    tokens = rows(text.word_tokens(spark, folder))
    assert sorted(tokens) == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, ""), (2, 1, "A"), (2, 2, "a,"), (3, 0, ""), (6, 0, "x\ty")]
    top = rows(text.top_words(spark, folder, k=2))
    assert top == [("", 3, 1), ("A", 1, 2)]


def test_quality_reports(spark, make_folder):
    # Made-up feeds with a short line, a null line and a repeated dimension id.
    folder = make_folder(
        rating_lines=["1::1::5::0", "1::1::5", None, "a::1::5::0", "::::"],
        customer_lines=["1,A", "1,A", "1,B", "2"],
    )
    profile = sorted(rows(quality.field_counts(spark.read.parquet(f"{folder}/rating_lines.parquet"), "::", "r")), key=str)
    assert profile == sorted([("r", 4, 2), ("r", 3, 1), ("r", None, 1), ("r", 0, 1)], key=str)
    from feedlens.sources.feeds import Feeds
    from feedlens.sources.layouts import CUSTOMERS, RATINGS

    counts = rows(quality.reject_counts(spark, folder, rules=(RATINGS, CUSTOMERS)))
    assert counts == [("rating_lines", 5, 1, 4), ("customer_lines", 4, 3, 1)]
    repeated = rows(quality.repeated_ids(Feeds(spark, folder).valid_with_line(CUSTOMERS), CUSTOMERS))
    assert repeated == [("customer_lines", 1, 3, 2)]


def test_lateness_prefix_scan_matches_brute_force(spark):
    import random

    from feedlens.plans.arrival import lateness

    rng = random.Random(5)
    # Made-up event times: mostly increasing, some far behind, ids with gaps.
    events, t = [], 0
    for i in range(3000):
        t += rng.randint(0, 50)
        late = rng.random() < 0.05
        events.append((i * 3 + rng.randint(0, 2), t - rng.randint(100, 5000) if late else t))
    df = spark.createDataFrame(events, "line_id BIGINT, event_seconds BIGINT")
    got = dict((r.line_id, r.lateness) for r in lateness(df, range_lines=97).collect())
    seen, want = None, {}
    for line_id, ts in sorted(events):
        want[line_id] = max(0, seen - ts) if seen is not None else 0
        seen = ts if seen is None else max(seen, ts)
    assert got == want


def test_invalid_value_profile_counts_failing_fields_of_well_shaped_lines(spark, make_folder):
    from feedlens.sources.layouts import RATINGS

    # Made-up rating lines: two bad user ids, one line failing two fields, one short line.
    folder = make_folder(rating_lines=["1::1::5::0", "a::1::5::0", "1::x::y::0", "a::1::5::0", "1::1::5", None])
    got = rows(quality.invalid_value_profile(spark, folder, rules=(RATINGS,)))
    assert sorted(got) == [
        ("rating_lines", "movie_id", "x", 1, 1),
        ("rating_lines", "rating", "y", 1, 1),
        ("rating_lines", "user_id", "a", 2, 1),
    ]


def test_tuple_text_sums_mixed_amount_forms_exactly(spark, make_folder):
    # Made-up transactions: short amounts, a long decimal and an exponent in one group.
    folder = make_folder(
        tran_lines=["1 7 1 0.1 x", "2 7 1 0.2 x", "3 7 1 0.123456789 x", "4 7 1 1e3 x", "5 8 1 12500000 x"],
        location_lines=["1 a EN FR"],
    )
    got = sorted(r.line for r in sales.location_sales_text(spark, folder).collect())
    assert got == ["((FR,7),1000.423456789)", "((FR,8),1.25E7)"]
