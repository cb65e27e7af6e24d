"""Movie rating reports over the rating, movie and user feeds.

Rating values are summed in 64 bits with no range check ("most viewed" means
the largest *sum* of rating values).  Two join disciplines are used, each
where its report needs it:

* reports that pair each rating with *every* valid movie and user line of its
  ids (so repeated dimension lines multiply) join the valid lines;
* reports that describe a movie or user by its *latest* line join the
  key-unique latest-line dimensions.

Wherever the result allows, ratings are summed per movie (or per user) before
the join, so the fact table meets a dimension only in aggregated form and a
movie that holds a large share of all ratings becomes one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.fields import fields
from feedlens.functions.values import ADULT_AGE, age_band, primary_genre
from feedlens.operators.aggregates import rank_per_group, top_k, top_k_per_group
from feedlens.operators.sketches import distinct_count_sketches
from feedlens.sources.dimensions import latest_movies, latest_users
from feedlens.sources.feed_sql import with_feeds
from feedlens.sources.feeds import Feeds, parse
from feedlens.sources.layouts import MOVIES, RATINGS, USERS

# Number of distinct-user sketch buckets, as log2: 2^12 buckets give a relative
# standard error of about 1.6%; small counts are held exactly.
RATERS_SKETCH_LG_K = 12


def _sum_long(c: str) -> Column:
    return F.sum(F.col(c).cast("long"))


def rating_sums(ratings: DataFrame) -> DataFrame:
    """Per movie: number of valid ratings and their 64-bit sum."""
    return ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"), _sum_long("rating").alias("rating_sum"))


def _titled(chosen: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Label an already cut top list with every valid movie line of its ids.

    The cut happens first, so a chosen movie with no title is dropped and not
    replaced.  The top list holds ``k`` rows, so Spark broadcasts it.
    """
    titles = parse(movie_lines, MOVIES, "movie_id", "title")
    return F.broadcast(chosen).join(titles, "movie_id")


def shared_rating_sums(f: Feeds) -> DataFrame:
    """Per-movie rating count and sum, shared by the movie reports."""
    return f.shared("rating_sums", lambda: rating_sums(f.valid(RATINGS, "movie_id", "rating")))


def top_movies_from(sums: DataFrame, movie_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest rating sums (ties by smaller id), then titled."""
    chosen = top_k(sums.select("movie_id", "rating_sum"), k, [F.desc("rating_sum"), F.asc("movie_id")])
    return (
        _titled(chosen, movie_lines)
        .orderBy(F.desc("rating_sum"), F.asc("movie_id"))
        .select("movie_id", "title", "rating_sum")
    )


def top_movies_of(rating_lines: DataFrame, movie_lines: DataFrame, k: int = 10) -> DataFrame:
    """Top movies straight from rating and movie line tables."""
    return top_movies_from(rating_sums(parse(rating_lines, RATINGS)), movie_lines, k)


def top_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the largest rating sums, titled after the cut."""
    f = Feeds.of(spark, folder)
    return top_movies_from(shared_rating_sums(f), f.lines("movie_lines"), k)


def movies_min_ratings_of(sums: DataFrame, min_ratings: int = 40) -> DataFrame:
    """Movies with at least ``min_ratings`` valid ratings (repeats by one user count), from per-movie sums."""
    return sums.filter(F.col("n_ratings") >= min_ratings)


def movies_min_ratings(spark: SparkSession, folder: str, min_ratings: int = 40) -> DataFrame:
    """Count and sum of ratings of the movies with at least ``min_ratings`` valid ratings."""
    return movies_min_ratings_of(shared_rating_sums(Feeds.of(spark, folder)), min_ratings).select(
        "movie_id", "n_ratings", "rating_sum"
    )


def top_movies_min_ratings_from(
    sums: DataFrame, movie_lines: DataFrame, k: int = 20, min_ratings: int = 40
) -> DataFrame:
    """Top rating sums among movies with enough ratings, from per-movie sums, then titled."""
    return top_movies_from(movies_min_ratings_of(sums, min_ratings), movie_lines, k).select(
        "movie_id", "rating_sum", "title"
    )


def top_movies_min_ratings_of(
    rating_lines: DataFrame, movie_lines: DataFrame, k: int = 20, min_ratings: int = 40
) -> DataFrame:
    """Top movies with enough ratings straight from rating and movie line tables."""
    return top_movies_min_ratings_from(rating_sums(parse(rating_lines, RATINGS)), movie_lines, k, min_ratings)


def top_movies_min_ratings(spark: SparkSession, folder: str, k: int = 20, min_ratings: int = 40) -> DataFrame:
    """Top ``k`` rating sums among movies with at least ``min_ratings`` ratings, titled after the cut."""
    f = Feeds.of(spark, folder)
    return top_movies_min_ratings_from(shared_rating_sums(f), f.lines("movie_lines"), k, min_ratings)


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, 64-bit sum and mean of valid rating values per movie."""
    sums = shared_rating_sums(Feeds.of(spark, folder))
    return sums.withColumn("avg_rating", F.col("rating_sum") / F.col("n_ratings"))


def user_rating_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: number and sum of ratings and the number of distinct movies rated."""
    return (
        Feeds.of(spark, folder)
        .valid(RATINGS, "user_id", "movie_id", "rating")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            _sum_long("rating").alias("rating_sum"),
            F.countDistinct("movie_id").alias("n_movies"),
        )
    )


def rating_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings per rating value, flagging values outside 1 to 5."""
    counts = Feeds.of(spark, folder).valid(RATINGS, "rating").groupBy("rating").agg(F.count("*").alias("n"))
    return counts.withColumn("in_range", F.col("rating").between(1, 5))


def untitled_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movies with no valid catalogue line, with their rating counts and sums."""
    f = Feeds.of(spark, folder)
    # One row per catalogued id, so repeated catalogue lines cannot skew the anti join.
    catalogued = f.valid(MOVIES, "movie_id").distinct()
    return shared_rating_sums(f).join(catalogued, "movie_id", "left_anti")


def approx_distinct_raters_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct users per rated movie, from mergeable HLL sketches.

    Each input partition builds one small sketch per movie and only sketches
    are shuffled and merged (in two levels, so a movie rated in every
    partition does not funnel every partition's sketch into one task);
    memory per movie is bounded however many ratings it has, and small
    counts are exact.
    """
    ratings = Feeds.of(spark, folder).valid(RATINGS, "movie_id", "user_id")
    sketches = distinct_count_sketches(ratings, ["movie_id"], "user_id", RATERS_SKETCH_LG_K)
    return sketches.select("movie_id", F.hll_sketch_estimate("_sketch").alias("n_users_approx"))


def tag_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating line with its field array and validity flag, raw text kept."""
    tagged = Feeds.of(spark, folder).tagged(RATINGS)
    return tagged.select(
        "line_id", F.col("line").alias("raw"), fields(F.col("line"), RATINGS.sep).alias("fields"), "is_valid"
    )


# ---------------------------------------------------------------- genres


def primary_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Primary genre of every valid catalogue line."""
    movies = Feeds.of(spark, folder).valid(MOVIES)
    return movies.select("line_id", "movie_id", "title", primary_genre(F.col("genres")).alias("primary_genre"))


def adult_users(users: DataFrame) -> DataFrame:
    """Valid user rows aged 18 or more, with their age band."""
    return users.filter(F.col("age") >= ADULT_AGE).withColumn("age_band", age_band(F.col("age")))


def adult_user_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Age band of every valid adult user line."""
    return adult_users(Feeds.of(spark, folder).valid(USERS)).select(
        "line_id", "user_id", "age", "occupation_id", "age_band"
    )


def genre_band_sums(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """64-bit rating sums per (age_band, occupation_id, genre) over every rating x movie line x user line.

    Ratings meet the adult user lines first and are summed per (band,
    occupation, movie) on the map side; only those sums meet the movie lines.
    Summing before the movie join keeps the result exact because each movie
    line contributes its movie's whole sum once.
    """
    bands = adult_users(users).select("user_id", "age_band", "occupation_id")
    per_movie = (
        ratings.select("user_id", "movie_id", "rating")
        .join(bands, "user_id")
        .groupBy("age_band", "occupation_id", "movie_id")
        .agg(_sum_long("rating").alias("rating_sum"))
    )
    genres = movies.select("movie_id", primary_genre(F.col("genres")).alias("genre"))
    return (
        per_movie.join(genres, "movie_id")
        .groupBy("age_band", "occupation_id", "genre")
        .agg(F.sum("rating_sum").alias("rating_sum"))
    )


def shared_genre_band_sums(f: Feeds) -> DataFrame:
    """Rating sums per band, occupation and genre, shared by the genre score and rank reports."""
    return f.shared(
        "genre_band_sums",
        lambda: genre_band_sums(
            f.valid(RATINGS, "user_id", "movie_id", "rating"), f.valid(MOVIES, "movie_id", "genres"), f.valid(USERS, "user_id", "age", "occupation_id")
        ),
    )


def nest_genres(sums: DataFrame) -> DataFrame:
    """One row per (age_band, occupation_id) with its genres sorted by name.

    The list per group is bounded by the number of distinct genres.
    """
    return sums.groupBy("age_band", "occupation_id").agg(
        F.sort_array(F.collect_list(F.struct("genre", "rating_sum"))).alias("genres")
    )


def genre_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rating sums per adult age band, occupation and primary genre, nested per band and occupation."""
    return nest_genres(shared_genre_band_sums(Feeds.of(spark, folder)))


def genre_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Genres ranked by rating sum within each age band and occupation; ties share a rank."""
    ranked = rank_per_group(
        shared_genre_band_sums(Feeds.of(spark, folder)), ["age_band", "occupation_id"], [F.desc("rating_sum")]
    )
    return ranked.select("age_band", "occupation_id", "genre", "rating_sum", F.col("rank").cast("int"))


def _movie_genres(movie_lines: DataFrame) -> DataFrame:
    """Primary genre of each movie's latest valid line."""
    return latest_movies(movie_lines).select("movie_id", primary_genre(F.col("genres")).alias("genre"))


def genre_rating_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Number and sum of ratings per primary genre (movies described by their latest line)."""
    f = Feeds.of(spark, folder)
    per_movie = shared_rating_sums(f)
    return (
        per_movie.join(_movie_genres(f.lines("movie_lines")), "movie_id")
        .groupBy("genre")
        .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum"))
    )


def top_movies_per_genre(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """In each primary genre, the ``k`` movies with the largest rating sums, ranked 1..k."""
    f = Feeds.of(spark, folder)
    per_movie = shared_rating_sums(f).join(_movie_genres(f.lines("movie_lines")), "movie_id")
    ranked = top_k_per_group(per_movie, "genre", k, [F.desc("rating_sum"), F.asc("movie_id")])
    return ranked.select("genre", "movie_id", "rating_sum", F.col("rank").cast("int"))


def occupation_rating_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Number, sum and mean of ratings per occupation of the rating user's latest line."""
    f = Feeds.of(spark, folder)
    per_user = (
        f.valid(RATINGS, "user_id", "rating")
        .groupBy("user_id")
        .agg(F.count("*").alias("n_ratings"), _sum_long("rating").alias("rating_sum"))
    )
    users = latest_users(f.lines("user_lines")).select("user_id", "occupation_id")
    totals = (
        per_user.join(users, "user_id")
        .groupBy("occupation_id")
        .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum"))
    )
    return totals.withColumn("avg_rating", F.col("rating_sum") / F.col("n_ratings"))


def gender_genre_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Number and sum of ratings per user gender and primary genre (latest user and movie lines)."""
    f = Feeds.of(spark, folder)
    users = latest_users(f.lines("user_lines")).select("user_id", "gender")
    per_movie = (
        f.valid(RATINGS, "user_id", "movie_id", "rating")
        .join(users, "user_id")
        .groupBy("gender", "movie_id")
        .agg(F.count("*").alias("n_ratings"), _sum_long("rating").alias("rating_sum"))
    )
    return (
        per_movie.join(_movie_genres(f.lines("movie_lines")), "movie_id")
        .groupBy("gender", "genre")
        .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum"))
    )


def enrich_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Each valid rating joined to every valid movie line and user line of its ids."""
    r = ratings.select(
        F.col("line_id").alias("rating_line_id"), "user_id", "movie_id", "rating", "ts"
    )
    m = movies.select(F.col("line_id").alias("movie_line_id"), "movie_id", "title", "genres")
    u = users.select(
        F.col("line_id").alias("user_line_id"), "user_id", "gender", "age", "occupation_id", "zip_code"
    )
    return r.join(m, "movie_id").join(u, "user_id").select(
        "rating_line_id",
        "movie_line_id",
        "user_line_id",
        "user_id",
        "movie_id",
        "rating",
        "ts",
        "title",
        "genres",
        "gender",
        "age",
        "occupation_id",
        "zip_code",
    )


def ratings_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalised ratings: rating x movie line x user line, repeated lines multiplying."""
    f = Feeds.of(spark, folder)
    return enrich_ratings(f.valid(RATINGS), f.valid(MOVIES), f.valid(USERS))



# ---------------------------------------------------------------- reference SQL (DuckDB)

_SUMS = (
    "sums AS (SELECT movie_id, count(*) AS n_ratings, CAST(sum(CAST(rating AS BIGINT)) AS BIGINT) AS rating_sum "
    "FROM ratings GROUP BY movie_id)\n"
)
_GENRE = "split_part(replace(genres, '|', ' '), ' ', 1)"
_BAND = "CASE WHEN age BETWEEN 18 AND 35 THEN '18-35' WHEN age BETWEEN 36 AND 50 THEN '36-50' ELSE '50+' END"
_BAND_SUMS = f"""band_sums AS (
  SELECT {_BAND} AS age_band, u.occupation_id, {_GENRE} AS genre,
         CAST(sum(CAST(r.rating AS BIGINT)) AS BIGINT) AS rating_sum
  FROM ratings r JOIN movies m USING (movie_id) JOIN users u USING (user_id)
  WHERE u.age >= 18
  GROUP BY 1, 2, 3)
"""

TOP_MOVIES_SQL = with_feeds(ratings=RATINGS, movies=MOVIES) + ", " + _SUMS + """
, top AS (SELECT movie_id, rating_sum FROM sums ORDER BY rating_sum DESC, movie_id LIMIT 10)
SELECT t.movie_id, m.title, t.rating_sum FROM top t JOIN movies m USING (movie_id)
ORDER BY t.rating_sum DESC, t.movie_id
"""

TOP_MOVIES_MIN_RATINGS_SQL = with_feeds(ratings=RATINGS, movies=MOVIES) + ", " + _SUMS + """
, top AS (SELECT movie_id, rating_sum FROM sums WHERE n_ratings >= 40 ORDER BY rating_sum DESC, movie_id LIMIT 20)
SELECT t.movie_id, t.rating_sum, m.title FROM top t JOIN movies m USING (movie_id)
ORDER BY t.rating_sum DESC, t.movie_id
"""

MOVIES_MIN_RATINGS_SQL = with_feeds(ratings=RATINGS) + ", " + _SUMS + """
SELECT movie_id, n_ratings, rating_sum FROM sums WHERE n_ratings >= 40
"""

MOVIE_RATING_STATS_SQL = with_feeds(ratings=RATINGS) + ", " + _SUMS + """
SELECT movie_id, n_ratings, rating_sum, CAST(rating_sum AS DOUBLE) / n_ratings AS avg_rating FROM sums
"""

USER_RATING_TOTALS_SQL = with_feeds(ratings=RATINGS) + """
SELECT user_id, count(*) AS n_ratings, CAST(sum(CAST(rating AS BIGINT)) AS BIGINT) AS rating_sum,
       count(DISTINCT movie_id) AS n_movies
FROM ratings GROUP BY user_id
"""

RATING_VALUE_PROFILE_SQL = with_feeds(ratings=RATINGS) + """
SELECT rating, count(*) AS n, rating BETWEEN 1 AND 5 AS in_range FROM ratings GROUP BY rating
"""

UNTITLED_RATED_MOVIES_SQL = with_feeds(ratings=RATINGS, movies=MOVIES) + ", " + _SUMS + """
SELECT movie_id, n_ratings, rating_sum FROM sums s
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = s.movie_id)
"""

TAG_RATING_LINES_SQL = with_feeds(ratings=RATINGS) + """
SELECT line_id, line AS raw, f AS fields, is_valid FROM ratings_tagged
"""

PRIMARY_GENRES_SQL = with_feeds(movies=MOVIES) + f"""
SELECT line_id, movie_id, title, {_GENRE} AS primary_genre FROM movies
"""

ADULT_USER_AGE_BANDS_SQL = with_feeds(users=USERS) + f"""
SELECT line_id, user_id, age, occupation_id, {_BAND} AS age_band FROM users WHERE age >= 18
"""

GENRE_SCORES_SQL = with_feeds(ratings=RATINGS, movies=MOVIES, users=USERS) + ", " + _BAND_SUMS + """
SELECT age_band, occupation_id,
       list(struct_pack(genre := genre, rating_sum := rating_sum) ORDER BY genre) AS genres
FROM band_sums GROUP BY age_band, occupation_id
"""

GENRE_RANKS_SQL = with_feeds(ratings=RATINGS, movies=MOVIES, users=USERS) + ", " + _BAND_SUMS + """
SELECT age_band, occupation_id, genre, rating_sum,
       CAST(rank() OVER (PARTITION BY age_band, occupation_id ORDER BY rating_sum DESC) AS INTEGER) AS rank
FROM band_sums
"""

GENRE_RATING_TOTALS_SQL = with_feeds(ratings=RATINGS, movies=MOVIES) + f"""
SELECT {_GENRE} AS genre, count(*) AS n_ratings, CAST(sum(CAST(r.rating AS BIGINT)) AS BIGINT) AS rating_sum
FROM ratings r JOIN movies_latest m USING (movie_id) GROUP BY 1
"""

TOP_MOVIES_PER_GENRE_SQL = with_feeds(ratings=RATINGS, movies=MOVIES) + ", " + _SUMS + f"""
SELECT {_GENRE} AS genre, s.movie_id, s.rating_sum,
       CAST(row_number() OVER (PARTITION BY {_GENRE} ORDER BY s.rating_sum DESC, s.movie_id) AS INTEGER) AS rank
FROM sums s JOIN movies_latest m USING (movie_id)
QUALIFY rank <= 10
"""

OCCUPATION_RATING_TOTALS_SQL = with_feeds(ratings=RATINGS, users=USERS) + """
SELECT u.occupation_id, count(*) AS n_ratings, CAST(sum(CAST(r.rating AS BIGINT)) AS BIGINT) AS rating_sum,
       CAST(sum(CAST(r.rating AS BIGINT)) AS DOUBLE) / count(*) AS avg_rating
FROM ratings r JOIN users_latest u USING (user_id) GROUP BY u.occupation_id
"""

GENDER_GENRE_SCORES_SQL = with_feeds(ratings=RATINGS, movies=MOVIES, users=USERS) + f"""
SELECT u.gender, {_GENRE} AS genre, count(*) AS n_ratings,
       CAST(sum(CAST(r.rating AS BIGINT)) AS BIGINT) AS rating_sum
FROM ratings r JOIN movies_latest m USING (movie_id) JOIN users_latest u USING (user_id)
GROUP BY 1, 2
"""

RATINGS_ENRICHED_SQL = with_feeds(ratings=RATINGS, movies=MOVIES, users=USERS) + """
SELECT r.line_id AS rating_line_id, m.line_id AS movie_line_id, u.line_id AS user_line_id,
       r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres, u.gender, u.age, u.occupation_id, u.zip_code
FROM ratings r JOIN movies m USING (movie_id) JOIN users u USING (user_id)
"""
