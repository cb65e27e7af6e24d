"""Derived values: primary genre, age band and the text forms used by exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Age bands of adult users: 18 to 35, 36 to 50, and everything above 50.
AGE_BAND_YOUNG = "18-35"
AGE_BAND_MIDDLE = "36-50"
AGE_BAND_SENIOR = "50+"
ADULT_AGE = 18


def primary_genre(genres: Column) -> Column:
    """Genre text up to its first ``|`` or space.

    ``Film Noir|War`` gives ``Film``, ``(no genres listed)`` gives ``(no``,
    and a value that starts with a separator gives the empty string.
    """
    return F.substring_index(F.translate(genres, "|", " "), " ", 1)


def age_band(age: Column) -> Column:
    """Band of an adult age; callers keep only ages of at least 18 first."""
    return (
        F.when(age.between(18, 35), F.lit(AGE_BAND_YOUNG))
        .when(age.between(36, 50), F.lit(AGE_BAND_MIDDLE))
        .otherwise(F.lit(AGE_BAND_SENIOR))
    )


def _shortest_scientific(x: Column) -> Column:
    """``d.ddde±XX`` with the fewest significant digits that read back as ``x``."""
    candidates = [F.format_string(f"%.{p}e", x) for p in range(17)]
    return F.coalesce(*[F.when(c.try_cast("double") == x, c) for c in candidates], candidates[-1])


def with_double_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the shortest round-trip text of the double column ``source``.

    The text uses the JVM's notation: plain with at least one decimal for
    ``0.001 <= |x| < 10^7`` (``300.0``, ``12.5``), otherwise scientific with a
    capital ``E`` (``1.25E7``, ``1.0E-4``).  Spark's own cast to string follows
    the platform's ``Double.toString``, which on older JVMs is not always the
    shortest form, so the digits are chosen here from round-trip checks.  The
    work is split over separate projections so that the candidate search is
    evaluated once per row and each generated method stays small.
    """
    x = F.col(source)
    staged = df.withColumn("_dt_sci", _shortest_scientific(F.abs(x)))
    sci = F.col("_dt_sci")
    staged = staged.select(
        *df.columns,
        F.regexp_extract(sci, r"^([0-9])", 1).alias("_dt_head"),
        F.regexp_extract(sci, r"^[0-9]\.([0-9]+)e", 1).alias("_dt_tail"),
        F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).try_cast("int").alias("_dt_exp"),
    )
    head, tail, exp = F.col("_dt_head"), F.col("_dt_tail"), F.col("_dt_exp")
    digits = F.concat(head, tail)
    n = F.length(digits)
    int_len = exp + 1
    plain_big = F.concat(
        F.rpad(digits, F.greatest(n, int_len), "0").substr(F.lit(1), int_len),
        F.lit("."),
        F.when(n > int_len, digits.substr(int_len + 1, n)).otherwise(F.lit("0")),
    )
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, plain_big).otherwise(plain_small)
    scientific = F.concat(
        head, F.lit("."), F.when(tail == "", F.lit("0")).otherwise(tail), F.lit("E"), exp.cast("string")
    )
    magnitude = F.abs(x)
    body = F.when((magnitude >= 0.001) & (magnitude < 1e7), plain).otherwise(scientific)
    sign = F.when((x < 0) | (x.cast("string") == "-0.0"), F.lit("-")).otherwise(F.lit(""))
    text = (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .when(x == 0, F.concat(sign, F.lit("0.0")))
        .otherwise(F.concat(sign, body))
    )
    return staged.select(*df.columns, text.alias(target))


def tuple_text(*parts: Column) -> Column:
    """Parenthesised, comma-joined text of already rendered parts, with no spaces or quoting."""
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


# Event times outside of these Unix seconds (1970 to 2099) are taken for errors, such as milliseconds.
EARLIEST_EVENT, LATEST_EVENT = 0, 4_102_444_799


def event_seconds(text: Column, latest: int = LATEST_EVENT) -> Column:
    """Unix seconds of an event, or null when the text isn't made of digits or the time is after ``latest``.

    One time far in the future would move a stream's watermark past everything that follows.
    """
    seconds = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))
    return F.when(seconds.between(EARLIEST_EVENT, latest), seconds)
