"""Splitting, value checks and derived values on single lines."""

from __future__ import annotations

import math
import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedlens.functions.fields import as_int, as_number, field_count, fields, has_at_least, has_exactly, split_parts
from feedlens.functions.values import age_band, primary_genre, with_double_text


def _eval(spark, values, expr_of):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    return [r[0] for r in df.select(expr_of(F.col("v"))).collect()]


def _java_split(line: str | None, sep: str) -> list[str] | None:
    """Left-to-right split on a literal separator with trailing empty pieces dropped."""
    if line is None:
        return None
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


CASES = ["", ",", ",,", "a", "a,b,,", "a,,c,d", ",a", "a:::b", "a:::", "a:::::", "a::::b", "::", " x ", "a  b ", "  ", None,
         "a,b,\r", "a b \r\n", "x\u00a0y z", "ä, ö ,", "\t,\t", "a::b::\u2028",
         # Made-up lines holding the control character \u0001 next to separators.
         "a::\u0001::", "\u0001::::", "a::::\u0001b::", "\u0001", "::\u0001"]


@pytest.mark.parametrize("sep", [",", " ", "::"])
def test_fields_match_left_to_right_split(spark, sep):
    got = _eval(spark, CASES, lambda c: fields(c, sep))
    assert [None if g is None else list(g) for g in got] == [_java_split(v, sep) for v in CASES]


@pytest.mark.parametrize("sep", [",", " ", "::"])
def test_field_count_matches_fields(spark, sep):
    got = _eval(spark, CASES, lambda c: field_count(c, sep))
    assert got == [None if v is None else len(_java_split(v, sep)) for v in CASES]


@pytest.mark.parametrize("sep", [",", " ", "::"])
def test_shape_checks_agree_with_field_count(spark, sep):
    rng = random.Random(7)
    alphabet = ["a", ":", ",", " ", "", "b"]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(400)]
    for n in (2, 3, 4, 5):
        exact = _eval(spark, values, lambda c, n=n: has_exactly(split_parts(c, sep), n))
        least = _eval(spark, values, lambda c, n=n: has_at_least(split_parts(c, sep), n))
        for v, e, a in zip(values, exact, least, strict=True):
            count = len(_java_split(v, sep))
            assert e == (count == n), (v, n)
            assert a == (count >= n), (v, n)


def test_marks_layout_lines(spark, make_folder):
    from feedlens.sources.feeds import read_lines, tag
    from feedlens.sources.layouts import MARKS

    lines = ["1,Art,50,9th", "1,Art,50,9th,,", "1,,50,9th", "1,Art,50,", '1,"Art,Craft",50,9th', "",
             "1,Art,x,9th", "1,Art, 50,9th", "+1,Art,-5,9th", "1,Art,2147483648,9th", None]
    folder = make_folder(mark_lines=lines)
    tagged = tag(read_lines(spark, folder, "mark_lines"), MARKS).orderBy("line_id").collect()
    assert [r.is_valid for r in tagged] == [True, True, True, False, False, False, False, False, True, False, False]
    assert tagged[2].subject == ""
    assert (tagged[8].student_id, tagged[8].marks) == (1, -5)


def test_integer_and_number_checks(spark):
    ints = ["7", "007", "+5", "-0", "-2147483648", "2147483647", "2147483648", " 5", "5 ", "1.0", "1e3", "٣", "", "N/A"]
    assert _eval(spark, ints, as_int) == [7, 7, 5, 0, -2147483648, 2147483647, None, None, None, None, None, None, None, None]
    nums = ["12.5", "-3", "+1e3", "1.5E-2", "12,50", "$40.00", ".5", "5.", "NaN", "inf", "1.2.3", ""]
    assert _eval(spark, nums, as_number) == [12.5, -3.0, 1000.0, 0.015, None, None, None, None, None, None, None, None]


def test_primary_genre_and_age_band(spark):
    genres = ["Film Noir|War", "Drama", "(no genres listed)", "|", "|Drama", " Drama", "Sci-Fi|Crime"]
    assert _eval(spark, genres, primary_genre) == ["Film", "Drama", "(no", "", "", "", "Sci-Fi"]
    df = spark.createDataFrame([(a,) for a in (18, 35, 36, 50, 51, 79)], "age INT")
    bands = [r[0] for r in df.select(age_band(F.col("age"))).collect()]
    assert bands == ["18-35", "18-35", "36-50", "36-50", "50+", "50+"]


def _shortest_java_text(x: float) -> str:
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    t = Decimal(repr(abs(x))).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp = t.exponent + len(t.digits) - 1
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            return sign + (digits + "0" * (exp + 1))[: exp + 1] + "." + (digits[exp + 1:] or "0")
        return sign + "0." + "0" * (-exp - 1) + digits
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(exp)


def test_double_text_is_shortest_round_trip(spark):
    rng = random.Random(3)
    values = [300.0, 12.5, 1.25e7, 0.001, 1e-4, 1e23, 0.1 + 0.2, 5e-324, -0.0, 0.0, 9999999.99, 1e7,
              float("nan"), float("inf"), -float("inf")]
    values += [round(rng.uniform(-1e6, 1e6), 2) for _ in range(500)]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(500)]
    df = spark.createDataFrame([(float(v),) for v in values], "x DOUBLE")
    out = with_double_text(df, "x", "t").collect()
    assert [r.t for r in out] == [_shortest_java_text(r.x) for r in out]
    assert [r.t for r in out[:4]] == ["300.0", "12.5", "1.25E7", "0.001"]


@pytest.mark.parametrize("sep", [",", " ", "::"])
def test_fields_on_random_lines(spark, sep):
    rng = random.Random(11)
    # Made-up lines over a small alphabet that includes the separator characters
    # and the control character used internally to count trailing pieces.
    alphabet = ["a", ":", ",", " ", "", "\u0001"]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 10))) for _ in range(600)]
    got = _eval(spark, values, lambda c: fields(c, sep))
    assert [list(g) for g in got] == [_java_split(v, sep) for v in values]


def test_numbers_with_a_line_terminator_are_not_numbers(spark):
    """Made-up fields: ``$`` in a Java pattern would accept these."""
    rows = [("385\r",), ("4\n",), ("40.5\r",), ("7 ",), ("385",)]
    df = spark.createDataFrame(rows, "field STRING").select(as_int(F.col("field")), as_number(F.col("field")))
    assert [tuple(r) for r in df.collect()] == [(None, None)] * 4 + [(385, 385.0)]
