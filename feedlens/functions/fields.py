"""Column expressions that turn one delimited text line into fields.

Splitting rule used by every feed: the line is cut left to right at each
non-overlapping occurrence of the separator (a literal string, never a
pattern), and trailing empty fields are dropped.  An empty line is a single
empty field; a line made only of separators has no field at all; a null line
has no fields (null).  Quotes, tabs and other white space are ordinary
characters.

Everything here is a built-in Spark expression, so it runs inside the JVM and
inside whole-stage code generation (a rare line that :func:`fields` handles
with an array lambda is evaluated by interpretation).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z, because $ also matches before a final line terminator.
# An integer field: optional sign and ASCII digits; the 32-bit range is
# enforced by the cast that follows.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A number field: optional sign, digits, optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


# A control character used to count trailing empty pieces of multi-character separators.
_MARKER = "\u0001"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def separator_pattern(sep: str) -> str:
    """Java regular expression that matches ``sep`` literally."""
    if re.fullmatch(r"[A-Za-z0-9 ,:;_\-]+", sep):
        return sep
    return "\\Q" + sep + "\\E"


def split_parts(line: Column | str, sep: str) -> Column:
    """Every piece between separators, trailing empty pieces kept.

    This is the raw material of the validity checks below: asking about a
    fixed number of fields does not need the trailing pieces removed, so the
    hot ingest path stays free of lambda functions.
    """
    return F.split(_col(line), separator_pattern(sep), -1)


def has_exactly(parts: Column, n: int) -> Column:
    """True when the line has exactly ``n`` fields once trailing empty ones are dropped.

    The ``n``-th piece must be non-empty and every piece after it empty.
    """
    rest = F.array_join(F.slice(parts, n + 1, F.size(parts)), "")
    return F.coalesce(
        (F.size(parts) >= n) & (F.get(parts, n - 1) != "") & (rest == ""),
        F.lit(False),
    )


def has_at_least(parts: Column, n: int) -> Column:
    """True when the line has ``n`` or more fields once trailing empty ones are dropped."""
    tail = F.array_join(F.slice(parts, n, F.size(parts)), "")
    return F.coalesce((F.size(parts) >= n) & (tail != ""), F.lit(False))


def part(parts: Column, i: int) -> Column:
    """Zero-based piece ``i``, or null when the line is shorter."""
    return F.get(parts, i)


def fields(line: Column | str, sep: str) -> Column:
    """The field array of a line: pieces with trailing empty ones dropped.

    A single-character separator is handled by stripping trailing separators
    first.  A longer one cannot be stripped from the right (``a:::`` splits
    into ``a`` and ``:``), so the line is split first and the trailing empty
    pieces are counted afterwards.
    """
    line = _col(line)
    if len(sep) == 1:
        stripped = F.regexp_replace(line, separator_pattern(sep) + "+\\z", "")
        return (
            F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, separator_pattern(sep), -1))
        )
    parts = split_parts(line, sep)
    # Trailing empty pieces are the leading markers of the pieces joined in
    # reverse order with a marker character; lines that contain the marker
    # themselves take the slower lambda over the pieces instead.
    trailing = F.length(F.regexp_extract(F.array_join(F.reverse(parts), _MARKER), "^" + _MARKER + "*", 0))
    by_marker = (
        F.when(line == "", F.array(F.lit("")))
        .when(F.array_join(parts, "") == "", F.array().cast("array<string>"))
        .otherwise(F.slice(parts, 1, F.size(parts) - trailing))
    )
    keep = F.array_max(F.transform(parts, lambda x, i: F.when(x == "", 0).otherwise(i + 1)))
    by_lambda = F.when(line == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, keep))
    return F.when(F.instr(line, _MARKER) > 0, by_lambda).otherwise(by_marker)


def field_count(line: Column | str, sep: str) -> Column:
    """Number of fields of a line (null for a null line)."""
    return F.when(_col(line).isNotNull(), F.size(fields(line, sep)))


def tokens(line: Column | str) -> Column:
    """Words of a prose line: split on the single space character, trailing empty tokens dropped."""
    return fields(line, " ")


def as_int(text: Column) -> Column:
    """32-bit integer value of a field, or null when it is not an integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def as_number(text: Column) -> Column:
    """Nearest double of a number field, or null when it is not a number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def as_exact_decimal(text: Column, precision: int = 38, scale: int = 18) -> Column:
    """Exact decimal value of a number field, for sums that must not round per row."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(f"decimal({precision},{scale})"))
