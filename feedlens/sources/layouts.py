"""Layouts of the delimited feeds: separator, field names, field count and typed fields.

A layout is the whole specification of a feed line.  A line is *valid* for a
layout when it has the required number of fields (exactly, or at least, after
trailing empty fields are dropped) and every integer field holds an integer
(optional sign, ASCII digits, 32-bit range) and every number field a number
(optional sign, digits, optional fraction and exponent).  Other fields are
kept as text, verbatim.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """How one feed's lines are split and typed.

    ``exact`` layouts reject lines with more fields; the others ignore fields
    beyond ``fields``.  ``ints`` and ``numbers`` name the fields that must be
    integers and numbers; every other field stays text.
    """

    table: str
    sep: str
    fields: tuple[str, ...]
    exact: bool = True
    ints: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()

    @property
    def n_fields(self) -> int:
        return len(self.fields)

    def type_of(self, name: str) -> str:
        if name in self.ints:
            return "int"
        if name in self.numbers:
            return "double"
        return "string"

    def with_checks(self, ints: tuple[str, ...] = (), numbers: tuple[str, ...] = ()) -> Layout:
        return Layout(self.table, self.sep, self.fields, self.exact, ints, numbers)


# Separators of the feeds: a comma, a single space, or the two characters '::'.
COMMA = ","
SPACE = " "
DOUBLE_COLON = "::"

# Purchases as the ingest job keeps them: only the field count is checked, all fields stay text.
PURCHASE_TEXT = Layout("purchase_lines", COMMA, ("tran_id", "cust_id", "prod_id", "amount"))
# Purchases as the sales reports use them: cust_id must be an integer and amount a number.
PURCHASES = PURCHASE_TEXT.with_checks(ints=("cust_id",), numbers=("amount",))
TRANSACTIONS = Layout(
    "tran_lines",
    SPACE,
    ("tran_id", "prod_id", "cust_id", "amount", "item_desc"),
    ints=("tran_id", "prod_id", "cust_id"),
    numbers=("amount",),
)
MARKS = Layout(
    "mark_lines", COMMA, ("student_id", "subject", "marks", "standard"), ints=("student_id", "marks")
)
FRIENDS = Layout(
    "friend_lines", COMMA, ("user_id", "name", "age", "num_friends"), ints=("user_id", "age", "num_friends")
)
RATINGS = Layout(
    "rating_lines", DOUBLE_COLON, ("user_id", "movie_id", "rating", "ts"), ints=("user_id", "movie_id", "rating")
)
MOVIES = Layout("movie_lines", DOUBLE_COLON, ("movie_id", "title", "genres"), ints=("movie_id",))
USERS = Layout(
    "user_lines",
    DOUBLE_COLON,
    ("user_id", "gender", "age", "occupation_id", "zip_code"),
    ints=("user_id", "age", "occupation_id"),
)
# Dimension feeds: at least this many fields, extra fields ignored.
CUSTOMERS = Layout("customer_lines", COMMA, ("cust_id", "name"), exact=False, ints=("cust_id",))
STUDENTS = Layout("student_lines", COMMA, ("student_id", "name", "city"), exact=False, ints=("student_id",))
LOCATIONS = Layout(
    "location_lines", SPACE, ("cust_id", "email", "lang", "location"), exact=False, ints=("cust_id",)
)

# The rule each delimited feed is checked against in data-quality reports.
QUALITY_RULES: tuple[Layout, ...] = (
    PURCHASES,
    TRANSACTIONS,
    MARKS,
    FRIENDS,
    RATINGS,
    MOVIES,
    USERS,
    CUSTOMERS,
    LOCATIONS,
    STUDENTS,
)

# Name of the free-prose feed; it has no separator and no layout.
TEXT_TABLE = "text_lines"
