"""Personal data in texts: exact patterns first, then a span classifier trained without labels.

Numbers and addresses that follow a kind's exact pattern are always found.  Looser patterns propose more:
cards written next to each other, addresses spelled with ``[at]``, telephone numbers without a country code.
Four labelers vote on every proposal: the kind's check rules, a gazetteer of known beginnings and endings, the words around it,
and the signs next to it.  Expectation-maximisation estimates from all votes how far each labeler can
be trusted and how likely each combination of votes is right.  These likelihoods are the labels from which a naive Bayes
classifier of the spans' own features is trained; it decides about the proposals.  Those that fail the kind's checks serve as counter-examples only.

All steps are DataFrame operations.  What leaves the documents are counts: at most 81 combinations of votes and BUCKETS
features for each kind.
"""

from __future__ import annotations

import math
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
#: Exact patterns.  The first two start where a run of their signs starts or the last match ended, as any match
#: could, so that long runs are read once.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What else may be of the kind.
LOOSE = {
    "email": r"(?i)(?:\G|(?<![a-z0-9._%+-]))[a-z0-9._%+-]++(?:@| ?[\[(]at[\])] ?)[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)*+",
    "ip": r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9+])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-]{1,2}[0-9]{2,5}){2,4}(?![0-9])",
}
#: A text without this can't hold the kind.
NEEDED = {"email": r"(?i)@|[\[(]at[\])]", "ip": r"[0-9A-Fa-f][.:][0-9A-Fa-f]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"[0-9]"}
OCTETS = r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})){3}$"
#: Gazetteer: endings of mail hosts, first blocks of the public network, first digits of card issuers and dialling codes.
KNOWN = {
    "email": r"(?i)[.\])] ?(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at)$",
    "ip": r"(?i)^(?:2[0-9a-f]{3}|fe80|fd[0-9a-f]{2}):|^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-4]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-5])|00[1-9]|\(?0[1-9])",
}
#: Words before a span that speak for its kind, and those that announce another sort of number.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write to|courriel|correo)\W{0,3}$",
    "ip": r"(?i)\b(?:ip|host|server|address|client|adresse)\W{0,3}$",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\W{0,3}$",
    "phone": r"(?i)\b(?:tel|phone|call|mobile|fax|telefon|téléphone|teléfono)\W{0,3}$",
}
OTHER_NUMBERS = r"(?i)(?:\b(?:isbn|issn|version|v|order|invoice|id|no|nr|page|pages|doi|sku|serial)\W{0,3}|[$€£#=/])$"
#: Signs of context kept on either side of a span.
CONTEXT = 24
LABELERS = 4
ROUNDS = 20
#: How many votes for the right class and for each other one a labeler starts with.
TRUST, DOUBT = 4.0, 1.0
#: How likely the classifier must think a span before it counts.
SURE = 0.95
#: Features of a kind are hashed to so many weights.
BUCKETS = 256
SPANS = "array<struct<start: int, end: int, value: string, before: string, after: string>>"


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches from left to right with their places in code points and what stands around them."""
    between = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rows = F.zip_with(
        F.slice(between, 1, F.size(hits)),
        hits,
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before"), hit.alias("value")),
    )
    rows = F.zip_with(rows, F.slice(between, 2, F.size(hits)), lambda row, gap: row.withField("after", F.left(gap, F.lit(CONTEXT))))

    def append(state: Column, row: Column) -> Column:
        start = state["at"] + row["gap"]
        end = start + F.length(row["value"])
        span = F.struct(start.alias("start"), end.alias("end"), row["value"].alias("value"), row["before"].alias("before"), row["after"].alias("after"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span).cast(SPANS)).alias("spans"))

    found = F.aggregate(rows, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), append, lambda state: state["spans"])
    return F.when(F.rlike(text, F.lit(NEEDED[kind])), found).otherwise(F.array().cast(SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right; only the last 19 digits are read."""

    def weighed(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.greatest(F.least(F.length(digits), F.lit(19)), F.lit(1)))
    return F.aggregate(places, F.lit(0), lambda total, i: total + F.coalesce(weighed(i), F.lit(0))) % 10 == 0


def _follows_rules(kind: str, value: Column) -> Column:
    """The checks of a kind beyond its pattern."""
    if kind == "email":
        return F.rlike(value, F.lit(r"(?i)[.\])] ?[a-z]{2,}$"))
    if kind == "ip":
        return F.rlike(value, F.lit(OCTETS)) | F.contains(value, F.lit(":"))
    digits = _digits(value)
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    return F.length(digits).between(8, 15)


def _vote(yes: Column, no: Column) -> Column:
    """1 for the kind, -1 against it, 0 for no opinion."""
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _votes(kind: str, span: Column) -> Column:
    value, before, after = span["value"], span["before"], span["after"]
    rules = _follows_rules(kind, value)
    glued = F.rlike(before, F.lit(r"[\p{L}\p{N}_]$")) | F.rlike(after, F.lit(r"^[\p{L}\p{N}_]"))
    return F.array(
        _vote(rules, ~rules),
        _vote(F.rlike(value, F.lit(KNOWN[kind])), F.lit(kind == "card")),
        _vote(F.rlike(before, F.lit(CUES[kind])), F.rlike(before, F.lit(OTHER_NUMBERS))),
        _vote(~glued, glued),
    )


def _features(kind: str, span: Column) -> Column:
    """Buckets of the span's features: its shape, length and first digit, whether it passes its checks, and its surroundings."""
    value, digits = span["value"], _digits(span["value"])
    features = [
        F.left(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "9"), r"\p{L}+", "a"), F.lit(20)),
        F.length(digits),
        F.left(digits, F.lit(1)),
        _follows_rules(kind, value),
        F.regexp_extract(span["before"], r"(\w*)\W*$", 1),
        F.right(span["before"], F.lit(1)),
        F.left(span["after"], F.lit(1)),
    ]
    return F.array(*(F.pmod(F.xxhash64(F.lit(i), f.cast("string")), F.lit(BUCKETS)).cast("int") for i, f in enumerate(features)))


def _proposals(docs: DataFrame) -> DataFrame:
    """Add ``_exact`` and ``_more``, the spans of exact patterns and all others that loose ones propose, with votes and features."""
    content = F.coalesce("_text", F.lit(""))

    def judged(i: int, kind: str, spans: Column) -> Column:
        fields = lambda s: (F.lit(i).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
        return F.transform(spans, lambda s: F.struct(*fields(s), _votes(kind, s).alias("votes"), _features(kind, s).alias("features")))

    def exact(i: int, kind: str) -> Column:
        spans = _spans(content, kind, EXACT[kind])
        return judged(i, kind, spans if kind == "email" else F.filter(spans, lambda s: _follows_rules(kind, s["value"])))

    loose = [judged(i, kind, _spans(content, kind, LOOSE[kind])) for i, kind in enumerate(KINDS)]
    found = docs.withColumns({"_exact": F.concat(*(exact(i, kind) for i, kind in enumerate(KINDS))), "_loose": F.concat(*loose)})
    known = lambda s: F.exists("_exact", lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))
    return found.withColumn("_more", F.filter("_loose", lambda s: ~known(s))).drop("_loose")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), add)


def vote_likelihoods(votes: DataFrame) -> DataFrame:
    """How likely each combination of votes is right: kind, votes, likely.

    ``votes`` has one row per kind and combination with its number ``n``.  Expectation-maximisation, in one row
    per kind: from the likelihoods follows how often each labeler votes how on right and on wrong spans, and from that follow
    the likelihoods again.  The start is the share of votes in favour, and every labeler starts with some trust.
    """
    kinds = votes.groupBy("kind").agg(F.collect_list(F.struct("votes", "n")).alias("seen"))
    start = F.transform("seen", lambda s: F.lit(0.5) + F.aggregate(s["votes"], F.lit(0), add) / (2.0 * (LABELERS + 1)))

    def improved(likely: Column) -> Column:
        def rates(right: bool) -> Column:
            """Share of each vote of each labeler: its votes -1, 0 and 1, then the next labeler's."""
            weights = F.zip_with("seen", likely, lambda s, p: s["n"] * (p if right else 1 - p))

            def rate(cell: Column) -> Column:
                labeler, vote = F.floor(cell / 3).cast("int"), cell % 3 - 1
                cast = _total(F.zip_with("seen", weights, lambda s, w: F.when(F.get(s["votes"], labeler) == vote, w).otherwise(0.0)))
                trust = F.when(vote == (1 if right else -1), TRUST).otherwise(DOUBT)
                return (cast + trust) / (_total(weights) + (TRUST + 2 * DOUBT))

            return F.transform(F.sequence(F.lit(0), F.lit(3 * LABELERS - 1)), rate)

        share = (_total(F.zip_with("seen", likely, lambda s, p: s["n"] * p)) + 1) / (_total(F.transform("seen", lambda s: s["n"].cast("double"))) + 2)
        model = F.struct(F.log(share / (1 - share)).alias("odds"), F.zip_with(rates(True), rates(False), lambda y, n: F.log(y / n)).alias("weights"))

        def likelihoods(model: Column) -> Column:
            odds = lambda s: model["odds"] + _total(F.transform(s["votes"], lambda v, i: F.get(model["weights"], 3 * i + v + 1)))
            return F.transform("seen", lambda s: 1 / (1 + F.exp(-odds(s))))

        return F.get(F.transform(F.array(model), likelihoods), F.lit(0))  # the model is worked out once

    likely = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda p, _: improved(p))
    rows = kinds.select("kind", F.explode(F.arrays_zip("seen", likely.alias("likely"))).alias("row"))
    return rows.select("kind", "row.seen.votes", F.col("row.likely").alias("likely"))


def train_span_weights(spans: DataFrame) -> DataFrame:
    """One row with the classifier's ``weights``: for each kind its prior log odds, then one weight per feature bucket."""
    labels = vote_likelihoods(spans.groupBy("kind", "votes").agg(F.count("*").alias("n")))
    features = spans.select("kind", "votes", F.explode(F.concat(F.array(F.lit(-1)), "features")).alias("feature"))  # -1 counts the spans
    counts = features.groupBy("kind", "votes", "feature").agg(F.count("*").alias("n"))
    sums = counts.join(labels, ["kind", "votes"]).groupBy("kind", "feature")
    sums = sums.agg(F.sum(F.col("n") * F.col("likely")).alias("right"), F.sum(F.col("n") * (1 - F.col("likely"))).alias("wrong"))
    table = sums.agg(F.map_from_entries(F.collect_list(F.struct(F.col("kind") * (BUCKETS + 1) + F.col("feature") + 1, F.struct("right", "wrong")))).alias("sums"))

    def weight(i: Column) -> Column:
        smooth = lambda side: F.coalesce(F.try_element_at("sums", i)[side], F.lit(0.0)) + 1
        total = lambda side: F.coalesce(F.try_element_at("sums", i - i % (BUCKETS + 1))[side], F.lit(0.0)) + 2
        ratio = F.log(smooth("right") / smooth("wrong"))
        return F.when(i % (BUCKETS + 1) == 0, ratio).otherwise(ratio - F.log(total("right") / total("wrong")))

    return table.select(F.transform(F.sequence(F.lit(0), F.lit(len(KINDS) * (BUCKETS + 1) - 1)), weight).alias("_weights"))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents' other columns with ``personal_data``: structs of kind, start, end (code points, exclusive) and exact.

    Spans are ordered by kind, as in KINDS, and start.  ``exact`` ones follow a pattern and its checks; the others come from
    the classifier and overlap none of them.  A null text holds nothing.  Rows are judged one by one, so repeated rows and
    ids are no matter.  A column called ``personal_data`` is replaced.
    """
    kept = F.struct(F.lit(0).alias("_"), *(f"`{c}`" for c in docs.columns if c.lower() not in (text.lower(), "personal_data")))
    proposed = stored(_proposals(docs.select(kept.alias("_row"), F.col(f"`{text}`").alias("_text"))).drop("_text"), "proposals")
    spans = proposed.select(F.explode(F.concat("_exact", "_more")).alias("span")).select("span.kind", "span.votes", "span.features")
    weights = train_span_weights(spans)

    def accepted(span: Column) -> Column:
        first = span["kind"] * (BUCKETS + 1)
        odds = F.get("_weights", first) + _total(F.transform(span["features"], lambda f: F.get("_weights", first + f + 1)))
        return (span["votes"][0] > 0) & (odds > math.log(SURE / (1 - SURE)))

    def placed(spans: Column | str, exact: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(exact).alias("exact")))

    in_order = F.sort_array(F.concat(placed("_exact", True), placed(F.filter("_more", accepted), False)))
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(in_order, lambda s: s.withField("kind", F.get(kinds, s["kind"])))
    judged = proposed.join(F.broadcast(weights))  # one row
    return judged.select("_row.*", named.alias("personal_data")).drop("_")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: doc_id, the number of exact finds of each kind, their digest, and all spans as text.

    A span is written ``kind:start:end``; spans are joined by commas.
    """
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    exact = F.filter("personal_data", lambda s: s["exact"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(exact), 256).alias("base_sha256"), written(F.col("personal_data")).alias("spans"))
