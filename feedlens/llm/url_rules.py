"""URL filter: host and path rules, then a character language-model ratio for the rest.

The URLs that a rule accepts and those that one rejects train two character
models of variable order.  Each predicts the next character from the ones before
it: up to ``SHORT - 1`` of them always, and up to ``LONGEST - 1`` where the model has
seen those often enough, so more URLs make for longer memories.  The estimate of every
order leans on the next shorter one, so rare contexts fall back smoothly.  A URL's
score is the difference of its two log-likelihoods per character.  The cut lies between
the mean scores of the accepted and the rejected URLs, nearer to the class that
scatters less.

URLs are first written in a small alphabet (letters, one sign for digits, some
punctuation, one sign for anything else).  The table of character sequences grows with
the URLs and is joined like any other table.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

#: (host, path, verdict): a rule fits its host and all subdomains if the path starts with the rule's.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Signs of the models: letters, a digit, punctuation, anything else, start and end.
SIGNS = LOWER + "0" + "-._~%/:@?#=&+" + "*^$"
#: Length of the character sequences that are counted, and up to which they always count.
LONGEST, SHORT = 8, 4
#: Times that a model must have seen a longer context to go by it.
ENOUGH = 16
#: Weight of the next shorter context, in observations.
LEAN = 2.0


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``, replacing columns of these names."""
    address = F.coalesce(F.col(url), F.lit(""))
    rest = F.when(F.instr(address, "://") > 0, F.substring(address, F.instr(address, "://") + 3, F.length(address)))
    part = lambda group: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", group), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def _choose(rules, value) -> Column:
    """``value(rule)`` of the longest fitting rule, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        host, path, _ = rule
        fits = (F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))
        chosen = F.when(fits & F.startswith(F.col("path"), F.lit(path)), F.lit(value(rule))).otherwise(chosen)
    return chosen


def _signs() -> Column:
    """The whole URL in the models' alphabet, with start and end signs."""
    text = F.translate(F.coalesce("_url", F.lit("")), UPPER + "123456789", LOWER + "0" * 9)
    text = F.regexp_replace(text, r"[^a-z0\-._~%/:@?#=&+]", "*")
    return F.concat(F.lit("^" * (LONGEST - 1)), text, F.lit("$"))


def _sequences(signs: str) -> Column:
    """Every run of LONGEST signs; each stands for its last sign and the ones before it."""
    starts = F.sequence(F.lit(1), F.length(signs) - (LONGEST - 1))
    return F.explode(F.transform(starts, lambda i: F.substring(F.col(signs), i, F.lit(LONGEST))))


def likelihood_ratios(counts: DataFrame) -> DataFrame:
    """Log ratio of the two smoothed models for every sequence.

    ``counts`` has one row per sequence (``run``) with its occurrences in accepted
    (``allow``) and rejected (``block``) URLs.

    From the shortest to the longest, the runs of each length meet their contexts and the
    runs without their first sign.  Either has at most one partner for every sign, so no key is hot.
    """
    labels = ("allow", "block")
    chances = None
    for order in range(1, LONGEST + 1):
        runs = counts.groupBy(F.right("run", F.lit(order)).alias("run")).agg(*(F.sum(c).alias(c) for c in labels))
        runs = runs.withColumn("context", F.substring("run", 1, order - 1))
        before = runs.groupBy("context").agg(*(F.sum(c).alias(f"{c}_before") for c in labels))
        runs = runs.join(before, "context")
        if chances is None:
            runs = runs.withColumns({f"{c}_shorter": F.lit(1.0 / len(SIGNS)) for c in labels})
        else:
            shorter = chances.select(F.col("run").alias("rest"), *(F.col(f"{c}_chance").alias(f"{c}_shorter") for c in labels))
            runs = runs.withColumn("rest", F.right("run", F.lit(order - 1))).join(shorter, "rest")

        def chance(label: str, least: int = ENOUGH if order > SHORT else 0) -> Column:
            seen, shorter = F.col(f"{label}_before"), F.col(f"{label}_shorter")
            return F.when(seen >= least, (F.col(label) + LEAN * shorter) / (seen + LEAN)).otherwise(shorter)

        chances = runs.select("run", *(chance(c).alias(f"{c}_chance") for c in labels))
    return chances.select("run", (F.log("allow_chance") - F.log("block_chance")).alias("ratio"))


def judge_urls(pages: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """Pages with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rule`` is the longest fitting rule, or null; then the language models decide.
    ``score`` is the length-normalised log-likelihood difference less the cut, so
    URLs from 0 up are accepted.  A null URL has empty parts and is judged like any
    other.  Repeated rows stay; existing columns of these names are replaced.
    Without accepted or without rejected URLs the cut is 0.
    """
    others = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "score")]
    ruled = (
        with_host_and_path(pages.select(*(f"`{c}`" for c in others)), url)
        .withColumn("rule", _choose(rules, lambda r: r[0] + r[1]))
        .withColumn("_url", F.col(f"`{url}`"))
        .withColumn("_ruled", _choose(rules, lambda r: r[2]))
        .withColumn("_signs", _signs())
    )
    texts = ruled.groupBy("_signs").agg(
        F.count_if(F.col("_ruled") == "allow").alias("allow"), F.count_if(F.col("_ruled") == "block").alias("block")
    )
    texts = stored(texts.withColumn("_text", F.monotonically_increasing_id()), "urls")
    runs = texts.select("_text", "allow", "block", _sequences("_signs").alias("run"))
    counts = stored(runs.groupBy("run").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")), "runs")
    ratios = runs.select("_text", "run").join(likelihood_ratios(counts), "run").groupBy("_text").agg(F.avg("ratio").alias("_ratio"))
    scores = stored(texts.join(ratios, "_text"), "ratios")
    moment = lambda label, power: F.sum(F.col(label) * F.pow("_ratio", F.lit(power))) / F.sum(label)
    spread = lambda label: F.sqrt(F.greatest(F.col(f"{label}_2") - F.pow(f"{label}_1", F.lit(2)), F.lit(1e-12)))
    cut = scores.agg(*(moment(c, p).alias(f"{c}_{p}") for c in ("allow", "block") for p in (1, 2))).select(
        F.coalesce(
            (F.col("allow_1") * spread("block") + F.col("block_1") * spread("allow")) / (spread("allow") + spread("block")),
            F.lit(0.0),
        ).alias("_cut")
    )
    judged = ruled.join(scores.select("_signs", "_ratio"), "_signs").join(F.broadcast(cut))  # one row
    score = F.col("_ratio") - F.col("_cut")
    verdict = F.coalesce("_ruled", F.when(score >= 0, "allow").otherwise("block"))
    return judged.select(
        *(f"`{c}`" for c in others), "host", "path", "rule", verdict.alias("verdict"), score.alias("score")
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule, verdict, score."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
