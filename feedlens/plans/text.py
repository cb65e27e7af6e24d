"""Word reports over the free-prose feed.

A line is split on the single space character with trailing empty tokens
dropped: an empty line is one empty token, a line of spaces has none, and
leading or doubled spaces give empty tokens, which count.  Tokens are kept
verbatim (case, punctuation and Unicode untouched).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.fields import tokens
from feedlens.operators.aggregates import top_k
from feedlens.operators.sketches import frequent_items
from feedlens.sources.feed_sql import tokens_sql
from feedlens.sources.feeds import Feeds
from feedlens.sources.layouts import TEXT_TABLE

# log2 of the buckets of the distinct-word sketch: 2^14 buckets, about 0.8% standard error.
WORDS_SKETCH_LG_K = 14
# Groups of the first merge level of the distinct-word sketch.
WORDS_MERGE_GROUPS = 1024
# Allowed error of approximate word counts, as a share of all tokens.
TOP_WORDS_ERROR = 0.001


def explode_words(text_lines: DataFrame) -> DataFrame:
    """One row per token occurrence: ``line_id``, 0-based ``pos`` and ``word``."""
    return text_lines.select("line_id", F.posexplode(tokens(F.col("line"))).alias("pos", "word")).select(
        "line_id", F.col("pos").cast("int"), "word"
    )


def words(text_lines: DataFrame) -> DataFrame:
    """One row per token occurrence, token only."""
    return text_lines.select(F.explode(tokens(F.col("line"))).alias("word"))


def count_words(text_lines: DataFrame) -> DataFrame:
    """Occurrences per distinct token; partial counts are merged map-side, so frequent words cost little."""
    return words(text_lines).groupBy("word").agg(F.count("*").alias("n"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence: line, 0-based position and token."""
    return explode_words(Feeds.of(spark, folder).lines(TEXT_TABLE))


def shared_word_counts(f: Feeds) -> DataFrame:
    """Occurrences per token, shared by the word reports."""
    return f.shared("word_counts", lambda: count_words(f.lines(TEXT_TABLE)))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct token over all lines."""
    return shared_word_counts(Feeds.of(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by code-point order, ranked 1..k."""
    counts = shared_word_counts(Feeds.of(spark, folder))
    ranked = top_k(counts, k, [F.desc("n"), F.asc("word")], rank_col="rank")
    return ranked.select("word", "n", F.col("rank").cast("int"))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct tokens (HLL sketch) and the exact number of tokens.

    Task sketches are first merged in ``WORDS_MERGE_GROUPS`` groups, so the
    final single-row merge combines that many sketches rather than one per
    input task.
    """
    tokens_per_task = words(Feeds.of(spark, folder).lines(TEXT_TABLE)).groupBy(
        (F.spark_partition_id() % WORDS_MERGE_GROUPS).alias("_bucket")
    ).agg(F.hll_sketch_agg("word", WORDS_SKETCH_LG_K).alias("_sketch"), F.count("*").alias("_n"))
    return tokens_per_task.agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("n_words_approx"),
        F.sum("_n").cast("long").alias("n_tokens"),
    )


def approx_top_words(spark: SparkSession, folder: str, k: int = 100, error: float = TOP_WORDS_ERROR) -> DataFrame:
    """Approximate ``k`` most frequent tokens with counts off by at most ``error`` of all tokens.

    Built from per-partition Misra-Gries summaries, so no task ever holds
    more than a fixed number of counters, whatever the vocabulary size.
    """
    summary = frequent_items(words(Feeds.of(spark, folder).lines(TEXT_TABLE)), "word", error, min_candidates=k)
    return top_k(summary, k, [F.desc("n_approx"), F.asc("word")])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TOKENS = f"toks AS (SELECT line_id, {tokens_sql('line')} AS w FROM text_lines WHERE line IS NOT NULL)\n"
_COUNTS = "counts AS (SELECT word, count(*) AS n FROM (SELECT unnest(w) AS word FROM toks) GROUP BY word)\n"

WORD_TOKENS_SQL = "WITH " + _TOKENS + """
SELECT line_id, CAST(unnest(range(len(w))) AS INTEGER) AS pos, unnest(w) AS word FROM toks
"""

WORD_COUNT_SQL = "WITH " + _TOKENS + ", " + _COUNTS + """
SELECT word, n FROM counts
"""

TOP_WORDS_SQL = "WITH " + _TOKENS + ", " + _COUNTS + """
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank FROM counts
QUALIFY rank <= 100
"""
