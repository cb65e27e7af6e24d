"""Data-quality reports across the delimited feeds.

Every report here is one small aggregate per feed, combined with
``unionByName``; each feed is read once per report and only counts (and, for
the invalid-value profile, the few most common failing values) leave the
executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.fields import as_int, as_number, field_count, has_at_least, has_exactly, part, split_parts
from feedlens.operators.aggregates import top_k_per_group
from feedlens.sources.feed_sql import SQL_INTEGER, SQL_NUMBER, fields_sql, with_feeds
from feedlens.sources.feeds import Feeds
from feedlens.sources.layouts import CUSTOMERS, LOCATIONS, MOVIES, QUALITY_RULES, STUDENTS, USERS, Layout


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def feed_counts(tagged: DataFrame, dataset: str) -> DataFrame:
    """One row: all lines, valid lines and rejected lines of a tagged feed."""
    counts = tagged.agg(F.count("*").alias("n_lines"), F.count_if("is_valid").alias("n_valid"))
    return counts.select(
        F.lit(dataset).alias("dataset"),
        "n_lines",
        "n_valid",
        (F.col("n_lines") - F.col("n_valid")).alias("n_rejected"),
    )


def reject_counts(spark: SparkSession, folder: str, rules: tuple[Layout, ...] = QUALITY_RULES) -> DataFrame:
    """Lines, valid lines and rejected lines of every delimited feed."""
    f = Feeds.of(spark, folder)
    return _union([feed_counts(f.tagged(rule), rule.table) for rule in rules])


def field_counts(lines: DataFrame, sep: str, dataset: str) -> DataFrame:
    """Histogram of field counts of one feed; null lines count under a null field count."""
    return (
        lines.select(field_count(F.col("line"), sep).cast("int").alias("n_fields"))
        .groupBy("n_fields")
        .agg(F.count("*").alias("n_lines"))
        .select(F.lit(dataset).alias("dataset"), "n_fields", "n_lines")
    )


def field_count_profile(spark: SparkSession, folder: str, rules: tuple[Layout, ...] = QUALITY_RULES) -> DataFrame:
    """How many lines of each feed have each field count."""
    f = Feeds.of(spark, folder)
    return _union([field_counts(f.lines(rule.table), rule.sep, rule.table) for rule in rules])


# Dimension feeds whose ids may repeat, each with the rule that makes a line usable.
DIMENSION_RULES: tuple[Layout, ...] = (CUSTOMERS, STUDENTS, LOCATIONS, MOVIES, USERS)


def repeated_ids(usable: DataFrame, layout: Layout) -> DataFrame:
    """Ids on two or more usable lines (given with their ``line``), with how many distinct line texts they have."""
    id_column = layout.fields[0]
    dataset = layout.table
    return (
        usable.groupBy(F.col(id_column).alias("id"))
        .agg(F.count("*").alias("n_lines"), F.countDistinct("line").alias("n_versions"))
        .filter(F.col("n_lines") >= 2)
        .select(F.lit(dataset).alias("dataset"), "id", "n_lines", "n_versions")
    )


def repeated_dimension_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated ids of every dimension feed."""
    f = Feeds.of(spark, folder)
    return _union([repeated_ids(f.valid_with_line(rule), rule) for rule in DIMENSION_RULES])


def invalid_values(lines: DataFrame, layout: Layout) -> DataFrame:
    """``(dataset, field, value)`` for every numeric field that fails its check on a line of the right shape.

    Lines with the wrong number of fields are left to the field count
    profile; here each such line contributes one row per failing field.
    """
    parts = split_parts(F.col("line"), layout.sep)
    shape = has_exactly(parts, layout.n_fields) if layout.exact else has_at_least(parts, layout.n_fields)
    failures = []
    for i, name in enumerate(layout.fields):
        if name in layout.ints or name in layout.numbers:
            text = part(parts, i)
            parsed = as_int(text) if name in layout.ints else as_number(text)
            failures.append(F.when(parsed.isNull(), F.struct(F.lit(name).alias("field"), text.alias("value"))))
    if not failures:
        return lines.sparkSession.createDataFrame([], "dataset STRING, field STRING, value STRING")
    flagged = lines.select(F.when(shape, F.array(*failures)).alias("_failures"))
    return (
        flagged.select(F.explode("_failures").alias("_f"))
        .filter(F.col("_f").isNotNull())
        .select(F.lit(layout.table).alias("dataset"), "_f.field", "_f.value")
    )


def invalid_value_profile(
    spark: SparkSession, folder: str, k: int = 5, rules: tuple[Layout, ...] = QUALITY_RULES
) -> DataFrame:
    """Per feed and numeric field, the ``k`` most common values that fail the field's check.

    Counts are merged map-side per value and the per-field limit is applied
    before the final shuffle, so a value repeated on millions of lines costs
    one row per partition.
    """
    f = Feeds.of(spark, folder)
    counts = (
        _union([invalid_values(f.lines(rule.table), rule) for rule in rules])
        .groupBy("dataset", "field", "value")
        .agg(F.count("*").alias("n_lines"))
    )
    ranked = top_k_per_group(counts, ["dataset", "field"], k, [F.desc("n_lines"), F.asc("value")])
    return ranked.select("dataset", "field", "value", "n_lines", F.col("rank").cast("int"))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _reject_counts_sql() -> str:
    aliases = {f"feed{i}": rule for i, rule in enumerate(QUALITY_RULES)}
    selects = [
        f"SELECT '{rule.table}' AS dataset, count(*) AS n_lines, count_if(is_valid) AS n_valid, "
        f"count(*) - count_if(is_valid) AS n_rejected FROM {alias}_tagged"
        for alias, rule in aliases.items()
    ]
    return with_feeds(**aliases) + "\nUNION ALL\n".join(selects)


def _field_count_profile_sql() -> str:
    selects = [
        f"SELECT '{rule.table}' AS dataset, CAST(len({fields_sql('line', rule.sep)}) AS INTEGER) AS n_fields, "
        f"count(*) AS n_lines FROM {rule.table} GROUP BY 2"
        for rule in QUALITY_RULES
    ]
    return "\nUNION ALL\n".join(selects)


def _repeated_dimension_ids_sql() -> str:
    aliases = {f"dim{i}": rule for i, rule in enumerate(DIMENSION_RULES)}
    selects = [
        f"SELECT '{rule.table}' AS dataset, {rule.fields[0]} AS id, count(*) AS n_lines, "
        f"count(DISTINCT line) AS n_versions FROM {alias} GROUP BY {rule.fields[0]} HAVING count(*) >= 2"
        for alias, rule in aliases.items()
    ]
    return with_feeds(**aliases) + "\nUNION ALL\n".join(selects)


REJECT_COUNTS_SQL = _reject_counts_sql()
FIELD_COUNT_PROFILE_SQL = _field_count_profile_sql()
REPEATED_DIMENSION_IDS_SQL = _repeated_dimension_ids_sql()


def _invalid_value_profile_sql() -> str:
    selects = []
    for rule in QUALITY_RULES:
        fields = fields_sql("line", rule.sep)
        count = f"len(f) = {rule.n_fields}" if rule.exact else f"len(f) >= {rule.n_fields}"
        for i, name in enumerate(rule.fields, 1):
            if name in rule.ints:
                bad = f"NOT (regexp_full_match(f[{i}], '{SQL_INTEGER}') AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL)"
            elif name in rule.numbers:
                bad = f"NOT (regexp_full_match(f[{i}], '{SQL_NUMBER}') AND TRY_CAST(f[{i}] AS DOUBLE) IS NOT NULL)"
            else:
                continue
            selects.append(
                f"SELECT '{rule.table}' AS dataset, '{name}' AS field, f[{i}] AS value "
                f"FROM (SELECT {fields} AS f FROM {rule.table} WHERE line IS NOT NULL) WHERE {count} AND {bad}"
            )
    return (
        "WITH failures AS (\n" + "\nUNION ALL\n".join(selects) + "\n),\n"
        "counts AS (SELECT dataset, field, value, count(*) AS n_lines FROM failures GROUP BY ALL)\n"
        "SELECT dataset, field, value, n_lines, CAST(row_number() OVER "
        "(PARTITION BY dataset, field ORDER BY n_lines DESC, value) AS INTEGER) AS rank\n"
        "FROM counts QUALIFY rank <= 5"
    )


INVALID_VALUE_PROFILE_SQL = _invalid_value_profile_sql()
