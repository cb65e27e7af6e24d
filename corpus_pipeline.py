"""From raw documents to token ids: quality, repeated lines, near-duplicates, benchmark leaks, encoding.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the other tables, and returns
the documents it keeps with their columns; the last one adds ``token_ids``.  ``run`` writes every
stage's result to the cluster's shared folder and reads it back for the next.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import byte_pair, jaccard_join, line_dedup, quality, string_tiling
from feedlens.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk or toxic."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that resemble an earlier one, and documents of which nothing is left by that."""
    removed = f"removed_{uuid4().hex}"
    changed = F.size(removed) > 0
    left = line_dedup.dedupe_lines(docs, listed=removed).filter(~changed | (F.trim(F.regexp_replace("text", r"\s+", " ")) != ""))
    length = F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", length).select(*(f"`{c}`" for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return jaccard_join.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return string_tiling.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text."""
    return byte_pair.encode_documents(docs, byte_pair.read_rank_file())


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
