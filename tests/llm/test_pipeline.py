"""The stages of the corpus pipeline on small made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars INT, lines_removed STRING, `a.b` INT"
ITEM = "where did the old sailor hide the seven silver keys of the harbour gate"


def prose(rng: random.Random, n: int = 40) -> str:
    return " ".join(rng.choice(["river", "garden", "window", "letter", "winter", "silence", "market", "stone"]) + str(rng.randrange(500)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Labelled prose and junk, then near copies, a repeated line and benchmark leaks, some with missing or repeated ids."""
    rng, path = random.Random(9), str(tmp_path_factory.mktemp("corpus") / "tables")
    texts = [prose(rng) if i % 2 else "$$$ " + " ".join(rng.choices(["win", "cash", "###", "click"], k=40)) for i in range(200)]
    labels = [(i, i % 2, 0) for i in range(200)]
    copy = prose(rng)
    odd = [(None, copy), (None, copy + " end"), (300, prose(rng) + "\nthe same closing line stands here"), (300, prose(rng) + "\nthe same closing line stands here")]
    odd += [(None, f"{prose(rng)} {ITEM}"), (301, f"{prose(rng)} {ITEM}"), (302, None), (303, "")]
    rows = [*enumerate(texts), *odd]
    docs = [(i, t, "en", f"s{n % 3}" if n % 7 else None, None if t is None else len(t), "mine", n) for n, (i, t) in enumerate(rows)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id LONG, quality INT, toxic INT").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id LONG, text STRING").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_all_stages_keep_columns_and_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "token_ids"]
    rows = result.collect()
    texts = [r.text for r in rows if r.text]
    assert {r.lines_removed for r in rows} == {"mine"}
    assert not any("$$$" in t or ITEM in t for t in texts)
    assert sum("the same closing line" in t for t in texts) == 1
    numbers = {r["a.b"] for r in rows}
    assert numbers >= set(range(1, 200, 2)) and len(numbers & {200, 201}) == 1 and numbers >= {202, 203}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, folder, name, stage):
    none = spark.createDataFrame([], DOCS)
    left = stage(spark, none, folder)
    assert left.columns[: len(none.columns)] == none.columns and left.count() == 0
