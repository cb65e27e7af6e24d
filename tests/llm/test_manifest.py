"""The dataset manifest against a plain tree built in memory, on rows that the tests make up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from feedlens.llm import manifest

DOCS = "doc_id LONG, source STRING, lang STRING, n_chars INT, text STRING, tree STRING, size INT, `a.b` STRING"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict, **changed) -> str:
    row = row | changed
    return sha(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in manifest.FIELDS))


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of the tree and each leaf's proof."""
    proofs, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        tops, leaves = [], []
        for i in range(0, len(digests), 2):
            run = digests[i : i + 2]
            for j in range(len(run)):
                for n in below[i + j]:
                    proofs[n].append(("".join(run[:j]), "".join(run[j + 1 :])))
            tops.append(sha(*run))
            leaves.append([n for part in below[i : i + 2] for n in part])
        digests, below = tops, leaves
    return digests[0], proofs


def expected(rows: list[dict]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for rows in groups.values():
        rows.sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
    subtrees = [tree([leaf(r) for r in groups[name]]) for name in names]
    root, upper = tree([top for top, _ in subtrees])
    return [
        (row["doc_id"], leaf(row), top, root, [*proof, *above])
        for name, (top, proofs), above in zip(names, subtrees, upper)
        for row, proof in zip(groups[name], proofs)
    ]


def made(groups: dict[str | None, int]) -> list[dict]:
    """Made-up documents, so many per language, with missing values and repeated ids."""
    rows = []
    for lang, n in groups.items():
        for i in range(n):
            rows.append(
                {"doc_id": None if i % 29 == 3 else len(rows) - (i % 17 == 2), "source": None if i % 5 == 0 else "sé", "lang": lang, "n_chars": None if i % 7 == 0 else i}
                | {"text": [None, "", "é\n|", "x" * 5000, f"text {i}"][i % 5], "tree": "clash", "size": 1, "a.b": "dot"}
            )
    return rows


@pytest.mark.parametrize(
    "groups", [{"en": 1}, {"en": 2}, {None: 1, "de": 1, "en": 1}, {"en": 200, "de": 64, None: 65, "": 3, "fr": 1}], ids=str
)
def test_manifest_equals_a_plain_tree(spark, groups):
    rows = made(groups)
    rows += [dict(rows[0])]  # a repeated row
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = manifest.dataset_manifest(docs).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert all(r["folded"] == r["root"] for r in found)
    plain = lambda r: (r[0], *r[1:4], [tuple(step) for step in r[4]])
    assert sorted(map(plain, found), key=str) == sorted(expected(rows), key=str)


def test_altered_records_lead_elsewhere(spark):
    rows = made({"en": 70, "de": 5})
    docs = spark.createDataFrame(rows, DOCS).withColumn("arrived", F.when(F.col("doc_id") % 3 == 0, F.lit("altered")).otherwise(F.col("text")))
    found = manifest.verify_received(docs, {"text": "arrived"}).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row["verified"] == (row["doc_id"] is None or row["doc_id"] % 3 != 0) == (row["folded_root"] == row["root"])


def test_no_records_no_manifest(spark):
    assert manifest.dataset_manifest(spark.createDataFrame([], DOCS)).collect() == []
