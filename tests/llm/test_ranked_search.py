"""Ranked search against scoring every document, on texts that the tests make up."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm import ranked_search
from feedlens.llm.tables import NO_ID

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def score_all(docs: list[tuple], item: str | None) -> list[tuple[int, int | None]]:
    """(score, doc_id) of every document that scores above 0."""
    held = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    total = sum(sum(c.values()) for _, c in held)
    scores = []
    for doc_id, counts in held:
        damping = 75 + 25 * sum(counts.values()) * len(held) // total
        score = 0
        for term in terms(item):
            weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * sum(term in c for _, c in held) + 1)))
            score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * damping))
        if score > 0:
            scores.append((score, doc_id))
    return scores


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Made-up documents over few words, so that many score alike, with missing and repeated rows."""
    rng = random.Random(5)
    pool = [f"w{int(rng.paretovariate(0.6))}" for _ in range(400)] + ["Été", "ÉTÉ", "X-ray", "a_b", "日本"]
    texts = [" ".join(rng.choices(pool, k=rng.randrange(1, 60))) for _ in range(300)]
    texts += [None, "", " .,- ", "x" * 100_000, "w1 " * 5000, texts[0], texts[0]]
    return [(None if i == 7 else i, text) for i, text in enumerate(texts)] + [(3, texts[3]), (3, texts[3])]


def test_best_documents_equal_scoring_all(spark, corpus):
    items = [(i, " ".join(terms(corpus[i * 9][1])[:25])) for i in range(12)] + [(None, "w1 w2 W2"), (1, "été w3"), (20, None), (21, "nowhere"), (22, "w1")]
    docs = spark.createDataFrame([(*row, "clash") for row in corpus], "doc_id LONG, text STRING, terms STRING").repartition(4)
    found = ranked_search.search(ranked_search.build_index(docs), spark.createDataFrame(items, "item_id LONG, text STRING"), k=7)
    expected = []
    for item_id, text in items:
        best = sorted(score_all(corpus, text), key=lambda s: (-s[0], NO_ID if s[1] is None else s[1]))[:7]
        expected += [(item_id, rank, doc_id, score) for rank, (score, doc_id) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_pruning_loses_no_document(monkeypatch, corpus):
    """Small blocks and every threshold: exactly the documents that reach it are found."""
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(corpus))), "text": [text for _, text in corpus]})
    (row,) = pa.Table.from_batches(ranked_search._segments(iter([batch]))).to_pylist()
    rng = np.random.default_rng(2)
    for _ in range(20):
        segment = ranked_search.Segment(row, row["n_docs"], row["n_terms"])
        wanted = np.sort(rng.choice(len(segment.terms), 6, replace=False))
        weights = rng.integers(1, 4000, 6)
        every, scores = segment.search(wanted, weights, 1)
        for least in (1, *rng.choice(scores, 3), scores.max(), scores.max() + 1):
            fresh = ranked_search.Segment(row, row["n_docs"], row["n_terms"])
            found, reached = fresh.search(wanted, weights, int(least))
            assert found.tolist() == every[scores >= least].tolist() and reached.tolist() == scores[scores >= least].tolist()


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**21, 2**28 - 1, 2**28, 2**32 - 1])
    assert ranked_search.unpacked(ranked_search.packed(values)[0]).tolist() == values.tolist()
    assert ranked_search.unpacked(ranked_search.packed(values[:0])[0]).tolist() == []


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_find(spark, docs, items):
    index = ranked_search.build_index(spark.createDataFrame(docs, "doc_id LONG, text STRING"))
    assert ranked_search.search(index, spark.createDataFrame(items, "item_id LONG, text STRING")).collect() == []
