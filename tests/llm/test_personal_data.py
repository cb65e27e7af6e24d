"""Personal data: exact patterns against plain searches, and what the trained classifier adds.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from feedlens.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def exact_spans(text: str | None) -> list[tuple]:
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if holds(k, m[0])]


def card(rng: random.Random, right: bool = True) -> str:
    """A made-up number of 16 digits whose check digit is right or wrong."""
    start = "4" + "".join(rng.choices("0123456789", k=14))
    last = next(str(d) for d in range(10) if holds("card", start + str(d)))
    return start + (last if right else str((int(last) + 1) % 10))


def found(spark, texts: list, **more) -> list:
    rows = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id LONG, text STRING, `a.b` STRING").repartition(3)
    return [r["personal_data"] for r in sorted(personal_data.find_personal_data(rows).collect(), key=lambda r: r["doc_id"])]


def test_exact_spans_equal_a_plain_search(spark):
    rng = random.Random(8)
    signs = ["a", "b.", "@", "@x.yz", "1", "12", "255", "256", ".", ".0007", "+", "+1", " ", "-", "(", ")", "é", "🙂", "_", "1.2.3.4", card(rng), card(rng, False)]
    texts = ["".join(rng.choices(signs, k=rng.randrange(1, 40))) for _ in range(600)]
    texts += [None, "", "a@b@c.de.fg_h@i.jk", "x" * 60_000 + " a@b.c", "1." * 9000, "a@b" + ".c" * 20_000, "7" * 50_000 + " 4 4", "x@y.zz " * 2000]
    for text, spans in zip(texts, found(spark, texts), strict=True):
        assert [(s["kind"], s["start"], s["end"]) for s in spans if s["exact"]] == exact_spans(text)
        assert spans == sorted(spans, key=lambda s: (personal_data.KINDS.index(s["kind"]), s["start"]))


def test_classifier_finds_cards_side_by_side(spark):
    """Two cards with one space between them break the exact pattern; numbers with wrong check digits are left alone."""
    rng = random.Random(4)
    texts = [f"paid by {card(rng)} today" for _ in range(60)] + [f"number {rng.randrange(10**15, 4 * 10**15)} of the list" for _ in range(60)]
    wrong = [f"paid by {card(rng, False)} today" for _ in range(30)]
    pairs = [f"paid by {card(rng)} {card(rng)} today" for _ in range(20)]
    spans = found(spark, [*texts, *wrong, *pairs])
    assert all([(s["start"], s["end"], s["exact"]) for s in row] == [(8, 24, False), (25, 41, False)] for row in spans[-20:])
    assert not any(spans[120:150])


@pytest.mark.parametrize("texts", [[], [None], ["nothing here"]])
def test_nothing_to_learn_from(spark, texts):
    assert found(spark, texts) == [[] for _ in texts]
