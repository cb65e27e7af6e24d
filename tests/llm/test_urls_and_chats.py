"""URL verdicts and chat perspectives on small made-up rows."""

from __future__ import annotations

import math

import pytest

from feedlens.llm import perspectives, url_rules


def judged(spark, urls):
    rows = [(i, u, "x") for i, u in enumerate(urls)]
    found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id LONG, url STRING, host STRING"))
    return {r.page_id: r for r in found.collect()}


def test_hosts_paths_and_rules(spark):
    urls = [
        "http://A.Example.ORG/en/12?x=/es/", "https://example.org/es/1", "ftp://other.org/es/1", "http://notexample.org/es/",
        "http://a.com/fr/x#y", "http://a.com/de/", "no address /de/", None, "http://x.org", "http://x.net/?u=http://b.org/", "http://org/en",
    ]
    found = judged(spark, urls)
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(len(urls))] == [
        ("a.example.org", "/en/12", "example.org/en/1"), ("example.org", "/es/1", "example.org/es/"), ("other.org", "/es/1", "org/"),
        ("notexample.org", "/es/", "org/"), ("a.com", "/fr/x", "com/fr/"), ("a.com", "/de/", "com/de/"), ("", "", None), ("", "", None),
        ("x.org", "", None), ("x.net", "/", None), ("org", "/en", "org/"),
    ]
    assert [found[i].verdict for i in range(6)] == ["block", "block", "allow", "allow", "allow", "block"]
    assert {r.verdict for r in found.values()} <= {"allow", "block"}


def test_models_follow_the_ruled_urls(spark):
    good = [f"http://garden{i}.org/flowers/rose{i}" for i in range(60)]
    bad = [f"http://casino{i}.com/de/jackpot{i}" for i in range(60)]
    found = judged(spark, [*good, *bad, "http://garden.net/flowers/rose", "http://casino.net/xx/jackpot"])
    assert (found[120].verdict, found[121].verdict) == ("allow", "block")
    assert found[120].rule is None


def test_what_follows_the_path_counts(spark):
    """Made-up URLs that differ after the question mark only."""
    good = [f"http://shop{i}.org/page?topic=roses{i}" for i in range(60)]
    bad = [f"http://shop{i}.com/de/page?topic=jackpot{i}" for i in range(60)]
    found = judged(spark, [*good, *bad, "http://shop.net/page?topic=roses", "http://shop.net/page?topic=jackpot", "topic=roses", "jackpot"])
    assert found[120].score > found[121].score
    assert found[122].score > found[123].score


def test_ratios_equal_a_plain_model(spark):
    """Chances by plain counting; one run is frequent enough for its longest context, the others are not."""
    size, enough = url_rules.LONGEST, url_rules.ENOUGH
    counts = {"^^^^^^^a": (3, 1), "^^^^^^ab": (enough, 2), "^^^^^^ac": (1, enough - 3), "abcdefgh": (0, 0), "xbcdefgh": (2, 5), "xbcdefgi": (enough, 0)}

    def chance(run, label):
        found = 1 / len(url_rules.SIGNS)
        for order in range(1, size + 1):
            tail = run[-order:]
            seen = sum(n[label] for r, n in counts.items() if r[-order:][:-1] == tail[:-1])
            if order <= url_rules.SHORT or seen >= enough:
                found = (sum(n[label] for r, n in counts.items() if r.endswith(tail)) + url_rules.LEAN * found) / (seen + url_rules.LEAN)
        return found

    rows = spark.createDataFrame([(r, *n) for r, n in counts.items()], "run STRING, allow LONG, block LONG")
    found = {r.run: r.ratio for r in url_rules.likelihood_ratios(rows).collect()}
    assert found == {r: pytest.approx(math.log(chance(r, 0) / chance(r, 1))) for r in counts}


def test_every_participant_is_the_assistant_once(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hello"), (1, 2, "bob", "Hi Ann"), (1, 3, "ann", None),
        (2, None, None, "alone"), (3, 0, "system", "nobody"),
    ]
    found = {(r.conv_id, r.perspective): r for r in perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id LONG, turn LONG, role STRING, text STRING")).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = found[1, "ann"]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=bob\nHi Ann<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [ann.text[s.start : s.end] for s in ann.loss_spans] == ["Hello<|im_end|>", "<|im_end|>"]
    assert [found[1, "bob"].text[s.start : s.end] for s in found[1, "bob"].loss_spans] == ["Hi Ann<|im_end|>"]


def test_long_dialogues_keep_their_system_turn_and_history(spark):
    turns = [(1, 0, "system", "Rules"), *((1, i, "ann" if i % 2 else "bob", f"say {i}") for i in range(1, 14))]
    found = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id LONG, turn LONG, role STRING, text STRING"), 4).collect()
    assert sorted((r.perspective, r["sample"], r.n_turns) for r in found) == [(p, s, n) for p in ("ann", "bob") for s, n in ((0, 4), (1, 8), (2, 9), (3, 7))]
    assert all(r.text.startswith("<|im_start|>system\nRules<|im_end|>\n") for r in found)
    for name, first in (("ann", 1), ("bob", 2)):
        mine = sorted((r for r in found if r.perspective == name), key=lambda r: r["sample"])
        assert "say 3<|im_end|>" in mine[1].text and "say 3<|im_end|>" not in mine[2].text
        learned = [r.text[s.start : s.end] for r in mine for s in r.loss_spans]
        assert learned == [f"say {i}<|im_end|>" for i in range(first, 14, 2)]


def test_no_turns_and_no_urls(spark):
    assert perspectives.rotate_perspectives(spark.createDataFrame([], "conv_id LONG, turn LONG, role STRING, text STRING")).collect() == []
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id LONG, url STRING")).collect() == []
