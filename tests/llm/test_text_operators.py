"""Corpus operators against plain brute-force versions, on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
import tiktoken
import tokenizers

from feedlens.llm import arrays, byte_pair, curve_neighbours, jaccard_join, line_dedup, quality, repeated_strings, string_tiling, token_counts

DOCS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, part INT"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TIKTOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "\n\n", "word", "a b c d", "é" * 70, "x" * 3000, "<|endoftext|> 🙂\t\x1c\x85 　end", " two  spaces \n"]


def sentence(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("lorem ipsum dolor sit amet elit sed do tempor magna aliqua ut enim quis nisi Été".split()) + str(rng.randrange(30)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: unrelated ones, exact and edited copies, shared passages and odd cases."""
    rng = random.Random(3)
    base = [sentence(rng, rng.randrange(20, 200)) for _ in range(40)]
    passage = " ".join(sentence(rng, 30))
    made = []
    for words in base:
        made.append("\n".join(" ".join(words[i : i + 12]) for i in range(0, len(words), 12)))
        for _ in range(rng.randrange(4)):
            edited = [w if rng.random() > 0.01 else "edit" + str(rng.randrange(99)) for w in words]
            made.append("\n".join(" ".join(edited[i : i + 12]) for i in range(0, len(words), 12)))
        if rng.random() < 0.4:
            made.append(f"{' '.join(sentence(rng, 15))}\n{passage}\n{' '.join(sentence(rng, 9))}")
    rng.shuffle(made)
    return [*made, *ODD_TEXTS, *made[:5]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", len(t or ""), i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def shingle_set(text: str | None) -> frozenset:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = by_id(jaccard_join.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group) - 20
    kept = jaccard_join.keep_first(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group)


def test_one_of_each_group_stays_where_ids_are_missing_or_repeat(spark):
    rng = random.Random(9)
    a, b, c, d = (" ".join(sentence(rng, 30)) for _ in range(4))
    rows = [(None, a), (4, a), (5, a), (1, b), (1, b), (2, b), (None, c), (1, d), (7, None), (7, None)]
    kept = jaccard_join.keep_first(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(None, a), (1, b), (None, c), (1, d), (7, None), (7, None)]))


def test_region_join_links_through_others():
    """A chain: neighbours link, ends don't."""
    sets = [set(range(i * 5, i * 5 + 100)) for i in range(12)] + [set(range(500, 600))]
    value = np.concatenate([sorted(s) for s in sets]).astype(np.uint64)
    group = jaccard_join.join_region(np.full(13, 100), np.arange(14) * 100, value)
    assert group.tolist() == [0] * 12 + [12]


def test_large_regions_are_cut_without_losing_links(spark):
    """Made-up sets: edited copies of one set, a chain that leads away from it, and sets that share shingles but don't link."""
    rng = random.Random(4)
    base = list(range(1, 101))
    sets = [set(base) - set(rng.sample(base, rng.randrange(25))) for _ in range(150)]
    sets += [set(range(i * 8, i * 8 + 100)) for i in range(1, 40)] + [set(rng.sample(range(1, 400), 100)) for _ in range(50)]
    rng.shuffle(sets)
    value = [np.array(sorted(s), np.uint64) for s in sets]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert jaccard_join.join_region(np.array([len(s) for s in sets]), np.cumsum([0, *map(len, sets)]), np.concatenate(value)).tolist() == group
    members = spark.createDataFrame([(i, len(s), v.tobytes(), 0) for i, (s, v) in enumerate(zip(sets, value, strict=True))], "doc_id LONG, size INT, shingles BINARY, region LONG")
    for region_docs in (20, 500):
        found = {r.doc_id: r.component_id for r in jaccard_join.link_regions(members, region_docs).collect()}
        assert found == {i: g for i, g in enumerate(group) if i != g}


def test_repeated_strings_match_all_windows(docs, texts):
    seen: set[bytes] = set()
    expected = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(windows)
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    found = {i: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for i, r in by_id(repeated_strings.remove_repeats(docs)).items()}
    assert found == expected
    assert sum(e[1] for e in expected.values()) > 10_000


def test_suffix_arrays_merge_geometrically():
    index, rng = repeated_strings.SuffixArrays(), np.random.default_rng(1)
    for i in range(33):
        index.add(rng.integers(0, 1 << 60, 100).astype(np.uint64), np.full(100, i), np.zeros(100, np.uint64))
    sizes = [len(level[0]) for level in index.levels]
    assert sum(sizes) == 3300
    assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:], strict=False))


def test_line_dedup_matches_all_pairs(docs, texts):
    earlier: list[frozenset] = []
    expected = {}
    for i, text in enumerate(texts):
        gone = []
        for k, line in enumerate((text or "").split("\n")):
            words = frozenset(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), line)))
            if words:
                if any(100 * len(words & e) >= 80 * len(words | e) for e in earlier):
                    gone.append(k)
                earlier.append(words)
        kept = None if text is None else "\n".join(t for k, t in enumerate(text.split("\n")) if k not in gone)
        expected[i] = (kept, gone)
    found = line_dedup.dedupe_lines(docs)
    assert found.columns == [*docs.columns, "lines_removed"]
    assert {i: (r.text, r.lines_removed) for i, r in by_id(found).items()} == expected


def test_short_lines_are_removed_too(spark):
    rows = [(1, "All rights reserved.\none two three four\nno"), (2, "x y\nall  RIGHTS reserved.\n\none two three four five"), (3, "no no no no no no\n\nx z")]
    found = by_id(line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id LONG, text STRING")))
    assert {i: r.lines_removed for i, r in found.items()} == {1: [], 2: [1, 3], 3: [0]}
    assert found[3].text == "\nx z"


def test_lines_are_compared_with_all_that_share_a_word(spark, monkeypatch):
    """Many lines of one template, for which the likeliest earlier line is often not alike."""
    monkeypatch.setattr(line_dedup, "CELL", 20)
    rng = random.Random(6)
    lines = [" ".join([*(f"w{k}" for k in range(10)), *(f"v{rng.randrange(40)}" for _ in range(rng.randrange(1, 5)))]) for _ in range(300)]
    sets = [frozenset(t.split()) for t in lines]
    expected = {i for i, a in enumerate(sets) if any(100 * len(a & b) >= 80 * len(a | b) for b in sets[:i])}
    found = line_dedup.dedupe_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id LONG, text STRING")).collect()
    assert {r.doc_id for r in found if r.lines_removed} == expected
    assert 20 < len(expected) < 290


def test_only_lines_that_can_match_are_dealt_to_cells(spark):
    members = spark.createDataFrame([(1, 0, 7, False), (2, 3, 7, True), (2, 4, 7, False), (3, 0, 7, False), (1, 0, 8, True), (4, 0, 8, False)], "doc_id LONG, line INT, word LONG, asks BOOLEAN")
    sets = members.select("doc_id", "line").distinct().selectExpr("*", "array(1L) AS words")
    dealt = line_dedup._deal_cells(members, spark.createDataFrame([], "doc_id LONG, line INT"), sets)
    assert sorted(map(tuple, dealt.select("word", "doc_id", "line", "asks").collect())) == [(7, 1, 0, False), (7, 2, 3, True)]


@pytest.mark.parametrize("group", [20_000, 1_000])
def test_lines_of_one_template_take_little_memory(monkeypatch, group):
    monkeypatch.setattr(line_dedup, "GROUP", group, raising=False)
    docs = pa.record_batch({"doc_id": np.arange(4000), "text": [f"one two three four five six seven eight nine no{i}" for i in range(4000)]})
    rarity = SimpleNamespace(value=np.ones(line_dedup.BUCKETS, np.uint32))
    dealt = pa.Table.from_batches(line_dedup._deal_lines(1, rarity)(iter([docs])))
    tracemalloc.start()
    found = line_dedup._join_part(dealt)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(found.filter(pc.field("kind") == line_dedup.PAIR)["doc_id"].to_pylist())) > 3900
    assert peak < 20_000_000  # all pairs would take ten times that


def test_split_bytes_come_back_in_order():
    part, values = np.array([3, 1, 3, 0, 3, 1]), np.array([-(1 << 63), 5, 300, -1, 1 << 40, 7])
    packed = arrays.pack_by(part, {"doc": values, "line": values.astype(np.int32)}, {"doc", "line"})
    expected = values[np.argsort(part, kind="stable")]
    for some, first in ((packed, 0), (packed.slice(1), 1)):
        assert arrays.unpack(some.column("doc"), np.int64, split=True).tolist() == expected[first:].tolist()
        assert arrays.unpack(some.column("line"), np.int32, split=True).tolist() == expected[first:].astype(np.int32).tolist()


def test_first_words_of_lines_move_in_few_bytes():
    rng = random.Random(4)
    lines = [" ".join(f"w{rng.randrange(1 << 20)}" for _ in range(30)) for _ in range(3000)]
    docs = pa.record_batch({"doc_id": np.arange(3000) * 5, "text": lines})
    dealt = pa.Table.from_batches(line_dedup._deal_lines(64, SimpleNamespace(value=np.ones(line_dedup.BUCKETS, np.uint32)))(iter([docs])))
    words = dealt.filter(dealt.column("word").is_valid())
    n = len(arrays.unpack(words.column("word"), np.uint32))
    moved = sum(len(pa.compress(v, "lz4_raw", asbytes=True)) for c in words.column_names[1:] for v in words.column(c).to_pylist())
    assert n >= 7 * 2900
    assert moved < 32 * n


def test_long_lines_that_share_few_words_are_not_asked_for():
    lines = [" ".join([*(f"shared{k}" for k in range(20)), *(f"own{i}x{k}" for k in range(180))]) for i in range(40)]
    docs = pa.record_batch({"doc_id": np.arange(40), "text": lines})
    dealt = pa.Table.from_batches(line_dedup._deal_lines(1, SimpleNamespace(value=np.ones(line_dedup.BUCKETS, np.uint32)))(iter([docs])))
    assert line_dedup._join_part(dealt).filter(pc.field("kind") == line_dedup.ASK).num_rows < 4


def test_byte_pair_ids_and_round_trip(docs, texts):
    raw = byte_pair.read_rank_file()
    known = byte_pair.vocabulary(raw)
    reference = tiktoken.Encoding("reference", pat_str=TIKTOKEN_PATTERN, mergeable_ranks=known.ranks, special_tokens={})
    encoded = byte_pair.encode_documents(docs, raw)
    for i, row in by_id(encoded.withColumn("back", byte_pair.decode(encoded.token_ids, raw))).items():
        assert row.token_ids == reference.encode_ordinary(texts[i] or "")
        assert bytes(row.back) == (texts[i] or "").encode()
    rng = random.Random(5)
    for _ in range(500):
        text = "".join(rng.choice("abtheing 🙂éß\n\t'sréll12%") for _ in range(80))
        assert list(known.encode(text)) == reference.encode_ordinary(text)


def test_round_trips_digest_ids_and_bytes(docs, texts):
    raw = byte_pair.read_rank_file()
    known = byte_pair.vocabulary(raw)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for i, row in by_id(byte_pair.round_trips(docs, raw)).items():
        ids = list(known.encode(texts[i] or ""))
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(",".join(map(str, ids)).encode()))
        assert row.decoded_sha256 == digest((texts[i] or "").encode())


def test_encoder_memory_is_bounded(monkeypatch):
    """Made-up words that never repeat don't pile up in what the encoder remembers."""
    monkeypatch.setattr(byte_pair, "REMEMBERED", 10_000)
    tables = byte_pair.BytePairVocabulary(byte_pair.read_rank_file())
    rng = random.Random(1)
    tracemalloc.start()
    for _ in range(40):
        for _ in tables.encode(" ".join("".join(rng.choices("étaoinshr", k=14)) for _ in range(1000))):
            pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert max(map(len, (tables._words, tables._pieces, tables._pairs))) <= byte_pair.REMEMBERED + 1000
    assert peak < byte_pair.REMEMBERED * 750


def test_encoder_remembers_texts_only_during_a_task(spark):
    """A worker that has encoded texts holds only the tables afterwards."""
    raw = byte_pair.read_rank_file()
    rows = spark.createDataFrame([(i, f"word{i} and  more") for i in range(1200)], "doc_id LONG, text STRING").coalesce(1)
    ids = byte_pair.encode_documents(rows, raw).collect()
    assert [r.token_ids for r in ids] == [list(byte_pair.vocabulary(raw).encode(r.text)) for r in ids]

    def remembered(batches):
        for _ in batches:
            tables = byte_pair.vocabulary(raw)
            yield pa.RecordBatch.from_arrays([pa.array([len(tables._words) + len(tables._pieces) + len(tables._pairs)])], ["n"])

    assert {r.n for r in rows.mapInArrow(remembered, "n LONG").collect()} == {0}


def test_features_of_many_texts_take_little_memory():
    """Features are made for a bounded amount of text at a time."""
    text = pa.array(["some words of a text " * 50] * 8_000)  # 8 MB
    batch = pa.RecordBatch.from_arrays([pa.array([1] * len(text)), text, pa.array(["en"] * len(text)), pa.array(["web"] * len(text)), pa.array([1050] * len(text))], ["good", "text", "lang", "source", "n_chars"])
    next(quality._sample_features(iter([batch])))  # builds what a process keeps
    tracemalloc.start()
    rows = sum(map(len, quality._sample_features(iter([batch]))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(text)
    assert peak < 100_000_000


def test_token_counts_match_the_unigram_tokenizer(docs, texts):
    raw = token_counts.read_model()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=raw)
    vocabulary = [(f"\0{i}" if pieces.is_control(i) else pieces.id_to_piece(i), pieces.get_score(i)) for i in range(pieces.get_piece_size())]
    reference = tokenizers.Tokenizer(tokenizers.models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    for i, row in by_id(token_counts.count_tokens(docs, raw)).items():
        text = texts[i]
        assert row.n_tokens == (len(reference.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


def test_unigram_ties_prefer_the_longer_last_piece():
    counter = token_counts.UnigramCounter({"▁": -1.0, "a": -1.0, "aa": -2.0, "aaa": -3.0}, byte_pieces=False)
    assert counter.count("aaa") == (2, -4.0)
    assert counter.count("a??a")[0] == 4  # a run of unknown characters is one token


def test_tiling_finds_reordered_passages(spark):
    rng = random.Random(8)
    items = [sentence(rng, 40) for _ in range(6)]
    filler = lambda: " ".join(sentence(rng, 60))
    rows = [
        (1, f"{filler()} {' '.join(items[0])} {filler()}"),
        (2, f"{' '.join(items[1][20:]).upper()} {filler()} {', '.join(items[1][:20])}"),
        (3, f"{filler()} {' '.join(items[2][:12])} {filler()}"),
        (4, None),
        (5, filler()),
    ]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (10, "a b")], "item_id LONG, text STRING")
    found = {(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in string_tiling.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 0, 1.0, 1), (2, 1, 1.0, 2)}
    assert {r.doc_id for r in string_tiling.drop_leaks(docs, benchmark).collect()} == {3, 4, 5}


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    seen = labels.filter("doc_id % 4 != 0")
    scored = quality.score_documents(docs, quality.fit_quality(docs, seen)).join(labels.filter("doc_id % 4 = 0"), "doc_id").collect()
    right = [(r.chance >= quality.CUT) == (r.quality == 1 and r.toxic == 0) for r in scored]
    assert np.mean(right) > 0.85
    assert quality.fit_quality(docs, labels.limit(0)) is None
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()


def test_every_other_document_teaches(spark):
    """A metadata view that knows two languages labels made-up documents; the text view learns the words of all it labelled."""
    names = pa.RecordBatch.from_pydict({"lang": ["aa", "bb"], "source": ["s", "s"], "n_chars": [1, 1]})
    place = np.full(quality.SIZES[1], 3)
    place[quality.metadata_features(names)[1][:2]] = [1, 2]
    metadata = quality.View(place, np.array([0.0, 9.0, -9.0, 0.0]))
    unsure = quality.View(np.full(quality.SIZES[0], 1), np.zeros(2))
    rows = [(None, f"garden word{i}", lang, "s", 12) for i in range(100) for lang in ("aa", "bb", "bb", "cc", None)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG").repartition(3)
    text, nothing = quality.taught_counts(docs, [unsure, metadata])
    owner, words = quality.text_features(pa.array(["garden"]))
    assert text[:, -1].tolist() == text[:, words[0]].tolist() == [200, 100]
    assert not nothing.any() and quality.log_odds(nothing) is None
    assert quality.log_odds(text)[words[0]] == 0  # it is in every document, good or bad


def test_neighbours_reach_recall_and_skip_unsound_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 16)).astype(float)
    vectors[7] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    unsound = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0])]
    found = curve_neighbours.nearest(spark.createDataFrame(rows + unsound, "vec_id LONG, embedding ARRAY<DOUBLE>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 2000, 50):
        score = unit @ unit[query]
        score[query] = -2
        mine = [r for r in found if r.query_id == query]
        assert [r["rank"] for r in sorted(mine, key=lambda r: -r.score)] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in mine], score[[r.vec_id for r in mine]])
        hits += len({r.vec_id for r in mine} & set(np.argsort(-score)[:5].tolist()))
    assert hits >= 0.9 * 5 * 40
    assert len(found) == 5 * 40
    assert [r.vec_id for r in found if r.query_id == 50 and r["rank"] == 1] == [7]


@pytest.mark.parametrize("n, alike", [(1, False), (3, False), (6, False), (12, False), (12, True), (200, True)])
def test_small_tables_and_equal_vectors_give_full_lists(spark, n, alike):
    rng = np.random.default_rng(n)
    rows = [(i, [1.0, 2.0, 3.0] if alike and i % 4 else rng.normal(size=3).tolist()) for i in range(n)]
    found = curve_neighbours.nearest(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")).collect()
    queries = range(0, n, curve_neighbours.QUERY_EVERY)
    assert sorted((r.query_id, r["rank"]) for r in found) == [(q, i) for q in queries for i in range(1, min(5, n - 1) + 1)]
    if n <= 12:
        cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
        best = sorted(range(1, n), key=lambda i: (-round(cosine(rows[0][1], rows[i][1]), 12), i))[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == best


def test_neighbours_of_every_length(spark, monkeypatch):
    rng = np.random.default_rng(4)
    sizes = [8] * 60 + [9] + [3] * 55
    rows = [(i, rng.normal(size=n).tolist()) for i, n in enumerate(sizes)]
    embeddings = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")
    for tile in (curve_neighbours.TILE, 50):  # few vectors of a length are compared directly, many by curves
        monkeypatch.setattr(curve_neighbours, "TILE", tile)
        found = curve_neighbours.nearest(embeddings).collect()
        assert {r.query_id for r in found} == {0, 50, 100}
        assert all(sizes[r.query_id] == sizes[r.vec_id] for r in found)
        if tile > 50:
            unit = np.array([v for _, v in rows[61:]])
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            best = np.argsort(-(unit @ unit[100 - 61]))[1:6] + 61
            assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 100] == best.tolist()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (
        jaccard_join.near_duplicates(none), repeated_strings.remove_repeats(none), line_dedup.dedupe_lines(none),
        token_counts.count_tokens(none, token_counts.read_model()), byte_pair.encode_documents(none, byte_pair.read_rank_file()),
        string_tiling.find_leaks(none, spark.createDataFrame([], "item_id LONG, text STRING")),
        curve_neighbours.nearest(spark.createDataFrame([], "vec_id LONG, embedding ARRAY<FLOAT>")),
    ):
        assert result.count() == 0


def test_digest_query_columns(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    for row in byte_pair.token_round_trip(spark, sf0001).collect():
        assert row.decoded_sha256 == hashlib.sha256(docs[row.doc_id].encode()).hexdigest()


def test_filters_judge_rows_with_odd_ids_on_their_own(spark):
    """Made-up rows: ids that are missing or repeat, columns with clashing and dotted names."""
    item = "the quick brown fox jumps over the lazy dog near the river bank"
    rows = [(None, f"start {item} end"), (None, "harmless words about gardens"), (3, item), (3, "another harmless text of words"), (4, "say cheese now")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id LONG, text STRING, `a.b` STRING")
    kept = string_tiling.drop_leaks(docs, spark.createDataFrame([(1, item), (2, "Cheese"), (3, None)], "item_id LONG, text STRING"))
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {rows[1][1], rows[3][1]}


def test_short_items_are_found_as_they_are(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "Two, three!"), (3, "two one three"), (4, "two"), (5, "three")], "doc_id LONG, text STRING")
    items = spark.createDataFrame([(1, "two three"), (2, "four"), (3, "..."), (4, "Two  Three")], "item_id LONG, text STRING")
    found = string_tiling.find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.n_words) for r in found) == [(d, i, 1.0, 2) for d in (1, 2) for i in (1, 4)]


def test_lines_of_rows_with_odd_ids(spark):
    """Made-up rows that share an id: a line goes from the row that repeats it only."""
    rows = [(1, "first line of the first text\nshared words stand in this line"), (2, "shared words stand in this line\nleft one"), (2, "only here\nleft two"), (None, "no id\nleft three")]
    kept = line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted(
        [("1", rows[0][1]), ("2", "left one"), ("2", rows[2][1]), ("None", rows[3][1])]
    )


def test_texts_of_very_many_lines(spark):
    many = [f"line number {i // 2} of them" for i in range(80_000)]
    rows = [(1, "\n".join(many)), (2, "\n" * 3_000_000 + "line number 5 of them\nthe end")]
    kept = by_id(line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id LONG, text STRING")))
    assert len(kept[1].lines_removed) >= 40_000 and kept[1].text.startswith(many[0])
    assert kept[2].lines_removed == [3_000_000] and kept[2].text == "\n" * 3_000_000 + "the end"
