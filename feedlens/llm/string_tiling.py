"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item are compared once they share a seed, a run of
``LEAST_MATCH`` words.  Then the longest run of words that both have, outside of
what is marked already, is marked in both, again and again.  Equal runs are
found by Karp-Rabin hashes.  The marked share of the item shows how much of it
the document holds, in whatever order its parts stand.

Words are what lies between signs that are neither letters nor digits, and case
is ignored.  The benchmark is sent to the tasks in blocks of a bounded size, and
every block meets all documents, so neither side is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import arrays
from feedlens.llm.tables import row_keys

#: Shortest run of words that counts as a match.
LEAST_MATCH = 5
#: Share of an item's words from which a document counts as contaminated.
COVERAGE = 0.5
#: Most text of the benchmark that is sent to the tasks at a time.
BLOCK_BYTES = 16 << 20

RESULT = "doc_id LONG, item_id LONG, coverage DOUBLE, n_words INT, n_tiles INT"
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and starts of the words of a text column in lower case, and where each text starts."""
    data, offsets = arrays.text_bytes(pc.utf8_lower(column))
    hashes, starts, _ = arrays.words(data, offsets, arrays.NOT_ALPHANUMERIC)
    return hashes, starts, offsets


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` words, by their first word."""
    up, down = (np.full(len(hashes) + 1, base) for base in (_STEP, _BACK))
    up[0] = down[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(up)[:-1])])
    return (sums[length:] - sums[:-length]) * np.cumprod(down)[: len(sums) - length]


def _seeds(hashes: np.ndarray, length: int = LEAST_MATCH) -> np.ndarray:
    """Hashes of the runs of ``length`` words, by their first word."""
    count = max(len(hashes) - length + 1, 0)
    value = np.zeros(count, np.uint64)
    for k in range(length):
        value = value * _STEP + hashes[k : k + count]
    return value


def _common(a: np.ndarray, b: np.ndarray, free_a: np.ndarray, free_b: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Free runs of ``length`` words on both sides: places and hashes of those that the other side has."""
    sides = []
    for words, free in ((a, free_a), (b, free_b)):
        taken = np.concatenate([[0], np.cumsum(~free)])
        places = np.flatnonzero(taken[length:] == taken[:-length])
        sides.append((places, _runs(words, length)[places]))
    (at_a, hash_a), (at_b, hash_b) = sides
    in_a, in_b = np.isin(hash_a, hash_b), np.isin(hash_b, hash_a)
    return at_a[in_a], hash_a[in_a], at_b[in_b], hash_b[in_b]


def tile(item: np.ndarray, text: np.ndarray, least: int = LEAST_MATCH) -> tuple[int, int]:
    """Words of ``item`` that greedy tiling finds in ``text``, and the number of tiles; both are word hashes."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    longest, tiles = min(len(item), len(text)), 0
    while True:
        low, high, found = least, longest, None
        while low <= high:  # a common run has common runs of every shorter length
            length = (low + high) // 2
            match = _common(item, text, free_item, free_text, length)
            if len(match[0]):
                low, longest, found = length + 1, length, match
            else:
                high = length - 1
        if found is None:
            return int((~free_item).sum()), tiles
        places: dict[int, list[int]] = {}
        for at, value in zip(found[2].tolist(), found[3].tolist(), strict=True):
            places.setdefault(value, []).append(at)
        for at, value in zip(found[0].tolist(), found[1].tolist(), strict=True):
            if not free_item[at : at + longest].all():
                continue
            for other in places[value]:
                if free_text[other : other + longest].all():
                    free_item[at : at + longest] = free_text[other : other + longest] = False
                    tiles += 1
                    break


class Benchmark:
    """Word hashes of a block of items, and which items have each seed."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        hashes, starts, offsets = _words(pa.array(texts, pa.string()))
        self.ids = ids
        self.items = np.split(hashes, np.searchsorted(starts, offsets[1:-1])) if ids else []
        # items too short for a seed are looked up whole
        sizes = np.array([len(item) for item in self.items], np.int64)
        self.short = {n: (np.flatnonzero(sizes == n), np.array([_seeds(item, n)[0] for item in self.items if len(item) == n])) for n in set(sizes.tolist()) if 0 < n < LEAST_MATCH}
        seeds = [_seeds(item) for item in self.items]
        owner = np.repeat(np.arange(len(ids)), [len(s) for s in seeds])
        seeds = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], owner[order]
        self.mask = np.uint64((1 << max(16, int(len(seeds) * 16).bit_length())) - 1)
        self.filter = np.zeros(int(self.mask) + 1, bool)
        self.filter[self.seeds & self.mask] = True

    def sharing(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``seeds``, item) of every shared seed."""
        maybe = np.flatnonzero(self.filter[seeds & self.mask])
        first, last = (np.searchsorted(self.seeds, seeds[maybe], side) for side in ("left", "right"))
        times = last - first
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return np.repeat(maybe, times), self.owner[np.repeat(first, times) + within]


def _short_leaks(hashes: np.ndarray, starts: np.ndarray, offsets: np.ndarray, benchmark: Benchmark) -> Iterator[tuple[int, int]]:
    """(document, item) for every item of fewer than LEAST_MATCH words that the document holds as it is."""
    doc = arrays.owners(starts, offsets)
    for length, (items, values) in benchmark.short.items():
        runs = _seeds(hashes, length)
        at = np.flatnonzero(np.isin(runs, values) & (doc[: len(runs)] == doc[length - 1 :]))
        for d, value in np.unique(np.column_stack([doc[at].astype(np.uint64), runs[at]]), axis=0).tolist():
            yield from ((d, i) for i in items[values == np.uint64(value)].tolist())


def _leaks(batch: pa.RecordBatch, benchmark: Benchmark, coverage: float) -> list[tuple]:
    hashes, starts, offsets = _words(batch.column("text"))
    place, item = benchmark.sharing(_seeds(hashes))
    doc = arrays.owners(starts[place], offsets)
    inside = doc == arrays.owners(starts[place + LEAST_MATCH - 1], offsets)
    pairs = np.unique(np.column_stack([doc[inside], item[inside]]), axis=0)
    bounds = np.searchsorted(starts, offsets)
    found = []
    for d, i in pairs.tolist():
        words = benchmark.items[i]
        matched, tiles = tile(words, hashes[bounds[d] : bounds[d + 1]])
        if matched >= coverage * len(words):
            found.append((batch.column("doc_id")[d].as_py(), benchmark.ids[i], matched / len(words), len(words), tiles))
    for d, i in _short_leaks(hashes, starts, offsets, benchmark):
        found.append((batch.column("doc_id")[d].as_py(), benchmark.ids[i], 1.0, len(benchmark.items[i]), 1))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of documents and benchmark items where the document holds at least ``coverage`` of the item's words.

    Columns: doc_id, item_id, coverage, n_words of the item and n_tiles, the
    number of pieces it was found in.  A null or empty text matches nothing.  An item of fewer than
    ``LEAST_MATCH`` words must be there as it is.  Repeated documents or items give repeated rows.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    texts = docs.select("doc_id", "text")

    def against(block: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about BLOCK_BYTES
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark([r[0] for r in rows], [r[1] for r in rows]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slices(batches, "text"):
                found = _leaks(batch, shared.value, coverage)
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
                columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "coverage", "n_words", "n_tiles"])

        return texts.mapInArrow(search, RESULT)

    return reduce(DataFrame.unionByName, map(against, range(blocks)))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, with the columns they came with.  Every row is judged on its own, also where ids are missing or repeat."""
    rows, key = row_keys(docs)
    leaks = find_leaks(rows.select(F.col(key).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(key)).distinct()
    return rows.join(leaks, key, "left_anti").select(*(f"`{c}`" for c in docs.columns))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item: doc_id, item_id, coverage, n_words, n_tiles."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)
