"""Removal of byte strings that an earlier document already has, with a logarithmic family of suffix arrays.

Every 50-byte window of a document names one of the 20-byte strings in it, its
anchor: the one with the smallest hash.  Equal windows name equal anchors, so it is
enough to index the suffixes that start at anchors, about one in fifteen.  The
windows that name the same anchor in a row form its context.

The suffixes are dealt out by anchor.  In each part they arrive in batches in the order of
documents.  A batch becomes a suffix array, ordered by a fingerprint of the context, is scanned
against the arrays that are there for documents that had the context before, and joins them;
arrays of about equal size are merged, so there are few and each suffix is merged only a
logarithmic number of times.

A context that an earlier document has is repeated as a whole.  Where a repeated string
begins or ends, two documents have the same anchor in different contexts.  The windows of
such contexts are looked up one by one, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import arrays
from feedlens.llm.tables import parts, real_id, stored, texts

#: Bytes of the shortest string that is removed, and of an anchor.
WINDOW, ANCHOR = 50, 20
#: Suffixes that form one batch of a part.
BATCH = 1 << 17
#: Text is worked on in slices that stay in the processor's caches.
SLICE = 1 << 20


def _at(sums: np.ndarray, places: np.ndarray | slice, size: int) -> np.ndarray:
    """Hashes of the strings of ``size`` bytes at some places, from the running sums of a text."""
    _, down = arrays.powers(len(sums))
    if isinstance(places, slice):
        return (sums[size:] - sums[:-size]) * down[: len(sums) - size]
    return (sums[places + size] - sums[places]) * down[places]


class Contexts:
    """The contexts of a slice of texts: first and last window, anchor and fingerprint of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        up, _ = arrays.powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(arrays.BYTE_CODES[data] * up[:-1], out=self.sums[1:])
        self.first = self.last = np.zeros(0, np.int64)
        self.anchor = self.key = np.zeros(0, np.uint64)
        if len(data) < WINDOW:
            return
        grams = _at(self.sums, slice(None), ANCHOR)
        order = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        lowest = (order & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(order), dtype=np.uint64)
        width, wanted = 1, WINDOW - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        cut = np.zeros(len(data) + 1, np.int64)  # windows that would leave their text
        np.add.at(cut, np.maximum(offsets[1:] - WINDOW + 1, offsets[:-1]), 1)
        np.add.at(cut, offsets[1:], -1)
        windows = np.flatnonzero(np.cumsum(cut)[: len(lowest)] == 0)
        if not len(windows):
            return
        named = (lowest[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero((named[1:] != named[:-1]) | (windows[1:] != windows[:-1] + 1)) + 1
        starts = np.concatenate([[0], new])
        self.first, self.last = windows[starts], windows[np.concatenate([new, [len(windows)]]) - 1]
        self.anchor = arrays.mix(grams[named[starts]])
        ends = self.windows(self.first) * np.uint64(3) + self.windows(self.last)
        self.key = arrays.mix(ends + (self.last - self.first).astype(np.uint64))

    def windows(self, places: np.ndarray) -> np.ndarray:
        return arrays.mix(_at(self.sums, places, WINDOW))


class SuffixArrays:
    """Arrays of contexts, each sorted by fingerprint, with the first document that has the context."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def first_document(self, key: np.ndarray) -> np.ndarray:
        """Smallest document in the arrays with each context, or the largest number."""
        first = np.full(len(key), np.iinfo(np.int64).max)
        for keys, docs, _ in self.levels:
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            first = np.where(keys[place] == key, np.minimum(first, docs[place]), first)
        return first

    def add(self, key: np.ndarray, doc: np.ndarray, anchor: np.ndarray) -> None:
        """Add an array; merge while the one before is not at least twice as large."""
        self.levels.append(_firsts(key, doc, anchor))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            self.merge_last()

    def merge_last(self) -> None:
        a, b = self.levels.pop(), self.levels.pop()
        self.levels.append(_firsts(*(np.concatenate([y, x]) for x, y in zip(a, b, strict=True))))


def _firsts(key: np.ndarray, doc: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per context, sorted; entries of equal contexts come in the order of documents."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.zeros(0, bool)
    return key[new], doc[order][new], anchor[order][new]


def _deal_contexts(n_parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text", 4 * SLICE):
            found = []
            for piece in arrays.slices(iter([batch]), "text", SLICE):
                data, offsets = arrays.text_bytes(piece.column("text"))
                contexts = Contexts(data, offsets)
                doc = piece.column("doc_id").to_numpy()[arrays.owners(contexts.first, offsets)]
                found.append((doc, contexts.anchor, contexts.key))
            doc, anchor, key = (np.concatenate(x) for x in zip(*found, strict=True))
            part = ((anchor >> np.uint64(20)) % np.uint64(n_parts)).astype(np.int32)
            yield arrays.pack_by(part, {"doc": doc, "anchor": anchor, "key": key})

    return deal


def _by_document(n_parts: int, doc: np.ndarray, **columns: np.ndarray) -> pa.Table:
    part = (arrays.mix(doc.view(np.uint64)) % np.uint64(n_parts)).astype(np.int32)
    return pa.Table.from_batches([arrays.pack_by(part, {"doc": doc} | columns)])


def _find_repeats(n_parts: int):
    """Contexts that an earlier document has (``open`` 0), and those whose windows have to be looked up (1)."""

    def find(table: pa.Table) -> pa.Table:
        doc, anchor, key = (arrays.unpack(table.column(c), k) for c, k in (("doc", np.int64), ("anchor", np.uint64), ("key", np.uint64)))
        order = np.argsort(doc, kind="stable")
        doc, anchor, key = doc[order], anchor[order], key[order]
        index, repeated = SuffixArrays(), np.zeros(len(doc), bool)
        for start in range(0, len(doc), BATCH):
            batch = slice(start, start + BATCH)
            index.add(key[batch], doc[batch], anchor[batch])
            repeated[batch] = index.first_document(key[batch]) < doc[batch]
        while len(index.levels) > 1:
            index.merge_last()
        keys, docs, anchors = index.levels[0] if index.levels else (key, doc, anchor)
        order = np.argsort(anchors, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], anchors[order][1:] != anchors[order][:-1]])) if len(order) else order
        lengths = np.diff(np.concatenate([starts, [len(order)]]))
        split = np.minimum.reduceat(docs[order], starts) < np.maximum.reduceat(docs[order], starts) if len(order) else starts > 0
        open_ = order[np.repeat(split, lengths)]
        return _by_document(
            n_parts,
            np.concatenate([doc[repeated], docs[open_]]),
            key=np.concatenate([key[repeated], keys[open_]]),
            open=np.repeat(np.array([0, 1], np.int8), [repeated.sum(), len(open_)]),
        )

    return find


def _per_document(names: tuple[str, ...]):
    """One row per document with its keys: those of kind 0 in the first column, those of kind 1 in the second."""

    def gather(table: pa.Table) -> pa.Table:
        doc, key = arrays.unpack(table.column("doc"), np.int64), arrays.unpack(table.column("key"), np.uint64)
        kind = arrays.unpack(table.column("open"), np.int8) if "open" in table.column_names else np.zeros(len(doc), np.int8)
        ids = np.unique(doc)
        columns = [pa.array(ids)]
        for k in range(len(names)):
            own, keys = doc[kind == k], key[kind == k]
            order = np.lexsort((keys, own))
            bounds = np.concatenate([np.searchsorted(own[order], ids), [len(own)]])
            columns.append(arrays.binary_column(keys[order], bounds))
        return pa.table(columns, ["doc_id", *names])

    return gather


def _members(keys: np.ndarray, sought: pa.Scalar) -> np.ndarray:
    return np.isin(keys, np.frombuffer(sought.as_py() or b"", np.uint64))


def _contexts_of(row: int, batch: pa.RecordBatch) -> tuple[np.ndarray, Contexts]:
    data, offsets = arrays.text_bytes(batch.column("text").slice(row, 1))
    return data, Contexts(data, offsets)


def _open_windows(contexts: Contexts, sought: pa.Scalar) -> np.ndarray:
    """Places of all windows in the contexts with the sought keys."""
    chosen = _members(contexts.key, sought)
    first, length = contexts.first[chosen], (contexts.last - contexts.first)[chosen] + 1
    return np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())


def _deal_windows(n_parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            docs, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for row, sought in enumerate(batch.column("open")):
                _, contexts = _contexts_of(row, batch)
                keys.append(np.unique(contexts.windows(_open_windows(contexts, sought))))
                docs.append(np.full(len(keys[-1]), batch.column("doc_id")[row].as_py()))
            key = np.concatenate(keys)
            part = ((key >> np.uint64(20)) % np.uint64(n_parts)).astype(np.int32)
            yield arrays.pack_by(part, {"doc": np.concatenate(docs), "key": key})

    return deal


def _repeated_windows(n_parts: int):
    def find(table: pa.Table) -> pa.Table:
        doc, key = arrays.unpack(table.column("doc"), np.int64), arrays.unpack(table.column("key"), np.uint64)
        order = np.lexsort((doc, key))
        doc, key = doc[order], key[order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else order
        first = np.repeat(doc[starts], np.diff(np.concatenate([starts, [len(key)]])))
        return _by_document(n_parts, doc[doc > first], key=key[doc > first])

    return find


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text"):
        rows = []
        for row in range(len(batch)):
            whole, windows = batch.column("repeated")[row], batch.column("windows")[row]
            if not whole.as_py() and not windows.as_py():
                text = (batch.column("text")[row].as_py() or "").encode()
                rows.append((len(text), 0, 0, text))
                continue
            data, contexts = _contexts_of(row, batch)
            change = np.zeros(len(data) + 1, np.int64)
            covered = _members(contexts.key, whole)
            np.add.at(change, contexts.first[covered], 1)
            np.add.at(change, contexts.last[covered] + WINDOW, -1)
            places = _open_windows(contexts, batch.column("open")[row])
            places = places[_members(contexts.windows(places), windows)]
            np.add.at(change, places, 1)
            np.add.at(change, places + WINDOW, -1)
            gone = np.cumsum(change)[:-1] > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every text without the bytes of strings of ``WINDOW`` bytes that also start in a document with a smaller id.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept, the
    remaining bytes.  Strings are judged on the whole input, never on what is left.  A null
    text is empty; other columns are ignored.  Ids are expected to be unique.
    """
    n_parts, docs = parts(docs.sparkSession), texts(docs)
    packed = "part INT, doc BINARY, key BINARY"
    found = (
        docs.mapInArrow(_deal_contexts(n_parts), "part INT, doc BINARY, anchor BINARY, key BINARY")
        .groupBy("part")
        .applyInArrow(_find_repeats(n_parts), packed + ", open BINARY")
        .groupBy("part")
        .applyInArrow(_per_document(("repeated", "open")), "doc_id LONG, repeated BINARY, open BINARY")
    )
    joined = docs.join(stored(found, "repeats"), "doc_id", "left")
    windows = (
        joined.mapInArrow(_deal_windows(n_parts), packed)
        .groupBy("part")
        .applyInArrow(_repeated_windows(n_parts), packed)
        .groupBy("part")
        .applyInArrow(_per_document(("windows",)), "doc_id LONG, windows BINARY")
    )
    return joined.join(windows, "doc_id", "left").mapInArrow(
        _remove, "doc_id LONG, n_bytes LONG, n_removed LONG, n_spans LONG, kept BINARY"
    ).withColumn("doc_id", real_id("doc_id"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is repeated in every document: doc_id, n_bytes, n_removed, n_spans and the digest of the kept bytes."""
    result = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
