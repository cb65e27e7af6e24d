"""Ranked lexical search with Block-Max MaxScore.

The index has one row per segment of documents.  A segment holds, for every term, its postings in
compressed blocks, and for every block the highest term frequency and the shortest document in it.
These two bound the score that the block can give, whatever the rest of the corpus looks like.

A search visits the segments of a task one after the other and keeps each item's best documents so far.
Terms whose bounds together can't lift a document into that list are not essential: only documents that hold an
essential term are candidates.  The other terms are then looked up for the candidates alone, and the bound of a
block rejects candidates before the block is decompressed.  Spark merges the lists of all tasks.

A term's weight falls with the number of documents that hold it; its part in a score grows with its
frequency and falls with the document's length.  Apart from the logarithm all of it is integer arithmetic, so
scores don't depend on how documents were dealt out.

Terms are known by 64-bit hashes.  Two different terms of one search share a hash with a chance of about one in
10 ** 12 for a billion terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.arrays import NOT_ALPHANUMERIC, owners, slices, text_bytes, words
from feedlens.llm.tables import real_id, stored, texts

#: Bytes of text in a segment (one longer text makes a segment of its own), and postings in a block.
SEGMENT_BYTES, BLOCK = 16 << 20, 128
#: Bytes of text in the items that are searched for at once.
ITEM_BYTES = 8 << 20
#: Arrays of a segment.  By document: id and number of terms.  By term: hash, number of blocks, number of documents.
#: By block: postings, first and last document (by place in the segment), highest frequency, shortest length, bytes.
ARRAYS = {
    "doc_ids": np.int64, "lengths": np.int64,
    "terms": np.uint64, "term_blocks": np.uint32, "term_docs": np.uint32,
    "first": np.uint32, "last": np.uint32, "most": np.uint32, "shortest": np.uint32, "bytes": np.uint32,
    "postings": np.uint8,
}
INDEX = "n_docs LONG, n_terms LONG, " + ", ".join(f"{name} BINARY" for name in ARRAYS)


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in as few groups of seven bits as they need, one group a byte, and the bytes that each takes."""
    size = 1 + sum((values >> np.int64(bits) > 0).astype(np.int64) for bits in (7, 14, 21, 28))
    ends = np.cumsum(size)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for i in range(int(size.max(initial=0))):
        more = size > i
        group = (values[more] >> np.int64(7 * i)) & 127
        out[ends[more] - size[more] + i] = group | np.where(size[more] > i + 1, 128, 0)
    return out, size


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers behind the bytes of :func:`packed`."""
    ends = np.flatnonzero(data < 128)
    if not len(ends):
        return np.zeros(0, np.int64)
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), starts)


def _term_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text, ordered by term and text: term, text, frequency; and each text's number of terms."""
    data, offsets = text_bytes(column)
    terms, starts, _ = words(data, offsets, NOT_ALPHANUMERIC)
    text = owners(starts, offsets)
    lengths = np.bincount(text, minlength=len(column)).astype(np.int64)
    order = np.argsort(terms, kind="stable")
    terms, text = terms[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])])) if len(terms) else np.zeros(0, np.int64)
    return terms[new], text[new], np.diff(np.append(new, len(terms))), lengths


def _segment(doc_ids: list, lengths: list, terms: list, docs: list, often: list) -> pa.RecordBatch:
    doc_ids, lengths, terms, docs, often = (np.concatenate(x) for x in (doc_ids, lengths, terms, docs, often))
    order = np.argsort(terms, kind="stable")  # documents stay in order within a term
    terms, docs, often = terms[order], docs[order], often[order]
    new_term = np.concatenate([[True], terms[1:] != terms[:-1]]) if len(terms) else np.zeros(0, bool)
    term_starts = np.flatnonzero(new_term)
    term_docs = np.diff(np.append(term_starts, len(terms)))
    place = np.arange(len(terms)) - np.repeat(term_starts, term_docs)
    starts = np.flatnonzero(place % BLOCK == 0)
    sizes = np.diff(np.append(starts, len(terms)))
    data, taken = packed(np.stack([docs - np.repeat(docs[starts], sizes), often - 1], 1).ravel())
    by_block = lambda how, values: how.reduceat(values, starts) if len(starts) else values
    arrays = {
        "doc_ids": doc_ids, "lengths": lengths,
        "terms": terms[term_starts], "term_blocks": -(-term_docs // BLOCK), "term_docs": term_docs,
        "first": docs[starts], "last": docs[starts + sizes - 1],
        "most": by_block(np.maximum, often), "shortest": by_block(np.minimum, lengths[docs]),
        "bytes": by_block(np.add, taken.reshape(-1, 2).sum(1)), "postings": data,
    }
    values = [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])]
    values += [pa.array([arrays[name].astype(dtype).tobytes()], pa.binary()) for name, dtype in ARRAYS.items()]
    return pa.RecordBatch.from_arrays(values, ["n_docs", "n_terms", *ARRAYS])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n_docs, size = ([], [], [], [], []), 0, 0
    for piece in slices(batches, "text"):
        terms, docs, often, lengths = _term_counts(piece.column("text"))
        for into, values in zip(held, (piece.column("doc_id").to_numpy(), lengths, terms, docs + n_docs, often)):
            into.append(values)
        n_docs, size = n_docs + len(piece), size + piece.column("text").nbytes
        if size >= SEGMENT_BYTES:
            yield _segment(*held)
            held, n_docs, size = ([], [], [], [], []), 0, 0
    if n_docs:
        yield _segment(*held)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of all documents, one row per segment.  Store it before searching: it is read more than once.

    Terms are runs of letters and digits (ASCII) and of any other non-ASCII characters; only A-Z are lower-cased.
    A null or empty text has no terms and is found by none.
    """
    return texts(docs, doc_id, text).mapInArrow(_segments, INDEX)


class Segment:
    """One row of the index, for searches in a corpus of ``n_docs`` documents with ``n_terms`` terms."""

    def __init__(self, row: dict, n_docs: int, n_terms: int):
        arrays = {name: np.frombuffer(row[name], dtype) for name, dtype in ARRAYS.items()}
        self.doc_ids, self.terms, self.postings = arrays["doc_ids"], arrays["terms"], arrays["postings"]
        self.first, self.last = arrays["first"].astype(np.int64), arrays["last"].astype(np.int64)
        self.blocks = np.concatenate([[0], np.cumsum(arrays["term_blocks"], dtype=np.int64)])
        self.ends = np.concatenate([[0], np.cumsum(arrays["bytes"], dtype=np.int64)])
        damping = lambda length: 75 + 25 * length.astype(np.int64) * n_docs // n_terms
        self.damping = damping(arrays["lengths"])
        self.bounds = self._part(arrays["most"].astype(np.int64), damping(arrays["shortest"]))
        self.term_bounds = np.maximum.reduceat(self.bounds, self.blocks[:-1]) if len(self.terms) else self.bounds
        self.scores = np.zeros(len(self.doc_ids), np.int64)
        self._read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _part(often: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """A term's part in a score, before its weight."""
        return 1_000_000_000 * often // (1000 * often + 12 * damping)

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Place of each term in the segment, or -1."""
        at = np.searchsorted(self.terms, terms)
        return np.where(np.append(self.terms, 0)[at] == terms, at, -1) if len(self.terms) else np.full(len(terms), -1)

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decompress blocks: documents and the term's part in their scores."""
        data = [self.postings[self.ends[b] : self.ends[b + 1]] for b in blocks]
        values = unpacked(np.concatenate(data)).reshape(-1, 2)
        # a block's first posting is its first document, at distance 0
        docs = values[:, 0] + self.first[blocks][np.cumsum(values[:, 0] == 0) - 1]
        return docs, self._part(values[:, 1] + 1, self.damping[docs])

    def read_term(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self._read:
            self._read[term] = self.read(np.arange(self.blocks[term], self.blocks[term + 1]))
        return self._read[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents, by place, that score ``least`` or more, and their scores.  ``terms`` are places."""
        bounds = weights * self.term_bounds[terms]
        order = np.argsort(bounds, kind="stable")
        terms, weights, reach = terms[order], weights[order], np.cumsum(bounds[order])
        optional = int(np.searchsorted(reach, least))  # these terms alone stay below
        scores = self.scores
        scores[:] = 0
        for term, weight in zip(terms[optional:].tolist(), weights[optional:]):
            docs, part = self.read_term(term)
            scores[docs] += weight * part
        found = np.flatnonzero(scores)
        for i in reversed(range(optional)):
            found = found[scores[found] + reach[i] >= least]
            if not len(found):
                break
            start, end = self.blocks[terms[i]], self.blocks[terms[i] + 1]
            block = start + np.searchsorted(self.last[start:end], found)
            there = (block < end) & (self.first[np.minimum(block, end - 1)] <= found)
            bound = np.where(there, weights[i] * self.bounds[np.minimum(block, end - 1)], 0)
            enough = scores[found] + bound + (reach[i - 1] if i else 0) >= least
            found, block = found[enough], np.unique(block[enough & there])
            if len(block):
                docs, part = self._read.get(int(terms[i])) or self.read(block)
                scores[docs] += weights[i] * part  # others than the candidates don't matter any more
        found = found[scores[found] >= least]
        return found, scores[found]


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "text"):
        terms, item, often, _ = _term_counts(piece.column("text"))
        order = np.argsort(item, kind="stable")
        bounds = np.searchsorted(item[order], np.arange(len(piece) + 1))
        cut = lambda values: pa.array([values[order][a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), cut(terms), cut(often.astype(np.int64))], ["item_id", "terms", "often"])


def _document_counts(index: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """Number of documents that hold each of the wanted terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for terms, docs in zip(batch.column("terms"), batch.column("term_docs")):
                terms, docs = np.frombuffer(terms.as_py(), np.uint64), np.frombuffer(docs.as_py(), np.uint32)
                _, mine, there = np.intersect1d(wanted, terms, assume_unique=True, return_indices=True)
                total[mine] += docs[there]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    counts = index.select("terms", "term_docs").mapInArrow(count, "term LONG, n LONG").groupBy("term").agg(F.sum("n"))
    return {int(wanted[term]): n for term, n in counts.collect()}


def _search_for(index: DataFrame, items: list, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best documents in each task for items whose terms fit on the driver."""
    terms = [np.frombuffer(item["terms"], np.uint64) for item in items]
    wanted = np.unique(np.concatenate(terms))
    held = _document_counts(index, wanted)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(int(t), 0) + 1))) for t in wanted], np.int64)
    places = [np.searchsorted(wanted, t) for t in terms]
    weights = [weight[p] * np.frombuffer(item["often"], np.int64) for p, item in zip(places, items)]
    ids = [item["item_id"] for item in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)  # scores and documents, best first
        for batch in batches:
            for i in range(len(batch)):
                segment = Segment({name: batch.column(name)[i].as_py() for name in ARRAYS}, n_docs, n_terms)
                where = segment.places(wanted)
                for item, (place, item_weights) in enumerate(zip(places, weights)):
                    mine = (where[place] >= 0) & (item_weights > 0)
                    if not mine.any():
                        continue
                    scores, docs = best[item]
                    found, new = segment.search(where[place][mine], item_weights[mine], int(scores[k - 1]) if len(scores) == k else 1)
                    if len(found):
                        scores, docs = np.concatenate([scores, new]), np.concatenate([docs, segment.doc_ids[found]])
                        order = np.lexsort((docs, -scores))[:k]
                        best[item] = scores[order], docs[order]
        sizes = [len(scores) for scores, _ in best]
        numbers = np.repeat(np.arange(len(ids)), sizes)
        columns = [numbers, *(np.concatenate([b[i] for b in best]) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    found = index.select(*ARRAYS).mapInArrow(search, "item LONG, doc_id LONG, score LONG")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = index.sparkSession.createDataFrame(list(enumerate(ids)), "item LONG, item_id LONG")
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).join(names, "item").select("item_id", "rank", real_id("doc_id"), "score")


def search(index: DataFrame, items: DataFrame, k: int = 20, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank (from 1), doc_id, score.

    Equal scores are ordered by id, a missing id first; documents that hold none of an item's terms are left out.
    Every row of ``items`` is searched for on its own, also where ids repeat or are missing.  Items are
    searched for in blocks of about ITEM_BYTES, each in one pass over the index.
    """
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES)
    parsed = texts(items, item_id, text).mapInArrow(_item_terms, "item_id LONG, terms BINARY, often BINARY")
    parsed = stored(parsed.filter(F.length("terms") > 0).withColumn("block", F.pmod(F.xxhash64("item_id", "terms"), F.lit(max(blocks, 1)))), "items")
    found = []
    for block in range(blocks if n_terms else 0):
        rows = parsed.filter(F.col("block") == block).drop("block").collect()
        if rows:
            found.append(_search_for(index, rows, n_docs, n_terms, k))
    if not found:
        return index.sparkSession.createDataFrame([], "item_id LONG, rank INT, doc_id LONG, score LONG")
    return reduce(DataFrame.union, found).withColumn("item_id", real_id("item_id"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    index = stored(build_index(spark.read.parquet(f"{folder}/documents.parquet")), "index")
    return search(index, spark.read.parquet(f"{folder}/benchmark.parquet"))
