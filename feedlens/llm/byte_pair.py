"""Byte-level BPE encoding and decoding by longest matches and adjacent-token compatibility.

A sequence of tokens is the one that the merge rules give exactly when every
pair of neighbours is: encoding the bytes of the two tokens alone returns these
two tokens.  So a piece of text is encoded from left to right by taking the
longest vocabulary match that is compatible with the token before it, and
stepping back when none is.  Matches come from an Aho-Corasick automaton over
the vocabulary, with every byte written as the Latin-1 character of the same
value; compatibility is remembered per pair.  A dead end is remembered too, so
the work grows linearly with the length of a piece.

The vocabulary file is read by the driver (a few hundred kilobytes) and sent to
the tasks; each Python worker builds its tables once.  What a task remembers of its texts
ends with the task, so that workers don't hold it while they do other work.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split pattern of the rank files, with the white space of Unicode's White_Space property.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A space next to other white space or to an end of the text.
_CLUSTERED_SPACE = re.compile(r" \s|\s |\A | \Z")
#: Pieces, words and token pairs remembered per Python worker (of each so many); beyond that the memory starts afresh.
REMEMBERED = 400_000
#: Pieces over this many characters are encoded without being remembered, so all that is remembered stays under 300 MB.
LONGEST_REMEMBERED = 32
#: Texts whose ids are held at a time before they are handed on.
TEXTS = 500


class BytePairVocabulary:
    """Tables for encoding and decoding with one rank file."""

    def __init__(self, rank_file: bytes):
        rows = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.names = {rank: str(rank) for rank in self.tokens}
        self._split = regex.compile(SPLIT_PATTERN)
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        self._pairs: dict[int, bool] = {}
        size = max(self.tokens) + 1
        self._length = [len(self.tokens.get(rank, b"")) for rank in range(size)]
        self._left, self._right = [-1] * size, [-1] * size  # the two parts that merge into a token
        self._shorter = [-1] * size  # the longest token that begins a token
        self._joined: dict[int, int] = {}
        self._matcher = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if len(token) > 1:
                parts = self._parts(token, rank)
                if len(parts) != 2:
                    continue  # no merges lead to it: it only stands for a whole piece
                self._left[rank], self._right[rank] = (self.ranks[part] for part in parts)
                self._joined[self._left[rank] << 32 | self._right[rank]] = rank
            self._matcher.add_word(token.decode("latin-1"), rank)
        for token, rank in self.ranks.items():
            shorter = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n].decode("latin-1") in self._matcher), None)
            if shorter:
                self._shorter[rank] = self.ranks[shorter]
        self._matcher.make_automaton()

    def _parts(self, data: bytes, below: int) -> list[bytes]:
        """What merging neighbours leaves of the bytes, lowest rank first, when only ranks under ``below`` merge."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge across the seam comes before the merges that made the two tokens.

        The merges next to the seam are undone, the latest first.  Two parts that
        face each other merge if their rank is lower than that of the merge just
        undone; at equal ranks the merge further left comes first.
        """
        until = len(self._length)
        while True:
            if self._joined.get(left << 32 | right, until) < until:
                return False
            made_left = left if self._left[left] >= 0 else -1
            made_right = right if self._left[right] >= 0 else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                until, left = left, self._right[left]
            else:
                until, right = right + 1, self._left[right]

    def _fits(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        known = self._pairs.get(pair)
        if known is None:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            known = self._pairs[pair] = self._compatible(left, right)
        return known

    def _encode_bytes(self, data: bytes) -> tuple[int, ...]:
        whole = self.ranks.get(data)
        if whole is not None:
            return (whole,)
        length, shorter = self._length, self._shorter
        text = data.decode("latin-1")
        path = [token for _, token in self._matcher.iter_long(text)]
        if all(map(self._fits, path, path[1:])):
            return tuple(path)  # the longest matches in a row already fit
        longest = [-1] * len(data)
        for end, token in self._matcher.iter(text):
            longest[end + 1 - length[token]] = token  # ends only grow, so the longest stays
        path = []
        dead = bytearray(len(data) + 1)
        at, token, before = 0, longest[0], -1
        while True:
            end = at + length[token]
            if not dead[end] and (before < 0 or self._fits(before, token)):
                path.append(token)
                if end == len(data):
                    return tuple(path)
                at, token, before = end, longest[end], token
                continue
            token = shorter[token]
            while token < 0:  # step back; the tokens up to here are the only valid ones, so this start is never retried
                dead[at] = 1
                token = path.pop()
                at -= length[token]
                token = shorter[token]
                before = path[-1] if path else -1

    def _encode_words(self, words: str) -> tuple[int, ...]:
        """Token ids of a text that is split by the pattern."""
        ids: list[int] = []
        for piece in self._split.findall(words):
            known = self._pieces.get(piece)
            if known is None:
                known = self._encode_bytes(piece.encode())
                if len(piece) <= LONGEST_REMEMBERED:
                    if len(self._pieces) >= REMEMBERED:
                        self._pieces.clear()
                    self._pieces[piece] = known
            ids += known
        return tuple(ids)

    def encode(self, text: str) -> Iterator[int]:
        """Token ids of a text; special tokens are ordinary text.

        The split pattern always cuts before a space that stands alone between
        two other characters, so the text is first cut there and what lies
        between, mostly single words, is remembered.
        """
        if _CLUSTERED_SPACE.search(text):
            return iter(self._encode_words(text))
        first, *rest = text.split(" ")
        known = self._words
        if len(known) >= REMEMBERED:
            known.clear()
        long = {}
        for word in set(rest).difference(known):
            into = known if len(word) <= LONGEST_REMEMBERED else long
            into[word] = self._encode_words(" " + word)
        found = (known.get(w) or long[w] for w in rest) if long else map(known.__getitem__, rest)
        return chain(self._encode_words(first), chain.from_iterable(found))

    def forget(self) -> None:
        """Drop what is remembered of texts; the tables stay."""
        for known in (self._pieces, self._words, self._pairs):
            known.clear()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> BytePairVocabulary:
    """The tables of a rank file, built once per process."""
    return BytePairVocabulary(rank_file)


def read_rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Contents of a rank file in ``folder`` (default: the environment's ``TOKENIZER_DIR``), read on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    values = np.concatenate(rows) if rows else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids of a text column; a null or empty text has none."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = vocabulary(rank_file)
        try:
            for texts in batches:
                for start in range(0, len(texts), TEXTS):
                    yield _lists([np.fromiter(tables.encode(t.as_py() or ""), np.int32) for t in texts.slice(start, TEXTS)])
        finally:
            tables.forget()

    # counts as nondeterministic so that a plan that uses the ids twice still encodes once
    return token_ids.asNondeterministic()(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that a column of token ids stands for; null gives no bytes."""

    @F.arrow_udf(T.BinaryType())
    def text_bytes(rows: pa.Array) -> pa.Array:
        tables = vocabulary(rank_file)
        return pa.array([tables.decode(r.as_py() or ()) for r in rows], pa.binary())

    return text_bytes(ids)


def encode_documents(docs: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """Documents with their ``token_ids``; every other column stays, one named ``token_ids`` is replaced."""
    return docs.withColumn("token_ids", encode(F.col(text), rank_file))


def round_trips(docs: DataFrame, rank_file: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode its ids, and return the size and digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256 (of the decoded
    bytes).  All of it happens in one step, so a worker holds the tables once and no ids travel.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = vocabulary(rank_file)
        try:
            for batch in batches:
                sizes, written, decoded = [], [], []
                for value in batch.column("text"):
                    ids = list(tables.encode(value.as_py() or ""))
                    sizes.append(len(ids))
                    written.append(sha256(",".join(map(tables.names.__getitem__, ids)).encode()).hexdigest())
                    decoded.append(sha256(tables.decode(ids)).hexdigest())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(written, pa.string()), pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        finally:
            tables.forget()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(digests, "doc_id LONG, n_tokens LONG, ids_sha256 STRING, decoded_sha256 STRING")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return the size and digests of both.  A null text counts as empty."""
    return round_trips(spark.read.parquet(f"{folder}/documents.parquet"), read_rank_file())
