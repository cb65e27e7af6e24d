"""Token counts under a unigram vocabulary, without building the tokens.

The best segmentation of a text is the one whose pieces have the highest sum of
scores.  An Aho-Corasick automaton lists the vocabulary matches in the order in
which they end, so one sweep can carry the best score and the number of pieces
up to every position (Viterbi's algorithm without the way back).

Ties follow the usual unigram tokenizers: a later candidate must be strictly
better, and of the matches that end together the longest is looked at first.
A character that no piece covers costs ten less than the worst piece; it counts
as its UTF-8 bytes if the vocabulary has byte pieces, else a run of such
characters is one unknown token.

Spaces are written as the vocabulary's space mark, with one in front of the
text.  When no piece continues past a space mark, the text is cut there and each
distinct word is solved once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: How much less than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Words remembered per Python worker; beyond that the memory starts afresh.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64

_CLUSTERED_SPACE = re.compile(r"  |\A | \Z")


class UnigramCounter:
    """Counts the pieces of the best segmentation."""

    def __init__(self, scores: dict[str, float], byte_pieces: bool):
        self._byte_pieces = byte_pieces
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._scores = scores
        self._cuttable = not any(SPACE in piece.lstrip(SPACE) for piece in scores)
        self._words: dict[str, tuple[int, float]] = {}
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        if scores:
            self._matcher.make_automaton()

    def _solve(self, text: str) -> tuple[int, float]:
        """Number of pieces and score of the best segmentation of a text with space marks."""
        known, unknown = self._scores, self._unknown
        best: list[float | None] = [0.0] + [None] * len(text)
        pieces = [0] * (len(text) + 1)
        loose = bytearray(len(text) + 1)  # whether the best way here ends in an unknown character
        done = 0

        def unknown_up_to(end: int) -> None:
            """Offer every uncovered character before ``end`` as an unknown one."""
            nonlocal done
            while done < end:
                char, start, done = text[done], done, done + 1
                if char in known:
                    continue
                score = best[start] + unknown
                if best[done] is None or score > best[done]:
                    best[done], loose[done] = score, 1
                    more = len(char.encode()) if self._byte_pieces else 1 - loose[start]
                    pieces[done] = pieces[start] + more

        for last, (length, score) in self._matcher.iter(text) if known else ():
            end = last + 1
            if done < last:
                unknown_up_to(last)
            start = end - length
            score += best[start]
            if best[end] is None or score > best[end]:
                best[end], pieces[end], loose[end] = score, pieces[start] + 1, 0
        unknown_up_to(len(text))
        return pieces[-1], best[-1]

    def count(self, text: str) -> tuple[int, float]:
        """Number of tokens and score of a text; an empty text has no tokens and score 0."""
        if not text:
            return 0, 0.0
        if not self._cuttable or SPACE in text or _CLUSTERED_SPACE.search(text):
            return self._solve(SPACE + text.replace(" ", SPACE))
        words, known = text.split(" "), self._words
        if len(known) >= REMEMBERED:
            known.clear()
        long = {}
        for word in set(words).difference(known):
            (known if len(word) <= LONGEST_REMEMBERED else long)[word] = self._solve(SPACE + word)
        found = [known.get(w) or long[w] for w in words] if long else list(map(known.__getitem__, words))
        return sum(n for n, _ in found), sum(s for _, s in found)


@lru_cache(maxsize=2)
def counter(model: bytes) -> UnigramCounter:
    """The counter of a sentencepiece model file, built once per process."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(pieces.get_piece_size())
    special = (pieces.is_control, pieces.is_unknown, pieces.is_byte, pieces.is_unused)
    return UnigramCounter(
        {pieces.id_to_piece(i): pieces.get_score(i) for i in ids if not any(kind(i) for kind in special)},
        byte_pieces=any(map(pieces.is_byte, ids)),
    )


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A vocabulary file in ``folder`` (default: the environment's ``TOKENIZER_DIR``), read on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_count(text: Column, model: bytes) -> Column:
    """Struct (n_tokens, score) of a text column; null counts as empty."""

    @F.arrow_udf(T.StructType().add("n_tokens", T.LongType()).add("score", T.DoubleType()))
    def best(texts: pa.Array) -> pa.Array:
        found = [counter(model).count(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.float64())],
            ["n_tokens", "score"],
        )

    return best(text)


def count_tokens(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Documents with ``n_tokens`` and ``score``; other columns stay, clashing ones are replaced."""
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_tokens", "score")]
    counted = docs.select(*others, token_count(F.col(f"`{text}`"), model).alias("_best"))
    return counted.select("*", "_best.n_tokens", "_best.score").drop("_best")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document: doc_id, n_tokens and the score of the best segmentation."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, read_model()).select("doc_id", "n_tokens", "score")
