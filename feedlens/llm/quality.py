"""Document quality by co-training a text classifier and a metadata classifier.

Two classifiers see different sides of a document: its words and the shape of its
text, or its metadata (language, source and length).  Both first learn from labelled
documents.  In every round each labels the other documents that it is sure about, and
the other classifier learns from them.  The scores of both, calibrated on labelled
documents kept aside, are combined into the chance that a document is good.

Weights for labelled documents are fitted on the driver, on a bounded sample of them
(``LABELLED``, chosen by a hash of the id).  All other documents can teach: tasks count
how often each feature occurs in documents taken for good and for bad, and only these
counts, a fixed number, reach the driver.  Scoring covers every document and its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import arrays
from feedlens.llm.tables import row_keys, stored

#: Most labelled documents that the classifiers are fitted on.
LABELLED = 16_000
ROUNDS = 3
#: A view labels a document for the other only from this calibrated chance up (or down from its complement).
SURE = 0.98
#: Documents that are less likely to be good than this are rejected.
CUT = 0.5
#: Hashed words, then the bins of the shape features.
WORDS, BINS = 1 << 20, 12
#: Least labelled documents a word must occur in.
LEAST_DOCUMENTS = 4
#: Standard deviations by which a feature's share of good documents must differ from the average.
SURPRISE = 5.0
#: Bytes of text whose features are held at a time.
SLICE_BYTES = 1 << 20
_SHAPES = 7
_ASCII = np.arange(256)
_KINDS = [
    (_ASCII >= 65) & (_ASCII <= 90),  # upper case
    (_ASCII >= 48) & (_ASCII <= 57),  # digits
    arrays.NOT_ALPHANUMERIC & ~arrays.WHITE_SPACE,  # punctuation
    np.isin(_ASCII, [ord(c) for c in "|#$%&*!~^=<>{}[]\\"]),  # signs that are rare in prose
    _ASCII == 10,  # lines
]


@dataclass
class Features:
    """Sparse 0/1 features: ``ids`` of document i are those between ``bounds[i]`` and ``bounds[i + 1]``."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, owner: np.ndarray, ids: np.ndarray, documents: int) -> Features:
        pairs = np.unique(owner.astype(np.int64) << 32 | ids.astype(np.int64))
        return cls((pairs & 0xFFFFFFFF).astype(np.int64), np.searchsorted(pairs, np.arange(documents + 1) << 32))

    def take(self, rows: np.ndarray) -> Features:
        parts = [self.ids[self.bounds[r] : self.bounds[r + 1]] for r in rows]
        lengths = [len(p) for p in parts]
        return Features(np.concatenate(parts) if parts else self.ids[:0], np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0.0], np.cumsum(weights[self.ids])])
        return running[self.bounds[1:]] - running[self.bounds[:-1]]


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) pairs of the text view; words come first, then one bin per shape feature."""
    data, offsets = arrays.text_bytes(column)
    hashes, starts, _ = arrays.words(data, offsets, arrays.NOT_ALPHANUMERIC)
    length = np.diff(offsets)
    owner, ids = [arrays.owners(starts, offsets)], [(hashes % np.uint64(WORDS)).astype(np.int64)]
    rates = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) / np.maximum(length, 1) for kind in _KINDS]
    rates.append(np.bincount(owner[0], minlength=len(length)) / np.maximum(length, 1))
    again = (hashes[1:] == hashes[:-1]) & (owner[0][1:] == owner[0][:-1])
    rates.append(np.bincount(owner[0][1:][again], minlength=len(length)) / np.maximum(np.bincount(owner[0], minlength=len(length)), 1))
    for k, rate in enumerate(rates):
        owner.append(np.arange(len(length)))
        ids.append(WORDS + k * BINS + np.clip(np.log2(rate * 1024 + 1), 0, BINS - 1).astype(np.int64))
    return np.concatenate(owner), np.concatenate(ids)


def metadata_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) pairs of the metadata view: language, source, length and language with length."""
    size = [int(np.log2((n or 0) + 1) * 2) if (n or 0) >= 0 else -1 for n in batch.column("n_chars").to_pylist()]
    lang, source = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
    names = [f"{k}{v}" for k, values in (("l", lang), ("s", source), ("n", size), ("b", zip(lang, size, strict=True))) for v in values]
    data = pa.array([n.encode() for n in names], pa.binary())
    hashes, _, _ = arrays.words(*arrays.text_bytes(data), np.zeros(256, bool))
    return np.tile(np.arange(len(batch)), 4), (hashes % np.uint64(WORDS)).astype(np.int64)


@dataclass
class View:
    """A logistic model over selected features, and what the other view's labels say about all features.

    ``place`` has the place of each feature's weight, 0 for the rest.  ``odds`` has each feature's log odds
    to occur in good documents by the other view's labels, 0 where nothing is known; a document has their mean.
    """

    place: np.ndarray
    weights: np.ndarray
    odds: np.ndarray | None = None
    scale: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0, 0.0]))

    def columns(self, features: Features) -> np.ndarray:
        fitted = features.sums(self.weights[self.place]) + self.weights[0]
        taught = np.zeros(len(fitted))
        if self.odds is not None:
            taught = features.sums(self.odds) / np.maximum(features.sums((self.odds != 0).astype(float)), 1)
        return np.column_stack([fitted, taught, np.ones(len(fitted))])

    def logit(self, features: Features) -> np.ndarray:
        return self.columns(features) @ self.scale


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _descend(columns: np.ndarray, good: np.ndarray, penalty: float = 1e-4, steps: int = 50) -> np.ndarray:
    """Weights of a logistic model over few dense columns, by Newton's method."""
    w = np.zeros(columns.shape[1])
    for _ in range(steps):
        p = _sigmoid(columns @ w)
        gradient = columns.T @ (p - good) / len(good) + penalty * w
        curve = (columns * (p * (1 - p))[:, None]).T @ columns / len(good) + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_view(features: Features, good: np.ndarray, size: int, penalty: float = 2e-4, steps: int = 250) -> View:
    """Fit on the features that tell the classes apart by more than chance, by gradient descent with a pace per weight (Adam)."""
    owner = np.repeat(np.arange(len(good)), np.diff(features.bounds))
    seen = np.bincount(features.ids, minlength=size)
    with_good = np.bincount(features.ids, weights=good[owner], minlength=size)
    rate = good.mean()
    surprise = np.abs(with_good - seen * rate) / np.sqrt(np.maximum(seen * rate * (1 - rate), 1e-9))
    chosen = np.flatnonzero((seen >= LEAST_DOCUMENTS) & (surprise > SURPRISE))
    place = np.zeros(size, np.int32)
    place[chosen] = np.arange(1, len(chosen) + 1)
    kept = place[features.ids] > 0
    ids, owner = place[features.ids][kept], owner[kept]
    weights, mean, square = np.zeros((3, len(chosen) + 1))
    for step in range(1, steps + 1):
        logits = np.bincount(owner, weights=weights[ids], minlength=len(good)) + weights[0]
        miss = _sigmoid(logits) - good
        gradient = np.bincount(ids, weights=miss[owner], minlength=len(weights)) / len(good) + penalty * weights
        gradient[0] = miss.mean()
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient**2 - square)
        weights -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights_of = View(place, weights)
    weights_of.weights = np.concatenate([weights, [0.0]])
    weights_of.place = np.where(place > 0, place, len(weights)).astype(np.int32)
    return weights_of


def calibrate(view: View, features: Features, good: np.ndarray) -> View:
    """Scale a view's logits to the chances seen on documents it was not fitted on."""
    columns, used = view.columns(features), np.array([True, view.odds is not None, True])
    view.scale = np.zeros(3)
    while True:
        found = _descend(columns[:, used], good)
        if (found[:-1] >= 0).all():
            view.scale[used] = found
            return view
        used[np.flatnonzero(used)[found[:-1].argmin()]] = False  # evidence that points the wrong way is left out


@dataclass
class QualityModel:
    text: View
    metadata: View
    blend: np.ndarray

    def chance(self, text: Features, metadata: Features) -> np.ndarray:
        """Chance of every document to be good."""
        return _sigmoid(np.column_stack([self.text.logit(text), self.metadata.logit(metadata), np.ones(len(text.bounds) - 1)]) @ self.blend)


#: Features of the text view and of the metadata view.
SIZES = (WORDS + _SHAPES * BINS, WORDS)


def _both_sides(batch: pa.RecordBatch) -> list[Features]:
    return [Features.of(*found, len(batch)) for found in (text_features(batch.column("text")), metadata_features(batch))]


def taught_counts(docs: DataFrame, views: list[View]) -> list[np.ndarray]:
    """What each view learns from the other's labels on all of ``docs``.

    For either view, one row each for bad and good documents: how many of them have each feature,
    and last how many there are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(views)  # a fixed number of weights
    starts = np.cumsum([0, *(size + 1 for size in SIZES)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, starts[-1]), np.int64)
        for batch in arrays.slices(batches, "text", SLICE_BYTES):
            sides = _both_sides(batch)
            for learner, teacher in ((0, 1), (1, 0)):
                chance = _sigmoid(shared.value[teacher].logit(sides[teacher]))
                owner = np.repeat(np.arange(len(batch)), np.diff(sides[learner].bounds))
                for label, sure in enumerate((chance <= 1 - SURE, chance >= SURE)):
                    found = np.bincount(sides[learner].ids[sure[owner]], minlength=SIZES[learner] + 1)
                    found[-1] = sure.sum()
                    seen[label, starts[learner] : starts[learner + 1]] += found
        features = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(features), *map(pa.array, seen[:, features])], ["feature", "bad", "good"])

    counts = docs.mapInArrow(count, "feature LONG, bad LONG, good LONG").groupBy("feature").agg(F.sum("bad"), F.sum("good")).toArrow()
    sums = np.zeros((2, starts[-1]), np.int64)
    feature, *found = (column.to_numpy() for column in counts.columns)
    sums[:, feature] = found
    return [sums[:, start:end] for start, end in zip(starts, starts[1:], strict=False)]


def log_odds(counts: np.ndarray) -> np.ndarray | None:
    """Log odds of every feature that tells good from bad by more than chance; None if one kind is missing."""
    bad, good = counts[:, -1]
    if not bad or not good:
        return None
    with_bad, with_good = counts[:, :-1]
    seen, rate = with_bad + with_good, good / (bad + good)
    surprise = np.abs(with_good - seen * rate) / np.sqrt(np.maximum(seen * rate * (1 - rate), 1e-9))
    odds = np.log((with_good + 1) / (good + 2)) - np.log((with_bad + 1) / (bad + 2))
    return np.where((seen >= LEAST_DOCUMENTS) & (surprise > SURPRISE), odds, 0.0)


def co_train(sides: list[Features], good: np.ndarray, others: DataFrame) -> QualityModel:
    """Fit both views on labelled documents (``good`` is 1 or 0) and let them teach each other on the ``others``."""
    aside = np.arange(0, len(good), 5)
    known = np.delete(np.arange(len(good)), aside)
    target, kept = good[known].astype(float), good[aside].astype(float)
    held = [features.take(aside) for features in sides]
    views = [calibrate(fit_view(f.take(known), target, size), h, kept) for f, h, size in zip(sides, held, SIZES, strict=True)]
    for _ in range(ROUNDS - 1):
        for view, features, counts in zip(views, held, taught_counts(others, views), strict=True):
            view.odds = log_odds(counts)
            calibrate(view, features, kept)
    logits = [view.logit(features) for view, features in zip(views, held, strict=True)]
    return QualityModel(*views, _descend(np.column_stack([*logits, np.ones(len(aside))]), kept))


def _inputs() -> list[Column]:
    """What both views read of a document."""
    return [F.col("text"), F.col("lang"), F.col("source"), F.col("n_chars").cast("long").alias("n_chars")]


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text", SLICE_BYTES):
        columns = [batch.column("good"), *(arrays.binary_column(f.ids.astype(np.int32), f.bounds) for f in _both_sides(batch))]
        yield pa.RecordBatch.from_arrays(columns, ["good", "text", "metadata"])


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on documents labelled with ``quality`` and ``toxic``; a good one has quality 1 and is not toxic.

    Labels with a null are ignored.  Documents outside the labelled sample, those without an id among them,
    teach through the labels that the classifiers give them.  Without documents of both kinds there is nothing to learn
    and the result is None.
    """
    marks = labels.dropna(subset=["doc_id", "quality", "toxic"]).groupBy("doc_id").agg(
        F.min(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")).alias("good")
    )
    # a written table: the sample has to be the same ids in every round
    known = stored(marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED), "labelled")
    columns = docs.select("doc_id", *_inputs())
    rows = (
        columns.join(F.broadcast(known), "doc_id")  # at most LABELLED ids
        .mapInArrow(_sample_features, "good INT, text BINARY, metadata BINARY")
        .toArrow()
    )
    good = rows.column("good").to_numpy()
    if not len(good) or not (good == 1).any() or not (good == 0).any():
        return None
    sides = []
    for name in ("text", "metadata"):
        ids = arrays.unpack(rows.column(name), np.int32).astype(np.int64)
        lengths = np.concatenate([np.asarray(pa.compute.binary_length(c)) for c in rows.column(name).chunks]) // 4
        sides.append(Features(ids, np.concatenate([[0], np.cumsum(lengths)])))
    return co_train(sides, good, columns.join(F.broadcast(known), "doc_id", "left_anti"))


def score_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and ``chance`` to be good for every row; without a model the chance is 1."""
    if model is None:
        return docs.select("doc_id", F.lit(1.0).alias("chance"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text", SLICE_BYTES):
            chance = shared.value.chance(*_both_sides(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], ["doc_id", "chance"])

    return docs.select("doc_id", *_inputs()).mapInArrow(score, "doc_id LONG, chance DOUBLE")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that the classifier accepts, with the columns they came with.  Every row is judged on its own, also where ids are missing or repeat."""
    rows, key = row_keys(docs)
    judged = rows.select(F.col(key).alias("doc_id"), "text", "lang", "source", "n_chars")
    rejected = score_documents(judged, fit_quality(docs, labels)).filter(F.col("chance") < CUT).select(F.col("doc_id").alias(key))
    return rows.join(rejected, key, "left_anti").select(*(f"`{c}`" for c in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of every document to be good, and whether it is kept: doc_id, chance, keep."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return score_documents(docs, fit_quality(docs, labels)).withColumn("keep", F.col("chance") >= CUT)
