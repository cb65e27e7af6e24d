"""Approximate nearest neighbours by cosine, over several shifted space-filling curves.

Each ordering turns and shifts the vectors, keeps a few of the new axes and walks
through them along a Hilbert curve.  Vectors that are close together mostly lie close
together on one of the curves.  Every curve is cut into ranges with equal shares of
the vectors; a query is compared with its own range and the two beside it, and the
best of all orderings are ranked together.

Axes are scaled and ranges cut by a bounded sample of ``SAMPLE`` vectors; every vector is
indexed.  Where a range holds many vectors, because they are many or alike, it is
split into tiles of bounded size, and no pair is lost.

A cosine needs two vectors of the same length, so each length is searched among its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm import arrays

NEAREST, QUERY_EVERY = 5, 50
#: Orderings, axes and bits per axis of each, and ranges that a curve is cut into.
ORDERINGS, AXES, BITS, RANGES = 20, 8, 6, 36
#: Vectors that a range has at least, on average: small tables are cut into fewer ranges, the smallest into one.
LEAST_IN_RANGE = 4 * NEAREST
LAST_KEY = np.uint64(2**64 - 1)
SAMPLE = 20_000
#: Most vectors of each kind that meet in one tile, about.
TILE = 20_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with whole coordinates (rows) below ``2 ** bits``.

    From the highest bit down, the turns and flips that the curve makes in each half are undone;
    the bits that are left, taken in turn from all axes, are a Gray code of the place.
    """
    axes = [column.astype(np.uint64) for column in cells.T]
    key = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        lower = np.uint64((1 << bit) - 1)
        for k, axis in enumerate(axes):
            upper = (axis >> np.uint64(bit) & np.uint64(1)).astype(bool)
            swap = np.where(upper, np.uint64(0), (axes[0] ^ axis) & lower)
            axes[0] = np.where(upper, axes[0] ^ lower, axes[0] ^ swap)
            axes[k] = axes[k] ^ swap if k else axes[0]
    code = np.uint64(0)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            code = code ^ (axis >> np.uint64(bit) & np.uint64(1))  # from Gray code to place, bit by bit
            key = key << np.uint64(1) | code
    return key


@dataclass
class Curves:
    """Everything that places a vector: axes, offset and scale of each ordering, and where its ranges end."""

    turns: np.ndarray
    offset: np.ndarray
    scale: np.ndarray
    ends: np.ndarray
    splits: np.ndarray  # tiles for candidates of each range
    query_splits: np.ndarray  # tiles for queries of each range

    @classmethod
    def fit(cls, sample: np.ndarray, count: int) -> Curves:
        """Scale the axes and cut the ranges by a sample of unit vectors out of ``count``."""
        random, size = np.random.default_rng(5), sample.shape[1]
        kept = min(AXES, size)
        turns = np.stack([np.linalg.qr(random.normal(size=(size, size)))[0][:, :kept] for _ in range(ORDERINGS)])
        spread = np.einsum("nd,tdk->tnk", sample, turns)
        middle, width = spread.mean(axis=1), np.maximum(spread.std(axis=1), 1e-9)
        # three deviations to both sides take two thirds of the cube, the shift up to a third
        offset = middle - width * (3 + 3 * random.uniform(size=middle.shape))
        curves = cls(turns, offset, 1 / (9 * width), np.zeros((ORDERINGS, RANGES - 1), np.uint64), *np.ones((2, ORDERINGS, RANGES), np.int64))
        ranges = max(1, min(RANGES, count // LEAST_IN_RANGE))
        for t in range(ORDERINGS):
            keys = np.sort(curves.keys(sample, t))
            # an end that repeats would leave an empty range between two neighbours; unused ranges come last
            ends = np.unique(keys[np.arange(1, ranges) * len(keys) // ranges])
            curves.ends[t] = np.append(ends, np.full(RANGES - 1 - len(ends), LAST_KEY))
            share = np.bincount(np.searchsorted(curves.ends[t], keys, "right"), minlength=RANGES) / len(keys) * count
            around = share + np.concatenate([[0], share[:-1]]) + np.concatenate([share[1:], [0]])
            curves.splits[t] = np.ceil(np.maximum(share, 1) / TILE)
            curves.query_splits[t] = np.ceil(np.maximum(around, 1) / QUERY_EVERY / TILE)
        return curves

    def keys(self, vectors: np.ndarray, t: int) -> np.ndarray:
        places = (vectors @ self.turns[t] - self.offset[t]) * self.scale[t]
        return hilbert_keys(np.clip(places * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS)


def _vectors(column: pa.Array) -> np.ndarray:
    """The rows of a list column, which all have the same length."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _deal(curves):
    """Vectors dealt out to the tiles of their ranges, queries also to those of the ranges beside."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = curves.value
        first = np.concatenate([[0], np.cumsum((c.splits * c.query_splits).ravel())])
        for batch in batches:
            ids, vectors = batch.column("vec_id").to_numpy(), _vectors(batch.column("embedding"))
            unit, rows = _unit(vectors), np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
            chance = arrays.mix(ids.view(np.uint64))
            queries = np.flatnonzero(ids % QUERY_EVERY == 0)
            for t in range(ORDERINGS):
                own = np.searchsorted(c.ends[t], c.keys(unit, t), "right")
                near = (own[queries][:, None] + np.array([-1, 0, 1])).ravel()
                asking = np.repeat(queries, 3)[(near >= 0) & (near < RANGES)]
                near = near[(near >= 0) & (near < RANGES)]
                for role, row, cell in ((0, np.arange(len(ids)), own), (1, asking, near)):
                    # a tile has one share of the candidates and one of the queries; each meets all of the other side
                    across, along = c.splits[t][cell], c.query_splits[t][cell]
                    times = across if role else along
                    again = np.repeat(np.arange(len(row)), times)
                    other = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    mine = (chance[row[again]] % (along if role else across)[again].astype(np.uint64)).astype(np.int64)
                    i, j = (other, mine) if role else (mine, other)
                    part = first[t * RANGES + cell[again]] + i * along[again] + j
                    picked = row[again]
                    yield arrays.pack_by(part, {"id": ids[picked], "vector": rows[picked], "role": np.full(len(picked), role, np.int8)})

    return deal


def _deal_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors dealt out by their length alone, queries a second time as such."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("embedding")).to_numpy()
        for size in np.unique(sizes):
            same = batch.filter(pa.array(sizes == size))
            ids, vectors = same.column("vec_id").to_numpy(), np.ascontiguousarray(_vectors(same.column("embedding")))
            rows, queries = vectors.view(f"V{size * vectors.itemsize}").ravel(), np.flatnonzero(ids % QUERY_EVERY == 0)
            for role, row in ((0, np.arange(len(ids))), (1, queries)):
                columns = {"id": ids[row], "vector": rows[row], "role": np.full(len(row), role, np.int8)}
                yield arrays.pack_by(np.full(len(row), size), columns)


def _search(kind: str):
    """The nearest candidates of every query in one tile, which holds vectors of one length."""

    def search(table: pa.Table) -> pa.Table:
        ids, role = arrays.unpack(table.column("id"), np.int64), arrays.unpack(table.column("role"), np.int8)
        vectors = arrays.unpack(table.column("vector"), kind).reshape(len(ids), -1).astype(np.float64)
        lengths = np.sqrt(np.einsum("nd,nd->n", vectors, vectors))
        rows = np.flatnonzero(role == 0)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        found = [np.zeros((3, 0))]
        for query in np.flatnonzero(role == 1):
            # summed in the same order for every pair, so equal vectors get equal scores
            score = np.einsum("nd,d->n", vectors[rows], vectors[query]) / (lengths[rows] * lengths[query])
            score[ids[rows] == ids[query]] = -np.inf
            least = np.partition(score, -NEAREST)[-NEAREST] if len(score) > NEAREST else -np.inf
            best = np.flatnonzero((score >= least) & (score > -np.inf))
            best = best[np.argsort(-score[best], kind="stable")][:NEAREST]
            found.append(np.stack([np.full(len(best), query), rows[best], score[best]]))
        query, row, score = np.concatenate(found, axis=1)
        return pa.table([pa.array(ids[query.astype(int)]), pa.array(ids[row.astype(int)]), pa.array(score)], ["query_id", "vec_id", "score"])

    return search


def nearest(embeddings: DataFrame) -> DataFrame:
    """The ``NEAREST`` vectors by cosine found for every row whose vec_id is divisible by ``QUERY_EVERY``.

    Columns: query_id, rank (from 1), vec_id and score, the cosine in double precision.
    Ties go to the smaller vec_id.  A query isn't its own neighbour.  Vectors that are null or
    zero, or hold a null or a number that isn't finite take no part; all others are compared with those of their length.
    """
    spark, vector = embeddings.sparkSession, F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector).filter(
        F.col("vec_id").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    )
    lengths = sound.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").collect()
    result, packed = "query_id LONG, vec_id LONG, score DOUBLE", "part INT, id BINARY, vector BINARY, role BINARY"
    if not lengths:
        return spark.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    # the most frequent length, and any other that is too frequent for one tile
    indexed = [r for i, r in enumerate(lengths) if not i or r["count"] > TILE]
    tiles = []
    for length in indexed:
        alike = sound.filter(F.size(vector) == length["size"])
        sample = alike.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
        sample = np.concatenate([_vectors(c) for c in sample.column("embedding").chunks])
        curves = spark.sparkContext.broadcast(Curves.fit(_unit(sample), length["count"]))
        tiles.append(alike.mapInArrow(_deal(curves), packed))
    if len(indexed) < len(lengths):
        tiles.append(sound.filter(~F.size(vector).isin([r["size"] for r in indexed])).mapInArrow(_deal_whole, packed))
    search = _search(sample.dtype.str)
    near = reduce(DataFrame.union, [t.groupBy("part").applyInArrow(search, result) for t in tiles])
    found = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= NEAREST)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every fiftieth embedding."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"))
