"""Exact Jaccard join of documents on word shingles, by pivots in metric space.

The Jaccard distance is a metric, but nearly all pairs of documents share nothing
and lie at distance 1, where no pivot tells them apart.  So the join first finds,
exactly, what can have a partner at all:

1.  Documents with the same shingles become one.
2.  Every shingle is counted.  A document links to another one only if at least
    80 % of its shingles occur elsewhere, so all others are done.
3.  The rest is cut into regions.  The pivots are single shingles: two documents
    that link have one of their rarest shingles in common, so a document belongs to
    the cell of each of these, and cells that share a document form a region.
4.  A large region is cut into rings of distance around one of its documents.  Those
    in the innermost ring link to it.  By the triangle inequality all other links lie
    within a ring or between neighbouring ones, so documents are copied to cells of
    such pairs of rings, each small enough for one task.
5.  Inside a region or cell, documents are the pivots.  One is compared with all others;
    those within the threshold link to it.  A document without foreign ones in its
    window of distances needs no comparison of its own, nor do those of the largest
    group, as all others are compared with them.

Shingles travel as packed arrays of 64-bit hashes, dealt out by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import arrays
from feedlens.llm.components import connected
from feedlens.llm.tables import parts, real_id, row_keys, stored, texts

#: Two documents link when 100 * common >= PERCENT * united shingles.
PERCENT = 80
#: Regions of more documents are cut.
REGION_DOCS = 500
#: Width of a ring: a little more than the largest distance of a link, so that rounding never parts linked documents by a whole ring.
RING = 1 - PERCENT / 100 + 0.01


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text"):
        value, owner = arrays.shingles(*arrays.text_bytes(batch.column("text")))
        size, keys = _set_keys(value, owner, len(batch))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size), *(pa.array(k.view(np.int64)) for k in keys)],
            ["doc_id", "n_shingles", "low", "high"],
        )


def _set_keys(value: np.ndarray, owner: np.ndarray, documents: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Number of shingles and 128-bit hash of every document's set."""
    size = np.bincount(owner, minlength=documents)
    ends = np.cumsum(size)
    keys = []
    for salt in (1, 2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(arrays.mix(value ^ np.uint64(salt)), dtype=np.uint64)])
        keys.append(sums[ends] - sums[ends - size])
    return size, tuple(keys)


def _deal_shingles(n_parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            value, owner = arrays.shingles(*arrays.text_bytes(batch.column("text")))
            size, keys = _set_keys(value, owner, len(batch))
            doc = batch.column("doc_id").to_numpy()
            by_id = np.argsort(doc, kind="stable")
            _, first = np.unique(np.column_stack(keys)[by_id], axis=0, return_index=True)
            new = np.zeros(len(batch), bool)
            new[by_id[first]] = True  # larger ids with the same shingles would only repeat the counts
            value, owner = value[new[owner]], owner[new[owner]]
            part = ((value >> np.uint64(20)) % np.uint64(n_parts)).astype(np.int32)
            yield arrays.pack_by(part, {"doc": doc[owner], "size": size[owner].astype(np.int32), "value": value})

    return deal


PACKED = "part INT, doc BINARY, size BINARY, value BINARY"


def _shared_shingles(n_parts: int):
    """Of one part's shingles, those in several documents, with their number of documents, dealt out by document."""

    def count(table: pa.Table) -> pa.Table:
        doc, size, value = (arrays.unpack(table.column(c), k) for c, k in (("doc", np.int64), ("size", np.int32), ("value", np.uint64)))
        order = np.argsort(value, kind="stable")
        value = value[order]
        starts = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
        times = np.diff(np.concatenate([starts, [len(value)]]))
        times = np.repeat(times, times)
        kept = times > 1
        order, value, times = order[kept], value[kept], times[kept].astype(np.int32)
        by_doc = np.argsort(doc[order], kind="stable")  # equal ids in a row take little room
        order, value, times = order[by_doc], value[by_doc], times[by_doc]
        doc = doc[order]
        part = (arrays.mix(doc.view(np.uint64)) % np.uint64(n_parts)).astype(np.int32)
        packed = arrays.pack_by(part, {"doc": doc, "size": size[order], "value": value, "times": times})
        return pa.Table.from_batches([packed])

    return count


def _candidates(table: pa.Table) -> pa.Table:
    """Documents of which enough shingles occur elsewhere, with these, rarest first."""
    kinds = {"doc": np.int64, "size": np.int32, "value": np.uint64, "times": np.int32}
    doc, size, value, times = (arrays.unpack(table.column(c), k) for c, k in kinds.items())
    order = np.lexsort((value, times, doc))
    doc, size, value = doc[order], size[order], value[order]
    starts = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else np.zeros(0, np.int64)
    shared = np.diff(np.concatenate([starts, [len(doc)]]))
    kept = 100 * shared >= PERCENT * size[starts]
    inside = np.repeat(kept, shared)
    bounds = np.concatenate([[0], np.cumsum(shared[kept])])
    return pa.table(
        [pa.array(doc[starts][kept]), pa.array(size[starts][kept]), arrays.binary_column(value[inside], bounds)],
        ["doc_id", "size", "shingles"],
    )


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each document, one of which every partner has too."""
    for batch in batches:
        docs, cells = [], []
        for doc, size, shingles in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "size", "shingles")), strict=True):
            value = np.frombuffer(shingles, np.int64)
            # of all shingles the first size - least + 1 count; those that occur nowhere else come first
            least = -(-PERCENT * size // 100)
            cells.append(value[: max(len(value) - least + 1, 0)])
            docs.append(np.full(len(cells[-1]), doc))
        if docs:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells)), pa.array(np.concatenate(docs))], ["cell", "doc_id"])


def _rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ring of each document around its region's pivot; the documents of ring 0 link to it."""
    for batch in batches:
        rings = []
        for size, shingles, pivot_size, pivot in zip(*(batch.column(c).to_pylist() for c in ("size", "shingles", "pivot_size", "pivot")), strict=True):
            common = len(np.intersect1d(np.frombuffer(shingles, np.int64), np.frombuffer(pivot, np.int64), assume_unique=True))
            united = size + pivot_size - common
            rings.append(0 if 100 * common >= PERCENT * united else max(1, int((1 - common / united) / RING)))
        columns = ["doc_id", "size", "shingles", "region", "pivot_id", "parts"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(rings, pa.int32())], [*columns, "ring"])


def join_region(sizes: np.ndarray, bounds: np.ndarray, value: np.ndarray, near: np.ndarray | None = None) -> np.ndarray:
    """Smallest position that each document of a region is linked to, directly or through others.

    ``sizes`` are the numbers of shingles; ``value`` has the shingles of document i
    that occur elsewhere, at least one, between ``bounds[i]`` and ``bounds[i + 1]``.
    Documents marked in ``near`` are known to be linked.
    """
    count, limit = len(sizes), 1 - PERCENT / 100
    names, local = np.unique(value, return_inverse=True)
    group, open_ = np.arange(count), np.ones(count, bool)
    if near is not None and near.any():
        group[near] = np.argmax(near)
    has = np.zeros(len(names), np.int32)
    while (left := open_ & (group != np.bincount(group).argmax())).any():
        pivot = int(np.argmax(left))
        own = local[bounds[pivot] : bounds[pivot + 1]]
        has[own] = 1
        common = np.add.reduceat(has[local], bounds[:-1])
        has[own] = 0
        united = sizes + sizes[pivot] - common
        distance = 1 - common / united
        distance[pivot] = 0.0
        linked = 100 * common >= PERCENT * united
        linked[pivot] = True
        merged = np.isin(group, group[linked])
        group[merged] = group[merged].min()
        foreign = distance[group != group[pivot]].min(initial=2.0)
        open_[linked & (distance + limit < foreign - 1e-9)] = False
        open_[pivot] = False
    return group


def _join_cells(table: pa.Table) -> pa.Table:
    table = table.sort_by("doc_id")
    doc, size = table.column("doc_id").to_numpy(), table.column("size").to_numpy().astype(np.int64)
    lengths = np.array([len(v) for c in table.column("shingles").chunks for v in c.to_pylist()]) // 8
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    group = join_region(size, bounds, arrays.unpack(table.column("shingles"), np.uint64), table.column("ring").to_numpy() == 0)
    return pa.table([pa.array(doc), pa.array(doc[group])], ["doc_id", "component_id"])


def link_regions(members: DataFrame, region_docs: int = REGION_DOCS) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest document it is linked to, for documents linked to a smaller one.

    ``members`` has doc_id, size, shingles and region.  A cell holds about twice ``region_docs`` documents at most.
    """
    parts_of = F.ceil(F.col("n") / region_docs).cast("int").alias("parts")
    large = members.groupBy("region").agg(F.count("*").alias("n")).filter(F.col("n") > region_docs).select("region", parts_of)
    # a document with few shingles of its own is close to many others
    own = F.struct((F.col("size") - F.length("shingles") / 8).alias("own"), "doc_id")
    pivot = F.min_by(F.struct("doc_id", "size", "shingles"), own).alias("p")
    pivots = members.join(large, "region").groupBy("region", "parts").agg(pivot).select(
        "region", "parts", F.col("p.doc_id").alias("pivot_id"), F.col("p.size").alias("pivot_size"), F.col("p.shingles").alias("pivot")
    )
    columns = "doc_id LONG, size INT, shingles BINARY, region LONG, pivot_id LONG, parts INT, ring INT"
    rings = stored(members.join(pivots, "region").mapInArrow(_rings, columns), "rings")
    part = F.col("ring") * F.col("parts") + F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    others = F.explode(F.sequence(F.greatest(F.lit(0), F.col("ring") - 1) * F.col("parts"), (F.col("ring") + 2) * F.col("parts") - 1))
    cells = rings.withColumn("part", part).withColumn("other", others).filter("ring > 0 OR other >= parts")
    cells = cells.select("doc_id", "size", "shingles", "ring", "region", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    whole = members.join(large, "region", "left_anti").select("doc_id", "size", "shingles", F.lit(1).alias("ring"), "region", F.lit(0).alias("low"), F.lit(0).alias("high"))
    joined = whole.union(cells).groupBy("region", "low", "high").applyInArrow(_join_cells, "doc_id LONG, component_id LONG")
    links = joined.union(rings.filter("ring = 0").select("doc_id", "pivot_id")).filter("doc_id != component_id")
    return connected(links, "component_id", "doc_id").withColumnsRenamed({"node": "doc_id", "component": "component_id"}).filter("doc_id != component_id")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a document reaches through links,
    itself included.  A text without words, or null, links with nothing.  Rows that
    repeat a doc_id count as one document each and share their links.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    n_parts, docs = parts(spark), texts(docs)
    profiles = stored(docs.mapInArrow(_profiles, "doc_id LONG, n_shingles LONG, low LONG, high LONG"), "profiles")
    same = ["n_shingles", "low", "high"]
    first = profiles.filter("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id"))

    candidates = (
        docs.mapInArrow(_deal_shingles(n_parts), PACKED)
        .groupBy("part")
        .applyInArrow(_shared_shingles(n_parts), PACKED + ", times BINARY")
        .groupBy("part")
        .applyInArrow(_candidates, "doc_id LONG, size INT, shingles BINARY")
        .join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    )
    candidates = stored(candidates, "candidates")
    cells = candidates.mapInArrow(_cells, "cell LONG, doc_id LONG")
    hubs = cells.groupBy("cell").agg(F.min("doc_id").alias("hub"), F.count("*").alias("members")).filter("members > 1")
    edges = cells.join(hubs, "cell").filter("doc_id != hub").select("hub", "doc_id").distinct()
    regions = connected(edges, "hub", "doc_id").withColumnsRenamed({"node": "doc_id", "component": "region"})
    linked = link_regions(candidates.join(regions, "doc_id").select("doc_id", "size", "shingles", "region")).withColumnRenamed("doc_id", "first_id")
    classes = first.join(linked, "first_id", "left").select(*same, F.coalesce("component_id", "first_id").alias("component_id"))
    return profiles.join(classes, same, "left").select(
        real_id("doc_id"), "n_shingles", F.nullif(F.coalesce("component_id", "doc_id"), F.lit(-(1 << 63))).alias("component_id")
    )


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with the columns it came with.

    A missing id counts as the smallest.  Where ids are missing or repeat, every row is a document of its own.
    """
    rows, key = row_keys(docs)
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"))
    later = groups.filter("component_id < doc_id").select(F.col("doc_id").alias(key))
    return rows.join(later, key, "left_anti").select(*(f"`{c}`" for c in docs.columns))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
