"""Merkle manifest: one digest for a whole dataset, and for every record a proof that it belongs to it.

Records are leaves of a binary tree per group (such as a language), ordered by key; the
groups' tops are the leaves of one more tree, whose top is the root.  A tree is built in
blocks of ``2 ** BLOCK_BITS`` neighbours.  Each binary digit of a node's rank is a column; grouping the
digits away one after the other nests two nodes under their common digest, until a block is one
row.  The tops of blocks are nodes of the next tier.  Opening the nested rows again gives each node
its proof.  Only tops, one for each block, are joined with the proofs of the tier above; records never are.

Ranks come from a range sort and the number of records in each of its parts, so no group passes
through one task, however large it is.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import parts, stored

#: Binary digits of a rank within a block.
BLOCK_BITS = 6
#: What lies before and after a node's digest in the run that it is hashed with.
STEPS = "array<struct<before: string, after: string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of the values as text, each led by its length in bytes; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, the rank from 0 in the node's tree, and ``size``, the tree's number of nodes."""
    spark = nodes.sparkSession
    in_order = nodes.repartitionByRange(parts(spark), "tree", *order).sortWithinPartitions("tree", *order)
    in_order = stored(in_order.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "ranked")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = in_order.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    runs = runs.select(
        "tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    return in_order.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of neighbours: its ``node`` nests all of them under the digests that join them."""
    kept = [c for c in nodes.columns if c not in ("tree", "size")]
    digits = [f"digit_{i}" for i in range(BLOCK_BITS)]
    rows = nodes.select(
        "tree",
        "size",
        F.shiftright("place", BLOCK_BITS).alias("block"),
        *(F.shiftright("place", i).bitwiseAND(F.lit(1)).alias(d) for i, d in enumerate(digits)),
        F.struct(*kept).alias("node"),
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        keys = ["tree", "size", "block", *digits[level + 1 :]]
        rows = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("run"))
        joined = F.sha2(F.array_join("run.node.digest", ""), 256)
        alone = F.col("run")[0]["node"]["digest"]  # the tree has no other node at this level
        digest = F.when(F.col("size") > 1 << level, joined).otherwise(alone)
        rows = rows.select(*keys, F.struct(digest.alias("digest"), F.col("run.node").alias("children")).alias("node"))
    return rows


def _opened(blocks: DataFrame) -> DataFrame:
    """The nodes of nested blocks with their ``proof``; ``above`` holds that of the block itself."""

    def children(level: int, parent: Column) -> Column:
        run = parent["node"]["children"]

        def child(node: Column, i: Column) -> Column:
            before = F.when(i > 0, run[0]["digest"]).otherwise(F.lit(""))
            after = F.when((i == 0) & (F.size(run) > 1), F.get(run, F.lit(1))["digest"]).otherwise(F.lit(""))
            step = F.array(F.struct(before.alias("before"), after.alias("after")))
            proof = F.when(F.col("size") > 1 << level, F.concat(step, parent["proof"])).otherwise(parent["proof"])
            return F.struct(node.alias("node"), proof.alias("proof"))

        return F.transform(run, child)

    rows = blocks.withColumn("open", F.array(F.struct("node", F.col("above").alias("proof"))))
    for level in reversed(range(BLOCK_BITS)):
        rows = rows.withColumn("open", F.flatten(F.transform("open", partial(children, level))))
    return rows.select("tree", "top", F.explode("open").alias("open")).select("tree", "top", "open.node.*", "open.proof")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The tiers of all trees from the bottom up, and one node per tree: its top."""
    tiers = []
    while (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        tiers.append(nodes)
        tops = _blocks(nodes).select(
            "tree",
            F.shiftright(F.col("size") + ((1 << BLOCK_BITS) - 1), BLOCK_BITS).alias("size"),
            F.col("block").alias("place"),
            F.col("node.digest").alias("digest"),
        )
        nodes = stored(tops, "tops")
    return tiers, nodes


def _descend(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Proofs of the lowest tier's nodes, given ``proof`` and ``top`` of the highest nodes."""
    for nodes in reversed(tiers):
        above = tops.select("tree", F.col("place").alias("block"), F.col("proof").alias("above"), "top")
        tops = _opened(_blocks(nodes).join(above, ["tree", "block"]))
    return tops


def dataset_manifest(records: DataFrame, key: str = "doc_id", group: str = "lang", fields=FIELDS, received: dict[str, str] | None = None) -> DataFrame:
    """Leaf, subroot, root and proof of every record.

    Columns: the key, ``leaf`` (digest of ``fields``), ``subroot`` (top of the group's tree), ``root`` and
    ``proof`` (from leaf to root, what each digest is hashed with; see :func:`fold`).  With ``received``,
    which names for some fields the column that holds the value as it arrived elsewhere,
    ``received_leaf`` is the digest of the record as received.

    A null key comes first and a null group is a group of its own, ordered before the others.  Records with the same key are ordered by
    leaf, so equal rows are leaves of their own and interchangeable.  An empty table gives no rows.
    Other columns are ignored.
    """
    value = lambda names: record_digest(*(F.col(f"`{names.get(f, f)}`") for f in fields))
    leaves = records.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("-")).alias("tree"),
        F.col(f"`{key}`").alias("key"),
        value({}).alias("digest"),
        value(received or {}).alias("received"),
    )
    tiers, subroots = _climb(_ranked(leaves, "key", "digest"))
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    upper, root = _climb(_ranked(groups, "group"))
    proved = _descend(upper, root.select("*", F.array().cast(STEPS).alias("proof"), F.col("digest").alias("top")))
    if not upper:  # a single group: its top is the root
        proved = groups.select("*", F.array().cast(STEPS).alias("proof"), F.col("digest").alias("top"))
    proved = proved.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    if tiers:
        rows = _descend(tiers, proved)
    else:  # every record is the only one of its group
        rows = _ranked(leaves, "key", "digest").join(proved.drop("place"), "tree")
    columns = [F.col("key").alias(key), F.col("digest").alias("leaf"), "top.subroot", "top.root", "proof"]
    return rows.select(*columns, *([F.col("received").alias("received_leaf")] if received else []))


def verify_received(records: DataFrame, received: dict[str, str], **options) -> DataFrame:
    """Check records as received against the manifest of the originals.

    Columns: those of :func:`dataset_manifest` with ``proof_sha256`` (digest of the proof's digests)
    in place of the proof, ``folded_root`` (where the received record leads to) and ``verified`` (whether that is the root).
    """
    proofs = dataset_manifest(records, received=received, **options)
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return (
        proofs.withColumns({"proof_sha256": F.sha2(siblings, 256), "folded_root": fold(F.col("received_leaf"), F.col("proof"))})
        .withColumn("verified", F.col("folded_root") == F.col("root"))
        .drop("proof", "received_leaf")
    )
