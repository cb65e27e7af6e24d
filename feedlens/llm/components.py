"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored


def connected(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node with an edge.

    Every round hangs each node's neighbours under the smallest node next to it, first the
    larger ones and then the smaller ones (large-star and small-star).  The number
    of rounds grows with the logarithm of the number of nodes.  Rounds are written
    out, so a lost executor costs one round.
    """
    least, most = F.least(a, b), F.greatest(a, b)
    links = stored(edges.select(most.alias("node"), least.alias("to")).filter("node != to").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("to", "node"))
        low = both.groupBy("node").agg(F.min("to").alias("low")).withColumn("low", F.least("low", "node"))
        # larger neighbours now hang under the smallest node
        larger = both.join(low, "node").filter("to > node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        # each node's smaller neighbours, and the node, hang under the smallest of them
        low = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(low, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("low").alias("to"))
        links = stored(smaller.filter("node != to").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).union(roots)
