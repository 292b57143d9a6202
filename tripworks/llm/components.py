"""Connected components of a stored edge list, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.llm.storage import Scratch


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest reachable node of every node that has an edge: (node, component).

    ``edges`` has columns ``a`` and ``b``.  Each pass points the neighbours of
    a node at the smallest of them, first upwards, then downwards, until every
    edge points at its component's smallest node.  A node's neighbours are
    only ever aggregated and joined, never gathered, so one node may hold any
    share of the edges.
    """
    edges = scratch.keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = scratch.keep(down.select("e.*").where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
