"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.session import shared_dir


def _towards_smallest(edges: DataFrame, keep: str, own_edge: bool) -> DataFrame:
    """Link neighbours of every node to the smallest node around it.

    ``edges`` has each neighbour pair as (node, near). ``keep`` says which
    neighbours are linked anew, ``own_edge`` whether the node itself is, too. The
    smallest neighbours come from an aggregate that combines before its shuffle and
    return by a join whose hot nodes Spark can split.
    """
    least = edges.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    linked = edges.join(least, "node").filter(keep).select(F.col("near").alias("a"), F.col("least").alias("b"))
    if own_edge:
        linked = linked.union(least.select("node", "least"))
    return linked.filter("a <> b").distinct()


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of an edge table with columns a and b.

    ``component`` is the smallest node connected with the node. Direction, repeats,
    loops and edges with a null end don't matter; a node that has no other edge is
    not returned; no edges give no rows.

    Each round links larger neighbours, then smaller ones, to the smallest node
    around, until every node hangs on its component's smallest. The number of rounds
    grows with the logarithm of the longest path. Rounds are cut by checkpoints.
    """
    shared_dir(edges.sparkSession)
    links = edges.select("a", "b").filter("a <> b")
    state = None
    for _ in range(max_rounds):
        both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
        larger = _towards_smallest(both, "near > node", own_edge=False)
        down = larger.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
        links = _towards_smallest(down, "near <> least", own_edge=True).checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components are not final after {max_rounds} rounds")
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
