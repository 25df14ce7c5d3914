"""Connected components of a large graph by alternating star operations.

Each round hangs every node's larger neighbours, then its smaller ones, on the
smallest node in sight; rounds end when nothing moves.  Aggregates combine before
their shuffle and joins can be split, so a node with very many links is no problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of all nodes in ``links`` (a, b: long); a component is named by its smallest node.

    Self-links and null ends count for nothing.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).where("node <> near").distinct().checkpoint()
    before = None
    while before != (state := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near") % 2**31)).first())):
        before = state
        both = edges.union(edges.select("near", "node"))
        least = both.groupBy("node").agg(F.min("near").alias("least")).select(F.col("node").alias("of"), F.least("node", "least").alias("least"))
        large = both.where("near > node").join(least, F.col("node") == F.col("of")).select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        least = large.groupBy("node").agg(F.min("near").alias("least")).select(F.col("node").alias("of"), "least")
        small = large.join(least, F.col("node") == F.col("of"))
        edges = small.select("node", F.col("least").alias("near")).union(
            small.where("near <> least").select("near", "least")).distinct().checkpoint()
    return edges.select("node", F.col("near").alias("component")).union(edges.select("near", "near").distinct())
