"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlour.llm.columns import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (``a``, ``b``, longs).

    All nodes of a component have the same root, one of its nodes. Each round
    merges every node into the smallest of its neighbours and itself and keeps
    the edges between what remains, each once. Nodes should be hashes: then a
    round leaves a fraction of the nodes, whatever the shape of the graph.
    Rounds are written to shared storage.
    """
    left = stored(edges.select("a", "b").filter("a <> b").distinct(), "components")
    merged = []
    while not left.isEmpty():
        near = left.union(left.select("b", "a")).groupBy(F.col("a").alias("node")) \
            .agg(F.least(F.col("a"), F.min("b")).alias("root"))
        merged.append(stored(near, "components"))
        ends = [merged[-1].select(F.col("node").alias(f"n_{x}"), F.col("root").alias(f"r_{x}"))
                for x in "ab"]
        left = stored(
            left.join(ends[0], F.col("a") == F.col("n_a")).join(ends[1], F.col("b") == F.col("n_b"))
            .select(F.least("r_a", "r_b").alias("a"), F.greatest("r_a", "r_b").alias("b"))
            .filter("a <> b").distinct(), "components")
    if not merged:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = merged.pop()
    while merged:
        later = roots.select(F.col("node").alias("via"), F.col("root").alias("far"))
        roots = merged.pop().join(later, F.col("root") == F.col("via"), "left") \
            .select("node", F.coalesce("far", "root").alias("root"))
    return roots
