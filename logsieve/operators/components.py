"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (the smallest node id) for every node of an undirected graph.

    ``edges`` has columns ``src`` and ``dst`` of one ordered type; self-loops,
    repeated and reversed edges are fine. Returned: ``node``, ``label``, one
    row per node of an edge that joins two different nodes.

    Each round points every node at its smallest neighbour, follows the pointers
    to their ends and relabels the edges by them. Only nodes smaller than all
    their neighbours are left, at most half, so a logarithmic number of rounds
    ends with no edges. Pointers double their reach with each join, so a chain of
    any length is followed in a logarithmic number of joins too. The rounds'
    mappings are then chained from the last to the first. Every step is
    checkpointed, so a lost executor costs one step.
    """
    left = edges.filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct().checkpoint()
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        both = left.union(left.select("dst", "src"))
        step = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("near")).select(
            "node", F.least("node", "near").alias("into")
        ).checkpoint()
        followed = False
        while not followed:
            ends = step.select(F.col("node").alias("into"), F.col("into").alias("further"))
            moved = (F.col("further") != F.col("into")).alias("moved")
            jumped = step.join(ends, "into").select("node", F.col("further").alias("into"), moved).checkpoint()
            step, followed = jumped.select("node", "into"), jumped.filter("moved").isEmpty()
        left = (
            left.join(step.select(F.col("node").alias("src"), F.col("into").alias("a")), "src")
            .join(step.select(F.col("node").alias("dst"), F.col("into").alias("b")), "dst")
            .filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct()
            .checkpoint()
        )
        rounds.append(step)
    if not rounds:
        return edges.select(F.col("src").alias("node"), F.col("src").alias("label")).limit(0)
    labels = rounds.pop()
    while rounds:
        earlier = rounds.pop()
        later = labels.select(F.col("node").alias("into"), F.col("into").alias("label"))
        labels = earlier.join(later, "into", "left").select("node", F.coalesce("label", "into").alias("into"))
    return labels.select("node", F.col("into").alias("label"))
