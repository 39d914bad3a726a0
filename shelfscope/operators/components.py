"""Connected components of a large graph, by repeated contraction.

In each round every node moves to the smallest id among its neighbours and
itself, and edges are rewritten to the new places. Star-shaped groups, the usual
shape of copies around an original, are finished after one or two rounds, and
every round works on what is left only. No component is ever gathered in one
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.sources.storage import stable


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node
    of ``edges`` (columns ``a`` and ``b``)."""
    moves = []
    left = edges.select("a", "b").where(F.col("a") != F.col("b"))
    while True:
        both = left.union(left.select("b", "a"))
        move = stable(both.groupBy(F.col("a").alias("node")).agg(
            F.least(F.col("a"), F.min("b")).alias("component")))
        if move.isEmpty():
            break
        moves.append(move)
        to_a, to_b = (move.select(F.col("node").alias(c), F.col("component").alias(f"new_{c}")) for c in "ab")
        left = stable(left.join(to_a, "a").join(to_b, "b").select(
            F.col("new_a").alias("a"), F.col("new_b").alias("b")).where(F.col("a") != F.col("b")).distinct())
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    result = moves[0]
    for move in moves[1:]:
        step = move.select(F.col("node").alias("component"), F.col("component").alias("next"))
        result = result.join(step, "component", "left").select(
            "node", F.coalesce("next", "component").alias("component"))
    return result
