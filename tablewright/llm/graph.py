"""Connected components over an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import checkpoint_dir


def _stars(edges: DataFrame) -> DataFrame:
    """One round: link every larger neighbour to the smallest one (large star),
    then do the same among each node's smaller neighbours (small star)."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = (both.where("v > u").join(least, "u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = (large.join(least, "u").where("v > m")
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return small.union(least).distinct()


def connected_components(edges: DataFrame, rounds: int = 50) -> DataFrame:
    """Component of every node that has an edge: (node, component), where the
    component is its smallest node.

    ``edges`` has two columns of one orderable type; direction, repeats, loops and
    nulls don't matter (a row with a null is no edge).  Each round replaces the
    edges by stars around smaller nodes, so that long chains halve; it ends when a
    round changes nothing.  A node with very many edges is only ever aggregated
    (combined before the shuffle) or joined to one row, which adaptive execution
    splits.  Every round is checkpointed to shared storage, so a lost executor costs
    no more than that round."""
    checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    now = (edges.where(F.col(a) != F.col(b))
           .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    mark = None
    for _ in range(rounds):
        last, mark = mark, now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == last or not mark[0]:
            break
        now = _stars(now).checkpoint()
    else:
        raise RuntimeError(f"components still changed after {rounds} rounds")
    return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(now.select("v", "v").distinct()))
