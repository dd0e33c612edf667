"""Connected components of a link table, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.plans.sizing import materialize


def hang_on_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of each node to its smallest neighbour (or itself) instead of to the node.

    Links go from the larger id `a` to the smaller id `b`. With `upward` only larger neighbours
    move, otherwise the smaller ones and the node itself.
    """
    near = links.union(links.select("b", "a")) if upward else links
    near = near.toDF("node", "other")
    low = near.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
    moved = near.join(low, "node").where(F.col("other") > F.col("node") if upward else F.col("other") != F.col("low"))
    out = moved.select(F.col("other").alias("a"), F.col("low").alias("b"))
    return (out if upward else out.union(low.select("node", "low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked node: node, root.

    `links` has two id columns, in any direction; null ids and links of a node to itself are
    ignored, repeated links do no harm. Each round is written to the checkpoint folder, so a
    lost executor costs one round at most; the number of rounds grows with the logarithm of
    the nodes.
    """
    a, b = (F.col(c) for c in links.columns)
    now = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a != b).distinct())
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return now.toDF("node", "root")
        state = found
        now = materialize(hang_on_smallest(hang_on_smallest(now, upward=True), upward=False))
