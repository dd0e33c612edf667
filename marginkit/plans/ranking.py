"""Consecutive row numbers over a whole result, or over large groups of it, without a single-task window.

A window with no partition sends every row to one task.  Instead the rows
are range-partitioned and sorted by Spark (a distributed sort), written once
to the checkpoint folder so that every later read sees the same partitions
even after an executor is lost, counted per partition (one small row per
partition), and numbered by adding each partition's offset to the row's
position inside it.  Rows equal in every ordering key may be numbered in
any order, so a random last key lets the range partitioner split a large
block of equal keys (many copies of one line) over several tasks; the
checkpoint fixes the drawn order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginkit.plans.sizing import materialize, within_broadcast
from marginkit.session import checkpoint_root


def rank_globally(df: DataFrame, order: list[Column], name: str = "row_rank", as_long: bool = False) -> DataFrame:
    """``df`` with ``name`` = 1..n in ``order``; ties keep an arbitrary but consistent order."""
    checkpoint_root(df.sparkSession)
    ordered = (df.withColumn("_tie", F.rand(seed=17))
               .orderBy(*order, F.col("_tie")).drop("_tie")
               .checkpoint(eager=True))
    local = (ordered
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_pos", F.monotonically_increasing_id()))
    local = local.withColumn("_idx", F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    numbered = local.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1))
    numbered = numbered.withColumn(name, F.col(name).cast("long" if as_long else "int"))
    return numbered.drop("_pid", "_pos", "_idx", "_off")


def rank_in_groups(df: DataFrame, group: list[str], order: list[Column], name: str = "row_rank",
                   running: dict[str, str] | None = None) -> DataFrame:
    """``df`` with ``name`` = 1..n in each group, and running sums (output name to column) up to each row.

    ``order`` must tell all rows of a group apart; group columns are not null.  A small result is
    numbered by one window per group.  A larger one is dealt by ranges of group and order, so that a
    group of any size spreads over many tasks; each share is numbered alone and moved on by what the
    shares before it hold, which takes one row per group and task.
    """
    sums = running or {}
    rows = materialize(df)

    def numbered(frame: DataFrame, keys: list[str]) -> DataFrame:
        own = Window.partitionBy(*keys).orderBy(*order)
        return frame.select("*", F.row_number().over(own).cast("long").alias(name),
                            *[F.sum(c).over(own.rowsBetween(Window.unboundedPreceding, 0)).alias(n) for n, c in sums.items()])

    if within_broadcast(rows):
        return numbered(rows, group)
    dealt = materialize(rows.repartitionByRange(*group, *order).withColumn("_share", F.spark_partition_id()))
    sizes = dealt.groupBy(*group, "_share").agg(F.count(F.lit(1)).alias(f"_{name}"), *[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    before = Window.partitionBy(*group).orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_share", *[F.sum(f"_{n}").over(before).alias(f"_{n}") for n in [name, *sums]])
    moved = numbered(dealt, [*group, "_share"]).join(F.broadcast(offsets), [*group, "_share"])
    return moved.select(*df.columns, *[(F.col(n) + F.coalesce(F.col(f"_{n}"), F.lit(0))).alias(n) for n in [name, *sums]])
