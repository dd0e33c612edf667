"""Uncosted codes and margin shares of each month, day by day of its exports, from stored sketches.

Every export file leaves one small row per month and export day: its lines, a HyperLogLog sketch of
its uncosted codes and a KLL sketch of its margin shares.  Sketches merge, so the figures of a month
up to any day come from these rows, and a new load reads only its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.functions import clean_code
from marginkit.operators.costing import costed_codes
from marginkit.operators.margins import costed_lines
from marginkit.plans.sizing import checked_broadcast, materialize
from marginkit.sources import sinks

#: 2^14 registers: 0.8 % standard error of the number of codes.
CODE_SKETCH = 14
#: Items a KLL sketch keeps per level: a rank error of about 0.2 %.
SHARE_SKETCH = 1600


def day_sketches(deliveries: DataFrame, cost_table: DataFrame) -> DataFrame:
    """Per export file, month and export day: lines, and sketches of uncosted codes and margin shares (rupiah)."""
    codes = checked_broadcast(costed_codes(cost_table.where(F.col("currency") == "IDR")).select("code", F.lit(True).alias("costed")))
    lines = costed_lines(deliveries, cost_table, currencies=("IDR",)).withColumn("code", clean_code("item_code")).join(codes, "code", "left")
    return lines.groupBy("source_file", "period", F.to_date("exported_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("margin_pct").alias("shares"),
        F.hll_sketch_agg(F.when(F.col("costed").isNull(), F.col("code")), CODE_SKETCH).alias("code_sketch"),
        F.kll_sketch_agg_double("margin_pct", SHARE_SKETCH).alias("share_sketch"))


def watch_loads(spark: SparkSession, deliveries: DataFrame, cost_table: DataFrame, out_dir: str) -> DataFrame:
    """Add the sketches of export files not seen before; return the figures of every month and export day.

    A row covers all lines of its month exported up to its day: their number, about how many
    different codes among them have no cost, and the median and 99th percentile of their margin
    share.  The cost table must be the same for all loads.
    """
    log = f"{out_dir.rstrip('/')}/_files"
    seen = checked_broadcast(sinks.unit_holders(spark, log).select(F.col("unit").alias("source_file")))
    pending = deliveries.join(seen, "source_file", "left_anti")
    load = sinks.new_load()
    sinks.publish(day_sketches(pending, cost_table), sinks.load_path(out_dir, "days", load))
    sinks.commit_units(materialize(pending.select(F.col("source_file").alias("unit")).distinct()), log, load)
    return month_development(held_sketches(spark, out_dir))


def held_sketches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored rows of all committed loads."""
    held = materialize(sinks.unit_holders(spark, f"{out_dir.rstrip('/')}/_files").select(F.col("unit").alias("source_file"), "load"))
    loads = [r["load"] for r in held.select("load").distinct().collect()]
    return sinks.read_loads(spark, out_dir, "days", loads).join(held, ["source_file", "load"], "left_semi").drop("load")


def month_development(days: DataFrame) -> DataFrame:
    """Figures of each month up to each of its export days, out of the stored sketches."""
    each = days.groupBy("period", "load_date").agg(
        F.sum("lines").alias("lines"), F.sum("shares").alias("shares"), F.hll_union_agg("code_sketch").alias("code_sketch"),
        F.kll_merge_agg_double("share_sketch").alias("share_sketch"))
    so_far = Window.partitionBy("period").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = each.select("period", "load_date", F.sum("lines").over(so_far).alias("lines"), F.sum("shares").over(so_far).alias("shares"),
                         F.hll_union_agg("code_sketch").over(so_far).alias("code_sketch"),
                         F.kll_merge_agg_double("share_sketch").over(so_far).alias("share_sketch"))

    def quantile(q: float):
        return F.when(F.col("shares") > 0, F.kll_sketch_get_quantile_double("share_sketch", F.lit(q)))

    return merged.select("period", "load_date", "lines", F.hll_sketch_estimate("code_sketch").alias("uncovered_codes"),
                         quantile(0.5).alias("p50"), quantile(0.99).alias("p99"))
