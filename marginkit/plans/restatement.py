"""Monthly totals kept per export file, so that a corrected file changes only its own share.

Each load adds the totals of its files per month and currency.  A month's figures are the sum over
the files that are held, so restating it after a reload reads the reloaded lines and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.functions import ratio
from marginkit.operators.margins import costed_lines
from marginkit.operators.sqlparts import COST_TABLE_CTE
from marginkit.plans.sizing import materialize
from marginkit.sources import sinks
from marginkit.sources.ingest import RELOADED_CTE, newest_loads

KEYS = ["period", "currency"]
SUMS = ["lines", "amount", "margin_amount", "costed_amount"]


def load_file_totals(spark: SparkSession, deliveries: DataFrame, cost_table: DataFrame, out_dir: str) -> None:
    """Keep the totals of every export file in ``deliveries``; a file given again is replaced as a whole."""
    load = sinks.new_load()
    totals = costed_lines(deliveries, cost_table).groupBy("source_file", *KEYS).agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(c).alias(c) for c in SUMS[1:]])
    sinks.publish(totals, sinks.load_path(out_dir, "file_totals", load))
    files = deliveries.select(F.col("source_file").alias("unit")).distinct()
    sinks.commit_units(materialize(files), f"{out_dir.rstrip('/')}/_files", load)


def held_file_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """source_file, period, currency and sums of every file as its latest load left it."""
    held = materialize(sinks.unit_holders(spark, f"{out_dir.rstrip('/')}/_files").select(F.col("unit").alias("source_file"), "load"))
    loads = [r["load"] for r in held.select("load").distinct().collect()]
    return sinks.read_loads(spark, out_dir, "file_totals", loads).join(held, ["source_file", "load"], "left_semi").drop("load")


def month_sums(totals: DataFrame, label: str) -> DataFrame:
    """Lines, sales, margin and margin share per month and currency, named after ``label``."""
    summed = totals.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
    return summed.select(*KEYS, F.col("lines").alias(f"lines_{label}"), F.coalesce("amount", F.lit(0)).cast("double").alias(f"sales_{label}"),
                         F.coalesce("margin_amount", F.lit(0)).cast("double").alias(f"margin_{label}"),
                         ratio("margin_amount", F.when(F.col("costed_amount") != 0, F.col("costed_amount"))).alias(f"margin_pct_{label}"))


def restate_months(spark: SparkSession, reloads: DataFrame, cost_table: DataFrame, out_dir: str) -> DataFrame:
    """Take in corrected export files and publish the months that they touch again.

    ``reloads`` holds whole files with their ``load_no``, of which the highest counts; the totals of
    all files must be kept under ``out_dir`` already.  A month is touched where a reloaded file has a
    line before or after.  Returns its figures before and after per currency; a month that has lost
    its last line is no longer published.  The same reload again publishes the same figures.
    """
    before = materialize(held_file_totals(spark, out_dir))
    lines = newest_loads(reloads).drop("load_no")
    load_file_totals(spark, lines, cost_table, out_dir)
    after = materialize(held_file_totals(spark, out_dir))

    files = materialize(lines.select("source_file").distinct())
    touched = before.union(after).join(files, "source_file", "left_semi").select(*KEYS).distinct()
    figures = (touched.join(month_sums(before, "before"), KEYS, "left").join(month_sums(after, "after"), KEYS, "left")
               .fillna(0, [f"{c}_{label}" for label in ("before", "after") for c in ("lines", "sales", "margin")]))
    figures = materialize(figures.select(*KEYS, *[f"{c}_{label}" for c in ("lines", "sales", "margin", "margin_pct") for label in ("before", "after")]))

    load = sinks.new_load("restated")
    reports = figures.where("lines_after > 0").select(*KEYS, *[F.col(f"{c}_after").alias(c) for c in ("lines", "sales", "margin", "margin_pct")])
    sinks.publish(reports, sinks.load_path(out_dir, "months", load), ["period"])
    holder = F.when(F.sum("lines_after") > 0, F.lit(load))
    sinks.commit_units(figures.groupBy(F.col("period").alias("unit")).agg(holder.alias("load")), f"{out_dir.rstrip('/')}/_months", load)
    return figures


def restated_months(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published figures of every restated month, as its latest restatement left it."""
    held = materialize(sinks.unit_holders(spark, f"{out_dir.rstrip('/')}/_months").select(F.col("unit").alias("period"), "load"))
    loads = [r["load"] for r in held.select("load").distinct().collect()]
    return sinks.read_loads(spark, out_dir, "months", loads).join(held, ["period", "load"], "left_semi").drop("load")


def _lines(source: str, costed: str) -> str:
    return f"""SELECT strftime(d.delivery_ts, '%Y-%m') AS period, c.currency, d.source_file,
         CASE WHEN c.currency = 'IDR' THEN d.amount_idr ELSE d.amount_usd END AS amount, d.qty, k.unit_cost
  FROM {source} d CROSS JOIN (VALUES ('IDR'), ('USD')) AS c(currency)
  LEFT JOIN {costed} k ON k.currency = c.currency AND k.item_code = d.item_code WHERE d.delivery_ts IS NOT NULL"""


def _sums(source: str, label: str) -> str:
    margin = "sum(CAST(CAST(amount AS DOUBLE) - unit_cost * CAST(qty AS DOUBLE) AS DECIMAL(38,6)))"
    return f"""SELECT period, currency, count(*) AS lines_{label}, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS sales_{label},
         CAST(coalesce({margin}, 0) AS DOUBLE) AS margin_{label},
         CAST({margin} AS DOUBLE) / nullif(CAST(sum(CASE WHEN unit_cost IS NOT NULL THEN amount END) AS DOUBLE), 0) AS margin_pct_{label}
  FROM {source} GROUP BY 1, 2"""


RELOAD_RESTATEMENT_SQL = "WITH " + COST_TABLE_CTE + "," + RELOADED_CTE + f""",
old AS ({_lines('deliveries', 'cost_table')}),
new AS ({_lines('reloaded', 'cost_table')}),
touched AS (SELECT DISTINCT period, currency FROM (SELECT * FROM old UNION ALL SELECT * FROM new)
            WHERE source_file IN (SELECT source_file FROM newest)),
b AS ({_sums('old', 'before')}),
a AS ({_sums('new', 'after')})
SELECT period, currency, coalesce(lines_before, 0) AS lines_before, coalesce(lines_after, 0) AS lines_after,
       coalesce(sales_before, 0) AS sales_before, coalesce(sales_after, 0) AS sales_after,
       coalesce(margin_before, 0) AS margin_before, coalesce(margin_after, 0) AS margin_after, margin_pct_before, margin_pct_after
FROM touched LEFT JOIN b USING (period, currency) LEFT JOIN a USING (period, currency)"""
