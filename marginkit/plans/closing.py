"""The monthly close: each month is reported once, with its own ledger, and then stays as it was."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.functions import month_start, period_of, ratio, sum0
from marginkit.operators import costing, margins, summaries
from marginkit.plans.sizing import checked_broadcast, materialize
from marginkit.sources import sinks

DAYS_TO_CLOSE = 7
#: A line that keeps more than this share of its sales as margin is worth a look.
OUTLIER_MARGIN = 0.5


def closing_moment(day: str | Column = "delivery_ts", days: int = DAYS_TO_CLOSE) -> Column:
    """When the month of a day closes: some days after the start of the next month."""
    next_month = F.add_months(F.trunc(F.to_date(day), "month"), 1)
    return F.date_add(next_month, days).cast("timestamp_ntz")


#: The cost history in the log of closed months: one table for all of them.
HISTORY_UNIT = "cost history"


def published_cost_history(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The cost history as the latest close left it, or None before the first one."""
    held = sinks.unit_holders(spark, f"{out_dir.rstrip('/')}/_closed").where(F.col("unit") == HISTORY_UNIT).first()
    return held and spark.read.parquet(sinks.load_path(out_dir, "cost_history", held["load"]))


def updated_cost_history(history: DataFrame | None, ledger: DataFrame) -> DataFrame:
    """``history`` with every later snapshot of ``ledger`` folded in, in month order."""
    if history is None:
        return costing.cost_history(costing.cost_keep_last(ledger))
    newest = history.agg(F.max("valid_to")).first()[0] or ""
    later = ledger.where(F.col("snapshot") > newest)
    for snapshot in sorted(r[0] for r in later.select("snapshot").distinct().collect()):  # one a month
        kept = costing.cost_keep_last(later.where(F.col("snapshot") == snapshot)).select("currency", "item_code", "cost")
        history = materialize(costing.merge_cost_history(history, kept, snapshot))
    return history


def closing_figures(lines: DataFrame, costs: DataFrame, history: DataFrame) -> DataFrame:
    """What each closed month shows per currency: its cost table, its sales and margin, its outliers.

    `lines` are the costed lines of the months to close, `costs` the cost tables of their
    snapshots and `history` the cost runs, of which those starting in the month are new costs.
    """
    outlier = F.coalesce(F.col("margin_pct") > OUTLIER_MARGIN, F.lit(False))
    sums = lines.groupBy("period", "currency").agg(
        F.count(F.lit(1)).alias("lines"), sum0("amount").alias("sales"), sum0("margin_amount").alias("margin"),
        sum0("costed_amount").alias("costed"), F.count_if(outlier).alias("outliers"))
    items = costs.groupBy(F.col("snapshot").alias("period"), "currency").agg(F.count(F.lit(1)).alias("items"))
    new = history.groupBy(F.col("valid_from").alias("period"), "currency").agg(F.count(F.lit(1)).alias("new_costs"))
    return (sums.join(items, ["period", "currency"], "left").join(new, ["period", "currency"], "left")
            .select("period", "currency", F.coalesce("items", F.lit(0)).alias("items"),
                    F.coalesce("new_costs", F.lit(0)).alias("new_costs"), "lines", "sales", "margin",
                    ratio("margin", "costed").alias("margin_pct"), ratio("costed", "sales").alias("coverage"),
                    "outliers"))


def close_months(spark: SparkSession, deliveries: DataFrame, ledger: DataFrame, overrides: DataFrame,
                 out_dir: str, days: int = DAYS_TO_CLOSE, as_of: str | None = None) -> DataFrame:
    """Close every month that has a ledger snapshot and is not closed yet; return all closing figures.

    Months whose closing moment lies after ``as_of`` ('yyyy-MM-dd HH:mm:ss', the time of the run)
    stay open, since lines can still arrive for them; without it, every month in ``ledger`` closes.

    A month's report takes the lines exported by its closing moment and costs them with the
    snapshot of the same month. Its cost table, line margins, summaries and figures are written
    under ``out_dir``, and only then is the month marked as closed: a stopped run is repeated over
    the same partitions, and later lines or ledgers never change a closed month. Each close folds
    the later snapshots in ``ledger`` into the published cost history, whose earlier runs stay.
    """
    out = out_dir.rstrip("/")
    closed = sinks.committed_units(spark, f"{out}/_closed").select(F.col("unit").alias("period"))
    in_time = deliveries.where(F.col("exported_at") <= closing_moment(days=days))
    months = (in_time.select(period_of("delivery_ts").alias("period")).distinct()
              .join(ledger.select(F.col("snapshot").alias("period")).distinct(), "period", "left_semi"))
    if as_of is not None:
        months = months.where(closing_moment(month_start("period"), days) <= F.to_timestamp_ntz(F.lit(as_of)))
    months = checked_broadcast(months.join(closed, "period", "left_anti"))

    costs = materialize(costing.cost_tables_by_snapshot(ledger, overrides)
                        .join(months, F.col("snapshot") == months["period"], "left_semi"))
    sinks.publish(costs, f"{out}/cost_table", ["snapshot", "currency"])
    history, load = updated_cost_history(published_cost_history(spark, out), ledger), sinks.new_load("close")
    sinks.publish(history, sinks.load_path(out, "cost_history", load))
    history = spark.read.schema(history.schema).parquet(sinks.load_path(out, "cost_history", load))

    due = in_time.withColumn("_due", period_of("delivery_ts")).join(months, F.col("_due") == months["period"], "left_semi")
    lines = margins.costed_lines(due.drop("_due"), costs, match_period=True)
    sinks.publish(lines, f"{out}/line_margins", ["period", "currency"])
    written = spark.read.schema(lines.schema).parquet(f"{out}/line_margins").join(months, "period", "left_semi")
    sinks.publish(summaries.report_summaries(written), f"{out}/summaries", ["period", "currency"])
    figures = closing_figures(written, costs, history)
    sinks.publish(figures, f"{out}/figures", ["period", "currency"])
    units = months.select(F.col("period").alias("unit")).union(spark.createDataFrame([(HISTORY_UNIT,)], "unit string"))
    sinks.commit_units(units, f"{out}/_closed", load)
    return spark.read.schema(figures.schema).parquet(f"{out}/figures").select(*figures.columns)
