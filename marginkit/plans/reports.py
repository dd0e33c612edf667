"""Report-level jobs: one date range in one currency, and many months in both currencies.

Periods and currencies are columns, not loops: one plan covers every month
of a run, and each published dataset is partitioned by period (and
currency) so that a rerun replaces only the months it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.functions import ratio, sum0
from marginkit.operators import costing, coverage, margins, summaries
from marginkit.operators.sqlparts import LINES_CTE, summary_sql
from marginkit.plans.sizing import checked_broadcast, materialize
from marginkit.sources import sinks
from marginkit.sources.tables import (
    COST_OVERRIDES,
    DELIVERIES,
    STOCK_LEDGER,
    check_schema,
)

REPORT_SUMMARY_COLUMNS = ["summary", "key1", "key2", "is_total", "row_rank", "qty", "sales", "margin",
                          "margin_pct", "coverage", "sales_ratio", "margin_ratio"]


def in_latest_month(deliveries: DataFrame) -> DataFrame:
    """Lines delivered in the last month with a line; the scan gets that month's start as a bound."""
    start = deliveries.select(F.trunc(F.to_date(F.max("delivery_ts")), "month").cast("timestamp_ntz")).scalar()
    return deliveries.where(F.col("delivery_ts") >= start)


def month_margin_report(deliveries: DataFrame, ledger: DataFrame, overrides: DataFrame,
                        first_day=None, last_day=None, currency: str = "IDR",
                        snapshot: str | None = None) -> DataFrame:
    """Customer, product, item and brand summaries for one range of whole days in one currency.

    Without a range, the last month with lines is reported.  An empty range
    gives an empty result with the usual columns.
    """
    cost = costing.cost_table_build(ledger, overrides, snapshot)
    if first_day is None:
        deliveries = in_latest_month(deliveries)
    lines = margins.costed_lines(deliveries, cost, first_day, last_day, currencies=(currency,))
    lines = lines.withColumn("_range", F.lit("range"))
    out = summaries.report_summaries(lines, group_cols=["_range"])
    return out.select(*REPORT_SUMMARY_COLUMNS)


def publish_month_report(spark: SparkSession, deliveries: DataFrame, ledger: DataFrame, overrides: DataFrame,
                         out_dir: str, first_day, last_day, currency: str = "IDR",
                         snapshot: str | None = None) -> DataFrame:
    """Publish one range's costed lines and its four summaries; return the summaries.

    Each range and currency has a folder of its own under ``out_dir``, replaced
    as a whole, so a report never takes in lines of another one.  The costed
    lines are written once (and read back with their schema, so an empty range
    still has its columns) and the summaries are computed from that table.
    """
    out = f"{out_dir.rstrip('/')}/{currency}/{first_day}_{last_day}"
    cost = costing.cost_table_build(ledger, overrides, snapshot)
    lines = margins.costed_lines(deliveries, cost, first_day, last_day, currencies=(currency,))
    sinks.publish(lines, f"{out}/line_margins")
    written = spark.read.schema(lines.schema).parquet(f"{out}/line_margins")
    summary = summaries.report_summaries(written.withColumn("_range", F.lit("range")), group_cols=["_range"])
    sinks.publish(summary.select(*REPORT_SUMMARY_COLUMNS), f"{out}/summaries")
    return spark.read.schema(summary.select(*REPORT_SUMMARY_COLUMNS).schema).parquet(f"{out}/summaries")


def publish_uncovered_report(flagged: DataFrame, out_dir: str) -> None:
    """Publish the uncovered-revenue audit of a run: monthly summary, listings and totals.

    ``flagged`` comes from ``coverage.flag_uncovered``.  Each dataset is
    replaced as a whole, once per run.  The uncovered lines are written first
    and the listings and totals computed from them.
    """
    out = out_dir.rstrip("/")
    unc = flagged.where(F.col("uncovered")).select(*coverage.UNCOVERED_COLUMNS)
    sinks.publish(unc, f"{out}/lines")
    unc = flagged.sparkSession.read.schema(unc.schema).parquet(f"{out}/lines")
    sinks.publish(coverage.uncovered_summary(flagged), f"{out}/summary")
    sinks.publish(coverage.uncovered_by_code(unc), f"{out}/by_code")
    sinks.publish(coverage.uncovered_detail(unc), f"{out}/detail")
    sinks.publish(coverage.uncovered_stats(unc), f"{out}/stats")


def run_lines(deliveries: DataFrame, ledger: DataFrame, overrides: DataFrame,
              first_month: str | None = None, last_month: str | None = None,
              snapshot: str | None = None) -> DataFrame:
    """Costed lines of every month of a range, both currencies, one snapshot for all months."""
    cost = costing.cost_table_build(ledger, overrides, snapshot)
    return margins.costed_lines(coverage.dated_lines_in_months(deliveries, first_month, last_month), cost)


def monthly_run_figures(lines: DataFrame) -> DataFrame:
    """Headline figures per (period, currency) with lines: sales, margin, coverages, rates.

    One aggregation over the lines; month coverage and rates come from a
    window over each period's two currency rows.
    """
    return headline_figures(coverage.with_month_figures(coverage.period_totals(lines)))


def headline_figures(figures: DataFrame) -> DataFrame:
    """Headline figures out of the monthly totals of ``coverage.with_month_figures``."""
    return figures.select(
        "period", "currency", "sales", "margin", ratio("margin", "costed").alias("margin_pct"),
        F.when(F.col("sales") == 0, F.lit(1.0)).otherwise(ratio("costed", "sales")).alias("price_coverage"),
        "month_coverage", "sales_rate", "cost_rate")


def monthly_margin_run(deliveries: DataFrame, ledger: DataFrame, overrides: DataFrame,
                       first_month: str | None = None, last_month: str | None = None,
                       snapshot: str | None = None) -> DataFrame:
    """Headline figures of every month report of a range in IDR and USD."""
    return monthly_run_figures(run_lines(deliveries, ledger, overrides, first_month, last_month, snapshot))


#: Datasets of a monthly run; all of them switch to a new run together.
RUN_DATASETS = ("line_margins", "summaries", "headline", "fx_rates")
UNCOVERED_DATASETS = ("lines", "summary", "by_code", "detail", "stats")
#: The uncovered-revenue report belongs to a run as a whole, not to a month.
UNCOVERED_UNIT = "uncovered"


def published_months(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every published month with lines and the run that holds it: period, load."""
    held = sinks.unit_holders(spark, f"{out_dir.rstrip('/')}/_runs")
    return held.where(F.col("unit") != UNCOVERED_UNIT).select(F.col("unit").alias("period"), "load")


def read_monthly_run(spark: SparkSession, out_dir: str, dataset: str = "headline") -> DataFrame:
    """A published dataset (one of ``RUN_DATASETS``) of every month, each as its latest run left it.

    Only folders of runs that still hold a month are read.
    """
    months = checked_broadcast(published_months(spark, out_dir))
    loads = [r["load"] for r in months.select("load").distinct().collect()]  # one run a month at most
    return sinks.read_loads(spark, out_dir, dataset, loads).join(months, ["period", "load"], "left_semi").drop("load")


def read_uncovered_report(spark: SparkSession, out_dir: str, dataset: str = "summary") -> DataFrame:
    """A dataset of the latest uncovered-revenue report (one of ``UNCOVERED_DATASETS``)."""
    load = sinks.unit_holders(spark, f"{out_dir.rstrip('/')}/_runs").where(F.col("unit") == UNCOVERED_UNIT).first()["load"]
    return spark.read.parquet(f"{sinks.load_path(out_dir, 'uncovered', load)}/{dataset}")


def publish_monthly_run(spark: SparkSession, deliveries: DataFrame, ledger: DataFrame, overrides: DataFrame,
                        out_dir: str, first_month: str | None = None, last_month: str | None = None,
                        snapshot: str | None = None) -> DataFrame:
    """Run the monthly reports and publish every dataset of them under ``out_dir``.

    Inputs are checked against their declared schemas first.  Line margins,
    the four summaries (stacked), headline figures, rates and coverage and the
    uncovered-revenue report go to folders of this run.  The costed lines are
    written once and every other dataset is computed from that written table,
    which also cuts the lineage.  At last one small record names the months
    that the run holds, and those of its range that have no lines any more:
    only then do readers (``read_monthly_run``, ``read_uncovered_report``) turn
    to the new figures, for all datasets at once.  A run that stopped before
    has changed nothing and can be repeated; other months keep their run.
    Returns the headline figures of this run.
    """
    check_schema(deliveries, DELIVERIES, "deliveries")
    check_schema(ledger, STOCK_LEDGER, "stock_ledger")
    check_schema(overrides, COST_OVERRIDES, "cost_overrides")
    run = sinks.new_load("run")
    cost = materialize(costing.cost_table_build(ledger, overrides, snapshot))
    lines = margins.costed_lines(coverage.dated_lines_in_months(deliveries, first_month, last_month), cost)

    def publish(df: DataFrame, dataset: str, partition_by: list[str]) -> DataFrame:
        path = sinks.load_path(out_dir, dataset, run)
        sinks.publish(df, path, partition_by)
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)

    written = publish(lines, "line_margins", ["period", "currency"])
    publish(summaries.report_summaries(written), "summaries", ["period", "currency"])
    totals = materialize(coverage.with_month_figures(coverage.period_totals(written)))
    headline = publish(headline_figures(totals), "headline", ["period", "currency"])
    publish(totals.where(F.col("currency") == "IDR").select("period", "sales_rate", "cost_rate", "month_coverage"), "fx_rates", ["period"])
    publish_uncovered_report(coverage.flag_uncovered(deliveries, cost, first_month, last_month), sinks.load_path(out_dir, "uncovered", run))

    months = totals.select("period").distinct()
    covered = F.col("period").between(first_month or "", last_month or "9999-12")
    emptied = published_months(spark, out_dir).where(covered).join(months, "period", "left_anti").select("period")
    held = months.union(spark.createDataFrame([(UNCOVERED_UNIT,)], "unit string")).withColumn("load", F.lit(run))
    record = held.union(emptied.withColumn("load", F.lit(None).cast("string"))).withColumnRenamed("period", "unit")
    sinks.commit_units(materialize(record), f"{out_dir.rstrip('/')}/_runs")
    return headline


def published_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """What is published per dataset, month and currency, read back: rows, sales and margin.

    The datasets are the line margins ('lines') and the four summaries without their TOTAL rows.
    """
    lines = read_monthly_run(spark, out_dir, "line_margins").select(
        F.lit("lines").alias("dataset"), "period", "currency", F.col("amount").alias("sales"), F.col("margin_amount").alias("margin"))
    groups = read_monthly_run(spark, out_dir, "summaries").where("not is_total").select(
        F.col("summary").alias("dataset"), "period", "currency", "sales", "margin")
    return lines.groupBy("dataset", "period", "currency").agg(
        F.count(F.lit(1)).alias("rows"), sum0("sales").alias("sales"), sum0("margin").alias("margin")).unionByName(
        groups.groupBy("dataset", "period", "currency").agg(
            F.count(F.lit(1)).alias("rows"), sum0("sales").alias("sales"), sum0("margin").alias("margin")))


def publish_and_rerun(spark: SparkSession, deliveries: DataFrame, ledger: DataFrame, overrides: DataFrame, out_dir: str,
                      withdrawn_from: str = "2026-07-01 00:00:00", first_month: str = "2026-04", last_month: str = "2026-06") -> DataFrame:
    """Publish every month, withdraw late exports, rerun some months and read back what is published then.

    A reconciliation for operators: the months of the rerun hold only what the remaining lines
    give, every other month keeps the figures of the first run.
    """
    publish_monthly_run(spark, deliveries, ledger, overrides, out_dir)
    remaining = deliveries.where(F.col("exported_at") < F.to_timestamp_ntz(F.lit(withdrawn_from)))
    publish_monthly_run(spark, remaining, ledger, overrides, out_dir, first_month, last_month)
    return published_totals(spark, out_dir)


def uncovered_revenue_report(deliveries: DataFrame, cost_table: DataFrame,
                             first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Monthly uncosted rupiah revenue with a TOTAL row."""
    return coverage.uncovered_summary(coverage.flag_uncovered(deliveries, cost_table, first_month, last_month))


MONTH_MARGIN_REPORT_SQL = "WITH " + LINES_CTE + """,
rng AS (SELECT * FROM line_margins
        WHERE currency = 'IDR' AND period = (SELECT max(strftime(delivery_ts, '%Y-%m')) FROM deliveries
                                             WHERE delivery_ts IS NOT NULL)),
""" + ",".join([
    summary_sql([("key1", "buyer")], False, "margin", "rng", "_cu"),
    summary_sql([("key1", "type3"), ("key2", "type2")], True, "margin", "rng", "_pr"),
    summary_sql([("key1", "description")], True, "margin", "rng", "_it"),
    summary_sql([("key1", "brand")], False, "sales", "rng", "_br"),
]) + """
SELECT 'customer' AS summary, key1, CAST(NULL AS VARCHAR) AS key2, is_total, row_rank, CAST(NULL AS DOUBLE) AS qty,
       sales, margin, margin_pct, coverage, sales_ratio, margin_ratio FROM summ_cu
UNION ALL SELECT 'product', key1, key2, is_total, row_rank, qty, sales, margin, margin_pct, coverage,
       sales_ratio, margin_ratio FROM summ_pr
UNION ALL SELECT 'item', key1, NULL, is_total, row_rank, qty, sales, margin, margin_pct, coverage,
       sales_ratio, margin_ratio FROM summ_it
UNION ALL SELECT 'brand', key1, NULL, is_total, row_rank, NULL, sales, margin, margin_pct, coverage,
       sales_ratio, margin_ratio FROM summ_br"""

MONTHLY_MARGIN_RUN_SQL = "WITH " + LINES_CTE + """,
per AS (SELECT period, currency, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS sales,
               CAST(coalesce(sum(margin_amount), 0) AS DOUBLE) AS margin, CAST(coalesce(sum(costed_amount), 0) AS DOUBLE) AS costed
        FROM line_margins GROUP BY 1, 2),
pi AS (SELECT period,
          CAST(coalesce(sum(CASE WHEN currency = 'IDR' THEN amount END), 0) AS DOUBLE) AS s_idr,
          CAST(coalesce(sum(CASE WHEN currency = 'USD' THEN amount END), 0) AS DOUBLE) AS s_usd,
          CAST(coalesce(sum(CASE WHEN currency = 'IDR' THEN cost_value END), 0) AS DOUBLE) AS c_idr,
          CAST(coalesce(sum(CASE WHEN currency = 'USD' THEN cost_value END), 0) AS DOUBLE) AS c_usd,
          CAST(coalesce(sum(CASE WHEN currency = 'IDR' AND cost_amount IS NOT NULL THEN amount END), 0) AS DOUBLE) AS k_idr
       FROM line_margins GROUP BY 1)
SELECT per.period, currency, sales, margin,
       CASE WHEN costed <> 0 THEN margin / costed END AS margin_pct,
       CASE WHEN sales = 0 THEN 1.0 ELSE costed / sales END AS price_coverage,
       CASE WHEN s_idr = 0 THEN 1.0 ELSE k_idr / s_idr END AS month_coverage,
       CASE WHEN s_usd <> 0 THEN s_idr / s_usd END AS sales_rate,
       CASE WHEN c_usd <> 0 THEN c_idr / c_usd END AS cost_rate
FROM per JOIN pi USING (period)"""



# What is published after the months of April to June 2026 ran again without the exports taken from July on.
PUBLISHED_AFTER_RERUN_SQL = "WITH " + LINES_CTE + """,
held AS (SELECT * FROM line_margins
         WHERE NOT (period BETWEEN '2026-04' AND '2026-06' AND exported_at >= TIMESTAMP '2026-07-01 00:00:00')),
groups AS (
  SELECT 'customer' AS dataset, period, currency, amount, margin_amount, buyer AS k1, '' AS k2 FROM held WHERE buyer IS NOT NULL
  UNION ALL SELECT 'product', period, currency, amount, margin_amount, type3, type2 FROM held
            WHERE type3 IS NOT NULL AND type2 IS NOT NULL
  UNION ALL SELECT 'item', period, currency, amount, margin_amount, description, '' FROM held WHERE description IS NOT NULL
  UNION ALL SELECT 'brand', period, currency, amount, margin_amount, brand, '' FROM held WHERE brand IS NOT NULL)
SELECT 'lines' AS dataset, period, currency, count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS sales,
       CAST(coalesce(sum(margin_amount), 0) AS DOUBLE) AS margin FROM held GROUP BY ALL
UNION ALL
SELECT dataset, period, currency, count(DISTINCT (k1, k2)), CAST(coalesce(sum(amount), 0) AS DOUBLE),
       CAST(coalesce(sum(margin_amount), 0) AS DOUBLE) FROM groups GROUP BY ALL"""
