"""Implied IDR-per-USD rates and how they move the margin percentages.

The sales rate divides rupiah by dollar revenue; the cost rate divides
rupiah by dollar cost amounts, each side over its own costed lines.  A zero
divisor gives a null rate, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.functions import ratio
from marginkit.operators.coverage import FULL_COVERAGE, period_totals, with_month_figures
from marginkit.operators.sqlparts import LINES_CTE


def implied_fx(lines: DataFrame) -> DataFrame:
    """Per period: rupiah and dollar sales and cost sums and the two implied rates."""
    totals = period_totals(lines)

    def of(cur: str, col: str):
        return F.coalesce(F.max(F.when(F.col("currency") == cur, F.col(col))), F.lit(0.0))

    agg = totals.groupBy("period").agg(
        of("IDR", "sales").alias("sales_idr"), of("USD", "sales").alias("sales_usd"),
        of("IDR", "cost").alias("cost_idr"), of("USD", "cost").alias("cost_usd"))
    return agg.select("*", ratio("sales_idr", "sales_usd").alias("sales_rate"),
                      ratio("cost_idr", "cost_usd").alias("cost_rate"))


def fx_sheet(lines: DataFrame, threshold: float = FULL_COVERAGE) -> DataFrame:
    """The report's rate sheet: rounded rates, plus coverage % when below full."""
    figures = (with_month_figures(period_totals(lines)).where(F.col("currency") == "IDR")
               .select("period", "sales_rate", "cost_rate", F.col("month_coverage").alias("cov")))
    rows = F.array(
        F.struct(F.lit("sales_rate").alias("item"), F.lit(1).alias("line"),
                 F.bround("sales_rate", 0).alias("value")),
        F.struct(F.lit("cost_rate").alias("item"), F.lit(2).alias("line"),
                 F.bround("cost_rate", 0).alias("value")),
        F.struct(F.lit("coverage_pct").alias("item"), F.lit(3).alias("line"),
                 F.when(F.col("cov") < threshold, F.bround(F.col("cov") * 100, 1)).alias("value")))
    sheet = figures.select("period", "cov", F.inline(rows))
    return (sheet.where((F.col("item") != "coverage_pct") | (F.col("cov") < threshold))
            .select("period", "item", "line", "value"))


def fx_margin_effect(lines: DataFrame) -> DataFrame:
    """Each month's IDR and USD margin % beside the drift between sales and cost rates.

    The margin percentages are those of the brand summary's TOTAL row, which
    covers every line of the period, so the per-currency totals give both.
    """
    totals = period_totals(lines)

    def of(cur: str, col: str):
        return F.max(F.when(F.col("currency") == cur, F.col(col)))

    agg = totals.groupBy("period").agg(
        *[of(cur, c).alias(f"{c}_{cur}") for cur in ("IDR", "USD") for c in ("sales", "cost", "margin", "costed")])
    pct_idr = ratio("margin_IDR", "costed_IDR")
    pct_usd = ratio("margin_USD", "costed_USD")
    sales_rate = ratio(F.coalesce("sales_IDR", F.lit(0.0)), F.coalesce("sales_USD", F.lit(0.0)))
    cost_rate = ratio(F.coalesce("cost_IDR", F.lit(0.0)), F.coalesce("cost_USD", F.lit(0.0)))
    return agg.select(
        "period", pct_idr.alias("margin_pct_idr"), pct_usd.alias("margin_pct_usd"),
        sales_rate.alias("sales_rate"), cost_rate.alias("cost_rate"),
        (ratio(sales_rate, cost_rate) - 1).alias("rate_drift"),
        (pct_idr - pct_usd).alias("pct_gap"))


_FX = """
fx AS (
  SELECT period, sales_idr, sales_usd, cost_idr, cost_usd,
         CASE WHEN sales_usd <> 0 THEN sales_idr / sales_usd END AS sales_rate,
         CASE WHEN cost_usd <> 0 THEN cost_idr / cost_usd END AS cost_rate
  FROM (SELECT period,
          CAST(coalesce(sum(CASE WHEN currency = 'IDR' THEN amount END), 0) AS DOUBLE) AS sales_idr,
          CAST(coalesce(sum(CASE WHEN currency = 'USD' THEN amount END), 0) AS DOUBLE) AS sales_usd,
          CAST(coalesce(sum(CASE WHEN currency = 'IDR' THEN cost_value END), 0) AS DOUBLE) AS cost_idr,
          CAST(coalesce(sum(CASE WHEN currency = 'USD' THEN cost_value END), 0) AS DOUBLE) AS cost_usd
        FROM line_margins GROUP BY period)),
mc AS (
  SELECT period, CASE WHEN s = 0 THEN 1.0 ELSE c / s END AS cov
  FROM (SELECT period, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS s,
               CAST(coalesce(sum(CASE WHEN cost_amount IS NOT NULL THEN amount END), 0) AS DOUBLE) AS c
        FROM line_margins WHERE currency = 'IDR' GROUP BY period))"""

IMPLIED_FX_SQL = "WITH " + LINES_CTE + "," + _FX + """
SELECT period, sales_idr, sales_usd, cost_idr, cost_usd, sales_rate, cost_rate FROM fx"""

FX_SHEET_SQL = "WITH " + LINES_CTE + "," + _FX + """
SELECT period, 'sales_rate' AS item, 1 AS line, round_even(sales_rate, 0) AS value FROM fx
UNION ALL SELECT period, 'cost_rate', 2, round_even(cost_rate, 0) FROM fx
UNION ALL SELECT period, 'coverage_pct', 3, round_even(cov * 100, 1) FROM mc WHERE cov < 0.9999"""

FX_MARGIN_EFFECT_SQL = "WITH " + LINES_CTE + "," + _FX + """,
pct AS (
  SELECT period,
    CAST(coalesce(sum(CASE WHEN currency = 'IDR' THEN margin_amount END), 0) AS DOUBLE)
      / nullif(CAST(coalesce(sum(CASE WHEN currency = 'IDR' THEN costed_amount END), 0) AS DOUBLE), 0) AS margin_pct_idr,
    CAST(coalesce(sum(CASE WHEN currency = 'USD' THEN margin_amount END), 0) AS DOUBLE)
      / nullif(CAST(coalesce(sum(CASE WHEN currency = 'USD' THEN costed_amount END), 0) AS DOUBLE), 0) AS margin_pct_usd
  FROM line_margins GROUP BY period)
SELECT fx.period, margin_pct_idr, margin_pct_usd, sales_rate, cost_rate,
       sales_rate / nullif(cost_rate, 0) - 1 AS rate_drift, margin_pct_idr - margin_pct_usd AS pct_gap
FROM fx JOIN pct USING (period)"""
