"""The report as printed: amounts and percentages as text, titles and captions.

Core results stay numeric; this view only formats them.  Amounts round half
to even into whole numbers with comma separators (USD loses its cents too),
ratios print times 100 with one decimal, and nulls print as '' or 'N/A'.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginkit.functions import format_amount, format_percent, format_rate, month_label
from marginkit.operators.coverage import FULL_COVERAGE
from marginkit.operators.sqlparts import LINES_CTE, summary_sql
from marginkit.plans.ranking import rank_globally

SUMMARY_ORDER = ["brand", "product", "customer", "item"]


def summary_display(summaries: DataFrame, threshold: float = FULL_COVERAGE) -> DataFrame:
    """Stacked summaries (see ``report_summaries``) formatted for print.

    The coverage text is shown only where the currency's price coverage is
    below full.  The brand summary never drops a line, so its TOTAL row's
    coverage is the price coverage of the month; it is spread over the
    month's rows with a window instead of a second pass over the lines.
    """
    month = Window.partitionBy("period", "currency")
    price_cov = F.max(F.when((F.col("summary") == "brand") & F.col("is_total"), F.col("coverage"))).over(month)
    key1 = F.when(F.col("is_total"), F.lit("TOTAL")).otherwise(F.col("key1"))
    key2 = (F.when(F.col("summary") != "product", F.lit(None).cast("string"))
            .when(F.col("is_total"), F.lit("ALL")).otherwise(F.col("key2")))
    with_qty = F.col("summary").isin("product", "item")
    shown = summaries.withColumn("show_coverage", F.coalesce(price_cov < threshold, F.lit(False)))
    return shown.select(
        "summary", "period", "currency", "row_rank",
        key1.alias("key1"), key2.alias("key2"),
        F.when(with_qty, format_amount("qty")).alias("qty_text"),
        format_amount("sales").alias("sales_text"),
        format_amount("margin").alias("margin_text"),
        format_percent("margin_pct").alias("margin_pct_text"),
        F.when(F.col("show_coverage"), format_percent("coverage")).alias("coverage_text"),
        format_percent("sales_ratio").alias("sales_ratio_text"),
        format_percent("margin_ratio").alias("margin_ratio_text"),
    )


def _rate_caption(label: str, rate) -> F.Column:
    rate = F.col(rate) if isinstance(rate, str) else rate
    return F.when(rate.isNotNull() & (rate != 0),
                  F.concat(F.lit(label), format_rate(rate), F.lit(" IDR/USD")))


def report_titles(run: DataFrame, run_date: _dt.date | None = None, threshold: float = FULL_COVERAGE) -> DataFrame:
    """Names, titles, run date and rate captions per (period, currency) of the monthly run."""
    date_col = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    suffix = F.when(F.col("currency") == "USD", F.lit(" USD")).otherwise(F.lit(""))
    return run.select(
        "period", "currency",
        F.concat(F.lit("sales analysis report "), F.col("period"), suffix).alias("report_name"),
        F.concat(F.lit("SALES ANALYSIS for "), month_label("period"), F.lit(" "),
                 F.substring("period", 1, 4), F.lit(" ("), F.col("currency"), F.lit(")")).alias("title"),
        F.date_format(date_col, "MMM-dd, yyyy").alias("run_date_text"),
        _rate_caption("FX Sales (delivery) : ", "sales_rate").alias("fx_sales_caption"),
        _rate_caption("FX Cost (inventory) : ", "cost_rate").alias("fx_cost_caption"),
        F.when(F.col("month_coverage") < threshold,
               F.bround(F.col("month_coverage") * 100, 1)).alias("warning_pct"),
    )


def run_headline(run: DataFrame) -> DataFrame:
    """One headline per report: sales and margin % of the month, coverage and both rates.

    ``run`` is the monthly run's figures.  The brand summary's TOTAL row
    covers every line of the month (a null brand counts as ETC), so its sales
    and margin % are the run's own figures and need no second pass.
    """
    rates = F.concat(F.coalesce(format_rate("sales_rate"), F.lit("N/A")), F.lit(" / "),
                     F.coalesce(format_rate("cost_rate"), F.lit("N/A")))
    return run.select("period", "currency",
                      format_amount("sales").alias("sales_text"),
                      format_percent("margin_pct").alias("margin_pct_text"),
                      format_percent("month_coverage").alias("coverage_text"),
                      rates.alias("rates_text"))


# File order of delivery lines, then the remaining columns as tie-breakers.
ROW_ORDER = ["exported_at", "delivery_no", "line_no", "delivery_ts", "buyer", "brand", "item_code",
             "description", "qty", "sales"]

ROW_DATA_COLUMNS = ["row_rank", "delivery_no", "line_no", "delivery_ts", "buyer", "brand", "item_code",
                    "description", "qty", "sales", "unit_cost", "cost_amount", "margin", "margin_pct"]


def row_data_display(lines: DataFrame) -> DataFrame:
    """The line sheet of one report, numbered in delivery-file order.

    ``lines`` should already be limited to one period and currency.  The
    numbering is a distributed sort, not a single-task window.  Lines that
    share the file-order keys are further ordered by their other columns, so
    the numbering is reproducible; identical copies are interchangeable.
    """
    order = [F.col(c).asc() for c in ROW_ORDER]
    ranked = rank_globally(lines, order, as_long=True)
    return ranked.select(*ROW_DATA_COLUMNS)


def _amount_sql(x: str) -> str:
    return f"coalesce(format('{{:,}}', CAST(round_even({x}, 0) AS BIGINT)), '')"


def _pct_sql(x: str) -> str:
    return f"coalesce(format('{{:.1f}}%', {x} * 100), 'N/A')"


def _rate_sql(x: str) -> str:
    return f"format('{{:,}}', CAST(round_even({x}, 0) AS BIGINT))"


_SUMMARIES_SQL = ",".join([
    summary_sql([("key1", "buyer")], False, "margin", tag="_cu"),
    summary_sql([("key1", "type3"), ("key2", "type2")], True, "margin", tag="_pr"),
    summary_sql([("key1", "description")], True, "margin", tag="_it"),
    summary_sql([("key1", "brand")], False, "sales", tag="_br"),
]) + """,
stacked AS (
  SELECT 'customer' AS summary, period, currency, key1, CAST(NULL AS VARCHAR) AS key2, is_total, row_rank,
         CAST(NULL AS DOUBLE) AS qty, sales, margin, margin_pct, coverage, sales_ratio, margin_ratio FROM summ_cu
  UNION ALL SELECT 'product', period, currency, key1, key2, is_total, row_rank, qty, sales, margin, margin_pct,
         coverage, sales_ratio, margin_ratio FROM summ_pr
  UNION ALL SELECT 'item', period, currency, key1, NULL, is_total, row_rank, qty, sales, margin, margin_pct,
         coverage, sales_ratio, margin_ratio FROM summ_it
  UNION ALL SELECT 'brand', period, currency, key1, NULL, is_total, row_rank, NULL, sales, margin, margin_pct,
         coverage, sales_ratio, margin_ratio FROM summ_br),
pc AS (
  SELECT period, currency, CASE WHEN s = 0 THEN 1.0 ELSE c / s END < 0.9999 AS show_coverage
  FROM (SELECT period, currency, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS s,
               CAST(coalesce(sum(costed_amount), 0) AS DOUBLE) AS c FROM line_margins GROUP BY 1, 2))"""

SUMMARY_DISPLAY_SQL = "WITH " + LINES_CTE + "," + _SUMMARIES_SQL + f"""
SELECT summary, period, currency, row_rank,
       CASE WHEN is_total THEN 'TOTAL' ELSE key1 END AS key1,
       CASE WHEN summary <> 'product' THEN NULL WHEN is_total THEN 'ALL' ELSE key2 END AS key2,
       CASE WHEN summary IN ('product', 'item') THEN {_amount_sql('qty')} END AS qty_text,
       {_amount_sql('sales')} AS sales_text, {_amount_sql('margin')} AS margin_text,
       {_pct_sql('margin_pct')} AS margin_pct_text,
       CASE WHEN show_coverage THEN {_pct_sql('coverage')} END AS coverage_text,
       {_pct_sql('sales_ratio')} AS sales_ratio_text, {_pct_sql('margin_ratio')} AS margin_ratio_text
FROM stacked LEFT JOIN pc USING (period, currency)"""

_RUN_SQL = """,
per AS (SELECT period, currency, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS sales,
               CAST(coalesce(sum(margin_amount), 0) AS DOUBLE) AS margin, CAST(coalesce(sum(costed_amount), 0) AS DOUBLE) AS costed
        FROM line_margins GROUP BY 1, 2),
pi AS (SELECT period,
          CAST(coalesce(sum(CASE WHEN currency = 'IDR' THEN amount END), 0) AS DOUBLE) AS s_idr,
          CAST(coalesce(sum(CASE WHEN currency = 'USD' THEN amount END), 0) AS DOUBLE) AS s_usd,
          CAST(coalesce(sum(CASE WHEN currency = 'IDR' THEN cost_value END), 0) AS DOUBLE) AS c_idr,
          CAST(coalesce(sum(CASE WHEN currency = 'USD' THEN cost_value END), 0) AS DOUBLE) AS c_usd,
          CAST(coalesce(sum(CASE WHEN currency = 'IDR' AND cost_amount IS NOT NULL THEN amount END), 0) AS DOUBLE)
            AS k_idr
       FROM line_margins GROUP BY 1),
run AS (
  SELECT per.period, currency, sales, CASE WHEN costed <> 0 THEN margin / costed END AS margin_pct,
         CASE WHEN s_idr = 0 THEN 1.0 ELSE k_idr / s_idr END AS month_coverage,
         CASE WHEN s_usd <> 0 THEN s_idr / s_usd END AS sales_rate,
         CASE WHEN c_usd <> 0 THEN c_idr / c_usd END AS cost_rate
  FROM per JOIN pi USING (period))"""

REPORT_TITLES_SQL = "WITH " + LINES_CTE + _RUN_SQL + f"""
SELECT period, currency,
       'sales analysis report ' || period || CASE WHEN currency = 'USD' THEN ' USD' ELSE '' END AS report_name,
       'SALES ANALYSIS for ' || strftime(strptime(period || '-01', '%Y-%m-%d'), '%b') || ' ' || substr(period, 1, 4)
         || ' (' || currency || ')' AS title,
       strftime(current_date, '%b-%d, %Y') AS run_date_text,
       CASE WHEN sales_rate <> 0 THEN 'FX Sales (delivery) : ' || {_rate_sql('sales_rate')} || ' IDR/USD' END
         AS fx_sales_caption,
       CASE WHEN cost_rate <> 0 THEN 'FX Cost (inventory) : ' || {_rate_sql('cost_rate')} || ' IDR/USD' END
         AS fx_cost_caption,
       CASE WHEN month_coverage < 0.9999 THEN round_even(month_coverage * 100, 1) END AS warning_pct
FROM run"""

RUN_HEADLINE_SQL = "WITH " + LINES_CTE + _RUN_SQL + f"""
SELECT period, currency, {_amount_sql('sales')} AS sales_text, {_pct_sql('margin_pct')} AS margin_pct_text,
       {_pct_sql('month_coverage')} AS coverage_text,
       coalesce({_rate_sql('sales_rate')}, 'N/A') || ' / ' || coalesce({_rate_sql('cost_rate')}, 'N/A') AS rates_text
FROM run"""

ROW_DATA_DISPLAY_SQL = "WITH " + LINES_CTE + """
SELECT row_number() OVER (ORDER BY exported_at, delivery_no, line_no, delivery_ts NULLS FIRST, buyer NULLS FIRST,
         brand NULLS FIRST, item_code NULLS FIRST, description NULLS FIRST, qty NULLS FIRST, sales NULLS FIRST)
         AS row_rank,
       delivery_no, line_no, delivery_ts, buyer, brand, item_code, description, qty, sales, unit_cost,
       cost_amount, margin, margin_pct
FROM line_margins
WHERE currency = 'IDR' AND period = (SELECT max(strftime(delivery_ts, '%Y-%m')) FROM deliveries)"""
