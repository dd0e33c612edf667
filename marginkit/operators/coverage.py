"""How much revenue has a known cost, and which revenue has none.

Three coverages exist on purpose.  Price coverage (per currency) needs a unit
cost; month coverage (rupiah only) needs a cost amount, so a line with a
null quantity counts as uncosted there; the uncovered audit matches trimmed
codes against the rupiah cost table and reports a 0-100 percentage.

Membership tests are joins against the item-sized set of costed codes, never
a collected Python set, and null codes stay uncovered (an anti-join keeps
them, where ``NOT IN`` would drop them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginkit.functions import clean_code, period_of, ratio, sum0
from marginkit.operators.costing import costed_codes
from marginkit.operators.sqlparts import COST_TABLE_CTE, LINES_CTE, trim_ws
from marginkit.plans.ranking import rank_globally
from marginkit.plans.sizing import checked_broadcast

FULL_COVERAGE = 0.9999

UNCOVERED_COLUMNS = ["period", "code", "delivery_no", "line_no", "item_code", "description", "brand",
                     "type3", "type2", "qty", "amount_idr"]
LISTING_KEYS = ["item_code", "description", "brand", "type3", "type2"]


def period_totals(lines: DataFrame) -> DataFrame:
    """Every sum the report-level figures need, one row per (period, currency).

    Coverage, exchange rates and headline figures are all derived from this
    small pre-aggregate, so a report reads and aggregates the lines once;
    Spark reuses the identical aggregation exchange wherever it appears twice.
    """
    return lines.groupBy("period", "currency").agg(
        sum0("amount").alias("sales"),
        sum0("costed_amount").alias("costed"),
        sum0(F.when(F.col("cost_amount").isNotNull(), F.col("amount"))).alias("with_cost_amount"),
        sum0("margin_amount").alias("margin"),
        sum0("cost_value").alias("cost"),
        F.count(F.lit(1)).alias("lines"))


def _coverage(costed: str, sales: str):
    return F.when(F.col(sales) == 0, F.lit(1.0)).otherwise(ratio(costed, sales))


def price_coverage(lines: DataFrame) -> DataFrame:
    """Share of revenue with a unit cost per (period, currency); 1 when revenue sums to 0."""
    return (period_totals(lines)
            .select("period", "currency", "sales", "costed", _coverage("costed", "sales").alias("coverage")))


def month_coverage_of(totals: DataFrame) -> DataFrame:
    return (totals.where(F.col("currency") == "IDR")
            .select("period", F.col("sales").alias("sales_idr"), F.col("with_cost_amount").alias("costed_idr"))
            .withColumn("coverage", _coverage("costed_idr", "sales_idr")))


def month_coverage(lines: DataFrame) -> DataFrame:
    """Share of rupiah revenue whose line has a cost amount; drives the report warning."""
    return month_coverage_of(period_totals(lines))


def with_month_figures(totals: DataFrame) -> DataFrame:
    """Adds the period's rupiah-based month coverage and both implied rates to every currency row.

    A window over the period on the small pre-aggregate: no second pass over lines.
    """
    per = Window.partitionBy("period")

    def of(cur: str, col: str):
        return F.max(F.when(F.col("currency") == cur, F.col(col))).over(per)

    month_cov = F.when(of("IDR", "sales") == 0, F.lit(1.0)).otherwise(ratio(of("IDR", "with_cost_amount"),
                                                                             of("IDR", "sales")))
    return totals.select(
        "*", month_cov.alias("month_coverage"),
        ratio(F.coalesce(of("IDR", "sales"), F.lit(0.0)), F.coalesce(of("USD", "sales"), F.lit(0.0))).alias("sales_rate"),
        ratio(F.coalesce(of("IDR", "cost"), F.lit(0.0)), F.coalesce(of("USD", "cost"), F.lit(0.0))).alias("cost_rate"))


def coverage_flags(lines: DataFrame, threshold: float = FULL_COVERAGE) -> DataFrame:
    """Whether summaries show a coverage column and whether the report carries a warning."""
    return (with_month_figures(period_totals(lines))
            .select("period", "currency",
                    (_coverage("costed", "sales") < threshold).alias("show_coverage"),
                    (F.col("month_coverage") < threshold).alias("warning")))


def dated_lines_in_months(deliveries: DataFrame, first_month: str | None = None,
                          last_month: str | None = None) -> DataFrame:
    """Delivery lines with a delivery date, limited to a month range when given."""
    d = deliveries.where(F.col("delivery_ts").isNotNull())
    if first_month is not None:
        d = d.where(F.col("delivery_ts") >= F.to_timestamp_ntz(F.lit(f"{first_month}-01")))
    if last_month is not None:
        nxt = F.add_months(F.to_date(F.lit(f"{last_month}-01")), 1)
        d = d.where(F.col("delivery_ts") < F.to_timestamp_ntz(F.date_format(nxt, "yyyy-MM-dd")))
    return d


def flag_uncovered(deliveries: DataFrame, cost_table: DataFrame, first_month=None, last_month=None) -> DataFrame:
    """Dated lines with ``period``, trimmed ``code`` and ``uncovered`` (no rupiah cost for the code)."""
    codes = checked_broadcast(costed_codes(cost_table.where(F.col("currency") == "IDR")).select(
        "code", F.lit(True).alias("_costed")))
    d = dated_lines_in_months(deliveries, first_month, last_month).select(
        "*", period_of("delivery_ts").alias("period"), clean_code("item_code").alias("code"))
    return (d.join(codes, "code", "left")
            .withColumn("uncovered", F.col("_costed").isNull())
            .drop("_costed"))


def uncovered_lines(deliveries: DataFrame, cost_table: DataFrame, first_month=None, last_month=None) -> DataFrame:
    """Dated lines whose trimmed code has no rupiah cost, null codes included, raw columns."""
    codes = checked_broadcast(costed_codes(cost_table.where(F.col("currency") == "IDR")).select("code"))
    d = dated_lines_in_months(deliveries, first_month, last_month).select(
        "*", period_of("delivery_ts").alias("period"), clean_code("item_code").alias("code"))
    return d.join(codes, "code", "left_anti").select(*UNCOVERED_COLUMNS)


def _listing_lines(uncovered: DataFrame, keep_null_keys: bool) -> DataFrame:
    if keep_null_keys:
        return uncovered
    present = F.lit(True)
    for k in LISTING_KEYS:
        present = present & F.col(k).isNotNull()
    return uncovered.where(present)


def uncovered_by_code(uncovered: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Uncosted rupiah revenue by raw code, description, brand and types; largest first.

    A line with a null in any of the five keys leaves the listing unless
    ``keep_null_keys`` is set.
    """
    keyed = _listing_lines(uncovered, keep_null_keys)
    grouped = keyed.groupBy(*LISTING_KEYS).agg(
        sum0("qty").alias("qty"), sum0("amount_idr").alias("sales_idr"), F.count(F.lit(1)).alias("rows"))
    return rank_globally(grouped, [F.col("sales_idr").desc(), *[F.col(k).asc() for k in LISTING_KEYS]])


def uncovered_detail(uncovered: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Uncosted rupiah revenue by month, code, description, brand and types."""
    keyed = _listing_lines(uncovered, keep_null_keys)
    grouped = keyed.groupBy("period", *LISTING_KEYS).agg(
        sum0("qty").alias("qty"), sum0("amount_idr").alias("sales_idr"))
    order = [F.col("period").asc(), F.col("sales_idr").desc(), *[F.col(k).asc() for k in LISTING_KEYS]]
    return rank_globally(grouped, order)


def uncovered_code_months(uncovered: DataFrame) -> DataFrame:
    """How long each uncosted code has sold without a cost: first and last month, months, lines, revenue.

    Codes are trimmed (case kept); null codes, which no cost can be
    registered for, are left out.  Codes selling uncosted month after month
    are the ones to register first.
    """
    return (uncovered.where(F.col("code").isNotNull())
            .groupBy("code")
            .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"),
                 F.count_distinct("period").alias("months"), F.count(F.lit(1)).alias("lines"),
                 sum0("amount_idr").alias("sales_idr")))


def uncovered_stats(uncovered: DataFrame) -> DataFrame:
    """Run totals of uncosted revenue: amount, lines and distinct trimmed codes."""
    return uncovered.agg(sum0("amount_idr").alias("uncovered_idr"),
                         F.count(F.lit(1)).alias("rows"),
                         F.count_distinct("code").alias("codes"))


def uncovered_summary(flagged: DataFrame) -> DataFrame:
    """Per month: sales, uncovered sales, uncovered rows and coverage %, plus a TOTAL row.

    One aggregation with grouping sets: the month groups and the TOTAL come
    from the same pass, and the TOTAL's percentage is recomputed from sums.
    """
    unc = F.col("uncovered")
    agg = flagged.groupingSets([["period"], []], "period").agg(
        sum0("amount_idr").alias("sales_idr"),
        sum0(F.when(unc, F.col("amount_idr"))).alias("uncovered_idr"),
        F.count_if(unc).alias("uncovered_rows"),
        F.grouping("period").alias("_g"))
    is_total = F.col("_g") == 1
    return agg.select(
        F.when(is_total, F.lit("TOTAL")).otherwise(F.col("period")).alias("period"),
        is_total.alias("is_total"), "sales_idr", "uncovered_idr", "uncovered_rows",
        ((1 - ratio("uncovered_idr", "sales_idr")) * 100).alias("coverage_pct"))


def padded_code_gap(lines: DataFrame, cost_table: DataFrame) -> DataFrame:
    """Revenue left uncosted only because its code carries white space."""
    codes = checked_broadcast(costed_codes(cost_table))
    gap = (lines.where(F.col("unit_cost").isNull())
           .withColumn("code", clean_code("item_code"))
           .join(codes, ["currency", "code"], "left_semi"))
    return gap.groupBy("period", "currency").agg(F.count(F.lit(1)).alias("lines"), sum0("amount").alias("sales"))


PRICE_COVERAGE_SQL = "WITH " + LINES_CTE + """
SELECT period, currency, sales, costed, CASE WHEN sales = 0 THEN 1.0 ELSE costed / sales END AS coverage
FROM (SELECT period, currency, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS sales,
             CAST(coalesce(sum(costed_amount), 0) AS DOUBLE) AS costed
      FROM line_margins GROUP BY period, currency)"""

MONTH_COVERAGE_SQL = "WITH " + LINES_CTE + """
SELECT period, sales_idr, costed_idr, CASE WHEN sales_idr = 0 THEN 1.0 ELSE costed_idr / sales_idr END AS coverage
FROM (SELECT period, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS sales_idr,
             CAST(coalesce(sum(CASE WHEN cost_amount IS NOT NULL THEN amount END), 0) AS DOUBLE) AS costed_idr
      FROM line_margins WHERE currency = 'IDR' GROUP BY period)"""

COVERAGE_FLAGS_SQL = "WITH " + LINES_CTE + """,
pc AS (SELECT period, currency, CASE WHEN s = 0 THEN 1.0 ELSE c / s END AS cov FROM (
         SELECT period, currency, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS s,
                CAST(coalesce(sum(costed_amount), 0) AS DOUBLE) AS c FROM line_margins GROUP BY 1, 2)),
mc AS (SELECT period, CASE WHEN s = 0 THEN 1.0 ELSE c / s END AS cov FROM (
         SELECT period, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS s,
                CAST(coalesce(sum(CASE WHEN cost_amount IS NOT NULL THEN amount END), 0) AS DOUBLE) AS c
         FROM line_margins WHERE currency = 'IDR' GROUP BY 1))
SELECT pc.period, pc.currency, pc.cov < 0.9999 AS show_coverage, mc.cov < 0.9999 AS warning
FROM pc LEFT JOIN mc USING (period)"""

UNCOVERED_CTE = COST_TABLE_CTE + f""",
idr_codes AS (SELECT DISTINCT {trim_ws('item_code')} AS code FROM cost_table WHERE currency = 'IDR'),
flagged AS (
  SELECT d.*, strftime(d.delivery_ts, '%Y-%m') AS period, {trim_ws('d.item_code')} AS code,
         NOT EXISTS (SELECT 1 FROM idr_codes k WHERE k.code = {trim_ws('d.item_code')}) AS uncovered
  FROM deliveries d WHERE d.delivery_ts IS NOT NULL),
uncovered AS (SELECT * FROM flagged WHERE uncovered)"""

UNCOVERED_LINES_SQL = "WITH " + UNCOVERED_CTE + """
SELECT period, code, delivery_no, line_no, item_code, description, brand, type3, type2, qty, amount_idr
FROM uncovered"""

UNCOVERED_BY_CODE_SQL = "WITH " + UNCOVERED_CTE + """
SELECT *, row_number() OVER (ORDER BY sales_idr DESC, item_code, description, brand, type3, type2) AS row_rank
FROM (SELECT item_code, description, brand, type3, type2,
             CAST(coalesce(sum(qty), 0) AS DOUBLE) AS qty, CAST(coalesce(sum(amount_idr), 0) AS DOUBLE) AS sales_idr,
             count(*) AS rows
      FROM uncovered
      WHERE item_code IS NOT NULL AND description IS NOT NULL AND brand IS NOT NULL
        AND type3 IS NOT NULL AND type2 IS NOT NULL
      GROUP BY 1, 2, 3, 4, 5)"""

UNCOVERED_DETAIL_SQL = "WITH " + UNCOVERED_CTE + """
SELECT *, row_number() OVER (ORDER BY period, sales_idr DESC, item_code, description, brand, type3, type2) AS row_rank
FROM (SELECT period, item_code, description, brand, type3, type2,
             CAST(coalesce(sum(qty), 0) AS DOUBLE) AS qty, CAST(coalesce(sum(amount_idr), 0) AS DOUBLE) AS sales_idr
      FROM uncovered
      WHERE item_code IS NOT NULL AND description IS NOT NULL AND brand IS NOT NULL
        AND type3 IS NOT NULL AND type2 IS NOT NULL
      GROUP BY 1, 2, 3, 4, 5, 6)"""

UNCOVERED_CODE_MONTHS_SQL = "WITH " + UNCOVERED_CTE + """
SELECT code, min(period) AS first_period, max(period) AS last_period, count(DISTINCT period) AS months,
       count(*) AS lines, CAST(coalesce(sum(amount_idr), 0) AS DOUBLE) AS sales_idr
FROM uncovered WHERE code IS NOT NULL GROUP BY code"""

UNCOVERED_STATS_SQL = "WITH " + UNCOVERED_CTE + """
SELECT CAST(coalesce(sum(amount_idr), 0) AS DOUBLE) AS uncovered_idr, count(*) AS rows,
       count(DISTINCT code) AS codes
FROM uncovered"""

UNCOVERED_REVENUE_REPORT_SQL = "WITH " + UNCOVERED_CTE + """,
m AS (SELECT period, false AS is_total, CAST(coalesce(sum(amount_idr), 0) AS DOUBLE) AS sales_idr,
             CAST(coalesce(sum(CASE WHEN uncovered THEN amount_idr END), 0) AS DOUBLE) AS uncovered_idr,
             count(*) FILTER (WHERE uncovered) AS uncovered_rows
      FROM flagged GROUP BY period
      UNION ALL
      SELECT 'TOTAL', true, CAST(coalesce(sum(amount_idr), 0) AS DOUBLE),
             CAST(coalesce(sum(CASE WHEN uncovered THEN amount_idr END), 0) AS DOUBLE),
             count(*) FILTER (WHERE uncovered)
      FROM flagged)
SELECT period, is_total, sales_idr, uncovered_idr, uncovered_rows,
       CASE WHEN sales_idr <> 0 THEN (1 - uncovered_idr / sales_idr) * 100 END AS coverage_pct
FROM m"""

PADDED_CODE_GAP_SQL = "WITH " + LINES_CTE + f""",
codes AS (SELECT DISTINCT currency, {trim_ws('item_code')} AS code FROM cost_table)
SELECT period, currency, count(*) AS lines, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS sales
FROM line_margins l
WHERE unit_cost IS NULL
  AND EXISTS (SELECT 1 FROM codes c WHERE c.currency = l.currency AND c.code = {trim_ws('l.item_code')})
GROUP BY period, currency"""
