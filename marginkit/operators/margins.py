"""Delivery lines costed per currency.

Revenue always counts, with or without a cost: the cost join is a left join
on the exact, untrimmed item code.  Margin divides by costed revenue only.

Scale: deliveries are the fact table.  The cost table is turned into one row
per item with a column per currency before the join, so the fact side is
read and joined once and only then split into its two currency rows.  The
item-sized side is materialised and counted first and broadcast only under
a row bound (``plans.sizing``); above it the join stays a sort-merge join
whose skewed partitions (hot items) adaptive execution splits.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginkit.functions import clean_code, day_start, period_of, ratio, sum0
from marginkit.operators.costing import CURRENCIES, source_code, source_name
from marginkit.operators.sqlparts import KEEP_LAST_CTE, LINES_CTE, num, trim_ws
from marginkit.plans.sizing import checked_broadcast

AMOUNT_COLUMNS = {"IDR": "amount_idr", "USD": "amount_usd"}

# Money amounts summed exactly: six decimals, as the source amounts carry.
MONEY = "decimal(38,6)"

LINE_COLUMNS = ["delivery_no", "line_no", "delivery_ts", "buyer", "brand", "item_code", "description",
                "type2", "type3", "qty", "period", "currency", "sales", "unit_cost", "cost_amount",
                "margin", "costed_sales", "margin_pct"]


def _day(value) -> _dt.date:
    if isinstance(value, str):
        return _dt.date.fromisoformat(value[:10])
    if isinstance(value, _dt.datetime):
        return value.date()
    return value


def in_day_range(first_day, last_day, ts: str = "delivery_ts") -> Column:
    """From the start of the first day up to, not including, the start of the day after the last.

    Any time on the last day counts.  Both bounds are constants, so the
    predicate reaches the Parquet scan.
    """
    start = _day(first_day)
    stop = _day(last_day) + _dt.timedelta(days=1)
    return (F.col(ts) >= day_start(start)) & (F.col(ts) < day_start(stop))


def period_filter(deliveries: DataFrame, first_day="2026-06-01", last_day="2026-06-30") -> DataFrame:
    """Delivery lines delivered within a range of whole days, all columns, repeats kept."""
    return deliveries.where(in_day_range(first_day, last_day))


def wide_costs(cost_table: DataFrame, keys: tuple[str, ...] = ("item_code",)) -> DataFrame:
    """One row per exact item code (and any extra key) with the unit cost and its source per currency."""
    codes = source_code(F.col("cost_source"))
    aggs = []
    for cur in CURRENCIES:
        hit = F.col("currency") == cur
        aggs.append(F.max(F.when(hit, F.col("unit_cost"))).alias(f"unit_cost_{cur}"))
        aggs.append(F.max(F.when(hit, codes)).alias(f"source_no_{cur}"))
    return cost_table.groupBy(*keys).agg(*aggs)


def costed_lines(deliveries: DataFrame, cost_table: DataFrame, first_day=None, last_day=None,
                 currencies=CURRENCIES, match_period: bool = False, trim_keys: bool = False) -> DataFrame:
    """Every dated delivery line once per currency, with unit cost, cost amount and margin.

    Besides the report columns it keeps ``amount`` (the exact decimal sales),
    ``costed_amount``, ``margin_amount`` and ``cost_value`` (margin and cost
    amount fixed to six decimals), ``cost_source``, ``exported_at`` and
    ``source_file``.  Sums run over the decimals, so totals are exact and do
    not depend on how lines are partitioned or ordered.

    With ``match_period`` the cost table carries a ``snapshot`` column and a
    line takes the cost of the snapshot of its own month.  By default codes
    match exactly, so a padded code finds no cost (the report's behaviour);
    ``trim_keys`` matches codes trimmed of white space on both sides instead;
    where two cost codes differ only by padding, the one with the highest
    ``row_no`` is used.
    """
    if trim_keys:
        ranked = Window.partitionBy("currency", "_code").orderBy(F.col("row_no").desc())
        cost_table = (cost_table.withColumn("_code", clean_code("item_code"))
                      .withColumn("_n", F.row_number().over(ranked)).where(F.col("_n") == 1)
                      .drop("item_code", "_n").withColumnRenamed("_code", "item_code"))
    d = deliveries.where(F.col("delivery_ts").isNotNull())
    if first_day is not None:
        d = d.where(in_day_range(first_day, last_day))
    if match_period:
        d = d.withColumn("_month", period_of("delivery_ts"))
        costs = checked_broadcast(
            wide_costs(cost_table.withColumnRenamed("snapshot", "_month"), ("_month", "item_code")))
        joined = d.join(costs, ["_month", "item_code"], "left").drop("_month")
    elif trim_keys:
        costs = checked_broadcast(wide_costs(cost_table).withColumnRenamed("item_code", "_code"))
        joined = d.withColumn("_code", clean_code("item_code")).join(costs, "_code", "left").drop("_code")
    else:
        joined = d.join(checked_broadcast(wide_costs(cost_table)), "item_code", "left")
    per_currency = F.array(*[
        F.struct(F.lit(cur).alias("currency"), F.col(AMOUNT_COLUMNS[cur]).alias("amount"),
                 F.col(f"unit_cost_{cur}").alias("unit_cost"),
                 source_name(f"source_no_{cur}").alias("cost_source"))
        for cur in currencies
    ])
    lines = joined.select(
        "delivery_no", "line_no", "delivery_ts", "buyer",
        F.coalesce(F.col("brand"), F.lit("ETC")).alias("brand"),
        "item_code", "description", "type2",
        F.when(F.col("type3") == "Others", F.lit("ETC")).otherwise(F.col("type3")).alias("type3"),
        "qty", period_of("delivery_ts").alias("period"), "exported_at", "source_file",
        F.inline(per_currency))
    sales = F.col("amount").cast("double")
    cost_amount = F.col("unit_cost") * F.col("qty").cast("double")
    margin = sales - cost_amount
    costed = F.col("unit_cost").isNotNull()
    return lines.select(
        "*",
        sales.alias("sales"),
        cost_amount.alias("cost_amount"),
        margin.alias("margin"),
        margin.cast(MONEY).alias("margin_amount"),
        cost_amount.cast(MONEY).alias("cost_value"),
        F.when(costed, sales).alias("costed_sales"),
        F.when(costed, F.col("amount")).alias("costed_amount"),
        ratio(margin, sales).alias("margin_pct"),
    )


def line_margins(deliveries: DataFrame, cost_table: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """The audit table of costed lines in the report's columns."""
    return costed_lines(deliveries, cost_table, first_day, last_day).select(*LINE_COLUMNS)


def active_periods(deliveries: DataFrame, first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Every calendar month of a range with its line count; months without lines get no report.

    The month list is generated from the range bounds (a one-row frame), so
    its size is the number of months, independent of the data volume.
    """
    dated = deliveries.where(F.col("delivery_ts").isNotNull())
    counts = dated.groupBy(period_of("delivery_ts").alias("period")).agg(F.count(F.lit(1)).alias("lines"))
    if first_month is None or last_month is None:
        bounds = dated.agg(F.min("delivery_ts").alias("lo"), F.max("delivery_ts").alias("hi"))
        lo = F.col("lo") if first_month is None else F.lit(f"{first_month}-01").cast("timestamp_ntz")
        hi = F.col("hi") if last_month is None else F.lit(f"{last_month}-01").cast("timestamp_ntz")
        bounds = bounds.select(F.trunc(F.to_date(lo), "month").alias("lo"), F.trunc(F.to_date(hi), "month").alias("hi"))
    else:
        bounds = deliveries.sparkSession.range(1).select(
            F.to_date(F.lit(f"{first_month}-01")).alias("lo"), F.to_date(F.lit(f"{last_month}-01")).alias("hi"))
    months = bounds.where(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return (F.broadcast(months.select(F.date_format("m", "yyyy-MM").alias("period")))
            .join(counts, "period", "left")
            .select("period", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))
            .withColumn("has_report", F.col("lines") > 0))


def period_matched_cost(deliveries: DataFrame, ledger: DataFrame, overrides: DataFrame) -> DataFrame:
    """Monthly margin per currency when each month is costed with its own ledger snapshot.

    A later snapshot distorts earlier months; this costs month P with the
    cost table of snapshot P, and a month without a snapshot stays uncosted.
    """
    from marginkit.operators.costing import cost_tables_by_snapshot

    lines = costed_lines(deliveries, cost_tables_by_snapshot(ledger, overrides), match_period=True)
    agg = lines.groupBy("period", "currency").agg(
        sum0("amount").alias("sales"), sum0("costed_amount").alias("costed_sales"),
        sum0("margin_amount").alias("margin"))
    return agg.select("*", ratio("margin", "costed_sales").alias("margin_pct"),
                      ratio("costed_sales", "sales").alias("coverage"))


LINE_MARGINS_SQL = "WITH " + LINES_CTE + """
SELECT delivery_no, line_no, delivery_ts, buyer, brand, item_code, description, type2, type3, qty,
       period, currency, sales, unit_cost, cost_amount, margin, costed_sales, margin_pct
FROM line_margins"""

PERIOD_FILTER_SQL = """
SELECT * FROM deliveries
WHERE delivery_ts >= TIMESTAMP '2026-06-01 00:00:00' AND delivery_ts < TIMESTAMP '2026-07-01 00:00:00'"""

ACTIVE_PERIODS_SQL = """
WITH b AS (SELECT date_trunc('month', min(delivery_ts)) AS lo, date_trunc('month', max(delivery_ts)) AS hi
           FROM deliveries WHERE delivery_ts IS NOT NULL),
m AS (SELECT strftime(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)), '%Y-%m') AS period FROM b),
c AS (SELECT strftime(delivery_ts, '%Y-%m') AS period, count(*) AS lines
      FROM deliveries WHERE delivery_ts IS NOT NULL GROUP BY 1)
SELECT m.period, coalesce(c.lines, 0) AS lines, coalesce(c.lines, 0) > 0 AS has_report
FROM m LEFT JOIN c USING (period)"""

# Every dated line once per currency, costed with the ledger snapshot of its own month.
MATCHED_LINES_CTE = KEEP_LAST_CTE + f""",
ovr AS (
  SELECT * FROM (
    SELECT row_no, 'IDR' AS currency, {trim_ws('item_code')} AS item_code, {num('price_idr')} AS price FROM cost_overrides
    UNION ALL
    SELECT row_no, 'USD', {trim_ws('item_code')}, {num('price_usd')} FROM cost_overrides)
  WHERE price IS NOT NULL AND item_code IS NOT NULL AND item_code <> ''),
ovr_last AS (
  SELECT currency, item_code, price FROM (
    SELECT *, row_number() OVER (PARTITION BY currency, item_code ORDER BY row_no DESC) AS rn FROM ovr) WHERE rn = 1),
snaps AS (SELECT DISTINCT snapshot FROM stock_ledger),
costs AS (
  SELECT snapshot, currency, item_code, cost AS unit_cost FROM keep_last
  UNION ALL
  SELECT s.snapshot, o.currency, o.item_code, o.price FROM ovr_last o CROSS JOIN snaps s
  WHERE NOT EXISTS (SELECT 1 FROM keep_last k WHERE k.snapshot = s.snapshot AND k.currency = o.currency
                    AND {trim_ws('k.item_code')} = o.item_code)),
l AS (
  SELECT strftime(d.delivery_ts, '%Y-%m') AS period, c.currency,
         CASE WHEN c.currency = 'IDR' THEN d.amount_idr ELSE d.amount_usd END AS amount, d.qty, k.unit_cost,
         CAST(CAST(CASE WHEN c.currency = 'IDR' THEN d.amount_idr ELSE d.amount_usd END AS DOUBLE)
              - k.unit_cost * CAST(d.qty AS DOUBLE) AS DECIMAL(38,6)) AS margin_amount,
         d.buyer, d.description, coalesce(d.brand, 'ETC') AS brand, d.item_code
  FROM deliveries d CROSS JOIN (VALUES ('IDR'), ('USD')) AS c(currency)
  LEFT JOIN costs k ON k.snapshot = strftime(d.delivery_ts, '%Y-%m') AND k.currency = c.currency
                   AND k.item_code = d.item_code
  WHERE d.delivery_ts IS NOT NULL)"""

PERIOD_MATCHED_COST_SQL = "WITH " + MATCHED_LINES_CTE + """,
a AS (
  SELECT period, currency, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS sales,
         CAST(coalesce(sum(CASE WHEN unit_cost IS NOT NULL THEN amount END), 0) AS DOUBLE) AS costed_sales,
         CAST(coalesce(sum(margin_amount), 0) AS DOUBLE) AS margin
  FROM l GROUP BY 1, 2)
SELECT period, currency, sales, costed_sales, margin,
       CASE WHEN costed_sales <> 0 THEN margin / costed_sales END AS margin_pct,
       CASE WHEN sales <> 0 THEN costed_sales / sales END AS coverage
FROM a"""
