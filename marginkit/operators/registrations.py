"""When codes that sold without a cost were costed at last, and what their sales earned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.functions import clean_code, month_index, period_of, sum0
from marginkit.operators.costing import cost_keep_last
from marginkit.operators.margins import MATCHED_LINES_CTE, MONEY
from marginkit.operators.sqlparts import trim_ws
from marginkit.plans.sizing import checked_broadcast


def late_cost_registration(deliveries: DataFrame, ledger: DataFrame, month_costs: DataFrame) -> DataFrame:
    """Codes that sold in a month without a rupiah cost in that month's snapshot, and their later cost.

    ``month_costs`` holds the cost table of every snapshot.  A code is registered in the first later
    snapshot whose ledger gives it a rupiah cost; overrides do not register it, and where codes that
    differ only in white space have one, the last row of the ledger counts.  ``late_margin`` is what
    the month's sales earn at that cost.  A month without a snapshot is left out.
    """
    snapshots = F.broadcast(ledger.select(F.col("snapshot").alias("period")).distinct())  # one row a month
    rupiah = F.col("currency") == "IDR"
    costed = checked_broadcast(month_costs.where(rupiah).select(F.col("snapshot").alias("period"), clean_code("item_code").alias("code")).distinct())
    sold = (deliveries.where(F.col("delivery_ts").isNotNull())
            .select(period_of("delivery_ts").alias("period"), clean_code("item_code").alias("code"), "qty", "amount_idr")
            .where("code is not null").join(snapshots, "period", "left_semi").join(costed, ["period", "code"], "left_anti"))
    both = F.col("qty").isNotNull() & F.col("amount_idr").isNotNull()
    totals = sold.groupBy("period", "code").agg(
        F.count(F.lit(1)).alias("lines"), sum0("qty").alias("qty"), sum0("amount_idr").alias("sales_idr"),
        sum0(F.when(both, F.col("amount_idr"))).alias("_sales"), sum0(F.when(both, F.col("qty"))).alias("_qty"))
    registered = (cost_keep_last(ledger).where(rupiah).groupBy("snapshot", clean_code("item_code").alias("code"))
                  .agg(F.max_by("cost", "row_no").alias("cost")))
    later = (totals.select("period", "code").join(registered, "code").where(F.col("snapshot") > F.col("period"))
             .groupBy("period", "code").agg(F.min(F.struct("snapshot", "cost")).alias("first")))
    cost = F.col("first.cost")
    return totals.join(later, ["period", "code"], "left").select(
        "period", "code", "lines", "qty", "sales_idr", F.col("first.snapshot").alias("registered_in"),
        (month_index("first.snapshot") - month_index("period")).cast("int").alias("months_waited"), cost.alias("unit_cost"),
        (F.col("_sales") - cost * F.col("_qty")).cast(MONEY).cast("double").alias("late_margin"))


LATE_COST_REGISTRATION_SQL = "WITH " + MATCHED_LINES_CTE + f""",
sold AS (SELECT strftime(delivery_ts, '%Y-%m') AS period, {trim_ws('item_code')} AS code, qty, amount_idr FROM deliveries
         WHERE delivery_ts IS NOT NULL AND item_code IS NOT NULL),
open AS (SELECT * FROM sold s WHERE period IN (SELECT snapshot FROM stock_ledger)
         AND NOT EXISTS (SELECT 1 FROM costs c WHERE c.snapshot = s.period AND c.currency = 'IDR' AND {trim_ws('c.item_code')} = s.code)),
registered AS (SELECT snapshot, {trim_ws('item_code')} AS code, arg_max(cost, row_no) AS cost FROM keep_last WHERE currency = 'IDR' GROUP BY 1, 2),
later AS (SELECT period, code, min(snapshot) AS registered_in, arg_min(cost, snapshot) AS cost
          FROM (SELECT DISTINCT period, code FROM open) JOIN registered USING (code) WHERE snapshot > period GROUP BY 1, 2)
SELECT period, code, count(*) AS lines, CAST(coalesce(sum(qty), 0) AS DOUBLE) AS qty, CAST(coalesce(sum(amount_idr), 0) AS DOUBLE) AS sales_idr,
       any_value(registered_in) AS registered_in,
       CAST(date_diff('month', CAST(period || '-01' AS DATE), CAST(any_value(registered_in) || '-01' AS DATE)) AS INTEGER) AS months_waited,
       any_value(cost) AS unit_cost,
       CASE WHEN any_value(cost) IS NOT NULL THEN coalesce(sum(CAST(amount_idr AS DOUBLE) - cost * CAST(qty AS DOUBLE)), 0) END AS late_margin
FROM open LEFT JOIN later USING (period, code) GROUP BY 1, 2"""
