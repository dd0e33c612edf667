"""Why a brand's margin changed from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.functions import month_index, month_start, sum0
from marginkit.operators.margins import MATCHED_LINES_CTE

EFFECTS = ["volume_effect", "price_effect", "cost_effect", "range_effect"]
ITEM = ["currency", "brand", "item_code"]


def margin_bridge(lines: DataFrame) -> DataFrame:
    """Each brand's margin before and after, split into volume, price, cost and range effects.

    ``lines`` are costed lines; those without a margin are left out.  Items sold in both months with
    positive quantities change by volume, selling price and unit cost; all others by coming or going.
    The four effects add up to the change.  A month is compared with the calendar month before it, in
    currencies that have lines in both.  Every item and month gives its figures once for its own month
    and once for the next, so one aggregation meets both sides without a join of the lines.
    """
    months = (lines.where(F.col("margin").isNotNull()).groupBy("period", *ITEM)
              .agg(sum0("qty").alias("q"), sum0("amount").alias("s"), sum0(F.col("amount") - F.col("margin_amount")).alias("c")))
    following = F.date_format(F.add_months(month_start("period"), 1), "yyyy-MM")
    sides = months.select(*ITEM, "q", "s", "c", F.inline(F.array(
        F.struct(F.col("period").alias("month"), F.lit(True).alias("now")), F.struct(following.alias("month"), F.lit(False).alias("now")))))

    def of(column: str, now: bool):
        return F.coalesce(F.max(F.when(F.col("now") == now, F.col(column))), F.lit(0.0))

    items = sides.groupBy("month", *ITEM).agg(*[of(c, now).alias(f"{c}{int(now)}") for c in "qsc" for now in (False, True)])
    stays = (F.col("q0") > 0) & (F.col("q1") > 0)
    growth = F.try_divide("q1", "q0")
    effects = {
        "volume_effect": F.when(stays, (F.col("s0") - F.col("c0")) * (growth - 1)),
        "price_effect": F.when(stays, F.col("s1") - F.col("s0") * growth),
        "cost_effect": F.when(stays, F.col("c0") * growth - F.col("c1")),
        "range_effect": F.when(~stays, (F.col("s1") - F.col("c1")) - (F.col("s0") - F.col("c0"))),
    }
    brands = items.groupBy(F.col("month").alias("period"), "currency", "brand").agg(
        F.sum(F.col("s0") - F.col("c0")).alias("margin_before"), F.sum(F.col("s1") - F.col("c1")).alias("margin_after"),
        *[F.coalesce(F.sum(effect), F.lit(0.0)).alias(name) for name, effect in effects.items()])
    sold = months.select(month_index("period").alias("m"), "period", "currency").distinct()  # one row a month and currency
    both = sold.join(sold.select((F.col("m") + 1).alias("m"), "currency"), ["m", "currency"], "left_semi").select("period", "currency")
    return brands.join(F.broadcast(both), ["period", "currency"], "left_semi").select("period", "currency", "brand", "margin_before", "margin_after", *EFFECTS)


MARGIN_BRIDGE_SQL = "WITH " + MATCHED_LINES_CTE + """,
m AS (SELECT period, currency, brand, item_code, CAST(coalesce(sum(qty), 0) AS DOUBLE) AS q, CAST(sum(amount) AS DOUBLE) AS s,
             CAST(sum(amount) AS DOUBLE) - CAST(sum(margin_amount) AS DOUBLE) AS c,
             date_diff('month', DATE '2000-01-01', CAST(period || '-01' AS DATE)) AS n
      FROM l WHERE margin_amount IS NOT NULL GROUP BY ALL),
months AS (SELECT DISTINCT a.period, a.currency, a.n FROM m a JOIN m b ON b.currency = a.currency AND b.n = a.n - 1),
keys AS (SELECT DISTINCT p.period, p.currency, p.n, m.brand, m.item_code FROM months p JOIN m ON m.currency = p.currency AND m.n IN (p.n, p.n - 1)),
i AS (SELECT k.period, k.currency, k.brand, coalesce(a.q, 0) AS q0, coalesce(a.s, 0) AS s0, coalesce(a.c, 0) AS c0,
             coalesce(b.q, 0) AS q1, coalesce(b.s, 0) AS s1, coalesce(b.c, 0) AS c1
      FROM keys k
      LEFT JOIN m a ON a.currency = k.currency AND a.brand = k.brand AND a.item_code = k.item_code AND a.n = k.n - 1
      LEFT JOIN m b ON b.currency = k.currency AND b.brand = k.brand AND b.item_code = k.item_code AND b.n = k.n)
SELECT period, currency, brand, sum(s0 - c0) AS margin_before, sum(s1 - c1) AS margin_after,
       coalesce(sum((s0 - c0) * (q1 / q0 - 1)) FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS volume_effect,
       coalesce(sum(s1 - s0 * q1 / q0) FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS price_effect,
       coalesce(sum(c0 * q1 / q0 - c1) FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS cost_effect,
       coalesce(sum((s1 - c1) - (s0 - c0)) FILTER (WHERE NOT (q0 > 0 AND q1 > 0)), 0) AS range_effect
FROM i GROUP BY 1, 2, 3"""
