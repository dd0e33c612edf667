"""Which customers and items earn the margin: all pairs ranked, with an A, B or C class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.functions import ratio
from marginkit.operators.margins import MATCHED_LINES_CTE
from marginkit.plans.ranking import rank_in_groups

#: The pairs that bring the first 80 % of the margin are A, those up to 95 % B.
A_SHARE, B_SHARE = 0.8, 0.95


def margin_concentration(lines: DataFrame) -> DataFrame:
    """Sales and margin of every (currency, buyer, description), ranked by margin with its running share.

    ``lines`` are costed lines; those without margin, buyer or description are left out.  A currency
    holds all pairs of the range, so the ranks are found by ``rank_in_groups``.  Class A goes to pairs
    before which less than 80 % of the margin is reached.  A total that is not positive has no shares.
    """
    pairs = (lines.where(F.col("margin").isNotNull() & F.col("buyer").isNotNull() & F.col("description").isNotNull())
             .groupBy("currency", "buyer", "description")
             .agg(F.sum("amount").alias("_sales"), F.sum("margin_amount").alias("_margin")))
    order = [F.col("_margin").desc(), F.col("buyer").asc(), F.col("description").asc()]
    ranked = rank_in_groups(pairs, ["currency"], order, "margin_rank", {"_running": "_margin"})
    totals = F.broadcast(ranked.groupBy("currency").agg(F.sum("_margin").alias("_total")))  # one row a currency
    total = F.when(F.col("_total") > 0, F.col("_total"))
    before = ratio(F.col("_running") - F.col("_margin"), total)
    level = F.when((before < A_SHARE) | (total.isNotNull() & (F.col("margin_rank") == 1)), "A").when(before < B_SHARE, "B").when(before.isNotNull(), "C")
    return ranked.join(totals, "currency").select(
        "currency", "buyer", "description", F.col("_sales").cast("double").alias("sales"), F.col("_margin").cast("double").alias("margin"),
        "margin_rank", ratio("_running", total).alias("running_share"), level.alias("abc_class"))


MARGIN_CONCENTRATION_SQL = "WITH " + MATCHED_LINES_CTE + """,
pairs AS (SELECT currency, buyer, description, sum(amount) AS sales, sum(margin_amount) AS margin FROM l
          WHERE margin_amount IS NOT NULL AND buyer IS NOT NULL AND description IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER w AS margin_rank, sum(margin) OVER (PARTITION BY currency) AS total,
         sum(margin) OVER (w ROWS UNBOUNDED PRECEDING) AS running
  FROM pairs WINDOW w AS (PARTITION BY currency ORDER BY margin DESC, buyer, description)),
shares AS (SELECT *, CASE WHEN total > 0 THEN CAST(running - margin AS DOUBLE) / CAST(total AS DOUBLE) END AS before FROM ranked)
SELECT currency, buyer, description, CAST(sales AS DOUBLE) AS sales, CAST(margin AS DOUBLE) AS margin, margin_rank,
       CASE WHEN total > 0 THEN CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END AS running_share,
       CASE WHEN before < 0.8 OR (total > 0 AND margin_rank = 1) THEN 'A' WHEN before < 0.95 THEN 'B' WHEN before IS NOT NULL THEN 'C' END AS abc_class
FROM shares"""
