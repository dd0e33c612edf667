"""A draft of the manual override sheet: purchase prices for codes that sell without a cost.

A renamed item keeps its description, so a code that was never invoiced takes the latest price of
the codes that share a description with it.  Two aggregations find it, from codes to descriptions
and back; codes are never paired with each other, so a description that thousands of codes share
costs one row per code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.functions import clean_code, description_key, ratio, sum0
from marginkit.operators.sqlparts import COST_TABLE_CTE, trim_ws
from marginkit.plans.ranking import rank_globally

#: A price that leaves more than this share of the sales as margin is probably not the item's own.
SUSPECT_MARGIN = 0.5


def override_draft(deliveries: DataFrame, uncovered: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Every uncosted code with the latest normal invoice price of itself, else of a sibling code.

    ``uncovered`` holds the uncosted delivery lines, ``invoice_lines`` typed supplier invoice lines
    with their kind.  Siblings are codes in ``deliveries`` with a line whose description equals that
    of an uncosted line, but for case and outer white space.  Codes compare trimmed.
    """
    line = F.struct("invoice_ts", "line_id", "unit_price", "code")
    latest = (invoice_lines.where((F.col("kind") == "normal") & F.col("code").isNotNull())
              .groupBy("code").agg(F.max(line).alias("own")))
    described = (deliveries.select(clean_code("item_code").alias("code"), description_key("description").alias("text"))
                 .where("code is not null and text is not null").distinct())
    by_text = described.join(latest, "code").groupBy("text").agg(F.max("own").alias("shared"))

    sold = uncovered.where(F.col("code").isNotNull())
    siblings = (sold.select("code", description_key("description").alias("text")).where("text is not null").distinct()
                .join(by_text, "text").groupBy("code").agg(F.max("shared").alias("shared")))
    totals = sold.groupBy("code").agg(sum0("qty").alias("qty"), sum0("amount_idr").alias("sales_idr"))
    found = totals.join(latest, "code", "left").join(siblings, "code", "left").withColumn("line", F.coalesce("own", "shared"))
    price = F.col("line.unit_price").cast("double")
    margin = 1 - ratio(price * F.col("qty"), "sales_idr")
    return found.select("code", F.col("line.code").alias("source_code"), F.col("line.invoice_ts").alias("invoice_ts"),
                        price.alias("price_idr"), "qty", "sales_idr", margin.alias("margin_pct"),
                        F.coalesce(margin > SUSPECT_MARGIN, F.lit(False)).alias("suspect"))


def draft_sheet(draft: DataFrame) -> DataFrame:
    """The priced codes that are not suspect, as rows of an override sheet; dollar prices are left open."""
    rows = draft.where("price_idr is not null and not suspect").select(
        F.col("code").alias("item_code"), F.col("price_idr").cast("decimal(24,6)").cast("string").alias("price_idr"))
    return rank_globally(rows, [F.col("item_code").asc()], "row_no", as_long=True).select(
        "row_no", "item_code", "price_idr", F.lit(None).cast("string").alias("price_usd"))


OVERRIDE_DRAFT_SQL = "WITH " + COST_TABLE_CTE + f""",
sold AS (SELECT {trim_ws('item_code')} AS code, lower({trim_ws('description')}) AS text, qty, amount_idr FROM deliveries
         WHERE delivery_ts IS NOT NULL AND item_code IS NOT NULL
           AND {trim_ws('item_code')} NOT IN (SELECT {trim_ws('item_code')} FROM cost_table WHERE currency = 'IDR')),
normal AS (SELECT {trim_ws('item_code')} AS code, invoice_ts, line_id, unit_price FROM ap_invoices
           WHERE qty > 0 AND unit_price <> 0 AND item_code IS NOT NULL),
listed AS (SELECT DISTINCT {trim_ws('item_code')} AS code, lower({trim_ws('description')}) AS text FROM deliveries
           WHERE item_code IS NOT NULL AND description IS NOT NULL),
options AS (
  SELECT code, code AS source_code, 0 AS away, invoice_ts, line_id, unit_price FROM normal
  UNION ALL
  SELECT s.code, n.code, 1, n.invoice_ts, n.line_id, n.unit_price
  FROM (SELECT DISTINCT code, text FROM sold) s JOIN listed l ON l.text = s.text AND l.code <> s.code JOIN normal n ON n.code = l.code),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY away, invoice_ts DESC, line_id DESC) AS rn FROM options)
         WHERE rn = 1),
totals AS (SELECT code, CAST(coalesce(sum(qty), 0) AS DOUBLE) AS qty, CAST(coalesce(sum(amount_idr), 0) AS DOUBLE) AS sales_idr
           FROM sold GROUP BY 1),
priced AS (SELECT t.code, b.source_code, b.invoice_ts, CAST(b.unit_price AS DOUBLE) AS price_idr, t.qty, t.sales_idr,
                  CASE WHEN t.sales_idr <> 0 THEN 1 - CAST(b.unit_price AS DOUBLE) * t.qty / t.sales_idr END AS margin_pct
           FROM totals t LEFT JOIN best b USING (code))
SELECT *, coalesce(margin_pct > 0.5, false) AS suspect FROM priced"""
