"""DuckDB text of the shared building blocks, used to state what queries return.

Each query's reference SQL is assembled from these pieces next to the query
code; tests run it on the same tables and compare.  Views carry the table
names (deliveries, stock_ledger, cost_overrides, ap_invoices, sheet_rows).
"""

# Unicode White_Space as an RE2 class, and the plain decimal numeral.
WS = r"[\s\pZ\x{0085}\x{000B}]"
NUMERAL_RE = r"-?[0-9]+(\.[0-9]+)?"


def num(c: str) -> str:
    """Cell text to DOUBLE when it is a plain numeral, else NULL."""
    return f"(CASE WHEN regexp_full_match({c}, '{NUMERAL_RE}') THEN TRY_CAST({c} AS DOUBLE) END)"


def dec(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{NUMERAL_RE}') THEN TRY_CAST({c} AS DECIMAL(24,6)) END)"


def trim_ws(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


LATEST_SNAPSHOT = "(SELECT max(snapshot) FROM stock_ledger)"

WATERFALL_CTE = f"""
ledger_num AS (
  SELECT row_no, snapshot, currency, item_code,
         {num('unit_cost')} AS u, {num('end_amt')} AS ea, {num('end_qty')} AS eq,
         {num('begin_amt')} AS ba, {num('begin_qty')} AS bq,
         {num('receipt_amt')} AS ra, {num('receipt_qty')} AS rq, {num('landed_amt')} AS la
  FROM stock_ledger),
waterfall AS (
  SELECT row_no, snapshot, currency, item_code,
         CASE WHEN u > 0 THEN u
              WHEN ea > 0 AND eq > 0 THEN ea / eq
              WHEN ba > 0 AND bq > 0 THEN ba / bq
              WHEN ra > 0 AND rq > 0 THEN ra / rq
              WHEN la > 0 AND rq > 0 THEN la / rq END AS cost,
         CASE WHEN u > 0 THEN 'unit'
              WHEN ea > 0 AND eq > 0 THEN 'ending'
              WHEN ba > 0 AND bq > 0 THEN 'beginning'
              WHEN ra > 0 AND rq > 0 THEN 'receipt'
              WHEN la > 0 AND rq > 0 THEN 'landed' END AS cost_source
  FROM ledger_num)"""

KEEP_LAST_CTE = WATERFALL_CTE + """,
keep_last AS (
  SELECT snapshot, currency, item_code, cost, cost_source, row_no FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot, currency, item_code ORDER BY row_no DESC) AS rn
    FROM waterfall WHERE item_code IS NOT NULL AND cost IS NOT NULL) WHERE rn = 1)"""


def cost_table_cte(snapshot_sql: str = LATEST_SNAPSHOT) -> str:
    """CTEs ending in ``cost_table(currency, item_code, unit_cost, cost_source, row_no)``."""
    return KEEP_LAST_CTE + f""",
ledger_cost AS (
  SELECT currency, item_code, cost AS unit_cost, cost_source, row_no
  FROM keep_last WHERE snapshot = {snapshot_sql}),
ovr AS (
  SELECT * FROM (
    SELECT row_no, 'IDR' AS currency, {trim_ws('item_code')} AS item_code, {num('price_idr')} AS price FROM cost_overrides
    UNION ALL
    SELECT row_no, 'USD' AS currency, {trim_ws('item_code')} AS item_code, {num('price_usd')} AS price FROM cost_overrides)
  WHERE price IS NOT NULL AND item_code IS NOT NULL AND item_code <> ''),
ovr_last AS (
  SELECT currency, item_code, price, row_no FROM (
    SELECT *, row_number() OVER (PARTITION BY currency, item_code ORDER BY row_no DESC) AS rn FROM ovr)
  WHERE rn = 1),
ovr_fill AS (
  SELECT o.* FROM ovr_last o
  WHERE NOT EXISTS (SELECT 1 FROM ledger_cost l
                    WHERE l.currency = o.currency AND {trim_ws('l.item_code')} = o.item_code)),
cost_table AS (
  SELECT currency, item_code, unit_cost, cost_source, row_no FROM ledger_cost
  UNION ALL
  SELECT currency, item_code, price AS unit_cost, 'override' AS cost_source, row_no FROM ovr_fill)"""


COST_TABLE_CTE = cost_table_cte()

LINES_CTE = COST_TABLE_CTE + """,
lines AS (
  SELECT d.delivery_no, d.line_no, d.delivery_ts, d.buyer, coalesce(d.brand, 'ETC') AS brand,
         d.item_code, d.description, d.type2,
         CASE WHEN d.type3 = 'Others' THEN 'ETC' ELSE d.type3 END AS type3,
         d.qty, strftime(d.delivery_ts, '%Y-%m') AS period, c.currency,
         CASE WHEN c.currency = 'IDR' THEN d.amount_idr ELSE d.amount_usd END AS amount,
         CAST(CASE WHEN c.currency = 'IDR' THEN d.amount_idr ELSE d.amount_usd END AS DOUBLE) AS sales,
         k.unit_cost, k.cost_source, d.exported_at, d.source_file
  FROM deliveries d
  CROSS JOIN (VALUES ('IDR'), ('USD')) AS c(currency)
  LEFT JOIN cost_table k ON k.currency = c.currency AND k.item_code = d.item_code
  WHERE d.delivery_ts IS NOT NULL),
line_margins AS (
  SELECT *, unit_cost * CAST(qty AS DOUBLE) AS cost_amount,
         sales - unit_cost * CAST(qty AS DOUBLE) AS margin,
         CASE WHEN unit_cost IS NOT NULL THEN sales END AS costed_sales,
         CASE WHEN unit_cost IS NOT NULL THEN amount END AS costed_amount,
         CAST(sales - unit_cost * CAST(qty AS DOUBLE) AS DECIMAL(38,6)) AS margin_amount,
         CAST(unit_cost * CAST(qty AS DOUBLE) AS DECIMAL(38,6)) AS cost_value,
         CASE WHEN sales <> 0 THEN (sales - unit_cost * CAST(qty AS DOUBLE)) / sales END AS margin_pct
  FROM lines)"""


def summary_sql(keys: list[tuple[str, str]], with_qty: bool, sort: str, source: str = "line_margins",
                tag: str = "") -> str:
    """Grouped margin summary with a TOTAL row per (period, currency), shares and rank.

    ``keys`` pairs an output name with its source column.  Lines with a null
    key leave both the groups and the TOTAL.
    """
    names = [k for k, _ in keys]
    sel = ", ".join(f"{src} AS {name}" for name, src in keys)
    notnull = " AND ".join(f"{src} IS NOT NULL" for _, src in keys)
    gcols = ", ".join(names)
    nulls = ", ".join(f"NULL AS {n}" for n in names)
    qty_sel = "coalesce(sum(CAST(qty AS DOUBLE)), 0) AS qty," if with_qty else ""
    qty_out = "qty," if with_qty else ""
    order_keys = ", ".join(f"{n} ASC" for n in names)
    return f"""
base{tag} AS (SELECT period, currency, {sel}, qty, amount, costed_amount, margin_amount FROM {source} WHERE {notnull}),
grp{tag} AS (
  SELECT period, currency, {gcols}, false AS is_total, {qty_sel}
         CAST(coalesce(sum(amount), 0) AS DOUBLE) AS sales,
         CAST(coalesce(sum(costed_amount), 0) AS DOUBLE) AS costed,
         CAST(coalesce(sum(margin_amount), 0) AS DOUBLE) AS margin
  FROM base{tag} GROUP BY period, currency, {gcols}
  UNION ALL
  SELECT period, currency, {nulls}, true AS is_total, {qty_sel}
         CAST(coalesce(sum(amount), 0) AS DOUBLE), CAST(coalesce(sum(costed_amount), 0) AS DOUBLE),
         CAST(coalesce(sum(margin_amount), 0) AS DOUBLE)
  FROM base{tag} GROUP BY period, currency),
summ{tag} AS (
  SELECT period, currency, {gcols}, is_total,
         CAST(row_number() OVER (PARTITION BY period, currency
              ORDER BY is_total DESC, {sort} DESC, {order_keys}) AS INTEGER) AS row_rank,
         {qty_out} sales, margin,
         CASE WHEN costed <> 0 THEN margin / costed END AS margin_pct,
         CASE WHEN sales <> 0 THEN costed / sales END AS coverage,
         sales / nullif(max(CASE WHEN is_total THEN sales END) OVER (PARTITION BY period, currency), 0) AS sales_ratio,
         margin / nullif(max(CASE WHEN is_total THEN margin END) OVER (PARTITION BY period, currency), 0) AS margin_ratio
  FROM grp{tag})"""
