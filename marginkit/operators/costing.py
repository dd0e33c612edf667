"""Unit cost per item from inventory-ledger snapshots.

The ledger's own unit cost is often zero, blank or text.  A zero cost means
"unknown", never "free", so the cost is the first usable value of an ordered
fallback (the waterfall).  Per item the last valid row in file order wins, so
a later zero row never erases an earlier cost.  Manual overrides only fill
items the ledger leaves without any cost.

Every frame here is bounded by the number of items per snapshot and currency,
not by sales volume; aggregations are keyed (snapshot, currency, item_code),
so partial aggregation keeps shuffles small even for hot items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginkit.functions import clean_code, guarded_ratio, month_index, parse_decimal, parse_double
from marginkit.operators.sqlparts import COST_TABLE_CTE, KEEP_LAST_CTE, WATERFALL_CTE, trim_ws

CURRENCIES = ("IDR", "USD")
PRICE_COLUMNS = {"IDR": "price_idr", "USD": "price_usd"}

# Fallback order of the unit cost: (source name, amount column, quantity column).
# 'unit' is the ledger's own moving-average cost, used when it is positive.
WATERFALL_STEPS = [
    ("ending", "end_amt", "end_qty"),
    ("beginning", "begin_amt", "begin_qty"),
    ("receipt", "receipt_amt", "receipt_qty"),
    ("landed", "landed_amt", "receipt_qty"),
]


# Names of cost sources; aggregations carry the position in this list (a small
# integer keeps them on hash aggregation) and name it at the end.
COST_SOURCES = ["unit", "ending", "beginning", "receipt", "landed", "override"]


def source_name(code) -> Column:
    """Name of a cost-source code; null stays null."""
    code = F.col(code) if isinstance(code, str) else code
    out = None
    for i, name in enumerate(COST_SOURCES):
        out = F.when(code == i, F.lit(name)) if out is None else out.when(code == i, F.lit(name))
    return out


def source_code(name) -> Column:
    """Code of a cost-source name, given as text or as a column."""
    if isinstance(name, str):
        return F.lit(COST_SOURCES.index(name))
    out = None
    for i, n in enumerate(COST_SOURCES):
        out = F.when(name == n, F.lit(i)) if out is None else out.when(name == n, F.lit(i))
    return out


def waterfall_columns() -> tuple[Column, Column]:
    """(cost, cost source code) of a ledger row by the fallback order."""
    unit = parse_double("unit_cost")
    candidates = [("unit", F.when(unit > 0, unit))]
    for name, amount, qty in WATERFALL_STEPS:
        candidates.append((name, guarded_ratio(parse_double(amount), parse_double(qty))))
    cost = F.coalesce(*[c for _, c in candidates])
    code = None
    for name, c in candidates:
        code = F.when(c.isNotNull(), source_code(name)) if code is None else code.when(c.isNotNull(), source_code(name))
    return cost, code


def _waterfall_coded(ledger: DataFrame) -> DataFrame:
    cost, code = waterfall_columns()
    return ledger.select("row_no", "snapshot", "currency", "item_code", cost.alias("cost"), code.alias("source_no"))


def cost_waterfall(ledger: DataFrame) -> DataFrame:
    """Every ledger row with its first usable unit cost and the step that gave it."""
    return _waterfall_coded(ledger).select("row_no", "snapshot", "currency", "item_code", "cost",
                                           source_name("source_no").alias("cost_source"))


def select_snapshot(ledger: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Rows of one snapshot; by default the latest, as a scalar subquery the scan can use."""
    if snapshot is None:
        snapshot = ledger.select(F.max("snapshot")).scalar()
    return ledger.where(F.col("snapshot") == snapshot)


def cost_keep_last(ledger: DataFrame) -> DataFrame:
    """One cost per (snapshot, currency, exact item_code): the last valid row in file order.

    Invalid rows (no cost) are ignored before picking, so a later zero or blank
    row never erases an earlier cost.  ``rows_seen`` counts every row with the
    code, valid or not.  One keyed aggregation; ``max_by`` ignores rows whose
    ordering value is null, which is how invalid rows are left out.
    """
    w = _waterfall_coded(ledger).where(F.col("item_code").isNotNull())
    valid_row = F.when(F.col("cost").isNotNull(), F.col("row_no"))
    agg = w.groupBy("snapshot", "currency", "item_code").agg(
        F.max_by("cost", valid_row).alias("cost"),
        F.max_by("source_no", valid_row).alias("source_no"),
        F.max(valid_row).alias("row_no"),
        F.count(F.lit(1)).alias("rows_seen"),
    )
    return agg.where(F.col("row_no").isNotNull()).select(
        "snapshot", "currency", "item_code", "cost", source_name("source_no").alias("cost_source"),
        "row_no", "rows_seen")


def override_prices(overrides: DataFrame, as_decimal: bool = False) -> DataFrame:
    """The override sheet as one typed price per row and currency.

    Codes are trimmed of Unicode white space (case kept); a row is kept for a
    currency only when its price text is a plain numeral and its code is not
    empty.  Zero and negative prices stay; repeated codes all stay.
    """
    parse = parse_decimal if as_decimal else parse_double
    per_currency = F.array(*[
        F.struct(F.lit(cur).alias("currency"), parse(PRICE_COLUMNS[cur]).alias("price"))
        for cur in CURRENCIES
    ])
    return (overrides
            .select("row_no", clean_code("item_code").alias("item_code"), F.inline(per_currency))
            .where(F.col("price").isNotNull() & F.col("item_code").isNotNull() & (F.col("item_code") != ""))
            .select("row_no", "currency", "item_code", "price"))


def override_fill(overrides: DataFrame, keep_last: DataFrame) -> DataFrame:
    """Overrides that apply: the last row per trimmed code, only where the ledger has no cost.

    ``keep_last`` holds the ledger costs of the chosen snapshot.  Anti-joined on
    the trimmed ledger code, so an override never replaces a real cost.
    """
    last = (override_prices(overrides)
            .groupBy("currency", "item_code")
            .agg(F.max_by("price", "row_no").alias("price"), F.max("row_no").alias("row_no")))
    ledger_codes = keep_last.select("currency", clean_code("item_code").alias("item_code"))
    return last.join(ledger_codes, ["currency", "item_code"], "left_anti").select(
        "currency", "item_code", "price", "row_no")


def cost_table_build(ledger: DataFrame, overrides: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Unit cost per (currency, item_code) of one snapshot, ledger first, overrides filling gaps."""
    kept = cost_keep_last(select_snapshot(ledger, snapshot))
    ledger_cost = kept.select("currency", "item_code", F.col("cost").alias("unit_cost"), "cost_source", "row_no")
    fills = override_fill(overrides, kept).select(
        "currency", "item_code", F.col("price").alias("unit_cost"),
        F.lit("override").alias("cost_source"), "row_no")
    return ledger_cost.unionByName(fills)


def cost_tables_by_snapshot(ledger: DataFrame, overrides: DataFrame) -> DataFrame:
    """The cost table of every snapshot at once, keyed (snapshot, currency, item_code).

    Same rules as ``cost_table_build`` per snapshot.  The override sheet is
    repeated for each month that the ledger has a snapshot of.
    """
    kept = cost_keep_last(ledger)
    ledger_cost = kept.select("snapshot", "currency", "item_code", F.col("cost").alias("unit_cost"),
                              "cost_source", "row_no")
    last = (override_prices(overrides)
            .groupBy("currency", "item_code")
            .agg(F.max_by("price", "row_no").alias("price"), F.max("row_no").alias("row_no")))
    # every snapshot of the ledger, also where it holds no usable cost in a currency
    snapshots = ledger.agg(F.sort_array(F.collect_set("snapshot"))).scalar()
    ledger_codes = kept.select("snapshot", "currency", clean_code("item_code").alias("item_code"))
    fills = (last.withColumn("snapshot", F.explode(snapshots))
             .join(ledger_codes, ["snapshot", "currency", "item_code"], "left_anti")
             .select("snapshot", "currency", "item_code", F.col("price").alias("unit_cost"),
                     F.lit("override").alias("cost_source"), "row_no"))
    return ledger_cost.unionByName(fills)


def costed_codes(cost_table: DataFrame) -> DataFrame:
    """Distinct trimmed codes that have a unit cost, per currency (case kept)."""
    return cost_table.select("currency", clean_code("item_code").alias("code")).distinct()


def cost_preview(cost_table: DataFrame, rows: int = 5) -> DataFrame:
    """First rows of each currency's cost table: ledger rows in file order, then overrides.

    ``row_number() <= n`` lets Spark keep only the top rows per currency in
    each task before the shuffle, so no task sees a whole cost table.
    """
    is_override = F.col("cost_source") == "override"
    w = Window.partitionBy("currency").orderBy(is_override.asc(), F.col("row_no").asc(), F.col("item_code").asc())
    return (cost_table.withColumn("is_override", is_override)
            .withColumn("preview_rank", F.row_number().over(w))
            .where(F.col("preview_rank") <= rows)
            .select("currency", "preview_rank", "item_code", "unit_cost", "is_override", "row_no"))


def ledger_duplicate_items(ledger: DataFrame) -> DataFrame:
    """Codes listed more than once in one ledger file, with the row whose cost is kept."""
    w = _waterfall_coded(ledger).where(F.col("item_code").isNotNull())
    valid_row = F.when(F.col("cost").isNotNull(), F.col("row_no"))
    return (w.groupBy("snapshot", "currency", "item_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("cost").alias("valid_rows"),
                 F.max(valid_row).alias("kept_row_no"),
                 F.max_by("cost", valid_row).alias("kept_cost"),
                 F.min_by("cost", valid_row).alias("first_cost"))
            .where(F.col("rows") >= 2))


def snapshot_cost_drift(keep_last: DataFrame) -> DataFrame:
    """Cost change of an item from one monthly snapshot to the next calendar month."""
    w = Window.partitionBy("currency", "item_code").orderBy("snapshot")
    return (keep_last
            .select("currency", "item_code", "snapshot", "cost", month_index("snapshot").alias("m"))
            .withColumn("prev_m", F.lag("m").over(w))
            .withColumn("prev_cost", F.lag("cost").over(w))
            .where(F.col("prev_m") == F.col("m") - 1)
            .select("currency", "item_code", "snapshot", "prev_cost", "cost",
                    (F.try_divide(F.col("cost"), F.col("prev_cost")) - 1).alias("change")))


def cost_history(keep_last: DataFrame) -> DataFrame:
    """Ledger cost of each item as runs of consecutive months with an equal cost.

    Gaps-and-islands per (currency, item_code): a run starts where the previous
    snapshot is not the previous calendar month or the cost changed.
    """
    w = Window.partitionBy("currency", "item_code").orderBy("m")
    marked = (keep_last
              .select("currency", "item_code", "snapshot", "cost", month_index("snapshot").alias("m"))
              .withColumn("starts", F.when(
                  (F.lag("m").over(w) == F.col("m") - 1) & (F.lag("cost").over(w) == F.col("cost")), 0).otherwise(1))
              .withColumn("run", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (marked.groupBy("currency", "item_code", "run")
            .agg(F.min("snapshot").alias("valid_from"), F.max("snapshot").alias("valid_to"),
                 F.first("cost").alias("cost"), F.count(F.lit(1)).cast("int").alias("months"))
            .select("currency", "item_code", "valid_from", "valid_to", "cost", "months"))


def merge_cost_history(history: DataFrame, snapshot_costs: DataFrame, snapshot: str) -> DataFrame:
    """Fold one new monthly snapshot into a run table.

    ``snapshot_costs`` holds (currency, item_code, cost) of ``snapshot``.  A run
    that ended in the previous calendar month with the same cost is extended;
    every other costed item opens a new run.  Closed runs are untouched.
    Folding snapshots in month order gives the same table as ``cost_history``.
    """
    new_m = month_index(F.lit(snapshot))
    open_runs = history.where(month_index("valid_to") == new_m - 1).alias("h")
    new = snapshot_costs.alias("n")
    joined = new.join(open_runs, (F.col("n.currency") == F.col("h.currency"))
                      & (F.col("n.item_code") == F.col("h.item_code"))
                      & (F.col("n.cost") == F.col("h.cost")), "left")
    extended = joined.where(F.col("h.valid_from").isNotNull()).select(
        F.col("n.currency").alias("currency"), F.col("n.item_code").alias("item_code"),
        F.col("h.valid_from").alias("valid_from"), F.lit(snapshot).alias("valid_to"),
        F.col("n.cost").alias("cost"), (F.col("h.months") + 1).cast("int").alias("months"))
    opened = joined.where(F.col("h.valid_from").isNull()).select(
        F.col("n.currency").alias("currency"), F.col("n.item_code").alias("item_code"),
        F.lit(snapshot).alias("valid_from"), F.lit(snapshot).alias("valid_to"),
        F.col("n.cost").alias("cost"), F.lit(1).alias("months"))
    untouched = history.join(
        extended.select("currency", "item_code", "valid_from"), ["currency", "item_code", "valid_from"], "left_anti")
    return untouched.unionByName(extended).unionByName(opened)


def invoice_code(c="item_code") -> Column:
    return clean_code(c)


def latest_invoice_cost(invoices: DataFrame) -> DataFrame:
    """Cost = the item's latest supplier invoice line, unfiltered (cancellations can win)."""
    order = F.struct("invoice_ts", "line_id")
    picked = F.struct(F.col("unit_price").cast("double").alias("cost"), F.col("qty").cast("double").alias("qty"),
                      "line_id", "invoice_ts")
    return (invoices.where(F.col("item_code").isNotNull())
            .groupBy(invoice_code().alias("item_code"))
            .agg(F.max_by(picked, order).alias("p"))
            .select("item_code", "p.cost", "p.qty", "p.line_id", "p.invoice_ts"))


def weighted_invoice_cost(invoices: DataFrame) -> DataFrame:
    """Quantity-weighted average invoice price, leaving out cancellations and zero lines."""
    return (invoices.where(F.col("item_code").isNotNull() & (F.col("qty") > 0) & (F.col("unit_price") > 0))
            .groupBy(invoice_code().alias("item_code"))
            .agg(F.sum(F.col("qty") * F.col("unit_price")).alias("value"),
                 F.sum("qty").alias("total_qty"), F.count(F.lit(1)).alias("lines"))
            .select("item_code",
                    F.try_divide(F.col("value").cast("double"), F.col("total_qty").cast("double")).alias("cost"),
                    F.col("total_qty").cast("double").alias("total_qty"), "lines"))


def ledger_unit_cost_as_booked(ledger: DataFrame) -> DataFrame:
    """The ledger's own unit cost with no fallbacks: blank or text read as 0.

    Per (currency, exact item_code) the highest-row_no row with a code.  This
    is the naive costing that books a missing cost as zero.
    """
    booked = F.coalesce(parse_double("unit_cost"), F.lit(0.0))
    return (ledger.where(F.col("item_code").isNotNull())
            .groupBy("currency", "item_code")
            .agg(F.max_by(booked, "row_no").alias("unit_cost")))


# Reference SQL (DuckDB) for the costing queries, on the raw tables.
COST_WATERFALL_SQL = "WITH " + WATERFALL_CTE + """
SELECT row_no, snapshot, currency, item_code, cost, cost_source FROM waterfall"""

COST_KEEP_LAST_SQL = "WITH " + WATERFALL_CTE + """
SELECT snapshot, currency, item_code, cost, cost_source, row_no, rows_seen FROM (
  SELECT snapshot, currency, item_code, cost, cost_source, row_no,
         row_number() OVER (PARTITION BY snapshot, currency, item_code
                            ORDER BY (cost IS NOT NULL) DESC, row_no DESC) AS rn,
         count(*) OVER (PARTITION BY snapshot, currency, item_code) AS rows_seen
  FROM waterfall WHERE item_code IS NOT NULL)
WHERE rn = 1 AND cost IS NOT NULL"""

COST_TABLE_BUILD_SQL = "WITH " + COST_TABLE_CTE + """
SELECT currency, item_code, unit_cost, cost_source, row_no FROM cost_table"""

OVERRIDE_FILL_SQL = "WITH " + COST_TABLE_CTE + """
SELECT currency, item_code, price, row_no FROM ovr_fill"""

COSTED_CODES_SQL = "WITH " + COST_TABLE_CTE + f"""
SELECT DISTINCT currency, {trim_ws('item_code')} AS code FROM cost_table"""

COST_PREVIEW_SQL = "WITH " + COST_TABLE_CTE + """
SELECT currency, preview_rank, item_code, unit_cost, is_override, row_no FROM (
  SELECT currency, item_code, unit_cost, cost_source = 'override' AS is_override, row_no,
         CAST(row_number() OVER (PARTITION BY currency
              ORDER BY cost_source = 'override', row_no, item_code) AS INTEGER) AS preview_rank
  FROM cost_table) WHERE preview_rank <= 5"""

LEDGER_DUPLICATE_ITEMS_SQL = "WITH " + WATERFALL_CTE + """
SELECT snapshot, currency, item_code, count(*) AS rows, count(cost) AS valid_rows,
       max(CASE WHEN cost IS NOT NULL THEN row_no END) AS kept_row_no,
       arg_max(cost, row_no) FILTER (WHERE cost IS NOT NULL) AS kept_cost,
       arg_min(cost, row_no) FILTER (WHERE cost IS NOT NULL) AS first_cost
FROM waterfall WHERE item_code IS NOT NULL
GROUP BY snapshot, currency, item_code HAVING count(*) >= 2"""

SNAPSHOT_COST_DRIFT_SQL = "WITH " + KEEP_LAST_CTE + """
SELECT a.currency, a.item_code, a.snapshot, b.cost AS prev_cost, a.cost, a.cost / b.cost - 1 AS change
FROM keep_last a JOIN keep_last b
  ON a.currency = b.currency AND a.item_code = b.item_code
 AND strptime(b.snapshot || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH = strptime(a.snapshot || '-01', '%Y-%m-%d')"""

COST_HISTORY_SQL = "WITH " + KEEP_LAST_CTE + """,
m AS (
  SELECT currency, item_code, snapshot, cost,
         CAST(substr(snapshot, 1, 4) AS INTEGER) * 12 + CAST(substr(snapshot, 6, 2) AS INTEGER) - 1 AS mi
  FROM keep_last),
s AS (
  SELECT *, CASE WHEN lag(mi) OVER w = mi - 1 AND lag(cost) OVER w = cost THEN 0 ELSE 1 END AS starts
  FROM m WINDOW w AS (PARTITION BY currency, item_code ORDER BY mi)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY currency, item_code ORDER BY mi) AS run FROM s)
SELECT currency, item_code, min(snapshot) AS valid_from, max(snapshot) AS valid_to,
       any_value(cost) AS cost, CAST(count(*) AS INTEGER) AS months
FROM r GROUP BY currency, item_code, run"""

LATEST_INVOICE_COST_SQL = f"""
SELECT item_code, cost, qty, line_id, invoice_ts FROM (
  SELECT {trim_ws('item_code')} AS item_code, CAST(unit_price AS DOUBLE) AS cost, CAST(qty AS DOUBLE) AS qty,
         line_id, invoice_ts,
         row_number() OVER (PARTITION BY {trim_ws('item_code')} ORDER BY invoice_ts DESC, line_id DESC) AS rn
  FROM ap_invoices WHERE item_code IS NOT NULL) WHERE rn = 1"""

WEIGHTED_INVOICE_COST_SQL = f"""
SELECT {trim_ws('item_code')} AS item_code,
       CAST(sum(qty * unit_price) AS DOUBLE) / CAST(sum(qty) AS DOUBLE) AS cost,
       CAST(sum(qty) AS DOUBLE) AS total_qty, count(*) AS lines
FROM ap_invoices WHERE item_code IS NOT NULL AND qty > 0 AND unit_price > 0
GROUP BY 1"""

