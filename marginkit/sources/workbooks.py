"""Report data out of raw workbook rows.

Exported workbooks arrive as rows of cell text (one row per sheet row, cells
left to right).  Sales exports have six banner rows and a header on row 7
with 'Delivery Date' twice (planned, then actual); columns are bound by
heading because their order differs between files.  Ledger exports have a
header on row 5 and measures at fixed positions.  Some workbooks start with
a decoy sheet, so the data sheet is the first whose name carries the
report's prefix, else the first sheet.

All of it is joins and aggregations over the rows: files are scanned in
parallel, and the per-file sheet choices and header bindings (one row per
file) are broadcast to the data rows behind a size check, so the rows of a
large workbook are never shuffled to one task for the binding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginkit.functions import parse_decimal
from marginkit.plans.sizing import checked_broadcast
from marginkit.sources.tables import DELIVERIES, STOCK_LEDGER

SALES_PREFIX = "6.2.1"
LEDGER_PREFIX = "9.2"
SALES_HEADER_ROW = 7
LEDGER_HEADER_ROW = 5

# Sales columns bound by their heading (output field, heading text).
SALES_HEADINGS = [
    ("buyer", "Buyer"), ("brand", "Brand"), ("item_code", "Item Code"), ("description", "Description"),
    ("type2", "Type 2"), ("type3", "Type 3"), ("qty", "Q'ty"),
    ("amount_idr", "Discounted Amount (IDR)"), ("amount_usd", "Discounted Amount (USD)"),
]
DATE_HEADING = "Delivery Date"
SALES_FIELDS = ["planned_date", "delivery_ts"] + [f for f, _ in SALES_HEADINGS]

# Ledger measures by zero-based cell position.
LEDGER_POSITIONS = [("begin_qty", 3), ("begin_amt", 4), ("receipt_qty", 5), ("receipt_amt", 6),
                    ("landed_amt", 7), ("unit_cost", 10), ("end_qty", 19), ("end_amt", 20)]

# A ledger workbook carries its month in its name.
SNAPSHOT = r"([0-9]{4}-[0-9]{2})"
# A sheet has at most 2^20 rows.
ROW_BITS = 21

# Excel day serials count from this day.
SERIAL_EPOCH = "1899-12-30"
# The last day that a timestamp can hold, as a serial.
MAX_SERIAL = 106_000_000


def base_name(c="file_name") -> Column:
    return F.element_at(F.split(F.col(c), "/"), -1)


def file_kind() -> Column:
    b = base_name()
    return F.when(b.startswith(SALES_PREFIX), "sales").when(b.startswith(LEDGER_PREFIX), "ledger")


def unique_rows(sheet_rows: DataFrame) -> DataFrame:
    """One row per (file, sheet, row): rows equal in those keys are copies."""
    return sheet_rows.dropDuplicates(["file_name", "sheet_no", "row_no"])


def sheet_choice(sheet_rows: DataFrame) -> DataFrame:
    """Per sales or ledger workbook, the sheet holding the report data.

    The lowest sheet whose name starts with the report prefix; if none does,
    sheet 0 with ``matched`` false.  One partial-aggregated pass per file.
    """
    kind = file_kind()
    prefix = F.when(kind == "sales", SALES_PREFIX).otherwise(LEDGER_PREFIX)
    match_no = F.when(F.col("sheet_name").startswith(prefix), F.col("sheet_no"))
    agg = (sheet_rows.where(kind.isNotNull())
           .groupBy("file_name", kind.alias("kind"))
           .agg(F.min(match_no).alias("m"),
                F.min_by("sheet_name", match_no).alias("m_name"),
                F.max(F.when(F.col("sheet_no") == 0, F.col("sheet_name"))).alias("first_name")))
    return agg.select(
        "file_name", "kind", F.coalesce("m", F.lit(0)).cast("int").alias("sheet_no"),
        F.when(F.col("m").isNotNull(), F.col("m_name")).otherwise(F.col("first_name")).alias("sheet_name"),
        F.col("m").isNotNull().alias("matched"))


def _chosen_rows(sheet_rows: DataFrame, kind: str) -> DataFrame:
    """Rows of the chosen sheet of each file, copies removed.

    The choice has one row per file and is broadcast behind a size check, so
    the sheet rows are filtered where they are read; only the kept rows are
    shuffled to drop copies.
    """
    choice = checked_broadcast(sheet_choice(sheet_rows).where(F.col("kind") == kind).select("file_name", "sheet_no"))
    return unique_rows(sheet_rows.join(choice, ["file_name", "sheet_no"], "left_semi"))


def _header_cells(rows: DataFrame, header_row: int) -> DataFrame:
    return (rows.where(F.col("row_no") == header_row)
            .select("file_name", F.posexplode("cells").alias("position", "heading"))
            .where(F.col("heading").isNotNull()))


def header_map(sheet_rows: DataFrame) -> DataFrame:
    """Cell position of each needed heading of every sales workbook.

    The first 'Delivery Date' is the planned date and the second the actual
    delivery; any other repeated heading binds to its first occurrence.
    """
    cells = _header_cells(_chosen_rows(sheet_rows, "sales"), SALES_HEADER_ROW)
    headings = F.create_map(*[x for f, h in SALES_HEADINGS for x in (F.lit(h), F.lit(f))])
    dates = (cells.where(F.col("heading") == DATE_HEADING)
             .withColumn("n", F.row_number().over(Window.partitionBy("file_name").orderBy("position")))
             .where(F.col("n") <= 2)
             .select("file_name", F.when(F.col("n") == 1, "planned_date").otherwise("delivery_ts").alias("field"),
                     "position"))
    others = (cells.select("file_name", F.try_element_at(headings, F.col("heading")).alias("field"), "position")
              .where(F.col("field").isNotNull())
              .groupBy("file_name", "field").agg(F.min("position").alias("position")))
    return dates.unionByName(others).select("file_name", "field", F.col("position").cast("int"))


def parse_sheet_timestamp(text: Column, day_fractions: bool = False) -> Column:
    """'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' or a day serial after 1899-12-30; else null.

    With ``day_fractions`` a serial may carry the time of day as a fraction,
    as workbooks store it; it is rounded to the second within its day.
    """
    stamp = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"),
                   text.try_cast("timestamp_ntz"))
    pattern = r"^[0-9]+(\.[0-9]+)?\z" if day_fractions else r"^[0-9]+\z"
    n = F.split_part(text, F.lit("."), F.lit(1)).try_cast("int")
    serial = F.when(text.rlike(pattern) & (n <= MAX_SERIAL),
                    F.date_add(F.to_date(F.lit(SERIAL_EPOCH)), n).cast("timestamp_ntz"))
    if day_fractions:
        part = F.concat(F.lit("0."), F.split_part(text, F.lit("."), F.lit(2))).try_cast("double")
        seconds = F.least(F.round(F.coalesce(part, F.lit(0.0)) * 86_400), F.lit(86_399.0))
        serial = serial + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.coalesce(stamp, serial)


def _non_empty_row() -> Column:
    return F.exists("cells", lambda x: x.isNotNull())


def sales_scan(sheet_rows: DataFrame, day_fractions: bool = False) -> DataFrame:
    """Typed delivery lines out of sales workbooks, columns bound by heading.

    Returns file_name, row_no, the delivery columns, ``date_ok`` and the raw
    delivery-date text (``raw_delivery``) for quarantine.  ``day_fractions``
    accepts dates as workbooks store them (see ``parse_sheet_timestamp``).
    """
    rows = _chosen_rows(sheet_rows, "sales")
    positions = checked_broadcast(header_map(sheet_rows).groupBy("file_name")
                                  .pivot("field", SALES_FIELDS).agg(F.first("position")))
    data = rows.where((F.col("row_no") > SALES_HEADER_ROW) & _non_empty_row()).join(positions, "file_name", "left")

    def cell(field: str) -> Column:
        return F.get(F.col("cells"), F.col(field))

    raw_delivery = cell("delivery_ts")
    delivery_ts = parse_sheet_timestamp(raw_delivery, day_fractions)
    empty = raw_delivery.isNull() | (raw_delivery == "")
    return data.select(
        "file_name", "row_no",
        parse_sheet_timestamp(cell("planned_date"), day_fractions).cast("date").alias("planned_date"),
        delivery_ts.alias("delivery_ts"),
        *[cell(f).alias(f) for f in ("buyer", "brand", "item_code", "description", "type2", "type3")],
        parse_decimal(cell("qty"), "decimal(12,3)").alias("qty"),
        parse_decimal(cell("amount_idr")).alias("amount_idr"),
        parse_decimal(cell("amount_usd")).alias("amount_usd"),
        (delivery_ts.isNotNull() | empty).alias("date_ok"),
        raw_delivery.alias("raw_delivery"))


SALES_SCAN_COLUMNS = ["file_name", "row_no", "planned_date", "delivery_ts", "buyer", "brand", "item_code",
                      "description", "type2", "type3", "qty", "amount_idr", "amount_usd", "date_ok"]


def date_rejects(scanned: DataFrame) -> DataFrame:
    """Sales rows whose delivery-date cell is not a date, with the exact cell text."""
    return scanned.where(~F.col("date_ok")).select("file_name", "row_no", F.col("raw_delivery").alias("raw_text"))


def ledger_scan(sheet_rows: DataFrame) -> DataFrame:
    """Ledger rows out of inventory-ledger workbooks, measures by position."""
    rows = _chosen_rows(sheet_rows, "ledger")
    code_pos = checked_broadcast(_header_cells(rows, LEDGER_HEADER_ROW).where(F.col("heading") == "Item Code")
                                 .groupBy("file_name").agg(F.min("position").alias("code_pos")))
    data = rows.where((F.col("row_no") > LEDGER_HEADER_ROW) & _non_empty_row()).join(code_pos, "file_name", "left")
    b = base_name()
    snapshot = F.regexp_extract(b, SNAPSHOT, 1)
    return data.select(
        "file_name", "row_no",
        F.when(snapshot != "", snapshot).alias("snapshot"),
        F.when(b.contains("_USD"), "USD").otherwise("IDR").alias("currency"),
        F.get(F.col("cells"), F.col("code_pos")).alias("item_code"),
        *[parse_decimal(F.get(F.col("cells"), F.lit(pos))).alias(name) for name, pos in LEDGER_POSITIONS])


def as_deliveries(scanned: DataFrame) -> DataFrame:
    """Scanned sales rows in the form of the delivery table, so that every report can take them.

    A line is found again by its file and row: ``source_file`` and ``line_no``.
    """
    own = {"delivery_no": F.lit(None), "line_no": F.col("row_no"), "source_file": F.col("file_name"),
           "exported_at": F.lit(None)}
    return scanned.select(*[own.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in DELIVERIES.fields])


def as_ledger(scanned: DataFrame) -> DataFrame:
    """Scanned ledger rows in the form of the ledger table.

    ``row_no`` numbers rows across files, in order of file name, then row, so
    that "the last usable row wins" also holds between files.  The numbering
    of files needs one row per file.
    """
    files = scanned.select("file_name").distinct()
    numbered = checked_broadcast(files.select("file_name", F.row_number().over(Window.orderBy("file_name")).alias("file_no")))
    own = {"row_no": F.shiftleft(F.col("file_no").cast("long"), ROW_BITS) + F.col("row_no")}
    columns = {f.name: own.get(f.name, F.col(f.name) if f.name in scanned.columns else F.lit(None)) for f in STOCK_LEDGER.fields}
    return scanned.join(numbered, "file_name").select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in STOCK_LEDGER.fields])


def latest_snapshot(file_names: DataFrame) -> str | None:
    """The latest month among the names of ledger workbooks."""
    month = F.regexp_extract(base_name(), SNAPSHOT, 1)
    return file_names.where((file_kind() == "ledger") & (month != "")).agg(F.max(month)).first()[0]


# Reference SQL (DuckDB) for the workbook scans, on the raw sheet rows.
_CHOICE = """
rows AS (SELECT DISTINCT ON (file_name, sheet_no, row_no) * FROM sheet_rows),
kinds AS (
  SELECT *, CASE WHEN starts_with(b, '6.2.1') THEN 'sales' WHEN starts_with(b, '9.2') THEN 'ledger' END AS kind
  FROM (SELECT *, string_split(file_name, '/')[-1] AS b FROM sheet_rows)),
choice AS (
  SELECT file_name, kind,
         CAST(coalesce(min(sheet_no) FILTER (WHERE starts_with(sheet_name, CASE WHEN kind = 'sales' THEN '6.2.1'
                                                                          ELSE '9.2' END)), 0) AS INTEGER) AS sheet_no,
         coalesce(arg_min(sheet_name, sheet_no) FILTER (WHERE starts_with(sheet_name, CASE WHEN kind = 'sales'
                                                        THEN '6.2.1' ELSE '9.2' END)),
                  max(sheet_name) FILTER (WHERE sheet_no = 0)) AS sheet_name,
         min(sheet_no) FILTER (WHERE starts_with(sheet_name, CASE WHEN kind = 'sales' THEN '6.2.1' ELSE '9.2' END))
           IS NOT NULL AS matched
  FROM kinds WHERE kind IS NOT NULL GROUP BY file_name, kind),
chosen AS (SELECT r.*, c.kind FROM rows r JOIN choice c USING (file_name, sheet_no))"""

WORKBOOK_SHEET_CHOICE_SQL = "WITH " + _CHOICE + """
SELECT file_name, kind, sheet_no, sheet_name, matched FROM choice"""

_HEADER = _CHOICE + """,
hcells AS (
  SELECT file_name, unnest(cells) AS heading, unnest(generate_series(0, len(cells) - 1)) AS position
  FROM chosen WHERE kind = 'sales' AND row_no = 7),
hdates AS (
  SELECT file_name, CASE WHEN n = 1 THEN 'planned_date' ELSE 'delivery_ts' END AS field, position FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY position) AS n
    FROM hcells WHERE heading = 'Delivery Date') WHERE n <= 2),
hmap AS (
  SELECT file_name, field, CAST(position AS INTEGER) AS position FROM hdates
  UNION ALL
  SELECT file_name, field, CAST(min(position) AS INTEGER) FROM (
    SELECT file_name, position, CASE heading WHEN 'Buyer' THEN 'buyer' WHEN 'Brand' THEN 'brand'
      WHEN 'Item Code' THEN 'item_code' WHEN 'Description' THEN 'description' WHEN 'Type 2' THEN 'type2'
      WHEN 'Type 3' THEN 'type3' WHEN 'Q''ty' THEN 'qty' WHEN 'Discounted Amount (IDR)' THEN 'amount_idr'
      WHEN 'Discounted Amount (USD)' THEN 'amount_usd' END AS field FROM hcells)
  WHERE field IS NOT NULL GROUP BY file_name, field)"""

WORKBOOK_HEADER_MAP_SQL = "WITH " + _HEADER + """
SELECT file_name, field, position FROM hmap"""


def _ts_sql(t: str) -> str:
    return f"""CAST(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN try_strptime({t}, '%Y-%m-%d')
                  WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')
                  WHEN regexp_full_match({t}, '[0-9]+') AND TRY_CAST({t} AS INTEGER) <= {MAX_SERIAL}
                  THEN CAST(DATE '{SERIAL_EPOCH}' + TRY_CAST({t} AS INTEGER) AS TIMESTAMP) END AS TIMESTAMP)"""


def _dec_sql(t: str, typ: str = "DECIMAL(24,6)") -> str:
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS {typ}) END)"


_SCAN = _HEADER + """,
pos AS (
  SELECT file_name,
    max(position) FILTER (WHERE field = 'planned_date') AS p_planned,
    max(position) FILTER (WHERE field = 'delivery_ts') AS p_delivery,
    max(position) FILTER (WHERE field = 'buyer') AS p_buyer, max(position) FILTER (WHERE field = 'brand') AS p_brand,
    max(position) FILTER (WHERE field = 'item_code') AS p_code,
    max(position) FILTER (WHERE field = 'description') AS p_desc,
    max(position) FILTER (WHERE field = 'type2') AS p_t2, max(position) FILTER (WHERE field = 'type3') AS p_t3,
    max(position) FILTER (WHERE field = 'qty') AS p_qty, max(position) FILTER (WHERE field = 'amount_idr') AS p_idr,
    max(position) FILTER (WHERE field = 'amount_usd') AS p_usd
  FROM hmap GROUP BY file_name),
cellsx AS (
  SELECT c.file_name, c.row_no,
    c.cells[p.p_planned + 1] AS t_planned, c.cells[p.p_delivery + 1] AS t_delivery,
    c.cells[p.p_buyer + 1] AS buyer, c.cells[p.p_brand + 1] AS brand, c.cells[p.p_code + 1] AS item_code,
    c.cells[p.p_desc + 1] AS description, c.cells[p.p_t2 + 1] AS type2, c.cells[p.p_t3 + 1] AS type3,
    c.cells[p.p_qty + 1] AS t_qty, c.cells[p.p_idr + 1] AS t_idr, c.cells[p.p_usd + 1] AS t_usd
  FROM chosen c LEFT JOIN pos p USING (file_name)
  WHERE c.kind = 'sales' AND c.row_no > 7 AND len(list_filter(c.cells, lambda x: x IS NOT NULL)) > 0),
scan AS (
  SELECT file_name, row_no, CAST(""" + _ts_sql("t_planned") + """ AS DATE) AS planned_date,
         """ + _ts_sql("t_delivery") + """ AS delivery_ts, buyer, brand, item_code, description, type2, type3,
         """ + _dec_sql("t_qty", "DECIMAL(12,3)") + """ AS qty, """ + _dec_sql("t_idr") + """ AS amount_idr,
         """ + _dec_sql("t_usd") + """ AS amount_usd,
         (""" + _ts_sql("t_delivery") + """ IS NOT NULL OR t_delivery IS NULL OR t_delivery = '') AS date_ok,
         t_delivery AS raw_text
  FROM cellsx)"""

WORKBOOK_SALES_SCAN_SQL = "WITH " + _SCAN + """
SELECT file_name, row_no, planned_date, delivery_ts, buyer, brand, item_code, description, type2, type3, qty,
       amount_idr, amount_usd, date_ok FROM scan"""

WORKBOOK_DATE_REJECTS_SQL = "WITH " + _SCAN + """
SELECT file_name, row_no, raw_text FROM scan WHERE NOT date_ok"""

WORKBOOK_LEDGER_SCAN_SQL = "WITH " + _CHOICE + """,
lrows AS (SELECT * FROM chosen WHERE kind = 'ledger'),
code_pos AS (
  SELECT file_name, min(position) AS p FROM (
    SELECT file_name, unnest(cells) AS heading, unnest(generate_series(0, len(cells) - 1)) AS position
    FROM lrows WHERE row_no = 5) WHERE heading = 'Item Code' GROUP BY file_name)
SELECT r.file_name, r.row_no,
       nullif(regexp_extract(string_split(r.file_name, '/')[-1], '([0-9]{4}-[0-9]{2})', 1), '') AS snapshot,
       CASE WHEN contains(string_split(r.file_name, '/')[-1], '_USD') THEN 'USD' ELSE 'IDR' END AS currency,
       r.cells[c.p + 1] AS item_code,
       """ + ", ".join(f"{_dec_sql(f'r.cells[{pos + 1}]')} AS {name}" for name, pos in LEDGER_POSITIONS) + """
FROM lrows r LEFT JOIN code_pos c USING (file_name)
WHERE r.row_no > 5 AND len(list_filter(r.cells, lambda x: x IS NOT NULL)) > 0"""
