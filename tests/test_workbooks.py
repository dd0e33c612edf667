"""Workbook rows: sheet choice, heading binding, dates and numbers, on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest

from marginkit.sources import workbooks
from marginkit.sources.tables import SHEET_ROWS

HEADER = [None, "Delivery Date", "Buyer", "Brand", "Item Code", "Description", "Type 2", "Type 3", "Q'ty",
          "Delivery Date", "Discounted Amount (IDR)", "Discounted Amount (USD)", "Buyer"]


def _sales_rows(file_name, sheet_no, sheet_name, data):
    rows = [(file_name, sheet_name, sheet_no, r, ["banner"]) for r in range(1, 7)]
    rows.append((file_name, sheet_name, sheet_no, 7, HEADER))
    rows += [(file_name, sheet_name, sheet_no, 8 + i, cells) for i, cells in enumerate(data)]
    return rows


@pytest.fixture(scope="module")
def sheet_rows(spark):
    # made up for the test: two sales exports (one with a decoy sheet) and a ledger export
    a = "exports/6.2.1 Delivery Status A.xlsx"
    b = "exports/6.2.1 Delivery Status B.xlsx"
    led = "exports/9.2 Inventory_Ledger_For_Costing_USD 2026-05.xlsx"
    rows = [(a, "Info", 0, 1, ["decoy"])]
    rows += _sales_rows(a, 1, "6.2.1 Delivery Status", [
        [None, "2026-06-01", "K1", "X", " A ", "d", "Radial", "PCR", "2", "2026-06-03", "1000.5", "1,000", "K9"],
        [None, None, "K2", None, "B", None, None, None, "x", "46175", "7", None],
        [None, None, "K3", None, "C", None, None, None, "1", "2026-02-30", "1"],
        [None, None, None, None, None, None, None, None, None, "soon"],
        [None, None, None, None, None, None, None, None, None, "2026-06-04 13:45:00"],
        [None, None],
    ])
    rows += [(a, "6.2.1 Delivery Status", 1, 12, [None, None, None, None, None, None, None, None, None,
                                                  "2026-06-04 13:45:00"])]
    rows += _sales_rows(b, 0, "Sheet1", [[None, None, "K4", None, "D", None, None, None, "1", "2026-06-05", "3"]])
    rows += [(led, "9.2 Inventory Ledger", 0, r, ["banner"]) for r in range(1, 5)]
    rows += [(led, "9.2 Inventory Ledger", 0, 5, ["Item Code", "Item Name"] + [None] * 19)]
    rows += [(led, "9.2 Inventory Ledger", 0, 6, ["A ", "Tyre", None, "5", "500", "4", "1,200", "-", None, None,
                                                  "12.5", None, None, None, None, None, None, None, None, "3", "30"])]
    rows += [(led, "9.2 Inventory Ledger", 0, 7, ["B"])]
    rows += [("exports/other.xlsx", "Sheet1", 0, 1, ["ignored"])]
    return spark.createDataFrame(rows, SHEET_ROWS)


def test_sheet_choice(sheet_rows):
    got = {r.file_name: (r.kind, r.sheet_no, r.sheet_name, r.matched)
           for r in workbooks.sheet_choice(sheet_rows).collect()}
    assert got == {
        "exports/6.2.1 Delivery Status A.xlsx": ("sales", 1, "6.2.1 Delivery Status", True),
        "exports/6.2.1 Delivery Status B.xlsx": ("sales", 0, "Sheet1", False),
        "exports/9.2 Inventory_Ledger_For_Costing_USD 2026-05.xlsx": ("ledger", 0, "9.2 Inventory Ledger", True),
    }


def test_header_binding_by_order(sheet_rows):
    got = {(r.file_name[-6:], r.field): r.position for r in workbooks.header_map(sheet_rows).collect()}
    assert got[("A.xlsx", "planned_date")] == 1 and got[("A.xlsx", "delivery_ts")] == 9
    assert got[("A.xlsx", "buyer")] == 2 and got[("A.xlsx", "amount_usd")] == 11
    assert len([k for k in got if k[0] == "A.xlsx"]) == 11


def test_sales_rows_typed(sheet_rows):
    rows = {r.row_no: r for r in workbooks.sales_scan(sheet_rows).collect() if r.file_name.endswith("A.xlsx")}
    first = rows[8]
    assert first.planned_date == dt.date(2026, 6, 1) and first.delivery_ts == dt.datetime(2026, 6, 3)
    assert (first.buyer, first.item_code, first.qty, first.amount_idr, first.amount_usd) == (
        "K1", " A ", Decimal("2.000"), Decimal("1000.500000"), None)
    assert rows[9].delivery_ts == dt.datetime(2026, 6, 2) and rows[9].qty is None and rows[9].date_ok
    assert rows[10].delivery_ts is None and not rows[10].date_ok
    assert not rows[11].date_ok and rows[11].raw_delivery == "soon"
    assert rows[12].delivery_ts == dt.datetime(2026, 6, 4, 13, 45)
    assert 13 not in rows
    assert len([r for r in workbooks.sales_scan(sheet_rows).collect() if r.row_no == 12]) == 1
    rejects = {(r.row_no, r.raw_text) for r in workbooks.date_rejects(workbooks.sales_scan(sheet_rows)).collect()}
    assert rejects == {(10, "2026-02-30"), (11, "soon")}


def test_unmatched_sheet_falls_back_to_first(sheet_rows):
    rows = [r for r in workbooks.sales_scan(sheet_rows).collect() if r.file_name.endswith("B.xlsx")]
    assert [(r.buyer, r.item_code, r.amount_idr) for r in rows] == [("K4", "D", Decimal("3.000000"))]


def test_ledger_rows_by_position(sheet_rows):
    rows = {r.row_no: r for r in workbooks.ledger_scan(sheet_rows).collect()}
    a = rows[6]
    assert (a.snapshot, a.currency, a.item_code) == ("2026-05", "USD", "A ")
    assert (a.begin_qty, a.begin_amt, a.receipt_qty, a.receipt_amt, a.landed_amt) == (
        Decimal("5.000000"), Decimal("500.000000"), Decimal("4.000000"), None, None)
    assert (a.unit_cost, a.end_qty, a.end_amt) == (Decimal("12.500000"), Decimal("3.000000"), Decimal("30.000000"))
    assert rows[7].item_code == "B" and rows[7].unit_cost is None
