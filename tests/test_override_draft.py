"""Prices drafted for uncosted codes. All codes and prices are made up."""

from decimal import Decimal

from marginkit.operators import coverage
from marginkit.operators.override_draft import draft_sheet, override_draft
from marginkit.sources import ingest
from marginkit.sources.tables import AP_INVOICES, COST_OVERRIDES
from tests.helpers import deliveries_df, ts


def invoices(spark, *rows):
    lines = [(i, f"inv-{i}", 1, ts(day), "s", code, Decimal(qty), Decimal(price)) for i, (code, day, qty, price) in enumerate(rows)]
    return ingest.ap_invoice_ingest(spark.createDataFrame(lines, AP_INVOICES))


def test_own_price_first_then_the_latest_of_siblings(spark, tmp_out):
    def sold(code, description, amount=100, at="2026-06-01"):
        return {"item_code": code, "description": description, "qty": 2, "amount_idr": amount, "delivery_ts": at and ts(at)}

    deliveries = deliveries_df(spark, [
        sold(" own", "Tyre A"), sold("renamed", " TYRE b "), sold("renamed", "Tyre C"), sold("lonely", None), sold("free", "Tyre B", 0),
        sold("old-b", "tyre B"), sold("old-c", "Tyre C", at=None), sold("blank", None), sold("cheap", "Tyre D")])
    lines = invoices(spark, ("own", "2026-01-01", 1, 30), ("own ", "2026-02-01", 1, 40), ("own", "2026-03-01", -1, 99), ("own", "2026-03-02", 1, 0),
                     ("old-b", "2026-04-01", 1, 41), ("old-c", "2026-04-01", 1, 42), ("blank", "2026-05-01", 1, 50), ("cheap", "2026-05-01", 1, 5))
    # old-c, old-b and blank have a cost, so they are no codes to draft
    costs = spark.createDataFrame([("IDR", c, 1.0) for c in ("old-b", "old-c", "blank")], "currency string, item_code string, unit_cost double")
    draft = override_draft(deliveries, coverage.uncovered_lines(deliveries, costs), lines)
    found = {r["code"]: (r["source_code"], r["price_idr"], r["qty"], r["margin_pct"] and round(r["margin_pct"], 4), r["suspect"]) for r in draft.collect()}
    assert found == {
        "own": ("own", 40.0, 2.0, 0.2, False),
        "renamed": ("old-c", 42.0, 4.0, 0.16, False),  # same moment: the later line wins
        "free": ("old-b", 41.0, 2.0, None, False),
        "lonely": (None, None, 2.0, None, False),
        "cheap": ("cheap", 5.0, 2.0, 0.9, True),
    }
    draft_sheet(draft).write.parquet(f"{tmp_out}/cost_overrides.parquet")
    sheet = ingest.cost_override_ingest(spark.read.schema(COST_OVERRIDES).parquet(f"{tmp_out}/cost_overrides.parquet"))
    assert {(r["item_code"], r["currency"], float(r["price"])) for r in sheet.collect()} == {("own", "IDR", 40.0), ("renamed", "IDR", 42.0), ("free", "IDR", 41.0)}
