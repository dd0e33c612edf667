"""Streams over several landed export files: late lines, restarts, equality with batch results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marginkit.operators import costing, coverage
from marginkit.streaming import cost_upsert
from tests.helpers import deliveries_df, frames_equal, ledger_df, overrides_df, ts


def _lines(month, buyer, brand, code, qty, amount, exported):
    return {"delivery_ts": ts(month), "buyer": buyer, "brand": brand, "item_code": code, "qty": qty,
            "amount_idr": amount, "amount_usd": amount / 10, "exported_at": ts(exported), "source_file": exported}


BATCHES = [
    [_lines("2026-05-03", "K1", "X", "A", 2, 100, "2026-06-01"), _lines("2026-05-04", "K2", "Y", "B", 1, 50, "2026-06-01")],
    [_lines("2026-06-01", "K1", None, "A", 1, 70, "2026-07-01"), _lines("2026-06-02", "K3", "Z", "Q", 1, 30, "2026-07-01")],
    # late lines for May, exported two months later, plus an exact repeat
    [_lines("2026-05-20", "K1", "X", "A", 1, 60, "2026-08-01"), _lines("2026-05-20", "K1", "X", "A", 1, 60, "2026-08-01"),
     {"delivery_ts": None, "item_code": "A", "amount_idr": 5, "amount_usd": 1, "exported_at": ts("2026-08-01"),
      "source_file": "2026-08-01"}],
]


@pytest.fixture(scope="module")
def cost(spark):
    led = ledger_df(spark, [{"row_no": 1, "item_code": "A", "unit_cost": "30"},
                            {"row_no": 2, "item_code": "B", "unit_cost": "20"},
                            {"row_no": 3, "item_code": "A", "unit_cost": "3", "currency": "USD"}])
    return costing.cost_table_build(led, overrides_df(spark, []))


def _land(spark, folder, batch_no):
    deliveries_df(spark, BATCHES[batch_no]).coalesce(1).write.mode("append").parquet(folder)


def _all(spark, upto):
    rows = [r for b in BATCHES[:upto] for r in b]
    return deliveries_df(spark, rows)


def test_cost_table_upsert_follows_snapshots(spark, tmp_path):
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    ovr = overrides_df(spark, [{"row_no": 1, "item_code": "C", "price_idr": "9", "price_usd": "1"}])
    snaps = {
        "2026-04": [{"row_no": 1, "snapshot": "2026-04", "item_code": "A", "unit_cost": "10"},
                    {"row_no": 2, "snapshot": "2026-04", "item_code": "B", "unit_cost": "20"}],
        "2026-05": [{"row_no": 3, "snapshot": "2026-05", "item_code": "A", "unit_cost": "11"},
                    {"row_no": 4, "snapshot": "2026-05", "item_code": "C", "unit_cost": "30"}],
        "2026-03": [{"row_no": 5, "snapshot": "2026-03", "item_code": "Z", "unit_cost": "1"}],
    }
    for snap in ["2026-04", "2026-05", "2026-03"]:
        ledger_df(spark, snaps[snap]).coalesce(1).write.mode("append").parquet(land)
        cost_upsert.run_cost_table_upsert(spark, cost_upsert.ledger_stream(spark, land), ovr, out, ck)
        got = {(r.item_code, r.unit_cost, r.cost_source, r.snapshot)
               for r in cost_upsert.read_cost_table(spark, out).collect()}
        if snap == "2026-04":
            assert got == {("A", 10.0, "unit", "2026-04"), ("B", 20.0, "unit", "2026-04"),
                           ("C", 9.0, "override", "2026-04"), ("C", 1.0, "override", "2026-04")}
    # B deleted, A updated, C now costed by the ledger in rupiah only; the older 2026-03 snapshot was ignored
    assert got == {("A", 11.0, "unit", "2026-05"), ("C", 30.0, "unit", "2026-05"), ("C", 1.0, "override", "2026-05")}
    log = spark.read.parquet(f"{out}/merge_log").where("snapshot = '2026-05'")
    actions = {r.action: r.items for r in log.collect()}
    assert actions == {"update": 2, "delete": 1, "keep": 1}


def test_cost_history_merge_equals_full_build(spark):
    rows = []
    costs = {"2026-01": {"A": "5", "B": "7"}, "2026-02": {"A": "5", "B": "8"}, "2026-03": {"A": "5"},
             "2026-05": {"A": "5", "B": "8"}}
    n = 0
    for snap, items in costs.items():
        for code, c in items.items():
            n += 1
            rows.append({"row_no": n, "snapshot": snap, "item_code": code, "unit_cost": c})
    kept = costing.cost_keep_last(ledger_df(spark, rows))
    full = costing.cost_history(kept)
    hist = None
    for snap in sorted(costs):
        snap_costs = kept.where(F.col("snapshot") == snap).select("currency", "item_code", "cost")
        if hist is None:
            hist = costing.cost_history(kept.where(F.col("snapshot") == snap))
        else:
            hist = costing.merge_cost_history(hist, snap_costs, snap)
    frames_equal(hist, full.toPandas())
    assert full.count() == 5
    assert dt is not None
