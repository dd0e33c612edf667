"""A hand-computed month: every fallback step, overrides, a padded code and a null quantity."""

import pytest
from pyspark.sql import functions as F

from marginkit.operators import costing, coverage, margins
from tests.helpers import deliveries_df, ledger_df, overrides_df, ts

LEDGER = [
    {"row_no": 1, "item_code": None, "unit_cost": "999"},
    {"row_no": 2, "item_code": "A", "unit_cost": "50"},
    {"row_no": 3, "item_code": "A", "unit_cost": "60"},
    {"row_no": 4, "item_code": "A", "unit_cost": "0"},
    {"row_no": 5, "item_code": "B", "unit_cost": "0", "end_qty": "10", "end_amt": "700",
     "begin_qty": "5", "begin_amt": "500"},
    {"row_no": 6, "item_code": "C", "end_qty": "0", "end_amt": "100", "begin_qty": "5", "begin_amt": "400"},
    {"row_no": 7, "item_code": "D", "unit_cost": "-", "receipt_qty": "4", "receipt_amt": "360", "landed_amt": "40"},
    {"row_no": 8, "item_code": "E", "unit_cost": "0", "receipt_qty": "4", "receipt_amt": "0", "landed_amt": "40"},
    {"row_no": 9, "item_code": "F", "unit_cost": "0"},
    {"row_no": 10, "item_code": "G", "unit_cost": "0"},
]
# USD ledger: every cost at the rupiah value divided by 8.
LEDGER_USD = [dict(r, row_no=r["row_no"] + 100, currency="USD",
                   **{k: str(float(v) / 8) for k, v in r.items()
                      if k in ("unit_cost", "end_amt", "begin_amt", "receipt_amt", "landed_amt")
                      and v not in (None, "-")})
              for r in LEDGER]
OVERRIDES = [
    {"row_no": 1, "item_code": " F ", "price_idr": "75", "price_usd": "9.375"},
    {"row_no": 2, "item_code": "A", "price_idr": "1", "price_usd": "1"},
    {"row_no": 3, "item_code": "G", "price_idr": "n/a", "price_usd": None},
]
SALES = [
    ("2026-06-01", "K1", "X", "A", 10, 1000),
    ("2026-06-05", "K1", "X", "B", 5, 500),
    ("2026-06-10", "K2", "Y", "C", 2, 150),
    ("2026-06-12", "K2", None, "D", 1, 100),
    ("2026-06-15", "K2", "Y", "E", 3, 300),
    ("2026-06-20", None, "Y", "F", 4, 400),
    ("2026-06-25", "K3", "Z", "G", 2, 250),
    ("2026-06-28", "K1", "X", "A ", 1, 100),
    ("2026-06-30", "K1", "X", "A", None, 200),
    ("2026-07-01", "K1", "X", "A", 1, 100),
]


@pytest.fixture(scope="module")
def example(spark):
    led = ledger_df(spark, LEDGER + LEDGER_USD)
    ovr = overrides_df(spark, OVERRIDES)
    rows = [{"delivery_ts": ts(d), "buyer": b, "brand": br, "item_code": c, "qty": q,
             "amount_idr": a, "amount_usd": a / 10, "description": "d-" + c.strip()}
            for d, b, br, c, q, a in SALES]
    dlv = deliveries_df(spark, rows)
    cost = costing.cost_table_build(led, ovr)
    lines = margins.costed_lines(dlv, cost, "2026-06-01", "2026-06-30")
    return led, ovr, dlv, cost, lines


def test_costs(example):
    _, _, _, cost, _ = example
    got = {(r.item_code, r.cost_source): r.unit_cost for r in cost.where("currency = 'IDR'").collect()}
    assert got == {("A", "unit"): 60.0, ("B", "ending"): 70.0, ("C", "beginning"): 80.0,
                   ("D", "receipt"): 90.0, ("E", "landed"): 10.0, ("F", "override"): 75.0}


def test_three_coverages_differ(example):
    led, ovr, dlv, cost, lines = example
    pc = coverage.price_coverage(lines).where("currency = 'IDR'").collect()[0]
    mc = coverage.month_coverage(lines).collect()[0]
    un = coverage.uncovered_summary(coverage.flag_uncovered(dlv, cost, "2026-06", "2026-06")).where(
        "NOT is_total").collect()[0]
    assert pc.costed / pc.sales == pytest.approx(2650 / 3000)
    assert mc.coverage == pytest.approx(2450 / 3000)
    assert un.coverage_pct == pytest.approx((1 - 250 / 3000) * 100)


def test_uncovered_lists_only_g(example):
    _, _, dlv, cost, _ = example
    unc = coverage.uncovered_lines(dlv, cost, "2026-06", "2026-06").collect()
    assert sorted(r.code for r in unc) == ["G"]


def test_line_count_and_revenue_preserved(example):
    _, _, dlv, _, lines = example
    assert lines.where("currency = 'IDR'").count() == 9
    assert lines.where("currency = 'IDR'").agg(F.sum("sales")).collect()[0][0] == 3000
