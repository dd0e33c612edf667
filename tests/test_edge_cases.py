"""One small input per tricky rule of the report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marginkit.operators import costing, coverage, margins
from marginkit.operators.display import summary_display
from marginkit.functions import clean_code, format_amount, format_percent
from tests.helpers import deliveries_df, ledger_df, overrides_df, ts


def _cost(spark, ledger_rows, override_rows=()):
    return costing.cost_table_build(ledger_df(spark, ledger_rows), overrides_df(spark, list(override_rows)))


def test_last_day_any_time_counts(spark):
    d = deliveries_df(spark, [{"delivery_ts": ts("2026-06-30", "15:00:00"), "item_code": "A", "amount_idr": 1},
                              {"delivery_ts": ts("2026-07-01"), "item_code": "A", "amount_idr": 1},
                              {"delivery_ts": None, "item_code": "A", "amount_idr": 1}])
    assert margins.period_filter(d, "2026-06-01", "2026-06-30").count() == 1


def test_later_zero_row_keeps_earlier_cost(spark):
    led = ledger_df(spark, [{"row_no": 1, "item_code": "A", "unit_cost": "5"},
                            {"row_no": 2, "item_code": "A", "unit_cost": "0"}])
    kept = costing.cost_keep_last(led).collect()[0]
    assert (kept.cost, kept.row_no, kept.rows_seen) == (5.0, 1, 2)


def test_repeated_override_last_wins_and_zero_counts(spark):
    cost = _cost(spark, [{"row_no": 1, "item_code": "B", "unit_cost": "3"}],
                 [{"row_no": 1, "item_code": "A", "price_idr": "7"},
                  {"row_no": 2, "item_code": "A", "price_idr": "0"}])
    d = deliveries_df(spark, [{"delivery_ts": ts("2026-06-01"), "item_code": "A", "qty": 2, "amount_idr": 10}])
    lines = margins.costed_lines(d, cost).where("currency = 'IDR'").collect()
    assert len(lines) == 1
    assert (lines[0].unit_cost, lines[0].margin, lines[0].costed_sales) == (0.0, 10.0, 10.0)


def test_no_override_rows_or_price_column(spark):
    cost = _cost(spark, [{"row_no": 1, "item_code": "A", "unit_cost": "3"}], [])
    assert cost.count() == 1


def test_thousands_separator_is_not_a_number(spark):
    cost = _cost(spark, [{"row_no": 1, "item_code": "A", "unit_cost": "1,234"},
                         {"row_no": 2, "item_code": "B", "unit_cost": "12.5"}])
    assert [r.item_code for r in cost.collect()] == ["B"]


def test_no_usd_costs_gives_null_rate(spark):
    from marginkit.operators import fx
    cost = _cost(spark, [{"row_no": 1, "item_code": "A", "unit_cost": "1"}])
    d = deliveries_df(spark, [{"delivery_ts": ts("2026-06-01"), "item_code": "A", "qty": 1, "amount_idr": 10,
                               "amount_usd": 1}])
    r = fx.implied_fx(margins.costed_lines(d, cost)).collect()[0]
    assert r.sales_rate == 10.0 and r.cost_rate is None


def test_amount_and_percent_text(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.4,), (None,), (0.3475,)], "x double")
    got = [(r.a, r.p) for r in df.select(format_amount("x").alias("a"), format_percent("x").alias("p")).collect()]
    assert got == [("2", "250.0%"), ("4", "350.0%"), ("0", "-40.0%"), ("", "N/A"), ("0", "34.8%")]


def test_code_padding_stripped(spark):
    df = spark.createDataFrame([("\tA ",), (" B ",), ("C",), (None,)], "c string")
    assert [r[0] for r in df.select(clean_code("c")).collect()] == ["A", "B", "C", None]


def test_padded_code_finds_no_cost_and_is_not_listed(spark):
    cost = _cost(spark, [{"row_no": 1, "item_code": "A", "unit_cost": "1"}])
    d = deliveries_df(spark, [{"delivery_ts": ts("2026-06-01"), "item_code": "A ", "qty": 1, "amount_idr": 4}])
    assert margins.line_margins(d, cost).where("unit_cost IS NOT NULL").count() == 0
    assert coverage.uncovered_lines(d, cost).count() == 0
    gap = coverage.padded_code_gap(margins.costed_lines(d, cost), cost).where("currency = 'IDR'").collect()
    assert [(g.lines, g.sales) for g in gap] == [(1, 4.0)]


def test_negative_return_lines_stay(spark):
    cost = _cost(spark, [{"row_no": 1, "item_code": "A", "unit_cost": "2"}])
    d = deliveries_df(spark, [{"delivery_ts": ts("2026-06-01"), "item_code": "A", "qty": -1, "amount_idr": -3}])
    line = margins.line_margins(d, cost).where("currency = 'IDR'").collect()[0]
    assert (line.cost_amount, line.margin) == (-2.0, -1.0)


def test_landed_step_uses_landed_alone(spark):
    w = costing.cost_waterfall(ledger_df(spark, [{"row_no": 1, "item_code": "A", "receipt_qty": "4",
                                                  "receipt_amt": "0", "landed_amt": "8"}])).collect()[0]
    assert (w.cost, w.cost_source) == (2.0, "landed")


def test_unknown_month_text_never_fails(spark):
    led = ledger_df(spark, [{"row_no": 1, "snapshot": "bad", "item_code": "A", "unit_cost": "1"},
                            {"row_no": 2, "snapshot": "2026-05", "item_code": "A", "unit_cost": "1"}])
    assert costing.snapshot_cost_drift(costing.cost_keep_last(led)).count() == 0


def test_dates_of_a_python_date(spark):
    d = deliveries_df(spark, [{"delivery_ts": ts("2026-06-01"), "item_code": "A", "amount_idr": 1}])
    assert margins.period_filter(d, dt.date(2026, 6, 1), dt.date(2026, 6, 1)).count() == 1
    assert margins.period_filter(d, "2026-06-02", "2026-06-30").count() == 0
    assert F is not None
    with pytest.raises(Exception):
        margins.period_filter(d, "not-a-day", "2026-06-30")
