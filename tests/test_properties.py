"""Laws of the report checked on generated inputs and on the shared tables."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marginkit import jobs
from marginkit.operators import costing, coverage, margins
from marginkit.sources.tables import Inputs
from tests.helpers import deliveries_df, ledger_df, overrides_df, ts

CODES = ["A", "B", "C", " A", "D"]
cells = st.sampled_from(["5", "0", "-3", "", "-", "1,200", "12.5", None, "n/a"])

line = st.fixed_dictionaries({
    "day": st.sampled_from(["2026-05-03", "2026-05-31", "2026-06-01", "2026-06-30"]),
    "buyer": st.sampled_from(["K1", "K2", None, "TOTAL"]),
    "brand": st.sampled_from(["X", "Y", None]),
    "item_code": st.sampled_from(CODES + [None]),
    "qty": st.one_of(st.none(), st.integers(-3, 9)),
    "amount_idr": st.one_of(st.none(), st.integers(-500, 5000)),
})
ledger_row = st.fixed_dictionaries({
    "item_code": st.sampled_from(CODES[:4] + [None]),
    "unit_cost": cells, "end_qty": cells, "end_amt": cells, "receipt_qty": cells, "landed_amt": cells,
})

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _build(spark, lines, ledger, overrides=()):
    d = deliveries_df(spark, [dict(delivery_ts=ts(r["day"]), amount_usd=None, **{k: v for k, v in r.items()
                                                                                  if k != "day"}) for r in lines])
    led = ledger_df(spark, [dict(row_no=i + 1, **r) for i, r in enumerate(ledger)])
    ovr = overrides_df(spark, [dict(row_no=i + 1, **r) for i, r in enumerate(overrides)])
    return d, led, ovr


@SETTINGS
@given(lines=st.lists(line, min_size=1, max_size=25), ledger=st.lists(ledger_row, max_size=8))
def test_costing_keeps_every_line_and_all_revenue(spark, lines, ledger):
    d, led, ovr = _build(spark, lines, ledger)
    cost = costing.cost_table_build(led, ovr)
    out = margins.line_margins(d, cost).where("currency = 'IDR'")
    assert out.count() == len(lines)
    total = sum(r["amount_idr"] or 0 for r in lines)
    assert (out.agg(F.sum("sales")).collect()[0][0] or 0) == total


@SETTINGS
@given(ledger=st.lists(ledger_row, min_size=1, max_size=8),
       prices=st.lists(st.tuples(st.sampled_from(CODES), cells), max_size=4))
def test_override_never_replaces_a_ledger_cost(spark, ledger, prices):
    _, led, ovr = _build(spark, [], ledger, [{"item_code": c, "price_idr": p, "price_usd": p} for c, p in prices])
    with_ovr = {(r.currency, r.item_code): (r.unit_cost, r.cost_source)
                for r in costing.cost_table_build(led, ovr).collect()}
    without = {(r.currency, r.item_code): (r.unit_cost, r.cost_source)
               for r in costing.cost_table_build(led, overrides_df(spark, [])).collect()}
    assert all(with_ovr[k] == v for k, v in without.items())
    assert all(v[1] == "override" for k, v in with_ovr.items() if k not in without)


def test_multi_month_run_equals_single_months(spark, sf0001):
    from marginkit.plans import reports
    inp = Inputs(spark, sf0001)
    whole = {(r.period, r.currency): r for r in reports.monthly_margin_run(inp.deliveries, inp.ledger, inp.overrides)
             .where("period IN ('2026-03', '2026-04')").collect()}
    for month in ("2026-03", "2026-04"):
        single = reports.monthly_margin_run(inp.deliveries, inp.ledger, inp.overrides, month, month).collect()
        for r in single:
            w = whole[(r.period, r.currency)]
            assert math.isclose(r.sales, w.sales) and math.isclose(r.margin, w.margin, abs_tol=1e-6)


def test_approximate_distinct_codes_within_five_percent(spark, sf001):
    got = {r.period: (r.approx_codes, r.lines) for r in jobs.approx_uncovered_codes(spark, sf001).collect()}
    unc = jobs.uncovered_lines(spark, sf001)
    exact = {r.period: (r.codes, r.lines) for r in unc.groupBy("period").agg(
        F.count_distinct("code").alias("codes"), F.count(F.lit(1)).alias("lines")).collect()}
    assert got.keys() == exact.keys()
    for p, (codes, n) in exact.items():
        assert got[p][1] == n
        assert abs(got[p][0] - codes) <= 0.05 * codes


def test_approximate_quantiles_within_rank_error(spark, sf001):
    got = jobs.approx_margin_quantiles(spark, sf001).collect()
    lines = jobs.line_margins(spark, sf001).where("margin_pct IS NOT NULL")
    values = {}
    for r in lines.select("period", "currency", "margin_pct").collect():
        values.setdefault((r.period, r.currency), []).append(r.margin_pct)
    assert {(r.period, r.currency) for r in got} == set(values)
    for r in got:
        v = sorted(values[(r.period, r.currency)])
        n = len(v)
        assert r.n == n
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_uncovered_summary_counts_match_listing(spark, sf001):
    inp = Inputs(spark, sf001)
    cost = jobs._cost(inp)
    rep = {r.period: r for r in coverage.uncovered_summary(coverage.flag_uncovered(inp.deliveries, cost)).collect()}
    unc = coverage.uncovered_lines(inp.deliveries, cost)
    assert rep["TOTAL"].uncovered_rows == unc.count()
    assert pytest.approx(rep["TOTAL"].uncovered_idr) == float(unc.agg(F.sum("amount_idr")).collect()[0][0] or 0)
