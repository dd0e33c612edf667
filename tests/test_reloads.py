"""Export files that are loaded again: lines, month totals and daily sketches. All rows are made up."""

import math

import pytest
from pyspark.sql import functions as F

from marginkit.operators import costing, margins
from marginkit.plans import load_watch, restatement
from marginkit.sources import ingest, sinks
from marginkit.sources.tables import DELIVERIES, read_overrides, read_table
from tests.helpers import deliveries_df, ts


def export(spark, *lines, load_no=None):
    """Lines given as (file, delivery day, amount)."""
    found = deliveries_df(spark, [{"source_file": f, "delivery_ts": day and ts(day), "amount_idr": a, "amount_usd": 1, "qty": 1,
                                   "item_code": "A", "delivery_no": f"{f}{i}"} for i, (f, day, a) in enumerate(lines)])
    return found if load_no is None else found.withColumn("load_no", F.lit(load_no))


@pytest.fixture
def cost(spark):
    return spark.createDataFrame([("IDR", "A", 4.0, "unit")], "currency string, item_code string, unit_cost double, cost_source string")


def amounts(spark, out):
    both = [ingest.loaded_deliveries(spark, out, quarantined=q, with_load_no=True).collect() for q in (False, True)]
    return [sorted((r.source_file, float(r.amount_idr), r.load_no) for r in rows) for rows in both]


def test_only_later_deliveries_of_a_file_count(spark, tmp_out):
    ingest.load_delivery_exports(spark, export(spark, ("f", "2026-05-01", 1), ("f", None, 2), ("g", "2026-05-01", 3)), tmp_out)
    second, third = export(spark, ("f", "2026-06-01", 20), load_no=2), export(spark, ("f", None, 30), ("f", "2026-06-01", 31), load_no=3)
    for reloads in (second.union(third), third, second):  # again, then an older one late
        ingest.load_corrected_exports(spark, reloads, tmp_out)
        assert amounts(spark, tmp_out) == [[("f", 31.0, 3), ("g", 3.0, 1)], [("f", 30.0, 3)]]


def test_a_reload_restates_only_the_months_it_touches(spark, tmp_out, cost, monkeypatch):
    first = export(spark, ("f", "2026-04-01", 10), ("g", "2026-04-01", 5), ("f", "2026-05-01", 20), ("g", "2026-06-01", 7), ("h", "2026-07-01", 9))
    restatement.load_file_totals(spark, first, cost, tmp_out)
    reload = export(spark, ("f", "2026-04-01", 11), ("f", "2026-04-02", 1), ("f", "2026-06-01", 2), load_no=2)
    held = sorted(map(str, restatement.held_file_totals(spark, tmp_out).collect()))
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "commit_units", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            restatement.restate_months(spark, reload, cost, tmp_out)
    assert sorted(map(str, restatement.held_file_totals(spark, tmp_out).collect())) == held

    found = {r["period"]: r for r in restatement.restate_months(spark, reload, cost, tmp_out).where("currency = 'IDR'").collect()}
    lines = {p: (r["lines_before"], r["lines_after"], r["sales_before"], r["sales_after"], r["margin_after"]) for p, r in found.items()}
    assert lines == {"2026-04": (2, 3, 15.0, 17.0, 5.0), "2026-05": (1, 0, 20.0, 0.0, 0.0), "2026-06": (1, 2, 7.0, 9.0, 1.0)}
    assert found["2026-05"]["margin_pct_before"] == 0.8 and found["2026-05"]["margin_pct_after"] is None
    for _ in range(2):
        published = restatement.restated_months(spark, tmp_out).where("currency = 'IDR'").collect()
        assert {r["period"]: r["sales"] for r in published} == {"2026-04": 17.0, "2026-06": 9.0}
        restatement.restate_months(spark, reload, cost, tmp_out)


def test_watch_reads_new_files_only_and_keeps_its_bounds(spark, sf001, tmp_out):
    deliveries = read_table(spark, sf001, "deliveries")
    cost = costing.cost_table_build(read_table(spark, sf001, "stock_ledger"), read_overrides(spark, sf001)).checkpoint()
    early = deliveries.where("exported_at < '2026-03-01'")
    load_watch.watch_loads(spark, early, cost, tmp_out)
    # of files seen before nothing counts any more, whatever their lines say now
    changed = deliveries.withColumn("amount_idr", F.when(F.col("exported_at") < "2026-03-01", 0).otherwise(F.col("amount_idr")).cast("decimal(24,6)"))
    straddling = {r[0] for r in early.select("source_file").distinct().collect()} & {
        r[0] for r in deliveries.where("exported_at >= '2026-03-01'").select("source_file").distinct().collect()}
    assert not straddling
    found = load_watch.watch_loads(spark, changed.select(*[f.name for f in DELIVERIES.fields]), cost, tmp_out).collect()

    lines = margins.costed_lines(deliveries, cost, currencies=("IDR",)).select("period", F.to_date("exported_at").alias("day"), "item_code", "margin_pct", "unit_cost").toPandas()
    known = {r[0].strip() for r in cost.where("currency = 'IDR'").select("item_code").collect()}
    lines["open"] = lines.item_code.str.strip().where(lambda c: ~c.isin(known))
    assert len(found) == len(lines.groupby(["period", "day"]))
    for r in found:
        upto = lines[(lines.period == r["period"]) & (lines.day <= r["load_date"])]
        assert r["lines"] == len(upto)
        assert abs(r["uncovered_codes"] - upto.open.nunique()) <= 0.05 * upto.open.nunique()
        shares = upto.margin_pct.dropna().sort_values().to_numpy()
        for q, value in ((0.5, r["p50"]), (0.99, r["p99"])):
            if not len(shares):
                assert value is None
                continue
            first, last = shares.searchsorted(value) + 1, shares.searchsorted(value, "right")
            rank, slack = math.ceil(q * len(shares)), 0.01 * len(shares)
            assert first <= last and first - slack <= rank <= last + slack
