"""Publishing: reruns replace only their own months, loads restart without duplicates."""

import pytest
from pyspark.sql import functions as F

from marginkit.plans import closing, reports
from marginkit.sources import ingest, sinks
from marginkit.sources.tables import SchemaMismatch, read_table
from tests.helpers import deliveries_df, ledger_df, overrides_df, ts


@pytest.fixture(scope="module")
def inputs(spark):
    rows = [{"delivery_ts": ts(day), "buyer": "K", "brand": "X", "item_code": "A", "qty": 1, "amount_idr": amt,
             "amount_usd": amt / 10, "source_file": f"exp-{day[:7]}"}
            for day, amt in [("2026-04-02", 10), ("2026-05-03", 20), ("2026-06-04", 30)]]
    rows.append({"delivery_ts": None, "item_code": "A", "amount_idr": 5, "source_file": "exp-2026-06"})
    led = ledger_df(spark, [{"row_no": 1, "item_code": "A", "unit_cost": "4"},
                            {"row_no": 2, "item_code": "A", "unit_cost": "0.5", "currency": "USD"}])
    return deliveries_df(spark, rows), led, overrides_df(spark, [])


def test_rerun_replaces_only_its_month(spark, inputs, tmp_out):
    dlv, led, ovr = inputs
    reports.publish_monthly_run(spark, dlv, led, ovr, tmp_out)
    first = {(r.period, r.currency): r.sales for r in reports.read_monthly_run(spark, tmp_out).collect()}
    assert len(first) == 6
    more = dlv.unionByName(deliveries_df(spark, [{"delivery_ts": ts("2026-05-09"), "item_code": "A", "qty": 1,
                                                  "amount_idr": 7, "amount_usd": 0.7, "brand": "X"}]))
    changed = dlv.where(F.col("delivery_ts") < ts("2026-05-01")).unionByName(more.where(
        F.col("delivery_ts") >= ts("2026-05-01")))
    # rerun May only, with an April line changed in the input: April must stay as published
    altered = changed.withColumn("amount_idr", F.when(F.col("delivery_ts") < ts("2026-05-01"), F.col("amount_idr") * 100)
                                 .otherwise(F.col("amount_idr")).cast("decimal(24,6)"))
    out = reports.publish_monthly_run(spark, altered, led, ovr, tmp_out, "2026-05", "2026-05")
    assert {(r.period, r.currency) for r in out.collect()} == {("2026-05", "IDR"), ("2026-05", "USD")}
    after = {(r.period, r.currency): r.sales for r in reports.read_monthly_run(spark, tmp_out).collect()}
    assert after[("2026-05", "IDR")] == 27.0
    assert after[("2026-04", "IDR")] == first[("2026-04", "IDR")] == 10.0
    assert after[("2026-06", "IDR")] == 30.0
    lines = reports.read_monthly_run(spark, tmp_out, "line_margins").where("period = '2026-05' AND currency = 'IDR'")
    assert lines.count() == 2
    summ = reports.read_monthly_run(spark, tmp_out, "summaries").where("summary = 'brand' AND is_total AND period='2026-05'")
    assert sorted(r.sales for r in summ.collect()) == [2.7, 27.0]


def test_schema_mismatch_stops_the_run(spark, inputs, tmp_out):
    dlv, led, ovr = inputs
    with pytest.raises(SchemaMismatch):
        reports.publish_monthly_run(spark, dlv.withColumn("qty", F.col("qty").cast("double")), led, ovr, tmp_out)


def test_delivery_load_resumes_by_file(spark, inputs, tmp_out):
    dlv, _, _ = inputs
    first = dlv.where(F.col("source_file") != "exp-2026-06")
    loaded = {r.unit for r in ingest.load_delivery_exports(spark, first, tmp_out).collect()}
    assert loaded == {"exp-2026-04", "exp-2026-05"}
    # the next load sees every file but only loads the new one
    loaded = {r.unit for r in ingest.load_delivery_exports(spark, dlv, tmp_out).collect()}
    assert loaded == {"exp-2026-06"}
    assert ingest.loaded_deliveries(spark, tmp_out).count() == 3
    assert ingest.loaded_deliveries(spark, tmp_out, quarantined=True).count() == 1
    # reloading a file replaces its lines instead of adding to them
    ingest.load_delivery_exports(spark, dlv, tmp_out, reload_files=["exp-2026-05"])
    assert ingest.loaded_deliveries(spark, tmp_out).count() == 3
    got = ingest.loaded_deliveries(spark, tmp_out).select(*[c for c in dlv.columns]).exceptAll(
        dlv.where(F.col("delivery_ts").isNotNull()))
    assert got.count() == 0


def test_reload_replaces_every_earlier_line_of_a_file(spark, tmp_out):
    def export(*lines):
        return deliveries_df(spark, [{"delivery_no": no, "delivery_ts": at, "source_file": file} for no, at, file in lines])

    may, june = ts("2026-05-03"), ts("2026-06-03")
    ingest.load_delivery_exports(spark, export(("a", may, "f"), ("b", None, "f"), ("c", may, "f"), ("d", may, "g"), ("e", may, None)), tmp_out)
    # a moves to another month, b leaves quarantine, c is withdrawn; the line without a file stays single
    corrected = export(("a", june, "f"), ("b", may, "f"), ("d", june, "g"), ("e", may, None))
    # a reload that stopped before its commit leaves lines that nobody reads
    stopped = ingest.delivery_export_ingest(corrected).withColumn("load", F.lit("load-stopped")).drop("quarantined")
    stopped.write.mode("append").partitionBy("period", "load").parquet(f"{tmp_out}/lines")
    ingest.load_delivery_exports(spark, corrected, tmp_out, reload_files=["f"])
    got = sorted((r.delivery_no, r.period) for r in ingest.loaded_deliveries(spark, tmp_out).collect())
    assert got == [("a", "2026-06"), ("b", "2026-05"), ("d", "2026-05"), ("e", "2026-05")]
    assert ingest.loaded_deliveries(spark, tmp_out, quarantined=True).count() == 0


def test_rerun_leaves_out_a_month_whose_lines_were_withdrawn(spark, inputs, tmp_out):
    dlv, led, ovr = inputs
    reports.publish_monthly_run(spark, dlv, led, ovr, tmp_out)
    reports.publish_monthly_run(spark, dlv.where(F.col("delivery_ts") < ts("2026-05-01")), led, ovr, tmp_out, "2026-05", "2026-05")
    for dataset in ("headline", "line_margins", "summaries", "fx_rates"):
        months = {r.period for r in reports.read_monthly_run(spark, tmp_out, dataset).collect()}
        assert months == {"2026-04", "2026-06"}
    reports.publish_monthly_run(spark, dlv, led, ovr, tmp_out, "2026-05", "2026-05")
    assert reports.read_monthly_run(spark, tmp_out).count() == 6


class Stopped(Exception):
    """Stands for a job that is killed."""


@pytest.mark.parametrize("step", ["summaries", "headline", "fx_rates", "uncovered", "_runs"])
def test_a_rerun_that_stops_leaves_the_old_figures(spark, inputs, tmp_out, monkeypatch, step):
    dlv, led, ovr = inputs

    def published():
        found = {d: reports.read_monthly_run(spark, tmp_out, d) for d in reports.RUN_DATASETS}
        return {d: sorted(map(str, df.select(*sorted(df.columns)).collect())) for d, df in found.items()}

    reports.publish_monthly_run(spark, dlv, led, ovr, tmp_out)
    before = published()
    doubled = dlv.withColumn("amount_idr", (F.col("amount_idr") * 2).cast("decimal(24,6)")).where(F.col("delivery_ts") < ts("2026-06-01"))
    publish, commit = sinks.publish, sinks.commit_units

    def stop_at(real, place):
        def write(df, path, *args):
            if f"/{step}" in path:
                raise Stopped
            return real(df, path, *args)
        return write

    monkeypatch.setattr(sinks, "publish", stop_at(publish, step))
    monkeypatch.setattr(sinks, "commit_units", stop_at(commit, step))
    with pytest.raises(Stopped):
        reports.publish_monthly_run(spark, doubled, led, ovr, tmp_out, "2026-05", "2026-06")
    assert published() == before
    monkeypatch.undo()
    reports.publish_monthly_run(spark, doubled, led, ovr, tmp_out, "2026-05", "2026-06")
    sales = {(r.period, r.currency): r.sales for r in reports.read_monthly_run(spark, tmp_out).collect()}
    assert sales == {("2026-04", "IDR"): 10.0, ("2026-04", "USD"): 1.0, ("2026-05", "IDR"): 40.0, ("2026-05", "USD"): 2.0}


def test_months_close_when_their_time_has_come(spark, tmp_out):
    """A run in mid-May leaves May open; later closes keep the history of earlier ones."""
    ovr = overrides_df(spark, [])

    def ledger(month, cost):
        return ledger_df(spark, [{"row_no": 1, "item_code": "A", "unit_cost": cost, "snapshot": month}])

    def close(rows, ledger, as_of):
        lines = [{"delivery_ts": ts(day), "exported_at": ts(exported), "item_code": "A", "qty": 1, "amount_idr": 10, "amount_usd": 1} for day, exported in rows]
        found = closing.close_months(spark, deliveries_df(spark, lines), ledger, ovr, tmp_out, as_of=as_of)
        return {r.period: r.lines for r in found.where("currency = 'IDR'").collect()}

    april = [("2026-04-03", "2026-05-01"), ("2026-05-04", "2026-05-10")]
    assert close(april, ledger("2026-04", "4").union(ledger("2026-05", "5")), "2026-05-15 08:00:00") == {"2026-04": 1}
    may = [*april, ("2026-05-20", "2026-06-01")]
    assert close(may, ledger("2026-05", "5"), "2026-06-08 00:00:00") == {"2026-04": 1, "2026-05": 2}
    assert close([*may, ("2026-06-02", "2026-06-03")], ledger("2026-06", "5"), "2026-07-08 00:00:00") == {"2026-04": 1, "2026-05": 2, "2026-06": 1}
    history = closing.published_cost_history(spark, tmp_out).select("valid_from", "valid_to", "cost").collect()
    assert sorted(map(tuple, history)) == [("2026-04", "2026-04", 4.0), ("2026-05", "2026-06", 5.0)]


def test_closed_months_never_change(spark, tmp_out):
    led = ledger_df(spark, [{"row_no": i, "item_code": code, "unit_cost": cost, "snapshot": month} for i, (code, cost, month) in
                            enumerate([("A", "4", "2026-05"), ("B", "1", "2026-05"), ("A", "5", "2026-06"), ("B", "1", "2026-06")])])
    ovr = overrides_df(spark, [])

    def line(day, exported, amount, code="A"):
        return {"delivery_ts": ts(day), "exported_at": ts(exported), "item_code": code, "qty": 1, "amount_idr": amount, "amount_usd": 1}

    rows = [line("2026-05-02", "2026-06-08", 10), line("2026-05-03", "2026-06-08", 5), line("2026-05-03", "2026-06-09", 100),
            line("2026-04-03", "2026-04-04", 7), line("2026-05-31", "2026-06-01", 3, "Z")]
    first = closing.close_months(spark, deliveries_df(spark, rows), led.where("snapshot = '2026-05'"), ovr, tmp_out)
    may = {r.currency: r for r in first.collect()}
    assert set(may) == {"IDR", "USD"}
    # 10 and 5 at a cost of 4 each, 3 without a cost; the line exported on the ninth is late
    assert tuple(may["IDR"]) == ("2026-05", "IDR", 2, 2, 3, 18.0, 7.0, 7 / 15, 15 / 18, 1)
    assert tuple(may["USD"]) == ("2026-05", "USD", 0, 0, 3, 3.0, 0.0, None, 0.0, 0)

    rows += [line("2026-05-04", "2026-06-01", 50), line("2026-06-04", "2026-07-01", 20)]
    for _ in range(2):
        again = closing.close_months(spark, deliveries_df(spark, rows), led, ovr, tmp_out).where("currency = 'IDR'")
        got = {r.period: r for r in again.collect()}
        assert got["2026-05"] == may["IDR"]
        assert tuple(got["2026-06"]) == ("2026-06", "IDR", 2, 1, 1, 20.0, 15.0, 0.75, 1.0, 1)
        assert spark.read.parquet(f"{tmp_out}/line_margins").where("currency = 'IDR'").count() == 4
        assert closing.published_cost_history(spark, tmp_out).count() == 3


def test_ledger_and_invoice_loads_replace_partitions(spark, tmp_out, sf0001):
    led = read_table(spark, sf0001, "stock_ledger")
    ingest.load_ledger_snapshots(led, f"{tmp_out}/ledger")
    ingest.load_ledger_snapshots(led.where("snapshot = '2026-06'"), f"{tmp_out}/ledger")
    assert spark.read.parquet(f"{tmp_out}/ledger").count() == led.count()
    inv = read_table(spark, sf0001, "ap_invoices")
    ingest.load_ap_invoices(inv, f"{tmp_out}/inv")
    ingest.load_ap_invoices(inv, f"{tmp_out}/inv")
    assert spark.read.parquet(f"{tmp_out}/inv").count() == inv.count()


def test_delivery_ingest_keeps_every_row(spark, sf001):
    dlv = read_table(spark, sf001, "deliveries")
    typed = ingest.delivery_export_ingest(dlv)
    assert typed.drop("period", "quarantined").exceptAll(dlv).count() == 0
    assert dlv.exceptAll(typed.drop("period", "quarantined")).count() == 0
    assert typed.where("quarantined").count() == dlv.where("delivery_ts IS NULL").count()


def test_month_report_publishes_lines_and_summaries(spark, inputs, tmp_out):
    dlv, led, ovr = inputs
    got = reports.publish_month_report(spark, dlv, led, ovr, tmp_out, "2026-05-01", "2026-05-31")
    assert got.where("summary = 'brand' AND is_total").collect()[0].sales == 20.0
    assert spark.read.parquet(f"{tmp_out}/IDR/2026-05-01_2026-05-31/line_margins").count() == 1
    empty = reports.publish_month_report(spark, dlv, led, ovr, f"{tmp_out}/empty", "2025-01-01", "2025-01-31")
    assert empty.count() == 0 and "row_rank" in empty.columns
