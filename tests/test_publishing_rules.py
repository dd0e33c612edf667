"""Published tables after rows that arrive in parts, for several ranges, and in any time zone. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marginkit.operators import costing
from marginkit.plans import reports
from marginkit.sources import sinks, workbooks
from marginkit.sources.tables import COST_OVERRIDES, DELIVERIES, STOCK_LEDGER
from marginkit.streaming.cost_upsert import merge_snapshot, read_cost_table


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def ledger_row(row_no, snapshot, currency, item, cost):
    return {"row_no": row_no, "snapshot": snapshot, "currency": currency, "item_code": item, "unit_cost": cost}


OVERRIDES = [{"row_no": 1, "item_code": "Z", "price_idr": "7", "price_usd": "0.7"}]


def test_cost_table_follows_a_snapshot_that_lands_in_parts(spark, tmp_out):
    parts = [
        [ledger_row(1, "2026-05", "IDR", "A", "10"), ledger_row(1, "2026-05", "USD", "A", "1")],
        [ledger_row(1, "2026-06", "IDR", "A", "11")],
        [ledger_row(2, "2026-06", "IDR", "B", "12")],
        [ledger_row(9, "2026-05", "IDR", "C", "99")],
        [ledger_row(1, "2026-06", "USD", "A", "-")],
    ]
    overrides, seen = table(spark, COST_OVERRIDES, OVERRIDES), []
    for part in parts:
        seen += part
        merge_snapshot(spark, table(spark, STOCK_LEDGER, part), overrides, tmp_out)
        whole = costing.cost_table_build(table(spark, STOCK_LEDGER, seen), overrides).select("currency", "item_code", "unit_cost")
        assert sorted(map(tuple, read_cost_table(spark, tmp_out).select("currency", "item_code", "unit_cost").collect())) == sorted(map(tuple, whole.collect()))


def test_a_merge_that_stops_loses_no_item(spark, tmp_out, monkeypatch):
    overrides = table(spark, COST_OVERRIDES, [])
    land = lambda item: table(spark, STOCK_LEDGER, [ledger_row(ord(item), "2026-06", "IDR", item, "10")])
    items = lambda: sorted(r["item_code"] for r in read_cost_table(spark, tmp_out).collect())
    merge_snapshot(spark, land("A"), overrides, tmp_out)
    publish = sinks.publish

    def stop(df, path, *args):
        publish(df, path, *args)
        if "/table" in path:
            raise KeyboardInterrupt

    monkeypatch.setattr(sinks, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        merge_snapshot(spark, land("B"), overrides, tmp_out)
    assert items() == ["A"]
    monkeypatch.undo()
    merge_snapshot(spark, land("B"), overrides, tmp_out)
    assert items() == ["A", "B"]


def test_overrides_count_in_a_snapshot_without_usable_costs(spark):
    ledger = table(spark, STOCK_LEDGER, [ledger_row(1, "2026-05", "IDR", "A", "10"), ledger_row(1, "2026-05", "USD", "A", "-")])
    found = costing.cost_tables_by_snapshot(ledger, table(spark, COST_OVERRIDES, OVERRIDES))
    assert {(r["currency"], r["item_code"], float(r["unit_cost"])) for r in found.collect()} == {("IDR", "A", 10.0), ("IDR", "Z", 7.0), ("USD", "Z", 0.7)}


def test_reports_of_several_ranges_stay_apart(spark, tmp_out):
    line = lambda day, amount: {"delivery_no": "D", "line_no": 1, "delivery_ts": day, "item_code": "A", "qty": 1, "amount_idr": amount,
                                "amount_usd": 1, "source_file": "f", "exported_at": dt.datetime(2026, 7, 1), "buyer": "b", "brand": "x"}
    from decimal import Decimal
    lines = [line(dt.datetime(2026, 5, 3), Decimal(20)), line(dt.datetime(2026, 6, 3), Decimal(30))]
    deliveries = table(spark, DELIVERIES, [{k: Decimal(v) if k in ("qty", "amount_usd") else v for k, v in r.items()} for r in lines])
    ledger, overrides = table(spark, STOCK_LEDGER, [ledger_row(1, "2026-06", "IDR", "A", "10")]), table(spark, COST_OVERRIDES, OVERRIDES)

    def total(first, last, currency="IDR"):
        found = reports.publish_month_report(spark, deliveries, ledger, overrides, tmp_out, first, last, currency)
        return {float(r[0]) for r in found.where(F.col("is_total")).select("sales").collect()}

    assert total("2026-05-01", "2026-05-31") == {20.0}
    assert total("2026-06-01", "2026-06-30") == {30.0}
    assert total("2026-06-01", "2026-06-30", "USD") == {1.0}
    assert total("2026-01-01", "2026-01-31") <= {0.0}
    assert reports.publish_monthly_run(spark, deliveries, ledger, overrides, f"{tmp_out}/run", "2026-01", "2026-02").count() == 0


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "Asia/Jakarta"])
def test_sheet_dates_do_not_depend_on_the_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        cells = spark.createDataFrame([("2026-03-29 02:30:00",), ("2026-03-29",), ("46110",), ("2958466",), ("2026-02-30",), ("n/a",)], "t string")
        found = [r[0] for r in cells.select(workbooks.parse_sheet_timestamp(F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == ["2026-03-29 02:30:00", "2026-03-29 00:00:00", "2026-03-29 00:00:00", "+10000-01-01 00:00:00", None, None]
