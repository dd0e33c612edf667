"""Loading workbook rows: accounts per file, reloads, stopped loads. All rows are made up."""

import pytest

from marginkit.sources import sinks, workbook_loads, workbooks
from marginkit.sources.tables import SHEET_ROWS

SALES = "in/6.2.1 Delivery Status a.xlsx"
LEDGER = "in/9.2 Inventory_Ledger_For_Costing 2026-06.xlsx"
HEADER = ["Delivery Date", "Delivery Date"] + [h for _, h in workbooks.SALES_HEADINGS]


def sales_rows(file, *dates, amount="10"):
    rows = [(file, "6.2.1", 0, 7, HEADER)]
    return rows + [(file, "6.2.1", 0, 8 + i, [None, d, "b", "x", "A", "desc", "Radial", "PCR", "1", amount, "1"]) for i, d in enumerate(dates)]


def ledger_rows(*codes):
    rows = [(LEDGER, "9.2", 0, 5, ["Item Code"])]
    return rows + [(LEDGER, "9.2", 0, 6 + i, [c] + [None] * 9 + ["4"]) for i, c in enumerate(codes)]


def load(spark, rows, out, **options):
    found = workbook_loads.load_workbooks(spark, spark.createDataFrame(rows, SHEET_ROWS), out, **options)
    return {r["file_name"]: tuple(r)[1:] for r in found.collect()}


def test_every_row_is_accounted_for(spark, tmp_out):
    rows = sales_rows(SALES, "2026-05-03", "2026-05-03", "soon", None, "", "46180") + ledger_rows("A", "B")
    rows += sales_rows("in/6.2.1 empty.xlsx") + [("in/other.xlsx", "x", 0, 1, ["x"])]
    expected = {SALES: ("sales", 6, 3, 3, 1, 30.0, 3.0), LEDGER: ("ledger", 2, 2, 0, 0, None, None),
                "in/6.2.1 empty.xlsx": ("sales", 0, 0, 0, 0, 0.0, 0.0)}
    for _ in range(2):  # loading the same files again changes nothing
        assert load(spark, rows, tmp_out) == expected
        assert workbook_loads.read_loaded(spark, tmp_out).count() == 3
        assert workbook_loads.read_loaded(spark, tmp_out, "ledger").count() == 2
        assert {r.raw_delivery for r in workbook_loads.read_loaded(spark, tmp_out, "quarantine").collect()} == {"soon", None, ""}


@pytest.mark.parametrize("step", ["quarantine", "ledger", "accounts", "_loads"])
def test_a_reload_replaces_a_file_and_a_stopped_one_changes_nothing(spark, tmp_out, monkeypatch, step):
    other = sales_rows("in/6.2.1 b.xlsx", "2026-05-09")
    load(spark, sales_rows(SALES, "2026-05-03", "soon") + other, tmp_out)
    corrected = sales_rows(SALES, "2026-06-03", "2026-06-04", amount="7") + other

    def months():
        found = workbook_loads.read_loaded(spark, tmp_out).collect()
        return sorted((r.period, float(r.amount_idr)) for r in found), workbook_loads.read_loaded(spark, tmp_out, "quarantine").count()

    before = months()
    publish, commit = sinks.publish, sinks.commit_units

    def stopping(real):
        def write(df, path, *args):
            if f"/{step}" in path:
                raise KeyboardInterrupt
            return real(df, path, *args)
        return write

    monkeypatch.setattr(sinks, "publish", stopping(publish))
    monkeypatch.setattr(sinks, "commit_units", stopping(commit))
    with pytest.raises(KeyboardInterrupt):
        load(spark, corrected, tmp_out, reload_files=[SALES])
    assert months() == before == ([("2026-05", 10.0), ("2026-05", 10.0)], 1)
    monkeypatch.undo()
    assert load(spark, corrected, tmp_out, reload_files=[SALES])[SALES] == ("sales", 2, 2, 0, 0, 14.0, 2.0)
    assert months() == ([("2026-05", 10.0), ("2026-06", 7.0), ("2026-06", 7.0)], 0)
