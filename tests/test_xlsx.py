"""Workbook decoding: a hand-made archive, and a round trip of stored sheet rows."""

import os
import zipfile
from collections import Counter
from xml.sax.saxutils import escape

import pytest

from marginkit.operators import costing
from marginkit.plans import reports, workbook_run
from marginkit.sources import workbooks
from marginkit.sources.tables import read_table
from marginkit.sources.xlsx import decode_workbook, decode_workbooks, read_workbook_rows, readable_rows, unreadable_files

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_workbook(path, sheets, shared_first=False):
    """Write a minimal workbook: sheets = [(name, {row_no: [cells]})]; strings inline or shared."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    shared = []
    with zipfile.ZipFile(path, "w") as z:
        book = "".join(f'<sheet name="{escape(n, {chr(34): "&quot;"})}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                       for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{book}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" Type="ws"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   "</Relationships>")
        for i, (_, rows) in enumerate(sheets):
            body = []
            for r, cells in sorted(rows.items()):
                cs = []
                for j, v in enumerate(cells):
                    ref = f"{_col(j)}{r}"
                    if v is None:
                        cs.append(f'<c r="{ref}"/>')
                    elif shared_first:
                        shared.append(v)
                        cs.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                    else:
                        cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
                body.append(f'<row r="{r}">{"".join(cs)}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       f"<worksheet {NS}><sheetData>{''.join(body)}</sheetData></worksheet>")
        if shared_first:
            si = "".join(f'<si><t xml:space="preserve">{escape(v)}</t></si>' for v in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{si}</sst>")


def test_decode_sparse_cells_and_shared_strings(tmp_path):
    # made up for the test: one decoy sheet and a sparse data sheet
    path = str(tmp_path / "book.xlsx")
    write_workbook(path, [("Info", {1: ["x"]}),
                          ("9.2 Ledger", {1: [None, "A", None, "3"], 3: ["B", None], 4: []})], shared_first=True)
    with open(path, "rb") as f:
        rows = list(decode_workbook(f.read()))
    # empty rows and cells at the end are left out
    assert rows == [("Info", 0, 1, ["x"]), ("9.2 Ledger", 1, 1, [None, "A", None, "3"]), ("9.2 Ledger", 1, 3, ["B"])]


def test_round_trip_of_stored_sheet_rows(spark, sf0001, tmp_path):
    stored = workbooks.unique_rows(read_table(spark, sf0001, "sheet_rows"))
    by_file = {}
    for r in stored.collect():
        sheets = by_file.setdefault(r.file_name, {})
        sheets.setdefault((r.sheet_no, r.sheet_name), {})[r.row_no] = list(r.cells)
    root = str(tmp_path / "books")
    for name, sheets in by_file.items():
        ordered = [(n, rows) for (_, n), rows in sorted(sheets.items())]
        write_workbook(os.path.join(root, name), ordered)
    got = read_workbook_rows(spark, root)
    cols = ["file_name", "sheet_name", "sheet_no", "row_no", "cells"]

    def cut(cells):  # text of length zero is an empty cell, and rows end at their last text
        last = max((i for i, c in enumerate(cells) if c), default=-1)
        return tuple(c or None for c in cells[: last + 1])

    def bag(df):
        return Counter((*r[:4], cut(r.cells)) for r in df.select(*cols).collect() if cut(r.cells))

    assert bag(got) == bag(stored)
    scanned = bag_rows(workbooks.sales_scan(got).select(*workbooks.SALES_SCAN_COLUMNS))
    assert scanned == bag_rows(workbooks.sales_scan(stored).select(*workbooks.SALES_SCAN_COLUMNS))


def bag_rows(df):
    return Counter(tuple(r) for r in df.collect())


def workbook_bytes(tmp_path, sheet_xml, shared_xml=None):
    """A workbook with one sheet given as XML text; made up for the tests."""
    path = tmp_path / "cells.xlsx"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets><sheet name="S" sheetId="7" r:id="x"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="x" Target="/xl/worksheets/sheet9.xml" Type="ws"/></Relationships>')
        z.writestr("xl/worksheets/sheet9.xml", f"<worksheet {NS}><sheetData>{sheet_xml}</sheetData></worksheet>")
        if shared_xml:
            z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{shared_xml}</sst>")
    return path.read_bytes()


def test_every_kind_of_cell(tmp_path):
    shared = ('<si><r><t xml:space="preserve"> two </t></r><r><t>runs</t></r><rPh sb="0" eb="1"><t>hint</t></rPh></si>'
              "<si><t></t></si><si><t>line_x000D_end</t></si>")
    cells = ('<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2"><v>46023.4375000000</v></c><c r="D2" t="s"><v>1</v></c>'
             '<c r="E2" t="str"><f>A1&amp;B1</f><v>sum </v></c><c r="AA2" t="inlineStr"><is><t>far</t></is></c><c r="AB2" t="s"><v>1</v></c></row>'
             '<row><c t="s"><v>2</v></c><c><v>1.50</v></c></row><row r="9"><c r="A9"/></row>')
    rows = list(decode_workbook(workbook_bytes(tmp_path, cells, shared)))
    assert rows == [("S", 0, 2, [None, " two runs", "46023.4375000000", None, "sum "] + [None] * 21 + ["far"]),
                    ("S", 0, 3, ["line\rend", "1.50"])]


def test_unreadable_files_are_listed_and_stop_nothing(spark, tmp_path):
    good = workbook_bytes(tmp_path, '<row r="1"><c r="A1"><v>1</v></c></row>')
    late = workbook_bytes(tmp_path, '<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c r="A2" t="s"><v>5</v></c></row>')
    files = [("good", good), ("cut", good[: len(good) // 2]), ("none", None), ("empty", b""), ("text", b"no zip"), ("late", late)]
    decoded = decode_workbooks(spark.createDataFrame(files, "file_name string, content binary"), tasks=2)
    assert [(r["file_name"], r["cells"]) for r in readable_rows(decoded).collect()] == [("good", ["1"])]
    assert {r["file_name"] for r in unreadable_files(decoded).collect()} == {"cut", "none", "empty", "text", "late"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_out_of_workbook_files(spark, data_root, tmp_out, folder):
    """Figures of the whole run against plain sums over the decoded rows."""
    data = f"{data_root}/{folder}"
    files, overrides = read_table(spark, data, "export_workbooks"), read_table(spark, data, "cost_overrides")
    got = workbook_run.publish_workbook_run(spark, files, overrides, tmp_out)
    unreadable = {r["file_name"] for r in spark.read.parquet(f"{tmp_out}/unreadable").collect()}
    assert unreadable and unreadable < {r["file_name"] for r in files.select("file_name").collect()}

    rows = spark.read.parquet(f"{tmp_out}/rows")
    lines = workbooks.sales_scan(rows, day_fractions=True).toPandas()
    lines = lines.astype({"delivery_ts": "datetime64[us]"})
    scanned = workbooks.ledger_scan(rows).where("snapshot = '2026-06'").orderBy("file_name", "row_no")
    costs = costing.cost_waterfall(workbooks.as_ledger(scanned)).where("cost is not null and item_code is not null").orderBy("row_no").collect()
    ledger = {(r["currency"], r["item_code"]): r["cost"] for r in costs}
    known = {(c, code.strip()) for c, code in ledger}
    for r in costing.override_prices(overrides).orderBy("row_no").collect():
        if (r["currency"], r["item_code"]) not in known:
            ledger[r["currency"], r["item_code"]] = r["price"]
    expected = {}
    for r in lines.itertuples():
        if r.delivery_ts == r.delivery_ts and r.delivery_ts is not None:
            for currency, amount in (("IDR", r.amount_idr), ("USD", r.amount_usd)):
                sums = expected.setdefault((r.delivery_ts.strftime("%Y-%m"), currency), [0.0, 0.0])
                cost = ledger.get((currency, r.item_code))
                sums[0] += float(amount or 0)
                if amount is not None and cost is not None and r.qty is not None:
                    sums[1] += float(amount) - cost * float(r.qty)
    found = {(r["period"], r["currency"]): [r["sales"], r["margin"]] for r in got.collect()}
    assert found.keys() == expected.keys() and found
    for key, sums in expected.items():
        assert found[key] == pytest.approx(sums, rel=1e-9, abs=0.01)
    rejects = lines[~lines.date_ok]
    assert spark.read.parquet(f"{tmp_out}/date_rejects").count() == len(rejects)
    assert reports.read_monthly_run(spark, tmp_out, "summaries").where("is_total").count() >= len(expected)
    assert reports.read_uncovered_report(spark, tmp_out).count() > 0


def test_time_of_day_in_serials_stays_within_its_day(spark):
    texts = ["46023.4375000000", "46023.999999999", "46023", "46023.", "x.5", "-1.5"]
    cells = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] and str(r[0]) for r in cells.select(workbooks.parse_sheet_timestamp(cells["t"], day_fractions=True)).collect()]
    assert found == ["2026-01-01 10:30:00", "2026-01-01 23:59:59", "2026-01-01 00:00:00", None, None, None]
