"""Ready-to-run jobs: each takes a session and a folder of input tables.

A folder holds ``deliveries``, ``stock_ledger``, ``cost_overrides``,
``ap_invoices`` and ``sheet_rows`` as Parquet datasets.  Every job reads the
whole tables it needs and returns a lazy DataFrame with the defaults of the
monthly report: the latest ledger snapshot, every month with lines, both
currencies.  Jobs that publish or stream write under the session's
checkpoint folder and return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.operators import audits, concentration, costing, coverage, display, fx, margins, registrations, summaries
from marginkit.operators import margin_bridge as bridges, override_draft as drafts
from marginkit.plans import closing, load_watch as watching, reports, restatement, workbook_run
from marginkit.plans.sizing import materialize
from marginkit.session import new_work_dir
from marginkit.sources import ingest, sinks, workbook_loads, workbooks
from marginkit.streaming import cost_upsert, deliveries as delivery_streams
from marginkit.sources.tables import Inputs


def _cost(inp: Inputs) -> DataFrame:
    """The latest snapshot's cost table, built once per job (item-sized) and reused by every step."""
    if "cost_table" not in inp._cache:
        inp._cache["cost_table"] = materialize(costing.cost_table_build(inp.ledger, inp.overrides))
    return inp._cache["cost_table"]


def _lines(inp: Inputs) -> DataFrame:
    return margins.costed_lines(inp.deliveries, _cost(inp))


def _uncovered(inp: Inputs) -> DataFrame:
    return coverage.uncovered_lines(inp.deliveries, _cost(inp))


# Costing --------------------------------------------------------------------

def cost_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with its first usable unit cost and the fallback step that gave it."""
    return costing.cost_waterfall(Inputs(spark, data_dir).ledger)


def cost_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ledger cost per (snapshot, currency, code): the last valid row in file order."""
    return costing.cost_keep_last(Inputs(spark, data_dir).ledger)


def override_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override prices that apply to the latest snapshot: only items the ledger leaves uncosted."""
    inp = Inputs(spark, data_dir)
    kept = costing.cost_keep_last(costing.select_snapshot(inp.ledger))
    return costing.override_fill(inp.overrides, kept)


def cost_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit cost per (currency, item) of the latest snapshot, ledger first, overrides filling gaps."""
    inp = Inputs(spark, data_dir)
    return costing.cost_table_build(inp.ledger, inp.overrides)


def costed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed codes with a unit cost per currency, for membership tests."""
    return costing.costed_codes(_cost(Inputs(spark, data_dir)))


def cost_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of each currency's cost table, ledger rows in file order first."""
    return costing.cost_preview(_cost(Inputs(spark, data_dir)))


def cost_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and matched revenue per cost source and currency, with uncosted revenue as 'none'."""
    inp = Inputs(spark, data_dir)
    return audits.cost_source_mix(_cost(inp), _lines(inp))


def ledger_duplicate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes listed more than once in one ledger file, with the row whose cost is kept."""
    return costing.ledger_duplicate_items(Inputs(spark, data_dir).ledger)


def snapshot_cost_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each item's ledger cost from one month's snapshot to the next."""
    return costing.snapshot_cost_drift(costing.cost_keep_last(Inputs(spark, data_dir).ledger))


def cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's ledger cost as runs of consecutive months with an equal cost."""
    return costing.cost_history(costing.cost_keep_last(Inputs(spark, data_dir).ledger))


def latest_invoice_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit cost per item from its latest supplier invoice line, unfiltered."""
    return costing.latest_invoice_cost(Inputs(spark, data_dir).invoices)


def weighted_invoice_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity-weighted invoice price per item, without cancellations and zero lines."""
    return costing.weighted_invoice_cost(Inputs(spark, data_dir).invoices)


# Lines and summaries --------------------------------------------------------

def line_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated delivery line in both currencies with unit cost, cost amount and margin."""
    inp = Inputs(spark, data_dir)
    return margins.line_margins(inp.deliveries, _cost(inp))


def period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lines of June 2026 (whole days), all columns."""
    return margins.period_filter(Inputs(spark, data_dir).deliveries)


def active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month from the first to the last delivery, with its line count and whether it gets a report."""
    return margins.active_periods(Inputs(spark, data_dir).deliveries)


def period_matched_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly margin per currency when each month is costed with its own ledger snapshot."""
    inp = Inputs(spark, data_dir)
    return margins.period_matched_cost(inp.deliveries, inp.ledger, inp.overrides)


def margin_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin by buyer per month and currency, TOTAL first, ranked by margin."""
    return summaries.margin_by_customer(_lines(Inputs(spark, data_dir)))


def margin_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin by product group and type, with quantity, per month and currency."""
    return summaries.margin_by_product(_lines(Inputs(spark, data_dir)))


def margin_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin by item description, with quantity, per month and currency."""
    return summaries.margin_by_item(_lines(Inputs(spark, data_dir)))


def margin_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin by brand per month and currency, ranked by sales; its TOTAL is the headline."""
    return summaries.margin_by_brand(_lines(Inputs(spark, data_dir)))


def brand_margin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's monthly margin % beside the previous month's, per currency."""
    return summaries.brand_margin_trend(summaries.margin_by_brand(_lines(Inputs(spark, data_dir))))


def margin_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example of a caller-chosen summary: brand by product group, with quantity, by margin."""
    return summaries.summarize(_lines(Inputs(spark, data_dir)), ["brand", "type3"], with_qty=True)


def month_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four summaries of the last month with lines, in rupiah."""
    inp = Inputs(spark, data_dir)
    return reports.month_margin_report(inp.deliveries, inp.ledger, inp.overrides)


def monthly_margin_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of every month report in both currencies."""
    inp = Inputs(spark, data_dir)
    return reports.monthly_margin_run(inp.deliveries, inp.ledger, inp.overrides)


def monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of every month closed with its own ledger and the lines exported in time."""
    inp = Inputs(spark, data_dir)
    return closing.close_months(spark, inp.deliveries, inp.ledger, inp.overrides, new_work_dir(spark, "close"))


def publish_monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays published after some months ran again without the exports withdrawn meanwhile."""
    inp = Inputs(spark, data_dir)
    return reports.publish_and_rerun(spark, inp.deliveries, inp.ledger, inp.overrides, new_work_dir(spark, "monthly-run"))


def margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each brand's margin changed from one month to the next: volume, price, cost or range."""
    inp = Inputs(spark, data_dir)
    costs = costing.cost_tables_by_snapshot(inp.ledger, inp.overrides)
    return bridges.margin_bridge(margins.costed_lines(inp.deliveries, costs, match_period=True))


def margin_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customer and item pairs ranked by margin, with their running share and an A, B or C class."""
    inp = Inputs(spark, data_dir)
    costs = costing.cost_tables_by_snapshot(inp.ledger, inp.overrides)
    return concentration.margin_concentration(margins.costed_lines(inp.deliveries, costs, match_period=True))


# Coverage and FX ------------------------------------------------------------

def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's revenue, per currency, that has a unit cost."""
    return coverage.price_coverage(_lines(Inputs(spark, data_dir)))


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's rupiah revenue whose line has a cost amount."""
    return coverage.month_coverage(_lines(Inputs(spark, data_dir)))


def coverage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each report shows a coverage column and carries a coverage warning."""
    return coverage.coverage_flags(_lines(Inputs(spark, data_dir)))


def implied_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied IDR per USD rates of each month from sales and from cost amounts."""
    return fx.implied_fx(_lines(Inputs(spark, data_dir)))


def fx_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate sheet of each month: rounded rates and coverage when below full."""
    return fx.fx_sheet(_lines(Inputs(spark, data_dir)))


def fx_margin_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDR and USD margin % of each month beside the drift between the two rates."""
    return fx.fx_margin_effect(_lines(Inputs(spark, data_dir)))


def uncovered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated lines whose trimmed code has no rupiah cost, null codes included."""
    return _uncovered(Inputs(spark, data_dir))


def uncovered_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncosted rupiah revenue by code, description, brand and types, largest first."""
    return coverage.uncovered_by_code(_uncovered(Inputs(spark, data_dir)))


def uncovered_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncosted rupiah revenue by month, code, description, brand and types."""
    return coverage.uncovered_detail(_uncovered(Inputs(spark, data_dir)))


def uncovered_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run totals of uncosted rupiah revenue: amount, lines, distinct codes."""
    return coverage.uncovered_stats(_uncovered(Inputs(spark, data_dir)))


def uncovered_code_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each uncosted code: first and last month sold without a cost, months, lines and revenue."""
    return coverage.uncovered_code_months(_uncovered(Inputs(spark, data_dir)))


def late_cost_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """When codes that sold without a cost were costed at last, and the margin of those sales."""
    inp = Inputs(spark, data_dir)
    return registrations.late_cost_registration(inp.deliveries, inp.ledger, costing.cost_tables_by_snapshot(inp.ledger, inp.overrides))


def uncovered_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly uncosted rupiah revenue and coverage %, with a TOTAL row."""
    inp = Inputs(spark, data_dir)
    return reports.uncovered_revenue_report(inp.deliveries, _cost(inp))


def padded_code_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue left uncosted only because its code carries white space."""
    inp = Inputs(spark, data_dir)
    return coverage.padded_code_gap(_lines(inp), _cost(inp))


def approx_uncovered_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct uncosted codes per month, cheap enough for every load."""
    return audits.approx_uncovered_codes(_uncovered(Inputs(spark, data_dir)))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of line margin share per month and currency."""
    return audits.approx_margin_quantiles(_lines(Inputs(spark, data_dir)))


def load_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncosted codes and margin shares of each month as they developed with every day of exports."""
    inp = Inputs(spark, data_dir)
    return watching.watch_loads(spark, inp.deliveries, _cost(inp), new_work_dir(spark, "load-watch"))


# Display --------------------------------------------------------------------

def summary_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four summaries as printed: amounts and percentages as text."""
    return display.summary_display(summaries.report_summaries(_lines(Inputs(spark, data_dir))))


def report_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, titles, run date and rate captions of every month report."""
    return display.report_titles(monthly_margin_run(spark, data_dir))


def run_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One headline text per month report: sales, margin %, coverage, rates."""
    return display.run_headline(reports.monthly_run_figures(_lines(Inputs(spark, data_dir))))


def row_data_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line sheet of the last month's rupiah report, numbered in file order."""
    inp = Inputs(spark, data_dir)
    lines = margins.costed_lines(reports.in_latest_month(inp.deliveries), _cost(inp), currencies=("IDR",))
    return display.row_data_display(lines)


# Audits ---------------------------------------------------------------------

def margin_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose margin exceeds half of their sales, both currencies."""
    return audits.margin_outliers(_lines(Inputs(spark, data_dir)))


def cost_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rupiah margin, coverage and outliers under ledger and invoice-based costs."""
    inp = Inputs(spark, data_dir)
    sources = {
        "ledger": _cost(inp).where(F.col("currency") == "IDR").select("item_code", "unit_cost"),
        "latest_invoice": costing.latest_invoice_cost(inp.invoices).select("item_code", F.col("cost").alias("unit_cost")),
        "weighted_invoice": costing.weighted_invoice_cost(inp.invoices).select(
            "item_code", F.col("cost").alias("unit_cost")),
    }
    return audits.cost_source_comparison(inp.deliveries, sources)


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales per month and currency against each summary's TOTAL."""
    inp = Inputs(spark, data_dir)
    return audits.sales_reconciliation(inp.deliveries, _lines(inp))


def margin_variance_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the margin gap to a costing that books missing ledger costs as zero."""
    inp = Inputs(spark, data_dir)
    booked = costing.ledger_unit_cost_as_booked(costing.select_snapshot(inp.ledger))
    return audits.margin_variance_by_item(inp.deliveries, _cost(inp), booked)


def override_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every override row and currency: applied, superseded, has_ledger_cost or no_price."""
    inp = Inputs(spark, data_dir)
    kept = costing.cost_keep_last(costing.select_snapshot(inp.ledger))
    return audits.override_usage(inp.overrides, kept, _lines(inp))


def override_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costed items sharing a description with an uncosted code (renamed codes)."""
    inp = Inputs(spark, data_dir)
    return audits.override_candidates(inp.deliveries, _uncovered(inp), _cost(inp))


def override_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """A purchase price for every uncosted code; the usable ones are also written as an override sheet."""
    inp = Inputs(spark, data_dir)
    draft = materialize(drafts.override_draft(inp.deliveries, _uncovered(inp), ingest.ap_invoice_ingest(inp.invoices)))
    sinks.publish(drafts.draft_sheet(draft), f"{new_work_dir(spark, 'override-draft')}/cost_overrides.parquet")
    return draft


def ledger_unparsable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger measure cells that are not plain numbers, per snapshot, currency and column."""
    return audits.ledger_unparsable_cells(Inputs(spark, data_dir).ledger)


def repeated_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lines that occur more than once identically, with their copies."""
    return audits.repeated_delivery_lines(Inputs(spark, data_dir).deliveries)


def late_line_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose report must be rerun because lines were exported after it."""
    return audits.late_line_months(Inputs(spark, data_dir).deliveries)


def export_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, undated lines, amount totals and delivery span per export file."""
    return audits.export_file_totals(Inputs(spark, data_dir).deliveries)


# Ingestion and workbook rows ----------------------------------------------

def delivery_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lines typed, with their month and a quarantine flag for undated lines."""
    return ingest.delivery_export_ingest(Inputs(spark, data_dir).deliveries)


def delivery_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivery lines after corrected export files were loaded again, each file as its latest load left it."""
    inp = Inputs(spark, data_dir)
    return ingest.reloaded_deliveries(spark, inp.deliveries, inp.reloads, new_work_dir(spark, "delivery-reload"))


def reload_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures before and after of the months that corrected export files touch."""
    inp, work = Inputs(spark, data_dir), new_work_dir(spark, "restatement")
    restatement.load_file_totals(spark, inp.deliveries, _cost(inp), work)
    return restatement.restate_months(spark, inp.reloads, _cost(inp), work)


def ledger_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows with measure cells parsed and bad cells counted."""
    return ingest.ledger_snapshot_ingest(Inputs(spark, data_dir).ledger)


def cost_override_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The override sheet as one typed price per row and currency."""
    return ingest.cost_override_ingest(Inputs(spark, data_dir).overrides)


def ap_invoice_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier invoice lines with trimmed codes and each line's kind."""
    return ingest.ap_invoice_ingest(Inputs(spark, data_dir).invoices)


def workbook_sheet_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheet of each exported workbook that holds the report data."""
    return workbooks.sheet_choice(Inputs(spark, data_dir).sheet_rows)


def workbook_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell position of each needed heading in every delivery-status workbook."""
    return workbooks.header_map(Inputs(spark, data_dir).sheet_rows)


def workbook_sales_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed delivery lines out of delivery-status workbook rows."""
    return workbooks.sales_scan(Inputs(spark, data_dir).sheet_rows).select(*workbooks.SALES_SCAN_COLUMNS)


def workbook_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook rows whose delivery date is not a date, with the raw text."""
    return workbooks.date_rejects(workbooks.sales_scan(Inputs(spark, data_dir).sheet_rows))


def workbook_ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows out of inventory-ledger workbook rows, measures by position."""
    return workbooks.ledger_scan(Inputs(spark, data_dir).sheet_rows)


def workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All workbook rows loaded into the typed tables, with an account per file."""
    return workbook_loads.load_workbooks(spark, Inputs(spark, data_dir).sheet_rows, new_work_dir(spark, "workbook-load"))


def workbook_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell texts of every row of every readable workbook; the unreadable files are listed beside them."""
    return workbook_run.decode_exports(spark, Inputs(spark, data_dir).workbooks, new_work_dir(spark, "workbook-decode"))


def workbook_margin_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of every month, from the exported workbook files to the published reports."""
    inp = Inputs(spark, data_dir)
    return workbook_run.publish_workbook_run(spark, inp.workbooks, inp.overrides, new_work_dir(spark, "workbook-run"))


# Streams ----------------------------------------------------------------------
# Each run streams the folder's table from the start into a fresh folder under
# the session's checkpoint folder and returns what it published.

def _delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder, glob = delivery_streams.table_stream_source(data_dir, "deliveries")
    return delivery_streams.delivery_stream(spark, folder, glob)


def delivery_stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sums per currency kept current while delivery files stream in."""
    work = new_work_dir(spark, "monthly-totals")
    delivery_streams.run_monthly_totals(_delivery_stream(spark, data_dir), _cost(Inputs(spark, data_dir)),
                                        f"{work}/out", f"{work}/checkpoint",
                                        state_partitions=delivery_streams.STATE_PARTITIONS)
    return delivery_streams.read_monthly_totals(spark, f"{work}/out")


def brand_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand summaries kept current while delivery files stream in; late lines restate their month."""
    work = new_work_dir(spark, "brand-summary")
    delivery_streams.run_brand_summary(_delivery_stream(spark, data_dir), _cost(Inputs(spark, data_dir)),
                                       f"{work}/out", f"{work}/checkpoint",
                                       state_partitions=delivery_streams.STATE_PARTITIONS)
    return delivery_streams.read_brand_summary(spark, f"{work}/out")


def uncovered_stream_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly uncosted rupiah revenue kept current while delivery files stream in."""
    work = new_work_dir(spark, "uncovered-watch")
    delivery_streams.run_uncovered_watch(_delivery_stream(spark, data_dir), _cost(Inputs(spark, data_dir)),
                                         f"{work}/out", f"{work}/checkpoint",
                                         state_partitions=delivery_streams.STATE_PARTITIONS)
    return delivery_streams.read_uncovered_watch(spark, f"{work}/out")


def cost_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published cost table merged snapshot by snapshot as ledger files land."""
    work = new_work_dir(spark, "cost-upsert")
    folder, glob = delivery_streams.table_stream_source(data_dir, "stock_ledger")
    stream = cost_upsert.ledger_stream(spark, folder, glob)
    cost_upsert.run_cost_table_upsert(spark, stream, Inputs(spark, data_dir).overrides, f"{work}/out",
                                      f"{work}/checkpoint", shuffle_partitions=delivery_streams.STATE_PARTITIONS)
    return cost_upsert.read_cost_table(spark, f"{work}/out")
