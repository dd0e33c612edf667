"""Command line for the scheduled jobs, e.g. ``spark-submit -m marginkit monthly-run ...``.

    python -m marginkit monthly-run --data DIR --out DIR [--first 2026-06] [--last 2026-06] [--snapshot 2026-06]
    python -m marginkit month-report --data DIR --out DIR --first-day 2026-06-01 --last-day 2026-06-30 [--currency USD]
    python -m marginkit load-deliveries --data DIR --out DIR [--reload FILE ...]
    python -m marginkit load-ledger --data DIR --out DIR
    python -m marginkit load-invoices --data DIR --out DIR

``--data`` is a folder of input tables (see ``marginkit.sources.tables``).
Every command writes with dynamic partition overwrite, so rerunning it
replaces what it wrote before instead of adding to it.
"""

from __future__ import annotations

import argparse
import sys

from marginkit.plans import reports
from marginkit.session import apply_job_conf, build_session
from marginkit.sources import ingest
from marginkit.sources.tables import Inputs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="marginkit", description="Sales-margin jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("monthly-run", help="publish every month report of a range in IDR and USD")
    run.add_argument("--first")
    run.add_argument("--last")
    run.add_argument("--snapshot")
    month = sub.add_parser("month-report", help="publish the lines and summaries of one range and currency")
    month.add_argument("--first-day", required=True)
    month.add_argument("--last-day", required=True)
    month.add_argument("--currency", default="IDR")
    month.add_argument("--snapshot")
    loads = sub.add_parser("load-deliveries", help="load export lines not loaded before, by export file")
    loads.add_argument("--reload", nargs="*", default=None)
    sub.add_parser("load-ledger", help="load the typed ledger by snapshot and currency")
    sub.add_parser("load-invoices", help="load typed supplier invoice lines by month")
    for cmd in sub.choices.values():
        cmd.add_argument("--data", required=True)
        cmd.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"marginkit-{args.command}")
    apply_job_conf(spark)
    inp = Inputs(spark, args.data)
    if args.command == "monthly-run":
        out = reports.publish_monthly_run(spark, inp.deliveries, inp.ledger, inp.overrides, args.out,
                                          args.first, args.last, args.snapshot)
        out.orderBy("period", "currency").show(200, truncate=False)
    elif args.command == "month-report":
        out = reports.publish_month_report(spark, inp.deliveries, inp.ledger, inp.overrides, args.out,
                                           args.first_day, args.last_day, args.currency, args.snapshot)
        out.where("summary = 'brand'").orderBy("row_rank").show(50, truncate=False)
    elif args.command == "load-deliveries":
        files = ingest.load_delivery_exports(spark, inp.deliveries, args.out, args.reload)
        files.show(1000, truncate=False)
    elif args.command == "load-ledger":
        ingest.load_ledger_snapshots(inp.ledger, args.out)
    elif args.command == "load-invoices":
        ingest.load_ap_invoices(inp.invoices, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
