"""The monthly reports straight from the exported workbook files.

Files are decoded once; sales and ledger rows are then scanned into the forms of the delivery and
ledger tables, so that the reports are the same ones that run over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginkit.plans import reports
from marginkit.plans.sizing import materialize
from marginkit.sources import sinks, workbooks, xlsx


def decode_exports(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Decode workbooks (file_name, content) once; write their rows and the list of unreadable files.

    Returns the written rows.  The files are dealt to as many tasks as the cluster runs at once.
    """
    decoded = materialize(xlsx.decode_workbooks(files, spark.sparkContext.defaultParallelism))
    out = out_dir.rstrip("/")
    sinks.publish(xlsx.unreadable_files(decoded), f"{out}/unreadable")
    rows = xlsx.readable_rows(decoded)
    sinks.publish(rows, f"{out}/rows")
    return spark.read.schema(rows.schema).parquet(f"{out}/rows")


def publish_workbook_run(spark: SparkSession, files: DataFrame, overrides: DataFrame, out_dir: str) -> DataFrame:
    """Publish every month report of the sales workbooks, costed with the latest readable ledger.

    Under ``out_dir`` lie the reports (see ``reports.read_monthly_run``), ``unreadable`` with the
    files that cannot be read and ``date_rejects`` with the rows whose delivery date is not a date.
    Returns the headline figures per month and currency.
    """
    out = out_dir.rstrip("/")
    rows = decode_exports(spark, files, out)
    sales = materialize(workbooks.sales_scan(rows, day_fractions=True))
    sinks.publish(workbooks.date_rejects(sales), f"{out}/date_rejects")
    unreadable = spark.read.schema("file_name string, problem string").parquet(f"{out}/unreadable")
    snapshot = workbooks.latest_snapshot(files.select("file_name").join(unreadable, "file_name", "left_anti"))
    ledger = materialize(workbooks.as_ledger(workbooks.ledger_scan(rows)))
    return reports.publish_monthly_run(spark, workbooks.as_deliveries(sales), ledger, overrides, out, snapshot=snapshot or "")
