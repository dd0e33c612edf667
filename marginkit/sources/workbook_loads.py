"""Loading workbook rows into the typed delivery and ledger tables, with an account of every file.

A load writes delivery lines, ledger rows and quarantined rows to folders of its own, counts what
it wrote per file, and at last names in one record the files that it holds.  Readers take each file
from the load named last, so all tables switch together, a file loaded again replaces all its
earlier rows, and what a stopped load left is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.functions import period_of, sum0
from marginkit.plans.sizing import checked_broadcast, materialize
from marginkit.sources import sinks, workbooks

#: Tables of a load: delivery lines, ledger rows, rows without a delivery date, and one row per file.
DATASETS = ("lines", "ledger", "quarantine", "accounts")
ACCOUNT_COLUMNS = ["file_name", "kind", "rows", "loaded", "quarantined", "bad_dates", "sales_idr", "sales_usd"]


def account_files(files: DataFrame, lines: DataFrame, ledger: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Rows per file: all, loaded and quarantined, those with a wrong date, and the loaded sales."""
    one = F.count(F.lit(1))
    bad = F.count_if(F.col("raw_delivery").isNotNull() & (F.col("raw_delivery") != ""))
    counts = (files.join(lines.groupBy("file_name").agg(one.alias("n"), sum0("amount_idr").alias("idr"), sum0("amount_usd").alias("usd")), "file_name", "left")
              .join(ledger.groupBy("file_name").agg(one.alias("l")), "file_name", "left")
              .join(quarantine.groupBy("file_name").agg(one.alias("q"), bad.alias("bad")), "file_name", "left")
              .fillna(0))
    loaded, sales = F.col("n") + F.col("l"), F.col("kind") == "sales"
    return counts.select("file_name", "kind", (loaded + F.col("q")).alias("rows"), loaded.alias("loaded"), F.col("q").alias("quarantined"),
                         F.col("bad").alias("bad_dates"), F.when(sales, F.col("idr")).alias("sales_idr"), F.when(sales, F.col("usd")).alias("sales_usd"))


def load_workbooks(spark: SparkSession, sheet_rows: DataFrame, out_dir: str, reload_files: list[str] | None = None,
                   day_fractions: bool = False) -> DataFrame:
    """Load the workbooks in ``sheet_rows`` that are not loaded yet, or are named in ``reload_files``.

    Sales rows without a valid delivery date go to quarantine with the text of the date; every other
    row is loaded, repeated ones too.  Returns the accounts of all files loaded so far.
    """
    done = sinks.unit_holders(spark, f"{out_dir.rstrip('/')}/_loads").select(F.col("unit").alias("file_name"))
    if reload_files:
        done = done.where(~F.col("file_name").isin(reload_files))
    pending = sheet_rows.join(checked_broadcast(done), "file_name", "left_anti")
    load = sinks.new_load()

    def publish(df: DataFrame, dataset: str, partition_by: list[str] | None = None) -> DataFrame:
        path = sinks.load_path(out_dir, dataset, load)
        sinks.publish(df, path, partition_by)
        return spark.read.schema(df.schema).parquet(path)

    scanned = materialize(workbooks.sales_scan(pending, day_fractions))
    dated = F.col("delivery_ts").isNotNull()
    lines = publish(scanned.where(dated).drop("date_ok", "raw_delivery").withColumn("period", period_of("delivery_ts")), "lines", ["period"])
    quarantine = publish(scanned.where(~dated).drop("date_ok", "delivery_ts"), "quarantine")
    ledger = publish(workbooks.ledger_scan(pending), "ledger", ["snapshot", "currency"])
    files = pending.select("file_name", workbooks.file_kind().alias("kind")).where("kind is not null").distinct()
    accounts = publish(account_files(files, lines, ledger, quarantine), "accounts")
    sinks.commit_units(accounts.select(F.col("file_name").alias("unit")), f"{out_dir.rstrip('/')}/_loads", load)
    return read_loaded(spark, out_dir, "accounts").select(*ACCOUNT_COLUMNS)


def read_loaded(spark: SparkSession, out_dir: str, dataset: str = "lines") -> DataFrame:
    """A table of ``DATASETS`` with every file as its latest load left it."""
    held = checked_broadcast(sinks.unit_holders(spark, f"{out_dir.rstrip('/')}/_loads").withColumnRenamed("unit", "file_name"))
    loads = [r["load"] for r in held.select("load").distinct().collect()]  # one small record a load
    schema = spark.read.option("basePath", f"{out_dir.rstrip('/')}/{dataset}").parquet(f"{out_dir.rstrip('/')}/{dataset}").schema
    return sinks.read_loads(spark, out_dir, dataset, loads, schema).join(held, ["file_name", "load"], "left_semi").drop("load")


# Reference SQL (DuckDB) for the accounts of one load of all workbooks.
_SCAN = workbooks.WORKBOOK_SALES_SCAN_SQL.rpartition("\nSELECT")[0]
_LEDGER = workbooks.WORKBOOK_LEDGER_SCAN_SQL
WORKBOOK_LOAD_SQL = _SCAN + f""",
ledger_rows AS ({_LEDGER})
SELECT c.file_name, c.kind, CASE WHEN c.kind = 'sales' THEN coalesce(s.rows, 0) ELSE coalesce(l.rows, 0) END AS rows,
       CASE WHEN c.kind = 'sales' THEN coalesce(s.loaded, 0) ELSE coalesce(l.rows, 0) END AS loaded,
       coalesce(s.rows - s.loaded, 0) AS quarantined, coalesce(s.bad_dates, 0) AS bad_dates,
       CASE WHEN c.kind = 'sales' THEN coalesce(s.sales_idr, 0) END AS sales_idr,
       CASE WHEN c.kind = 'sales' THEN coalesce(s.sales_usd, 0) END AS sales_usd
FROM choice c
LEFT JOIN (SELECT file_name, count(*) AS rows, count(delivery_ts) AS loaded, count(*) FILTER (WHERE NOT date_ok) AS bad_dates,
                  CAST(sum(amount_idr) FILTER (WHERE delivery_ts IS NOT NULL) AS DOUBLE) AS sales_idr,
                  CAST(sum(amount_usd) FILTER (WHERE delivery_ts IS NOT NULL) AS DOUBLE) AS sales_usd
           FROM scan GROUP BY 1) s USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS rows FROM ledger_rows GROUP BY 1) l USING (file_name)"""
