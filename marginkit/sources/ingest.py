"""Typed loads of the raw exports, with schema checks, quarantine and restartable writes.

Each loader is a pure ``DataFrame -> DataFrame`` function plus a ``load_*``
job that writes the result.  Loading a unit again (an export file, a snapshot
and currency, an invoice month) replaces it instead of adding to it, and a
restart after a failure cannot duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginkit.functions import clean_code, is_unparsable, parse_decimal, period_of
from marginkit.operators.costing import override_prices
from marginkit.plans.sizing import checked_broadcast, materialize
from marginkit.sources import sinks
from marginkit.sources.tables import AP_INVOICES, DELIVERIES, LEDGER_MEASURES, STOCK_LEDGER, check_schema


def delivery_export_ingest(deliveries: DataFrame) -> DataFrame:
    """Every delivery line unchanged plus its report month and a quarantine flag.

    A line without a delivery date belongs to no report and is quarantined;
    nothing else is dropped or altered (returns, zero amounts, null codes
    and far-off dates stay).
    """
    return deliveries.select(
        *[f.name for f in DELIVERIES.fields],
        period_of("delivery_ts").alias("period"),
        F.col("delivery_ts").isNull().alias("quarantined"))


def load_delivery_exports(spark: SparkSession, exports: DataFrame, out_dir: str,
                          reload_files: list[str] | None = None, load_numbers: DataFrame | None = None) -> DataFrame:
    """Load export lines not loaded before (or named in ``reload_files``) and commit their files.

    Each call adds a load of its own: usable lines to ``lines`` by (period, load), quarantined
    lines to ``quarantine`` by load.  The commit log, appended after both writes, names the load
    that holds each file, and ``loaded_deliveries`` reads only that one.  So a reload replaces
    all earlier lines of a file, in whichever month or table they were, and a stopped load
    leaves nothing that is read.  A reloaded file without lines in ``exports`` is withdrawn.
    ``load_numbers`` (unit, load_no) notes which delivery of a file this is (see
    ``load_corrected_exports``).  Returns the files loaded by this call.
    """
    check_schema(exports, DELIVERIES, "deliveries export")
    out = out_dir.rstrip("/")
    done = sinks.committed_units(spark, f"{out}/_commits").select("unit").distinct()
    again = spark.createDataFrame([(f,) for f in reload_files or []], "unit string")
    done = checked_broadcast(done.join(again, "unit", "left_anti"))
    pending = exports.join(done, F.col("source_file").eqNullSafe(F.col("unit")), "left_anti")
    load = sinks.new_load()
    typed = delivery_export_ingest(pending).withColumn("load", F.lit(load))
    sinks.publish(typed.where(~F.col("quarantined")).drop("quarantined"), f"{out}/lines", ["period", "load"], "append")
    sinks.publish(typed.where("quarantined").drop("quarantined", "period"), f"{out}/quarantine", ["load"], "append")
    files = materialize(pending.select(F.col("source_file").alias("unit")).union(again).distinct())
    sinks.commit_units(files if load_numbers is None else files.join(load_numbers, "unit", "left"), f"{out}/_commits", load)
    return files


def newest_loads(reloads: DataFrame) -> DataFrame:
    """Of export files delivered again, the lines of each file's latest delivery (highest ``load_no``)."""
    newest = checked_broadcast(reloads.groupBy("source_file").agg(F.max("load_no").alias("load_no")))
    return reloads.join(newest, ["source_file", "load_no"], "left_semi").select(*reloads.columns)


def load_corrected_exports(spark: SparkSession, reloads: DataFrame, out_dir: str) -> DataFrame:
    """Load files that were exported again as a whole; each replaces all lines it had.

    Only the latest delivery of a file in ``reloads`` counts, and only if it is later than the one
    loaded: the same reload twice, or an older one late, changes nothing.  Returns the files loaded.
    """
    held = sinks.unit_holders(spark, f"{out_dir.rstrip('/')}/_commits").select(F.col("unit").alias("source_file"), F.coalesce("load_no", F.lit(1)).alias("held"))
    newest = newest_loads(reloads)
    files = materialize(newest.select("source_file", "load_no").distinct().join(held, "source_file", "left")
                        .where("held is null or load_no > held").select(F.col("source_file").alias("unit"), "load_no"))
    names = [r["unit"] for r in files.collect()]  # one row per export file
    lines = newest.join(checked_broadcast(files), F.col("source_file") == F.col("unit"), "left_semi").drop("load_no")
    return load_delivery_exports(spark, lines, out_dir, names, files)


def loaded_deliveries(spark: SparkSession, out_dir: str, quarantined: bool = False, with_load_no: bool = False) -> DataFrame:
    """Lines (or quarantined lines) of every loaded export file, each as its latest load left it.

    ``with_load_no`` adds which delivery of its file a line comes from, 1 for the first.
    """
    out = out_dir.rstrip("/")
    latest = sinks.unit_holders(spark, f"{out}/_commits").select("unit", F.col("load").alias("latest"), F.coalesce("load_no", F.lit(1)).alias("load_no"))
    schema = T.StructType(DELIVERIES.fields + [T.StructField(c, T.StringType()) for c in ("period", "load")
                                               if c == "load" or not quarantined])
    stored = spark.read.schema(schema).parquet(f"{out}/{'quarantine' if quarantined else 'lines'}")
    current = F.col("source_file").eqNullSafe(F.col("unit")) & (F.col("load") == F.col("latest"))
    found = stored.join(checked_broadcast(latest), current).drop("load", "unit", "latest")
    return found if with_load_no else found.drop("load_no")


def reloaded_deliveries(spark: SparkSession, deliveries: DataFrame, reloads: DataFrame, out_dir: str) -> DataFrame:
    """Load all exports, then their corrected deliveries; return every line that is loaded then, with its flag."""
    load_delivery_exports(spark, deliveries, out_dir)
    load_corrected_exports(spark, reloads, out_dir)
    columns = [*[f.name for f in DELIVERIES.fields], "load_no", "period"]
    usable = loaded_deliveries(spark, out_dir, with_load_no=True).select(*columns, F.lit(False).alias("quarantined"))
    undated = loaded_deliveries(spark, out_dir, quarantined=True, with_load_no=True).withColumn("period", F.lit(None).cast("string"))
    return usable.union(undated.select(*columns, F.lit(True).alias("quarantined")))


def ledger_snapshot_ingest(ledger: DataFrame) -> DataFrame:
    """Ledger rows with every measure cell parsed to a decimal and a count of bad cells.

    Only a plain numeral is a number; '-', blanks, thousands separators and
    words are null, and the non-empty ones are counted in ``bad_cells``.
    """
    bad = sum(F.when(is_unparsable(m), 1).otherwise(0) for m in LEDGER_MEASURES)
    return ledger.select(
        "row_no", "snapshot", "currency", "item_code", "item_name",
        *[parse_decimal(m).alias(m) for m in LEDGER_MEASURES],
        bad.cast("int").alias("bad_cells"))


def load_ledger_snapshots(ledger: DataFrame, out_dir: str) -> None:
    """Write the typed ledger partitioned by (snapshot, currency); reloading replaces only those."""
    check_schema(ledger, STOCK_LEDGER, "stock_ledger")
    sinks.publish(ledger_snapshot_ingest(ledger), out_dir, ["snapshot", "currency"])


def cost_override_ingest(overrides: DataFrame) -> DataFrame:
    """One typed unit price per override row and currency (decimal, codes trimmed)."""
    return override_prices(overrides, as_decimal=True)


def ap_invoice_ingest(invoices: DataFrame) -> DataFrame:
    """Supplier invoice lines with trimmed codes and each line's kind.

    'cancellation' for a negative quantity, else 'zero' for a zero price or
    quantity, else 'normal' (incidental-cost lines cannot be told apart).
    """
    kind = (F.when(F.col("qty") < 0, "cancellation")
            .when((F.col("unit_price") == 0) | (F.col("qty") == 0), "zero")
            .otherwise("normal"))
    return invoices.select(*[f.name for f in AP_INVOICES.fields], clean_code("item_code").alias("code"),
                           kind.alias("kind"))


def load_ap_invoices(invoices: DataFrame, out_dir: str) -> None:
    """Write typed invoice lines partitioned by invoice month; a rerun replaces its months."""
    check_schema(invoices, AP_INVOICES, "ap_invoices")
    typed = ap_invoice_ingest(invoices).withColumn("invoice_month", period_of("invoice_ts"))
    sinks.publish(typed, out_dir, ["invoice_month"])


# Reference SQL (DuckDB) for the typed loads.
_NUM = r"-?[0-9]+(\.[0-9]+)?"


def _dec(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_NUM}') THEN TRY_CAST({c} AS DECIMAL(24,6)) END)"


def _bad(c: str) -> str:
    return f"(CASE WHEN {c} IS NOT NULL AND {c} <> '' AND NOT regexp_full_match({c}, '{_NUM}') THEN 1 ELSE 0 END)"


_WS = r"[\s\pZ\x{0085}\x{000B}]"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


DELIVERY_EXPORT_INGEST_SQL = """
SELECT *, strftime(delivery_ts, '%Y-%m') AS period, delivery_ts IS NULL AS quarantined FROM deliveries"""

RELOADED_CTE = """
newest AS (SELECT source_file, max(load_no) AS load_no FROM delivery_reloads GROUP BY 1),
reloaded AS (
  SELECT *, 1 AS load_no FROM deliveries WHERE source_file NOT IN (SELECT source_file FROM newest)
  UNION ALL
  SELECT * FROM delivery_reloads r SEMI JOIN newest n ON n.source_file = r.source_file AND n.load_no = r.load_no)"""

DELIVERY_RELOAD_SQL = "WITH " + RELOADED_CTE + """
SELECT *, strftime(delivery_ts, '%Y-%m') AS period, delivery_ts IS NULL AS quarantined FROM reloaded"""

LEDGER_SNAPSHOT_INGEST_SQL = (
    "SELECT row_no, snapshot, currency, item_code, item_name, "
    + ", ".join(f"{_dec(m)} AS {m}" for m in LEDGER_MEASURES)
    + ", CAST(" + " + ".join(_bad(m) for m in LEDGER_MEASURES) + " AS INTEGER) AS bad_cells FROM stock_ledger")

COST_OVERRIDE_INGEST_SQL = f"""
SELECT row_no, currency, item_code, price FROM (
  SELECT row_no, 'IDR' AS currency, {_trim('item_code')} AS item_code, {_dec('price_idr')} AS price FROM cost_overrides
  UNION ALL
  SELECT row_no, 'USD', {_trim('item_code')}, {_dec('price_usd')} FROM cost_overrides)
WHERE price IS NOT NULL AND item_code IS NOT NULL AND item_code <> ''"""

AP_INVOICE_INGEST_SQL = f"""
SELECT *, {_trim('item_code')} AS code,
       CASE WHEN qty < 0 THEN 'cancellation' WHEN unit_price = 0 OR qty = 0 THEN 'zero' ELSE 'normal' END AS kind
FROM ap_invoices"""
