"""A published cost table kept current as ledger snapshots land.

Ledger files arrive as a stream, in month order.  Each micro-batch finds,
per currency, the newest snapshot it carries; a snapshot not newer than the
one already merged for that currency is ignored (so a replayed batch after a
restart applies nothing twice).  Otherwise the currency's cost table is
rebuilt from that snapshot and merged into the published table by
(currency, item_code): changed costs are updated, new items inserted and
items that lost their cost deleted.  The merge counts go to a small log.
Overrides are re-applied at every merge, so an override stops applying as
soon as the ledger costs its item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginkit.operators.costing import cost_table_build
from marginkit.operators.sqlparts import COST_TABLE_CTE, LATEST_SNAPSHOT
from marginkit.sources import sinks
from marginkit.streaming.deliveries import start_stream
from marginkit.sources.tables import STOCK_LEDGER

PUBLISHED = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("cost_source", T.StringType()),
    T.StructField("snapshot", T.StringType()),
])


#: The one unit of the commit log: the published table and the ledger rows it was built from.
UNIT = "cost table"


def _current(spark: SparkSession, out_dir: str) -> str | None:
    held = sinks.unit_holders(spark, f"{out_dir.rstrip('/')}/_merges").where(F.col("unit") == UNIT).first()
    return held and held["load"]


def merge_snapshot(spark: SparkSession, batch: DataFrame, overrides: DataFrame, out_dir: str) -> None:
    """Bring the published cost table up to the newest snapshot seen, whatever part of it ``batch`` holds.

    The ledger rows of the newest snapshot are kept beside the table, so rows that
    land later for the same snapshot, in any currency, join those already there; a batch that
    arrives twice changes nothing.  Rows of older snapshots are ignored.  Every merge writes
    table, ledger rows and counts to folders of its own and then switches to them with one
    record: a merge that stops halfway leaves the earlier rows and table as they were.
    """
    current = _current(spark, out_dir)
    columns = [f.name for f in STOCK_LEDGER.fields]
    rows = batch.select(*columns)
    if current:
        rows = spark.read.schema(STOCK_LEDGER).parquet(sinks.load_path(out_dir, "ledger", current)).unionByName(rows)
    newest = rows.agg(F.max("snapshot")).first()[0]
    if newest is None or batch.where(F.col("snapshot") == newest).isEmpty():
        return
    rows = rows.where(F.col("snapshot") == newest).dropDuplicates(["currency", "row_no"]).checkpoint(eager=True)
    new = (cost_table_build(rows, overrides, newest).withColumn("snapshot", F.lit(newest))
           .select(*[f.name for f in PUBLISHED.fields]).checkpoint(eager=True))
    old = spark.read.schema(PUBLISHED).parquet(sinks.load_path(out_dir, "table", current)) if current else new.limit(0)
    j = old.alias("o").join(new.alias("n"), ["currency", "item_code"], "full")
    action = (F.when(F.col("o.unit_cost").isNull(), "insert")
              .when(F.col("n.unit_cost").isNull(), "delete")
              .when((F.col("o.unit_cost") != F.col("n.unit_cost"))
                    | (F.col("o.cost_source") != F.col("n.cost_source")), "update")
              .otherwise("keep"))
    changes = j.groupBy("currency", action.alias("action")).agg(F.count(F.lit(1)).alias("items"))
    merge = sinks.new_load("merge")
    sinks.publish(rows, sinks.load_path(out_dir, "ledger", merge))
    sinks.publish(new, sinks.load_path(out_dir, "table", merge))
    sinks.publish(changes.select("currency", F.lit(newest).alias("snapshot"), "action", "items", F.current_timestamp().alias("merged_at")),
                  sinks.load_path(out_dir, "merge_log", merge))
    sinks.commit_units(spark.createDataFrame([(UNIT,)], "unit string"), f"{out_dir.rstrip('/')}/_merges", merge)


def run_cost_table_upsert(spark: SparkSession, ledger_stream: DataFrame, overrides: DataFrame, out_dir: str,
                          checkpoint_dir: str, once: bool = True, shuffle_partitions: int | None = None):
    """Merge every landing ledger snapshot into the table published under ``out_dir``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_snapshot(spark, batch, overrides, out_dir)

    writer = (ledger_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir))
    if once:
        writer = writer.trigger(availableNow=True)
    return start_stream(writer, spark, shuffle_partitions, once)


def ledger_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(STOCK_LEDGER)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_cost_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published cost table; no rows before the first merge."""
    current = _current(spark, out_dir)
    if current is None:
        return spark.createDataFrame([], PUBLISHED)
    return spark.read.schema(PUBLISHED).parquet(sinks.load_path(out_dir, "table", current))


# Reference SQL (DuckDB): after every snapshot has landed, the published table
# is the cost table of the latest snapshot.
COST_TABLE_UPSERT_SQL = "WITH " + COST_TABLE_CTE + f"""
SELECT currency, item_code, unit_cost, cost_source, {LATEST_SNAPSHOT} AS snapshot FROM cost_table"""
