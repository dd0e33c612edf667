"""Publishing tables.

Reports are published as Parquet datasets partitioned by their period (and
currency) columns with dynamic partition overwrite: a rerun replaces exactly
the partitions it produces and leaves every other month untouched.  Writes
are idempotent, so a job restarted after a failure simply writes again.
A small commit log records which units of work (export files, snapshots,
months) are complete and which load holds them.  Datasets that must change
together are written to folders named after their load, and one record in the
log then switches readers to all of them at once; what a stopped load left
behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Partitions that a task writes side by side, and the bytes of a row group that each of them collects.
OPEN_PARTITIONS, ROW_GROUP = 48, 8 << 20
OPEN_PARTITIONS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; with partitions, only the partitions present are replaced.

    A task writes to its partitions side by side.  With a single open file it would have to sort
    all its rows by partition first, which for wide lines spills many times what is published.
    Only the rows of further partitions than ``OPEN_PARTITIONS`` are sorted.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if not partition_by:
        return writer.parquet(path)
    conf = df.sparkSession.conf
    before = conf.get(OPEN_PARTITIONS_SETTING)
    conf.set(OPEN_PARTITIONS_SETTING, OPEN_PARTITIONS)
    try:
        writer.partitionBy(*partition_by).option("parquet.block.size", ROW_GROUP).parquet(path)
    finally:
        conf.set(OPEN_PARTITIONS_SETTING, before)


def read_published(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a published dataset, or None when nothing has been published there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


COMMIT_SCHEMA = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("load", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("load_no", T.IntegerType()),
])


def committed_units(spark: SparkSession, log_path: str) -> DataFrame:
    """Units of work already committed under ``log_path`` (possibly none)."""
    df = read_published(spark, log_path, COMMIT_SCHEMA)
    return df if df is not None else spark.createDataFrame([], COMMIT_SCHEMA)


def commit_units(units: DataFrame, log_path: str, load: str | None = None) -> None:
    """Append finished units and the load that holds them to the commit log, as one file.

    ``units`` has the column ``unit``, and ``load`` where units differ in it; a null load says that
    nothing holds the unit any more.  ``load_no`` may say which delivery of the unit it was.
    """
    holder = F.col("load") if "load" in units.columns else F.lit(load)
    number = F.col("load_no") if "load_no" in units.columns else F.lit(None)
    (units.select(F.col("unit").cast("string"), holder.cast("string").alias("load"), F.current_timestamp().alias("committed_at"),
                  number.cast("int").alias("load_no"))
     .coalesce(1).write.mode("append").parquet(log_path))


def new_load(label: str = "load") -> str:
    """A name for the folders of one load."""
    return f"{label}-{uuid.uuid4().hex}"


def unit_holders(spark: SparkSession, log_path: str) -> DataFrame:
    """For every unit that is held, the load of its latest commit: unit, load, load_no."""
    latest = committed_units(spark, log_path).groupBy("unit").agg(
        F.max_by("load", "committed_at").alias("load"), F.max_by("load_no", "committed_at").alias("load_no"))
    return latest.where("load is not null")


def load_path(root: str, dataset: str, load: str) -> str:
    """Where a load keeps its share of a dataset."""
    return f"{root.rstrip('/')}/{dataset}/load={load}"


def read_loads(spark: SparkSession, root: str, dataset: str, loads: list[str], schema: T.StructType | None = None) -> DataFrame:
    """The shares of the given loads in a dataset, with the column ``load``; without loads, no rows."""
    reader = spark.read.option("basePath", f"{root.rstrip('/')}/{dataset}")
    if schema is not None:
        reader = reader.schema(schema)
    found = reader.parquet(*[load_path(root, dataset, load) for load in loads]) if loads else reader.parquet(f"{root.rstrip('/')}/{dataset}")
    return found if loads else found.limit(0)
