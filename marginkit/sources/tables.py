"""Declared schemas of the raw inputs and a checked loader.

A table folder holds one Parquet dataset per input (``<name>.parquet``).
Each load compares the stored schema with the declared one and stops on a
mismatch, before any job runs, instead of computing on a wrong column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELIVERIES = T.StructType([
    T.StructField("delivery_no", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("planned_date", T.DateType()),
    T.StructField("delivery_ts", T.TimestampNTZType()),
    T.StructField("buyer", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("type2", T.StringType()),
    T.StructField("type3", T.StringType()),
    T.StructField("qty", T.DecimalType(12, 3)),
    T.StructField("amount_idr", T.DecimalType(24, 6)),
    T.StructField("amount_usd", T.DecimalType(24, 6)),
    T.StructField("source_file", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

LEDGER_MEASURES = ["begin_qty", "begin_amt", "receipt_qty", "receipt_amt", "landed_amt",
                   "issue_qty", "issue_amt", "unit_cost", "end_qty", "end_amt"]

STOCK_LEDGER = T.StructType(
    [T.StructField("row_no", T.LongType()),
     T.StructField("snapshot", T.StringType()),
     T.StructField("currency", T.StringType()),
     T.StructField("item_code", T.StringType()),
     T.StructField("item_name", T.StringType())]
    + [T.StructField(m, T.StringType()) for m in LEDGER_MEASURES]
)

COST_OVERRIDES = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("price_idr", T.StringType()),
    T.StructField("price_usd", T.StringType()),
])

AP_INVOICES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("qty", T.DecimalType(12, 3)),
    T.StructField("unit_price", T.DecimalType(24, 6)),
])

SHEET_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("sheet_no", T.IntegerType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

EXPORT_WORKBOOKS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

DELIVERY_RELOADS = T.StructType([*DELIVERIES.fields, T.StructField("load_no", T.IntegerType())])

SCHEMAS = {
    "deliveries": DELIVERIES,
    "stock_ledger": STOCK_LEDGER,
    "cost_overrides": COST_OVERRIDES,
    "ap_invoices": AP_INVOICES,
    "sheet_rows": SHEET_ROWS,
    "export_workbooks": EXPORT_WORKBOOKS,
    "delivery_reloads": DELIVERY_RELOADS,
}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Return ``df`` if its columns and types equal ``expected``; raise otherwise."""
    got, want = _shape(df.schema), _shape(expected)
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(f"{what}: schema differs; missing {missing}, unexpected {extra}")
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one input table of a folder, checked against its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    if check and name in SCHEMAS:
        check_schema(df, SCHEMAS[name], name)
    return df


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def read_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The optional override sheet; a missing file means no overrides."""
    path = table_path(data_dir, "cost_overrides")
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return empty_table(spark, "cost_overrides")
        raise
    for column in ("price_idr", "price_usd"):
        if column not in df.columns:
            df = df.withColumn(column, F.lit(None).cast("string"))
    return df.select("row_no", "item_code", "price_idr", "price_usd")


# A table read by fewer tasks than this is spread over the cores before its
# first join.  Such a table is at most a few splits, so the extra shuffle is
# small, while leaving it would run the scan, the cost join and the partial
# aggregation of a large Parquet row group (which cannot be split) in one task.
SPREAD_BELOW_PARTITIONS = 8


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal a table read by only a handful of tasks over the cluster's cores by its keys.

    Dealing by keys keeps the order of the file, in which neighbours are alike and compress well;
    dealing in turn would first sort all rows by a hash.

    A table of many splits is returned unchanged: it already runs in parallel
    and a repartition would only add a full shuffle.  Counting splits plans
    the scan but runs no job; where a session cannot count them (a remote
    client), the table is returned unchanged.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        return df
    if parts < min(cores, SPREAD_BELOW_PARTITIONS):
        return df.repartition(cores, *keys)
    return df


class Inputs:
    """The raw tables of one folder, loaded lazily and schema-checked once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name == "cost_overrides":
                self._cache[name] = read_overrides(self.spark, self.data_dir)
            else:
                self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def deliveries(self) -> DataFrame:
        if "deliveries_spread" not in self._cache:
            self._cache["deliveries_spread"] = spread(self._get("deliveries"), "delivery_no", "line_no")
        return self._cache["deliveries_spread"]

    @property
    def ledger(self) -> DataFrame:
        return self._get("stock_ledger")

    @property
    def overrides(self) -> DataFrame:
        return self._get("cost_overrides")

    @property
    def invoices(self) -> DataFrame:
        return self._get("ap_invoices")

    @property
    def sheet_rows(self) -> DataFrame:
        return self._get("sheet_rows")

    @property
    def workbooks(self) -> DataFrame:
        return self._get("export_workbooks")

    @property
    def reloads(self) -> DataFrame:
        return self._get("delivery_reloads")
