"""Dataset readers. A dataset is a directory with one Parquet table, ``<name>.parquet``, per kind of fleet data."""

from pyspark.sql import DataFrame, SparkSession

from sunwake.catalog import Catalog
from sunwake.sources.folders import Folder

_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_records")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry_history")


def read_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry_latest")


def read_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``device_id`` of every vehicle in the state table."""
    return read_latest(spark, data_dir).selectExpr("id AS device_id")


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog.from_specs(read_table(spark, data_dir, "signal_specs"))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning across all cores if the scan would leave most idle.

    Parquet splits only at row group boundaries, so a single task would otherwise do all the parsing or formatting
    for a small table. Large tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    estimated_splits = max(
        len(df.inputFiles()),
        Folder(spark, data_dir).size(f"{name}.parquet") // _ROW_GROUP_BYTES,
    )
    return df if 2 * estimated_splits >= num_cores else df.repartition(num_cores)
