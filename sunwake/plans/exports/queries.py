"""Queries that export records and history as CSV and JSON."""

from pyspark.sql import DataFrame, SparkSession

from sunwake.functions.times import SECOND_MS
from sunwake.jobs.export import (
    csv_precision_loss,
    generate_logs,
    log_lines,
    write_logs,
    write_payloads,
)
from sunwake.layout import HISTORY_SIGNALS, pack_signals
from sunwake.operators.encoding import format_columns, encode_json_payloads
from sunwake.operators.synthetic import DEFAULT_RECORD_COUNT
from sunwake.plans.records.queries import TEST_DRIVE_MS
from sunwake.sources.dataset import (
    read_catalog,
    read_device_ids,
    read_history,
    read_records,
    read_repartitioned,
)
from sunwake.sources.scratch import checkpoint_rows, new_scratch_path

# Two decimal places of a degree give about 1 km of precision; six give about 10 cm.
POSITION_DECIMALS = {"lat": 6, "lon": 6}


def json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each record as the JSON payload of an upsert request, and return the payloads.

    Payloads are many times larger than the records, so the files are compressed and no second copy is stored.
    """
    records = read_repartitioned(spark, data_dir, "sensor_records")
    payloads = encode_json_payloads(records, read_catalog(spark, data_dir))
    write_payloads(payloads, new_scratch_path(spark, "requests"), "gzip")
    return payloads


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records as CSV logs per device, and return each record's line."""
    catalog = read_catalog(spark, data_dir)
    lines = checkpoint_rows(log_lines(read_records(spark, data_dir), catalog))
    write_logs(lines, catalog, new_scratch_path(spark, "logs"))
    return lines.selectExpr("seq", "device_id", "text AS line_text")


def format_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format history values as strings for export, with extra decimal places for GPS coordinates."""
    history = read_history(spark, data_dir).select("id", *HISTORY_SIGNALS)
    return format_columns(history, HISTORY_SIGNALS, POSITION_DECIMALS)


def export_precision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision that each analogue signal loses in a CSV round trip."""
    records = read_repartitioned(spark, data_dir, "sensor_records")
    return csv_precision_loss(
        records, read_catalog(spark, data_dir), new_scratch_path(spark, "csv")
    )


def generate_csv_logs(
    spark: SparkSession,
    data_dir: str,
    records: int = DEFAULT_RECORD_COUNT,
    start_ms: int = TEST_DRIVE_MS,
    seed: int = 0,
) -> DataFrame:
    """Write a synthetic CSV log for each vehicle, and return the records read back from the logs."""
    fleet = read_device_ids(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    logs_df = generate_logs(
        fleet, catalog, new_scratch_path(spark, "logs"), start_ms, records, seed
    )
    indexed_df = logs_df.selectExpr(
        "*", f"(timestamp - {start_ms}) div {SECOND_MS} AS position"
    )
    return pack_signals(indexed_df, "device_id", "position", "timestamp")
