"""Queries that enrich ``sensor_records`` and generate test records for the fleet in ``telemetry_latest``."""

from pyspark.sql import DataFrame, SparkSession

from sunwake.functions.times import epoch_ms
from sunwake.layout import pack_signals
from sunwake.operators import signals, synthetic
from sunwake.sources.dataset import read_catalog, read_device_ids, read_records

TEST_DRIVE_MS = epoch_ms("2025-07-01T00:00:00Z")


def fill_nominal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each record's missing signals with their nominal defaults."""
    filled_df = signals.fill_nominal(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )
    return pack_signals(filled_df, "seq", "device_id", "timestamp", "filled_signals")


def label_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record with its position per device and the standard test drive's phase at that position."""
    return signals.label_phase(read_records(spark, data_dir).select("seq", "device_id"))


def derive_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive voltage from state of charge, solar power from current, and controller state and brakes from the phase."""
    input_df = read_records(spark, data_dir).select(
        "seq", "device_id", "soc", "mppt_current_out"
    )
    return signals.derive_signals(signals.label_phase(input_df)).select(
        "seq", *signals.DERIVATIONS
    )


def restamp(
    spark: SparkSession, data_dir: str, base_ms: int | None = TEST_DRIVE_MS
) -> DataFrame:
    """Reassign each device's timestamps at one-second intervals from ``base_ms``, or all to the current time if None."""
    return signals.restamp(
        read_records(spark, data_dir).select("seq", "device_id", "timestamp"), base_ms
    )


def synthesize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 30 deterministic test records per vehicle."""
    synthetic_df = synthetic.generate_records(
        read_device_ids(spark, data_dir), read_catalog(spark, data_dir), TEST_DRIVE_MS
    )
    return pack_signals(synthetic_df, "device_id", "position", "timestamp")
