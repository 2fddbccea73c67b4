"""Signal, sensor, fault and link health queries over ``sensor_records`` and ``telemetry_history``."""

from pyspark.sql import DataFrame, SparkSession

from sunwake.analytics import consistency, coverage, delivery, faults, sensors, wear
from sunwake.sources.dataset import (
    read_catalog,
    read_history,
    read_records,
    read_repartitioned,
)
from sunwake.sources.store import Store


def signal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each signal: how often it is reported, and its min, max, mean and spread."""
    return coverage.signal_profile(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each analogue signal for comparison with its nominal range."""
    return coverage.signal_quantiles(
        read_repartitioned(spark, data_dir, "sensor_records"),
        read_catalog(spark, data_dir),
    )


def subsystem_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure signal completeness per vehicle and subsystem."""
    return coverage.subsystem_coverage(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )


def nominal_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values outside their nominal range, per vehicle and signal."""
    return coverage.nominal_range_audit(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )


def signal_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each vehicle's power against voltage times current, and its pack voltage against the summed cell voltages."""
    return consistency.consistency_audit(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )


def battery_cycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each battery's charge/discharge cycles by depth, as a measure of wear."""
    return wear.cycle_counts(read_history(spark, data_dir))


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fault and failsafe flags into episodes with start, end and clear times."""
    return faults.fault_episodes(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )


def fault_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report battery telemetry for the 30 seconds before each battery protection trip."""
    return faults.fault_lead_up(read_records(spark, data_dir))


def fault_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fault co-occurrence across the fleet."""
    return faults.fault_cooccurrence(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )


def frequent_fault_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent fault combinations across the fleet."""
    return faults.frequent_fault_patterns(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )


def heartbeat_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heartbeat uptime, downtime and dropout count for each board."""
    return faults.heartbeat_uptime(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature sensors stuck at a constant value."""
    return sensors.stuck_sensors(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single readings that deviate sharply from the adjacent readings."""
    return sensors.sensor_spikes(
        read_history(spark, data_dir), read_catalog(spark, data_dir)
    )


def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of analogue signals to reveal redundant or miswired sensors."""
    return sensors.signal_correlations(
        read_repartitioned(spark, data_dir, "sensor_records"),
        read_catalog(spark, data_dir),
    )


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late, out-of-order and resent records per vehicle."""
    return delivery.arrival_disorder(read_records(spark, data_dir))


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logger's clock offset from event time, and its time-of-day offset from that clock."""
    return delivery.clock_offsets(read_records(spark, data_dir))


def approx_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active vehicles and distinct readings per day and trailing week from stored daily sketches."""
    sketch_table = Store.scratch(spark).table("daily_activity")
    sketch_table.replace(delivery.daily_sketches(read_history(spark, data_dir)))
    return delivery.fleet_activity(sketch_table.read())
