"""Time series, drive, energy and GPS queries over ``telemetry_history`` and ``sensor_records``."""

from pyspark.sql import DataFrame, SparkSession

from sunwake.analytics import deadband, driving, energy, gps, timeseries, tracks
from sunwake.sources.dataset import read_catalog, read_history, read_records


def history_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each vehicle's history by minute, hour and day, for charts at any zoom level."""
    return timeseries.rollups(read_history(spark, data_dir))


def resample_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular readings to one-second intervals, filling short gaps."""
    return timeseries.resample(read_history(spark, data_dir))


def rolling_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed, mean power and peak power over a trailing one-minute window for each reading."""
    return timeseries.rolling_power(read_history(spark, data_dir))


def smooth_pack_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the pack voltage to show its trend under changing load."""
    return timeseries.smooth(read_history(spark, data_dir))


def deadband_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a deadband filter that keeps only significant changes, to save storage or bandwidth."""
    return deadband.deadband_thinning(
        read_history(spark, data_dir), read_catalog(spark, data_dir)
    )


def drive_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize history into drives, with their logging gaps, distance and charge used."""
    return driving.drive_sessions(read_history(spark, data_dir))


def lap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completed laps with their time, speed, power and rank."""
    return driving.lap_summary(read_records(spark, data_dir))


def lap_trace_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each lap by distance with the fastest lap of its drive, to show where on the track time is lost."""
    return driving.lap_traces(read_records(spark, data_dir))


def speed_band_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's energy use per mile with the fleet's, by speed band."""
    return driving.speed_band_efficiency(read_history(spark, data_dir))


def controller_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the motor controller's state transitions."""
    return driving.controller_transitions(read_records(spark, data_dir))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily solar yield, motor consumption, regenerative braking energy and battery draw."""
    return energy.daily_energy(read_records(spark, data_dir))


def cell_group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the weak cell groups in each battery pack."""
    return energy.cell_group_balance(read_records(spark, data_dir))


def solar_string_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily yield of each vehicle's solar strings to detect shaded or failing ones."""
    return energy.solar_string_yield(read_records(spark, data_dir))


def gps_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily distance, excluding lost GPS fixes and position jumps."""
    return gps.gps_distance(read_history(spark, data_dir))


def gps_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed, power and elevation by grid cell along the fleet's routes."""
    return gps.grid_map(read_history(spark, data_dir))


def stop_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pits and other stop locations by clustering adjacent grid cells where vehicles were stationary."""
    return gps.stop_places(read_history(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each drive's GPS track to the points needed to draw it on a map."""
    return tracks.simplify_tracks(read_history(spark, data_dir))
