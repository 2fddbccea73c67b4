"""Fleet model queries. Predictive models use a time-based split: train on earlier data and score the rest."""

from pyspark.sql import DataFrame, SparkSession

from sunwake.functions.times import epoch_ms
from sunwake.models import battery, capacity, modes, power, strategy
from sunwake.sources.dataset import read_history, read_records

TRAIN_BEFORE_MS = epoch_ms("2025-06-21T00:00:00Z")


def pack_voltage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a charge curve and internal resistance for each pack."""
    return battery.fit_pack_voltage_model(read_history(spark, data_dir))


def pack_capacity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each battery's capacity from the current drawn and return it with the reported capacity."""
    return capacity.estimate_pack_capacity(read_records(spark, data_dir))


def power_demand_model(
    spark: SparkSession, data_dir: str, train_before_ms: int = TRAIN_BEFORE_MS
) -> DataFrame:
    """Predict motor power from speed and acceleration, returning predicted and actual values."""
    return power.predict_power_demand(read_history(spark, data_dir), train_before_ms)


def soc_forecast(
    spark: SparkSession, data_dir: str, train_before_ms: int = TRAIN_BEFORE_MS
) -> DataFrame:
    """Forecast state of charge 30 seconds ahead, returning forecast and actual values."""
    return battery.forecast_soc(read_history(spark, data_dir), train_before_ms)


def fault_risk_model(
    spark: SparkSession, data_dir: str, train_before_ms: int = TRAIN_BEFORE_MS
) -> DataFrame:
    """Predict the risk of a battery protection trip within the next 30 seconds."""
    return battery.predict_fault_risk(read_records(spark, data_dir), train_before_ms)


def driving_mode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records into four driving modes."""
    return modes.cluster_driving_modes(read_records(spark, data_dir))


def cell_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each record's cell voltages deviate from their normal correlation pattern."""
    return battery.score_cell_anomalies(read_records(spark, data_dir))


def race_strategy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's target power and achievable distance for a four-hour stage."""
    return strategy.compute_race_targets(
        read_records(spark, data_dir), read_history(spark, data_dir)
    )
