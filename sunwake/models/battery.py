"""Battery models: pack voltage, state of charge (SOC) forecasting, fault risk and cell anomaly detection."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from sunwake.functions.sql import all_finite, is_finite, literal, named, has_variance
from sunwake.layout import CELL_VOLTAGES
from sunwake.models.linear import LinearModel, fit_least_squares
from sunwake.operators.blocks import (
    min_gap_frame_sql,
    assign_overlapping_blocks,
    block_window_sql,
)
from sunwake.operators.moments import compute_pairwise_moments
from sunwake.operators.readings import (
    get_history_readings,
    select_keyed,
    select_timestamped,
)
from sunwake.operators.series import Series, following
from sunwake.sources.scratch import checkpoint_rows

HORIZON_MS = 30_000
RISK_SIGNALS = ("pack_temp", "pack_current", "soc")

_VALID_SOC_PREDICATE = "soc >= 0 AND soc <= 100"
_MAX_CORRELATION = 0.9999
# Clip the log-odds so that a sensor spike cannot saturate the probability at 0 or 1.
_MAX_LOG_ODDS = 30


def fit_pack_voltage_model(history: DataFrame, min_readings: int = 30) -> DataFrame:
    """Fit ``pack_voltage = base_volts + volts_per_soc * soc - ohms * pack_current`` for each device.

    The fit is solved in closed form from one aggregation. The coefficients are null if SOC and current are
    collinear or either is constant.
    """
    is_valid = f"{_VALID_SOC_PREDICATE} AND abs(pack_current) <= 100 AND pack_voltage > 0 AND {is_finite('pack_voltage')}"
    signals = {"s": "soc", "c": "pack_current", "v": "pack_voltage"}
    means = {f"mean_{alias}": f"avg({signal})" for alias, signal in signals.items()}
    covariances = {
        a + b: f"covar_pop({signals[a]}, {signals[b]})"
        for a, b in ("ss", "sc", "cc", "sv", "cv", "vv")
    }
    both_vary = f"{has_variance('soc')} AND {has_variance('pack_current')}"
    is_identifiable = f"both_vary AND abs(sc) <= {_MAX_CORRELATION}D * sqrt(ss * cc)"
    return (
        get_history_readings(history, *signals.values())
        .where(is_valid)
        .groupBy("device_id")
        .agg(*named(readings="count(*)", both_vary=both_vary, **means, **covariances))
        .where(f"readings >= {min_readings}")
        .selectExpr(
            "*", f"if({is_identifiable}, ss * cc - sc * sc, null) AS determinant"
        )
        .selectExpr("*", "(sv * cc - cv * sc) / determinant AS volts_per_soc")
        .selectExpr("*", "(sv * sc - cv * ss) / determinant AS ohms")
        .selectExpr("*", "vv - volts_per_soc * sv + ohms * cv AS unexplained")
        .selectExpr(
            "device_id",
            "readings",
            "mean_v - volts_per_soc * mean_s + ohms * mean_c AS base_volts",
            "volts_per_soc",
            "ohms",
            "sqrt(if(unexplained < 0, 0, unexplained)) AS rmse",
        )
    )


def forecast_soc(
    history: DataFrame,
    train_before_ms: int,
    horizon_ms: int = HORIZON_MS,
    tolerance_ms: int = 5_000,
) -> DataFrame:
    """Regress the SOC change over the horizon on pack power, and forecast SOC from ``train_before_ms`` onward.

    ``future_soc`` is the label: the SOC of the first reading at or after the horizon, within ``tolerance_ms`` of it.
    """
    readings = get_history_readings(history, "soc", "pack_power").where(
        f"{_VALID_SOC_PREDICATE} AND {is_finite('pack_power')}"
    )
    horizon_window = block_window_sql(min_gap_frame_sql(horizon_ms), descending=True)
    examples = checkpoint_rows(
        assign_overlapping_blocks(readings, ahead_ms=horizon_ms + tolerance_ms)
        .selectExpr(
            "*",
            f"last(soc) {horizon_window} AS future_soc",
            f"last(offset_ms) {horizon_window} - offset_ms AS wait_ms",
        )
        .where(f"own AND wait_ms <= {horizon_ms + tolerance_ms}")
        .selectExpr(
            "id",
            "soc",
            "future_soc",
            "pack_power",
            f"timestamp < {train_before_ms} AS is_training",
        )
    )
    soc_change_model = fit_least_squares(
        examples.where("is_training"), ["pack_power"], "double(future_soc) - soc"
    )
    test_df = examples.where("NOT is_training")
    return test_df.selectExpr(
        "id", "soc", "future_soc", f"soc + {soc_change_model.sql} AS forecast_soc"
    )


def predict_fault_risk(
    records: DataFrame, train_before_ms: int, horizon_ms: int = HORIZON_MS
) -> DataFrame:
    """Label each healthy record with whether the protection ``tripped`` within the horizon, and predict that ``risk``."""
    # Faults sort before healthy records with the same timestamp, so the following fault is strictly later.
    events = select_timestamped(
        records.where(f"bps_fault OR (NOT bps_fault AND {all_finite(RISK_SIGNALS)})"),
        "int(NOT bps_fault) AS healthy",
        *RISK_SIGNALS,
    )
    examples = checkpoint_rows(
        Series.measure(events, ["device_id"], ["timestamp", "healthy", "seq"])
        .scan(events, fault_ms=following("if(healthy = 0, timestamp, null)"))
        .where("healthy = 1")
        .selectExpr(
            "seq",
            f"timestamp < {train_before_ms} AS is_training",
            f"nvl(try_subtract(fault_ms, timestamp) <= {horizon_ms}, false) AS tripped",
            *RISK_SIGNALS,
        )
    )
    model = _fit_logistic_regression(examples.where("is_training"))
    log_odds = f"greatest(-{_MAX_LOG_ODDS}, least({_MAX_LOG_ODDS}, {model.sql}))"
    return examples.selectExpr(
        "seq", "is_training", "tripped", f"1 / (1 + exp(-{log_odds})) AS risk"
    )


def _fit_logistic_regression(examples: DataFrame) -> LinearModel:
    """Fit an unregularised logistic regression, falling back to the smoothed base rate if a class is absent."""
    num_positives, num_negatives = examples.selectExpr(
        "count_if(tripped)", "count_if(NOT tripped)"
    ).first()
    if not (num_positives and num_negatives):
        return LinearModel(np.log((num_positives + 1) / (num_negatives + 1)), {})
    assembler = VectorAssembler(inputCols=list(RISK_SIGNALS), outputCol="features")
    train_df = assembler.transform(
        examples.selectExpr("double(tripped) AS label", *RISK_SIGNALS)
    )
    model = LogisticRegression(regParam=0, tol=1e-10, maxIter=100).fit(train_df)
    return LinearModel(
        model.intercept, dict(zip(RISK_SIGNALS, model.coefficients.toArray()))
    )


def score_cell_anomalies(records: DataFrame) -> DataFrame:
    """Score each record by the PCA reconstruction error of its cell voltages, in volts.

    The score is the distance from the fleet's first principal axis. Records with a null or non-finite voltage are excluded.
    """
    points = records.where(all_finite(CELL_VOLTAGES))
    mean = np.zeros(len(CELL_VOLTAGES))
    scatter_matrix = np.zeros((len(CELL_VOLTAGES),) * 2)
    for pair in compute_pairwise_moments(points, CELL_VOLTAGES).collect():
        mean[pair.a], scatter_matrix[pair.b, pair.a] = pair.mean_a, pair.products
    principal_axis = np.linalg.eigh(scatter_matrix).eigenvectors[:, -1].tolist()
    centred_exprs = [
        f"({column} - {literal(column_mean)})"
        for column, column_mean in zip(CELL_VOLTAGES, mean.tolist())
    ]
    projection = " + ".join(
        f"{expr} * {literal(loading)}"
        for expr, loading in zip(centred_exprs, principal_axis)
    )
    squared_error = " + ".join(
        f"power({expr} - along * {literal(loading)}, 2)"
        for expr, loading in zip(centred_exprs, principal_axis)
    )
    projected = select_keyed(points, *CELL_VOLTAGES, f"{projection} AS along")
    return projected.selectExpr("seq", "device_id", f"sqrt({squared_error}) AS score")
