"""Road-load model of motor power demand."""

from pyspark.sql import DataFrame

from sunwake.functions.sql import is_finite
from sunwake.functions.times import SECOND_MS
from sunwake.models.linear import fit_least_squares
from sunwake.operators.blocks import (
    min_gap_frame_sql,
    assign_overlapping_blocks,
    block_window_sql,
)
from sunwake.operators.readings import get_history_readings
from sunwake.sources.scratch import checkpoint_rows

# Rolling resistance, air drag and inertia.
ROAD_LOAD_TERMS = ("speed", "power(speed, 3)", "speed * acceleration")

# Acceleration is measured over about a second regardless of the logging rate, to suppress sensor noise.
_MIN_STEP_MS = 900
_MAX_STEP_MS = 2_000


def predict_power_demand(history: DataFrame, train_before_ms: int) -> DataFrame:
    """Regress motor power on speed and acceleration before ``train_before_ms``, and predict it from then on."""
    is_valid = f"speed >= 0 AND speed <= 100 AND {is_finite('motor_power')}"
    lookback_window = block_window_sql(min_gap_frame_sql(_MIN_STEP_MS))
    examples = checkpoint_rows(
        assign_overlapping_blocks(
            get_history_readings(history, "speed", "motor_power").where(is_valid),
            back_ms=_MAX_STEP_MS,
        )
        .selectExpr(
            "*",
            f"last(speed) {lookback_window} AS old_speed",
            f"offset_ms - last(offset_ms) {lookback_window} AS step_ms",
        )
        .where(f"own AND step_ms <= {_MAX_STEP_MS}")
        .selectExpr(
            "id",
            "speed",
            f"(double(speed) - old_speed) / (step_ms / {SECOND_MS}) AS acceleration",
            "motor_power",
            f"timestamp < {train_before_ms} AS is_training",
        )
    )
    model = fit_least_squares(
        examples.where("is_training"), ROAD_LOAD_TERMS, "motor_power"
    )
    test_df = examples.where("NOT is_training")
    return test_df.selectExpr(
        "id", "acceleration", "motor_power", f"{model.sql} AS predicted_power"
    )
