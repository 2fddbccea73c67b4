"""Time series for charts: rollups, resampling, rolling averages and smoothing. All operate on history readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunwake.functions.sql import is_finite, literal, named, quoted
from sunwake.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_div,
    floor_to,
)
from sunwake.layout import LOGGING_GAP_MS
from sunwake.operators.blocks import (
    assign_overlapping_blocks,
    block_window_sql,
    with_trailing_measures,
)
from sunwake.operators.measures import (
    ROWS,
    Measure,
    mean,
    mean_measures,
    build_aggregates,
    build_merge_aggregates,
)
from sunwake.operators.readings import get_history_readings
from sunwake.operators.series import CUMULATIVE_FRAME

GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}
CONTINUOUS_SIGNALS = (
    "speed",
    "soc",
    "pack_voltage",
    "pack_current",
    "pack_power",
    "motor_power",
)

_SPEED_AND_POWER_MEASURES = {
    "readings": ROWS,
    **mean_measures("speed"),
    "max_speed": Measure.of_finite("max", "speed"),
    **mean_measures("pack_power"),
    "min_pack_power": Measure.of_finite("min", "pack_power"),
    "max_pack_power": Measure.of_finite("max", "pack_power"),
}

# Smoothing block length, in time constants. Small enough that exp() of half of it does not overflow a double.
_TIME_CONSTANTS_PER_BLOCK = 900


def rollups(history: DataFrame) -> DataFrame:
    """Aggregate speed, power and state of charge per device by minute, hour and day.

    Hourly and daily rollups are merged from the per-minute aggregates.
    """
    soc_ms = f"if({is_finite('soc')}, timestamp, null)"
    minute_aggregates = (
        get_history_readings(history, "speed", "pack_power", "soc")
        .groupBy("device_id", *named(minute_ms=floor_to("timestamp", MINUTE_MS)))
        .agg(
            *build_aggregates(_SPEED_AND_POWER_MEASURES),
            *named(
                first_soc=f"min_by(soc, {soc_ms})", last_soc=f"max_by(soc, {soc_ms})"
            ),
        )
    )
    soc_minute = "if(first_soc IS NULL, null, minute_ms)"
    return (
        minute_aggregates.selectExpr(
            "*", f"posexplode({literal(list(GRAINS.values()))}) AS (level, grain_ms)"
        )
        .groupBy(
            "level", "device_id", *named(bucket_ms=floor_to("minute_ms", "grain_ms"))
        )
        .agg(
            *build_merge_aggregates(_SPEED_AND_POWER_MEASURES),
            *named(
                first_soc=f"min_by(first_soc, {soc_minute})",
                last_soc=f"max_by(last_soc, {soc_minute})",
            ),
        )
        .selectExpr(
            f"{literal(list(GRAINS))}[level] AS grain",
            "device_id",
            "bucket_ms",
            "readings",
            mean("speed"),
            "max_speed",
            "min_pack_power",
            mean("pack_power"),
            "max_pack_power",
            "first_soc",
            "last_soc",
        )
    )


def rolling_power(history: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Compute each reading's mean speed and mean and peak power over a trailing window of ``window_ms``."""
    return with_trailing_measures(
        get_history_readings(history, "speed", "pack_power"),
        window_ms,
        _SPEED_AND_POWER_MEASURES,
    ).selectExpr(
        "id",
        "device_id",
        "timestamp",
        "readings",
        mean("speed"),
        mean("pack_power"),
        "max_pack_power",
    )


def resample(
    history: DataFrame,
    signals: Sequence[str] = CONTINUOUS_SIGNALS,
    step_ms: int = SECOND_MS,
    max_gap_ms: int = LOGGING_GAP_MS,
) -> DataFrame:
    """Resample signals onto a regular grid, interpolating linearly between values at most ``max_gap_ms`` apart.

    Each reading generates the grid points from its own timestamp up to, but excluding, the next reading's,
    so there are no duplicate points.
    """
    neighbour_exprs, value_exprs = [], []
    for index, signal in enumerate(map(quoted, signals)):
        point = f"if({is_finite(signal)}, struct(offset_ms AS at, double({signal}) AS value), null)"
        prev_col = f"before{index}"
        next_col = f"after{index}"
        neighbour_exprs += [
            f"last({point}, true) {block_window_sql(CUMULATIVE_FRAME)} AS {prev_col}",
            f"lead({point}) IGNORE NULLS {block_window_sql()} AS {next_col}",
        ]
        interpolated = f"{prev_col}.value + ({next_col}.value - {prev_col}.value) * ((offset_ms + wait_ms - {prev_col}.at) / ({next_col}.at - {prev_col}.at))"
        value_exprs.append(
            f"CASE WHEN {prev_col}.at = offset_ms + wait_ms THEN {prev_col}.value "
            f"WHEN {next_col}.at - {prev_col}.at <= {max_gap_ms} THEN {interpolated} END AS {signal}"
        )
    gap_to_next = f"lead(offset_ms) {block_window_sql()} - offset_ms"
    return (
        assign_overlapping_blocks(
            get_history_readings(history, *signals),
            back_ms=max_gap_ms,
            ahead_ms=max_gap_ms,
        )
        .selectExpr(
            "device_id",
            "timestamp",
            "offset_ms",
            "own",
            f"pmod(-(timestamp % {step_ms}), {step_ms}) AS first_wait_ms",
            f"if({gap_to_next} <= {max_gap_ms}, {gap_to_next} - 1, 0) AS last_wait_ms",
            *neighbour_exprs,
        )
        .where("own AND first_wait_ms <= last_wait_ms")
        .selectExpr(
            "*", f"explode(sequence(first_wait_ms, last_wait_ms, {step_ms})) AS wait_ms"
        )
        .selectExpr("device_id", "timestamp + wait_ms AS second_ms", *value_exprs)
        .dropna(how="all", subset=list(signals))
    )


def smooth(
    history: DataFrame,
    signal: str = "pack_voltage",
    time_constant_ms: int = 10 * SECOND_MS,
) -> DataFrame:
    """Compute an exponential moving average over irregularly spaced readings, as the ``smoothed`` column.

    Within each time block, the recurrence is unrolled into a cumulative sum of weighted, exponentially decaying
    values. Each block's initial level is computed from per-block summaries of the device's full history, then
    decayed and added to that sum.
    """
    block_ms = _TIME_CONSTANTS_PER_BLOCK * time_constant_ms
    value = quoted(signal)
    block_expr = f"{floor_div('timestamp', block_ms)} AS block"
    block_window = "PARTITION BY device_id, block ORDER BY timestamp"
    weight = f"nvl(-expm1((lag(timestamp) OVER ({block_window}) - timestamp) / {time_constant_ms}), 0)"
    weighted = (
        get_history_readings(history, signal)
        .where(is_finite(value))
        .selectExpr(
            "*",
            block_expr,
            f"exp((pmod(timestamp, {block_ms}) - {block_ms // 2}) / {time_constant_ms}) AS growth",
        )
        .selectExpr("*", f"{weight} AS weight")
    )
    weighted_sum = f"sum(weight * {value} * growth)"
    summaries = weighted.groupBy("device_id", "block").agg(
        *named(first_ms="min(timestamp)", last_ms="max(timestamp)"),
        *named(
            first_value=f"min_by({value}, timestamp)",
            added=f"{weighted_sum} / max(growth)",
        ),
    )
    block_counts = (
        history.selectExpr("device_id", block_expr)
        .distinct()
        .groupBy("device_id")
        .count()
    )
    levels = _compute_block_initial_levels(
        summaries,
        time_constant_ms,
        block_counts.selectExpr("nvl(max(count), 1)").first()[0],
    )
    decayed_level = f"level * exp((first_ms - timestamp) / {time_constant_ms})"
    return (
        weighted.selectExpr(
            "*",
            f"{weighted_sum} OVER ({block_window} {CUMULATIVE_FRAME}) / growth AS added",
        )
        .join(levels, ["device_id", "block"])
        .selectExpr(
            "id", "device_id", "timestamp", f"added + {decayed_level} AS smoothed"
        )
    )


def _compute_block_initial_levels(
    summaries: DataFrame, time_constant_ms: int, max_blocks: int
) -> DataFrame:
    """Compute each block's first smoothed value, as the ``level`` column.

    Each level is an affine function of the previous block's level. A prefix scan composes these functions,
    doubling the lag at each step, so it needs a logarithmic number of window passes and only one shuffle.
    """
    device_window = "OVER (PARTITION BY device_id ORDER BY block)"

    def decay_since(timestamp_col: str) -> str:
        return f"nvl(exp(try_subtract(lag({timestamp_col}) {device_window}, first_ms) / {time_constant_ms}), 0)"

    block_columns = ("device_id", "block", "first_ms")
    levels = summaries.selectExpr("*", f"{decay_since('last_ms')} AS kept").selectExpr(
        *block_columns,
        f"kept * lag(added, 1, 0) {device_window} + (1 - kept) * first_value AS level",
        f"{decay_since('first_ms')} AS decay",
    )
    for lag_offset in (2**step for step in range((max_blocks - 1).bit_length())):
        levels = levels.selectExpr(
            *block_columns,
            f"level + decay * lag(level, {lag_offset}, 0) {device_window} AS level",
            f"decay * lag(decay, {lag_offset}, 0) {device_window} AS decay",
        )
    return levels
