"""Reports on drive sessions, laps, consumption by speed and controller states. All use deduplicated readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.functions.sql import finite_or_null, is_finite, named
from sunwake.functions.times import HOUR_MS, floor_div
from sunwake.layout import DRIVE_PAUSE_MS, LOGGING_GAP_MS
from sunwake.operators.blocks import with_previous_reading
from sunwake.operators.joins import join_lookup
from sunwake.operators.measures import (
    ROWS,
    Measure,
    build_aggregates,
    build_merge_aggregates,
    with_group_totals,
)
from sunwake.operators.readings import (
    get_history_readings,
    series_by_timestamp,
    get_record_readings,
)
from sunwake.operators.series import (
    POSITION_SCAN,
    Series,
    following,
    latest,
    previous,
    sum_before,
)
from sunwake.sources.scratch import checkpoint_rows

SPEED_BAND_WIDTH_MPH = 5
# Speeds below this range indicate manoeuvring; speeds above it indicate a sensor error.
IS_MOVING = "speed >= 5 AND speed < 100"

_IS_SAME_DRIVE = f"try_subtract(timestamp, before.timestamp) <= {DRIVE_PAUSE_MS}"
_LAP_START_MS = (
    f"if(before.lap_count = lap_count AND {_IS_SAME_DRIVE}, null, timestamp)"
)
_COMPLETES_LAP = f"after.lap_count = lap_count + 1L AND try_subtract(after.timestamp, timestamp) <= {DRIVE_PAUSE_MS}"
_LAP_DURATION_MS = f"max(if({_COMPLETES_LAP}, after.timestamp - start_ms, null))"


def drive_sessions(history: DataFrame) -> DataFrame:
    """Sessionize each device's readings into numbered drives with logging gaps, trapezoidal distance and charge used.

    Readings are pre-aggregated into time blocks as long as the session timeout, so no block can span two drives.
    The window that numbers the drives therefore sees at most 288 rows per device and day, regardless of data volume.
    """
    readings = get_history_readings(history, "speed", "soc").selectExpr(
        "device_id",
        "timestamp",
        f"{finite_or_null('speed')} AS speed",
        f"{finite_or_null('soc')} AS soc",
    )
    measures = {
        "start_ms": Measure("min", "timestamp"),
        "end_ms": Measure("max", "timestamp"),
        "readings": ROWS,
        "gaps": ROWS.where("step_ms IS NULL"),
        "miles": Measure(
            "sum", f"nvl((double(speed) + previous_speed) / 2 * step_ms / {HOUR_MS}, 0)"
        ),
        "max_speed": Measure("max", "speed"),
    }
    soc_ms = "if(soc IS NULL, null, timestamp)"
    soc_block = "if(first_soc IS NULL, null, block)"
    blocks = (
        with_previous_reading(readings, LOGGING_GAP_MS, "speed")
        .groupBy("device_id", *named(block=floor_div("timestamp", DRIVE_PAUSE_MS)))
        .agg(
            *build_aggregates(measures),
            *named(
                first_soc=f"min_by(soc, {soc_ms})", last_soc=f"max_by(soc, {soc_ms})"
            ),
        )
    )
    device_window = "OVER (PARTITION BY device_id ORDER BY block)"
    is_new_drive = f"if(try_subtract(start_ms, lag(end_ms) {device_window}) <= {DRIVE_PAUSE_MS}, 0, 1)"
    soc_used = f"double(min_by(first_soc, {soc_block})) - max_by(last_soc, {soc_block})"
    return (
        blocks.selectExpr("*", f"{is_new_drive} AS opens")
        .selectExpr("*", f"sum(opens) {device_window} AS drive_no")
        .groupBy("device_id", "drive_no")
        .agg(*build_merge_aggregates(measures), *named(soc_used=soc_used))
        # The first reading of a drive also has a null step_ms, but should not count as a gap.
        .withColumn("gaps", F.col("gaps") - 1)
    )


def lap_summary(records: DataFrame) -> DataFrame:
    """Summarize completed laps and rank them by lap time per device. A lap completes when the counter rises by one."""
    lap_readings = get_record_readings(
        records, "lap_count", "speed", "pack_power"
    ).where("lap_count IS NOT NULL")
    series, readings = series_by_timestamp(records).staged(lap_readings)
    counter_struct = "struct(timestamp, lap_count)"
    with_neighbours = series.scan(
        readings, before=previous(counter_struct), after=following(counter_struct)
    )
    laps = checkpoint_rows(
        series.scan(with_neighbours, start_ms=latest(_LAP_START_MS))
        .groupBy("device_id", "start_ms", "lap_count")
        .agg(
            *named(
                lap_ms=_LAP_DURATION_MS,
                mean_speed=f"avg({finite_or_null('speed')})",
                mean_pack_power=f"avg({finite_or_null('pack_power')})",
            )
        )
        .where("lap_ms IS NOT NULL")
    )
    lap_time_series = Series.measure(laps, ["device_id"], ["lap_ms", "start_ms"])
    numbered = lap_time_series.scan(
        laps, ahead=POSITION_SCAN, next_best_ms=previous("lap_ms")
    )
    ranked = lap_time_series.scan(
        numbered, lap_rank=latest("if(lap_ms = next_best_ms, null, ahead + 1)")
    )
    return ranked.select(*laps.columns, "lap_rank")


def lap_traces(records: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute split times at every ``step_pct`` of each completed lap's distance, alongside the drive's fastest lap.

    Distance is speed integrated with the trapezoidal rule. Laps with zero distance are excluded.
    """
    is_valid = "lap_count IS NOT NULL AND speed >= 0 AND speed <= 100"
    reading_struct = "struct(timestamp, lap_count, speed)"
    series, readings = series_by_timestamp(records).staged(
        get_record_readings(records, "lap_count", "speed").where(is_valid)
    )
    with_neighbours = series.scan(
        readings, before=previous(reading_struct), after=following(reading_struct)
    )
    start_scans = {
        "start_ms": latest(_LAP_START_MS),
        "drive_ms": latest(f"if({_IS_SAME_DRIVE}, null, timestamp)"),
    }
    mean_speed = "(double(speed) + after.speed) / 2"
    segments = series.scan(with_neighbours, **start_scans).selectExpr(
        "* EXCEPT (before)",
        f"{mean_speed} AS pace",
        f"{mean_speed} * try_subtract(after.timestamp, timestamp) AS step",
    )
    segments = checkpoint_rows(
        series.per("start_ms").scan(segments, covered=sum_before("step"))
    )
    laps = segments.groupBy("device_id", "start_ms").agg(
        *named(lap_ms=_LAP_DURATION_MS, distance="max(covered + step)")
    )
    # Explode only the split points near each segment, so a lap's row count stays close to its segment count.
    pct_bounds = (
        f"int({bound} / distance * 100 / {step_pct}) * {step_pct}"
        for bound in ("covered", "(covered + step)")
    )
    target_distance = "distance * distance_pct / 100"
    splits = (
        join_lookup(
            segments,
            laps.where("lap_ms IS NOT NULL AND distance > 0"),
            ["device_id", "start_ms"],
            "inner",
        )
        .selectExpr(
            "*",
            f"explode(sequence({', '.join(pct_bounds)} + {step_pct}, {step_pct})) AS distance_pct",
        )
        .where(
            f"distance_pct BETWEEN 1 AND 99 AND step > 0 AND covered + step >= {target_distance}"
        )
        .groupBy("device_id", "drive_ms", "start_ms", "lap_ms", "distance_pct")
        .agg(
            *named(
                elapsed_ms=f"min_by(timestamp - start_ms + ({target_distance} - covered) / pace, timestamp)"
            )
        )
    )
    best_lap_measures = {"best": Measure("min", "struct(lap_ms, start_ms, elapsed_ms)")}
    with_best_lap = with_group_totals(
        checkpoint_rows(splits),
        ["device_id", "drive_ms", "distance_pct"],
        ["start_ms"],
        best_lap_measures,
    )
    best_lap_columns = (
        "best.start_ms AS best_start_ms",
        "best.elapsed_ms AS best_elapsed_ms",
    )
    return with_best_lap.selectExpr(
        "device_id", "start_ms", "distance_pct", "elapsed_ms", *best_lap_columns
    )


def speed_band_efficiency(history: DataFrame) -> DataFrame:
    """Compute watt-hours per mile by device and speed band, alongside the fleet-wide value for each band."""
    device_bands = checkpoint_rows(
        get_history_readings(history, "speed", "motor_power")
        .where(f"{IS_MOVING} AND {is_finite('motor_power')}")
        .groupBy(
            "device_id",
            *named(
                band_mph=f"int(int(speed) div {SPEED_BAND_WIDTH_MPH} * {SPEED_BAND_WIDTH_MPH})"
            ),
        )
        .agg(*named(readings="count(*)", watts="sum(motor_power)", mph="sum(speed)"))
    )
    fleet_bands = device_bands.groupBy("band_mph").agg(
        *named(fleet_wh_per_mile="sum(watts) / sum(mph)")
    )
    # Safe to broadcast: the speed filter allows at most 19 bands.
    return device_bands.join(F.broadcast(fleet_bands), "band_mph").selectExpr(
        "device_id",
        "band_mph",
        "readings",
        "watts / mph AS wh_per_mile",
        "fleet_wh_per_mile",
    )


def controller_transitions(records: DataFrame) -> DataFrame:
    """Compute the count and probability of each motor controller state transition, including self-transitions."""
    states = get_record_readings(records, "mcc_state").where("mcc_state IS NOT NULL")
    return (
        with_previous_reading(states, LOGGING_GAP_MS, "mcc_state")
        .where("step_ms IS NOT NULL")
        .groupBy(*named(from_state="previous_mcc_state", to_state="mcc_state"))
        .agg(
            *named(
                transitions="count(*)",
                devices="count(DISTINCT device_id)",
                total_ms="sum(step_ms)",
            )
        )
        .selectExpr(
            "*",
            "transitions / sum(transitions) OVER (PARTITION BY from_state) AS probability",
        )
    )
