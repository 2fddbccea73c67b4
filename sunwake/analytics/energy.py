"""Energy reports: daily energy balance, battery cell group balance and solar string yield."""

from pyspark.sql import DataFrame

from sunwake.functions.sql import all_finite, array, finite_or_null, named
from sunwake.functions.times import DAY_MS, HOUR_MS, floor_to
from sunwake.layout import CELL_VOLTAGES, LOGGING_GAP_MS
from sunwake.operators.blocks import assign_overlapping_blocks, block_window_sql
from sunwake.operators.readings import (
    select_keyed,
    get_record_readings,
    select_timestamped,
)

SOLAR_STRINGS = (1, 2, 3)


def daily_energy(records: DataFrame) -> DataFrame:
    """Compute watt-hours per device and day, holding power constant until the next reading and skipping logging gaps."""

    def watt_hours(power: str) -> str:
        return f"nvl(sum(double({power}) * lasts_ms), 0) / {HOUR_MS}"

    readings = get_record_readings(
        records, "mppt_power_out", "motor_power", "pack_power"
    )
    interval_ms = f"lead(offset_ms) {block_window_sql()} - offset_ms"
    return (
        assign_overlapping_blocks(readings, ahead_ms=LOGGING_GAP_MS)
        .selectExpr(
            "*", f"if({interval_ms} <= {LOGGING_GAP_MS}, {interval_ms}, 0) AS lasts_ms"
        )
        .where("own")
        .groupBy("device_id", *named(day_ms=floor_to("timestamp", DAY_MS)))
        .agg(
            *named(
                logged_ms="sum(lasts_ms)",
                solar_wh=watt_hours(finite_or_null("mppt_power_out")),
                drive_wh=watt_hours(f"greatest({finite_or_null('motor_power')}, 0)"),
                regen_wh=watt_hours(f"greatest(-{finite_or_null('motor_power')}, 0)"),
                pack_wh=watt_hours(finite_or_null("pack_power")),
            )
        )
    )


def cell_group_balance(records: DataFrame) -> DataFrame:
    """Compute each cell group's shortfall from the pack's highest voltage, using records with all voltages finite."""
    return (
        select_keyed(
            records.where(all_finite(CELL_VOLTAGES)), f"{array(CELL_VOLTAGES)} AS volts"
        )
        .selectExpr(
            "*",
            "double(array_max(volts)) AS highest",
            "array_position(volts, array_min(volts)) AS weakest",
        )
        .selectExpr(
            "device_id",
            "highest",
            "weakest",
            "posexplode_outer(volts) AS (slot, voltage)",
        )
        .groupBy("device_id", *named(cell_group="slot + 1"))
        .agg(
            *named(
                records="count(*)",
                min_voltage="min(voltage)",
                mean_shortfall="avg(highest - voltage)",
                max_shortfall="max(highest - voltage)",
                times_lowest="count_if(weakest = slot + 1)",
            )
        )
    )


def solar_string_yield(records: DataFrame) -> DataFrame:
    """Compute each solar string's power and share per device and day, using records with all string inputs finite."""
    input_pairs = [
        (f"string{string_no}_v_in", f"string{string_no}_i_in")
        for string_no in SOLAR_STRINGS
    ]
    power_exprs = [f"double({voltage}) * {current}" for voltage, current in input_pairs]
    string_stats = array(
        f"struct({string_no} AS string_no, count(*) AS records, avg({power}) AS mean_watts, max({power}) AS peak_watts)"
        for string_no, power in zip(SOLAR_STRINGS, power_exprs)
    )
    columns = [column for pair in input_pairs for column in pair]
    return (
        select_timestamped(records.where(all_finite(columns)), *columns)
        .groupBy("device_id", *named(day_ms=floor_to("timestamp", DAY_MS)))
        .agg(
            *named(
                strings=string_stats,
                array_watts=" + ".join(f"avg({power})" for power in power_exprs),
            )
        )
        .selectExpr("device_id", "day_ms", "array_watts", "inline(strings)")
        .selectExpr(
            "* EXCEPT (array_watts)",
            "try_divide(mean_watts, array_watts) AS power_share",
        )
    )
