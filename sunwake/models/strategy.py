"""Race strategy: each vehicle's target power and achievable distance for the rest of the stage.

The power budget is the charge above a reserve, spread evenly over the remaining hours, plus solar input.
A constant speed maximises distance for a fixed amount of energy, because drag power grows with the cube of speed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from sunwake.analytics.driving import IS_MOVING
from sunwake.functions.sql import is_finite, literal, named
from sunwake.functions.times import DAY_MS, floor_div
from sunwake.operators.readings import get_history_readings, select_keyed
from sunwake.sources.scratch import checkpoint_rows

METRES_PER_MILE = 1_609.344

_MIN_READINGS = 30

# The sums of these terms are sufficient statistics for fitting power = rolling * speed + drag * speed**3.
_REGRESSION_TERMS = {
    "readings": "1",
    "v2": "power(speed, 2)",
    "v4": "power(speed, 4)",
    "v6": "power(speed, 6)",
    "pv": "double(motor_power) * speed",
    "pv3": "motor_power * power(speed, 3)",
}
_ROLLING_COEFFICIENT_SQL = "try_divide(pv * v6 - pv3 * v4, v2 * v6 - v4 * v4)"
_DRAG_COEFFICIENT_SQL = "try_divide(pv3 * v2 - pv * v4, v2 * v6 - v4 * v4)"
# Both coefficients must be non-negative. If either is not, or speed is constant, use the better single-term fit.
_POWER_CURVE_SQL = f"""CASE
    WHEN NOT nvl(readings >= {_MIN_READINGS} AND pv > 0, false) THEN null
    WHEN v4 * v4 < 0.9999 * v2 * v6 AND {_ROLLING_COEFFICIENT_SQL} > 0 AND {_DRAG_COEFFICIENT_SQL} > 0 THEN array({_ROLLING_COEFFICIENT_SQL}, {_DRAG_COEFFICIENT_SQL})
    WHEN pv3 > 0 AND pv3 * pv3 / v6 > 1.0001 * pv * pv / v2 THEN array(0D, pv3 / v6)
    ELSE array(pv / v2, 0D)
END"""


class SensorBounds(NamedTuple):
    """Inclusive valid ranges for sensor readings. Out-of-range values are treated as sensor faults and ignored."""

    amp_hours: tuple[float, float] = (1, 1_000)
    volts: tuple[float, float] = (1, 1_000)
    solar_watts: tuple[float, float] = (0, 5_000)


SOLAR_CAR_BOUNDS = SensorBounds()


def compute_race_targets(
    records: DataFrame,
    history: DataFrame,
    hours: float = 4,
    reserve_soc: float = 20,
    max_mph: float = 65,
    plausible: SensorBounds = SOLAR_CAR_BOUNDS,
) -> DataFrame:
    """Compute ``optimized_target_power`` (kW) and ``maximum_distance_traveled`` (m) per vehicle with a valid SOC.

    SOC and capacity are the latest reported values, voltage and solar power are means over the latest day with data,
    and the power curve is fitted to the vehicle's history. Missing inputs fall back to fleet-wide values, and
    ``own_curve`` is true if the vehicle has its own power curve. Readings outside the ``plausible`` bounds are ignored.
    """
    if hours <= 0:
        raise ValueError(f"the hours left must be positive, not {hours}")
    supply = checkpoint_rows(_summarize_energy_supply(records, plausible))
    regression_sums = checkpoint_rows(_aggregate_consumption(history))
    fleet_means = supply.selectExpr(
        *(f"avg({name}) AS {name}" for name in ("amp_hours", "volts", "solar_watts"))
    ).first()
    fleet_curve = (
        regression_sums.selectExpr(
            *(f"sum({name}) AS {name}" for name in _REGRESSION_TERMS)
        )
        .selectExpr(_POWER_CURVE_SQL)
        .first()[0]
    )
    imputed = {
        name: f"coalesce({name}, {literal(value)}, 0D)"
        for name, value in fleet_means.asDict().items()
    }
    usable_fraction = f"greatest(double(soc) - {literal(float(reserve_soc))}, 0) / 100"
    # The unique real root of rolling * v + drag * v**3 = budget.
    sustainable_mph = """CASE
        WHEN drag = 0 THEN budget / rolling
        WHEN rolling = 0 THEN cbrt(budget / drag)
        ELSE 2 * sqrt(rolling / drag / 3) * sinh(asinh(1.5 * budget / rolling * sqrt(3 * drag / rolling)) / 3)
    END"""
    return (
        supply.join(
            regression_sums.selectExpr("device_id", f"{_POWER_CURVE_SQL} AS curve"),
            "device_id",
            "left",
        )
        .selectExpr(
            "device_id",
            "soc",
            f"{usable_fraction} * {imputed['amp_hours']} * {imputed['volts']} AS usable_wh",
            f"{imputed['solar_watts']} AS solar_watts",
            "curve IS NOT NULL AS own_curve",
            f"nvl(curve, {literal(fleet_curve)})[0] AS rolling",
            f"nvl(curve, {literal(fleet_curve)})[1] AS drag",
        )
        .selectExpr("*", f"usable_wh / {literal(float(hours))} + solar_watts AS budget")
        .selectExpr(
            "*",
            f"if(drag IS NULL, null, least({sustainable_mph}, {literal(float(max_mph))})) AS cruise_mph",
        )
        .selectExpr(
            "* EXCEPT (rolling, drag, budget)",
            "nvl(rolling * cruise_mph + drag * power(cruise_mph, 3), budget) / 1000 AS optimized_target_power",
            f"cruise_mph * {literal(hours * METRES_PER_MILE)} AS maximum_distance_traveled",
        )
    )


def _summarize_energy_supply(records: DataFrame, bounds: SensorBounds) -> DataFrame:
    """Return ``soc``, ``amp_hours``, ``volts`` and ``solar_watts`` for each device with a valid SOC."""

    def null_if_out_of_range(signal: str, low: float, high: float) -> str:
        return f"if({signal} >= {literal(low)} AND {signal} <= {literal(high)}, {signal}, null)"

    def last_non_null(name: str, order_by: str) -> str:
        return f"max_by({name}, if({name} IS NULL, null, {order_by}))"

    capacities = ", ".join(
        null_if_out_of_range(name, *bounds.amp_hours)
        for name in ("adaptive_total_capacity", "pack_amphours")
    )
    daily_stats = (
        select_keyed(
            records,
            f"{floor_div('unix_millis(received_at)', DAY_MS)} AS day",
            f"{null_if_out_of_range('soc', 0, 100)} AS soc",
            f"nvl({capacities}) AS amp_hours",
            f"{null_if_out_of_range('pack_voltage', *bounds.volts)} AS volts",
            f"{null_if_out_of_range('mppt_power_out', *bounds.solar_watts)} AS solar_watts",
        )
        .groupBy("device_id", "day")
        .agg(
            *named(
                soc=last_non_null("soc", "seq"),
                amp_hours=last_non_null("amp_hours", "seq"),
            ),
            *named(volts="avg(volts)", solar_watts="avg(solar_watts)"),
        )
    )
    last_known = {
        name: last_non_null(name, "day")
        for name in ("soc", "amp_hours", "volts", "solar_watts")
    }
    return (
        daily_stats.groupBy("device_id")
        .agg(*named(**last_known))
        .where("soc IS NOT NULL")
    )


def _aggregate_consumption(history: DataFrame) -> DataFrame:
    moving_readings = get_history_readings(history, "speed", "motor_power").where(
        f"{IS_MOVING} AND {is_finite('motor_power')}"
    )
    return moving_readings.groupBy("device_id").agg(
        *named(**{name: f"sum({term})" for name, term in _REGRESSION_TERMS.items()})
    )
