"""Sensor diagnostics: stuck values, spikes and pairwise signal correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunwake.catalog import Catalog
from sunwake.functions.signals import signal_name_at
from sunwake.functions.sql import array, finite_or_null, is_finite, literal, named
from sunwake.layout import empty_dataframe
from sunwake.operators.moments import compute_pairwise_moments
from sunwake.operators.readings import (
    get_history_readings,
    series_by_timestamp,
    get_record_readings,
)
from sunwake.operators.series import latest, previous, sum_before

SPIKE_SIGNALS = ("speed", "soc", "pack_voltage", "pack_current")

_STUCK_RUN_SCHEMA = "device_id string, signal_name string, start_ms bigint, end_ms bigint, readings bigint, stuck_value float"


def stuck_sensors(
    records: DataFrame, catalog: Catalog, min_readings: int = 20, unit: str = "degC"
) -> DataFrame:
    """Find runs of at least ``min_readings`` identical values in the signals with the given unit.

    Runs are tracked for all signals at once in wide format. After unpivoting, only readings whose run has
    already reached ``min_readings`` are kept for aggregation.
    """
    signals = [
        signal for signal in catalog if signal.unit == unit and not signal.is_flag
    ]
    if not signals:
        return empty_dataframe(records.sparkSession, _STUCK_RUN_SCHEMA)
    context_exprs = {}
    run_start_exprs = {}
    stack_args = []
    for index, signal in enumerate(signals):
        value = finite_or_null(signal.sql)
        prev_col = f"before{index}"
        count_col = f"count{index}"
        start_col = f"start{index}"
        context_exprs[prev_col] = previous(value)
        context_exprs[count_col] = sum_before(f"int({is_finite(signal.sql)})")
        is_run_start = f"{is_finite(signal.sql)} AND NOT {signal.sql} <=> {prev_col}"
        run_start_exprs[f"{start_col}_ms"] = latest(
            f"if({is_run_start}, timestamp, null)"
        )
        run_start_exprs[start_col] = latest(f"if({is_run_start}, {count_col}, null)")
        stack_args.append(
            f"{index}, {start_col}_ms, {count_col} - {start_col} + 1, float({value})"
        )
    columns = [signal.column for signal in signals]
    series, readings = series_by_timestamp(records).staged(
        get_record_readings(records, *columns)
    )
    return (
        series.scan(series.scan(readings, **context_exprs), **run_start_exprs)
        .selectExpr(
            "device_id",
            "timestamp",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (slot, start_ms, n, value)",
        )
        .where(f"n >= {min_readings} AND value IS NOT NULL")
        .groupBy("device_id", *named(signal_name=signal_name_at(signals)), "start_ms")
        .agg(
            *named(end_ms="max(timestamp)", readings="max(n)", stuck_value="max(value)")
        )
    )


def sensor_spikes(
    history: DataFrame,
    catalog: Catalog,
    names: Sequence[str] = SPIKE_SIGNALS,
    window_radius: int = 3,
) -> DataFrame:
    """Find readings that deviate from the centred rolling median by more than half the signal's nominal range."""
    signals = catalog.pick(names)
    series = series_by_timestamp(history)
    readings = series.sliced(
        get_history_readings(history, *(signal.column for signal in signals))
    )
    unpivot_expr = (
        f"posexplode({array(signal.sql for signal in signals)}) AS (slot, spike_value)"
    )
    unpivoted = readings.repartition(*series.partition).selectExpr(
        *series.partition, "id", "timestamp", unpivot_expr
    )
    thresholds = literal([signal.nominal_span / 2 for signal in signals])
    return (
        series.per("slot")
        .neighbourhoods(
            unpivoted.where(is_finite("spike_value")), "spike_value", window_radius
        )
        .selectExpr("*", f"get(sort_array(around), {window_radius}) AS local_median")
        .where(f"abs(double(spike_value) - double(local_median)) > {thresholds}[slot]")
        .selectExpr(
            "id",
            f"{signal_name_at(signals)} AS signal_name",
            "device_id",
            "timestamp",
            "spike_value",
            "local_median",
        )
    )


def signal_correlations(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the Pearson correlation of each pair of analogue signals, over the records where both are finite."""
    signals = catalog.analogue
    signal_pairs = records.sparkSession.range(
        1, max(len(signals), 1), numPartitions=1
    ).selectExpr("explode(sequence(0, id - 1)) AS a", "id AS b")
    correlation = (
        "greatest(-1D, least(1D, products / (sqrt(squares_a) * sqrt(squares_b))))"
    )
    moments = compute_pairwise_moments(records, [signal.column for signal in signals])
    return signal_pairs.join(moments, ["a", "b"], "left").selectExpr(
        f"{signal_name_at(signals, 'a')} AS signal_a",
        f"{signal_name_at(signals, 'b')} AS signal_b",
        "nvl(n, 0) AS records",
        f"if(squares_a > 0 AND squares_b > 0, {correlation}, null) AS correlation",
    )
