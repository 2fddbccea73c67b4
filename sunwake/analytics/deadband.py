"""Deadband compression of history: keep a value only if it differs enough from the last value kept.

Each decision depends on the previous one, so this cannot be expressed as a window function. High-volume devices
are still processed in parallel, with exact results. First, each time slice computes its outcome for every possible
entry value (the last value kept before the slice). A sequential pass over these summaries then resolves the actual
entry values. Finally, each slice is filtered independently.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from sunwake.analytics.timeseries import CONTINUOUS_SIGNALS
from sunwake.catalog import Catalog
from sunwake.functions.signals import signal_name_at
from sunwake.functions.sql import INFINITY, array, finite_or_null, named, quoted
from sunwake.kernels import deadband
from sunwake.operators.readings import get_history_readings, series_by_timestamp
from sunwake.operators.series import SLICE_COLUMN, Series


def deadband_thinning(
    history: DataFrame,
    catalog: Catalog,
    names: Sequence[str] = CONTINUOUS_SIGNALS,
    bands_per_range: int = 100,
) -> DataFrame:
    """Return one row per retained value. A signal's deadband is its nominal range divided by ``bands_per_range``."""
    signals = catalog.pick(names)
    bands = {signal.column: signal.nominal_span / bands_per_range for signal in signals}
    series = series_by_timestamp(history)
    readings = series.sliced(
        get_history_readings(history, *bands).selectExpr(
            "id",
            "device_id",
            "timestamp",
            *(
                f"float({finite_or_null(signal.sql)}) AS {signal.sql}"
                for signal in signals
            ),
        )
    )
    filtered = (
        _with_entry_values(series, readings, bands)
        .sortWithinPartitions(*series.partition, "timestamp")
        .mapInArrow(
            partial(deadband.mark_kept, bands=bands), readings.drop(SLICE_COLUMN).schema
        )
    )
    return (
        filtered.selectExpr(
            "*",
            f"posexplode({array(signal.sql for signal in signals)}) AS (slot, signal_value)",
        )
        .where("signal_value IS NOT NULL")
        .selectExpr(
            "id",
            f"{signal_name_at(signals)} AS signal_name",
            "device_id",
            "timestamp",
            "signal_value",
        )
    )


def _with_entry_values(
    series: Series, readings: DataFrame, bands: Mapping[str, float]
) -> DataFrame:
    """Add each signal's entry value, the last value kept before the slice, to the first row of every slice."""

    def apply_kernel(
        df: DataFrame, keys: Sequence[str], order_by: str, kernel: Callable, schema: str
    ) -> DataFrame:
        return (
            df.repartition(*keys)
            .sortWithinPartitions(*keys, order_by)
            .mapInArrow(partial(kernel, bands=bands), schema)
        )

    if series.cuts:
        slices = series.cut_rows(readings).withColumnRenamed(SLICE_COLUMN, "part")
        outcomes = apply_kernel(
            slices,
            deadband.SLICE_KEY,
            "timestamp",
            deadband.slice_outcomes,
            deadband.OUTCOME_SCHEMA,
        )
        entries = apply_kernel(
            outcomes,
            ["device_id", "slot"],
            "part",
            deadband.slice_entries,
            deadband.ENTRY_SCHEMA,
        )
        entries_by_slice = entries.groupBy(
            "device_id", *named(**{SLICE_COLUMN: "int(part)"})
        ).agg(*named(entries="map_from_entries(collect_list(struct(slot, entry)))"))
        readings = series.join_slices(readings, entries_by_slice)
    is_first_row = f"row_number() {series.over()} = 1"
    entry_exprs = [
        f"nvl(entries[{slot}], {INFINITY})" if series.cuts else INFINITY
        for slot in range(len(bands))
    ]
    return readings.selectExpr(
        "*",
        *(
            f"if({is_first_row}, {expr}, null) AS {quoted(f'entry_{signal}')}"
            for signal, expr in zip(bands, entry_exprs)
        ),
    ).drop("entries")
