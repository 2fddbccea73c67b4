"""Alerts for signals that leave their nominal range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sunwake.catalog import Catalog, Signal
from sunwake.functions.signals import (
    above_range,
    as_doubles,
    below_range,
    has_value,
    signal_name_at,
)
from sunwake.functions.sql import named
from sunwake.layout import empty_dataframe
from sunwake.operators.flags import detect_flag_changes, extract_flag_events, pack_flags
from sunwake.operators.readings import series_by_arrival, select_keyed
from sunwake.sources.store import Store
from sunwake.streaming.runs import Run

_ALERT_KEY_COLUMNS = ["device_id", "signal_name"]


def watch_ranges(
    records: DataFrame, run: Run, store: Store, catalog: Catalog
) -> StreamingQuery:
    """Append to ``range_alerts`` when a signal leaves or re-enters its range. Track active alerts in ``open_alerts``."""
    alerts_table = store.table("range_alerts")
    open_alerts_table = store.table("open_alerts")
    signals = [signal for signal in catalog if signal.has_range]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        open_alerts_df = (
            open_alerts_table.read()
            if open_alerts_table.exists()
            else _empty_open_alerts(batch_df)
        )
        new_alerts_df = alerts_table.appended(
            range_alerts(batch_df, signals, open_alerts_df), label
        )
        latest_status_df = new_alerts_df.groupBy(*_ALERT_KEY_COLUMNS).agg(
            *named(raised="max_by(alert = 'raised', seq)")
        )
        open_alerts_table.replace(
            open_alerts_df.join(latest_status_df, _ALERT_KEY_COLUMNS, "full")
            .where("nvl(raised, true)")
            .select(*_ALERT_KEY_COLUMNS),
            label,
        )

    return run.start(records, process_batch)


def range_alerts(
    records: DataFrame,
    signals: Sequence[Signal],
    open_alerts_df: DataFrame | None = None,
) -> DataFrame:
    """Return a ``raised`` or ``cleared`` alert each time a signal leaves or re-enters its range, evaluated in ``seq`` order.

    Signals start in range unless they are listed in ``open_alerts_df``. Null and NaN values leave the state unchanged.
    """
    open_alerts_df = (
        _empty_open_alerts(records) if open_alerts_df is None else open_alerts_df
    )
    out_of_range_exprs = [
        f"if({has_value(s)}, {below_range(s)} OR {above_range(s)}, null)"
        for s in signals
    ]
    series = series_by_arrival(records)
    events = extract_flag_events(
        series, select_keyed(records, *pack_flags(out_of_range_exprs)), len(signals)
    )
    # Spark estimates an array's size as one element, so without the hint it would broadcast the whole batch's readings.
    readings_df = records.selectExpr("seq", f"{as_doubles(signals)} AS readings").hint(
        "merge"
    )
    return (
        detect_flag_changes(series, events)
        .selectExpr("*", f"{signal_name_at(signals)} AS signal_name")
        .join(
            open_alerts_df.selectExpr(*_ALERT_KEY_COLUMNS, "true AS was_open"),
            _ALERT_KEY_COLUMNS,
            "left",
        )
        .where("flag != coalesce(was, was_open, false)")
        # Only the few alert rows need a value, so join the readings last to keep them out of the window's shuffle.
        .join(readings_df, "seq")
        .selectExpr(
            "*",
            "if(flag, 'raised', 'cleared') AS alert",
            "readings[slot] AS signal_value",
        )
        .select("seq", "signal_name", "device_id", "alert", "signal_value")
    )


def _empty_open_alerts(records: DataFrame) -> DataFrame:
    return empty_dataframe(records.sparkSession, "device_id string, signal_name string")
