"""Streaming per-vehicle statistics over sliding event-time windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunwake.functions.sql import finite_or_null, named
from sunwake.functions.times import MINUTE_MS, SECOND_MS
from sunwake.operators.readings import select_keyed
from sunwake.sources.store import Store
from sunwake.streaming.runs import LiveTable, Run

SIGNALS = ("speed", "pack_temp", "soc", "pack_power")

# Maximum allowed clock skew between a record's event time and its arrival time, in either direction.
CLOCK_TOLERANCE_MS = 10 * MINUTE_MS

# The reason a record's event time is invalid, or null if it is valid.
INVALID_TIME_REASON_SQL = f"""CASE
    WHEN timestamp IS NULL THEN 'no_timestamp'
    WHEN timestamp < unix_millis(received_at) - {CLOCK_TOLERANCE_MS} THEN 'too_old'
    WHEN timestamp > unix_millis(received_at) + {CLOCK_TOLERANCE_MS} THEN 'in_the_future'
END"""

# A valid record lags the maximum event time by at most twice the tolerance, so a longer watermark delay drops none.
_WATERMARK_MS = 2 * CLOCK_TOLERANCE_MS + SECOND_MS


def track_windows(
    records: DataFrame,
    run: Run,
    store: Store,
    length_ms: int = MINUTE_MS,
    slide_ms: int = MINUTE_MS // 2,
) -> StreamingQuery:
    """Aggregate records that arrive in ``received_at`` order, skipping those flagged by `INVALID_TIME_REASON_SQL`."""
    table = LiveTable(store, "windows")
    valid_df = select_keyed(
        records.where(f"{INVALID_TIME_REASON_SQL} IS NULL"),
        "timestamp_millis(timestamp) AS event_time",
        *SIGNALS,
    )
    windows_df = (
        valid_df.withWatermark("event_time", f"{_WATERMARK_MS} milliseconds")
        .groupBy(
            "device_id",
            F.window(
                "event_time", f"{length_ms} milliseconds", f"{slide_ms} milliseconds"
            ),
        )
        .agg(
            *named(
                records="count(*)",
                mean_speed=f"avg({finite_or_null('speed')})",
                max_pack_temp=f"max({finite_or_null('pack_temp')})",
                min_soc=f"min({finite_or_null('soc')})",
                mean_pack_power=f"avg({finite_or_null('pack_power')})",
            )
        )
        .selectExpr(
            "device_id",
            "unix_millis(window.start) AS window_start_ms",
            "* EXCEPT (device_id, window)",
        )
    )
    version_sql = "row_number() OVER (PARTITION BY window_start_ms, device_id ORDER BY records DESC) AS version"

    def process_batch(updated_df: DataFrame, label: str) -> None:
        max_start_ms = updated_df.selectExpr("max(window_start_ms)").first()[0]
        if max_start_ms is None and table.exists():
            return
        latest_df = (
            table.with_open(updated_df)
            .selectExpr("*", version_sql)
            .where("version = 1")
            .drop("version")
        )
        table.advance(
            latest_df,
            f"window_start_ms < {(max_start_ms or 0) - _WATERMARK_MS - length_ms}",
            label,
        )

    return run.start_aggregation(windows_df, process_batch)


def set_aside_untimely(records: DataFrame, run: Run, store: Store) -> StreamingQuery:
    """Quarantine the records that the event-time jobs skip in ``untimely_records``, along with the reason."""
    flagged_df = select_keyed(
        records, "timestamp", "received_at", f"{INVALID_TIME_REASON_SQL} AS reason"
    )
    return run.start(
        flagged_df.where("reason IS NOT NULL"), store.table("untimely_records").append
    )


def read_window_stats(store: Store) -> DataFrame:
    """Return the latest statistics for every non-empty window written by `track_windows`."""
    return LiveTable(store, "windows").read()
