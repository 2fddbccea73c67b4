"""Streaming sessionization of each vehicle's records into drives.

Spark's session windows emit a session only after it closes, but crews need to see the drive in progress.
Drives are therefore stored in a `LiveTable` and finalized once no on-time record can extend them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sunwake.functions.sql import named
from sunwake.functions.times import floor_div
from sunwake.layout import DRIVE_PAUSE_MS
from sunwake.operators.measures import (
    ROWS,
    Measure,
    build_aggregates,
    build_merge_aggregates,
)
from sunwake.operators.readings import select_keyed
from sunwake.operators.series import PRECEDING_FRAME
from sunwake.sources.scratch import checkpoint_rows
from sunwake.sources.store import Store
from sunwake.streaming.runs import LiveTable, Run
from sunwake.streaming.windows import CLOCK_TOLERANCE_MS, INVALID_TIME_REASON_SQL

SIGNALS = ("bps_fault", "speed", "soc")

_MEASURES = {
    "start_ms": Measure("min", "timestamp"),
    "end_ms": Measure("max", "timestamp"),
    "records": ROWS,
    "fault_records": ROWS.where("bps_fault"),
    "max_speed": Measure.of_finite("max", "speed"),
    "min_soc": Measure.of_finite("min", "soc"),
    "heard_ms": Measure("max", "unix_millis(received_at)"),
}


def track_drives(records: DataFrame, run: Run, store: Store) -> StreamingQuery:
    """Sessionize records that arrive in ``received_at`` order, skipping those flagged by `INVALID_TIME_REASON_SQL`.

    Each batch is pre-aggregated into time buckets as wide as the session gap, so no bucket can span two
    drives. The per-device window therefore processes at most 288 rows per day covered by the batch.
    """
    table = LiveTable(store, "drives")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        segments_df = (
            batch_df.groupBy(
                "device_id", *named(stretch=floor_div("timestamp", DRIVE_PAUSE_MS))
            )
            .agg(*build_aggregates(_MEASURES))
            .drop("stretch")
        )
        drives_df = checkpoint_rows(_merge_segments(table.with_open(segments_df)))
        max_received_ms = drives_df.selectExpr("nvl(max(heard_ms), 0)").first()[0]
        table.advance(
            drives_df,
            f"end_ms < {max_received_ms - CLOCK_TOLERANCE_MS - DRIVE_PAUSE_MS}",
            label,
        )

    valid_df = select_keyed(records, "timestamp", "received_at", *SIGNALS).where(
        f"{INVALID_TIME_REASON_SQL} IS NULL"
    )
    return run.start(valid_df, process_batch)


def _merge_segments(segments_df: DataFrame) -> DataFrame:
    """Merge each device's segments that overlap or are at most `DRIVE_PAUSE_MS` apart."""
    window_spec = "PARTITION BY device_id ORDER BY start_ms"
    is_new_drive_sql = f"nvl(start_ms - max(end_ms) OVER ({window_spec} {PRECEDING_FRAME}) > {DRIVE_PAUSE_MS}, true)"
    return (
        segments_df.selectExpr("*", f"{is_new_drive_sql} AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS drive")
        .groupBy("device_id", "drive")
        .agg(*build_merge_aggregates(_MEASURES))
        .drop("drive")
    )


def drives(store: Store) -> DataFrame:
    """Return all drives written by `track_drives`, both finalized and open."""
    return LiveTable(store, "drives").read().drop("heard_ms")
