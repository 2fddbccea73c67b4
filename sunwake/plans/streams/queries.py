"""Queries that replay the dataset through the streaming jobs.

The input is split into ``deliveries`` batches. The job stops and restarts from its checkpoint between batches,
and the result does not depend on the batch count.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwake.jobs.state import merge_records, seed, enable_publishing
from sunwake.layout import HISTORY_SIGNALS, STATE_COLUMNS, empty_dataframe, pack_signals
from sunwake.plans.state.queries import SEED_TIME
from sunwake.sources.dataset import (
    read_catalog,
    read_latest,
    read_records,
    read_repartitioned,
    read_table,
)
from sunwake.sources.store import Store
from sunwake.streaming import alerts, archive, drives, latest, silences, windows
from sunwake.streaming.replay import DEFAULT_BATCH_COUNT, replay, replay_logs
from sunwake.streaming.runs import Run

_ENVELOPE_COLUMNS = ("seq", "device_id", "timestamp", "received_at")
_ARRIVAL_ORDER_SQL = "unix_micros(received_at)"


def stream_latest(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Stream the records into an empty store and return the latest state."""
    store = Store.scratch(spark)
    records = read_repartitioned(spark, data_dir, "sensor_records")
    replay(
        records,
        "seq",
        partial(latest.follow_records, store=store),
        deliveries=deliveries,
    )
    return pack_signals(store.latest.read(), *STATE_COLUMNS)


def stream_upload_latest(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Stream the log files into the state table with reassigned timestamps and return the merged state."""
    store = _create_store_with_state(spark, data_dir)
    job = partial(
        latest.follow_logs, store=store, catalog=read_catalog(spark, data_dir)
    )
    replay_logs(
        read_table(spark, data_dir, "log_files"),
        read_table(spark, data_dir, "log_lines"),
        job,
        deliveries,
    )
    return pack_signals(store.latest.read(), *STATE_COLUMNS)


def stream_resume(spark: SparkSession, data_dir: str, deliveries: int = 3) -> DataFrame:
    """Apply the streamed JSON upsert requests exactly once across restarts and return the resulting state."""
    store = _create_store_with_state(spark, data_dir)
    job = partial(
        latest.follow_requests, store=store, catalog=read_catalog(spark, data_dir)
    )
    replay(
        read_repartitioned(spark, data_dir, "upsert_messages"),
        "seq",
        job,
        deliveries=deliveries,
    )
    return pack_signals(store.latest.read(), *STATE_COLUMNS)


def stream_changes(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Return the change feed, which holds the full updated state row for each streamed record."""
    store = _create_store_with_state(spark, data_dir)
    records = read_repartitioned(spark, data_dir, "sensor_records")
    replay(
        records,
        "seq",
        partial(latest.publish_changes, store=store),
        deliveries=deliveries,
    )
    return pack_signals(store.changes.read(), "seq", "change_type", *STATE_COLUMNS)


def live_upload_feed(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Return the change event published for each valid streamed log record, with wall-clock timestamps."""
    store = _create_store_with_state(spark, data_dir)
    enable_publishing(store)
    job = partial(
        latest.follow_logs,
        store=store,
        catalog=read_catalog(spark, data_dir),
        wall_clock=True,
        own_ids=True,
    )
    replay_logs(
        read_table(spark, data_dir, "log_files"),
        read_table(spark, data_dir, "log_lines"),
        job,
        deliveries,
    )
    return pack_signals(
        store.changes.read(), "file_id", "line_no", "change_type", *STATE_COLUMNS
    )


def publish_state_writes(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Return the changes a subscriber receives from seeding, a batch merge and, after it restarts, the JSON requests."""
    store = _create_store_with_state(spark, data_dir)
    enable_publishing(store)
    sink_table = store.table("received")
    subscriber_config = Run(f"{store.path}/subscriber")
    seed(
        read_table(spark, data_dir, "initial_rows"),
        store,
        F.lit(SEED_TIME),
        "initial-rows",
    )
    merge_records(
        read_repartitioned(spark, data_dir, "sensor_records"), store, "sensor-records"
    )
    latest.subscribe(store, subscriber_config, sink_table.append).awaitTermination()
    job = partial(
        latest.follow_requests, store=store, catalog=read_catalog(spark, data_dir)
    )
    replay(
        read_repartitioned(spark, data_dir, "upsert_messages"),
        "seq",
        job,
        deliveries=deliveries,
    )
    latest.subscribe(store, subscriber_config, sink_table.append).awaitTermination()
    changes = (
        sink_table.read()
        if sink_table.exists()
        else empty_dataframe(spark, store.changes.schema())
    )
    return pack_signals(changes, "writer", "seq", "change_type", *STATE_COLUMNS)


def stream_history_append(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Append each streamed record to the history table exactly once and return its contents."""
    store = Store.scratch(spark)
    records = read_records(spark, data_dir).select(*_ENVELOPE_COLUMNS, *HISTORY_SIGNALS)
    replay(
        records,
        "seq",
        partial(archive.archive_records, store=store),
        deliveries=deliveries,
    )
    return store.history.read()


def stream_drop_resends(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Deduplicate the stream by dropping retransmitted records."""
    store = Store.scratch(spark)
    records = read_records(spark, data_dir).select(*_ENVELOPE_COLUMNS, *HISTORY_SIGNALS)
    replay(
        records,
        "seq",
        partial(archive.drop_resends, store=store),
        deliveries=deliveries,
    )
    return archive.first_arrivals(store).select(records.columns)


def stream_window_stats(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Compute per-vehicle statistics over one-minute windows that slide every 30 seconds."""
    store = Store.scratch(spark)
    records = read_records(spark, data_dir).select(*_ENVELOPE_COLUMNS, *windows.SIGNALS)
    jobs = (
        partial(job, store=store)
        for job in (windows.set_aside_untimely, windows.track_windows)
    )
    replay(records, _ARRIVAL_ORDER_SQL, *jobs, deliveries=deliveries)
    return windows.read_window_stats(store)


def stream_drive_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Sessionize the stream into drives per vehicle, including sessions that are still open."""
    store = Store.scratch(spark)
    records = read_records(spark, data_dir).select(*_ENVELOPE_COLUMNS, *drives.SIGNALS)
    replay(
        records,
        _ARRIVAL_ORDER_SQL,
        partial(drives.track_drives, store=store),
        deliveries=deliveries,
    )
    return drives.drives(store)


def stream_range_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Emit an alert each time a signal leaves or re-enters its nominal range."""
    store = Store.scratch(spark)
    job = partial(
        alerts.watch_ranges, store=store, catalog=read_catalog(spark, data_dir)
    )
    replay(
        read_repartitioned(spark, data_dir, "sensor_records"),
        "seq",
        job,
        deliveries=deliveries,
    )
    return store.table("range_alerts").read()


def stream_link_silences(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Detect gaps of more than 30 seconds in which no records were received from a vehicle."""
    store = Store.scratch(spark)
    records = read_records(spark, data_dir).select(*_ENVELOPE_COLUMNS)
    replay(
        records,
        _ARRIVAL_ORDER_SQL,
        partial(silences.track_silences, store=store),
        deliveries=deliveries,
    )
    return silences.read_silences(store)


def _create_store_with_state(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    store.latest.replace(read_latest(spark, data_dir))
    return store
