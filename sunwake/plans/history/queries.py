"""Queries that load ``sensor_records`` into ``telemetry_history``, then clean and read that table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sunwake.functions.times import DAY_MS, epoch_ms
from sunwake.jobs import history as jobs
from sunwake.operators import history
from sunwake.operators.ranges import summarize_range_requests
from sunwake.operators.readings import select_timestamped
from sunwake.sources.dataset import read_catalog, read_history, read_records, read_table
from sunwake.sources.store import Store

SECOND_LOAD_MS = epoch_ms("2025-06-16T00:00:00Z")
WEEK_START_MS = epoch_ms("2025-06-08T12:00:00Z")
ADDED_SIGNALS = ("pack_temp", "mppt_power_out", "mcc_state", "bps_fault")


def history_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each record onto the signals stored in history."""
    return history.select_history_signals(read_records(spark, data_dir))


def row_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the server-assigned key and write time of each record."""
    return history.with_defaults(read_records(spark, data_dir)).select(
        "seq", "device_id", "timestamp", "created_at"
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history ID that each timestamped record would be assigned."""
    max_id = read_history(spark, data_dir).selectExpr("nvl(max(id), 0)").first()[0]
    return history.assign_ids(
        select_timestamped(read_records(spark, data_dir)), ["seq"], max_id
    )


def history_append(
    spark: SparkSession, data_dir: str, second_load_ms: int = SECOND_LOAD_MS
) -> DataFrame:
    """Append records received before ``second_load_ms``, then the rest in a second load, and return the history."""
    store = _create_store_with_history(spark, data_dir)
    records = read_records(spark, data_dir)
    for comparison in ("<", ">="):
        jobs.append_records(
            records.where(
                f"received_at {comparison} timestamp_millis({second_load_ms})"
            ),
            store,
        )
    return store.history.table.read()


def history_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records into a new history table in weekly batches and return each load's label and counts."""
    store = Store.scratch(spark)
    jobs.append_by_week(read_records(spark, data_dir), store)
    return store.history.load_log.read().drop("loaded_at")


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the streamed readings missing from history and return the new rows."""
    return jobs.backfill(
        read_records(spark, data_dir),
        _create_store_with_history(spark, data_dir).history,
    )


def history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated history, and report each reading's number of copies and whether they matched."""
    history_df = read_history(spark, data_dir)
    jobs.compact(Store.scratch(spark).history, history_df)
    return history.compact(history_df)


def history_add_signals(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ADDED_SIGNALS
) -> DataFrame:
    """Add signal columns to history, backfill them from the full records, and return the updated table."""
    history_table = Store.scratch(spark).history
    records = read_records(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    jobs.add_signals(
        history_table, records, catalog, names, read_history(spark, data_dir)
    )
    return history_table.read()


def records_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streamed records against history, per device and day."""
    return history.reconcile(
        read_records(spark, data_dir), read_history(spark, data_dir)
    )


def time_range(
    spark: SparkSession,
    data_dir: str,
    start_ms: int = WEEK_START_MS,
    end_ms: int = WEEK_START_MS + 7 * DAY_MS,
) -> DataFrame:
    """Read a time range from the history table, pruning the daily partitions outside it."""
    return _create_store_with_history(spark, data_dir).history.read(start_ms, end_ms)


def time_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the history rows covered by each request in ``read_requests``."""
    return summarize_range_requests(
        read_table(spark, data_dir, "read_requests"), read_history(spark, data_dir)
    )


def newest_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 history rows."""
    return history.newest(read_history(spark, data_dir))


def newest_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 readings per vehicle, which an app displays on startup."""
    return history.get_latest_per_device(read_history(spark, data_dir))


def _create_store_with_history(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    store.history.replace(read_history(spark, data_dir))
    return store
