"""Load typed records into the history table and maintain it."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunwake.catalog import Catalog
from sunwake.functions.times import DAY_MS, floor_div
from sunwake.operators import history as operators
from sunwake.sources.loads import LoadReport
from sunwake.sources.scratch import checkpoint_rows
from sunwake.sources.store import EVENT_DATE, HistoryTable, Store, read_matching_dates

logger = logging.getLogger(__name__)


def append_records(
    records: DataFrame, store: Store, label: str | None = None
) -> LoadReport:
    """Append records in ``seq`` order without deduplicating. Records with no timestamp go to ``rejected_records``.

    ``label`` is an idempotency key that never expires: reusing one writes nothing and returns the original counts.
    """
    if previous_report := store.history.load_log.repeated(label):
        return previous_report
    total, loaded = records.selectExpr("count(*)", "count(timestamp)").first()
    report = LoadReport(total, loaded, total - loaded)
    df = _to_history_rows(records, store.history)
    store.rejected_records.append(
        df.where("timestamp IS NULL").selectExpr("*", "'no_timestamp' AS reason"), label
    )
    store.history.append(df.where("timestamp IS NOT NULL"), ["seq"], report, label)
    logger.info("records sent to history: %s", report)
    return report


def append_by_week(records: DataFrame, store: Store) -> None:
    """Load archived records in one batch per UTC week of arrival, labelled with that week's Monday.

    A rerun, such as after a failure, skips weeks that are already loaded, so each week's input must be complete.
    Raises ``ValueError`` before loading anything if a record has no ``received_at``.
    """
    epoch_day = floor_div("unix_micros(received_at)", 1_000 * DAY_MS)
    week_starts_df = records.selectExpr(
        f"trunc(date_from_unix_date(int({epoch_day})), 'week') AS monday"
    ).distinct()
    weeks = dict(
        week_starts_df.selectExpr("unix_date(monday)", "string(monday)").collect()
    )
    if None in weeks:
        raise ValueError("a record has no received_at, and so no week")
    for start_day, start_date in sorted(weeks.items()):
        start, end = (
            f"timestamp_millis({(start_day + days) * DAY_MS})" for days in (0, 7)
        )
        append_records(
            records.where(f"received_at >= {start} AND received_at < {end}"),
            store,
            f"week-{start_date}",
        )


def backfill(records: DataFrame, history: HistoryTable) -> DataFrame:
    """Append the latest record for each reading missing from history, and return the new rows.

    Only date partitions that match the input records are read. Rerunning leaves the table unchanged.
    """
    incoming_df = _to_history_rows(records, history)
    existing_df = (
        read_matching_dates(history.table, incoming_df)
        if history.table.exists()
        else history.read()
    )
    missing_df = checkpoint_rows(
        operators.find_missing_readings(incoming_df, existing_df)
    )
    missing_count = missing_df.count()
    logger.info("%d readings to backfill", missing_count)
    if not missing_count:
        return history.read().limit(0)
    commit = history.append(
        missing_df, ["seq"], LoadReport(missing_count, missing_count, 0)
    )
    return history.table.read(commit).drop(EVENT_DATE)


def compact(history: HistoryTable, df: DataFrame | None = None) -> None:
    """Rewrite history from its current rows (or ``df``), deduplicated to the latest row per reading."""
    history.replace(
        operators.compact(history.read() if df is None else df).drop(
            "copies", "conflicting"
        )
    )


def add_signals(
    history: HistoryTable,
    records: DataFrame,
    catalog: Catalog,
    names: Sequence[str],
    df: DataFrame | None = None,
) -> None:
    """Rewrite history from its current rows (or ``df``) with new signal columns. Later loads also populate them."""
    history.replace(
        operators.backfill_signals(
            history.read() if df is None else df, records, catalog, names
        )
    )


def _to_history_rows(records: DataFrame, history: HistoryTable) -> DataFrame:
    projected_df = operators.select_history_signals(
        records, [field.name for field in history.signals()]
    )
    return operators.with_defaults(projected_df).drop("received_at")
