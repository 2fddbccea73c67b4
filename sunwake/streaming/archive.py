"""Streaming jobs that persist raw records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sunwake.functions.sql import quoted
from sunwake.jobs.history import append_records
from sunwake.operators.history import select_history_signals
from sunwake.operators.joins import broadcast_if_small
from sunwake.operators.readings import READING_KEY, select_keyed, deduplicate_readings
from sunwake.sources.store import (
    EVENT_DATE,
    Store,
    partition_by_date,
    read_matching_dates,
)
from sunwake.sources.tables import Table
from sunwake.streaming.runs import Run

_READING_HASH_SQL = f"xxhash64({', '.join(READING_KEY)})"


def archive_records(records: DataFrame, run: Run, store: Store) -> StreamingQuery:
    """Append every record to history exactly once. Per-batch counts are recorded in ``store.history.load_log``."""
    projected_df = select_history_signals(
        records, [field.name for field in store.history.signals()]
    )
    return run.start(
        projected_df, lambda batch_df, label: append_records(batch_df, store, label)
    )


def drop_resends(records: DataFrame, run: Run, store: Store) -> StreamingQuery:
    """Deduplicate readings across all batches, keeping the first record of each and all records without a timestamp.

    A watermark would expire old readings, and streaming state without one would grow unbounded. Each batch is
    checked against the output table instead: stored rows within the batch's time ranges are scanned for its
    reading keys, and only the matches are shuffled.
    """
    output_table = _get_first_arrivals_table(store)
    projected_df = select_history_signals(records)
    payload_columns = [
        column for column in projected_df.columns if column not in (*READING_KEY, "seq")
    ]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        deduped_df = deduplicate_readings(
            batch_df.where("timestamp IS NOT NULL"), "seq"
        )
        if output_table.exists():
            key_hashes_df = broadcast_if_small(
                batch_df.selectExpr(f"{_READING_HASH_SQL} AS reading"), batch_df.count()
            )
            existing_df = read_matching_dates(output_table, batch_df).selectExpr(
                *READING_KEY, f"{_READING_HASH_SQL} AS reading"
            )
            deduped_df = deduped_df.join(
                existing_df.join(key_hashes_df, "reading", "semi"),
                ["timestamp", "device_id"],
                "anti",
            )
        output_table.append(
            partition_by_date(
                batch_df.where("timestamp IS NULL").unionByName(deduped_df)
            ),
            label,
        )

    return run.start(
        select_keyed(projected_df, "timestamp", *map(quoted, payload_columns)),
        process_batch,
    )


def first_arrivals(store: Store) -> DataFrame:
    """Return the deduplicated records written by `drop_resends`."""
    return _get_first_arrivals_table(store).read().drop(EVENT_DATE)


def _get_first_arrivals_table(store: Store) -> Table:
    return store.table("first_arrivals", partition_by=[EVENT_DATE])
