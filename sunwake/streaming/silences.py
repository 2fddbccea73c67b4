"""Detect when a vehicle's records stop arriving and when they resume."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sunwake.functions.sql import named
from sunwake.functions.times import floor_div
from sunwake.operators.readings import select_keyed
from sunwake.sources.scratch import checkpoint_rows
from sunwake.sources.store import Store
from sunwake.streaming.runs import LiveTable, Run

SILENCE_THRESHOLD_SECONDS = 30


def track_silences(
    records: DataFrame,
    run: Run,
    store: Store,
    threshold_seconds: int = SILENCE_THRESHOLD_SECONDS,
) -> StreamingQuery:
    """Detect gaps in records that arrive in ``received_at`` order, using the latest arrival as the current time.

    A device is marked silent as soon as its gap exceeds the threshold, without waiting for its next record. Each
    batch is pre-aggregated into time buckets too short to contain a silence, which bounds the size of the window
    partition for a high-volume device.
    """
    table = LiveTable(store, "pauses")
    threshold_us = threshold_seconds * 1_000_000

    def process_batch(batch_df: DataFrame, label: str) -> None:
        buckets_df = (
            batch_df.groupBy(
                "device_id", *named(spell=floor_div("heard_us", threshold_us))
            )
            .agg(*named(first_us="min(heard_us)", last_us="max(heard_us)"))
            .drop("spell")
        )
        resumed_sql = "lead(nvl(first_us, last_us)) OVER (PARTITION BY device_id ORDER BY last_us) AS resumed_us"
        gaps_df = checkpoint_rows(
            table.with_open(buckets_df).selectExpr("device_id", "last_us", resumed_sql)
        )
        max_received_us = gaps_df.selectExpr("nvl(max(last_us), 0)").first()[0]
        flagged_df = gaps_df.selectExpr(
            "*",
            f"nvl(resumed_us, {max_received_us}) - last_us > {threshold_us} AS silent",
        )
        table.advance(
            flagged_df.where("silent OR resumed_us IS NULL"),
            "resumed_us IS NOT NULL",
            label,
        )

    return run.start(
        select_keyed(records, "unix_micros(received_at) AS heard_us").drop("seq"),
        process_batch,
    )


def read_silences(store: Store) -> DataFrame:
    """Return all silences detected by `track_silences`. ``resumed_at`` is null for ongoing ones."""
    gaps_df = LiveTable(store, "pauses").read()
    return gaps_df.where("silent").selectExpr(
        "device_id",
        "timestamp_micros(last_us) AS last_heard",
        "timestamp_micros(resumed_us) AS resumed_at",
    )
