"""Cutover scenarios for a single state table: from batch to streaming, and from one catalog version to the next."""

from functools import partial

from pyspark.sql import DataFrame

from sunwake.catalog import Catalog
from sunwake.functions.times import epoch_ms
from sunwake.jobs.setup import create_latest
from sunwake.jobs.state import publish_records
from sunwake.jobs.upgrade import upgrade_catalog
from sunwake.layout import STATE_COLUMNS, pack_signals
from sunwake.sources.scratch import checkpoint_rows
from sunwake.sources.store import Store
from sunwake.streaming.latest import merge_batches, publish_changes
from sunwake.streaming.replay import inbox, replay

CUTOVER_MS = epoch_ms("2025-06-16T00:00:00Z")


def run_batch_then_stream(
    store: Store,
    latest_df: DataFrame,
    records: DataFrame,
    handover_ms: int = CUTOVER_MS,
    deliveries: int = 1,
) -> DataFrame:
    """Initialize the state from ``latest_df``, publish records received before the cutover as a batch, then stream the rest.

    Returns a full state snapshot after each phase, with ``stage`` set to ``batch`` or ``stream``.
    """

    def read_state(stage: str) -> DataFrame:
        return pack_signals(store.latest.read(), f"'{stage}' AS stage", *STATE_COLUMNS)

    pre_cutover_df, post_cutover_df = _split(records, handover_ms)
    store.latest.replace(latest_df)
    publish_records(pre_cutover_df, store)
    batch_snapshot_df = checkpoint_rows(read_state("batch"))
    replay(
        post_cutover_df,
        "seq",
        partial(publish_changes, store=store),
        deliveries=deliveries,
    )
    return batch_snapshot_df.union(read_state("stream"))


def stream_across_upgrade(
    store: Store,
    latest_df: DataFrame,
    records: DataFrame,
    old_catalog: Catalog,
    new_catalog: Catalog,
    handover_ms: int = CUTOVER_MS,
    deliveries: int = 1,
) -> DataFrame:
    """Initialize the state from ``latest_df``, stream records into it across a catalog upgrade, and return the final state."""
    pre_cutover_df, post_cutover_df = _split(records, handover_ms)
    create_latest(store, old_catalog, latest_df)
    with inbox(store.spark) as replay_source:
        replay_source.play(
            pre_cutover_df,
            "seq",
            partial(merge_batches, store=store, catalog=old_catalog),
            deliveries=deliveries,
        )
        upgrade_catalog(store, old_catalog, new_catalog)
        replay_source.play(
            post_cutover_df,
            "seq",
            partial(merge_batches, store=store, catalog=new_catalog),
            deliveries=deliveries,
        )
    return pack_signals(store.latest.read(), *STATE_COLUMNS)


def _split(records: DataFrame, cutover_ms: int) -> tuple[DataFrame, DataFrame]:
    is_before_cutover = f"received_at < timestamp_millis({cutover_ms})"
    return records.where(is_before_cutover), records.where(f"NOT {is_before_cutover}")
