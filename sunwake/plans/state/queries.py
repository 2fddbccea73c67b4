"""Queries for current and point-in-time vehicle state, derived from ``sensor_records``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwake.analytics import coverage, faults
from sunwake.jobs.state import merge_records, seed
from sunwake.layout import STATE_COLUMNS, pack_signals
from sunwake.operators import state
from sunwake.sources.dataset import (
    read_catalog,
    read_latest,
    read_records,
    read_repartitioned,
    read_table,
)
from sunwake.sources.store import Store

SEED_TIME = datetime(2025, 7, 1, tzinfo=UTC)


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's current state: the last reported value of each signal."""
    return pack_signals(
        state.compute_latest_state(
            read_repartitioned(spark, data_dir, "sensor_records")
        ),
        *STATE_COLUMNS
    )


def latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all records into the state table and return its contents."""
    store = Store.scratch(spark)
    store.latest.replace(read_latest(spark, data_dir))
    merge_records(read_repartitioned(spark, data_dir, "sensor_records"), store)
    return pack_signals(store.latest.read(), *STATE_COLUMNS)


def insert_if_absent(
    spark: SparkSession, data_dir: str, now: datetime = SEED_TIME
) -> DataFrame:
    """Insert ``initial_rows`` for devices not yet in the state table and return the resulting state."""
    store = Store.scratch(spark)
    store.latest.replace(read_latest(spark, data_dir))
    seeded_df = seed(read_table(spark, data_dir, "initial_rows"), store, F.lit(now))
    return pack_signals(seeded_df, *STATE_COLUMNS, "inserted")


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state as of the end time of each request in ``read_requests``."""
    return state.state_as_of(
        read_table(spark, data_dir, "read_requests"), read_records(spark, data_dir)
    )


def signal_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each state value, since partial updates carry stale values forward."""
    return coverage.signal_staleness(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )


def flag_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each state flag with its validity interval (SCD Type 2)."""
    return faults.flag_change_log(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )
