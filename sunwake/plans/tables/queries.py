"""Queries that set up and inspect ``telemetry_latest`` and ``telemetry_history``."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sunwake.analytics.overview import fleet_overview
from sunwake.functions.times import DAY_MS
from sunwake.jobs.history import append_records
from sunwake.jobs.setup import describe_tables, register_tables, set_up_tables
from sunwake.jobs.state import merge_records
from sunwake.operators import inspection
from sunwake.plans.history.queries import WEEK_START_MS
from sunwake.session import run_concurrently
from sunwake.sources.dataset import (
    read_catalog,
    read_history,
    read_latest,
    read_records,
    read_repartitioned,
    read_table,
)
from sunwake.sources.scratch import checkpoint_rows
from sunwake.sources.store import Store

_TABLE_NAMES = ("telemetry_latest", "telemetry_history")


def create_and_seed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables from the catalog, seed them with the existing rows, and describe their schemas."""
    store = Store.scratch(spark)
    set_up_tables(
        store,
        read_catalog(spark, data_dir),
        read_latest(spark, data_dir),
        read_history(spark, data_dir),
    )
    return describe_tables(store)


def tables_by_name(
    spark: SparkSession, data_dir: str, week_start_ms: int = WEEK_START_MS
) -> DataFrame:
    """Return a one-week fleet overview from the registered tables, ``before`` and ``after`` all records are written.

    Readers and writers both resolve the tables by name. Each run uses a new database and a new store directory.
    """
    store = Store.scratch(spark)
    database = f"sunwake_{uuid.uuid4().hex}"
    run_concurrently(
        spark,
        lambda: store.latest.replace(read_latest(spark, data_dir)),
        lambda: store.history.replace(read_history(spark, data_dir)),
    )
    latest_table_name, history_table_name = register_tables(store, database)

    def build_overview(stage: str) -> DataFrame:
        overview_df = fleet_overview(
            spark, week_start_ms, week_start_ms + 7 * DAY_MS, database
        )
        return overview_df.selectExpr(f"'{stage}' AS stage", "*")

    before_df = checkpoint_rows(build_overview("before"))
    run_concurrently(
        spark,
        lambda: merge_records(
            read_repartitioned(spark, data_dir, "sensor_records"),
            Store.named(spark, latest_table_name),
        ),
        lambda: append_records(
            read_records(spark, data_dir), Store.named(spark, history_table_name)
        ),
    )
    return before_df.union(build_overview("after"))


def table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and last write time of both tables, with nulls for a missing or unreadable table."""
    return inspection.get_table_status(
        spark,
        {name: partial(read_table, spark, data_dir, name) for name in _TABLE_NAMES},
    )


def peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one arbitrary row from each table."""
    return inspection.preview_tables(
        spark, {name: read_table(spark, data_dir, name) for name in _TABLE_NAMES}
    )
