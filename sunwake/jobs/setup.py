"""Create, register and inspect a store's latest-state and history tables. All operations are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sunwake.catalog import Catalog
from sunwake.functions.sql import array, literal, quoted
from sunwake.jobs.state import save_changes, enable_publishing
from sunwake.layout import (
    DEFAULT_DEVICE,
    HISTORY_SCHEMA,
    conform_to_schema,
    latest_schema,
    empty_dataframe,
)
from sunwake.operators.inspection import get_table_status
from sunwake.session import run_concurrently
from sunwake.sources.store import EVENT_DATE, Store

LATEST_TABLE_NAME = "telemetry_latest"
HISTORY_TABLE_NAME = "telemetry"

# Placeholder row that apps show until the first record arrives: stationary, with a fully charged battery pack.
SEED_ROW = {
    "id": DEFAULT_DEVICE,
    "timestamp": 0,
    "speed": 0,
    "soc": 100,
    "pack_voltage": 105,
}


def set_up_tables(
    store: Store,
    catalog: Catalog,
    latest: DataFrame | None = None,
    history: DataFrame | None = None,
    *,
    publish: bool = True,
) -> None:
    """Create any missing tables, initializing them with the given rows, and insert the seed row if absent.

    With ``publish``, the seed row and all later writes to the latest state are published to subscribers.
    """

    def set_up_latest() -> None:
        create_latest(store, catalog, latest)
        if publish:
            enable_publishing(store)
        _add_seed_row(store)

    run_concurrently(store.spark, set_up_latest, lambda: create_history(store, history))


def create_latest(store: Store, catalog: Catalog, df: DataFrame | None = None) -> None:
    """Create the latest-state table with one column per catalog signal, if it does not exist."""
    if not store.latest.exists():
        schema = latest_schema(catalog)
        store.latest.replace(
            empty_dataframe(store.spark, schema)
            if df is None
            else conform_to_schema(df, schema)
        )


def create_history(store: Store, df: DataFrame | None = None) -> None:
    """Create the history table with the standard schema, if it does not exist."""
    if not store.history.table.exists():
        store.history.replace(
            conform_to_schema(
                empty_dataframe(store.spark, HISTORY_SCHEMA) if df is None else df,
                HISTORY_SCHEMA,
            )
        )


def _add_seed_row(store: Store) -> None:
    if store.latest.read().where(f"id = {literal(DEFAULT_DEVICE)}").isEmpty():
        value_exprs = (
            f"{literal(value)} AS {name}" for name, value in SEED_ROW.items()
        )
        seed_df = store.spark.range(0, 1, numPartitions=1).selectExpr(
            *value_exprs, "current_timestamp() AS updated_at"
        )
        change_df = conform_to_schema(seed_df, store.latest.schema()).selectExpr(
            "*", "0L AS seq", "'INSERT' AS change_type"
        )
        save_changes(change_df, store, "seed", "seed-row")


def register_tables(
    store: Store,
    database: str | None = None,
    latest: str = LATEST_TABLE_NAME,
    history: str = HISTORY_TABLE_NAME,
) -> tuple[str, str]:
    """Register both tables for SQL queries and return their qualified names. Queries also see all later writes.

    Uses the current database unless ``database`` is given, which is created if needed. The registered history table
    has an extra ``event_date`` column; filter on it for partition pruning.
    """
    if database:
        location = literal(f"{store.path}/database")
        store.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}"
        )
    prefix = f"{database}." if database else ""
    return store.latest_names.add(prefix + latest), store.history.names.add(
        prefix + history
    )


def loads(store: Store) -> DataFrame:
    """Return one row per load, with its ``target`` table, per-table load number, label, counts and time."""
    history_loads_df = store.history.load_log.read().selectExpr(
        "'history' AS target", "*"
    )
    return history_loads_df.union(
        store.latest_load_log.read().selectExpr("'latest' AS target", "*")
    )


def describe_tables(store: Store) -> DataFrame:
    """Return one row per stored column, with its ordinal, type, required flag and non-null count."""
    latest_df = _describe_table("latest", store.latest.read(), store.latest.schema())
    return latest_df.unionByName(
        _describe_table("history", store.history.read(), store.history.schema())
    )


def _describe_table(name: str, df: DataFrame, schema: StructType) -> DataFrame:
    non_null_counts = array(f"count({quoted(field.name)})" for field in schema)
    counts_df = df.selectExpr(f"{non_null_counts} AS filled").selectExpr(
        "posexplode_outer(filled) AS (ordinal, filled_rows)"
    )
    return counts_df.selectExpr(
        f"{literal(name)} AS table_name",
        f"{literal(schema.names)}[ordinal] AS column_name",
        "ordinal",
        f"{literal([field.dataType.simpleString() for field in schema])}[ordinal] AS column_type",
        f"{literal([not field.nullable for field in schema])}[ordinal] AS required",
        "filled_rows",
    )


def status(store: Store) -> DataFrame:
    """Return the size and last write of both tables, with nulls for a missing or unreadable table."""
    readers = {
        "latest": store.latest.read,
        "history": lambda: store.history.table.read().drop(EVENT_DATE),
    }
    return get_table_status(store.spark, readers)
