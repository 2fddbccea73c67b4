"""Update the latest-state table. Every writer goes through `save_changes` and affects only the devices in its input.

Once publishing is enabled, each write appends the full new row to the ``changes`` table, along with its ``writer``
and ``change_type``. Each device's changes are ordered by `CHANGE_ORDER`.
"""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunwake.layout import (
    CHANGE_SCHEMA,
    PRESENT_COLUMN,
    conform_to_schema,
    device_key,
    empty_dataframe,
)
from sunwake.operators.series import Series
from sunwake.operators.state import (
    to_state_updates,
    build_change_rows,
    build_insert_changes,
    get_latest_state_from_changes,
    get_latest_update_cells,
    build_upsert_changes,
)
from sunwake.sources.scratch import cached
from sunwake.sources.store import Store

_ONE_CHANGE_PER_DEVICE_WRITERS = ("seed", "merge")


def enable_publishing(store: Store, records: DataFrame | None = None) -> None:
    """Publish all future writes to the latest state. If no state exists yet, derive the schema from ``records``."""
    if not store.publishes():
        use_state_schema = store.latest.exists() or records is None
        schema = (
            store.latest.schema()
            if use_state_schema
            else to_state_updates(records).drop("seq", PRESENT_COLUMN).schema
        )
        store.changes.append(
            empty_dataframe(store.spark, StructType([*CHANGE_SCHEMA, *schema])),
            write_no=0,
        )


def read_device_state(store: Store, updates: DataFrame) -> DataFrame:
    """Read the state of the devices whose ``id`` appears in ``updates``."""
    return (
        store.latest.read(ids=updates)
        if store.latest.exists()
        else empty_dataframe(store.spark, "id string")
    )


def save_changes(
    changes: DataFrame,
    store: Store,
    writer: str,
    label: str | None = None,
    **notes: Any,
) -> None:
    """Save new state rows, publishing them first if enabled. Without publishing, pass at most one row per device.

    Retrying with the same ``label`` after a failure neither duplicates nor loses changes.
    """
    if retired := [
        name
        for name in store.latest.notes().get("retired", ())
        if name in map(str.lower, changes.columns)
    ]:
        raise ValueError(f"the catalog in force has retired {', '.join(retired)}")
    if store.publishes():
        write_no = store.changes.notes()["write_no"] + 1
        tagged_df = changes.withColumns(
            {"writer": F.lit(writer), "write_no": F.lit(write_no)}
        )
        fields = [
            *CHANGE_SCHEMA,
            *(
                field
                for field in changes.schema
                if field.name not in CHANGE_SCHEMA.names
            ),
        ]
        changes = store.changes.appended(
            conform_to_schema(tagged_df, fields), label, write_no=write_no
        )
        changes = (
            changes
            if writer in _ONE_CHANGE_PER_DEVICE_WRITERS
            else get_latest_state_from_changes(changes)
        )
        notes["write_no"] = store.changes.notes()["write_no"]
    store.latest.write(
        changes.drop(*CHANGE_SCHEMA.names), "append", label, lambda: notes
    )


def merge_records(records: DataFrame, store: Store, label: str | None = None) -> None:
    """Upsert partial records into the state as one change per device, adding columns for any new signals."""
    state_df = read_device_state(store, _keys(records))
    cells_df, fields = get_latest_update_cells(
        to_state_updates(records, state_df), with_seq=True
    )
    save_changes(
        build_upsert_changes(state_df, cells_df, fields), store, "merge", label
    )


def publish_records(records: DataFrame, store: Store, label: str | None = None) -> None:
    """Upsert like `merge_records`, but emit one change per record. Also enables publishing for the store."""
    enable_publishing(store, records)
    # Spark does not prune the columns of a micro-batch, so cache the keys to extract them only once.
    with cached(_keys(records)) as keys_df:
        series = Series.measure(keys_df, ["id"], ["seq"])
        save_changes(
            build_change_rows(read_device_state(store, keys_df), records, series),
            store,
            "record",
            label,
        )


def seed(
    candidates: DataFrame,
    store: Store,
    now: Column | None = None,
    label: str | None = None,
) -> DataFrame:
    """Insert the first candidate row for each new id. Return the stored state, with ``inserted`` true for new rows."""
    existing_df = store.latest.read()
    save_changes(
        build_insert_changes(existing_df, candidates, now), store, "seed", label
    )
    existing_ids_df = existing_df.selectExpr("id", "false AS inserted")
    return (
        store.latest.read()
        .join(existing_ids_df, "id", "left")
        .fillna({"inserted": True})
    )


def _keys(records: DataFrame) -> DataFrame:
    return records.selectExpr(f"{device_key()} AS id", "seq")
