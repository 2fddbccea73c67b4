"""Compute the latest state: the last supplied value of every column for each device.

Updates apply in arrival order, never by event time. A record updates only the columns that it supplies: its
non-null columns or, if it has a `PRESENT_COLUMN` list, the columns named there (case-insensitive).

Updates are unpivoted into *cells*: an ``id``, the field's ``slot``, and its value as a double in ``number`` or,
where a double would lose precision, in ``whole`` (microseconds for a timestamp). A cell with both null clears the
field. Cells are reduced by a small aggregation that stays within whole-stage code generation, and partial
aggregation shrinks a hot key to one cell per slot and task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, TimestampType

from sunwake.functions.sql import (
    MAX_BIGINT,
    MIN_BIGINT,
    array,
    literal,
    named,
    first_indexes,
    quoted,
)
from sunwake.kernels.filling import GROUP_START_COLUMN, SLOTS_COLUMN
from sunwake.layout import (
    CHANGE_ORDER,
    CHANGE_SCHEMA,
    HISTORY_SIGNALS,
    PRESENT_COLUMN,
    conform_to_schema,
    device_key,
    signal_fields,
)
from sunwake.operators.filling import fill_forward
from sunwake.operators.series import Series, max_before
from sunwake.operators.supplied import (
    CLEARED_SLOTS,
    is_supplied_sql,
    supplied_slots_sql,
    with_cleared_slots,
)

# Every update supplies these fields, regardless of its `PRESENT_COLUMN` list.
_SERVER_FIELDS = ("seq", "updated_at")
# Types that a double cannot represent exactly.
_64_BIT_TYPES = (LongType(), TimestampType())
_NULL_SENTINEL = "1e300D"


def to_state_updates(records: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Convert records to state rows with ``seq``. If given, ``state`` sets the schema and new signals are appended."""
    payload_columns = [
        *(quoted(field.name) for field in signal_fields(records.schema)),
        *{PRESENT_COLUMN} & {*records.columns},
    ]
    updates = records.selectExpr(
        "seq",
        f"{device_key()} AS id",
        "timestamp",
        "received_at AS updated_at",
        *payload_columns,
    )
    if (
        state is None
        or [column for column in updates.dtypes[1:] if column[0] != PRESENT_COLUMN]
        == state.dtypes
    ):
        return updates
    existing_columns = {"seq", *(column.lower() for column in state.columns)}
    new_fields = [
        field for field in updates.schema if field.name.lower() not in existing_columns
    ]
    return conform_to_schema(
        updates, [updates.schema["seq"], *state.schema, *new_fields]
    )


def compute_latest_state(records: DataFrame) -> DataFrame:
    """Compute the latest state from a log of partial records. Null means "not supplied"."""
    return upsert_cells(None, *get_latest_update_cells(to_state_updates(records)))


def upsert(state: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert records into the state. Replaying them, or applying them in two batches, gives the same result."""
    return upsert_cells(
        state, *get_latest_update_cells(to_state_updates(records, state))
    )


def get_latest_update_cells(
    updates: DataFrame, *, with_seq: bool = False
) -> tuple[DataFrame, list[StructField]]:
    """Return the latest cells of batch or streaming updates, and the fields that their slots index."""
    fields = _get_written_fields(updates, with_seq=with_seq)
    return get_latest_cells(_unpivot_to_cells(updates, fields), ["seq"]), fields


def get_latest_streaming_cells(
    updates: DataFrame,
) -> tuple[DataFrame, list[StructField]]:
    """Like `get_latest_update_cells` with ``seq``, for stateful streams. Call `resolve_slot_indices` on each batch.

    The slot is replaced by a hash of the field name, so the streaming state stays valid when the schema changes.
    """
    fields = _get_written_fields(updates, with_seq=True)
    cells = _unpivot_to_cells(updates, fields).withColumn(
        "slot", F.expr(f"{_name_hashes_sql(fields)}[slot]")
    )
    return get_latest_cells(cells, ["seq"]), fields


def resolve_slot_indices(
    hashed_cells: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    return hashed_cells.withColumn(
        "slot", F.expr(f"int(array_position({_name_hashes_sql(fields)}, slot)) - 1")
    )


def get_latest_cells(cells: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest cell for each ``id`` and ``slot``.

    Runs one aggregation per order column, least significant first, because ordering by a struct would force a sort.
    """
    for index in reversed(range(len(order_by))):
        latest_exprs = {
            column: f"max_by({column}, {order_by[index]})"
            for column in ("number", "whole")
        }
        cells = cells.groupBy("id", "slot", *order_by[:index]).agg(
            *named(**latest_exprs)
        )
    return cells


def upsert_cells(
    state: DataFrame | None, cells: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Upsert the output of `get_latest_cells` into the state, adding any missing fields. None is an empty state."""
    if state is None:
        value_exprs = (
            f"{_updated_value_sql(slot, field)} AS {quoted(field.name)}"
            for slot, field in enumerate(fields)
        )
        return _group_cells_by_id(cells, fields).selectExpr("id", *value_exprs)
    merged_exprs = {column: quoted(column) for column in state.columns}
    for slot, field in enumerate(fields):
        stored_value = merged_exprs.get(field.name, "null")
        merged_exprs[field.name] = (
            f"if(_places[{slot}] >= 0, {_updated_value_sql(slot, field)}, {stored_value})"
        )
    return state.join(_group_cells_by_id(cells, fields), "id", "full").selectExpr(
        *(f"{value} AS {quoted(column)}" for column, value in merged_exprs.items())
    )


def _get_written_fields(
    updates: DataFrame, *, with_seq: bool = False
) -> list[StructField]:
    excluded_columns = (
        ("id", PRESENT_COLUMN) if with_seq else ("id", PRESENT_COLUMN, "seq")
    )
    return [field for field in updates.schema if field.name not in excluded_columns]


def _name_hashes_sql(fields: Sequence[StructField]) -> str:
    return array(f"xxhash64({literal(field.name.lower())})" for field in fields)


def _unpivot_to_cells(updates: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Unpivot wide updates to one cell per supplied value."""
    slots_exprs = (
        [supplied_slots_sql(fields, _SERVER_FIELDS)]
        if PRESENT_COLUMN in updates.columns
        else []
    )
    value_exprs = [
        (
            f"unix_micros({quoted(field.name)})"
            if field.dataType == TimestampType()
            else quoted(field.name)
        )
        for field in fields
    ]
    int64_slots = [
        slot for slot, field in enumerate(fields) if field.dataType in _64_BIT_TYPES
    ]
    int64_expr = f"CASE slot {' '.join(f'WHEN {slot} THEN whole{slot}' for slot in int64_slots)} END"
    return (
        updates.selectExpr(
            "id",
            "seq",
            f"{array(f'double({value})' for value in value_exprs)} AS numbers",
            *(f"{value_exprs[slot]} AS whole{slot}" for slot in int64_slots),
            *slots_exprs,
        )
        .selectExpr("*", "posexplode_outer(numbers) AS (slot, number)")
        .where(
            is_supplied_sql("slot", "number") if slots_exprs else "number IS NOT NULL"
        )
        .selectExpr("id", "seq", "slot", "number", f"{int64_expr} AS whole")
    )


def _group_cells_by_id(cells: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    return _index_cells_by_slot(
        cells.groupBy("id").agg(
            *named(cells="collect_list(struct(slot, number, whole))")
        ),
        fields,
    )


def _index_cells_by_slot(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Replace ``cells`` with the arrays ``_numbers`` and ``_wholes``, and each slot's index into them in ``_places``."""
    array_exprs = (
        "cells.number AS _numbers",
        "cells.whole AS _wholes",
        f"{first_indexes('cells.slot', len(fields))} AS _places",
    )
    return df.selectExpr("* EXCEPT (cells)", *array_exprs)


def _updated_value_sql(slot: int, field: StructField) -> str:
    double_expr, int64_expr = (
        f"get({column}, _places[{slot}])" for column in ("_numbers", "_wholes")
    )
    if field.dataType == TimestampType():
        return f"timestamp_micros({int64_expr})"
    if field.dataType == LongType():
        return f"coalesce({int64_expr}, bigint({double_expr}))"
    return f"cast({double_expr} AS {field.dataType.simpleString()})"


def insert_if_absent(
    state: DataFrame, candidates: DataFrame, now: Column | None = None
) -> DataFrame:
    """Insert the first candidate row, by ``seq``, for each id not in the state, with ``updated_at`` set to ``now``."""
    return state.unionByName(
        build_insert_changes(state, candidates, now).drop("seq", "change_type"),
        allowMissingColumns=True,
    )


def build_insert_changes(
    state: DataFrame, candidates: DataFrame, now: Column | None = None
) -> DataFrame:
    """Return the rows that `insert_if_absent` adds, each with its ``seq`` and ``change_type``."""
    first_value_exprs = {
        column: f"min_by({quoted(column)}, seq)"
        for column in candidates.columns
        if column not in ("id", "updated_at")
    }
    new_rows = (
        candidates.groupBy(F.expr(f"{device_key('id')} AS id"))
        .agg(*named(**first_value_exprs))
        .join(state, "id", "anti")
        .withColumns(
            {
                "updated_at": F.current_timestamp() if now is None else now,
                "change_type": F.lit("INSERT"),
            }
        )
    )
    return state.limit(0).unionByName(new_rows, allowMissingColumns=True)


def build_upsert_changes(
    state: DataFrame, cells: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Like `upsert_cells`, but add a ``change_type``. ``state`` should contain only the devices in ``cells``."""
    existing_rows = state.selectExpr("*", "'UPDATE' AS change_type")
    return upsert_cells(existing_rows, cells, fields).fillna({"change_type": "INSERT"})


def build_change_rows(
    state: DataFrame, records: DataFrame, series: Series | None = None
) -> DataFrame:
    """Return each record's ``seq`` and ``change_type`` with the device's full state row after applying it.

    Pass ``series`` to reuse a `Series` already measured on the records by ``id`` and ``seq``.
    """
    updates = to_state_updates(records, state)
    fields = _get_written_fields(updates)
    series = series or Series.measure(updates, ["id"], ["seq"])
    if PRESENT_COLUMN in updates.columns:
        updates = updates.selectExpr(
            f"* EXCEPT ({PRESENT_COLUMN})", supplied_slots_sql(fields, _SERVER_FIELDS)
        )
    return _forward_fill_updates(
        state, updates, series, [field.name for field in fields]
    )


def build_changes_from_slots(
    state: DataFrame, writes: DataFrame, fields: Sequence[StructField], series: Series
) -> DataFrame:
    """Like `build_change_rows`, for writes with a column per field and their supplied slots, or null, in `SLOTS_COLUMN`."""
    fields_by_name = {field.name: field for field in fields}
    conformed_state = conform_to_schema(
        state, (fields_by_name.get(field.name, field) for field in state.schema)
    )
    state_only_columns = [
        name for name in state.columns if name not in ("id", *fields_by_name)
    ]
    changes = _forward_fill_updates(
        conformed_state, writes, series, [*fields_by_name, *state_only_columns]
    )
    columns = dict.fromkeys(["id", *state.columns, *fields_by_name])
    return changes.selectExpr(
        *(name for name in changes.columns if name not in columns),
        *map(quoted, columns),
    )


def box_field_sql(field: StructField, value: str, is_supplied: str = "true") -> str:
    """Return SQL that boxes a field for `build_changes_from_boxed`, so that it is null only when not supplied.

    An explicit null is encoded as a sentinel double outside the range of narrower types. Only 64-bit values need
    a struct, which is much slower.
    """
    struct_expr = f"struct(cast({value} AS {field.dataType.simpleString()}) AS value)"
    boxed_value = (
        struct_expr
        if field.dataType in _64_BIT_TYPES
        else f"coalesce(double({value}), {_NULL_SENTINEL})"
    )
    return f"if({is_supplied}, {boxed_value}, null) AS {quoted(field.name)}"


def box_cells(writes: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Replace each write's ``cells`` array with one boxed column per field (see `box_field_sql`)."""
    boxed_exprs = (
        box_field_sql(field, _updated_value_sql(slot, field), f"_places[{slot}] >= 0")
        for slot, field in enumerate(fields)
    )
    return _index_cells_by_slot(writes, fields).selectExpr(
        *(column for column in writes.columns if column != "cells"), *boxed_exprs
    )


def build_changes_from_boxed(
    state: DataFrame, writes: DataFrame, fields: Sequence[StructField], series: Series
) -> DataFrame:
    """Like `build_change_rows`, for writes whose fields are boxed by `box_field_sql` so that they can be set to null."""
    fields_by_name = {field.name: field for field in fields}
    boxed_exprs = (
        (
            box_field_sql(fields_by_name[name], quoted(name))
            if name in fields_by_name
            else quoted(name)
        )
        for name in state.columns
    )
    columns = list(
        dict.fromkeys(
            name for name in (*state.columns, *fields_by_name) if name != "id"
        )
    )
    changes = _forward_fill_updates(
        state.selectExpr(*boxed_exprs), writes, series, columns
    )
    return changes.selectExpr(
        *(
            (
                _unbox_field_sql(fields_by_name[name])
                if name in fields_by_name
                else quoted(name)
            )
            for name in changes.columns
        )
    )


def _unbox_field_sql(field: StructField) -> str:
    name = quoted(field.name)
    cast_expr = f"if({name} = {_NULL_SENTINEL}, null, cast({name} AS {field.dataType.simpleString()}))"
    return (
        f"{f'{name}.value' if field.dataType in _64_BIT_TYPES else cast_expr} AS {name}"
    )


def get_latest_state_from_changes(changes: DataFrame) -> DataFrame:
    """Return the latest state row for each device from published changes."""
    sort_key = f"struct({', '.join(CHANGE_ORDER)})"
    latest_keys = changes.groupBy("id").agg(*named(_place=f"max({sort_key})"))
    keyed_changes = changes.selectExpr("*", f"{sort_key} AS _place")
    return keyed_changes.join(latest_keys, ["id", "_place"], "semi").drop(
        "_place", *CHANGE_SCHEMA.names
    )


def _forward_fill_updates(
    state: DataFrame, updates: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Forward fill unsupplied ``columns`` from the device's earlier updates, falling back to its stored row."""
    other_columns = [
        column
        for column in updates.columns
        if column not in ("id", SLOTS_COLUMN, *columns)
    ]
    return fill_forward(state, updates, series, columns).selectExpr(
        *other_columns,
        f"if({GROUP_START_COLUMN}, 'INSERT', 'UPDATE') AS change_type",
        "id",
        *map(quoted, columns),
    )


def state_as_of(
    requests: DataFrame, records: DataFrame, signals: Sequence[str] = HISTORY_SIGNALS
) -> DataFrame:
    """Return the device's state just before each request's ``end_ms``, or its current state if ``end_ms`` is null.

    This as-of join unions requests with records and orders them by arrival time, so each row is processed once
    regardless of the number of requests. The running maximum is by ``seq``, which may not increase with arrival time.
    """
    if has_present_column := PRESENT_COLUMN in records.columns:
        records = with_cleared_slots(
            records, [records.schema[signal] for signal in signals]
        )
    record_events = records.selectExpr(
        f"{device_key()} AS device_id",
        "unix_millis(received_at) AS at_ms",
        "1 AS is_record",
        "seq AS serial",
        *map(quoted, [*signals, CLEARED_SLOTS] if has_present_column else signals),
    )
    request_events = requests.selectExpr(
        f"{device_key()} AS device_id",
        f"nvl(end_ms, {MAX_BIGINT}) AS at_ms",
        "0 AS is_record",
        "request_id AS serial",
    )
    timeline = record_events.unionByName(request_events, allowMissingColumns=True)
    latest_value_scans = {}
    for slot, signal in enumerate(signals):
        is_supplied = f"{quoted(signal)} IS NOT NULL" + (
            f" OR array_contains({CLEARED_SLOTS}, {slot})" if has_present_column else ""
        )
        latest_value_scans[signal] = max_before(
            f"if({is_supplied}, struct(serial, {quoted(signal)} AS value), null)"
        )
    return (
        Series.measure(timeline, ["device_id"], ["at_ms", "is_record", "serial"])
        .scan(
            timeline,
            last_seq=max_before("if(is_record = 1, serial, null)"),
            **latest_value_scans,
        )
        .where("is_record = 0")
        .selectExpr(
            "serial AS request_id",
            "last_seq",
            *(f"{quoted(name)}.value AS {quoted(name)}" for name in signals),
        )
    )
