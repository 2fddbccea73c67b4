"""Prepare records for the history table, and query, compact and reconcile that table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwake.catalog import Catalog
from sunwake.functions.sql import named, quoted
from sunwake.functions.times import DAY_MS, floor_to
from sunwake.layout import HISTORY_SIGNALS, device_key, signal_fields
from sunwake.operators.joins import join_lookup
from sunwake.operators.readings import (
    READING_KEY,
    get_history_readings,
    get_record_readings,
    select_timestamped,
)
from sunwake.operators.series import POSITION_SCAN, Series

# Global row numbering has no partition key, so even a modest load is split into slices.
_MIN_NUMBERED_ROWS = 1_000


def select_history_signals(
    records: DataFrame, signals: Sequence[str] = HISTORY_SIGNALS
) -> DataFrame:
    """Project wide records onto the signals stored in history. Missing signals are added as null columns."""
    signal_columns = {field.name for field in signal_fields(records.schema)}
    return records.selectExpr(
        *(column for column in records.columns if column not in signal_columns),
        *(
            quoted(name) if name in signal_columns else f"float(null) AS {quoted(name)}"
            for name in signals
        ),
    )


def with_defaults(records: DataFrame, now: Column | None = None) -> DataFrame:
    """Apply the server-side defaults: the default device id, and the arrival time for ``created_at``."""
    now = F.current_timestamp() if now is None else now
    device_id_expr = device_key(
        "device_id" if "device_id" in records.columns else "null"
    )
    time_columns = [
        F.col(column)
        for column in ("created_at", "received_at")
        if column in records.columns
    ]
    return records.withColumns(
        {
            "device_id": F.expr(device_id_expr),
            "created_at": F.coalesce(*time_columns, now),
        }
    )


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    after: int = 0,
    *,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive ids starting at ``after + 1``. The ``order_by`` columns must form a unique integer sort key."""
    series = Series.measure(
        df, [], order_by, row_count=row_count, min_rows=_MIN_NUMBERED_ROWS
    )
    return series.scan(df, id=POSITION_SCAN).selectExpr(
        f"id + {after + 1}L AS id", *map(quoted, df.columns)
    )


def find_missing_readings(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest record for each reading that is missing from history."""
    columns = [
        column for column in records.columns if column not in (*READING_KEY, "seq")
    ]
    existing_keys = history.select("timestamp", "device_id").distinct()
    return get_record_readings(records, *columns).join(
        existing_keys, existing_keys.columns, "anti"
    )


def compact(history: DataFrame) -> DataFrame:
    """Deduplicate history to the latest row per reading, adding a ``copies`` count and a ``conflicting`` flag."""
    signals = [quoted(field.name) for field in signal_fields(history.schema)]
    has_conflict = " OR ".join(
        f"count({name}) NOT IN (0, count(*)) OR min({name}) != max({name})"
        for name in signals
    )
    latest_value_exprs = {
        column: f"max_by({quoted(column)}, id)" for column in _payload_columns(history)
    }
    readings = history.groupBy(*READING_KEY).agg(
        *named(
            id="max(id)",
            **latest_value_exprs,
            copies="count(*)",
            conflicting=f"nvl({has_conflict}, false)",
        )
    )
    return readings.selectExpr(*map(quoted, history.columns), "copies", "conflicting")


def backfill_signals(
    history: DataFrame, records: DataFrame, catalog: Catalog, names: Sequence[str]
) -> DataFrame:
    """Add catalog signals to history, using the latest non-null value from each reading's records."""
    signals = catalog.pick(names)
    if not signals:
        raise ValueError("name at least one signal to add")
    if existing_names := [
        signal.name for signal in signals if signal.column in history.columns
    ]:
        raise ValueError(f"already in history: {', '.join(existing_names)}")
    latest_value_exprs = {
        signal.column: f"cast(max_by({signal.sql}, if({signal.sql} IS NULL, null, seq)) "
        f"AS {signal.stored_type.simpleString()})"
        for signal in signals
    }
    backfill_df = (
        select_timestamped(records, *(signal.sql for signal in signals))
        .groupBy(*READING_KEY)
        .agg(*named(**latest_value_exprs))
    )
    return join_lookup(history, backfill_df, READING_KEY).selectExpr(
        *map(quoted, [*history.columns, *latest_value_exprs])
    )


def reconcile(
    records: DataFrame, history: DataFrame, signals: Sequence[str] = HISTORY_SIGNALS
) -> DataFrame:
    """Count readings per device and day that are only streamed, only stored, matching or mismatched.

    Both sides are unioned and reduced in one aggregation, which needs one shuffle and no join.
    """
    columns = [quoted(signal) for signal in signals]
    combined = select_timestamped(records, *columns).unionByName(
        history.selectExpr(*READING_KEY, "id", *columns), allowMissingColumns=True
    )
    values_match = " AND ".join(
        f"max_by({column}, seq) <=> max_by({column}, id)" for column in columns
    )
    return (
        combined.groupBy(*READING_KEY)
        .agg(
            *named(
                streamed="count(seq) > 0", stored="count(id) > 0", equal=values_match
            )
        )
        .groupBy("device_id", *named(day_ms=floor_to("timestamp", DAY_MS)))
        .agg(
            *named(
                only_streamed="count_if(NOT stored)",
                only_stored="count_if(NOT streamed)",
                agreeing="count_if(streamed AND stored AND equal)",
                differing="count_if(streamed AND stored AND NOT equal)",
            )
        )
    )


def newest(history: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` latest rows by timestamp, with their rank as ``place``. On ties, later arrivals rank first."""
    top_k = history.orderBy(F.desc("timestamp"), F.desc("id")).limit(k)
    return top_k.selectExpr(
        "*", "row_number() OVER (ORDER BY timestamp DESC, id DESC) AS place"
    )


def get_latest_per_device(history: DataFrame, k: int = 30) -> DataFrame:
    """Return the ``k`` latest readings for each device, with their rank as ``place``.

    Spark also applies the limit before the window's shuffle, so a high-volume device shuffles only ``k`` rows per task.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC) AS place"
    )
    readings = get_history_readings(history, *_payload_columns(history))
    return readings.selectExpr(*map(quoted, history.columns), rank_expr).where(
        f"place <= {k}"
    )


def _payload_columns(history: DataFrame) -> list[str]:
    return [column for column in history.columns if column not in (*READING_KEY, "id")]
