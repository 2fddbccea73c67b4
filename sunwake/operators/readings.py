"""Deduplicate records and history rows into readings: the latest arrival for each device and timestamp.

Spark applies a rank limit both before and after the window's shuffle, so duplicates are dropped within each task
and even a heavily duplicated reading does not cause skew.
"""

from pyspark.sql import DataFrame

from sunwake.functions.sql import quoted
from sunwake.layout import device_key
from sunwake.operators.series import POSITION_SCAN, Series

READING_KEY = ["device_id", "timestamp"]


def select_keyed(records: DataFrame, *expressions: str) -> DataFrame:
    """Select ``device_id`` with its default applied, ``seq`` and the given expressions."""
    return records.selectExpr(f"{device_key()} AS device_id", "seq", *expressions)


def select_timestamped(records: DataFrame, *expressions: str) -> DataFrame:
    """Like `select_keyed`, but also select ``timestamp`` and drop records where it is null."""
    return select_keyed(
        records.where("timestamp IS NOT NULL"), "timestamp", *expressions
    )


def deduplicate_readings(df: DataFrame, order_by: str) -> DataFrame:
    """Keep the first row for each reading, sorted by the SQL clause ``order_by``.

    The timestamp comes first in the partition key because Spark sorts by a prefix of the first column, and
    device ids share a common prefix.
    """
    rank_expr = f"row_number() OVER (PARTITION BY timestamp, device_id ORDER BY {order_by}) AS _rank"
    return df.selectExpr("*", rank_expr).where("_rank = 1").drop("_rank")


def get_history_readings(history: DataFrame, *columns: str) -> DataFrame:
    """Return ``id``, ``device_id``, ``timestamp`` and the given columns from each reading's latest history row."""
    return deduplicate_readings(history.select("id", *READING_KEY, *columns), "id DESC")


def get_record_readings(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``device_id``, ``seq``, ``timestamp`` and the given columns from each reading's latest record."""
    return deduplicate_readings(
        select_timestamped(records, *map(quoted, columns)), "seq DESC"
    )


def series_by_arrival(records: DataFrame, row_count: int | None = None) -> Series:
    """Build a `Series` of each device's records, ordered by ``seq``."""
    return Series.measure(
        select_keyed(records), ["device_id"], ["seq"], row_count=row_count
    )


def series_by_timestamp(df: DataFrame, *tie_breakers: str) -> Series:
    """Build a `Series` of each device's readings ordered by ``timestamp``, sized from the source records or history."""
    keys_df = df.selectExpr(f"{device_key()} AS device_id", "timestamp", *tie_breakers)
    return Series.measure(keys_df, ["device_id"], ["timestamp", *tie_breakers])


def with_position(records: DataFrame) -> DataFrame:
    """Apply the default device id and add ``position``, the record's zero-based arrival index within its device."""
    value_columns = [
        quoted(column)
        for column in records.columns
        if column not in ("device_id", "seq")
    ]
    numbered = series_by_arrival(records).scan(
        select_keyed(records, *value_columns), position=POSITION_SCAN
    )
    return numbered.selectExpr(*map(quoted, records.columns), "position")
