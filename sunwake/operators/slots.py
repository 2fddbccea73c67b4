"""Helpers for reports with one row per signal. A *slot* is a signal's index in the list that a job processes."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.catalog import Signal
from sunwake.functions.bitsets import WORD_BITS
from sunwake.functions.signals import as_doubles
from sunwake.functions.sql import named

_CHUNK_BITS = WORD_BITS // 3


def explode_slot_values(records: DataFrame, signals: Iterable[Signal]) -> DataFrame:
    """Unpivot the non-null signal values to (``slot``, ``value``) rows, with the values cast to double.

    The array is built in a separate projection because Spark skips codegen for an explode that reads a wide row.
    """
    packed_df = records.selectExpr(f"{as_doubles(signals)} AS packed")
    return packed_df.selectExpr("posexplode_outer(packed) AS (slot, value)").where(
        "value IS NOT NULL"
    )


def aggregate_by_slot(
    df: DataFrame, bitsets: Sequence[str], num_slots: int, aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute partial ``aggregates`` per device and ``slot``, turning each bitset column into a membership flag.

    Full bitsets vary between records, but short chunks of them have low cardinality. Pre-aggregating by chunk
    value leaves few rows to explode into one row per slot.
    """
    word_index = f"int(first_slot div {WORD_BITS})"
    shift = f"first_slot % {WORD_BITS}"
    chunk_exprs = {
        name: f"shiftright({name}[{word_index}], {shift}) & {2**_CHUNK_BITS - 1}"
        for name in bitsets
    }
    return (
        df.selectExpr(
            "*", f"explode(sequence(0, {num_slots - 1}, {_CHUNK_BITS})) AS first_slot"
        )
        .groupBy("device_id", "first_slot", *named(**chunk_exprs))
        .agg(*named(**aggregates))
        .selectExpr(
            "*",
            f"explode(sequence(first_slot, least(first_slot + {_CHUNK_BITS}, {num_slots}) - 1)) AS slot",
        )
        .selectExpr(
            "device_id",
            "slot",
            *aggregates,
            *(f"getbit({n}, slot - first_slot) = 1 AS {n}" for n in bitsets),
        )
    )


def fill_missing_slots(
    per_slot_df: DataFrame, num_slots: int, count_columns: Sequence[str]
) -> DataFrame:
    """Add the missing slots to a report with at most one row per slot, filling ``count_columns`` with 0."""
    all_slots_df = per_slot_df.sparkSession.range(
        0, num_slots, numPartitions=1
    ).selectExpr("int(id) AS slot")
    return all_slots_df.join(F.broadcast(per_slot_df), "slot", "left").fillna(
        0, list(count_columns)
    )
