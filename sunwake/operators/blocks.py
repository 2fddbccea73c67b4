"""Window functions over a device's readings with a bounded lookback or lookahead.

Readings are partitioned by device and time block, and those near a block boundary are replicated into
the adjacent block. A device has at most one reading per millisecond, so partition size is bounded regardless
of skew between devices, and a single shuffle is enough.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sunwake.functions.times import HOUR_MS, floor_div
from sunwake.operators.measures import Measure


def assign_overlapping_blocks(
    readings: DataFrame, back_ms: int = 0, ahead_ms: int = 0, block_ms: int = HOUR_MS
) -> DataFrame:
    """Assign each reading to a time ``block``, and replicate it into adjacent blocks whose windows need it.

    ``own`` is false for the replicas, which must be dropped after applying the window. ``offset_ms`` is the time
    since the start of the block.
    """
    if max(back_ms, ahead_ms) > block_ms:
        raise ValueError(
            f"a window cannot reach further than one block of {block_ms} ms"
        )
    block_offset = f"pmod(timestamp, {block_ms})"
    shifts = f"sequence(-int({block_offset} < {ahead_ms}), int({block_offset} >= {block_ms - back_ms}))"
    return readings.selectExpr("*", f"explode({shifts}) AS shift").selectExpr(
        "* EXCEPT (shift)",
        f"{floor_div('timestamp', block_ms)} + shift AS block",
        f"{block_offset} - shift * {block_ms}L AS offset_ms",
        "shift = 0 AS own",
    )


def block_window_sql(frame: str = "", *, descending: bool = False) -> str:
    """Build the window clause for the output of `assign_overlapping_blocks`."""
    return f"OVER (PARTITION BY device_id, block ORDER BY offset_ms {'DESC' if descending else 'ASC'} {frame})"


def min_gap_frame_sql(gap_ms: int) -> str:
    """Build a range frame of all rows at least ``gap_ms`` before the current row in window order."""
    return f"RANGE BETWEEN UNBOUNDED PRECEDING AND {gap_ms} PRECEDING"


def with_previous_reading(
    readings: DataFrame, within_ms: int, *columns: str
) -> DataFrame:
    """Add ``step_ms``, the time since the device's previous reading, and its values as ``previous_<column>``.

    ``step_ms`` is null if there is no previous reading within ``within_ms``; the lagged columns are then undefined.
    """
    step_sql = f"offset_ms - lag(offset_ms) {block_window_sql()}"
    return (
        assign_overlapping_blocks(readings, back_ms=within_ms)
        .selectExpr(
            *readings.columns,
            "own",
            f"if({step_sql} <= {within_ms}, {step_sql}, null) AS step_ms",
            *(
                f"lag({column}) {block_window_sql()} AS previous_{column}"
                for column in columns
            ),
        )
        .where("own")
        .drop("own")
    )


def with_trailing_measures(
    readings: DataFrame,
    span_ms: int,
    measures: Mapping[str, Measure],
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Add measures over a trailing window: ``(t - span_ms, t]`` if ``inclusive``, otherwise ``[t - span_ms, t)``.

    Spark recomputes a sliding frame for every row, which is quadratic in the logging rate. With blocks as
    long as the span, the frame is a prefix of the reading's block plus a suffix of the previous block. Both
    are running aggregates, and nothing is subtracted, so a spike cannot cause precision loss in later results.
    """
    prefix_window = block_window_sql(min_gap_frame_sql(0 if inclusive else 1))
    suffix_window = block_window_sql(
        min_gap_frame_sql(1 if inclusive else 0), descending=True
    )
    measure_exprs = [
        measure.combine(
            f"{measure.where('own').sql} {prefix_window}",
            f"{measure.where('NOT own').sql} {suffix_window}",
        )
        + f" AS {name}"
        for name, measure in measures.items()
    ]
    return (
        assign_overlapping_blocks(readings, back_ms=span_ms, block_ms=span_ms)
        .selectExpr("* EXCEPT (offset_ms)", f"pmod(offset_ms, {span_ms}) AS offset_ms")
        .selectExpr(*readings.columns, "own", *measure_exprs)
        .where("own")
        .drop("own")
    )
