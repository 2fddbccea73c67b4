"""Simplify each drive's GPS track with the Douglas-Peucker algorithm.

The algorithm splits a segment (a "stretch") at the fix farthest from its chord, then processes both halves
independently. Segments too large for one task are split by Spark, with one aggregation per pass. The rest are
simplified in memory.

On a circuit, each split removes only about one lap from one end. These passes therefore alternate with one in
which a single task resolves all splits near both endpoints. That task only needs the first visit to each position
in the middle of the segment.
"""

from functools import partial, reduce
from itertools import cycle

from pyspark.sql import DataFrame

from sunwake.functions.geo import HAS_FIX
from sunwake.functions.sql import literal, named
from sunwake.kernels.geometry import SEGMENT_KEY, simplify_stretches
from sunwake.layout import DRIVE_PAUSE_MS
from sunwake.operators.joins import broadcast_if_small
from sunwake.operators.readings import get_history_readings, series_by_timestamp
from sunwake.operators.series import latest, previous
from sunwake.session import get_task_count
from sunwake.sources.scratch import checkpoint_rows

TOLERANCE_DEGREES = 0.00005
MAX_FIXES_IN_MEMORY = 500_000

_OUTPUT_COLUMNS = ("id", "device_id", "track_start_ms", "timestamp", "lat", "lon")


def simplify_tracks(
    history: DataFrame,
    tolerance: float = TOLERANCE_DEGREES,
    max_fixes: int = MAX_FIXES_IN_MEMORY,
) -> DataFrame:
    """Return the retained fixes with their track's start time. ``max_fixes`` only affects how work is distributed."""
    series, readings = series_by_timestamp(history).staged(
        get_history_readings(history, "lat", "lon").where(HAS_FIX)
    )
    fixes = series.scan(readings, before_ms=previous("timestamp"))
    track_start_expr = (
        f"if(try_subtract(timestamp, before_ms) <= {DRIVE_PAUSE_MS}, null, timestamp)"
    )
    stretches = series.scan(fixes, track_start_ms=latest(track_start_expr)).selectExpr(
        *_OUTPUT_COLUMNS, "track_start_ms AS stretch_ms", "false AS is_copy"
    )
    if history.count() > max_fixes:
        stretches = _split_long_segments(stretches, tolerance, max(max_fixes, 2))
    return (
        _simplify_in_memory(stretches, tolerance)
        .where("NOT is_copy")
        .select(*_OUTPUT_COLUMNS)
    )


def _simplify_in_memory(stretches: DataFrame, tolerance: float) -> DataFrame:
    return (
        stretches.repartition(get_task_count(stretches.sparkSession), *SEGMENT_KEY)
        .sortWithinPartitions(*SEGMENT_KEY, "timestamp")
        .mapInArrow(partial(simplify_stretches, tolerance=tolerance), stretches.schema)
    )


def _split_long_segments(
    stretches: DataFrame, tolerance: float, max_fixes: int
) -> DataFrame:
    """Split segments until none has more than ``max_fixes`` fixes. Short segments skip the remaining passes."""
    chord_aggregates = {
        "fixes": "count(*)",
        "end_ms": "max(timestamp)",
        "x": "double(min_by(lon, timestamp))",
        "y": "double(min_by(lat, timestamp))",
        "dx": "double(max_by(lon, timestamp)) - min_by(lon, timestamp)",
        "dy": "double(max_by(lat, timestamp)) - min_by(lat, timestamp)",
    }
    short_segments = []
    for split_fn in cycle(
        (_split, partial(_split_near_endpoints, max_fixes=max_fixes))
    ):
        stretches = checkpoint_rows(stretches)
        chords = checkpoint_rows(
            stretches.groupBy(*SEGMENT_KEY)
            .agg(*named(**chord_aggregates))
            .where(f"fixes > {max_fixes}")
        )
        count = chords.count()
        if not count:
            return reduce(DataFrame.unionByName, short_segments, stretches)
        short_segments.append(
            stretches.join(broadcast_if_small(chords, count), SEGMENT_KEY, "anti")
        )
        long_segments = stretches.join(broadcast_if_small(chords, count), SEGMENT_KEY)
        stretches = split_fn(long_segments, count, tolerance).select(stretches.columns)


def _split_near_endpoints(
    long_segments: DataFrame, count: int, tolerance: float, max_fixes: int
) -> DataFrame:
    """Apply all splits within about ``max_fixes / 2`` fixes of either endpoint, until the next falls in the middle.

    Each retained fix becomes its own segment. Segments with too many distinct positions in the middle are unchanged.
    """
    margin_ms = f"(end_ms - stretch_ms) / fixes * {max_fixes // 2}"
    side = f"CASE WHEN timestamp - stretch_ms <= {margin_ms} THEN -1 ELSE int(end_ms - timestamp <= {margin_ms}) END"
    with_side = long_segments.selectExpr(
        *_OUTPUT_COLUMNS, "stretch_ms", "is_copy", f"{side} AS side"
    )
    dedup_key = f"lat, lon, if(side = 0, null, timestamp), {', '.join(SEGMENT_KEY)}"
    ranked = with_side.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {dedup_key} ORDER BY timestamp) AS visit"
    )
    deduplicated = checkpoint_rows(ranked.where("visit = 1"))
    small_segments = (
        deduplicated.groupBy(*SEGMENT_KEY).count().where(f"count <= {2 * max_fixes}")
    )
    simplified = checkpoint_rows(
        _simplify_in_memory(
            deduplicated.join(
                broadcast_if_small(small_segments, count), SEGMENT_KEY, "semi"
            ),
            tolerance,
        )
    )
    bound_exprs = named(
        from_ms="max(if(side < 0, timestamp, null))",
        to_ms="min(if(side > 0, timestamp, null))",
    )
    middle_bounds = broadcast_if_small(
        simplified.groupBy(*SEGMENT_KEY).agg(*bound_exprs), count
    )
    in_middle = "timestamp >= from_ms AND timestamp <= to_ms"
    resolved = simplified.join(middle_bounds, SEGMENT_KEY).where(
        f"NOT ({in_middle} OR is_copy)"
    )
    remaining = long_segments.join(middle_bounds, SEGMENT_KEY, "left").where(
        f"from_ms IS NULL OR {in_middle}"
    )
    return remaining.selectExpr(
        *_OUTPUT_COLUMNS, "nvl(from_ms, stretch_ms) AS stretch_ms", "is_copy"
    ).union(resolved.select(*_OUTPUT_COLUMNS, "timestamp", "is_copy"))


def _split(long_segments: DataFrame, count: int, tolerance: float) -> DataFrame:
    """Split each of the ``count`` segments at the fix farthest from its chord.

    That fix starts the second half, and a copy of it ends the first. Segments that are already within
    ``tolerance`` are reduced to their two endpoints.
    """
    distance = """if(
        dx = 0 AND dy = 0,
        sqrt((lon - x) * (lon - x) + (lat - y) * (lat - y)),
        abs(dx * (lat - y) - dy * (lon - x)) / sqrt(dx * dx + dy * dy)
    )"""
    split_points = (
        long_segments.selectExpr(*SEGMENT_KEY, "timestamp", f"-{distance} AS nearness")
        .where(f"nearness < {literal(-float(tolerance))}")
        .groupBy(*SEGMENT_KEY)
        .agg(*named(cut_ms="min(struct(nearness, timestamp)).timestamp"))
    )
    segment_starts = """CASE
        WHEN timestamp > cut_ms THEN array(cut_ms)
        WHEN timestamp = cut_ms THEN array(cut_ms, stretch_ms)
        ELSE array(stretch_ms)
    END"""
    return (
        long_segments.join(broadcast_if_small(split_points, count), SEGMENT_KEY, "left")
        .where("cut_ms IS NOT NULL OR timestamp IN (stretch_ms, end_ms)")
        .selectExpr(
            *_OUTPUT_COLUMNS,
            "is_copy",
            f"posexplode({segment_starts}) AS (copy, half_ms)",
        )
        .selectExpr(
            *_OUTPUT_COLUMNS, "half_ms AS stretch_ms", "is_copy OR copy > 0 AS is_copy"
        )
    )
