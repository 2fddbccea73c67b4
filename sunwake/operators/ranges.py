"""Aggregates over many time ranges at once.

A direct range join costs O(requests * rows) for a high-volume device. Instead, history is rolled up once into
hierarchical time buckets, and each request is answered from the largest buckets fully contained in its range.
A request joins with at most two groups of sibling buckets per level, regardless of the range's length.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sunwake.functions.sql import MAX_BIGINT, MIN_BIGINT, array, named
from sunwake.layout import device_key
from sunwake.operators.measures import (
    ROWS,
    Measure,
    mean,
    mean_measures,
    build_aggregates,
    build_merge_aggregates,
)

# A bucket spans 2**width milliseconds: 1 ms, then roughly 4 seconds, 4 minutes, 5 hours, 12 days and so on.
_BUCKET_WIDTH_BITS = (0, 12, 18, 24, 30, 40, 51, 63)
_LEVELS = list(zip(_BUCKET_WIDTH_BITS, _BUCKET_WIDTH_BITS[1:]))


def aggregate_ranges(
    requests: DataFrame, history: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute the measures for each request's device over ``[start_ms, end_ms)``; null if the range has no rows.

    A null bound leaves that side of the range unbounded.
    """
    probes = _build_range_probes(requests)
    buckets = _build_bucket_rollups(history, measures)
    key_conditions = [
        probes[column] == buckets[column] for column in ("device_id", "width", "parent")
    ]
    range_conditions = [
        probes.first_ms <= buckets.from_ms,
        buckets.to_ms <= probes.last_ms,
    ]
    return (
        probes.join(buckets, key_conditions + range_conditions, "left")
        .groupBy("request_id")
        .agg(*build_merge_aggregates(measures))
    )


def _explode_levels_sql(levels: list[tuple[int, int]]) -> str:
    return f"inline({array(f'struct({width} AS width, {parent_width} AS parent_width)' for width, parent_width in levels)})"


def _last_offset_sql(width: str) -> str:
    """Return a SQL expression for the offset from a bucket's first millisecond to its last."""
    return f"~shiftleft(-1L, {width})"


def _build_bucket_rollups(
    history: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Build the non-empty buckets for all levels. Coarser levels roll up a finer one instead of the raw rows."""

    def roll_up(finer_buckets: DataFrame, levels: list[tuple[int, int]]) -> DataFrame:
        bucket_start = named(from_ms="shiftleft(shiftright(from_ms, width), width)")
        exploded = finer_buckets.selectExpr(
            "device_id", "from_ms", *measures, _explode_levels_sql(levels)
        )
        return exploded.groupBy(
            "device_id", "width", "parent_width", *bucket_start
        ).agg(*build_merge_aggregates(measures))

    ms_buckets = (
        history.groupBy("device_id", *named(from_ms="timestamp"))
        .agg(*build_aggregates(measures))
        .selectExpr("*", _explode_levels_sql(_LEVELS[:1]))
    )
    four_second_buckets = roll_up(ms_buckets, _LEVELS[1:2])
    return (
        ms_buckets.unionByName(four_second_buckets)
        .unionByName(roll_up(four_second_buckets, _LEVELS[2:]))
        .selectExpr(
            "*",
            "shiftright(from_ms, parent_width) AS parent",
            f"from_ms | {_last_offset_sql('width')} AS to_ms",
        )
    )


def _build_range_probes(requests: DataFrame) -> DataFrame:
    """Return the partially covered parent buckets for each request and level (at most two).

    Children of a fully covered parent are skipped because the parent is aggregated one level up.
    """
    parent_start = "shiftleft(parent, parent_width)"
    parent_end = f"({parent_start} | {_last_offset_sql('parent_width')})"
    boundary_parents = "array_distinct(array(shiftright(first_ms, parent_width), shiftright(last_ms, parent_width)))"
    parent_fully_covered = f"parent_width < {_BUCKET_WIDTH_BITS[-1]} AND first_ms <= {parent_start} AND {parent_end} <= last_ms"
    return (
        requests.selectExpr(
            "request_id",
            f"{device_key()} AS device_id",
            f"nvl(start_ms, {MIN_BIGINT}) AS first_ms",
            f"if(end_ms IS NULL, {MAX_BIGINT}, try_subtract(end_ms, 1)) AS last_ms",
            _explode_levels_sql(_LEVELS),
        )
        .where(
            f"width = 0 OR nvl(try_subtract(last_ms, first_ms) >= {_last_offset_sql('width')}, true)"
        )
        .selectExpr("*", f"explode({boundary_parents}) AS parent")
        .where(f"NOT nvl({parent_fully_covered}, false)")
    )


def summarize_range_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the row count, time span, max speed, min state of charge and mean power for each requested range."""
    measures = {
        "readings": ROWS,
        "earliest": Measure("min", "timestamp"),
        "newest": Measure("max", "timestamp"),
        "max_speed": Measure.of_finite("max", "speed"),
        "min_soc": Measure.of_finite("min", "soc"),
        **mean_measures("pack_power"),
    }
    return aggregate_ranges(requests, history, measures).selectExpr(
        "request_id",
        "nvl(readings, 0) AS readings",
        "earliest AS first_ms",
        "newest AS last_ms",
        "max_speed",
        "min_soc",
        mean("pack_power"),
    )
