"""Battery wear, from rainflow counting of the charge and discharge cycles in a vehicle's full history.

A cycle that closes within any slice of a series also closes in the full series. The slices of a high-volume device
are therefore counted in parallel, and only their few residual points are combined in a single task.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from sunwake.functions.sql import named
from sunwake.kernels import rainflow
from sunwake.operators.readings import get_history_readings, series_by_timestamp
from sunwake.sources.scratch import checkpoint_rows

_POINT_COLUMNS = ("device_id", "timestamp", "level")
_TOTAL_COLUMNS = ("full_cycles", "half_cycles", "equivalent_cycles")


def cycle_counts(history: DataFrame) -> DataFrame:
    """Count full, half and equivalent full (100%) cycles per device and whole percent of cycle depth.

    Only ``soc`` values from 0 to 100 are used, and gaps between readings are ignored. A constant ``soc`` has no cycles.
    """
    series = series_by_timestamp(history)
    soc_readings = get_history_readings(history, "soc").where("soc BETWEEN 0 AND 100")
    cycles = _extract_cycles(
        series.sliced(
            soc_readings.selectExpr(*_POINT_COLUMNS[:2], "double(soc) AS level")
        ),
        series.partition,
    )
    if series.cuts:
        slice_results = checkpoint_rows(_aggregate_by_depth(cycles, *_POINT_COLUMNS))
        residual_counts = _aggregate_by_depth(
            _extract_cycles(
                slice_results.where("level IS NOT NULL").select(*_POINT_COLUMNS),
                series.key,
            ),
            "device_id",
        )
        partial_counts = residual_counts.unionByName(
            slice_results.where("level IS NULL").select(residual_counts.columns)
        )
        counts = partial_counts.groupBy("device_id", "depth_pct").agg(
            *named(**{name: f"sum({name})" for name in _TOTAL_COLUMNS})
        )
    else:
        counts = _aggregate_by_depth(cycles, "device_id")
    return counts.where("depth_pct IS NOT NULL")


def _extract_cycles(points: DataFrame, key: Sequence[str]) -> DataFrame:
    sorted_points = points.repartition(*key).sortWithinPartitions(*key, "timestamp")
    return sorted_points.mapInArrow(
        partial(rainflow.cycles, key=key), rainflow.CYCLE_SCHEMA
    )


def _aggregate_by_depth(cycles: DataFrame, *key: str) -> DataFrame:
    total_exprs = (
        "count_if(halves = 2)",
        "count_if(halves = 1)",
        "sum(depth * halves / 200)",
    )
    return cycles.groupBy(*key, *named(depth_pct="int(depth)")).agg(
        *named(**dict(zip(_TOTAL_COLUMNS, total_exprs)))
    )
