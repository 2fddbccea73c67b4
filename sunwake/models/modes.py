"""K-means clustering of driving modes on speed, pedals and motor power.

MLlib's k-means samples its initial centroids per partition, so its result depends on the file layout.
Here each k-means++ draw and each Lloyd iteration is one aggregation over all records, covering several
initialisations (starts) at once, with hash-based randomness. Only per-cluster results are collected to the driver.
"""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sunwake.functions.sql import all_finite, array, literal, named, has_variance
from sunwake.sources.scratch import checkpoint_rows

MODE_SIGNALS = ("speed", "accelerator_pedal", "regen_brake", "motor_power")

# Lloyd's algorithm has converged once an iteration reassigns at most this fraction of the records.
_CONVERGENCE_THRESHOLD = 0.005


class _IterationResult(NamedTuple):
    """Per-start results: the cluster means, the number of reassigned records, and the explained sum of squares."""

    means: np.ndarray
    moved: np.ndarray
    explained: np.ndarray


def cluster_driving_modes(
    records: DataFrame,
    num_modes: int = 4,
    seed: int = 0,
    num_starts: int = 8,
    max_passes: int = 100,
) -> DataFrame:
    """Assign a ``mode_no`` to each record with all four signals, numbered from 0 by ascending mean speed.

    Raises ``RuntimeError`` if the best of the ``num_starts`` starts has not converged after ``max_passes`` iterations.
    """
    valid_records = records.where(
        f"speed >= 0 AND speed <= 100 AND {all_finite(MODE_SIGNALS)}"
    )
    points, count = _standardise_signals(
        checkpoint_rows(valid_records.select("seq", *MODE_SIGNALS))
    )
    if not count:
        return points.selectExpr("seq", "0 AS mode_no")
    centroids = _init_centroids(points, num_modes, seed, num_starts)
    result = _run_lloyd_iteration(points, centroids, centroids)
    for _ in range(max_passes):
        best_start = result.explained.argmax()
        next_result = _run_lloyd_iteration(points, result.means, centroids)
        if (
            result.explained[best_start] >= 0
            and next_result.moved[best_start] <= _CONVERGENCE_THRESHOLD * count
        ):
            mode_numbers = literal(
                np.argsort(np.lexsort(result.means[best_start].T[::-1])).tolist()
            )
            return _replicate_per_start(points, 1).selectExpr(
                "seq",
                f"{mode_numbers}[{_nearest_centroid_sql(centroids[[best_start]])}] AS mode_no",
            )
        centroids, result = result.means, next_result
    raise RuntimeError(f"the modes have not settled after {max_passes} passes")


def _standardise_signals(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the signals scaled to zero mean and unit variance, and the row count. A constant signal becomes 0."""
    stat_exprs = (
        f"array(avg({signal}), if({has_variance(signal)}, stddev_pop({signal}), 0))"
        for signal in MODE_SIGNALS
    )
    count, *moments = df.selectExpr("count(*)", *stat_exprs).first()
    scaled_exprs = [
        (
            f"({signal} - {literal(mean)}) / {literal(stddev)} AS {signal}"
            if stddev
            else f"0D AS {signal}"
        )
        for signal, (mean, stddev) in zip(MODE_SIGNALS, moments)
    ]
    return df.selectExpr("seq", *scaled_exprs), count


def _replicate_per_start(points: DataFrame, num_starts: int) -> DataFrame:
    return points.selectExpr("*", f"explode(sequence(0, {num_starts - 1})) AS start")


def _squared_distances_sql(centroids: np.ndarray) -> str:
    """Build SQL for the squared distances from a row to each centroid of its start.

    The centroids are embedded as a single constant so that every iteration reuses the same generated code.
    """
    centroids_sql = (
        f"from_json('{json.dumps(centroids.ravel().tolist())}', 'array<double>')"
    )

    def squared_distance_sql(mode: int) -> str:
        offset = f"start * {centroids[0].size} + {mode * len(MODE_SIGNALS)}"
        return " + ".join(
            f"power({name} - {centroids_sql}[{offset} + {axis}], 2)"
            for axis, name in enumerate(MODE_SIGNALS)
        )

    return array(map(squared_distance_sql, range(centroids.shape[1])))


def _nearest_centroid_sql(centroids: np.ndarray) -> str:
    distances = _squared_distances_sql(centroids)
    return f"(int(array_position({distances}, array_min({distances}))) - 1)"


def _init_centroids(
    points: DataFrame, num_modes: int, seed: int, num_starts: int
) -> np.ndarray:
    """Return k-means++ centroids indexed by start, mode and signal, with at most one mode per distinct point.

    Taking the minimum of exponential variates divided by weights samples each point in proportion to its weight.
    """
    centroids = np.empty((num_starts, 0, len(MODE_SIGNALS)))
    for mode in range(num_modes):
        weight = f"array_min({_squared_distances_sql(centroids)})" if mode else "1"
        uniform = f"(shiftrightunsigned(xxhash64(seq, {seed}, start, {mode}), 11) + 1) / {2**53}D"
        candidates = _replicate_per_start(points, num_starts).selectExpr(
            "*", f"try_divide(-ln({uniform}), {weight}) AS race"
        )
        sample_sql = array(f"min_by({signal}, race)" for signal in MODE_SIGNALS)
        samples = sorted(
            candidates.where("race IS NOT NULL")
            .groupBy("start")
            .agg(*named(point=sample_sql))
            .collect()
        )
        if not samples:
            break
        centroids = np.concatenate(
            [centroids, [[row.point] for row in samples]], axis=1
        )
    return centroids


def _run_lloyd_iteration(
    points: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> _IterationResult:
    """Assign each point to its nearest centroid and recompute the cluster means.

    An empty cluster keeps its centroid, and its start gets ``explained = -1`` so that it is not selected.
    """
    assignments = _replicate_per_start(points, len(centroids)).selectExpr(
        "*", f"{_nearest_centroid_sql(centroids)} AS mode"
    )
    aggregates = named(
        size="count(*)",
        mean=array(f"avg({signal})" for signal in MODE_SIGNALS),
        moved=f"count_if(mode != {_nearest_centroid_sql(previous_centroids)})",
    )
    means = centroids.copy()
    sizes = np.zeros(centroids.shape[:2])
    reassigned = np.zeros(centroids.shape[:2])
    for start, mode, *cluster_stats in (
        assignments.groupBy("start", "mode").agg(*aggregates).collect()
    ):
        sizes[start, mode], means[start, mode], reassigned[start, mode] = cluster_stats
    # Round to single precision so that summation order does not break ties between starts with the same clusters.
    explained = (sizes * (means**2).sum(axis=2)).sum(axis=1).astype(np.float32)
    return _IterationResult(
        means, reassigned.sum(axis=1), np.where(sizes.all(axis=1), explained, -1)
    )
