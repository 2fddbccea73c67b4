"""Four-point rainflow counting (ISO 12110-2) over series that are streamed in batches."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from sunwake.kernels.batches import groups

# ``halves`` is 2 for a full cycle and 1 for a residual point, whose depth is measured from the previous residual point.
CYCLE_SCHEMA = (
    "device_id string, timestamp long, level double, depth double, halves int"
)

_ARROW_TYPES = {
    "device_id": "string",
    "timestamp": "int64",
    "level": "float64",
    "depth": "float64",
    "halves": "int32",
}
_BATCH_ROWS = 10_000


def cycles(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the full cycles and residual points of each series as `CYCLE_SCHEMA` rows.

    The partition must be sorted by ``key`` and then by time, and the first key column must be the device.
    """
    rows: list[tuple] = []
    for (device_id, *_), series_batches in groups(batches, key):
        timestamps, levels = [], []
        for batch in series_batches:
            turning_points = batch.take(_find_turning_points(batch["level"].to_numpy()))
            for point in zip(
                turning_points["timestamp"].to_pylist(),
                turning_points["level"].to_pylist(),
            ):
                rows += [
                    (device_id, None, None, depth, 2)
                    for depth in _pop_closed_cycles(*point, timestamps, levels)
                ]
            if len(rows) >= _BATCH_ROWS:
                yield _to_record_batch(rows)
                rows = []
        depths = [None, *(abs(second - first) for first, second in pairwise(levels))]
        rows += [(device_id, *point, 1) for point in zip(timestamps, levels, depths)]
    if rows:
        yield _to_record_batch(rows)


def _find_turning_points(levels: np.ndarray) -> np.ndarray:
    """Return the indexes of both endpoints and of all peaks and valleys. Consecutive equal levels count as one point."""
    change_indexes = np.flatnonzero(np.diff(levels))
    rising = levels[change_indexes + 1] > levels[change_indexes]
    return np.append(
        0, change_indexes[rising != np.append(rising[1:], ~rising[-1:])] + 1
    )


def _pop_closed_cycles(
    timestamp: int, level: float, timestamps: list[int], levels: list[float]
) -> Iterator[float]:
    """Push a point onto the stack of open turning points, popping each cycle it closes and yielding its depth."""
    if levels and level == levels[-1]:
        return
    if len(levels) > 1 and (levels[-2] < levels[-1]) == (levels[-1] < level):
        del timestamps[-1], levels[-1]
    while len(levels) > 2:
        outer, first, second = levels[-3:]
        if (
            not min(outer, level)
            <= min(first, second)
            <= max(first, second)
            <= max(outer, level)
        ):
            break
        del timestamps[-2:], levels[-2:]
        yield abs(first - second)
    timestamps.append(timestamp)
    levels.append(level)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=pa.schema(_ARROW_TYPES))
