"""Planar geometry kernels for inputs of bounded size: track segments and grid tiles."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from sunwake.kernels.batches import groups

SEGMENT_KEY = ["device_id", "stretch_ms"]

_POINTS_PER_CHUNK = 50_000


def simplify_stretches(
    batches: Iterable[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Simplify each track segment with `douglas_peucker`. Short segments are processed together in chunks.

    If a ``side`` column is present, points where it is 0 are never used as split points.
    """

    def simplify_chunk(
        chunk_batches: list[pa.RecordBatch], offsets: list[int]
    ) -> list[pa.RecordBatch]:
        points = pa.Table.from_batches(chunk_batches).combine_chunks()
        x, y = (points[axis].to_numpy().astype(np.float64) for axis in ("lon", "lat"))
        can_split = (
            points["side"].to_numpy() != 0
            if "side" in points.column_names
            else np.ones(len(x), bool)
        )
        first = np.array(offsets[:-1])
        last = np.array(offsets[1:]) - 1
        return points.filter(
            douglas_peucker(x, y, first, last, tolerance, can_split)
        ).to_batches()

    buffer, offsets = [], [0]
    for _, segment in groups(batches, SEGMENT_KEY):
        segment_batches = list(segment)
        buffer += segment_batches
        offsets.append(offsets[-1] + sum(map(len, segment_batches)))
        if offsets[-1] >= _POINTS_PER_CHUNK:
            yield from simplify_chunk(buffer, offsets)
            buffer, offsets = [], [0]
    if buffer:
        yield from simplify_chunk(buffer, offsets)


def douglas_peucker(
    x: np.ndarray,
    y: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    tolerance: float,
    can_split: np.ndarray,
) -> np.ndarray:
    """Return a mask of the points to keep in the polylines running from each index in ``first`` to that in ``last``.

    Implements Douglas and Peucker (1973), splitting all segments at the same recursion depth at once. Ties go to the
    earliest point. A segment is not split if ``can_split`` is false for its farthest point.
    """
    keep_mask = np.zeros(len(x), bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        starts = np.cumsum(sizes) - sizes
        points = np.arange(sizes.sum()) + np.repeat(first + 1 - starts, sizes)
        dx, dy = x[last] - x[first], y[last] - y[first]
        length = np.repeat(np.sqrt(dx * dx + dy * dy), sizes)
        px = x[points] - np.repeat(x[first], sizes)
        py = y[points] - np.repeat(y[first], sizes)
        cross = np.abs(np.repeat(dx, sizes) * py - np.repeat(dy, sizes) * px)
        distance = np.divide(
            cross, length, out=np.sqrt(px * px + py * py), where=length > 0
        )
        max_distance = np.maximum.reduceat(distance, starts)
        farthest = np.minimum.reduceat(
            np.where(distance == np.repeat(max_distance, sizes), points, len(x)), starts
        )
        split = (max_distance > tolerance) & can_split[farthest]
        keep_mask[farthest[split]] = True
        first = np.append(first[split], farthest[split])
        last = np.append(farthest[split], last[split])
    return keep_mask


def label_tiles(
    batches: Iterable[pa.RecordBatch], steps: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Add a ``label`` column with the smallest ``cell`` of each connected component within a ``tile``.

    ``steps`` are the offsets from a cell to its neighbours.
    """
    for _, tile_batches in groups(batches, ["tile"]):
        tile = pa.Table.from_batches(list(tile_batches))
        cells = tile["cell"].to_pylist()
        unvisited, labels = set(cells), {}
        for seed in sorted(cells):
            frontier = unvisited & {seed}
            while frontier:
                unvisited -= frontier
                labels.update(dict.fromkeys(frontier, seed))
                frontier = {
                    cell + step for cell in frontier for step in steps
                } & unvisited
        yield from tile.append_column(
            "label", pa.array([labels[cell] for cell in cells], pa.int64())
        ).to_batches()
