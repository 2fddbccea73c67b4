"""Iterate over the groups in a sorted partition without loading an entire group into memory."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def groups(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[tuple, Iterator]]:
    """Yield each ``key`` value with an iterator over its consecutive batch slices. Key columns must be non-null."""
    for key_value, slices in groupby(_split_by_key(batches, key), key=itemgetter(0)):
        yield key_value, map(itemgetter(1), slices)


def group_start_mask(batch: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row of each ``key`` group in a non-empty batch."""
    is_group_start = np.zeros(len(batch), bool)
    is_group_start[0] = True
    for name in key:
        is_group_start[1:] |= (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
    return is_group_start


def _split_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in filter(len, batches):
        starts = np.flatnonzero(group_start_mask(batch, key))
        key_values = zip(*(batch[name].take(starts).to_pylist() for name in key))
        for key_value, (start, end) in zip(
            key_values, pairwise([*starts.tolist(), len(batch)])
        ):
            yield key_value, batch.slice(start, end - start)
