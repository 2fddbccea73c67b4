"""Pairwise means and co-moments of columns, each computed over the rows where both columns are finite."""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PAIR_MOMENTS_SCHEMA = "a long, b long, n double, mean_a double, mean_b double, squares_a double, squares_b double, products double"

# A centred sum below this fraction of the raw sum of squares has lost too much precision to cancellation
# and is recomputed.
_CANCELLATION_THRESHOLD = 1e-4


class Moments(NamedTuple):
    """Square matrices in which ``[i, j]`` describes column ``i`` over the rows where ``i`` and ``j`` are both finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def compute_block_moments(columns: np.ndarray) -> Moments:
    """Compute the moments of a block of shape (columns, rows). A constant float column has exactly zero ``squares``."""
    finite = np.isfinite(columns)
    mask = finite.astype(np.float64)
    values = np.where(finite, columns, 0)
    column_means = values.sum(axis=1, keepdims=True) / np.maximum(
        mask.sum(axis=1, keepdims=True), 1
    )
    centred = (values - column_means) * mask
    n = mask @ mask.T
    sums = centred @ mask.T
    raw_squares = centred**2 @ mask.T
    offset = sums / np.maximum(n, 1)
    moments = Moments(
        n,
        column_means + offset,
        raw_squares - sums * offset,
        centred @ centred.T - sums * offset.T,
    )
    for i, j in np.argwhere(moments.squares < _CANCELLATION_THRESHOLD * raw_squares):
        both_finite = finite[i] & finite[j]
        x = values[i, both_finite]
        y = values[j, both_finite]
        moments.mean[i, j] = x.mean()
        x -= moments.mean[i, j]
        moments.squares[i, j] = (x * x).sum()
        moments.products[i, j] = moments.products[j, i] = (x * (y - y.mean())).sum()
    return moments._replace(mean=np.where(n > 0, moments.mean, 0))


def merged(first: Moments, second: Moments) -> Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = first.n + second.n
    weight = second.n / np.maximum(n, 1)
    delta = second.mean - first.mean
    return Moments(
        n,
        first.mean + delta * weight,
        first.squares + second.squares + delta**2 * first.n * weight,
        first.products + second.products + delta * delta.T * first.n * weight,
    )


def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's moments, one row per pair of column indexes ``a <= b`` that are both finite in some row."""
    batch_moments = (
        compute_block_moments(
            np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns],
                np.float64,
            )
        )
        for batch in batches
    )
    if (first := next(batch_moments, None)) is None:
        return
    n, mean, squares, products = reduce(merged, batch_moments, first)
    a, b = np.nonzero(np.triu(n))
    columns = [
        a,
        b,
        n[a, b],
        mean[a, b],
        mean[b, a],
        squares[a, b],
        squares[b, a],
        products[a, b],
    ]
    yield pa.record_batch(
        columns, names=[field.split()[0] for field in PAIR_MOMENTS_SCHEMA.split(", ")]
    )
