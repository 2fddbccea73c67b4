"""Compute the exact covariance of integer vectors from sums of squares, using the polarisation identity.

Cov(X, Y) = (Var(X + Y) - Var(X) - Var(Y)) / 2. This subtraction would suffer catastrophic cancellation in floating
point, so everything before the final division uses integers: int64 where it cannot overflow, and Python's
arbitrary-precision integers otherwise. Totals are emitted as `DIGIT_SCHEMA` rows, which Spark can sum.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from sunwake.llm.kernels.arrays import to_lists

# Each row contributes ``value * 2**power`` to the total at index ``place``.
DIGIT_SCHEMA = "place long, power int, value long"

_DIGIT_BITS = 32
_VALUES_PER_BLOCK = 1 << 16
_MIN_BLOCK_ROWS = 512
_LONG_LIMIT = 1 << 63


@dataclass(frozen=True)
class Centre:
    """The exact mean of ``count`` vectors, represented as ``whole + remainder / count``."""

    count: int
    whole: np.ndarray
    remainder: np.ndarray

    @classmethod
    def of(cls, totals: np.ndarray) -> "Centre":
        """Compute the mean from the aggregated output of `vector_sums`."""
        count, sums = totals[0], totals[1:]
        return cls(
            count,
            (sums // max(count, 1)).astype(np.int64),
            (sums % max(count, 1)).astype(np.int64),
        )

    @property
    def width(self) -> int:
        return len(self.whole)

    def square_sums(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute the sums of squares of each centred dimension and each pairwise sum, in upper-triangular order."""
        totals = np.zeros(self.width * (self.width + 1) // 2, object)
        for _, vectors in _iter_matrix_blocks(batches, self.width):
            centred = np.ascontiguousarray((vectors - self.whole).T)
            centred = _widen_to_fit(
                centred, len(vectors) * (2 * _max_abs(centred)) ** 2
            )
            block_sums = []
            for dim, values in enumerate(centred):
                terms = values + centred[dim:]
                terms[0] = values
                block_sums.append(np.einsum("ij,ij->i", terms, terms))
            totals += np.concatenate(block_sums).astype(object)
        return _split_into_digits(totals)

    def covariance(self, square_sums: np.ndarray) -> np.ndarray:
        """Compute the population covariance from the aggregated `square_sums`, rounding each entry only once."""
        rows, cols = np.triu_indices(self.width)
        is_diagonal = rows == cols
        remainder = self.remainder.astype(object)
        variances = (
            self.count * square_sums
            - (remainder[rows] + np.where(is_diagonal, 0, remainder[cols])) ** 2
        )
        diagonal = variances[is_diagonal]
        numerators = np.where(
            is_diagonal, 2 * variances, variances - diagonal[rows] - diagonal[cols]
        )
        matrix = np.zeros((self.width, self.width))
        matrix[rows, cols] = matrix[cols, rows] = numerators / max(2 * self.count**2, 1)
        return matrix

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return each vector's squared distance from the mean, scaled by ``count**2``, or null on int64 overflow."""
        centred = vectors - self.whole
        centred = _widen_to_fit(
            centred, self.width * (self.count * (_max_abs(centred) + 1)) ** 2
        )
        totals = np.square(self.count * centred - self.remainder).sum(axis=1)
        overflows = totals >= _LONG_LIMIT
        return pa.array(np.where(overflows, 0, totals).astype(np.int64), mask=overflows)

    def projected(
        self, batches: Iterable[pa.RecordBatch], matrix: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Replace column ``x`` with ``deviation`` and ``whitened``, the centred vector multiplied by ``matrix``."""
        for block, vectors in _iter_matrix_blocks(batches, self.width):
            whitened = to_lists(
                self._times(vectors, matrix).ravel(),
                np.arange(len(block) + 1) * matrix.shape[1],
            )
            block = block.drop_columns("x").append_column(
                "deviation", self.deviations(vectors)
            )
            yield block.append_column("whitened", whitened)

    def projected_moments(
        self, batches: Iterable[pa.RecordBatch], matrix: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the Gram matrix of the projections with a leading column of ones, keyed by flat index ``place``."""
        moments = np.zeros((matrix.shape[1] + 1,) * 2)
        for _, vectors in _iter_matrix_blocks(batches, self.width):
            coordinates = np.column_stack(
                [np.ones(len(vectors)), self._times(vectors, matrix)]
            )
            moments += coordinates.T @ coordinates
        yield pa.record_batch(
            {"place": np.arange(moments.size), "value": moments.ravel()}
        )

    def _times(self, vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return (vectors - self.whole - self.remainder / self.count) @ matrix


def vector_sums(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Return the vector count followed by the sum of each dimension, as `DIGIT_SCHEMA` rows."""
    totals = np.zeros(1 + width, object)
    for _, vectors in _iter_matrix_blocks(batches, width):
        totals[0] += len(vectors)
        totals[1:] += (
            _widen_to_fit(vectors, len(vectors) * _max_abs(vectors))
            .sum(axis=0)
            .astype(object)
        )
    return _split_into_digits(totals)


def combine_digits(digits: pa.Table, size: int) -> np.ndarray:
    indexes, powers, values = (column.to_numpy() for column in digits.columns)
    totals = np.zeros(size, object)
    np.add.at(totals, indexes, values.astype(object) << powers.astype(object))
    return totals


def _split_into_digits(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    signs = np.sign(totals).astype(np.int64)
    remaining = np.abs(totals)
    for power in count(0, _DIGIT_BITS):
        if not len(indexes := np.flatnonzero(remaining)):
            return
        values = signs[indexes] * (remaining[indexes] % (1 << _DIGIT_BITS)).astype(
            np.int64
        )
        yield pa.record_batch(
            {
                "place": indexes,
                "power": np.full(len(indexes), power, np.int32),
                "value": values,
            }
        )
        remaining >>= _DIGIT_BITS


def _iter_matrix_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        rows_per_block = max(_VALUES_PER_BLOCK // width, _MIN_BLOCK_ROWS)
        for start in range(0, len(batch), rows_per_block):
            block = batch.slice(start, rows_per_block)
            yield block, block["x"].flatten().to_numpy().reshape(-1, width)


def _max_abs(values: np.ndarray) -> int:
    return int(np.abs(values).max())


def _widen_to_fit(values: np.ndarray, bound: int) -> np.ndarray:
    """Cast the values to Python integers if results up to ``bound`` would overflow int64."""
    return values if bound < _LONG_LIMIT else values.astype(object)
