"""Plan sequence packing layouts from a histogram of piece lengths.

Uses non-negative least squares histogram packing (Krell et al., 2021): enumerate patterns of a few lengths that
fill a sequence, fit their repeat counts to the histogram, round the counts, and pack the remaining pieces with
best-fit decreasing. The cost depends on the sequence capacity, not on the corpus size.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

MAX_CELLS = 512

_STEPS_PER_CELL = 4
_TOLERANCE = 1e-7


class Layout(NamedTuple):
    """A group of ``repeats`` sequences that share the same ``runs`` of (length, piece count)."""

    repeats: int
    runs: tuple[tuple[int, int], ...]


def plan_layouts(histogram: dict[int, int], capacity: int) -> list[Layout]:
    """Return layouts with exactly one slot for each piece in ``histogram``, which maps length to count."""
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    remaining = Counter(histogram)
    layouts = fit_layouts(remaining, capacity)
    return pack_best_fit(layouts, remaining, capacity)


def fit_layouts(remaining: Counter, capacity: int) -> list[Layout]:
    """Build layouts from the rounded NNLS solution, subtracting their pieces from ``remaining`` in place.

    Lengths are quantized to at most `MAX_CELLS` cells because the pattern count is quadratic in the cell count.
    """
    cell_width = -(-capacity // MAX_CELLS)
    num_cells = capacity // cell_width
    target_counts = np.zeros(num_cells + 2)
    for length, count in remaining.items():
        target_counts[(length + cell_width // 2) // cell_width] += count
    cells, piece_counts = _enumerate_patterns(num_cells)
    feasible = ((target_counts[cells] >= piece_counts).all(axis=0)).nonzero()[0]
    cells = cells[:, feasible]
    piece_counts = piece_counts[:, feasible]
    # Weight long pieces more heavily, since they are harder to pack if left over.
    weights = np.sqrt(np.arange(len(target_counts)))
    selected, repeats = non_negative_least_squares(
        cells, piece_counts * weights[cells], target_counts * weights
    )
    layouts = []
    # Allocate the integer part of each repeat count first, so that rounding up only uses leftover pieces.
    for rounded in (np.floor(repeats), np.round(repeats) - np.floor(repeats)):
        for pattern_index, count in zip(selected, rounded):
            min_lengths = (
                np.repeat(cells[:, pattern_index], piece_counts[:, pattern_index])
                * cell_width
                - cell_width // 2
            )
            layouts += _fill_pattern(
                [range(low, low + cell_width) for low in min_lengths],
                int(count),
                remaining,
                capacity,
            )
    return layouts


def _enumerate_patterns(num_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns that fill a sequence, as two three-row arrays: cell indices and piece counts per cell.

    Covers all combinations of up to three pieces and, for short-text corpora, many equal pieces plus one other.
    """
    patterns = []
    for short in range(num_cells // 3 + 1):
        for middle in range(short, (num_cells - short) // 2 + 1):
            patterns.append(Counter((num_cells - short - middle, middle, short)))
        for count in range(3, num_cells // short + 1) if short else ():
            patterns.append(
                Counter({short: count}) + Counter([num_cells - short * count])
            )
    terms = [
        ([term for term in pattern.items() if term[0]] + [(0, 0)] * 2)[:3]
        for pattern in patterns
    ]
    cells, piece_counts = np.array(terms).T
    return cells, piece_counts


def non_negative_least_squares(
    rows: np.ndarray, values: np.ndarray, target: np.ndarray
) -> tuple[list, np.ndarray]:
    """Solve NNLS with the Lawson-Hanson active-set method and return the active columns and their coefficients.

    Column ``j`` of the sparse matrix holds ``values[:, j]`` at row indices ``rows[:, j]``. The solution has no more
    active columns than the matrix has rows, so rounding it adds little error. The inverse Gram matrix is updated
    incrementally as columns enter and leave the active set.
    """
    active: list[int] = []
    gram_inverse = np.zeros((0, 0))
    solution = np.zeros(0)
    norms = np.linalg.norm(values, axis=0)
    correlations = (values * target[rows]).sum(axis=0)
    for _ in range(_STEPS_PER_CELL * len(target) if rows.size else 0):
        fitted = np.bincount(
            rows[:, active].ravel(), (values[:, active] * solution).ravel(), len(target)
        )
        gains = (values * (target - fitted).take(rows)).sum(axis=0) / norms
        entering = int(gains.argmax())
        column = np.bincount(rows[:, entering], values[:, entering], len(target))
        dot_products = (values[:, active] * column[rows[:, active]]).sum(axis=0)
        projection = np.append(gram_inverse @ dot_products, -1)
        schur_complement = column @ column - dot_products @ projection[:-1]
        if (
            gains[entering] <= _TOLERANCE * target.max()
            or schur_complement <= _TOLERANCE
        ):
            break
        gram_inverse = np.pad(gram_inverse, (0, 1)) + np.outer(
            projection, projection / schur_complement
        )
        active = [*active, entering]
        solution = np.append(solution, 0)
        while ((unconstrained := gram_inverse @ correlations[active]) < 0).any():
            steps = np.divide(
                solution,
                solution - unconstrained,
                out=np.full(len(unconstrained), np.inf),
                where=unconstrained < 0,
            )
            leaving = int(steps.argmin())
            solution = np.delete(
                solution + steps[leaving] * (unconstrained - solution), leaving
            )
            gram_inverse -= np.outer(
                gram_inverse[leaving],
                gram_inverse[leaving] / gram_inverse[leaving, leaving],
            )
            gram_inverse = np.delete(
                np.delete(gram_inverse, leaving, axis=0), leaving, axis=1
            )
            del active[leaving]
        solution = unconstrained
    return active, solution


def _fill_pattern(
    pattern: list[range], repeats: int, remaining: Counter, capacity: int
) -> list[Layout]:
    """Fill a pattern up to ``repeats`` times, picking each cell's longest piece that leaves room for the others."""
    layouts = []
    while repeats:
        min_lengths = [
            min((length for length in cell if remaining[length]), default=0)
            for cell in pattern
        ]
        selected, slack = Counter(), capacity - sum(min_lengths)
        for cell, min_length in zip(pattern, min_lengths):
            candidates = [
                length
                for length in cell
                if remaining[length] > selected[length] and length - min_length <= slack
            ]
            if not candidates:
                return layouts
            selected[candidates[-1]] += 1
            slack -= candidates[-1] - min_length
        num_sequences = min(
            repeats,
            *(
                remaining[length] // num_pieces
                for length, num_pieces in selected.items()
            ),
        )
        remaining.subtract(
            {
                length: num_sequences * num_pieces
                for length, num_pieces in selected.items()
            }
        )
        layouts.append(Layout(num_sequences, tuple(selected.items())))
        repeats -= num_sequences
    return layouts


def pack_best_fit(
    layouts: list[Layout], remaining: Counter, capacity: int
) -> list[Layout]:
    """Pack the remaining pieces using best-fit decreasing. Sequences with the same layout are updated in bulk."""
    by_free_space: list[list[Layout]] = [[] for _ in range(capacity + 1)]
    for layout in layouts:
        by_free_space[
            capacity - sum(length * num_pieces for length, num_pieces in layout.runs)
        ].append(layout)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            best_fit = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else Layout(count, ())
            )
            num_pieces = min(free_space // length, count)
            num_sequences = min(best_fit.repeats, count // num_pieces)
            by_free_space[free_space - length * num_pieces].append(
                Layout(num_sequences, (*best_fit.runs, (length, num_pieces)))
            )
            if best_fit.runs and num_sequences < best_fit.repeats:
                by_free_space[free_space].append(
                    Layout(best_fit.repeats - num_sequences, best_fit.runs)
                )
            count -= num_sequences * num_pieces
    return [layout for bucket in by_free_space for layout in bucket]
