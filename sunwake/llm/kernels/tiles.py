"""Exact Jaccard similarity matching within a bounded group of mostly similar texts.

Each shingle set is represented by its symmetric difference from a pivot: the shingles present in a majority of the
sets. This preserves the Hamming distance between sets, so only the few shingles common to both diffs need counting.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from sunwake.kernels.batches import groups
from sunwake.llm.kernels.arrays import lengths_to_offsets, concat_ranges, row_indexes
from sunwake.llm.kernels.pigeonhole import Scheme
from sunwake.llm.kernels.shingles import encode_shingle_sets

TILE_COLUMNS = ("first_group", "first_part", "second_group", "second_part")


def verified_links(
    batches: Iterable[pa.RecordBatch], scheme: Scheme, every_link: bool
) -> Iterator[pa.RecordBatch]:
    """Yield similarity edges between the two parts of each tile. The partition must be sorted by `TILE_COLUMNS`.

    If ``every_link`` is false, each set is linked only to the representative of its connected component.
    """
    for tile_key, tile_batches in groups(batches, TILE_COLUMNS):
        members = pa.concat_batches(list(tile_batches)).sort_by(
            [("is_first", "descending"), ("id", "ascending")]
        )
        ids = members["id"].to_numpy()
        components = np.arange(len(members))
        split_index = (
            None if tile_key[:2] == tile_key[2:] else members["is_first"].true_count
        )
        for row, matches in _find_similar_pairs(members["text"], split_index, scheme):
            if every_link:
                yield pa.record_batch(
                    {"id": np.full(len(matches), ids[row]), "other": ids[matches]}
                )
            elif np.ptp(to_merge := np.append(components[matches], components[row])):
                components[np.isin(components, to_merge, kind="table")] = to_merge.min()
                if not components.any():
                    break
        if (is_non_root := ids != ids[components]).any():
            yield pa.record_batch(
                {"id": ids[is_non_root], "other": ids[components[is_non_root]]}
            )


def diff_against_pivot(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference from the pivot, as flat shingles and their offsets."""
    num_sets = len(offsets) - 1
    rows = row_indexes(np.diff(offsets))
    in_pivot = 2 * np.bincount(shingles) > num_sets
    pivot = np.flatnonzero(in_pivot)
    is_shared = in_pivot[shingles]
    is_missing = np.ones((num_sets, len(pivot)), bool)
    is_missing[rows[is_shared], (np.cumsum(in_pivot) - 1)[shingles[is_shared]]] = False
    missing_rows, pivot_indices = np.nonzero(is_missing)
    rows = np.append(rows[~is_shared], missing_rows)
    shingles = np.append(shingles[~is_shared], pivot[pivot_indices])
    return shingles[np.argsort(rows, kind="stable")], lengths_to_offsets(
        np.bincount(rows, minlength=num_sets)
    )


def _find_similar_pairs(
    texts: pa.Array, split_index: int | None, scheme: Scheme
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each text's index with those of later similar texts. With ``split_index``, compare only pairs across it."""
    shingles, set_offsets = encode_shingle_sets(texts, scheme.width)
    diffs, offsets = diff_against_pivot(shingles, set_offsets)
    numerator, denominator = scheme.threshold.as_integer_ratio()
    # Each set's contribution to how far a pair would exceed the distance limit if their diffs were disjoint.
    excess = (denominator + numerator) * np.diff(offsets) - (
        denominator - numerator
    ) * np.diff(set_offsets)
    indexed_slice = slice(offsets[split_index or 0], None)
    postings = row_indexes(np.diff(offsets))[indexed_slice][
        np.argsort(diffs[indexed_slice])
    ]
    lengths = np.bincount(diffs[indexed_slice], minlength=shingles.max() + 1)
    starts = lengths_to_offsets(lengths)
    for row in range(len(texts) - 1 if split_index is None else split_index):
        row_diff = diffs[offsets[row] : offsets[row + 1]]
        first_candidate = split_index or row + 1
        overlap = np.bincount(
            postings[concat_ranges(starts[row_diff], lengths[row_diff])],
            minlength=len(texts),
        )[first_candidate:]
        matches = np.flatnonzero(
            excess[row] + excess[first_candidate:]
            <= 2 * (denominator + numerator) * overlap
        )
        if len(matches):
            yield row, first_candidate + matches
