"""Build Burrows-Wheeler transforms (BWTs) of string shards and merge them without re-sorting their suffixes.

The merge refines an interleave of the shards' rows by one symbol per pass (Holt and McMillan, 2014). The pass in
which two adjacent rows first differ gives their longest common prefix (LCP) length (Egidi and Manzini, 2017).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from sunwake.llm.kernels.arrays import changes, lengths_to_offsets, chunk_ranges

END = 0
SHARD_BYTES = 30_000


class BurrowsWheelerTransform(NamedTuple):
    """The start position and preceding symbol of each suffix of a shard, in sorted suffix order."""

    positions: np.ndarray
    symbols: np.ndarray


def transform(text: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of concatenated `END`-terminated strings. Terminators sort first, ordered by position."""
    positions = _build_suffix_array(text)
    return BurrowsWheelerTransform(positions, text[positions - 1])


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' rows, numbered consecutively across shards, sorted by their first ``depth`` symbols.

    Returns the interleave and the LCP array: each row's common prefix length with the previous, capped at ``depth``.
    """
    shard_offsets = lengths_to_offsets([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    # The last-to-first (LF) mapping gives the row of the suffix that is one symbol longer.
    lf_mapping = np.empty(len(symbols), np.intp)
    for shard, offset in zip(shards, shard_offsets):
        lf_mapping[offset + np.argsort(shard.symbols, kind="stable")] = (
            offset + np.arange(len(shard.symbols))
        )
    end_rows = lf_mapping[symbols == END]
    is_fixed_boundary = changes(np.sort(symbols, kind="stable"))
    is_fixed_boundary[: len(end_rows)] = True

    interleave = np.arange(len(symbols))
    block_ids = np.zeros(len(symbols), np.int32)
    lcp = np.zeros(len(symbols), np.min_scalar_type(depth))
    for _ in range(depth):
        order = np.argsort(symbols.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave.take(order))
        interleave[: len(end_rows)] = end_rows
        is_boundary = changes(block_ids.take(order)) | is_fixed_boundary
        if is_boundary.all():
            break
        lcp += ~is_boundary
        block_ids = np.cumsum(is_boundary, dtype=np.int32)
    return interleave, lcp


def find_min_owners(
    data: np.ndarray,
    offsets: np.ndarray,
    owners: np.ndarray,
    depth: int,
    shard_bytes: int = SHARD_BYTES,
) -> np.ndarray:
    """For each byte position, return the minimum owner of any string containing the ``depth`` bytes starting there."""
    alphabet = np.cumsum(np.bincount(data) > 0)
    text = np.insert(
        alphabet.astype(np.min_scalar_type(alphabet[-1])).take(data), offsets[1:], END
    )
    sizes = np.diff(offsets) + 1
    text_offsets = lengths_to_offsets(sizes)
    ranges = [
        (text_offsets[first], text_offsets[last])
        for first, last in chunk_ranges(sizes, shard_bytes)
    ]
    shards = [transform(text[start:end]) for start, end in ranges]
    interleave, lcp = merge(shards, depth)
    positions = np.concatenate(
        [start + shard.positions for shard, (start, _) in zip(shards, ranges)]
    )[interleave]
    starts = np.flatnonzero(lcp < depth)
    min_owners = np.repeat(owners, sizes)
    min_owners[positions] = np.repeat(
        np.minimum.reduceat(min_owners[positions], starts),
        np.diff(starts, append=len(text)),
    )
    return min_owners[text != END]


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by generalized prefix doubling.

    Each round's sort key packs as many ranks from the previous round as fit in an int64 alongside the position.
    """
    is_end = text == END
    position_bits = len(text).bit_length()
    ranks = np.where(
        is_end, np.cumsum(is_end), text.astype(np.int64) + np.count_nonzero(is_end)
    )
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = np.zeros(len(text), np.int64)
        for step in range(ranks_per_key):
            shifted_ranks = ranks[step * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys = np.sort(keys << position_bits | np.arange(len(text)))
        positions = keys & (1 << position_bits) - 1
        is_new_rank = changes(keys >> position_bits)
        if is_new_rank.all():
            return positions
        ranks[positions] = np.cumsum(is_new_rank)
        prefix_length *= ranks_per_key
