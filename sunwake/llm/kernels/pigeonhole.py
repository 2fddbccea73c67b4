"""Pigeonhole signatures for exact set similarity joins (Deng, Li, Wen and Feng, 2015).

Sets are grouped into bands by size, and each band hash-partitions the shingle universe into its own number of
segments. Two similar sets differ in a bounded number of shingles. Each set gives every segment a budget of 0, 1 or 2,
with a total of one more than that bound. A similar set must then differ by less than the budget in some segment,
where the two subsets are either equal or one shingle deletion apart.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunwake.llm.kernels.arrays import (
    chunks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_indexes,
    to_lists,
)
from sunwake.llm.kernels.blocks import Route, partition_into_key_blocks
from sunwake.llm.kernels.shingles import compute_set_digests, hash_shingle_sets

_MAX_SET_SIZE = 1 << 31
_DELETION_KEY_FLAG = np.int64(1 << 62)


class Segments(NamedTuple):
    """Sets partitioned into segments, using one band per set.

    A segment's signature is the sum of its shingle hashes plus a hash of its band and position.
    """

    counts: np.ndarray
    signatures: np.ndarray
    sizes: np.ndarray
    of_shingle: np.ndarray

    def after_deletions(self, hashes: np.ndarray) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle deleted."""
        return self.signatures.take(self.of_shingle) - hashes.view(np.int64)


@dataclass(frozen=True)
class Scheme:
    """Signature scheme for shingles of ``width`` words and a Jaccard similarity of at least ``threshold``.

    A pair is matched in the band of its smaller set, which is either the larger set's band or the one below it.
    """

    width: int
    threshold: Fraction
    band_tops: np.ndarray

    @classmethod
    def of(cls, width: int, threshold: Fraction) -> "Scheme":
        """Build the size bands. Band 0 holds the empty set, and bands stay 5% wide for thresholds near 1."""
        ratio = min(threshold, Fraction(19, 20))
        upper_bounds = [0]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append((upper_bounds[-1] + 1) // ratio)
        return cls(width, threshold, np.array(upper_bounds))

    def fingerprints(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each set's size, digest, segment count and the minimum number of segments a similar set must share."""
        for chunk in chunks(batches):
            hashes, offsets = hash_shingle_sets(chunk["text"], self.width)
            sizes = np.diff(offsets)
            digests = compute_set_digests(hashes, offsets)
            bands, _, max_distances = map(np.array, zip(*self._placements(sizes)))
            segment_counts = self._segment_counts(bands)
            columns = {
                "n_shingles": sizes,
                "owner": digests[:, 0],
                "digest": digests[:, 1],
            }
            columns |= {
                "n_segments": segment_counts.sum(axis=0),
                "needed": (segment_counts - max_distances).min(axis=0),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text_key": chunk["text_key"], **columns}
            )

    def signature_blocks(
        self, batches: Iterable[pa.RecordBatch], route: Route
    ) -> Iterator[pa.RecordBatch]:
        """Partition all segment signatures into key blocks.

        The owner is the first half of the set's digest, so exact duplicates are counted once.
        """

        def iter_signatures() -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                hashes, offsets = hash_shingle_sets(chunk["text"], self.width)
                sizes = np.diff(offsets)
                owners = compute_set_digests(hashes, offsets)[:, 0]
                for bands, _, _ in self._placements(sizes):
                    segments = self._segments(hashes, sizes, bands)
                    yield pa.record_batch(
                        {
                            "key": segments.signatures,
                            "owner": np.repeat(owners, segments.counts),
                        }
                    )

        return partition_into_key_blocks(iter_signatures(), route)

    def screened(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter out sets with too many unshared segments to be similar to any other set.

        The remaining sets get a ``keys`` column to be counted next, holding their segment signatures and the
        deletion neighbourhoods they may probe.
        """
        for chunk in chunks(batches):
            hashes, offsets = hash_shingle_sets(chunk["text"], self.width)
            sizes = np.diff(offsets)
            is_candidate = np.zeros(len(chunk), bool)
            keys = []
            for bands, distances, max_distances in self._placements(sizes):
                segments = self._segments(hashes, sizes, bands)
                match_counts = _lookup_key_counts(chunk, "shared", segments.signatures)
                rows = row_indexes(segments.counts)
                is_candidate |= (
                    np.bincount(rows, match_counts == 0, len(chunk)) <= max_distances
                )
                deletion_mask = _select_deletion_candidates(
                    segments, match_counts, distances + 1
                )[segments.of_shingle]
                keys.append((rows, segments.signatures))
                keys.append(
                    (
                        row_indexes(sizes)[deletion_mask],
                        segments.after_deletions(hashes)[deletion_mask],
                    )
                )
            yield chunk.append_column(
                "keys", _group_keys_by_row(keys, len(chunk))
            ).filter(is_candidate)

    def index_entries(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace the shared and near key counts with each set's ``postings`` and lowest-cost ``probes``."""
        for chunk in chunks(batches):
            hashes, offsets = hash_shingle_sets(chunk["text"], self.width)
            sizes, postings, probes = np.diff(offsets), [], []
            for is_own_band, (bands, distances, _) in zip(
                (True, False), self._placements(sizes)
            ):
                segments = self._segments(hashes, sizes, bands)
                match_counts = _lookup_key_counts(chunk, "shared", segments.signatures)
                deletion_keys = segments.after_deletions(hashes)
                superset_counts = _lookup_key_counts(chunk, "near", segments.signatures)
                subset_counts = np.bincount(
                    segments.of_shingle,
                    _lookup_key_counts(chunk, "near", deletion_keys),
                    len(match_counts),
                )
                extra_costs = np.where(
                    _select_deletion_candidates(segments, match_counts, distances + 1),
                    1 + superset_counts + subset_counts,
                    np.inf,
                )
                budgets = allocate_segment_budgets(
                    segments.counts,
                    _segment_costs(segments, match_counts),
                    extra_costs,
                    distances + 1,
                )
                probes += _build_probe_keys(
                    segments, deletion_keys, match_counts, budgets
                )
                if is_own_band:
                    postings.append((row_indexes(segments.counts), segments.signatures))
                    postings.append(
                        (row_indexes(sizes), deletion_keys ^ _DELETION_KEY_FLAG)
                    )
            entries = chunk.drop_columns(
                ["shared_keys", "shared_counts", "near_keys", "near_counts"]
            )
            entries = entries.append_column(
                "postings", _group_keys_by_row(postings, len(chunk))
            )
            yield entries.append_column(
                "probes", _group_keys_by_row(probes, len(chunk))
            )

    def _placements(
        self, sizes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return the distance bounds for each set's own band and for the band below it.

        Each tuple holds the band, the maximum distance to a smaller match in it, and the maximum to any match in it.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        own_bands = np.searchsorted(self.band_tops, sizes)
        lower_bands = np.maximum(own_bands - 1, 0)
        smaller_set_distances = (
            2 * sizes * (denominator - numerator) // (denominator + numerator)
        )
        lower_band_distances = (
            (sizes + self.band_tops[lower_bands])
            * (denominator - numerator)
            // (denominator + numerator)
        )
        return [
            (own_bands, smaller_set_distances, self._farthest(sizes)),
            (lower_bands, lower_band_distances, lower_band_distances),
        ]

    def _farthest(self, sizes: np.ndarray) -> np.ndarray:
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def _segment_counts(self, bands: np.ndarray) -> np.ndarray:
        """Return 25% more segments than the pigeonhole principle needs, so a set can skip its most frequent ones."""
        return self._farthest(self.band_tops[bands]) * 5 // 4 + 2

    def _segments(
        self, hashes: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> Segments:
        counts = np.where(sizes > 0, self._segment_counts(bands), 0)
        segment_offsets = lengths_to_offsets(counts)
        # Segments are hash ranges, so each segment's shingles are contiguous in a sorted set.
        local_ids = (hashes >> np.uint64(32)) * np.repeat(
            counts.astype(np.uint64), sizes
        ) >> np.uint64(32)
        segment_ids = np.repeat(segment_offsets[:-1], sizes) + local_ids.view(np.int64)
        segment_sizes = np.bincount(segment_ids, minlength=segment_offsets[-1])
        hash_sums = np.diff(
            lengths_to_offsets(hashes.view(np.int64))[lengths_to_offsets(segment_sizes)]
        )
        return Segments(
            counts,
            hash_sums + mix64(concat_ranges(bands << 40, counts)).view(np.int64),
            segment_sizes,
            segment_ids,
        )


def allocate_segment_budgets(
    segment_counts: np.ndarray,
    costs: np.ndarray,
    extra_costs: np.ndarray | float,
    totals: np.ndarray,
) -> np.ndarray:
    """Allocate each set's total budget across its segments at minimum cost.

    A segment's first unit costs ``costs``, the number of other sets that share it, and its second unit costs
    ``costs + extra_costs``. The second unit is never cheaper than the first, so greedy allocation is optimal.
    """
    rows = np.tile(row_indexes(segment_counts), 2)
    cost_order = np.lexsort((np.concatenate([costs, costs + extra_costs]), rows))
    selected = cost_order[
        concat_ranges(0, 2 * segment_counts) < totals[rows[cost_order]]
    ]
    return np.bincount(selected % len(costs), minlength=len(costs))


def _segment_costs(segments: Segments, match_counts: np.ndarray) -> np.ndarray:
    """Return each segment's probe cost. Shared empty segments cost the most, since they can match disjoint sets."""
    return np.where(
        (segments.sizes == 0) & (match_counts > 0),
        _MAX_SET_SIZE,
        match_counts.astype(np.int64),
    )


def _select_deletion_candidates(
    segments: Segments, match_counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Flag segments whose second budget unit could be much cheaper than the costliest first unit their set needs."""
    rows = row_indexes(segments.counts)
    costs = _segment_costs(segments, match_counts)
    max_costs = np.zeros(len(totals), np.int64)
    np.maximum.at(
        max_costs,
        rows,
        costs * allocate_segment_budgets(segments.counts, costs, np.inf, totals),
    )
    return (2 * costs < max_costs[rows]) & (segments.sizes > 1)


def _lookup_key_counts(
    chunk: pa.RecordBatch, prefix: str, keys: np.ndarray
) -> np.ndarray:
    """Look up how many other sets have each key, using the precomputed key and count columns named by ``prefix``."""
    indexes = pc.index_in(keys, chunk[f"{prefix}_keys"].flatten()).fill_null(-1)
    return (
        np.append(chunk[f"{prefix}_counts"].flatten().to_numpy(), 1)[indexes.to_numpy()]
        - 1
    )


def _build_probe_keys(
    segments: Segments,
    deletion_keys: np.ndarray,
    match_counts: np.ndarray,
    budgets: np.ndarray,
) -> list[tuple]:
    """Return ``(rows, keys)`` pairs that probe for segments that are equal, one shingle larger and one smaller."""
    rows = row_indexes(segments.counts)
    exact_mask = (budgets > 0) & (match_counts > 0)
    near_mask = budgets > 1
    deletion_mask = near_mask[segments.of_shingle]
    return [
        (rows[exact_mask], segments.signatures[exact_mask]),
        (rows[near_mask], segments.signatures[near_mask] ^ _DELETION_KEY_FLAG),
        (rows[segments.of_shingle[deletion_mask]], deletion_keys[deletion_mask]),
    ]


def _group_keys_by_row(row_key_pairs: list[tuple], row_count: int) -> pa.Array:
    rows, keys = map(np.concatenate, zip(*row_key_pairs))
    return to_lists(
        keys[np.argsort(rows, kind="stable")],
        lengths_to_offsets(np.bincount(rows, minlength=row_count)),
    )
