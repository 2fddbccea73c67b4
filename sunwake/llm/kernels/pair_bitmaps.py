"""An inverted index from linked id pairs to the documents containing them, stored as compressed bit-sliced bitmaps.

Each document has a ``serial`` number whose high bits identify a ``segment`` of 65,536 documents. Within a segment, a
document's bit is set in plane *k* of a pair if bit *k* of its link count for that pair is set. A plane stores only its
nonzero 16-bit words, each as a uint32 with the word in the low half and the word's index in the high half.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunwake.kernels.batches import groups
from sunwake.llm.kernels.aligner import iter_linked_ids
from sunwake.llm.kernels.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    row_indexes,
    runs,
    chunk_ranges,
    to_binary,
    to_lists,
)

BITMAP_SCHEMA = "a int, b int, segment long, planes array<binary>"
SEGMENT_BITS = 16
ID_BITS = 21

_WORD_BITS = 16
_NUMBER_BITS = 12
_WORD_INDEX_BITS = 5
_WORDS_PER_FLUSH = 1 << 21
_WORDS_PER_CHUNK = 1 << 17


class BitmapWords(NamedTuple):
    """Decoded bitmap words: each word's ``row``, ``plane``, index within the plane (``number``) and ``bits``."""

    row: np.ndarray
    plane: np.ndarray
    number: np.ndarray
    bits: np.ndarray

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """For each set bit, return its word's index in these arrays and its document's index within the segment."""
        bit_positions = np.flatnonzero(
            np.unpackbits(self.bits.view(np.uint8), bitorder="little").view(bool)
        )
        word_indices = bit_positions // _WORD_BITS
        return word_indices, self.number.take(word_indices) * _WORD_BITS + (
            bit_positions & _WORD_BITS - 1
        )


def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build `BITMAP_SCHEMA` rows from alignments. A pair may have several rows per segment, with disjoint documents."""
    for (segment,), segment_batches in groups(batches, ["segment"]):
        buffer = []
        for chunk, a_ids, b_ids in iter_linked_ids(segment_batches):
            documents = np.repeat(
                _low(chunk["serial"].to_numpy(), SEGMENT_BITS),
                chunk["n_links"].to_numpy(),
            )
            buffer += _iter_plane_words(
                b_ids.astype(np.int64) << ID_BITS | a_ids, documents
            )
            if sum(len(bits) for _, bits in buffer) >= _WORDS_PER_FLUSH:
                yield _build_bitmap_batch(segment, buffer)
                buffer = []
        if buffer:
            yield _build_bitmap_batch(segment, buffer)


def popcounts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each row's documents (popcount of the OR of its planes) and links (weighted sum of plane popcounts)."""
    for chunk, words in _decode_bitmap_words(batches):
        keys, merged_bits = _merge_words_by_key(
            words.row << _NUMBER_BITS | words.number, words.bits
        )
        n_documents = _sum_by_index(
            keys >> _NUMBER_BITS, np.bitwise_count(merged_bits), len(chunk)
        )
        n_links = _sum_by_index(
            words.row, np.bitwise_count(words.bits) << words.plane, len(chunk)
        )
        yield pa.record_batch(
            {
                "a": chunk["a"],
                "b": chunk["b"],
                "n_documents": n_documents,
                "n_links": n_links,
            }
        )


def scores(
    batches: Iterable[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum the per-pair score columns in ``names`` over the links of each document ``serial``."""
    for (segment,), segment_batches in groups(batches, ["segment"]):
        totals = np.zeros((len(names), 1 << SEGMENT_BITS), np.int64)
        for chunk, words in _decode_bitmap_words(segment_batches):
            word_indices, documents = words.postings()
            for name, total in zip(names, totals):
                np.add.at(
                    total,
                    documents,
                    (chunk[name].to_numpy().take(words.row) << words.plane).take(
                        word_indices
                    ),
                )
        scored = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            {
                "serial": segment << SEGMENT_BITS | scored,
                **dict(zip(names, totals[:, scored])),
            }
        )


def postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode bitmaps into one row per set bit: the pair, the document's ``serial`` and the bit's ``n_links``."""
    for chunk, words in _decode_bitmap_words(batches):
        word_indices, documents = words.postings()
        rows = chunk.select(["a", "b", "segment"]).take(words.row[word_indices])
        serials = rows["segment"].to_numpy() << SEGMENT_BITS | documents
        yield pa.record_batch(
            {
                "a": rows["a"],
                "b": rows["b"],
                "serial": serials,
                "n_links": 1 << words.plane[word_indices],
            }
        )


def _iter_plane_words(
    pairs: np.ndarray, documents: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the links' bitmap words one plane at a time, as packed (pair, plane, word index) keys and their bits."""
    links = np.sort(pairs << SEGMENT_BITS | documents)
    starts, link_counts = runs(links)
    for plane in range(int(link_counts.max(initial=0)).bit_length()):
        plane_links = links.take(starts[link_counts >> plane & 1 > 0])
        documents = _low(plane_links, SEGMENT_BITS)
        keys = (
            plane_links >> SEGMENT_BITS << _WORD_INDEX_BITS | plane
        ) << _NUMBER_BITS | documents // _WORD_BITS
        yield _merge_words_by_key(
            keys, (1 << (documents & _WORD_BITS - 1)).astype("<u2")
        )


def _merge_words_by_key(
    keys: np.ndarray, bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the OR of each key's words. Keys come in sorted runs, which a stable sort merges."""
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    starts, _ = runs(keys)
    return keys.take(starts), np.bitwise_or.reduceat(bits.take(order), starts)


def _build_bitmap_batch(
    segment: int, buffer: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    keys, bits = _merge_words_by_key(*map(np.concatenate, zip(*buffer)))
    starts, sizes = runs(keys >> _NUMBER_BITS)
    pairs, planes = np.divmod(keys[starts] >> _NUMBER_BITS, 1 << _WORD_INDEX_BITS)
    pair_starts, nonempty_counts = runs(pairs)
    plane_offsets = lengths_to_offsets(planes[pair_starts + nonempty_counts - 1] + 1)
    plane_sizes = _sum_by_index(
        np.repeat(plane_offsets[:-1], nonempty_counts) + planes,
        sizes,
        plane_offsets[-1],
    )
    packed = to_binary(
        _low(keys, _NUMBER_BITS).astype("<u4") << _WORD_BITS | bits,
        lengths_to_offsets(plane_sizes),
    )
    b_ids, a_ids = (
        ids.astype(np.int32) for ids in np.divmod(pairs[pair_starts], 1 << ID_BITS)
    )
    segments = np.full(len(pair_starts), segment)
    return pa.record_batch(
        {
            "a": a_ids,
            "b": b_ids,
            "segment": segments,
            "planes": to_lists(packed, plane_offsets),
        }
    )


def _decode_bitmap_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, BitmapWords]]:
    for batch in filter(len, batches):
        plane_counts = pc.list_value_length(batch["planes"]).to_numpy()
        row_offsets = from_binary(batch["planes"].flatten(), "<u4")[1][
            lengths_to_offsets(plane_counts)
        ]
        for start, end in chunk_ranges(np.diff(row_offsets), _WORDS_PER_CHUNK):
            chunk, counts = batch[start:end], plane_counts[start:end]
            packed, offsets = from_binary(chunk["planes"].flatten(), "<u4")
            row, plane = (
                np.repeat(indices, np.diff(offsets))
                for indices in (row_indexes(counts), concat_ranges(0, counts))
            )
            yield chunk, BitmapWords(
                row, plane, packed >> _WORD_BITS, packed.astype("<u2")
            )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values.astype(np.int64, copy=False))
    return sums


def _low(values: np.ndarray, bits: int) -> np.ndarray:
    return values & (1 << bits) - 1
