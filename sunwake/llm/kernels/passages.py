"""Split texts into passages so that identical byte windows share a bucket, and remove the duplicate spans.

A window's anchor (its minimizer) is the minimum hash over its substrings of half its length. Identical windows have
the same anchor, and adjacent windows usually do. A passage is a run of consecutive windows with the same anchor.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from sunwake.llm.kernels import bwt
from sunwake.llm.kernels.arrays import (
    changes,
    chunks,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_indexes,
    runs,
    chunk_ranges,
    to_binary,
    to_lists,
)
from sunwake.llm.kernels.blocks import (
    ShuffleHop,
    Route,
    coalesce_batches,
    partition_into_key_blocks,
    unpack_blocks,
)

SPAN_BLOCK_SCHEMA = "bucket int, doc_id array<long>, text_key array<long>, start array<int>, length array<int>"
PASSAGE_BLOCK_SCHEMA = f"{SPAN_BLOCK_SCHEMA}, size array<int>, text binary"
# Size of the skewed-anchor bitmap in 64-bit words. A bitmap bounds memory use however many anchors are skewed.
ANCHOR_BITMAP_WORDS = 1 << 21

_SPAN_COLUMNS = ("doc_id", "text_key", "start", "length")
_BYTE_HASHES = mix64(np.arange(256))
_MAX_WINDOWS = 64
_HASHING_BYTES = 1 << 17
_SLICE_BYTES = 1 << 20
_MERGE_BYTES = 1 << 16


class Passages(NamedTuple):
    """Parallel arrays of each passage's source row, start offset in the concatenated texts, length, anchor and hash."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class PassageSplitter:
    """Splits texts into passages and partitions them by anchor.

    An anchor is skewed if it has too many distinct passages for one bucket. Its windows then use their own hashes as
    anchors. ``crowded`` is a sparse bitmap of skewed anchors: row 0 holds the sorted word indexes, row 1 the words.
    """

    window: int
    route: Route
    crowded: np.ndarray = field(default_factory=lambda: np.zeros((2, 0), np.int64))

    def passages(self, data: np.ndarray, offsets: np.ndarray) -> Passages:
        half_window = (self.window + 1) // 2
        hashes = _sliding_reduce(_BYTE_HASHES.take(data), half_window, _combine_hashes)
        anchors = _sliding_reduce(
            hashes,
            self.window - half_window + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        if self.crowded.size:
            starts, run_lengths = runs(anchors)
            is_skewed = self._is_crowded(anchors[starts])
            positions = concat_ranges(starts[is_skewed], run_lengths[is_skewed])
            anchors[positions] = _combine_hashes(
                hashes[positions],
                hashes[positions + self.window - half_window],
                self.window,
            )
        is_run_start = changes(anchors)
        is_run_start[offsets[offsets < len(is_run_start)]] = True
        starts = np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        ends = np.minimum(
            np.append(starts, len(is_run_start))[1:],
            offsets[rows + 1] - self.window + 1,
        )
        # Split long runs, since periodic text never changes anchor. Windows that cross a text boundary are dropped.
        counts = -(-np.maximum(ends - starts, 0) // _MAX_WINDOWS)
        run_ids = row_indexes(counts)
        starts = starts[run_ids] + _MAX_WINDOWS * concat_ranges(0, counts)
        lengths = np.minimum(ends[run_ids] - starts, _MAX_WINDOWS) + self.window - 1
        passage_hashes = _combine_hashes(
            hashes[starts], hashes[starts + lengths - half_window], self.window
        )
        return Passages(
            rows[run_ids],
            starts,
            lengths,
            anchors[starts].view(np.int64),
            passage_hashes.view(np.int64),
        )

    def variety(
        self, batches: Iterable[pa.RecordBatch], one_in: int
    ) -> Iterator[pa.RecordBatch]:
        """Sample passages by hash at a rate of 1 / ``one_in``, with each one's anchor and its bitmap position."""
        for chunk in self._slices(batches):
            passages = self.passages(*from_binary(chunk["text"]))
            sample = mix64(passages.hashes) % np.uint64(one_in) == 0
            word_indexes, bit_masks = _anchor_bit_positions(passages.anchors[sample])
            sample = {
                "anchor": passages.anchors[sample],
                "passage": passages.hashes[sample],
            }
            yield pa.record_batch({**sample, "number": word_indexes, "word": bit_masks})

    def anchor_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def extract_anchors(chunk: pa.RecordBatch) -> pa.RecordBatch:
            passages = self.passages(*from_binary(chunk["text"]))
            return pa.record_batch(
                {"key": passages.anchors, "owner": chunk["doc_id"].take(passages.rows)}
            )

        return partition_into_key_blocks(
            map(extract_anchors, self._slices(batches)), self.route
        )

    def passage_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Select the passages whose anchor is in ``shared_keys`` and partition them by anchor."""
        return map(
            _partition_by_anchor,
            coalesce_batches(map(self._shared_passages, self._slices(batches))),
            self.route.first_hops(),
        )

    def relayed_passages(self, blocks: pa.Table, hop: ShuffleHop) -> pa.RecordBatch:
        spans = dict(zip(_SPAN_COLUMNS, unpack_blocks(blocks, *_SPAN_COLUMNS)))
        texts = _unpack_texts(blocks)
        return _partition_by_anchor(
            pa.record_batch({**spans, "anchor": self._anchors(texts), "text": texts}),
            hop,
        )

    def repeated_spans(self, blocks: pa.Table, hop: ShuffleHop) -> pa.RecordBatch:
        """Find the spans in one bucket that also occur in an earlier document, and partition them by document."""
        doc_ids, text_keys, starts, lengths, payload_sizes = unpack_blocks(
            blocks, *_SPAN_COLUMNS, "size"
        )
        unique_texts, codes, min_doc_ids = _deduplicate_strings(
            _unpack_texts(blocks), doc_ids
        )
        min_owners, text_offsets = self._least_owners(unique_texts, min_doc_ids)
        # A passage shuffled without its text is a known full duplicate, so treat it as a single window.
        window_counts = np.where(payload_sizes > 0, lengths - self.window + 1, 1)
        passage_ids = row_indexes(window_counts)
        window_offsets = concat_ranges(0, window_counts)
        owners = min_owners.take(
            text_offsets[codes][passage_ids] + window_offsets, mode="clip"
        )
        is_duplicate = (payload_sizes == 0)[passage_ids] | (
            owners < doc_ids[passage_ids]
        )
        run_starts, run_lengths = runs(passage_ids, is_duplicate)
        run_starts, run_lengths = (
            run_starts[is_duplicate[run_starts]],
            run_lengths[is_duplicate[run_starts]],
        )
        duplicate_rows = passage_ids[run_starts]
        spans = {
            "doc_id": doc_ids[duplicate_rows],
            "text_key": text_keys[duplicate_rows],
            "start": (starts[duplicate_rows] + window_offsets[run_starts]).astype(
                np.int32
            ),
            "length": (run_lengths + (lengths - window_counts)[duplicate_rows]).astype(
                np.int32
            ),
        }
        return hop.packed(spans["doc_id"], spans)

    def _is_crowded(self, anchors: np.ndarray) -> np.ndarray:
        (word_indexes, words), (query_indexes, query_masks) = (
            self.crowded,
            _anchor_bit_positions(anchors),
        )
        positions = np.minimum(
            np.searchsorted(word_indexes, query_indexes), len(word_indexes) - 1
        )
        return (word_indexes[positions] == query_indexes) & (
            words[positions] & query_masks != 0
        )

    def _anchors(self, texts: pa.Array) -> np.ndarray:
        """Return the anchor of each passage, or 0 if it was shuffled without its text."""
        anchors = np.zeros(len(texts), np.int64)
        for start, end in chunk_ranges(
            pc.binary_length(texts).to_numpy(), _HASHING_BYTES
        ):
            passages = self.passages(*from_binary(texts[start:end]))
            anchors[start + passages.rows] = passages.anchors
        return anchors

    def _slices(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield chunks of bounded size, with each text's starting byte offset in ``base``.

        Very long texts are split into overlapping slices so that every window is fully contained in one slice.
        """
        for chunk in chunks(batches, max_bytes=_HASHING_BYTES):
            last_text, _ = from_binary(chunk["text"][-1:])
            short_rows = chunk[:-1] if len(last_text) > _SLICE_BYTES else chunk
            yield short_rows.append_column("base", pa.repeat(0, len(short_rows)))
            for base in range(
                0, len(last_text) if len(short_rows) < len(chunk) else 0, _SLICE_BYTES
            ):
                text = last_text[base : base + _SLICE_BYTES + self.window - 1].tobytes()
                yield chunk[-1:].drop_columns("text").append_column(
                    "text", [text]
                ).append_column("base", [base])

    def _shared_passages(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = from_binary(chunk["text"])
        passages = self.passages(data, offsets)
        is_shared = pc.is_in(passages.anchors, chunk["shared_keys"].flatten()).to_numpy(
            zero_copy_only=False
        )
        rows, starts, lengths, anchors, _ = (column[is_shared] for column in passages)
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "text_key": chunk["text_key"].take(rows),
                "start": (
                    starts - offsets[rows] + chunk["base"].to_numpy()[rows]
                ).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors,
                "text": to_binary(
                    data.take(concat_ranges(starts, lengths)),
                    lengths_to_offsets(lengths),
                ),
            }
        )

    def _least_owners(
        self, texts: pa.Array, owners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `bwt.find_min_owners` for every byte of the passages, along with the passage offsets.

        Only passages with the same anchor can share a window, so anchors are merged a few at a time to keep the
        arrays in cache. Passages are sorted by owner so that each shard is a range of documents. Anchors with a
        single passage are skipped, as there is nothing to merge.
        """
        data, offsets = from_binary(texts)
        sizes = np.diff(offsets)
        anchors = self._anchors(texts)
        order = np.argsort(anchors)
        order = order[sizes[order] > 0]
        _, counts = runs(anchors[order])
        order = order[np.repeat(counts > 1, counts)]
        group_offsets = lengths_to_offsets(counts[counts > 1])
        min_owners = np.append(np.repeat(owners, sizes), 0)
        for start, end in chunk_ranges(
            np.diff(lengths_to_offsets(sizes[order])[group_offsets]), _MERGE_BYTES
        ):
            rows = order[group_offsets[start] : group_offsets[end]]
            rows = rows[np.argsort(owners[rows])]
            positions = concat_ranges(offsets[rows], sizes[rows])
            min_owners[positions] = bwt.find_min_owners(
                data[positions],
                lengths_to_offsets(sizes[rows]),
                owners[rows],
                self.window,
            )
        return min_owners, offsets


def relayed_spans(blocks: pa.Table, hop: ShuffleHop) -> pa.RecordBatch:
    spans = dict(zip(_SPAN_COLUMNS, unpack_blocks(blocks, *_SPAN_COLUMNS)))
    return hop.packed(spans["doc_id"], spans)


def spans_by_document(blocks: pa.Table) -> pa.Table:
    """Return one row per document, with its spans sorted and any overlapping or adjacent spans merged."""
    doc_ids, text_keys, starts, lengths = unpack_blocks(blocks, *_SPAN_COLUMNS)
    order = np.lexsort((starts, text_keys, doc_ids))
    doc_ids, text_keys, starts, ends = (
        doc_ids[order],
        text_keys[order],
        starts[order],
        (starts + lengths)[order],
    )
    doc_shifts = np.cumsum(changes(doc_ids, text_keys)) << 32
    max_ends = np.maximum.accumulate(doc_shifts + ends)
    group_starts = np.flatnonzero(doc_shifts + starts > np.append(-1, max_ends[:-1]))
    spans = pa.StructArray.from_arrays(
        [starts[group_starts], np.maximum.reduceat(ends, group_starts)],
        ["start", "end"],
    )
    doc_starts, _ = runs(doc_shifts[group_starts])
    keys = {
        "doc_id": doc_ids[group_starts[doc_starts]],
        "text_key": text_keys[group_starts[doc_starts]],
    }
    return pa.table(
        {**keys, "spans": to_lists(spans, np.append(doc_starts, len(group_starts)))}
    )


def without_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with ``kept``, the bytes that remain after removing the ``spans``."""
    for chunk in chunks(batches):
        data, offsets = from_binary(chunk["text"])
        starts, ends = (
            bound.to_numpy() for bound in chunk["spans"].flatten().flatten()
        )
        span_counts = pc.list_value_length(chunk["spans"]).to_numpy()
        kept_bytes = np.delete(
            data,
            concat_ranges(np.repeat(offsets[:-1], span_counts) + starts, ends - starts),
        )
        removed_before = lengths_to_offsets(ends - starts)[
            lengths_to_offsets(span_counts)
        ]
        yield chunk.drop_columns("text").append_column(
            "kept", to_binary(kept_bytes, offsets - removed_before)
        )


def _anchor_bit_positions(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's word index and bit mask in a bitmap of `ANCHOR_BITMAP_WORDS` words."""
    bit_indexes = (mix64(anchors) % np.uint64(64 * ANCHOR_BITMAP_WORDS)).view(np.int64)
    return bit_indexes // 64, 1 << bit_indexes % 64


def _partition_by_anchor(passages: pa.RecordBatch, hop: ShuffleHop) -> pa.RecordBatch:
    """Partition passages by anchor. Among identical passages, only those of the earliest document keep their text.

    The rest are known duplicates and are partitioned by document instead, so that a passage found in a third of the
    corpus does not skew a bucket. Each block's texts are concatenated and compressed, because Spark's own codec
    compresses short pieces of prose poorly.
    """
    doc_ids = passages["doc_id"].to_numpy()
    _, codes, min_doc_ids = _deduplicate_strings(passages["text"], doc_ids)
    is_duplicate = (min_doc_ids[codes] < doc_ids) | (
        pc.binary_length(passages["text"]).to_numpy() == 0
    )
    payloads = pc.if_else(is_duplicate, b"", passages["text"])
    columns = {name: passages[name] for name in _SPAN_COLUMNS} | {
        "size": pc.binary_length(payloads),
        "text": payloads,
    }
    blocks = hop.packed(
        np.where(is_duplicate, doc_ids, passages["anchor"].to_numpy()), columns
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = [compress(from_binary(texts.values)[0]) for texts in blocks["text"]]
    return blocks.drop_columns("text").append_column("text", pa.array(compressed))


def _unpack_texts(blocks: pa.Table) -> pa.Array:
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, blocks["text"].to_pylist())
    )
    return to_binary(
        np.frombuffer(data, np.uint8),
        lengths_to_offsets(*unpack_blocks(blocks, "size")),
    )


def _deduplicate_strings(
    strings: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct strings, each input's dictionary code, and the minimum document ID per distinct string."""
    encoded = strings.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return encoded.dictionary, codes, min_doc_ids


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the span that each result covers."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
    hashes = left * (_BYTE_HASHES[level % 251] | np.uint64(1))
    hashes += right
    return hashes
