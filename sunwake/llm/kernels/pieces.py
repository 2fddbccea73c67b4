"""SentencePiece tokenization that encodes each distinct text segment in a batch only once.

A token cannot span a byte bigram that appears in no vocabulary piece. Texts are split at every such character
boundary and the token IDs of the segments are concatenated, which gives the same result as encoding the whole text.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from sunwake.llm.kernels.arrays import (
    chunks,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

_CHUNKS_PER_DICTIONARY = 32
_LOOKUP_BYTES = 1 << 20


@dataclass(frozen=True)
class SentencePieceEncoder:
    """Encodes with a serialized ``model`` that does not normalize text. ``spellings`` holds each token ID's bytes."""

    model: bytes
    spellings: pa.Array

    def with_ids(
        self, batches: Iterable[pa.RecordBatch], column: str
    ) -> Iterator[pa.RecordBatch]:
        """Yield chunks of the batches with the token IDs of ``text`` in a new column, as little-endian uint32."""
        processor = SentencePieceProcessor(model_proto=self.model)
        can_split = self._cuts()
        chunk_iter = chunks(batches)
        while group := list(islice(chunk_iter, _CHUNKS_PER_DICTIONARY)):
            for chunk, token_ids in zip(
                group,
                _encoded(processor, can_split, [chunk["text"] for chunk in group]),
            ):
                yield chunk.append_column(column, token_ids)

    def _cuts(self) -> np.ndarray:
        """Build a lookup table of whether a text can be split between the two bytes of each bigram."""
        data, offsets = from_binary(self.spellings)
        can_split = np.arange(1 << 16) & 0xC0 != 0x80
        can_split[np.delete(_byte_bigrams(data), offsets[offsets < len(data)])] = False
        return can_split


def _encoded(
    processor: SentencePieceProcessor,
    can_split: np.ndarray,
    columns: Sequence[pa.Array],
) -> list[pa.Array]:
    segments, segment_offsets = zip(*(_cut(texts, can_split) for texts in columns))
    dict_arrays = pa.chunked_array(segments).dictionary_encode().chunks
    dict_token_ids, dict_lengths = map(
        np.concatenate, zip(*_encode_in_chunks(processor, dict_arrays[-1].dictionary))
    )
    dict_offsets = lengths_to_offsets(dict_lengths)
    encoded = []
    for dict_array, offsets in zip(dict_arrays, segment_offsets, strict=True):
        codes = dict_array.indices.to_numpy()
        lengths = dict_lengths.take(codes)
        token_ids = dict_token_ids.take(
            concat_ranges(dict_offsets.take(codes), lengths)
        )
        encoded.append(to_binary(token_ids, lengths_to_offsets(lengths)[offsets]))
    return encoded


def _cut(texts: pa.Array, can_split: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split each text into one or more segments. Return the segments and each text's offset into them."""
    data, offsets = from_binary(texts)
    is_split_point = np.append(can_split.take(_byte_bigrams(data)), False)
    is_split_point[offsets] = False
    split_points = np.flatnonzero(is_split_point)
    positions = np.searchsorted(split_points, offsets)
    return to_binary(
        data, np.insert(split_points, positions, offsets)
    ), positions + np.arange(len(offsets))


def _encode_in_chunks(
    processor: SentencePieceProcessor, segments: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in chunks(
        [pa.record_batch({"text": segments.cast(pa.string())})], max_bytes=_LOOKUP_BYTES
    ):
        token_ids = processor.encode(chunk["text"].to_pylist(), num_threads=1)
        yield np.fromiter(chain.from_iterable(token_ids), "<u4"), np.fromiter(
            map(len, token_ids), np.int64
        )


def _byte_bigrams(data: np.ndarray) -> np.ndarray:
    return np.roll(data, 1).astype(np.uint16) << 8 | data
