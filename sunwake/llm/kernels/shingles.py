"""Build word shingle sets from texts. Words are split on ASCII whitespace, and only ASCII letters are lowercased."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from sunwake.llm.kernels.arrays import changes, mix64, lengths_to_offsets, concat_ranges


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and their offsets. Hashes are stable across tasks."""
    vocabulary, word_id_columns, counts = _extract_shingles(texts, width)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, [*vocabulary.to_numpy(zero_copy_only=False), b""]),
        np.uint64,
    )
    hashes = word_hashes.take(word_id_columns[0])
    for word_ids in word_id_columns[1:]:
        hashes = mix64(hashes) ^ word_hashes.take(word_ids)
    return _to_sorted_sets(hashes, counts)


def encode_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `hash_shingle_sets`, but return small integer IDs that are equal if and only if the shingles are."""
    vocabulary, word_id_columns, counts = _extract_shingles(texts, width)
    shingle_ids = word_id_columns[0].astype(np.int64)
    for word_ids in word_id_columns[1:]:
        encoded = pa.array(
            shingle_ids * (len(vocabulary) + 1) + word_ids
        ).dictionary_encode()
        shingle_ids = encoded.indices.to_numpy().astype(np.int64)
    return _to_sorted_sets(shingle_ids, counts)


def compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of each set, as two int64 columns."""
    digest_bytes = b"".join(
        xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets.tolist())
    )
    return np.frombuffer(digest_bytes, np.int64).reshape(-1, 2)


def _extract_shingles(
    texts: pa.Array, width: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, one array of word IDs per shingle position, and the shingle count per text.

    A text with at least one but fewer than ``width`` words yields one shingle, padded with the ID ``len(vocabulary)``.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    ]
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_ids = np.insert(
        encoded.indices.to_numpy()[is_word],
        np.repeat(offsets[1:], padding),
        len(encoded.dictionary),
    )
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    starts = concat_ranges(
        lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
    )
    return (
        encoded.dictionary,
        [word_ids[position:].take(starts) for position in range(width)],
        shingle_counts,
    )


def _to_sorted_sets(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first_occurrence = changes(values)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return values[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
