"""Build word vectors by random indexing (Kanerva et al., 2000) and pool them into one vector per document.

Every term has a fixed, sparse index vector with a few +1 and -1 entries. Its context vector is the sum of its
neighbours' index vectors across the corpus, rotated in opposite directions for left and right neighbours.
Terms are case-sensitive words and runs of punctuation, hashed into a fixed-size vocabulary.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from sunwake.llm.kernels.arrays import (
    changes,
    chunks,
    from_binary,
    mix64,
    row_indexes,
    to_binary,
)

DIMENSIONS = 64
SIGNS = np.array([1, -1, 1, -1])
# A document's features consist of three pooled vectors and six scalars.
FEATURE_GROUP_SIZES = (DIMENSIONS,) * 3 + (1,) * 6
NUM_FEATURES = sum(FEATURE_GROUP_SIZES)
# Each row packs the vectors of a block of consecutive terms.
VECTOR_SCHEMA = "first_term int, vectors binary"

_TERMS_PER_ROW = 32
_SPACE, _WORD, _MARK = range(3)


def _classify_byte(byte: int) -> int:
    return (
        _SPACE if byte <= 32 else _WORD if byte >= 128 or chr(byte).isalnum() else _MARK
    )


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)
_BIGRAM_HASHES = mix64(np.arange(1 << 16)).astype(np.uint32)


def extract_terms(
    texts: pa.Array, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term IDs and per-text offsets. A term's hash is the sum of its byte bigram hashes."""
    data, offsets = from_binary(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    is_run_start = changes(byte_classes)
    is_run_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_run_start)
    bigrams = (np.roll(data, 1) * ~is_run_start).astype(np.uint16) << 8 | data
    hashes = np.add.reduceat(_BIGRAM_HASHES.take(bigrams), starts, dtype=np.uint32)
    is_term = byte_classes[starts] != _SPACE
    return (hashes[is_term] % np.uint32(vocabulary_size)).astype(
        np.intp
    ), np.searchsorted(starts[is_term], offsets)


def index_vector_positions(vocabulary_size: int) -> np.ndarray:
    """Return the position of each entry of `SIGNS` in every term's index vector."""
    hashes = mix64(np.arange(len(SIGNS) * vocabulary_size))
    return (hashes % np.uint64(DIMENSIONS)).astype(np.int8).reshape(-1, vocabulary_size)


def context_sums(
    batches: Iterable[pa.RecordBatch], vocabulary_size: int
) -> Iterator[pa.RecordBatch]:
    """Compute one task's partial context vector sums. They are integers, so aggregation is exact in any order."""
    positions = index_vector_positions(vocabulary_size)
    sums = np.zeros(vocabulary_size * DIMENSIONS, np.int64)
    for chunk in chunks(batches):
        terms, offsets = extract_terms(chunk["text"], vocabulary_size)
        right_indexes = np.flatnonzero(~changes(row_indexes(np.diff(offsets))))
        left = terms[right_indexes - 1]
        right = terms[right_indexes]
        for target_offsets, neighbours, rotation in (
            (right * DIMENSIONS, left, -1),
            (left * DIMENSIONS, right, 1),
        ):
            for sign, rotated_positions in zip(
                SIGNS, (positions + rotation) % DIMENSIONS
            ):
                np.add.at(
                    sums, target_offsets + rotated_positions.take(neighbours), sign
                )
    first_terms = np.arange(0, vocabulary_size, _TERMS_PER_ROW)
    vectors = to_binary(sums, np.append(first_terms, vocabulary_size) * DIMENSIONS)
    partial_sums = pa.record_batch(
        {"first_term": first_terms.astype(np.int32), "vectors": vectors}
    )
    yield partial_sums.filter(np.logical_or.reduceat(sums, first_terms * DIMENSIONS))


def unit_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the partial sums for each block of terms and L2-normalize the resulting vectors."""
    totals = defaultdict(int)
    for batch in batches:
        for first_term, partial_sum in zip(
            batch["first_term"].to_pylist(), batch["vectors"]
        ):
            totals[first_term] += np.frombuffer(
                partial_sum.as_buffer(), np.int64
            ).reshape(-1, DIMENSIONS)
    for first_term, sums in totals.items():
        vectors = (
            sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
        ).astype(np.float32)
        yield pa.record_batch(
            {
                "first_term": np.array([first_term], np.int32),
                "vectors": [vectors.tobytes()],
            }
        )


def assemble_vector_matrix(
    batches: Iterable[pa.RecordBatch], vocabulary_size: int
) -> np.ndarray:
    """Assemble the output of `unit_vectors` into a matrix with one row per term."""
    context_vectors = np.zeros((vocabulary_size, DIMENSIONS), np.float32)
    for batch in batches:
        for first_term, packed in zip(
            batch["first_term"].to_pylist(), batch["vectors"]
        ):
            vectors = np.frombuffer(packed.as_buffer(), np.float32).reshape(
                -1, DIMENSIONS
            )
            context_vectors[first_term : first_term + len(vectors)] = vectors
    return context_vectors


def iter_pooled_features(
    batches: Iterable[pa.RecordBatch], context_vectors: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each chunk with a matrix of `NUM_FEATURES` features per text. Texts without terms get all zeros."""
    positions = index_vector_positions(len(context_vectors))
    for chunk in chunks(batches):
        terms, offsets = extract_terms(chunk["text"], len(context_vectors))
        features = np.zeros((len(chunk), NUM_FEATURES), np.float32)
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            if end > start:
                features[row] = _pool_features(
                    terms[start:end], context_vectors, positions
                )
        yield chunk, features


def _pool_features(
    terms: np.ndarray, context_vectors: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a text's context vector mean and standard deviation, index vector mean, and diversity statistics.

    Index vectors are nearly orthogonal, so their mean has a large norm only if the text is repetitive.
    """
    unique_terms, counts = np.unique(terms, return_counts=True)
    weights = counts.astype(np.float32) / len(terms)
    vectors = context_vectors.take(unique_terms, axis=0)
    mean = weights @ vectors
    variance = np.maximum(weights @ np.square(vectors, out=vectors) - mean * mean, 0)
    index_mean = np.bincount(
        positions[:, unique_terms].ravel(), np.outer(SIGNS, weights).ravel(), DIMENSIONS
    )
    log_length = np.log1p(len(terms))
    log_unique = np.log1p(len(unique_terms))
    repeat_rate = sum(
        np.count_nonzero(terms[lag:] == terms[:-lag]) for lag in (1, 2)
    ) / len(terms)
    summary = [
        log_length,
        log_unique,
        log_unique / log_length,
        np.sqrt(index_mean @ index_mean),
        variance.sum(),
        repeat_rate,
    ]
    return np.concatenate([mean, np.sqrt(variance), index_mean, summary])
