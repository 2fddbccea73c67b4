"""Byte-level alignment of two tokenizations, A and B, of the same text.

The token boundaries of both tokenizations split the text into spans called *links*, each within exactly one A token
and one B token. An alignment is stored as the two token id sequences plus one *step* per link, which records whether
the A token, the B token or both end there.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunwake.llm.kernels.arrays import (
    chunks,
    from_binary,
    lengths_to_offsets,
    to_binary,
)
from sunwake.llm.kernels.encoder import Encoder
from sunwake.llm.kernels.pieces import SentencePieceEncoder

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3
SEQUENCE_COLUMNS = ("a_ids", "b_ids", "steps")
ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, a_ids binary, b_ids binary, steps binary"

# Separator after a token id: within one side of a group, after the A side, after the B side, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")
_LINKS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class Aligner:
    a: Encoder
    a_spellings: pa.Array
    b: SentencePieceEncoder

    def aligned(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenize and align rows of ``doc_id`` and ``text``, yielding `ALIGNMENT_SCHEMA` batches.

        A text that does not round-trip through both tokenizers gets empty token sequences.
        """
        for chunk, terminated_ids, terminated_offsets in self.a.encode(
            self.b.with_ids(batches, "b_ids")
        ):
            a_ids = np.delete(terminated_ids, terminated_offsets[1:] - 1).astype("<u4")
            a_ids = to_binary(
                a_ids, terminated_offsets - np.arange(len(terminated_offsets))
            )
            b_ids = chunk["b_ids"]
            (a_texts, a_ends), (b_texts, b_ends) = self._spelled(a_ids, b_ids)
            texts = chunk["text"].cast(pa.binary())
            if (
                is_lossless := pc.and_(
                    pc.equal(a_texts, texts), pc.equal(b_texts, texts)
                )
            ).false_count:
                a_ids = pc.if_else(is_lossless, a_ids, b"")
                b_ids = pc.if_else(is_lossless, b_ids, b"")
                (texts, a_ends), (_, b_ends) = self._spelled(a_ids, b_ids)
            steps, link_offsets, group_counts = _compute_steps(
                a_ends, b_ends, from_binary(texts)[1]
            )
            counts = {
                "n_a": _count_tokens(a_ids),
                "n_b": _count_tokens(b_ids),
                "n_groups": group_counts,
                "n_links": np.diff(link_offsets),
            }
            sequences = dict(
                zip(SEQUENCE_COLUMNS, (a_ids, b_ids, to_binary(steps, link_offsets)))
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], **counts, **sequences})

    def _spelled(
        self, a_ids: pa.Array, b_ids: pa.Array
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Decode each side's ids, yielding the texts and each token's end offset in their concatenated bytes."""
        for column, token_bytes in (
            (a_ids, self.a_spellings),
            (b_ids, self.b.spellings),
        ):
            ids, offsets = from_binary(column, "<u4")
            data, byte_offsets = from_binary(token_bytes.take(ids))
            yield to_binary(data, byte_offsets[offsets]), byte_offsets[1:]


def iter_linked_ids(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of alignments together with the A and B token ids of every link."""
    for chunk, a_ids, b_ids, steps in _unpack_alignments(batches):
        a_indexes, b_indexes = (
            lengths_to_offsets(ends)[:-1] for ends in (steps & A_ENDS, steps // B_ENDS)
        )
        yield chunk, a_ids.take(a_indexes), b_ids.take(b_indexes)


def spelled_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the `SEQUENCE_COLUMNS` of alignments with a ``groups`` string such as ``1,2|7;3|8,9``."""
    string_table = pa.array([], pa.string())
    for chunk, a_ids, b_ids, steps in _unpack_alignments(batches):
        a_group_ends, b_group_ends = (
            np.flatnonzero(steps[steps != other_side] == BOTH_END)
            for other_side in (B_ENDS, A_ENDS)
        )
        a_sizes, b_sizes = (
            np.diff(group_ends, prepend=-1)
            for group_ends in (a_group_ends, b_group_ends)
        )
        a_positions = np.arange(len(a_ids)) + np.repeat(
            b_group_ends + 1 - b_sizes, a_sizes
        )
        b_positions = np.arange(len(b_ids)) + np.repeat(a_group_ends + 1, b_sizes)
        codes = np.empty(len(a_ids) + len(b_ids), np.uint32)
        codes[a_positions], codes[b_positions] = (
            len(_SEPARATORS) * a_ids,
            len(_SEPARATORS) * b_ids,
        )
        offsets = lengths_to_offsets(
            _count_tokens(chunk["a_ids"]) + _count_tokens(chunk["b_ids"])
        )
        for separator_index, positions in enumerate(
            (
                a_positions[a_group_ends],
                b_positions[b_group_ends],
                offsets[offsets > 0] - 1,
            ),
            1,
        ):
            codes[positions] |= separator_index
        if (max_code := int(codes.max(initial=0))) >= len(string_table):
            token_ids = range(1 << (max_code // len(_SEPARATORS)).bit_length())
            string_table = pa.array(
                [
                    f"{token_id}{separator}"
                    for token_id in token_ids
                    for separator in _SEPARATORS
                ]
            )
        data, byte_offsets = from_binary(string_table.take(codes))
        yield chunk.drop_columns(SEQUENCE_COLUMNS).append_column(
            "groups", to_binary(data, byte_offsets[offsets]).view(pa.string())
        )


def _compute_steps(
    a_ends: np.ndarray, b_ends: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the flattened steps of all texts, each text's offset into them, and each text's group count."""
    boundary_flags = np.zeros(text_offsets[-1] + 1, np.uint8)
    boundary_flags[a_ends] = A_ENDS
    boundary_flags[b_ends] |= B_ENDS
    link_ends = np.flatnonzero(boundary_flags > 0)
    steps = boundary_flags.take(link_ends)
    offsets = np.searchsorted(link_ends, text_offsets, "right")
    return steps, offsets, np.diff(lengths_to_offsets(steps == BOTH_END)[offsets])


def _unpack_alignments(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for chunk in chunks(batches, "steps", _LINKS_PER_CHUNK):
        yield chunk, *(
            from_binary(chunk[name], dtype)[0]
            for name, dtype in zip(SEQUENCE_COLUMNS, ("<u4", "<u4", "u1"))
        )


def _count_tokens(ids: pa.Array) -> np.ndarray:
    return np.diff(from_binary(ids, "<u4")[1])
