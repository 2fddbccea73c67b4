"""Tokenize each dialogue turn once, then render the turns from one participant's point of view."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunwake.llm.kernels.arrays import (
    CHUNK_BYTES,
    chunks,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    chunk_ranges,
    to_binary,
)
from sunwake.llm.kernels.encoder import Encoder

RENDERED_SCHEMA = "n_turns int, text string, loss_spans array<struct<start: long, end: long>>, ids binary, loss_mask binary"


class ChatTemplate(NamedTuple):
    """The format of a turn: ``opening`` marker, role header, text, ``closing`` marker and ``separator``.

    ``%s`` in the ``user`` header is a placeholder for the speaker's name.
    """

    opening: str = "<|im_start|>"
    system: str = "system\n"
    user: str = "user name=%s\n"
    assistant: str = "assistant\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"


@dataclass(frozen=True)
class Renderer:
    """Applies a chat template to dialogue turns.

    The opening and closing markers use the two ids after the encoder's vocabulary, so no input text can produce them.
    """

    encoder: Encoder
    template: ChatTemplate
    opening_id: bytes
    own_header_ids: bytes
    footer_ids: bytes

    @classmethod
    def of(cls, encoder: Encoder, template: ChatTemplate) -> "Renderer":
        tokenizer = encoder.tokenizer()
        opening_id = encoder.vocabulary_size

        def encode(marker_id: int, text: str) -> bytes:
            return _pack_ids(
                marker_id, *tokenizer.encode(text, add_special_tokens=False).ids
            )

        own_header_ids = encode(opening_id, template.assistant)
        footer_ids = encode(opening_id + 1, template.separator)
        return cls(encoder, template, _pack_ids(opening_id), own_header_ids, footer_ids)

    @property
    def own_header(self) -> str:
        return self.template.opening + self.template.assistant

    def tokenized(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each turn's ``text`` and ``role`` with its ``body``, its ``header`` and their token ids.

        The header is the one shown to the other participants.
        """

        def tokenize_bodies() -> Iterator[pa.RecordBatch]:
            footer = self.template.closing + self.template.separator
            for chunk, ids in self._encoded(batches):
                chunk = chunk.append_column(
                    "body", pc.binary_join_element_wise(chunk["text"], footer, "")
                )
                chunk = chunk.append_column(
                    "body_ids", pc.binary_join_element_wise(ids, self.footer_ids, b"")
                )
                yield chunk.drop_columns("text").rename_columns({"role": "text"})

        for chunk, ids in self._encoded(tokenize_bodies()):
            chunk = chunk.append_column(
                "header",
                pc.binary_join_element_wise(self.template.opening, chunk["text"], ""),
            )
            chunk = chunk.append_column(
                "header_ids", pc.binary_join_element_wise(self.opening_id, ids, b"")
            )
            yield chunk.drop_columns("text")

    def rendered(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Render each dialogue part, replacing ``turns``, ``size``, ``own`` and ``is_last`` with `RENDERED_SCHEMA`."""
        for batch in filter(len, batches):
            for start, end in chunk_ranges(batch["size"].to_numpy(), CHUNK_BYTES):
                chunk = batch[start:end]
                passthrough = chunk.drop_columns(["turns", "size", "own", "is_last"])
                yield pa.record_batch(
                    dict(zip(passthrough.column_names, passthrough.columns))
                    | self._views(chunk)
                )

    def _encoded(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        for chunk, ids, offsets in self.encoder.encode(batches):
            yield chunk, to_binary(
                np.delete(ids, offsets[1:] - 1).astype("<u4"),
                offsets - np.arange(len(offsets)),
            )

    def _views(self, chunk: pa.RecordBatch) -> dict[str, pa.Array]:
        turns = chunk["turns"].flatten()
        is_own = chunk["own"].flatten().to_numpy(zero_copy_only=False)
        turn_counts = pc.list_value_length(chunk["turns"]).to_numpy()
        turn_offsets = lengths_to_offsets(turn_counts)
        is_final_turn = np.zeros(len(turns), bool)
        is_final_turn[turn_offsets[1:] - 1] = chunk["is_last"].to_numpy(
            zero_copy_only=False
        )

        texts = pc.if_else(is_own, self.own_header, turns.field("header")), turns.field(
            "body"
        )
        header_chars, body_chars = (pc.utf8_length(part).to_numpy() for part in texts)
        char_offsets = lengths_to_offsets(header_chars + body_chars)
        ends = char_offsets[1:] - np.repeat(
            char_offsets[turn_offsets[:-1]], turn_counts
        )
        spans = pa.StructArray.from_arrays(
            [(ends - body_chars)[is_own], ends[is_own]], ["start", "end"]
        )

        header_ids = pc.if_else(is_own, self.own_header_ids, turns.field("header_ids"))
        ids = (
            header_ids,
            turns.field("body_ids"),
            pc.if_else(is_final_turn, _pack_ids(self.encoder.end_id), b""),
        )
        token_counts = np.column_stack(
            [np.diff(from_binary(part, "<u4")[1]) for part in ids]
        )
        loss_mask = np.repeat(
            np.outer(is_own, [0, 1, 0]).astype(np.uint8), token_counts.ravel()
        )
        return {
            "n_turns": pa.array(turn_counts),
            "text": _concat_turns(texts, turn_offsets).view(pa.string()),
            "loss_spans": pa.ListArray.from_arrays(
                lengths_to_offsets(is_own)[turn_offsets].astype(np.int32), spans
            ),
            "ids": _concat_turns(ids, turn_offsets),
            "loss_mask": to_binary(
                loss_mask, lengths_to_offsets(token_counts.sum(axis=1))[turn_offsets]
            ),
        }


def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``ids`` and ``loss_mask`` with token counts and a checksum: the XOR of (id, mask, position) hashes."""
    for chunk in chunks(batches, "ids"):
        (ids, offsets), (loss_mask, _) = from_binary(chunk["ids"], "<u4"), from_binary(
            chunk["loss_mask"]
        )
        positions = concat_ranges(chunk["token_start"].to_numpy(), np.diff(offsets))
        hashes = mix64(mix64(positions) ^ (2 * ids + loss_mask)).view(np.int64)
        chunk = chunk.drop_columns(["token_start", "ids", "loss_mask"])
        chunk = chunk.append_column("n_tokens", pa.array(np.diff(offsets)))
        chunk = chunk.append_column(
            "n_loss_tokens",
            pa.array(np.diff(lengths_to_offsets(loss_mask > 0)[offsets])),
        )
        yield chunk.append_column(
            "digest", pa.array(np.bitwise_xor.reduceat(hashes, offsets[:-1]))
        )


def _concat_turns(parts: Iterable[pa.Array], turn_offsets: np.ndarray) -> pa.Array:
    """Concatenate the parts of each turn, then the turns between consecutive ``turn_offsets``, into one value."""
    data, offsets = from_binary(
        pc.binary_join_element_wise(*(part.cast(pa.binary()) for part in parts), b"")
    )
    return to_binary(data, offsets[turn_offsets])


def _pack_ids(*ids: int) -> bytes:
    return np.array(ids, "<u4").tobytes()
