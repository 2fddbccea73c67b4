"""Encode texts as token ids, tokenizing each distinct word in a batch only once.

Byte-level BPE never merges across pre-tokenizer boundaries. Each text is therefore split at positions guaranteed to
be such boundaries, and the ids of its parts are concatenated. The result is identical to tokenizing the whole text.
"""

import codecs
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice, pairwise
from operator import attrgetter
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from sunwake.llm.kernels.arrays import (
    chunks,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

WordForm = Literal["spaced", "folded"]

_CHUNKS_PER_DICTIONARY = 40
_LOOKUP_BYTES = 1 << 16

# Latin letters with an optional leading space: no supported pre-tokenizer splits them; normalizers only lowercase them.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Bytes that terminate a word after a letter, excluding any that can be part of a contraction or special token.
_IS_WORD_TERMINATOR = np.isin(np.arange(256), list(b' \n.,;:!?"()*#$%&'))

# Byte-level BPE alphabet: printable bytes map to themselves, the rest to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


@dataclass(frozen=True)
class Encoder:
    """Encodes texts using a tokenizer's JSON ``definition``, appending ``end_id`` to each document.

    ``word_form`` is how words are passed to the tokenizer's model: ``spaced`` (unchanged, with the leading space) or
    ``folded`` (lowercased, without it). If None, nothing is assumed about the tokenizer and it receives whole texts.
    """

    definition: str
    vocabulary_size: int
    end_id: int
    word_form: WordForm | None
    specials_as_text: bool = False

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield chunks of the batches, each with its token ids and the offsets of each text's ids."""
        tokenizer = self.tokenizer()
        chunk_iter = chunks(batches)
        while group := list(islice(chunk_iter, _CHUNKS_PER_DICTIONARY)):
            parts, group_part_offsets = zip(
                *(self._cut(chunk["text"]) for chunk in group)
            )
            encoded = pa.chunked_array(parts).dictionary_encode().chunks
            dict_ids, dict_starts, dict_lengths = self._look_up(
                tokenizer, encoded[-1].dictionary.cast(pa.string())
            )
            for chunk, encoded_parts, part_offsets in zip(
                group, encoded, group_part_offsets, strict=True
            ):
                indices = encoded_parts.indices.to_numpy()
                lengths = dict_lengths.take(indices)
                ids = dict_ids.take(concat_ranges(dict_starts.take(indices), lengths))
                offsets = lengths_to_offsets(lengths)[part_offsets]
                yield chunk, np.insert(
                    ids, offsets[1:], self.end_id
                ), offsets + np.arange(len(offsets))

    def tokenizer(self) -> Tokenizer:
        """Create a tokenizer with the BPE word cache disabled.

        The cache outlives its model, so a worker would otherwise leak one per task.
        """
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        if isinstance(tokenizer.model, BPE):
            tokenizer.model._resize_cache(0)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.specials_as_text
        return tokenizer

    def spellings(self) -> pa.Array:
        """Return the raw bytes of each token in a byte-level vocabulary, indexed by id."""
        tokenizer = self.tokenizer()
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(_BYTE_LEVEL_ALPHABET)
        }
        tokens = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(self.vocabulary_size)
        )
        return pa.array(
            (
                token.translate(char_to_byte).encode("latin-1", "replace")
                for token in tokens
            ),
            pa.binary(),
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split each text into one or more parts, returning the parts and the offset of each text's first part.

        Splits occur before a space followed by a letter, before a letter that starts a line, and after a word.
        """
        data, offsets = from_binary(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self.word_form:
            is_letter = (data | 0x20) - ord("a") < 26
            is_space = data == ord(" ")
            can_start_word = is_letter | (data >= 0xC3) & (data <= 0xDF)
            is_split[:-2] = is_space[:-1] & can_start_word[1:]
            is_split[offsets - 1] = False
            is_split[1:-1] |= is_letter[:-1] & _IS_WORD_TERMINATOR.take(data[1:])
            is_split[2:-1] |= (
                (data[:-2] - ord("!") < 94)
                & (data[1:-1] == ord("\n"))
                & can_start_word[2:]
            )
            is_split[offsets] = False
        split_points = np.flatnonzero(is_split)
        insert_at = np.searchsorted(split_points, offsets)
        return to_binary(
            data, np.insert(split_points, insert_at, offsets)
        ), insert_at + np.arange(len(offsets))

    def _look_up(
        self, tokenizer: Tokenizer, parts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize the parts, returning the concatenated ids and each part's start offset and token count."""
        is_plain = pc.match_substring_regex(parts, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        ) & bool(self.word_form)
        results = [
            *self._of_words(tokenizer, parts.filter(is_plain)),
            *self._of_texts(tokenizer, parts.filter(~is_plain)),
        ]
        ids, lengths = map(np.concatenate, zip(*results))
        indices = (
            np.where(
                is_plain,
                np.cumsum(is_plain),
                np.count_nonzero(is_plain) + np.cumsum(~is_plain),
            )
            - 1
        )
        return ids, lengths_to_offsets(lengths)[indices], lengths[indices]

    def _of_words(
        self, tokenizer: Tokenizer, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokenize plain words directly with the BPE model, which is several times faster than the full tokenizer."""
        if self.word_form == "folded":
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        for chunk in chunks(
            [pa.record_batch({"text": words})], max_bytes=_LOOKUP_BYTES
        ):
            data, offsets = from_binary(chunk["text"])
            byte_level_text, _ = codecs.charmap_decode(
                data, "strict", _BYTE_LEVEL_ALPHABET
            )
            tokens = list(
                map(
                    tokenizer.model.tokenize,
                    [byte_level_text[a:b] for a, b in pairwise(offsets.tolist())],
                )
            )
            ids = map(attrgetter("id"), chain.from_iterable(tokens))
            yield np.fromiter(ids, self.dtype), np.fromiter(map(len, tokens), np.int64)

    def _of_texts(
        self, tokenizer: Tokenizer, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in chunks(
            [pa.record_batch({"text": texts})], max_bytes=_LOOKUP_BYTES
        ):
            encodings = tokenizer.encode_batch_fast(
                chunk["text"].to_pylist(), add_special_tokens=False
            )
            ids = chain.from_iterable(encoding.ids for encoding in encodings)
            yield np.fromiter(ids, self.dtype), np.fromiter(
                map(len, encodings), np.int64
            )
