"""Align two tokenizers over a corpus, as needed to transfer a model's outputs or embeddings to another vocabulary.

`align` links the two tokenizations of each text. `pair_bitmaps` builds an inverted index with a compressed document
bitmap per token id pair, `pair_counts` derives corpus-wide counts from it by popcount, and `link_scores` maps the
counts back to documents through the postings. Links are never exploded into rows: only counts are shuffled, plus the
bitmaps when there are too many pairs to broadcast.
"""

import os
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sunwake.functions.sql import named
from sunwake.llm.corpus import (
    Materializer,
    materialize_with_metrics,
    stored,
    select_texts,
)
from sunwake.llm.kernels import pair_bitmaps as index
from sunwake.llm.kernels.aligner import (
    ALIGNMENT_SCHEMA,
    SEQUENCE_COLUMNS,
    Aligner,
    spelled_groups,
)
from sunwake.llm.kernels.pieces import SentencePieceEncoder
from sunwake.llm.tokenizing import load_encoder
from sunwake.operators.joins import MAX_BROADCAST_ROWS

# Concatenating serialized protobuf messages merges them. This one sets normalizer_spec { add_dummy_prefix: false }.
_NO_DUMMY_PREFIX_PROTO = bytes([0x1A, 0x02, 0x18, 0x00])
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def load_aligner(
    byte_level_file: str, sentencepiece_file: str, folder: str | None = None
) -> Aligner:
    """Load an aligner for tokenizer A (a byte-level ``tokenizers`` JSON file) and B (a SentencePiece model).

    B must not normalize text. Both files are read from ``folder``, which defaults to ``$TOKENIZER_DIR``. Special
    tokens that appear literally in a text are treated as plain text.
    """
    model = (
        Path(folder or os.environ["TOKENIZER_DIR"], sentencepiece_file).read_bytes()
        + _NO_DUMMY_PREFIX_PROTO
    )
    processor = SentencePieceProcessor(model_proto=model)
    sample_text = "A  \N{LATIN SMALL LIGATURE FI}\n"
    if processor.normalize(sample_text) != sample_text.replace(" ", _SPACE_MARKER):
        raise ValueError(
            f"{sentencepiece_file} normalizes texts, so its tokens cannot be aligned by their bytes"
        )
    encoder = load_encoder(
        byte_level_file, end_id=0, folder=folder, specials_as_text=True
    )
    if max(encoder.vocabulary_size, processor.vocab_size()) > 1 << index.ID_BITS:
        raise ValueError(f"a vocabulary may have at most {1 << index.ID_BITS} ids")

    def get_piece_bytes(piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
        return (
            bytes([int(piece[1:-1], 16)])
            if processor.is_byte(piece_id)
            else piece.encode()
        )

    piece_encoder = SentencePieceEncoder(
        model,
        pa.array(map(get_piece_bytes, range(processor.vocab_size())), pa.binary()),
    )
    return Aligner(encoder, encoder.spellings(), piece_encoder)


def align(
    docs: DataFrame, aligner: Aligner, materialize: Materializer = stored
) -> DataFrame:
    """Tokenize each row's full text, prefixed with a space, with both tokenizers and materialize the alignment.

    The columns are ``doc_id``; the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``a_ids`` and ``b_ids`` as
    little-endian uint32; ``steps``; and a unique ``serial``. A link is an A and a B token whose bytes overlap, and its
    step is a byte: 1 if the A token ends first, 2 if the B token does, and 3 if both end together, closing a group.

    A text has no tokens if it is null, empty, or does not round-trip through both tokenizers. Duplicate rows and null
    ids are treated as ordinary documents, other columns are ignored, and empty input produces an empty result.
    """
    prefixed_df = select_texts(docs).selectExpr(
        "doc_id", "if(text = '', '', concat(' ', text)) AS text"
    )
    return materialize(
        prefixed_df.mapInArrow(aligner.aligned, ALIGNMENT_SCHEMA).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )


def with_groups(alignments: DataFrame) -> DataFrame:
    """Replace the ids and steps with a ``groups`` string such as ``a1,a2|b1;a3|b2,b3``, empty if there are no tokens."""
    alignments = alignments.drop("groups")
    return alignments.mapInArrow(
        spelled_groups,
        f"{alignments.drop(*SEQUENCE_COLUMNS).schema.toDDL()}, groups string",
    )


def pair_bitmaps(alignments: DataFrame) -> DataFrame:
    """Build the inverted index: rows of token ids ``a`` and ``b``, a document ``segment``, and its bitmap ``planes``."""
    segmented_df = alignments.selectExpr(
        f"serial >> {index.SEGMENT_BITS} AS segment",
        "serial",
        "n_links",
        *SEQUENCE_COLUMNS,
    )
    return segmented_df.mapInArrow(index.indexed, index.BITMAP_SCHEMA)


def pair_counts(bitmaps: DataFrame) -> DataFrame:
    """Count ``n_documents`` and ``n_links`` per (``a``, ``b``). ``is_best`` flags the most linked pairs of each ``b``."""
    partial_counts_df = bitmaps.mapInArrow(
        index.popcounts, "a int, b int, n_documents long, n_links long"
    )
    totals_df = partial_counts_df.groupBy("a", "b").agg(
        *named(n_documents="sum(n_documents)", n_links="sum(n_links)")
    )
    return totals_df.selectExpr(
        "*", "n_links = max(n_links) OVER (PARTITION BY b) AS is_best"
    )


def pair_postings(bitmaps: DataFrame) -> DataFrame:
    """Expand the bitmaps to one row per pair and document ``serial``, with its ``n_links``. Filter the pairs first."""
    postings_df = bitmaps.mapInArrow(
        index.postings, "a int, b int, serial long, n_links long"
    )
    return postings_df.groupBy("a", "b", "serial").agg(*named(n_links="sum(n_links)"))


def link_scores(
    bitmaps: DataFrame, counts: DataFrame, materialize: Materializer = stored
) -> DataFrame:
    """Aggregate the `pair_counts` over each document's links, returning one row per ``serial`` that has links.

    ``n_best`` counts the links whose pair is a best pair, ``count_sum`` sums the corpus-wide link count of each link's
    pair, and ``n_unshared`` counts the links whose pair occurs in no other document.
    """
    weight_exprs = {
        "n_best": "bigint(is_best)",
        "count_sum": "n_links",
        "n_unshared": "bigint(n_documents = 1)",
    }
    weights_df, metrics = materialize_with_metrics(
        counts.select("a", "b", *named(**weight_exprs)), materialize, pairs="count(*)"
    )
    if metrics["pairs"] <= MAX_BROADCAST_ROWS:
        weighted_df = bitmaps.join(F.broadcast(weights_df), ["a", "b"])
    else:
        weighted_df = (
            bitmaps.join(weights_df, ["a", "b"])
            .repartition("segment")
            .sortWithinPartitions("segment")
        )
    schema = ", ".join(f"{name} long" for name in ("serial", *weight_exprs))
    partial_scores_df = weighted_df.mapInArrow(
        partial(index.scores, names=[*weight_exprs]), schema
    )
    return partial_scores_df.groupBy("serial").agg(
        *named(**{name: f"sum({name})" for name in weight_exprs})
    )
