"""Pack documents into training sequences with little padding, splitting only those that exceed the capacity.

Only the length histogram is collected to the driver. `packing_plan` converts it into layouts, and each piece is
assigned a position based on its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwake.functions.sql import named
from sunwake.llm.corpus import (
    materialize_lookup,
    map_in_arrow,
    row_location_hash,
    stored,
    select_texts,
)
from sunwake.llm.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_indexes,
    to_binary,
)
from sunwake.llm.kernels.encoder import Encoder
from sunwake.llm.packing_plan import Layout, plan_layouts
from sunwake.operators.joins import broadcast_if_small

SEQUENCE_CAPACITY = 2048
PIECES_PER_SALT = 100_000

_MIN_SALTS = 256
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start`` (within the document), ``length`` and ``ids`` (little-endian uint32).
    Each document includes the end token, so an empty one has length 1. A document that exceeds the capacity is
    split into full-length pieces, except that the first may be shorter.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, offsets in encoder.encode(batches):
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            rows = row_indexes(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = doc_lengths[rows] - capacity * (
                piece_counts[rows] - 1 - piece_indices
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary(
                        token_ids.astype("<u4"), lengths_to_offsets(lengths)
                    ),
                }
            )

    return map_in_arrow(
        select_texts(docs).drop("text_key"),
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    pieces_per_salt: int = PIECES_PER_SALT,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Requires ``doc_id``, ``piece`` and ``length``. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    all others pass through. Duplicate rows are all packed. ``pieces_per_salt`` bounds the window partition size
    used for ranking. The result is deterministic if ids are unique.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    slots_df = _slots(pieces.sparkSession, plan_layouts(histogram, capacity))
    salted_df = _salt_pieces(
        pieces, max(histogram.values(), default=0), pieces_per_salt
    )
    assigned_df = (
        _rank_within_length(salted_df)
        .join(slots_df, "length")
        .where("rank >= first_rank AND rank < end_rank")
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, with each piece's ``doc_ids`` and ``offsets`` for attention masks."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        *named(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _salt_pieces(
    pieces: DataFrame, max_pieces_per_length: int, pieces_per_salt: int
) -> DataFrame:
    """Salt materialized pieces by id hash. Buckets skewed by a duplicated id are split further by row location."""
    num_salts = max(_MIN_SALTS, max_pieces_per_length // pieces_per_salt)
    row_and_salt_cols = named(
        row="struct(*)", salt=f"pmod(xxhash64(doc_id, piece), {num_salts})"
    )
    salted_df = pieces.select(*row_and_salt_cols, "length", row_location_hash(pieces))
    if max_pieces_per_length < 2 * pieces_per_salt:
        return salted_df
    split_counts_df = salted_df.groupBy("length", "salt").agg(
        *named(parts=f"count(*) DIV {pieces_per_salt}")
    )
    joined_df = salted_df.join(
        materialize_lookup(split_counts_df.where("parts > 1")),
        ["length", "salt"],
        "left",
    )
    return joined_df.withColumn(
        "salt", F.expr(f"salt + {num_salts} * pmod(address, nvl(parts, 1))")
    )


def _rank_within_length(salted_df: DataFrame) -> DataFrame:
    """Rank pieces from 0 within each length. The ordering has no ties, so task retries produce the same ranks."""
    counts_df = salted_df.groupBy("length", "salt").count()
    offsets_df = counts_df.selectExpr(
        "length",
        "salt",
        "sum(count) OVER (PARTITION BY length ORDER BY salt) - count AS before",
    )
    row_number_sql = "row_number() OVER (PARTITION BY length, salt ORDER BY row.doc_id, row.piece, address)"
    return salted_df.join(offsets_df, ["length", "salt"]).selectExpr(
        "row", "length", f"before + {row_number_sql} - 1 AS rank"
    )


def _slots(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build a lookup table with one row per layout run: its range of piece ranks and the first piece's position."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, num_pieces in layout.runs:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + layout.repeats * num_pieces,
                    sequence_id,
                    num_pieces,
                    offset,
                )
            )
            next_rank[length] += layout.repeats * num_pieces
            offset += length * num_pieces
        sequence_id += layout.repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return broadcast_if_small(
        spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns)))), len(slots)
    )
