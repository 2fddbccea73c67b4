"""A compact file format for the token ids of a corpus.

Ids are replaced by their frequency rank in the corpus, so the 256 most frequent take one byte, and the ranks
are encoded with `stream_vbyte`. Parquet is the container, so Spark's commit protocol and file systems apply:

- ``documents``: ``doc_id``, ``n_tokens``, ``control`` and ``data`` in ascending ``doc_id`` order, one file per
  ``shard``, with each document's token ``offset`` within the shard;
- ``ranks``: each ``token_id`` that occurs, with its ``rank`` and ``occurrences``;
- ``shards``: each shard's ``shard_start`` offset in the global token stream. This table is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sunwake.functions.sql import named
from sunwake.llm.corpus import DOC_KEY, row_location_hash, stored_briefly, select_texts
from sunwake.llm.kernels import stream_vbyte
from sunwake.llm.kernels.arrays import (
    chunks,
    from_binary,
    lengths_to_offsets,
    to_binary,
)
from sunwake.llm.kernels.encoder import Encoder
from sunwake.operators.joins import broadcast_if_small

_DOCUMENT_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, control binary, data binary"
)
_RANK_SCHEMA = "rank long, token_id long, occurrences long"
_SHARD_SCHEMA = "shard int, shard_start long"
_ENCODE_CHUNK_BYTES = 1 << 18


def write_tokens(docs: DataFrame, path: str, encoder: Encoder) -> None:
    """Tokenize every text once and write the token ids to the new directory ``path``.

    Each document ends with the encoder's end id; an empty document contains only that id. Null document ids sort
    first, and rows with the same id are ordered by a hash of their text. Duplicate rows may span multiple shards.
    """
    spark = docs.sparkSession
    with stored_briefly(_tokenize_documents(docs, encoder)) as tokens:
        ranks = _rank_tokens_by_frequency(tokens, encoder)
        sorted_tokens = (
            tokens.select("*", row_location_hash(tokens))
            .sort(*DOC_KEY, "address")
            .select("doc_id", "ids")
        )
        _compress_tokens(sorted_tokens, ranks, encoder).write.parquet(
            f"{path}/documents", compression="uncompressed"
        )
    spark.createDataFrame(ranks, _RANK_SCHEMA).coalesce(1).write.parquet(
        f"{path}/ranks"
    )
    written_docs = spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{path}/documents")
    shard_sizes = written_docs.groupBy("shard").agg(*named(size="sum(n_tokens)"))
    shard_sizes.selectExpr(
        "shard", "sum(size) OVER (ORDER BY shard) - size AS shard_start"
    ).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the token stream, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    ranks = (
        spark.read.schema(_RANK_SCHEMA)
        .parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = ranks["token_id"].to_numpy().astype("<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "data", _ENCODE_CHUNK_BYTES):
            lengths = chunk["n_tokens"].to_numpy()
            ids = rank_to_id.take(
                stream_vbyte.decode(chunk["control"], chunk["data"], lengths)
            )
            yield chunk.drop_columns(["control", "data"]).append_column(
                "ids", to_binary(ids, lengths_to_offsets(lengths))
            )

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    docs = spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{path}/documents")
    with_shard_start = docs.join(broadcast_if_small(shards, shards.count()), "shard")
    encoded = with_shard_start.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "control", "data"
    )
    return encoded.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize_documents(docs: DataFrame, encoder: Encoder) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids, offsets in encoder.encode(batches):
            yield chunk.drop_columns("text").append_column(
                "ids", to_binary(ids, offsets)
            )

    return select_texts(docs).mapInArrow(
        tokenize, "doc_id long, text_key long, ids binary"
    )


def _rank_tokens_by_frequency(tokens: DataFrame, encoder: Encoder) -> pa.Table:
    """Rank token ids by descending frequency, breaking ties by id. The result is bounded by the vocabulary size."""
    dtype = encoder.dtype
    vocabulary_size = encoder.vocabulary_size

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for chunk in chunks(batches, "ids"):
            counts += np.bincount(
                from_binary(chunk["ids"], dtype)[0], minlength=vocabulary_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "occurrences": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_tokens, "token_id long, occurrences long"
    )
    totals = (
        partial_counts.groupBy("token_id")
        .agg(*named(occurrences="sum(occurrences)"))
        .toArrow()
    )
    ranked = totals.sort_by([("occurrences", "descending"), ("token_id", "ascending")])
    return ranked.add_column(0, "rank", pa.array(np.arange(len(ranked))))


def _compress_tokens(tokens: DataFrame, ranks: pa.Table, encoder: Encoder) -> DataFrame:
    dtype = encoder.dtype
    id_to_rank = np.zeros(encoder.vocabulary_size, "<u4")
    id_to_rank[ranks["token_id"].to_numpy()] = ranks["rank"].to_numpy()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in chunks(batches, "ids", _ENCODE_CHUNK_BYTES):
            ids, offsets = from_binary(chunk["ids"], dtype)
            control, data = stream_vbyte.encode(id_to_rank.take(ids), offsets)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(
                        len(chunk), TaskContext.get().partitionId(), np.int32
                    ),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "control": control,
                    "data": data,
                }
            )
            tokens_written += len(ids)

    return tokens.mapInArrow(encode, _DOCUMENT_SCHEMA)
