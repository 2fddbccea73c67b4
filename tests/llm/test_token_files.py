import json
import zlib
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunwake.llm.kernels import stream_vbyte
from sunwake.llm.kernels.arrays import lengths_to_offsets
from sunwake.llm.queries import token_file_index
from sunwake.llm.token_files import read_tokens, write_tokens
from sunwake.llm.tokenizing import load_encoder
from tests.llm.corpora import EDGE_CASE_DOCS, frame, read_pairs
from tests.support import assert_same_rows

FRAGMENTS = [
    *"  \n\t.,!'aZéÉß×1😀Σİ́ \u0085 \x00\x1c",
    "'s",
    "'ll",
    " word",
    " été",
    "<|endoftext|>",
]


@cache
def encoder_of(name: str):
    return load_encoder(name, end_id=2)


def reference_token_ids(encoder, texts) -> list[list[int]]:
    encodings = encoder.tokenizer().encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, encoder.end_id] for encoding in encodings]


def encode_texts(encoder, texts) -> list[list[int]]:
    batches = encoder.encode([pa.record_batch({"text": texts})])
    return [
        ids[start:end].tolist()
        for _, ids, offsets in batches
        for start, end in pairwise(offsets)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = np.random.default_rng(0)
    texts = [
        "".join(FRAGMENTS[i] for i in rng.integers(len(FRAGMENTS), size=size % 14))
        for size in range(40_000)
    ]
    assert encoder_of(name).word_form is not None
    assert encode_texts(encoder_of(name), texts) == reference_token_ids(
        encoder_of(name), texts
    )
    assert encode_texts(encoder_of(name), ["", ""]) == [[2], [2]]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(encoder_of("byte_bpe_50k.json").definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    encoder = load_encoder("other.json", 7, str(tmp_path))
    texts = ["one, two. three", ""]
    assert encoder.word_form is None
    assert encode_texts(encoder, texts) == reference_token_ids(encoder, texts)


def test_stream_vbyte_uses_minimum_bytes_per_value():
    control, data = stream_vbyte.encode(
        np.array([1, 256, 65_536, 2**24, 255]), np.array([0, 5])
    )
    assert control.to_pylist() == [bytes([0b11100100, 0])]
    assert data.to_pylist() == [bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0])]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 70_000)), min_size=1)
)
def test_stream_vbyte_round_trips(rows):
    values = np.array(sum(rows, []), np.uint32)
    lengths = np.array([len(row) for row in rows])
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(values, lengths_to_offsets(lengths)), lengths
        ).tolist()
        == values.tolist()
    )


def test_stream_vbyte_rejects_truncated_data():
    with pytest.raises(ValueError, match="do not match"):
        stream_vbyte.decode(pa.array([b"\x01"]), pa.array([b"\x00" * 4]), np.array([4]))


def test_token_files_contain_all_documents_in_order(spark, corpus):
    docs = read_pairs(corpus)
    ids_per_doc = reference_token_ids(
        encoder_of("word_bpe_49k.json"), [text for _, text in docs]
    )
    rows = sorted(token_file_index(spark, corpus).collect(), key=lambda row: row.start)
    expected = [
        (doc[0], len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc, token_ids in zip(docs, ids_per_doc)
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows], expected
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_shards_are_contiguous_and_frequent_ids_use_one_byte(spark, tmp_path):
    session = spark.newSession()
    encoder = encoder_of("word_bpe_49k.json")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_tokens(frame(session, EDGE_CASE_DOCS), f"{tmp_path}/tokens", encoder)
    shards = [
        pq.read_table(path)
        for path in sorted(tmp_path.glob("tokens/documents/*.parquet"))
    ]
    written_rows = pa.concat_tables(shards).to_pylist()
    assert len(shards) > 1 and [row["doc_id"] for row in written_rows] == sorted(
        doc_id for doc_id, _ in EDGE_CASE_DOCS
    )
    assert sum(len(row["data"]) for row in written_rows) < 1.05 * sum(
        row["n_tokens"] for row in written_rows
    )
    token_stream = sum(
        reference_token_ids(encoder, [text for _, text in sorted(EDGE_CASE_DOCS)]), []
    )
    for row in read_tokens(session, f"{tmp_path}/tokens").collect():
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == token_stream[row.start : row.start + row.n_tokens]
        )


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    session = spark.newSession()
    encoder = encoder_of("word_bpe_49k.json")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_tokens(
        frame(session, [(7, "two words")] * 3_000), f"{tmp_path}/tokens", encoder
    )
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("tokens/documents/*.parquet")
        )
        < 1_000
    )
    starts = sorted(
        row.start for row in read_tokens(session, f"{tmp_path}/tokens").collect()
    )
    assert starts == list(range(0, 9_000, 3))
