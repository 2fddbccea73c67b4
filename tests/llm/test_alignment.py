import hashlib
import os
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sunwake.llm.alignment import (
    align,
    link_scores,
    load_aligner,
    pair_bitmaps,
    pair_counts,
    pair_postings,
)
from sunwake.llm.corpus import stored
from sunwake.llm.kernels.aligner import spelled_groups
from sunwake.llm.queries import token_alignments
from tests.llm.corpora import DOCS_WITH_INVALID_IDS, frame, read_pairs
from tests.support import assert_same_rows

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}
FRAGMENTS = [
    *(
        "the",
        "ing",
        "a",
        "É",
        "ß",
        "'s",
        "'ll",
        "7",
        "2025",
        ".",
        ",",
        "...",
        "-",
        "(",
        "_",
        "\0",
        "\x7f",
        "▁",
        "�",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        " ",
        "\x85",
        "é",
        "😀",
        "中文",
        "дом",
        "ﬁ",
        "𝔘",
    ),
    *("<s>", "</s>", "<unk>", "<0x41>", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def aligner():
    return load_aligner("byte_bpe_50k.json", "piece_bpe_32k.model")


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_bpe = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    byte_bpe.encode_special_tokens = True
    return byte_bpe, SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


def reference_alignment(
    text: str | None,
) -> tuple[list, list, list[str], list[tuple[int, int]]]:
    """Encode the whole text with both tokenizer libraries and return both token ID lists, the groups and the links."""
    byte_bpe, piece_bpe = tokenizers()
    a_ids = byte_bpe.encode(f" {text}", add_special_tokens=False).ids
    b_ids = piece_bpe.encode(text or "")
    a_bytes = [
        bytes(map(CHAR_TO_BYTE.get, byte_bpe.id_to_token(token))) for token in a_ids
    ]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if piece_bpe.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b_ids, map(piece_bpe.id_to_piece, b_ids))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], [], [], []
    a_ends, b_ends = (
        list(accumulate(map(len, token_bytes))) for token_bytes in (a_bytes, b_bytes)
    )

    def format_span_ids(ids: list, ends: list, start: int, end: int) -> str:
        return ",".join(
            map(str, ids[bisect_right(ends, start) : bisect_right(ends, end)])
        )

    spans = pairwise([0, *sorted({*a_ends} & {*b_ends})])
    groups = [
        f"{format_span_ids(a_ids, a_ends, *span)}|{format_span_ids(b_ids, b_ends, *span)}"
        for span in spans
    ]
    links = [
        (a_id, b_id)
        for a_id, (start, end) in zip(a_ids, pairwise([0, *a_ends]))
        for b_id in b_ids[bisect_right(b_ends, start) : bisect_left(b_ends, end) + 1]
    ]
    return a_ids, b_ids, groups, links


def brute_force(docs) -> list[tuple]:
    alignments = [reference_alignment(text) for _, text in docs]
    max_counts = defaultdict(int)
    counts = Counter(link for *_, links in alignments for link in links)
    doc_counts = Counter(link for *_, links in alignments for link in set(links))
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            doc_id,
            *map(len, (a_ids, b_ids, groups, links)),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
            sum(doc_counts[link] == 1 for link in links),
        )
        for (doc_id, _), (a_ids, b_ids, groups, links) in zip(docs, alignments)
    ]


def test_alignments_match_brute_force(spark, corpus):
    assert_same_rows(token_alignments(spark, corpus), brute_force(read_pairs(corpus)))


def test_splitting_preserves_tokens_and_texts_that_fail_round_trip_have_no_groups(
    aligner,
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(20_000)
    ]
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [f" {text}" for text in texts]}
    )
    actual = pa.Table.from_batches(spelled_groups(aligner.aligned([batch])))[
        "groups"
    ].to_pylist()
    assert actual == [";".join(reference_alignment(text)[2]) for text in texts]
    assert [not groups for groups in actual] == ["▁" in text for text in texts]


def test_bitmaps_preserve_all_links_across_flushes_without_broadcast(
    spark, aligner, monkeypatch
):
    monkeypatch.setattr("sunwake.llm.kernels.pair_bitmaps._WORDS_PER_FLUSH", 1_000)
    monkeypatch.setattr("sunwake.llm.kernels.pair_bitmaps._WORDS_PER_CHUNK", 100)
    monkeypatch.setattr("sunwake.llm.kernels.aligner._LINKS_PER_CHUNK", 300)
    monkeypatch.setattr("sunwake.llm.alignment.MAX_BROADCAST_ROWS", 0)
    docs = [*DOCS_WITH_INVALID_IDS, (20, "a▁b")]
    alignments = align(frame(spark, docs), aligner)
    bitmaps = stored(pair_bitmaps(alignments))
    expected_postings = [
        (doc_id, *link, count)
        for doc_id, text in docs
        for link, count in Counter(reference_alignment(text)[3]).items()
    ]
    postings_df = pair_postings(bitmaps).join(
        alignments.select("doc_id", "serial"), "serial"
    )
    assert_same_rows(
        postings_df.select("doc_id", "a", "b", "n_links"), expected_postings
    )
    doc_counts = Counter(posting[1:3] for posting in expected_postings)
    link_counts = Counter()
    for _, *pair, count in expected_postings:
        link_counts[tuple(pair)] += count
    assert_same_rows(
        pair_counts(bitmaps).drop("is_best"),
        [(*pair, doc_counts[pair], link_counts[pair]) for pair in link_counts],
    )
    scores = link_scores(bitmaps, pair_counts(bitmaps)).drop("serial")
    assert_same_rows(
        scores, [(*row[5:7], row[8]) for row in brute_force(docs) if row[4]]
    )


def test_counts_are_exact_when_documents_span_multiple_segments(spark, aligner):
    docs = spark.range(0, 70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('the ', int(id % 3)) AS text"
    )
    bitmaps = stored(pair_bitmaps(align(docs, aligner)))
    assert bitmaps.select("segment").distinct().count() == 2
    assert_same_rows(
        pair_counts(bitmaps).select("n_documents", "n_links"),
        [(46_666, 69_999), (46_666, 46_666)],
    )
    scores = (
        link_scores(bitmaps, pair_counts(bitmaps))
        .groupBy("n_best", "count_sum")
        .count()
    )
    assert_same_rows(
        scores, [(2, 69_999 + 46_666, 23_333), (3, 2 * 69_999 + 46_666, 23_333)]
    )
