import hashlib
import os
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunwake.llm.kernels import bwt
from sunwake.llm.kernels.arrays import from_binary
from sunwake.llm.kernels.blocks import Route
from sunwake.llm.kernels.passages import PassageSplitter
from sunwake.llm.queries import removed_repeats
from sunwake.llm.repeats import _find_hot_anchors, remove_duplicate_spans
from tests.llm.corpora import (
    PASSAGE,
    apply_random_edits,
    frame,
    generate_text,
    read_pairs,
)
from tests.support import assert_same_rows

SHARDS = st.lists(st.text("ab", max_size=12), min_size=1, max_size=4)


def brute_force(docs, window: int) -> list[tuple]:
    """Return the ID, size in bytes, removed spans and remaining bytes of each document."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = b"\x01" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\x01+", removal_mask)],
                kept_bytes,
            )
        )
    return results


def collect_repeat_removals(spark, docs, *args: int) -> list[tuple]:
    rows = remove_duplicate_spans(frame(spark, docs), *args).collect()
    return sorted(
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in rows
    )


@settings(deadline=None)
@given(st.lists(SHARDS, min_size=1, max_size=4), st.integers(1, 14))
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shard_strings, depth):
    texts = ["".join(f"{string}\0" for string in strings) for strings in shard_strings]
    shards = [bwt.transform(np.frombuffer(text.encode(), np.uint8)) for text in texts]
    suffixes = [
        text[start:].split("\0")[0][:depth]
        for text, shard in zip(texts, shards)
        for start in shard.positions
    ]
    interleave, lcp = bwt.merge(shards, depth)
    merged = [suffixes[row] for row in interleave]
    assert sorted(interleave) == list(range(len(suffixes))) and merged == sorted(
        suffixes
    )
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


def test_span_removal_matches_brute_force(spark, corpus):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(read_pairs(corpus), 50)
    ]
    assert_same_rows(removed_repeats(spark, corpus), expected)


@pytest.mark.parametrize(
    "window, crowded_passages", [(1, 10_000), (13, 10_000), (13, 3), (50, 3)]
)
def test_spans_match_brute_force_across_window_sizes_and_hot_anchor_thresholds(
    spark, window, crowded_passages
):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("abé", [6, 6, 1], k=rng.randrange(200))) for _ in range(150)
    ]
    texts += [
        f"{generate_text(seed, 3)} {PASSAGE[: 40 + seed]}{generate_text(-seed, 3)}"
        for seed in range(60)
    ]
    docs = [(rng.randrange(-100, 100), text) for text in texts]
    assert collect_repeat_removals(spark, docs, window, crowded_passages) == sorted(
        brute_force(docs, window)
    )


def test_sliced_hashing_keeps_windows_at_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr("sunwake.llm.kernels.passages._SLICE_BYTES", 10_007)
    docs = [
        (1, generate_text(1, 30_000)),
        (2, apply_random_edits(generate_text(1, 30_000), 1, 40)),
        (3, generate_text(1, 30)),
    ]
    assert collect_repeat_removals(spark, docs) == brute_force(docs, 50)


def test_multi_stage_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("sunwake.llm.kernels.blocks.MAX_FAN_OUT", 3)
    monkeypatch.setattr("sunwake.llm.kernels.blocks._BATCH_BYTES", 1)
    monkeypatch.setattr("sunwake.llm.kernels.passages._HASHING_BYTES", 1_000)
    monkeypatch.setattr("sunwake.llm.repeats._TEXT_BYTES_PER_BUCKET", 2_500)
    docs = [
        (
            seed,
            f"{generate_text(seed, 9)} {apply_random_edits(PASSAGE, seed, seed % 3)}",
        )
        for seed in range(120)
    ]
    assert collect_repeat_removals(spark, docs) == brute_force(docs, 50)


def test_detects_hot_anchor_that_occurs_at_most_once_per_batch(spark, monkeypatch):
    monkeypatch.setattr("sunwake.llm.kernels.passages._HASHING_BYTES", 1)
    texts = [
        f"{generate_text(seed, 8)} {PASSAGE[:45]} {generate_text(seed + 999, 8)}".encode()
        for seed in range(600)
    ]
    base_splitter = PassageSplitter(50, Route(8))
    skew_aware_splitter = replace(
        base_splitter,
        crowded=_find_hot_anchors(
            spark.createDataFrame(pa.table({"text": texts})), base_splitter, 100
        ),
    )

    def max_passages_per_anchor(splitter: PassageSplitter) -> int:
        passages = splitter.passages(*from_binary(pa.array(texts)))
        return max(
            Counter(
                anchor for anchor, _ in set(zip(passages.anchors, passages.hashes))
            ).values()
        )

    assert (
        max_passages_per_anchor(skew_aware_splitter)
        <= 150
        < 400
        <= max_passages_per_anchor(base_splitter)
    )
