"""Exact substring deduplication: remove byte spans that already occur in an earlier document.

A suffix array of the whole corpus would not fit on one machine, and is not needed. Two windows can be equal only
if their anchors are equal (`kernels.passages`), so the steps are:

1. shuffle only the anchors, and keep those that occur in at least two documents;
2. partition the passages of these anchors into buckets of bounded size;
3. in each bucket, build the Burrows-Wheeler transforms of shards of passages and merge them (`kernels.bwt`); the
   intervals whose common prefix covers a full window are the duplicate substrings;
4. join the spans back to their documents and remove them.
"""

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from sunwake.functions.sql import named
from sunwake.llm.corpus import (
    DOC_KEY,
    limit_arrow_batch_size,
    stored,
    stored_briefly,
    select_texts,
)
from sunwake.llm.kernels.blocks import KEY_BLOCK_SCHEMA
from sunwake.llm.kernels.passages import (
    PASSAGE_BLOCK_SCHEMA,
    SPAN_BLOCK_SCHEMA,
    PassageSplitter,
    relayed_spans,
    spans_by_document,
    without_spans,
)
from sunwake.llm.shared_keys import (
    repartition_blocks,
    relay_to_last_hop,
    reduce_buckets,
    plan_route,
    shared_keys,
)

WINDOW = 50
MAX_WINDOW = 100_000
HOT_ANCHOR_THRESHOLD = 10_000

_TEXT_BYTES_PER_BUCKET = 8 << 20
_SAMPLES_PER_HOT_ANCHOR = 32
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a run of ``window`` bytes that also occurs in a document with
    a smaller ``doc_id``. A span boundary may split a character, so ``kept`` is binary. Rows with the same id are not
    deduplicated against each other, and rows with a null id are neither modified nor matched against.
    """
    texts = select_texts(docs)
    spans = repeated_spans(docs, window, hot_anchor_threshold)
    texts_with_spans = texts.join(spans, list(DOC_KEY), "left").selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        "binary(text) AS text",
    )
    return texts_with_spans.mapInArrow(
        without_spans, f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
    )


def repeated_spans(
    docs: DataFrame,
    window: int = WINDOW,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return the key and maximal duplicate ``spans`` of each document that has any. End offsets are exclusive.

    An anchor with more than roughly ``hot_anchor_threshold`` distinct passages is spread over many buckets to
    reduce skew. This affects only the partitioning, not the result.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"the window must have 1 to {MAX_WINDOW} bytes")
    texts = (
        select_texts(docs)
        .where("doc_id IS NOT NULL")
        .selectExpr(*DOC_KEY, "binary(text) AS text")
    )
    text_bytes = texts.selectExpr("sum(length(text))").first()[0] or 0
    route = plan_route(docs.sparkSession, text_bytes // _TEXT_BYTES_PER_BUCKET)
    base_splitter = PassageSplitter(window, route)
    splitter = replace(
        base_splitter,
        crowded=_find_hot_anchors(texts, base_splitter, hot_anchor_threshold),
    )
    anchors = texts.drop("text_key").mapInArrow(
        splitter.anchor_blocks, KEY_BLOCK_SCHEMA
    )
    with stored_briefly(
        shared_keys(anchors, route).selectExpr("owner AS doc_id", "shared_keys")
    ) as shared_anchors:
        passages = texts.join(shared_anchors, "doc_id").mapInArrow(
            splitter.passage_blocks, PASSAGE_BLOCK_SCHEMA
        )
        spans = repartition_blocks(
            relay_to_last_hop(passages, route, splitter.relayed_passages),
            route,
            splitter.repeated_spans,
            SPAN_BLOCK_SCHEMA,
        )
        output_schema = f"doc_id long, text_key long, spans {_SPANS_TYPE}"
        return stored(
            reduce_buckets(
                relay_to_last_hop(spans, route, relayed_spans),
                route,
                spans_by_document,
                output_schema,
            )
        )


def _find_hot_anchors(
    texts: DataFrame, splitter: PassageSplitter, hot_anchor_threshold: int
) -> np.ndarray:
    """Return a sparse bitmap of the anchors estimated to be hot. Sampling is by hash, so duplicate passages count once."""
    sample_interval = max(hot_anchor_threshold // _SAMPLES_PER_HOT_ANCHOR, 1)
    sample_passages = partial(splitter.variety, one_in=sample_interval)
    samples = (
        texts.select("text")
        .mapInArrow(
            sample_passages, "anchor long, passage long, number long, word long"
        )
        .distinct()
    )
    hot_anchors = (
        samples.groupBy("anchor", "number", "word")
        .count()
        .where(f"count * {sample_interval} > {hot_anchor_threshold}")
    )
    with limit_arrow_batch_size(texts.sparkSession):
        bitmap = (
            hot_anchors.groupBy("number")
            .agg(*named(word="bit_or(word)"))
            .toArrow()
            .sort_by("number")
        )
    return np.array([column.to_numpy() for column in bitmap.columns], np.int64)
