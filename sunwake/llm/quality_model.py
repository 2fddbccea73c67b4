"""Document quality model: random-indexing word vectors, pooled per document and fed to a small neural network.

The word vectors are computed from the full corpus without labels. The network is trained on a bounded sample of
labeled documents in a single task, so only its weights are collected to the driver. Scores depend only on the text.
"""

from collections.abc import Iterator
from dataclasses import fields
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.functions.sql import named, quoted
from sunwake.llm.corpus import (
    DOC_KEY,
    map_in_arrow,
    limit_arrow_batch_size,
    select_texts,
    exclude_documents,
)
from sunwake.llm.kernels import network, random_indexing
from sunwake.llm.kernels.arrays import from_binary, to_binary
from sunwake.llm.kernels.random_indexing import (
    FEATURE_GROUP_SIZES,
    NUM_FEATURES,
    VECTOR_SCHEMA,
)
from sunwake.operators.joins import broadcast_if_small

MAX_EXAMPLES = 30_000
VOCABULARY_SIZE = 1 << 15
MAX_VOCABULARY_SIZE = 1 << 21
MIN_SCORE = 0.3


class QualityModel(NamedTuple):
    contexts: np.ndarray
    classifier: network.Network


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> QualityModel:
    """Train a quality model from ``labels``, which must have a ``doc_id`` and a 0/1 label in ``label_col``.

    Up to ``max_examples`` labeled documents are sampled by hash. All of them are used, with one eighth calibrating
    the temperature. Terms are hashed to ``vocabulary_size`` vectors. A larger vocabulary reduces hash collisions,
    but each vector takes 256 bytes in the model and twice that in a counting task.

    Null labels and ids are ignored, and conflicting labels are averaged. Duplicate rows form one training example,
    but each contributes to the word vectors. If there are no labels, every score is 0.5.
    """
    if not 1 <= vocabulary_size <= MAX_VOCABULARY_SIZE:
        raise ValueError(f"the vocabulary must have 1 to {MAX_VOCABULARY_SIZE} terms")
    texts_df = select_texts(docs)
    with limit_arrow_batch_size(docs.sparkSession):
        context_vectors = _build_context_vectors(texts_df, vocabulary_size)
        return QualityModel(
            context_vectors,
            _train_classifier(
                _sample_examples(texts_df, labels, label_col, max_examples),
                context_vectors,
            ),
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the document key and ``score`` (the probability of label 1) for every row, including duplicates.

    Features are pooled over the full text without truncation. Null or empty text is scored as a zero vector, and
    other columns are ignored.
    """
    context_vectors, classifier = model

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, features in random_indexing.iter_pooled_features(
            batches, context_vectors
        ):
            yield batch.drop_columns("text").append_column(
                "score", pa.array(classifier.probabilities(features))
            )

    return map_in_arrow(
        select_texts(docs), score_batches, "doc_id long, text_key long, score double"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``min_score``, preserving all columns."""
    return exclude_documents(
        docs, score_quality(docs, model).where(F.col("score") < min_score)
    )


def _build_context_vectors(texts_df: DataFrame, vocabulary_size: int) -> np.ndarray:
    sum_contexts = partial(
        random_indexing.context_sums, vocabulary_size=vocabulary_size
    )
    partial_sums_df = map_in_arrow(
        texts_df.select("text"), sum_contexts, VECTOR_SCHEMA
    ).repartition("first_term")
    vectors_df = map_in_arrow(
        partial_sums_df, random_indexing.unit_vectors, VECTOR_SCHEMA
    )
    return random_indexing.assemble_vector_matrix(
        vectors_df.toArrow().to_batches(), vocabulary_size
    )


def _sample_examples(
    texts_df: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample training examples as ``text`` and ``target``, with ``draw`` as a sort key independent of partitioning."""
    targets_df = labels.groupBy(*named(doc_id="bigint(doc_id)")).agg(
        *named(target=f"avg(double({quoted(label_col)}))")
    )
    labeled_df = (
        texts_df.select(*DOC_KEY).distinct().join(targets_df.dropna(), "doc_id")
    )
    sample_df = (
        labeled_df.selectExpr("*", f"xxhash64({', '.join(DOC_KEY)}) AS draw")
        .orderBy("draw")
        .limit(max_examples)
    )
    return texts_df.join(
        broadcast_if_small(sample_df, max_examples), list(DOC_KEY)
    ).select("draw", "target", "text")


def _train_classifier(
    sample_df: DataFrame, context_vectors: np.ndarray
) -> network.Network:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, features in random_indexing.iter_pooled_features(
            batches, context_vectors
        ):
            feature_bytes = to_binary(
                features.ravel(), np.arange(len(batch) + 1) * NUM_FEATURES
            )
            yield batch.drop_columns("text").append_column("features", feature_bytes)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            examples = pa.concat_batches(batches).sort_by("draw")
            features = from_binary(examples["features"], np.float32)[0].reshape(
                -1, NUM_FEATURES
            )
            classifier = network.fit(
                features, examples["target"].to_numpy(), FEATURE_GROUP_SIZES
            )
            yield pa.RecordBatch.from_pylist([classifier.to_lists()])

    examples_df = map_in_arrow(
        sample_df, featurize, "draw long, target double, features binary"
    ).dropDuplicates(["draw"])
    weights_schema = ", ".join(
        f"{field.name} array<double>" for field in fields(network.Network)
    )
    if weight_rows := map_in_arrow(
        examples_df.repartition(1), fit_partition, weights_schema
    ).collect():
        return network.Network.from_lists(weight_rows[0].asDict())
    return network.train(np.zeros((0, NUM_FEATURES)), np.zeros(0))
