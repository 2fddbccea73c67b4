import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from sunwake.llm.kernels import network, random_indexing
from sunwake.llm.quality_model import VOCABULARY_SIZE, fit_quality_model, score_quality
from sunwake.llm.queries import quality_scores
from tests.llm.corpora import (
    DOCS_WITH_INVALID_IDS,
    frame,
    generate_text,
    read_pairs,
    write_corpus,
)


def build_context_vectors(*batches: list[str]) -> np.ndarray:
    partial_sums = (
        random_indexing.context_sums(
            [pa.record_batch({"text": texts})], VOCABULARY_SIZE
        )
        for texts in batches
    )
    vectors = random_indexing.unit_vectors(
        batch for partial_sum in partial_sums for batch in partial_sum
    )
    return random_indexing.assemble_vector_matrix(vectors, VOCABULARY_SIZE)


def reference_terms(text: str | None, vocabulary_size: int) -> list[int]:
    tokens = re.findall(
        rb"[0-9A-Za-z\x80-\xff]+|[^\x00- 0-9A-Za-z\x80-\xff]+", (text or "").encode()
    )
    return random_indexing.extract_terms(
        pa.array(tokens, pa.binary()), vocabulary_size
    )[0].tolist()


def reference_score(
    terms: list[int],
    contexts: np.ndarray,
    index_vectors: np.ndarray,
    weights: network.Network,
) -> float:
    features = np.zeros(random_indexing.NUM_FEATURES)
    if terms:
        vectors = contexts[terms]
        mean_index_vector = index_vectors[terms].mean(axis=0)
        log_length = math.log(1 + len(terms))
        log_distinct = math.log(1 + len(set(terms)))
        repeat_rate = sum(
            a == b for lag in (1, 2) for a, b in zip(terms, terms[lag:])
        ) / len(terms)
        summary = [
            log_length,
            log_distinct,
            log_distinct / log_length,
            np.linalg.norm(mean_index_vector),
            vectors.var(axis=0).sum(),
            repeat_rate,
        ]
        features = np.concatenate(
            [vectors.mean(axis=0), vectors.std(axis=0), mean_index_vector, summary]
        )
    inputs = (
        np.clip((features - weights.centre) / weights.scale, -8, 8) * weights.emphasis
    )
    hidden = [
        max(inputs @ column + bias, 0)
        for column, bias in zip(weights.hidden_weights.T, weights.hidden_biases)
    ]
    return 1 / (
        1
        + math.exp(
            -(hidden @ weights.output_weights + weights.output_bias[0])
            / weights.temperature
        )
    )


def test_words_with_same_context_get_same_vector():
    texts = ["the cat sat", "", "the dog sat", "sat mat the", "alone"]
    cat, dog, mat, alone = build_context_vectors(texts)[
        reference_terms("cat dog mat alone", VOCABULARY_SIZE)
    ]
    assert cat.any() and (cat == dog).all() and (cat != mat).any() and not alone.any()
    assert (
        build_context_vectors(texts)
        == build_context_vectors(texts[3:], [""], texts[:3])
    ).all()


def test_large_vocabulary_has_few_hash_collisions():
    words = " ".join(f"w{i:x}" for i in range(100_000))
    assert len(set(reference_terms(words, 1 << 21))) > 90_000


def test_vectors_and_scores_match_reference_implementation(spark):
    vocabulary_size = 1_001
    docs = frame(spark, DOCS_WITH_INVALID_IDS)
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 14)) for doc_id in range(9, 20)],
        "doc_id long, quality int",
    )
    model = fit_quality_model(docs, labels, vocabulary_size=vocabulary_size)
    index_vectors, contexts = np.zeros((2, vocabulary_size, random_indexing.DIMENSIONS))
    for sign, positions in zip(
        random_indexing.SIGNS, random_indexing.index_vector_positions(vocabulary_size)
    ):
        index_vectors[np.arange(vocabulary_size), positions] += sign
    terms_per_doc = [
        reference_terms(text, vocabulary_size) for _, text in DOCS_WITH_INVALID_IDS
    ]
    for (left, right), count in Counter(
        pair for terms in terms_per_doc for pair in pairwise(terms)
    ).items():
        contexts[right] += count * np.roll(index_vectors[left], -1)
        contexts[left] += count * np.roll(index_vectors[right], 1)
    contexts /= np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    assert np.allclose(model.contexts, contexts, atol=1e-6)
    expected = sorted(
        reference_score(terms, contexts, index_vectors, model.classifier)
        for terms in terms_per_doc
    )
    assert expected[0] < 0.3 and expected[-1] > 0.7
    assert sorted(
        row.score for row in score_quality(docs, model).collect()
    ) == pytest.approx(expected, abs=1e-3)


def test_training_sample_respects_max_examples(spark):
    docs = [(doc_id, generate_text(doc_id, 2**doc_id)) for doc_id in range(1, 8)]
    labels = spark.createDataFrame(
        [(doc_id, 1) for doc_id, _ in docs], "doc_id long, quality int"
    )
    feature_means = fit_quality_model(
        frame(spark, docs * 2), labels, max_examples=1
    ).classifier.centre
    assert any(
        math.expm1(feature_means[-6]) == pytest.approx(2**doc_id, rel=1e-5)
        for doc_id, _ in docs
    )


def test_training_uses_every_example_in_every_epoch(monkeypatch):
    label_counts = Counter()
    original_gradients = network._gradients

    def gradients_spy(weights, inputs, labels):
        label_counts.update(labels.tolist())
        return original_gradients(weights, inputs, labels)

    monkeypatch.setattr(network, "_gradients", gradients_spy)
    network.train(np.zeros((40_000, 1)), np.linspace(0, 1, 40_000))
    assert len(label_counts) == 40_000 and set(label_counts.values()) == {10}


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9_000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    labels = (rng.random(len(true_probs)) < true_probs).astype(float)
    trained = network.train(features[:3_000], labels[:3_000])
    trained.output_weights[:] *= 3
    trained.output_bias[:] *= 3
    calibrated = network.calibrate(trained, features[3_000:6_000], labels[3_000:6_000])
    scores = calibrated.probabilities(features[6_000:])
    assert calibrated.temperature == pytest.approx(3, rel=0.2)
    uncalibrated_scores = trained.probabilities(features[6_000:])
    assert (
        np.abs(scores - true_probs[6_000:]).mean()
        < 0.04
        < np.abs(uncalibrated_scores - true_probs[6_000:]).mean()
    )


def test_model_beats_majority_baseline_on_held_out_documents(spark, corpora):
    labels = dict(read_pairs(corpora["sample"], "labels"))
    rows = quality_scores(spark, corpora["sample"]).collect()
    assert sorted(row.doc_id for row in rows) == [
        doc_id for doc_id, _ in read_pairs(corpora["sample"])
    ]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    eval_pairs = np.array(
        [
            (row.predicted, labels[row.doc_id])
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    )
    assert (eval_pairs[:, 0] != eval_pairs[:, 1]).mean() < 0.6 * (
        eval_pairs[:, 1] == 0
    ).mean()


def test_held_out_labels_and_row_order_do_not_change_scores(spark, corpora, tmp_path):
    labels = dict(read_pairs(corpora["odd"], "labels"))
    flipped = {
        doc_id: 1 - label
        for doc_id, label in labels.items()
        if label and zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    modified_corpus = write_corpus(
        tmp_path, DOCS_WITH_INVALID_IDS[::-1], labels | flipped
    )
    original_scores, modified_scores = (
        sorted(row.score for row in quality_scores(spark, path).collect())
        for path in (corpora["odd"], modified_corpus)
    )
    assert (
        flipped
        and len(original_scores) == len(DOCS_WITH_INVALID_IDS)
        and original_scores == pytest.approx(modified_scores)
    )


@pytest.mark.parametrize("docs", [DOCS_WITH_INVALID_IDS, []])
def test_scores_default_to_one_half_without_valid_labels(spark, docs):
    labels = spark.createDataFrame(
        [(None, 1), (4, None), (99, 0)], "doc_id long, quality int"
    )
    scores = score_quality(
        frame(spark, docs), fit_quality_model(frame(spark, docs), labels)
    )
    assert [row.score for row in scores.collect()] == [0.5] * len(docs)
