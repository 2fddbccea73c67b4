import random
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sunwake.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from sunwake.llm.kernels.arrays import lengths_to_offsets
from sunwake.llm.kernels.pigeonhole import allocate_segment_budgets
from sunwake.llm.kernels.tiles import diff_against_pivot
from sunwake.llm.queries import near_duplicate_components
from sunwake.llm.verification import compute_hub_key_stats
from tests.llm.corpora import (
    DOCS_WITH_INVALID_IDS,
    apply_random_edits,
    frame,
    ascii_lower,
    generate_text,
    read_pairs,
    split_on_whitespace,
    windows,
)
from tests.support import assert_same_rows


def shingles(text: str | None, width: int) -> frozenset:
    words = split_on_whitespace(ascii_lower(text))
    return frozenset(windows(words, min(width, len(words))))


def brute_force_links(sets: list[frozenset], threshold: float) -> list[tuple[int, int]]:
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and denominator * min(len(a), len(b)) >= numerator * max(len(a), len(b))
        if denominator * (overlap := len(a & b))
        >= numerator * (len(a) + len(b) - overlap)
    ]


def brute_force_components(docs, width: int, threshold: float) -> list[tuple]:
    sets = [shingles(text, width) for _, text in docs]
    labels = np.arange(len(docs))
    for i, j in brute_force_links(sets, threshold):
        labels[labels == labels[j]] = labels[i]
    labeled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, docs)
        if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labeled_ids, reverse=True))
    return [
        (doc_id, len(shingle_set), min_id_by_label.get(label))
        for (doc_id, _), shingle_set, label in zip(docs, sets, labels)
    ]


def generate_near_duplicates() -> list[tuple[int, str]]:
    """Generate texts of varied length with variants above and below common thresholds, a long chain, and a large cluster."""
    texts = [
        apply_random_edits(generate_text(size, size), seed, seed % 5)
        for size in range(4, 130, 3)
        for seed in range(7)
    ]
    words = generate_text(0, 400).split()
    texts += [" ".join(words[:size]) for size in range(1, 40)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 5)]
    texts += [
        apply_random_edits(generate_text(1, 120), seed, seed % 4) for seed in range(200)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force(spark, corpus):
    components_df = near_duplicate_components(spark, corpus).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_same_rows(components_df, brute_force_components(read_pairs(corpus), 3, 0.9))


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_splitting_groups_into_parts_preserves_components(spark, width, threshold):
    components_df = similarity_components(
        frame(spark, generate_near_duplicates()), width, threshold, part_shingles=3_000
    )
    expected = brute_force_components(generate_near_duplicates(), width, threshold)
    assert_same_rows(
        components_df.select("doc_id", "n_shingles", "component_id"), expected
    )


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8), (1, 0.5), (2, 0.98)])
def test_similar_pairs_returns_all_links_between_distinct_sets(spark, width, threshold):
    first_ids = {
        shingles(text, width): doc_id
        for doc_id, text in reversed(generate_near_duplicates())
    }
    ids = list(first_ids.values())
    expected = [
        sorted((ids[a], ids[b]))
        for a, b in brute_force_links(list(first_ids), threshold)
    ]
    assert_same_rows(
        similar_pairs(
            frame(spark, generate_near_duplicates()),
            width,
            threshold,
            part_shingles=10_000,
        ),
        expected,
    )


def test_multi_hop_exchange_preserves_sparse_links_in_cluster_just_below_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr("sunwake.llm.kernels.blocks.MAX_FAN_OUT", 3)
    monkeypatch.setattr("sunwake.llm.jaccard_join._KEYS_PER_BUCKET", 2_000)
    docs = [
        (seed, apply_random_edits(generate_text(1, 150), seed, 5))
        for seed in range(400)
    ]
    expected = brute_force_components(docs, 3, 0.9)
    assert len({component for *_, component in expected}) == 350
    components_df = similarity_components(frame(spark, docs), 3, 0.9)
    assert_same_rows(
        components_df.select("doc_id", "n_shingles", "component_id"), expected
    )


def test_hub_key_stats_have_one_row_per_group_and_shared_key(spark):
    members = spark.range(1_001).selectExpr(
        "id % 50 AS group", "array(6L, 7L, 100 + 2 * id) AS keys"
    )
    hubs = members.groupBy("group").count().toDF("group", "size")
    expected = [
        (group, key, 20 + (group == 0), 0, 21) for group in range(50) for key in (6, 7)
    ]
    assert_same_rows(
        compute_hub_key_stats(members, hubs).select(
            "group", "key", "count", "hub", "size"
        ),
        expected,
    )


@given(st.lists(st.frozensets(st.integers(0, 12), min_size=1), min_size=1, max_size=8))
def test_diff_against_pivot_preserves_symmetric_differences(sets):
    diff_elements, offsets = diff_against_pivot(
        np.array([*chain(*sets)]), lengths_to_offsets([*map(len, sets)])
    )
    diff_sets = [set(elements) for elements in np.split(diff_elements, offsets[1:-1])]
    assert [a ^ b for a, b in combinations(diff_sets, 2)] == [
        a ^ b for a, b in combinations(sets, 2)
    ]
    assert all(2 * count <= len(sets) for count in np.bincount(diff_elements))


def test_budget_allocation_avoids_high_cost_segments():
    costs = np.array([500, 0, 0, 2])
    extra_costs = np.array([1, 4, 10, 4])
    assert allocate_segment_budgets(
        np.array([4]), costs, extra_costs, totals=np.array([4])
    ).tolist() == [0, 2, 1, 1]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = frame(spark, DOCS_WITH_INVALID_IDS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {doc for doc in DOCS_WITH_INVALID_IDS if doc[0] not in (5, 11, 12, 15)},
    )
