import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunwake.llm.packing import split_into_pieces, pack_pieces, assemble_sequences
from sunwake.llm.packing_plan import (
    pack_best_fit,
    fit_layouts,
    non_negative_least_squares,
    plan_layouts,
)
from sunwake.llm.queries import packed_pieces
from sunwake.llm.tokenizing import load_encoder
from tests.llm.corpora import EDGE_CASE_DOCS, frame, read_pairs
from tests.llm.test_token_files import reference_token_ids
from tests.support import assert_same_rows


def count_sequences(layouts) -> int:
    return sum(layout.repeats for layout in layouts)


def assert_packed(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )
    return len(sequence_lengths)


def test_nnls_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    row_indices = rng.integers(20, size=(3, 30))
    values = rng.random((3, 30))
    target = rng.random(20)
    matrix = np.zeros((20, 30))
    solution = np.zeros(30)
    np.add.at(matrix, (row_indices, np.arange(30)), values)
    active, coefficients = non_negative_least_squares(row_indices, values, target)
    solution[active] = coefficients
    gradient = matrix.T @ (target - matrix @ solution)
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-6
        and np.abs(gradient[active]).max() < 1e-6
    )


@settings(deadline=None, max_examples=60)
@given(st.data(), st.sampled_from([1, 2, 10, 64, 1031]))
def test_plan_has_exactly_one_slot_per_piece(data, capacity):
    histogram = data.draw(
        st.dictionaries(
            st.integers(1, capacity), st.integers(1, 10**10) | st.integers(1, 9)
        )
    )
    slot_counts = Counter()
    for repeats, runs in plan_layouts(histogram, capacity):
        assert repeats > 0 and sum(length * count for length, count in runs) <= capacity
        for length, count in runs:
            slot_counts[length] += repeats * count
    assert slot_counts == histogram


def brute_force_min_sequences(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of sequences by trying every assignment of pieces to sequences."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        (*loads[:index], load + first, *loads[index + 1 :])
        for index, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_sequences(rest, capacity, new_loads)
        for new_loads in candidates
        if max(new_loads) <= capacity
    )


def test_small_inputs_usually_pack_optimally_and_use_at_most_one_extra_sequence():
    samples = [
        np.random.default_rng(seed).integers(1, 17, 8).tolist() for seed in range(200)
    ]
    optimality_gaps = Counter(
        count_sequences(plan_layouts(Counter(lengths), 16))
        - brute_force_min_sequences(lengths, 16)
        for lengths in samples
    )
    assert optimality_gaps.keys() <= {0, 1} and optimality_gaps[1] <= 4


def test_planned_layouts_outperform_greedy_best_fit():
    histogram = {4: 600, 3: 1200}
    assert count_sequences(pack_best_fit([], Counter(histogram), 10)) == 700
    assert count_sequences(plan_layouts(histogram, 10)) == 600


def test_fit_layouts_packs_most_of_large_corpus_with_little_padding():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1, 1_000_000).astype(int) % 2048 + 1
    )
    remaining = Counter(lengths.tolist())
    layouts = fit_layouts(remaining, 2048)
    assert remaining.total() < 0.05 * len(lengths)
    assert (
        count_sequences(pack_best_fit(layouts, remaining, 2048))
        < 1.003 * lengths.sum() / 2048
    )


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="length from 1 to 10"):
        plan_layouts({11: 1}, 10)


def test_every_token_is_packed_once_with_little_padding(spark, corpus):
    docs, expected = read_pairs(corpus), []
    for (doc_id, _), ids in zip(
        docs,
        reference_token_ids(
            load_encoder("byte_bpe_50k.json", 0), [doc[1] for doc in docs]
        ),
    ):
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(np.array(ids[start:end], "<u4")),
                )
            )
    rows = packed_pieces(spark, corpus).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        assert_packed(rows, 2048) <= 1 + 1.01 * sum(row.length for row in rows) / 2048
    )


def test_sequences_contain_pieces_at_assigned_offsets(spark):
    packed_df = pack_pieces(
        split_into_pieces(
            frame(spark, EDGE_CASE_DOCS[:12]), load_encoder("byte_bpe_50k.json", 0), 64
        ),
        64,
    )
    pieces = packed_df.collect()
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert assert_packed(pieces, 64) == len(sequences_by_id)
    for piece in pieces:
        sequence = sequences_by_id[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


@pytest.mark.parametrize("doc_id", ["7L", "bigint(null)"])
def test_pieces_with_skewed_doc_id_are_distributed_across_tasks(spark, doc_id):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pieces = session.range(6_000).selectExpr(
        f"{doc_id} AS doc_id", "0 AS piece", "16L AS length", "id AS _metadata"
    )
    rows = (
        pack_pieces(pieces, 64, pieces_per_salt=100)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row["_metadata"] for row in rows) == list(range(6_000))
    assert assert_packed(rows, 64) == 1_500
    assert max(Counter(row.task for row in rows).values()) < 2_000


def test_packing_is_independent_of_partitioning(spark):
    pieces = spark.range(3_000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id % 3 * 20 AS length"
    )
    assert_same_rows(
        *(
            pack_pieces(pieces.repartition(num_partitions), 64, pieces_per_salt=100)
            for num_partitions in (1, 5)
        )
    )
