import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sunwake.llm.queries import whitened_embeddings
from sunwake.llm.whitening import fit_whitening, quantize, whiten
from tests.llm.corpora import read_pairs

SAMPLE_VECTORS = (
    np.random.default_rng(0)
    .normal(size=(60, 5))
    .cumsum(axis=1)
    .astype(np.float32)
    .tolist()
)
EDGE_CASE_VECTORS = [
    *enumerate(SAMPLE_VECTORS),
    *[(60, SAMPLE_VECTORS[0])] * 30,
    (61, [-0.0, -1e-9, 1 / 64, -1 / 64, 40.0]),
    (None, SAMPLE_VECTORS[1]),
    (62, None),
    *(
        (63, [1.0, 1.0, 1.0, 1.0, value])
        for value in (None, math.nan, math.inf, -math.inf)
    ),
]


def make_vectors_table(vectors) -> pa.Table:
    ids, embeddings = zip(*vectors) if vectors else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float32())),
    }
    return pa.table(
        columns | dict.fromkeys(("x", "entry", "n", "whitened"), columns["vec_id"])
    )


def reference_quantize(vectors) -> list[tuple[int | None, tuple[int, ...]]]:
    valid_vectors = [
        (vec_id, vector)
        for vec_id, vector in vectors
        if vector and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return [
        (vec_id, tuple(math.floor(64 * value) + 1_000_000 for value in vector))
        for vec_id, vector in valid_vectors
    ]


def exact_covariance(points) -> list[list[float]]:
    centred = [
        [Fraction(value * len(points) - sum(column), len(points)) for value in column]
        for column in zip(*points)
    ]
    return [
        [
            float(sum(a * b for a, b in zip(left, right)) / len(points))
            for right in centred
        ]
        for left in centred
    ]


def fit_and_whiten(spark, vectors):
    quantized = quantize(
        spark.createDataFrame(make_vectors_table(vectors)).repartition(3)
    )
    whitening = fit_whitening(quantized)
    return whitening, sorted(whiten(quantized, whitening).collect())


@pytest.mark.parametrize("kind", ["sample", "odd"])
def test_whitening_matches_brute_force(spark, sample_dir, tmp_path, kind):
    vectors = (
        read_pairs(sample_dir, "embeddings") if kind == "sample" else EDGE_CASE_VECTORS
    )
    pq.write_table(make_vectors_table(vectors), tmp_path / "embeddings.parquet")
    rows = whitened_embeddings(spark, str(tmp_path)).collect()
    quantized = reference_quantize(vectors)
    distinct_points = np.array([*{point for _, point in quantized}])
    count = len(distinct_points)
    sums = distinct_points.sum(axis=0)
    num_components = min(16, distinct_points.shape[1])
    _, singular_values, axes = np.linalg.svd(
        distinct_points - sums / count, full_matrices=False
    )
    assert len(rows) == len(quantized) * num_components and {row.n for row in rows} == {
        count
    }
    (error,) = {row.identity_error for row in rows}
    assert 0 < error < 1e-12
    for component, axis, singular_value in zip(
        range(1, num_components + 1), axes, singular_values
    ):
        component_rows = [row for row in rows if row.component == component]
        points = np.array([dict(quantized)[row.vec_id] for row in component_rows])
        assert sorted(str(row.vec_id) for row in component_rows) == sorted(
            str(vec_id) for vec_id, _ in quantized
        )
        assert [row.deviation for row in component_rows] == np.square(
            count * points - sums
        ).sum(axis=1).tolist()
        actual = np.array([row.whitened for row in component_rows])
        expected = (points - sums / count) @ axis * count**0.5 / singular_value
        assert actual == pytest.approx(np.sign(actual @ expected) * expected, abs=1e-7)
        assert component_rows[0].explained == pytest.approx(
            singular_value**2 / np.square(singular_values).sum(), rel=1e-9
        )


def test_covariance_is_exact_with_large_mean_and_beyond_int64_range(spark):
    vectors = [
        (vec_id, [2.0**40, a, b * 2.0**45, -(2.0**50) * (vec_id % 2)])
        for vec_id, (a, b, *_) in enumerate(SAMPLE_VECTORS)
    ]
    whitening, rows = fit_and_whiten(spark, vectors)
    assert whitening.covariance.tolist() == exact_covariance(
        [point for _, point in reference_quantize(vectors)]
    )
    assert [row.deviation for row in rows] == [None] * len(vectors)


def test_deviation_is_exact_within_int64_range_and_null_on_overflow(spark):
    vectors = [(0, [0.0, 0.0]), (1, [2.0**25, 1 / 64]), (2, [-(2.0**25), 0.0])]
    assert [row.deviation for row in fit_and_whiten(spark, vectors)[1]] == [
        1,
        None,
        None,
    ]
    assert [row.deviation for row in fit_and_whiten(spark, vectors[:2])[1]] == [
        2**62 + 1
    ] * 2


def test_zero_variance_components_are_zero_and_malformed_vectors_are_dropped(spark):
    vectors = [
        (0, [0.0, 0.0, 0.0]),
        (1, [3.0, 4.0, 0.0]),
        (2, []),
        (3, [1.0] * 20_000),
        (4, [1e30, 0.0, 0.0]),
    ]
    whitening, rows = fit_and_whiten(spark, vectors)
    assert [row.whitened for row in rows] == [
        pytest.approx([-1, 0, 0]),
        pytest.approx([1, 0, 0]),
    ]
    assert (
        whitening.explained == pytest.approx([1, 0, 0])
        and whitening.identity_error < 1e-12
    )
    whitening, rows = fit_and_whiten(spark, [(0, [1.0, 2.0])] * 2)
    assert rows == [(0, 0, [0, 0])] * 2 and whitening.explained.tolist() == [0, 0]


def test_whitening_handles_repeated_eigenvalues(spark):
    _, rows = fit_and_whiten(
        spark, [*enumerate([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])]
    )
    assert np.cov(
        np.array([row.whitened for row in rows]).T, bias=True
    ) == pytest.approx(np.eye(2))


@pytest.mark.parametrize("vectors", [[], [(1, None)]])
def test_returns_empty_result_without_valid_vectors(spark, tmp_path, vectors):
    pq.write_table(make_vectors_table(vectors), tmp_path / "embeddings.parquet")
    result = whitened_embeddings(spark, str(tmp_path))
    assert result.collect() == []
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
