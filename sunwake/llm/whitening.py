"""PCA whitening of embeddings: rotate them onto their principal axes and scale each axis to unit variance.

Vectors are quantized to integers, so the fit is exact and independent of partitioning. Duplicates count once.
Tasks emit only partial sums, and the covariance matrix (`kernels.polarisation`) is decomposed on the driver.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sunwake.functions.sql import named, quoted
from sunwake.llm.corpus import materialize_with_metrics, workspace
from sunwake.llm.kernels.polarisation import (
    DIGIT_SCHEMA,
    Centre,
    combine_digits,
    vector_sums,
)

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 16
MAX_WIDTH = 8192

_MAX_STEPS = 1 << 61


class WhiteningModel(NamedTuple):
    """A fitted transform. ``matrix`` whitens centred vectors, and ``explained`` is each component's explained variance ratio.

    ``identity_error`` is the measured maximum absolute difference between the covariance of the whitened distinct
    vectors and the identity matrix. A zero-variance component is 0 for every vector and is excluded from this error.
    """

    centre: Centre
    covariance: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray
    identity_error: float


def quantize(
    embeddings: DataFrame,
    column: str = "embedding",
    scale: int = SCALE,
    shift: int = SHIFT,
) -> DataFrame:
    """Return ``vec_id`` and the quantized vector ``x``, mapping each entry ``c`` to the long ``floor(scale * c) + shift``.

    A row is dropped if its vector is null or empty, or has an entry that is null, non-finite or at least 2 ** 61
    in magnitude after scaling. Null and duplicate ids are kept, and other columns are ignored.
    """
    scaled_expr = f"{scale} * double(entry)"
    vectors = embeddings.selectExpr("vec_id", f"{quoted(column)} AS x")
    valid_vectors = vectors.where(
        f"size(x) > 0 AND forall(x, entry -> abs({scaled_expr}) < {_MAX_STEPS})"
    )
    return valid_vectors.selectExpr(
        "vec_id", f"transform(x, entry -> floor({scaled_expr}) + {shift}) AS x"
    )


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> WhiteningModel:
    """Fit a whitening model to the distinct ``x``, with at most one component per dimension, by descending variance.

    If the vectors differ in length, only those of the most common length are used, with ties going to the shortest.
    Each axis is oriented so that its largest-magnitude entry is positive. Empty input yields no components.
    """
    with workspace() as materialize:
        distinct_vectors, metrics = materialize_with_metrics(
            vectors.select("x").distinct(), materialize, width="mode(size(x), true)"
        )
        if (width := metrics["width"]) > MAX_WIDTH:
            raise ValueError(f"vectors may have at most {MAX_WIDTH} dimensions")
        distinct_vectors = distinct_vectors.where(f"size(x) = {width}")
        centre = Centre.of(
            _sum_digits_exactly(
                distinct_vectors.mapInArrow(
                    partial(vector_sums, width=width), DIGIT_SCHEMA
                ),
                1 + width,
            )
        )
        square_sums = _sum_digits_exactly(
            distinct_vectors.mapInArrow(centre.square_sums, DIGIT_SCHEMA),
            width * (width + 1) // 2,
        )
        covariance = centre.covariance(square_sums)
        variances, axes = _principal_axes(covariance, components)
        matrix = axes / np.sqrt(np.where(variances > 0, variances, np.inf))
        explained_variance_ratio = variances / (np.trace(covariance) or 1)
        error = _identity_error(distinct_vectors, centre, matrix[:, variances > 0])
        return WhiteningModel(
            centre, covariance, matrix, explained_variance_ratio, error
        )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, ``deviation`` and ``whitened`` coordinates for each row of the fitted length, including duplicates.

    Given ``n`` fitted vectors with element-wise sum ``S``, the deviation is the exact sum of squares of ``n * x - S``,
    or null if that overflows a long.
    """
    valid_vectors = vectors.select("vec_id", "x").where(
        f"size(x) = {model.centre.width}"
    )
    schema = f"{valid_vectors.drop('x').schema.toDDL()}, deviation long, whitened array<double>"
    return valid_vectors.mapInArrow(
        partial(model.centre.projected, matrix=model.matrix), schema
    )


def _sum_digits_exactly(digits: DataFrame, size: int) -> np.ndarray:
    return combine_digits(
        digits.groupBy("place", "power").agg(*named(value="sum(value)")).toArrow(), size
    )


def _principal_axes(
    covariance: np.ndarray, components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues, zeroing those within rounding error, and their eigenvectors as columns."""
    variances, axes = (
        values[..., ::-1][..., :components] for values in np.linalg.eigh(covariance)
    )
    tolerance = len(covariance) * np.finfo(float).eps * variances.max(initial=0)
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]
    return np.where(variances > tolerance, variances, 0), axes * signs


def _identity_error(
    distinct_vectors: DataFrame, centre: Centre, matrix: np.ndarray
) -> float:
    if not (component_count := matrix.shape[1]):
        return 0.0
    partial_sums = distinct_vectors.mapInArrow(
        partial(centre.projected_moments, matrix=matrix), "place long, value double"
    )
    totals = (
        partial_sums.groupBy("place")
        .agg(*named(value="sum(value)"))
        .toArrow()
        .sort_by("place")
    )
    moments = totals["value"].to_numpy().reshape(component_count + 1, -1) / centre.count
    return float(
        np.abs(
            moments[1:, 1:]
            - np.outer(moments[0, 1:], moments[0, 1:])
            - np.eye(component_count)
        ).max()
    )
