"""Ordinary least squares in one pass over the examples."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sunwake.functions.sql import array, literal, has_variance


class LinearModel(NamedTuple):
    """A linear model: an intercept, and weights keyed by each feature's SQL expression."""

    intercept: float
    weights: dict[str, float]

    @property
    def sql(self) -> str:
        terms = [
            f"{literal(float(weight))} * ({feature})"
            for feature, weight in self.weights.items()
        ]
        return f"({' + '.join([literal(float(self.intercept)), *terms])})"


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Fit ``target`` on ``features`` by least squares. Empty input gives a model that predicts 0.

    The fit is solved from the correlation matrix, so it tolerates features that are constant, collinear or on
    very different scales.
    """
    columns = [f"column{index}" for index in range(len(features) + 1)]
    count, means, covariances = (
        examples.selectExpr(
            *(
                f"double({expr}) AS {name}"
                for expr, name in zip([*features, target], columns)
            )
        )
        .selectExpr(
            "count(*)",
            array(f"avg({name})" for name in columns),
            array(
                array(_covariance_sql(feature_column, name) for name in columns)
                for feature_column in columns[:-1]
            ),
        )
        .first()
    )
    if not count:
        return LinearModel(0.0, {})
    covariances = np.array(covariances)
    stddevs = np.sqrt(covariances.diagonal())
    stddevs[stddevs == 0] = 1
    correlations = covariances[:, :-1] / np.outer(stddevs, stddevs)
    weights = (
        np.linalg.lstsq(correlations, covariances[:, -1] / stddevs, rcond=1e-12)[0]
        / stddevs
    )
    return LinearModel(means[-1] - weights @ means[:-1], dict(zip(features, weights)))


def _covariance_sql(x: str, y: str) -> str:
    return f"if({has_variance(x)} AND {has_variance(y)}, covar_pop({x}, {y}), 0)"
