"""Single-pass covariance statistics for many columns.

Eighty signals form over three thousand pairs, which is too many for SQL aggregates. Instead, each task reduces
its rows with a few matrix products, and Spark merges the partial results for each pair.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunwake.functions.sql import named, quoted
from sunwake.kernels import moments


def compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments for each index pair ``a <= b`` in ``columns``, over the ``n > 0`` rows where both are finite.

    Each output row has both means, both sums of squared deviations and the sum of the ``products`` of the deviations.
    The sum of squares is exactly 0 for a float column that is constant over these rows.
    """
    partial_moments = df.selectExpr(*map(quoted, columns)).mapInArrow(
        moments.of_partition, moments.PAIR_MOMENTS_SCHEMA
    )
    pair_window = "OVER (PARTITION BY a, b)"

    def deviation_sql(mean_column: str) -> str:
        global_mean = f"sum(n * {mean_column}) {pair_window} / sum(n) {pair_window}"
        return f"if(min({mean_column}) {pair_window} = max({mean_column}) {pair_window}, 0, {mean_column} - {global_mean})"

    return (
        partial_moments.selectExpr(
            "*",
            f"{deviation_sql('mean_a')} AS delta_a",
            f"{deviation_sql('mean_b')} AS delta_b",
        )
        .groupBy("a", "b")
        .agg(
            *named(
                n="bigint(sum(n))",
                mean_a="sum(n * mean_a) / sum(n)",
                mean_b="sum(n * mean_b) / sum(n)",
                squares_a="sum(squares_a + n * delta_a * delta_a)",
                squares_b="sum(squares_b + n * delta_b * delta_b)",
                products="sum(products + n * delta_a * delta_b)",
            )
        )
    )
