"""Join helpers for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, with a lookup aggregated by the same key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, and an aggregate
    that is already partitioned by the key needs none. Adding the key's hash to the join key forces that shuffle.
    """
    columns_with_hash = ("*", f"xxhash64({', '.join(key)}) AS _key_hash")
    return (
        df.selectExpr(*columns_with_hash)
        .join(lookup_df.selectExpr(*columns_with_hash), [*key, "_key_hash"], how)
        .drop("_key_hash")
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if ``row_count`` is within the limit; otherwise the join shuffles."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df
