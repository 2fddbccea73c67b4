"""Shuffle blocks of small records into buckets, and find the hash keys that documents have in common."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sunwake.llm.kernels.blocks import (
    ShuffleHop,
    Route,
    keys_by_owner,
    relayed_by_key,
    relayed_by_owner,
    shared_blocks,
)
from sunwake.llm.kernels.memory import reduce_with_memory_cleanup
from sunwake.session import get_task_count

Partitioner = Callable[[pa.Table, ShuffleHop], pa.RecordBatch]


def plan_route(spark: SparkSession, bucket_count: int) -> Route:
    """Plan a shuffle route with at least ``bucket_count`` buckets, and at least one per core."""
    return Route.to(max(spark.sparkContext.defaultParallelism, bucket_count))


def reduce_buckets(
    blocks: DataFrame,
    route: Route,
    reducer: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Reduce each bucket's blocks. Buckets are assigned to tasks round-robin, as hash partitioning would cause skew."""
    task_count = get_task_count(blocks.sparkSession, at_most=route.bucket_count)
    buckets = blocks.repartitionById(task_count, "bucket").groupBy("bucket")
    return buckets.applyInArrow(
        lambda bucket: reduce_with_memory_cleanup(bucket, reducer), schema
    )


def repartition_blocks(
    blocks: DataFrame,
    route: Route,
    partitioner: Partitioner,
    schema: str | None = None,
    hops_done: int = 0,
) -> DataFrame:
    """Apply ``partitioner`` to each bucket to produce new blocks, by default for the first hop of a new shuffle."""

    def repartition_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(partitioner(bucket, route.next_hop(bucket, hops_done)))

    return reduce_buckets(blocks, route, repartition_bucket, schema or blocks.schema)


def relay_to_last_hop(
    blocks: DataFrame, route: Route, partitioner: Partitioner
) -> DataFrame:
    """Shuffle first-hop blocks through the rest of the route and return the blocks of the last hop."""
    for hops_done in range(1, route.hops):
        blocks = repartition_blocks(blocks, route, partitioner, hops_done=hops_done)
    return blocks


def shared_keys(blocks: DataFrame, route: Route) -> DataFrame:
    """Return each ``owner`` that shares keys with another, along with its ``shared_keys`` and their ``shared_counts``.

    ``blocks`` comes from `partition_into_key_blocks`. Whether a key is shared is exact, but its count only
    approximates its frequency.
    """
    shared_key_blocks = repartition_blocks(
        relay_to_last_hop(blocks, route, relayed_by_key), route, shared_blocks
    )
    output_schema = "owner long, shared_keys array<long>, shared_counts array<int>"
    return reduce_buckets(
        relay_to_last_hop(shared_key_blocks, route, relayed_by_owner),
        route,
        keys_by_owner,
        output_schema,
    )
