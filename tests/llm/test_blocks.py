"""Tests for the multi-hop exchange of small records, using a dictionary to simulate Spark's shuffle between hops."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sunwake.llm.kernels import blocks
from sunwake.llm.kernels.blocks import Route


def group_by_bucket(batches) -> list[pa.Table]:
    buckets = defaultdict(list)
    for batch in batches:
        for row_index, bucket in enumerate(batch["bucket"].to_pylist()):
            buckets[bucket].append(batch.slice(row_index, 1))
    return [pa.Table.from_batches(rows) for rows in buckets.values()]


def trace_hops(batches, route: Route, relay_fn) -> list[list[pa.Table]]:
    """Return the buckets after each hop."""
    buckets_by_hop = [group_by_bucket(batches)]
    for completed_hops in range(1, route.hops):
        buckets_by_hop.append(
            group_by_bucket(
                relay_fn(bucket, route.next_hop(bucket, completed_hops))
                for bucket in buckets_by_hop[-1]
            )
        )
    return buckets_by_hop


def run_exchange(
    batches: list[dict], route: Route
) -> tuple[list[tuple[int, int]], int]:
    """Return the (key, owner) records of shared keys and the maximum number of records in a bucket at any hop."""
    key_hops = trace_hops(
        blocks.partition_into_key_blocks(map(pa.record_batch, batches), route),
        route,
        blocks.relayed_by_key,
    )
    shared = (
        blocks.shared_blocks(bucket, route.next_hop(bucket, 0))
        for bucket in key_hops[-1]
    )
    owner_hops = trace_hops(shared, route, blocks.relayed_by_owner)
    owner_rows = [
        row
        for bucket in owner_hops[-1]
        for row in blocks.keys_by_owner(bucket).to_pylist()
    ]
    assert len({row["owner"] for row in owner_rows}) == len(owner_rows)
    max_bucket_size = max(
        len(blocks.unpack_blocks(bucket, "key")[0])
        for buckets in key_hops + owner_hops
        for bucket in buckets
    )
    return (
        sorted((key, row["owner"]) for row in owner_rows for key in row["shared_keys"]),
        max_bucket_size,
    )


@pytest.fixture(autouse=True)
def batches_stay_apart(monkeypatch):
    monkeypatch.setattr(blocks, "_BATCH_BYTES", 1)


@pytest.mark.parametrize("route", [Route(7), Route(4, 2), Route(3, 3)])
def test_returns_exactly_the_keys_with_multiple_owners(route):
    rng = np.random.default_rng(0)
    batches = [
        {"key": rng.zipf(1.3, 60), "owner": rng.zipf(1.2, 60)} for _ in range(30)
    ]
    owners_by_key = defaultdict(set)
    for batch in batches:
        for key, owner in zip(batch["key"].tolist(), batch["owner"].tolist()):
            owners_by_key[key].add(owner)
    expected = sorted(
        (key, owner)
        for key, owners in owners_by_key.items()
        if len(owners) > 1
        for owner in owners
    )
    assert run_exchange(batches, route)[0] == expected


@pytest.mark.parametrize("hops", [2, 3])
@pytest.mark.parametrize("owners_per_batch", [1, 3])
def test_bucket_size_is_bounded_for_hot_key_in_every_batch(hops, owners_per_batch):
    route = Route(8, hops)
    owners = np.arange(route.bucket_count * owners_per_batch).reshape(
        route.bucket_count, -1
    )
    shared, max_bucket_size = run_exchange(
        [
            {"key": np.full(len(batch_owners), 7), "owner": batch_owners}
            for batch_owners in owners
        ],
        route,
    )
    assert (
        len(shared) == owners.size
        and max_bucket_size <= 2 * (owners_per_batch + 1) * route.fan_out
    )


def test_hot_key_in_every_document_is_distributed_across_buckets():
    assert (
        run_exchange(
            [{"key": np.full(8_000, 7), "owner": np.arange(8_000)}], Route(16)
        )[1]
        < 600
    )


@pytest.mark.parametrize("bucket_count", [64, 8_192, 8_193, 10_000_000])
def test_rows_and_bytes_per_record_are_bounded_for_any_bucket_count(bucket_count):
    route = Route.to(bucket_count)
    records = np.arange(500_000)
    (partitioned,) = blocks.partition_into_key_blocks(
        [pa.record_batch({"key": records, "owner": records})], route
    )
    assert bucket_count <= route.bucket_count < 1.1 * bucket_count and route.hops <= 2
    assert len(partitioned) < len(records) / 60 and partitioned.nbytes < 21 * len(
        records
    )
