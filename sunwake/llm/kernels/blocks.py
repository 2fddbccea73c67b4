"""Shuffle many small records as a few rows of arrays, and find the keys shared by multiple owners.

One Spark row per hash would cost far more than the hash itself. A block is a single row holding all records of a
batch with the same target ``bucket``. Batch size is fixed while the bucket count grows with the corpus, so a batch is
split into at most `MAX_FAN_OUT` blocks. Larger bucket counts use a multi-hop shuffle, as in a butterfly network:
each hop sets one digit of the bucket id, and records are regrouped and combined before the next hop.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from sunwake.llm.kernels.arrays import changes, mix64, runs, to_lists

KEY_BLOCK_SCHEMA = "bucket int, key array<long>, owner array<long>, count array<int>"
MAX_FAN_OUT = 8192

_KEY_COLUMNS = ("key", "owner", "count")
_BATCH_BYTES = 8 << 20
_HOT_KEY_OWNER_THRESHOLD = 4
_MAX_COUNT = np.iinfo(np.int32).max


class ShuffleHop(NamedTuple):
    """One shuffle step from bucket ``source``, changing only the bucket id digit with place value ``stride``."""

    fan_out: int
    stride: int
    source: int

    def packed(
        self, partition_keys: np.ndarray, columns: Mapping[str, np.ndarray | pa.Array]
    ) -> pa.RecordBatch:
        """Pack records into blocks. Records with equal ``partition_keys`` on every hop reach the same bucket."""
        # Cast to 16 bits so that NumPy uses radix sort.
        digits = (
            mix64(partition_keys) // np.uint64(self.stride) % np.uint64(self.fan_out)
        ).astype(np.uint16)
        digits, list_columns = _group_by_label(digits, columns)
        buckets = (
            self.source
            + (digits.astype(np.int32) - self.source // self.stride % self.fan_out)
            * self.stride
        )
        return pa.record_batch({"bucket": buckets, **list_columns})


class Route(NamedTuple):
    fan_out: int
    hops: int = 1

    @classmethod
    def to(cls, bucket_count: int) -> "Route":
        """Return the route to at least ``bucket_count`` buckets with the fewest hops, then the smallest fan-out."""
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= bucket_count)
        return cls(min(math.ceil(bucket_count ** (1 / hops)), MAX_FAN_OUT), hops)

    @property
    def bucket_count(self) -> int:
        return self.fan_out**self.hops

    def first_hops(self) -> Iterator[ShuffleHop]:
        """Yield a first hop for each batch of this task. Source buckets rotate, and are stable across retries."""
        task_context = TaskContext.get()
        stride = self.bucket_count // self.fan_out
        start = int(
            mix64(np.array([task_context.partitionId() if task_context else 0]))[0]
        )
        return (
            ShuffleHop(self.fan_out, stride, source % stride) for source in count(start)
        )

    def next_hop(self, blocks: pa.Table, hops_done: int) -> ShuffleHop:
        return ShuffleHop(
            self.fan_out,
            self.fan_out ** (self.hops - hops_done - 1),
            blocks["bucket"][0].as_py(),
        )


def coalesce_batches(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches into batches of a few megabytes, so that each block holds many records."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, records):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def unpack_blocks(blocks: pa.Table, *names: str) -> list[np.ndarray]:
    return [blocks[name].combine_chunks().flatten().to_numpy() for name in names]


def partition_into_key_blocks(
    records: Iterable[pa.RecordBatch], route: Route
) -> Iterator[pa.RecordBatch]:
    """Partition (``key``, ``owner``) records into blocks by key."""
    for batch, hop in zip(coalesce_batches(records), route.first_hops()):
        yield _partition_by_key(
            batch["key"].to_numpy(),
            batch["owner"].to_numpy(),
            np.ones(len(batch), np.int32),
            hop,
        )


def listed_key_blocks(
    batches: Iterable[pa.RecordBatch], route: Route
) -> Iterator[pa.RecordBatch]:
    """Like `partition_into_key_blocks`, for rows with an ``owner`` and a list of ``keys``."""

    def explode_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        owners = np.repeat(
            batch["owner"].to_numpy(), pc.list_value_length(batch["keys"]).to_numpy()
        )
        return pa.record_batch({"key": batch["keys"].flatten(), "owner": owners})

    return partition_into_key_blocks(map(explode_keys, batches), route)


def relayed_by_key(blocks: pa.Table, hop: ShuffleHop) -> pa.RecordBatch:
    return _partition_by_key(
        *_deduplicate_records(*unpack_blocks(blocks, *_KEY_COLUMNS)), hop
    )


def shared_blocks(blocks: pa.Table, hop: ShuffleHop) -> pa.RecordBatch:
    """Filter one bucket to the records whose key has multiple owners, and repartition them by owner."""
    keys, owners, counts = unpack_blocks(blocks, *_KEY_COLUMNS)
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts, sizes = runs(keys)
    max_counts = np.maximum.reduceat(counts[order], starts)
    is_shared = (
        np.minimum.reduceat(owners, starts) < np.maximum.reduceat(owners, starts)
    ) | (max_counts > 1)
    keep_mask = np.repeat(is_shared, sizes)
    counts = np.repeat(
        np.maximum(_clip_counts(sizes), max_counts)[is_shared], sizes[is_shared]
    )
    return _partition_by_owner(keys[keep_mask], owners[keep_mask], counts, hop)


def relayed_by_owner(blocks: pa.Table, hop: ShuffleHop) -> pa.RecordBatch:
    return _partition_by_owner(*unpack_blocks(blocks, *_KEY_COLUMNS), hop)


def keys_by_owner(blocks: pa.Table) -> pa.Table:
    keys, owners, counts = _deduplicate_records(*unpack_blocks(blocks, *_KEY_COLUMNS))
    owners, list_columns = _group_by_label(
        owners, {"shared_keys": keys, "shared_counts": counts}
    )
    return pa.table({"owner": owners, **list_columns})


def _partition_by_key(
    keys: np.ndarray, owners: np.ndarray, counts: np.ndarray, hop: ShuffleHop
) -> pa.RecordBatch:
    """Partition records by key, spreading hot keys by owner to avoid skew.

    A key with several owners in this batch is known to be shared, and a count above 1 flags this for later hops.
    Only one of its records carries the flag towards the key's bucket; the rest are partitioned by owner. On each
    hop a bucket therefore receives only a few records per key from each source, however many owners the key has.
    The total count is extrapolated from this batch, assuming the other sources hold similar numbers of records.
    """
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    is_distinct = changes(keys, owners)
    keys = keys[is_distinct]
    owners = owners[is_distinct]
    starts, sizes = runs(keys)
    estimates = np.where(
        sizes >= _HOT_KEY_OWNER_THRESHOLD,
        _clip_counts(sizes * hop.fan_out * hop.stride),
        1,
    )
    if counts.max() > 1:
        estimates = np.maximum(
            estimates, np.maximum.reduceat(counts[order[is_distinct]], starts)
        )
    counts = np.repeat(estimates, sizes)
    partition_keys = np.where((counts > 1) & ~changes(keys), owners, keys)
    return hop.packed(partition_keys, dict(zip(_KEY_COLUMNS, (keys, owners, counts))))


def _partition_by_owner(
    keys: np.ndarray, owners: np.ndarray, counts: np.ndarray, hop: ShuffleHop
) -> pa.RecordBatch:
    columns = dict(zip(_KEY_COLUMNS, _deduplicate_records(keys, owners, counts)))
    return hop.packed(columns["owner"], columns)


def _deduplicate_records(
    keys: np.ndarray, owners: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Deduplicate by (key, owner), keeping the maximum count. The output order is independent of the input order."""
    order = np.argsort(mix64(owners).view(np.int64) ^ keys)
    keys, owners = keys[order], owners[order]
    starts, _ = runs(keys, owners)
    return keys[starts], owners[starts], np.maximum.reduceat(counts[order], starts)


def _group_by_label(
    labels: np.ndarray, columns: Mapping[str, np.ndarray | pa.Array]
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the distinct labels, and each column's values collected into one list per label."""
    order = np.argsort(labels, kind="stable")
    starts, _ = runs(labels[order])
    grouped = {
        name: to_lists(values.take(order), np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return labels[order[starts]], grouped


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, _MAX_COUNT).astype(np.int32)
