"""Limit the memory that kernels retain on executors.

An executor's memory limit also covers its Python workers and the JVM's off-heap buffers. The allocators of both retain
freed memory, so a long job would otherwise hold the peak memory of all its steps at once.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

BATCH_BYTES = 1 << 20

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def run_frugally(
    batches: Iterator[pa.RecordBatch], kernel: Kernel
) -> Iterator[pa.RecordBatch]:
    """Yield the kernel's output in small batches, then release its working memory to the OS."""
    yield from split_batches(kernel(batches))
    release_worker_memory()


def reduce_with_memory_cleanup(
    group: pa.Table, reduce_fn: Callable[[pa.Table], pa.Table]
) -> pa.Table:
    """Like `run_frugally`, for a function applied to an entire group."""
    reduced = reduce_fn(group)
    release_worker_memory()
    return pa.Table.from_batches(split_batches(reduced.to_batches()), reduced.schema)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `BATCH_BYTES`, preserving row order. An oversized row gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > BATCH_BYTES:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        else:
            yield batch


def release_worker_memory() -> None:
    """Release unused memory to the OS.

    Arrow has its own allocator. NumPy and the tokenizers use the C library's, which can only be trimmed on glibc.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
