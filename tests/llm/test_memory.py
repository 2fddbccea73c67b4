"""Tests for kernel output batching and worker memory cleanup."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pyarrow as pa

from sunwake.llm.corpus import map_in_arrow
from sunwake.llm.kernels.memory import (
    BATCH_BYTES,
    reduce_with_memory_cleanup,
    run_frugally,
)
from tests.llm.test_tokenizing import get_rss_megabytes


def megabytes_kept_after_a_kernel() -> int:
    long_lived_blocks = []

    def kernel(batches):
        # Interleave small long-lived blocks with the large ones so the allocator cannot simply shrink its heap.
        temp_blocks = [
            (b"x" * (50_000 + size), long_lived_blocks.append(b"y" * (1000 + size)))
            for size in range(2000)
        ]
        yield pa.record_batch([pa.nulls(len(temp_blocks))], ["nothing"])

    rss_before = get_rss_megabytes()
    assert list(run_frugally(iter([]), kernel))
    return get_rss_megabytes() - rss_before


def test_worker_releases_memory_after_kernel():
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        assert executor.submit(megabytes_kept_after_a_kernel).result() < 40


def test_large_results_are_split_into_small_batches_preserving_rows_and_order():
    values = [
        None,
        b"",
        b"x" * (2 * BATCH_BYTES),
        *(bytes([size % 256]) * size for size in range(4000)),
    ]
    table = pa.table({"place": range(len(values)), "value": values})
    for batches in (
        list(run_frugally(table.to_batches(), iter)),
        reduce_with_memory_cleanup(table, pa.table).to_batches(),
    ):
        assert pa.Table.from_batches(batches) == table
        assert [len(batch) for batch in batches if batch.nbytes > BATCH_BYTES] == [1]
    assert (
        reduce_with_memory_cleanup(table, lambda group: group[:0])
        == table.schema.empty_table()
    )


def test_array_columns_in_sliced_batches_reach_spark_intact(spark):
    def add_numbers_column(batches):
        for batch in batches:
            ranges = [range(start, start + 1000) for start in batch["id"].to_pylist()]
            yield batch.append_column("numbers", pa.array(map(list, ranges)))

    arrays_df = map_in_arrow(
        spark.range(1000, numPartitions=1),
        add_numbers_column,
        "id long, numbers array<long>",
    )
    actual = arrays_df.selectExpr("id", "numbers = sequence(id, id + 999)").collect()
    assert actual == [(start, True) for start in range(1000)]
