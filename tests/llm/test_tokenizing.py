"""Test for memory leaks when a worker is reused across tasks that each create their own tokenizer."""

import mmap
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa

from sunwake.llm.tokenizing import load_encoder
from tests.llm.corpora import generate_text


def get_rss_megabytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20


def megabytes_after_each_task(task_count: int) -> list[int]:
    encoder = load_encoder("byte_bpe_50k.json", 0)
    rss_samples = []
    # Synthetic text with thousands of distinct words.
    batch = pa.record_batch({"text": [generate_text(1, 50_000)]})
    for _ in range(task_count):
        assert list(encoder.encode([batch]))
        rss_samples.append(get_rss_megabytes())
    return rss_samples


def test_tokenizing_does_not_leak_worker_memory_across_tasks():
    # Use a fresh process so that reuse of previously freed memory cannot mask a leak.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        rss_samples = pool.submit(megabytes_after_each_task, 25).result()
    assert rss_samples[-1] - rss_samples[4] < 20
