"""Tests for running steps concurrently and releasing native memory on the driver."""

import threading
import time

import pytest

from sunwake.session import release_native_memory, run_concurrently


def test_steps_run_concurrently_and_inherit_job_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def step() -> str:
        barrier.wait()
        return sc.getLocalProperty("spark.job.description")

    sc.setJobDescription("nightly load")
    try:
        assert run_concurrently(spark, step, step) == ["nightly load"] * 2
    finally:
        sc.setJobDescription(None)


def test_error_is_raised_only_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_releases_native_memory_on_supported_jvm(spark):
    version = spark._jvm.java.lang.Runtime.version()
    assert release_native_memory(spark) or (version.feature(), version.update()) < (
        17,
        9,
    )
