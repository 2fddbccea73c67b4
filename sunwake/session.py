"""SparkSession helpers and configuration tuned for the jobs. Job results do not depend on these settings."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods over this size, which whole-stage codegen easily exceeds with dozens of signals.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Micro-batches and restarted streams rerun the same plans, so let them reuse the cached codegen classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Listing a month of daily partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Recording the Python call site of every column operation dominates the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "sunwake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def get_task_count(spark: SparkSession, at_most: int = sys.maxsize) -> int:
    """Return the configured shuffle partition count, capped at ``at_most`` but never less than one task per core."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    shuffle_partitions = max(int(spark.conf.get(key, "1")) for key in conf_keys)
    return max(spark.sparkContext.defaultParallelism, min(shuffle_partitions, at_most))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in parallel threads to use otherwise idle cores, and return their results.

    Their Spark jobs inherit the caller's job group or streaming query. All steps finish before any error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def release_native_memory(spark: SparkSession) -> bool:
    """Trim the driver JVM's native heap, releasing freed memory to the OS. Returns whether the call succeeded.

    Compiling code for many plans leaves the C allocator holding hundreds of megabytes off-heap, which count
    against a container's memory limit. If you can set JVM options, ``-XX:TrimNativeHeapInterval`` does the same.
    """
    java_lang = spark._jvm.java.lang
    with suppress(Py4JError):
        invoke_args = spark.sparkContext._gateway.new_array(java_lang.Object, 4)
        invoke_args[0] = spark._jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        invoke_args[1] = "systemTrimNativeHeap"
        # The MBean server's implementation class is not public, so look up the method on its interface.
        methods = java_lang.Class.forName(
            "javax.management.MBeanServerConnection"
        ).getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        invoke_method.invoke(
            java_lang.management.ManagementFactory.getPlatformMBeanServer(), invoke_args
        )
        return True
    return False


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Clone the session with config overrides. The clone's file scans keep them wherever and whenever they execute."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            # Spark rejects changes to application-wide configs, which both sessions share anyway.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


@contextmanager
def unless_set(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Set a config value for the duration of the block, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
