"""Test that results can be recomputed from only the inputs and shared storage after all executors are lost."""

import pytest
from pyspark.sql import SparkSession

from sunwake.llm.cli import QUERIES


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_executor_loss_recomputes_shuffle_map_stage(spark):
    nondeterministic_df = (
        spark.range(4)
        .selectExpr("java_method('java.util.UUID', 'randomUUID')")
        .repartition(2)
    )
    before = set(nondeterministic_df.collect())
    assert set(nondeterministic_df.collect()) == before
    simulate_executor_loss(spark)
    assert before.isdisjoint(nondeterministic_df.collect())


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_same_rows_after_executor_loss(spark, corpora, name):
    result = QUERIES[name](spark, corpora["sample"])
    before = sorted(map(repr, result.collect()))
    simulate_executor_loss(spark)
    assert before and sorted(map(repr, result.collect())) == before
