import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from sunwake.operators.series import HOT_KEY_ROWS_SETTING
from sunwake.session import build_session
from sunwake.sources import loads, tables
from sunwake.sources.store import Store
from sunwake.streaming.runs import Run
from tests.awkward import write_edge_case_dataset, write_empty_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Tests run many plans on few rows, so full JIT optimisation costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a half-hour offset with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("sunwake-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def datasets(tmp_path_factory, sample_dir) -> dict[str, str]:
    """Return dataset directories by name: the fleet sample, an edge-case dataset and an empty one."""
    sample_path = Path(sample_dir)
    edge_case_path = tmp_path_factory.mktemp("awkward")
    empty_path = tmp_path_factory.mktemp("empty")
    write_edge_case_dataset(sample_path, edge_case_path)
    write_empty_dataset(sample_path, empty_path)
    return {
        "sample": str(sample_path),
        "awkward": str(edge_case_path),
        "empty": str(empty_path),
    }


@pytest.fixture
def small_slices(spark) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "1")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, datasets) -> str:
    """Parametrize over all datasets. The edge-case dataset also forces hot keys to be split into slices."""
    if request.param == "awkward":
        request.getfixturevalue("small_slices")
    return datasets[request.param]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "a store")


@pytest.fixture
def early_merging(monkeypatch) -> None:
    """Trigger compaction and cleanup after a few writes rather than hours of streaming, for tables opened afterwards."""
    monkeypatch.setattr(tables, "GRACE_SECONDS", 0)
    monkeypatch.setattr(tables.Table, "merge_commits", 3)
    monkeypatch.setattr(tables.KeyedTable, "merge_commits", 3)
    monkeypatch.setattr(loads.LoadLog, "page_entries", 2)


@pytest.fixture
def deliver(spark, store, tmp_path) -> Callable[[Callable, DataFrame], None]:
    """Return a function that appends rows to a source directory and runs a streaming job until it catches up."""

    def append_and_run(job: Callable, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{tmp_path}/inbox")
        stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/inbox")
        job(stream_df, Run(tmp_path / "checkpoint"), store).awaitTermination()

    return append_and_run
