"""Folders of very many short logs. Their lines are made up for the tests."""

import os
from pathlib import Path

import pytest

from sunwake.jobs.upload import upload
from sunwake.sources.dataset import read_catalog
from sunwake.sources.folders import Folder
from sunwake.sources.logs import ARCHIVE_FILE_ID_SQL, LogFolder, restore_archive
from sunwake.streaming.replay import replay_logs
from tests.support import assert_same_rows, to_tuples

ARCHIVE_SCHEMA = "file_id long, line_no long, line_text string"


def write_skewed_logs(folder: Path, num_large_logs: int) -> None:
    """Write `num_large_logs` large logs and ten times as many small ones. No record has a timestamp."""
    folder.mkdir()
    for index in range(11 * num_large_logs):
        (folder / f"{index}.csv").write_text(
            "note\n" + f"{'x' * 999}\n" * (100 if index < num_large_logs else 1)
        )


def test_read_distributes_large_logs_across_tasks(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    write_skewed_logs(tmp_path / "logs", 2 * num_cores)
    lines_df = LogFolder(spark, tmp_path / "logs").lines(["note"])
    rows_per_task = dict(
        to_tuples(
            lines_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    )
    assert sum(rows_per_task.values()) == 2 * num_cores * (101 + 10 * 2)
    assert max(rows_per_task.values()) <= 400 and len(rows_per_task) <= 2 * num_cores
    assert lines_df.sparkSession is spark


def test_upload_validates_large_logs_in_separate_tasks(spark, store, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    write_skewed_logs(tmp_path / "logs", 2 * num_cores)
    upload(LogFolder(spark, tmp_path / "logs"), store, "batch")
    rows_per_task = dict(
        to_tuples(
            store.rejected_lines.read()
            .selectExpr("input_file_name() AS part")
            .groupBy("part")
            .count()
        )
    )
    assert sum(rows_per_task.values()) == 2 * num_cores * (100 + 10)
    assert max(rows_per_task.values()) <= 400


def test_read_creates_at_least_one_partition_per_16_mb(spark, tmp_path):
    total_mb = 48 * spark.sparkContext.defaultParallelism
    for index in range(total_mb):
        (tmp_path / f"{index}.csv").touch()
        os.truncate(tmp_path / f"{index}.csv", 2**20)
    assert (
        LogFolder(spark, tmp_path).lines(["soc"]).rdd.getNumPartitions()
        >= total_mb / 16
    )


def test_upload_uses_no_cache_space_for_signals_missing_from_log(
    spark, store, sample_dir, tmp_path
):
    def get_cached_bytes_by_rdd() -> dict[int, int]:
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in spark._jsc.sc().getRDDStorageInfo()
        }

    catalog = read_catalog(spark, sample_dir)
    num_records = 20_000
    cached_before = get_cached_bytes_by_rdd()
    cached_during = {}
    (tmp_path / "a.csv").write_text(
        "soc\n" + "".join(f"{soc}\n" for soc in range(num_records))
    )
    store.rejected_lines.after_write.append(
        lambda: cached_during.update(get_cached_bytes_by_rdd())
    )
    upload(LogFolder(spark, tmp_path / "a.csv"), store, catalog=catalog)
    assert to_tuples(store.latest.read().select("soc")) == [(num_records - 1,)]
    assert (
        0
        < sum(
            size
            for rdd_id, size in cached_during.items()
            if rdd_id not in cached_before
        )
        < 2 * len(catalog) * num_records
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_restored_logs_round_trip_and_are_plain_files_when_mounted(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(Folder, "mounted_path", lambda _: None)
    archive_rows = [(1, 0, "soc\r"), (1, 1, "試\r"), (1, 2, ""), (-2, 5, "speed")]
    folder = tmp_path / "old logs"
    restore_archive(spark.createDataFrame(archive_rows, ARCHIVE_SCHEMA), str(folder))
    assert_same_rows(
        LogFolder(spark, folder)
        .lines([])
        .selectExpr(ARCHIVE_FILE_ID_SQL, "line_no", "line_text"),
        archive_rows,
    )
    if is_mounted:
        contents_by_name = {
            file.name: file.read_bytes().decode() for file in folder.iterdir()
        }
        assert contents_by_name == {
            "log-1.from-0.csv": "soc\r\n試\r\n\n",
            "log--2.from-5.csv": "speed\n",
        }


def test_replayed_logs_are_partitioned_by_size_not_file_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    batch_stats = []
    archive_df = spark.range(100 * num_cores).selectExpr(
        "id AS file_id", "0L AS line_no", "'soc' AS line_text"
    )

    def start_query(logs: LogFolder, run_config):
        return run_config.start(
            logs.stream(),
            lambda batch_df, _: batch_stats.append(
                (batch_df.count(), batch_df.rdd.getNumPartitions())
            ),
        )

    replay_logs(archive_df.select("file_id"), archive_df, start_query, deliveries=1)
    [(num_lines, num_partitions)] = batch_stats
    assert num_lines == 100 * num_cores and num_partitions <= num_cores + 1


def test_logs_are_readable_when_application_config_is_set_after_startup(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("soc\n1\n")
    session = spark.newSession()
    # Mimic how SparkSession.builder applies config to an already running session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "7g"
    )
    assert LogFolder(session, tmp_path).lines(["soc"]).count() == 2
