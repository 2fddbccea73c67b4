"""Tests that each load's row counts and label survive file merges and compaction."""

import pytest

from sunwake.functions.times import DAY_MS
from sunwake.jobs import history as jobs
from sunwake.jobs.setup import loads
from sunwake.jobs.upload import upload
from sunwake.sources.loads import LoadLog, LoadReport
from sunwake.sources.logs import LogFolder
from sunwake.sources.store import Store
from sunwake.sources.tables import Table
from sunwake.streaming.archive import archive_records
from tests.support import (
    SMALL_CATALOG,
    assert_same_rows,
    list_files_recursively,
    to_tuples,
)


def make_load_df(spark, num_valid: int, num_invalid: int = 0):
    df = spark.range(0, num_valid + num_invalid, numPartitions=1)
    timestamp_expr = f"if(id < {num_valid}, id, null) AS timestamp"
    return df.selectExpr(
        "id AS seq",
        "'car' AS device_id",
        timestamp_expr,
        "timestamp_seconds(id) AS received_at",
    )


def test_load_reports_and_label_idempotency_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sunwake.sources.tables.GRACE_SECONDS", 0)
    store = Store(spark, tmp_path)
    reports = [
        jobs.append_records(make_load_df(spark, size, 1), store, f"load-{size}")
        for size in range(1, 41)
    ]
    assert not store.history.table.commits.find(
        "load-1"
    ) and not store.rejected_records.commits.find("load-1")
    assert (
        store.history.loads()
        == reports
        == [LoadReport(size + 1, size, 1) for size in range(1, 41)]
    )

    jobs.compact(store.history)
    store, files_before = Store(spark, tmp_path), list_files_recursively(tmp_path)
    assert [
        jobs.append_records(make_load_df(spark, 99), store, label)
        for label in ("load-1", "load-40")
    ] == reports[::39]
    assert (
        list_files_recursively(tmp_path) == files_before
        and store.history.loads() == reports
    )


def test_failed_load_at_log_rollover_is_not_listed_and_loses_no_entries(
    spark, tmp_path, early_merging
):
    table = Table(spark, tmp_path / "rows")
    load_log = LoadLog(table)
    for label in "abcde":
        load_log.entering("failing", LoadReport(9, 9, 0))
        assert load_log.read().count() == "abcde".index(label)
        table.append(spark.range(1), **load_log.entering(label, LoadReport(1, 1, 0)))
    assert_same_rows(load_log.read().select("load_no", "label"), enumerate("abcde", 1))
    assert [load_log.find(label) for label in ("a", "e", "failing", None)] == [
        (1, 1, 0),
        (1, 1, 0),
        None,
        None,
    ]


def test_load_report_is_retained_for_each_micro_batch(
    spark, early_merging, store, deliver
):
    for size in range(6):
        deliver(archive_records, make_load_df(spark, size, 1))
    assert store.history.loads() == [LoadReport(size + 1, size, 1) for size in range(6)]


@pytest.mark.parametrize("mode, target", [("batch", "history"), ("stream", "latest")])
def test_repeating_an_old_upload_is_idempotent(
    spark, early_merging, store, tmp_path, mode, target
):
    def upload_file(index: int) -> None:
        upload(
            LogFolder(spark, tmp_path / f"{index}.csv"),
            store,
            mode,
            SMALL_CATALOG,
            f"upload-{index}",
        )

    for index in range(5):
        (tmp_path / f"{index}.csv").write_text(f"timestamp,soc\n1,{index}\n2,bad\n")
        upload_file(index)
    assert not (store.history.table if mode == "batch" else store.latest).commits.find(
        "upload-0"
    )
    files_before = list_files_recursively(tmp_path)
    upload_file(0)
    assert list_files_recursively(tmp_path) == files_before
    expected = [(target, index + 1, f"upload-{index}", 2, 1, 1) for index in range(5)]
    assert_same_rows(
        loads(store).where("loaded_at <= current_timestamp()").drop("loaded_at"),
        expected,
    )


def test_append_by_week_rerun_loads_only_missing_weeks(spark, store):
    first_monday_ms = 4 * DAY_MS
    received_at_expr = (
        f"timestamp_micros({first_monday_ms}000 - 1 + seq) AS received_at"
    )
    records_df = make_load_df(spark, 3).selectExpr(
        "* EXCEPT (received_at)", received_at_expr
    )
    with pytest.raises(ValueError, match="no week"):
        jobs.append_by_week(
            records_df.unionByName(
                records_df.drop("received_at"), allowMissingColumns=True
            ),
            store,
        )
    jobs.append_by_week(records_df.where("seq = 0"), store)
    jobs.append_by_week(records_df, store)
    load_log_df = store.history.load_log.read().select("load_no", "label", "loaded")
    assert to_tuples(load_log_df) == [
        (1, "week-1969-12-29", 1),
        (2, "week-1970-01-05", 2),
    ]
    assert store.history.read().count() == 3
