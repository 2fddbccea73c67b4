"""Reading and uploading folders of CSV logs. The faulty lines here are made up for the tests."""

import gzip
import os

import pytest

from sunwake import Catalog
from sunwake.jobs.setup import set_up_tables
from sunwake.jobs.upload import split_records, upload
from sunwake.operators.cells import (
    parse_archived_lines,
    log_columns,
    parse_text_records,
)
from sunwake.sources import logs
from sunwake.sources.dataset import read_table
from sunwake.sources.logs import LogFolder
from sunwake.sources.store import HistoryTable, Store
from sunwake.streaming.latest import follow_logs
from sunwake.streaming.runs import Run
from tests.support import SMALL_CATALOG, assert_same_rows, to_tuples


@pytest.fixture
def source(spark, tmp_path) -> LogFolder:
    folder = tmp_path / "race logs"
    (folder / "day 2").mkdir(parents=True)
    (folder / "a.csv").write_bytes(
        b"timestamp, SPEED ,note\r\n1000,250mph,x\r\n2000,n/a\r\n\r\n,3\r\n"
    )
    (folder / "day 2" / "b.csv.gz").write_bytes(
        gzip.compress(b"soc,speed,timestamp\n50,,500\n,Infinity,600")
    )
    return LogFolder(spark, folder, device_id="car")


def test_batch_mode_appends_to_history_and_quarantines_invalid_records(
    spark, source, tmp_path
):
    store = Store(spark, tmp_path / "store")
    results_df = upload(source, store, "batch")
    assert_same_rows(
        results_df.drop("file_id", "log_name"),
        [("history", "done", 4, 1, 3), ("history", "done", 2, 2, 0)],
    )
    assert_same_rows(
        store.history.read().select("id", "device_id", "timestamp", "speed", "soc"),
        [
            (1, "car", 1000, 250.0, None),
            (2, "car", 500, None, 50.0),
            (3, "car", 600, None, None),
        ],
    )
    assert_same_rows(
        store.rejected_lines.read().select("line_no", "line_text", "faults.reason"),
        [
            (2, "2000,n/a\r", ["not_a_number"]),
            (3, "\r", ["no_timestamp"]),
            (4, ",3\r", ["no_timestamp"]),
        ],
    )
    dropped_columns_df = store.dropped_columns.read().join(results_df, "file_id")
    assert_same_rows(
        dropped_columns_df.select("total", "dropped"), [(4, ["note"]), (2, [])]
    )
    assert not store.latest.exists()
    upload(source, store, "batch")
    assert store.history.read().count() == store.history.last_id() == 6


def test_default_mode_merges_into_latest_state_only(spark, source, tmp_path):
    store = Store(spark, tmp_path / "store")
    results_df = upload(source, store, catalog=SMALL_CATALOG)
    assert_same_rows(
        results_df.drop("file_id", "log_name"),
        [("latest", "done", 4, 3, 1), ("latest", "done", 2, 2, 0)],
    )
    state_df = store.latest.read().selectExpr(
        "id", "speed", "soc", "timestamp = unix_millis(updated_at)"
    )
    assert to_tuples(state_df) == [("car", None, 50, True)]
    assert not store.history.table.exists()


def test_latest_state_schema_evolves_with_new_catalog_signals(spark, source, tmp_path):
    store = Store(spark, tmp_path / "store")
    set_up_tables(store, Catalog(SMALL_CATALOG.pick(["speed"])))
    upload(source, store, catalog=SMALL_CATALOG)
    assert_same_rows(
        store.latest.read().select("id", "soc"), [("latest", None), ("car", 50.0)]
    )


def test_writes_nothing_when_logs_or_catalog_are_missing(spark, source, tmp_path):
    store = Store(spark, tmp_path / "store")
    with pytest.raises(FileNotFoundError):
        upload(LogFolder(spark, tmp_path / "nowhere"), store, "batch")
    with pytest.raises(ValueError, match="catalog"):
        upload(source, store)
    missing_logs_df = source.manifest().selectExpr(
        "* EXCEPT (log_name)", "concat(log_name, '.lost') AS log_name"
    )
    results_df = upload(
        LogFolder(spark, source.folder.path, missing_logs_df), store, "batch"
    )
    assert to_tuples(results_df.select("status", "total")) == [("missing", 0)] * 2
    assert not (tmp_path / "store").exists()


def test_manifest_above_broadcast_threshold_gives_same_result(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr("sunwake.jobs.upload.MAX_BROADCAST_BYTES", 1)
    results_df = upload(source, Store(spark, tmp_path / "store"), "batch")
    assert_same_rows(results_df.select("loaded", "failed"), [(1, 3), (2, 0)])


def test_uploads_single_file(spark, source, tmp_path):
    store = Store(spark, tmp_path / "store")
    upload(LogFolder(spark, tmp_path / "race logs" / "a.csv"), store, "batch")
    assert to_tuples(store.history.read().select("device_id", "timestamp")) == [
        ("latest", 1000)
    ]


def test_large_log_preserves_line_numbers_across_input_splits(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "large.csv").write_text(
        "x,n\n" + "".join("\n" if n % 7 == 0 else f"a,{n}\n" for n in range(1, 3_000))
    )
    (tmp_path / "small.csv").write_text("n\n1\n")
    monkeypatch.setattr(logs, "WHOLE_FILE_BYTES", 100)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "999")
    try:
        records = to_tuples(
            parse_text_records(LogFolder(spark, tmp_path).lines(["n"]), ["n"]).select(
                "line_no", "n"
            )
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        records, [(n, None if n % 7 == 0 else str(n)) for n in [1, *range(1, 3_000)]]
    )


@pytest.mark.parametrize("max_files", [None, 1])
def test_newer_log_takes_precedence_regardless_of_micro_batch_size(
    spark, tmp_path, max_files
):
    (tmp_path / "logs").mkdir()
    for run in (9, 10):
        (tmp_path / "logs" / f"run-{run}.csv").write_text(f"soc\n{run}\nbad\n")
        os.utime(tmp_path / "logs" / f"run-{run}.csv", (3_600 * run, 3_600 * run))
    store = Store(spark, tmp_path / "store")
    source = LogFolder(spark, tmp_path / "logs")
    follow_logs(
        source, Run(tmp_path / "position"), store, SMALL_CATALOG, max_files
    ).awaitTermination()
    assert to_tuples(store.latest.read().select("soc", "timestamp")) == [
        (10, 36_001_000)
    ]
    assert (
        store.rejected_lines.read().select("file_id", "line_no").distinct().count() == 2
    )


def test_retrying_failed_upload_with_same_label_is_idempotent(
    spark, source, tmp_path, monkeypatch
):
    def failing_append(*_) -> None:
        raise OSError("a failure made up for the test")

    store = Store(spark, tmp_path / "store")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HistoryTable, "append", failing_append)
        upload(source, store, "batch", label="race")
    upload(source, store, "batch", label="race")
    assert [
        table.read().count()
        for table in (store.history, store.rejected_lines, store.dropped_columns)
    ] == [3, 3, 2]


def test_every_record_is_either_accepted_or_rejected(spark, datasets, tmp_path):
    store = Store(spark, tmp_path)
    lines_df = parse_archived_lines(
        read_table(spark, datasets["awkward"], "log_lines"), log_columns(SMALL_CATALOG)
    )
    split_records(lines_df, SMALL_CATALOG, store.table("good"), store.table("bad"))
    accepted_df, rejected_df = (
        store.table(name).read().select("file_id", "line_no")
        for name in ("good", "bad")
    )
    assert_same_rows(
        accepted_df.union(rejected_df),
        lines_df.where("NOT is_header").select("file_id", "line_no"),
    )
    assert store.table("good").schema().fields[3:] == SMALL_CATALOG.fields
