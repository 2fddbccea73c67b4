"""Tests for stored tables: atomic commits, history table layout and store setup."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from sunwake.functions.times import DAY_MS, MIN_DATE_MS, MAX_DATE_MS
from sunwake.jobs import history as jobs
from sunwake.jobs.setup import set_up_tables, status
from sunwake.layout import HISTORY_SCHEMA, conform_to_schema
from sunwake.plans.tables.queries import peek, table_status
from sunwake.sources.loads import LoadReport
from sunwake.sources.scratch import new_scratch_path
from sunwake.sources.store import Store
from sunwake.sources.tables import KeyedTable, Table
from tests.support import (
    SMALL_CATALOG,
    assert_same_rows,
    list_files_recursively,
    make_records_df,
    read_table_rows,
    to_tuples,
)


def test_read_returns_last_overwrite_and_subsequent_appends(spark, tmp_path):
    table = Table(spark, tmp_path)
    first_commit = table.append(spark.range(2))
    table.replace(spark.range(10, 12), owner="crew")
    table.append(spark.range(12, 13))
    assert_same_rows(table.read(), [(10,), (11,), (12,)])
    assert table.notes()["owner"] == "crew"
    assert table.commits.superseded() == [table.commits.path(first_commit)]
    assert_same_rows(table.read(first_commit), [(0,), (1,)])


def test_write_with_duplicate_label_is_skipped(spark, tmp_path):
    table = Table(spark, tmp_path)
    assert table.append(spark.range(2), "load-1") == table.append(
        spark.range(5), "load-1"
    )
    assert table.read().count() == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, required=["id"])
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="required column"):
        table.replace(spark.range(100).selectExpr("nullif(id, 99) AS id"))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("sunwake.sources.tables.GRACE_SECONDS", 0)
    Table(spark, tmp_path).replace(spark.range(7), "earlier-run")
    table = Table(spark, tmp_path)
    for label in ("old", "recent", "current"):
        table.replace(spark.range(1), label)
    assert [commit.label for commit in table.commits.all()] == ["current"]
    assert spark.read.parquet(*table.commits.superseded()).count() == 7


def test_small_appends_are_compacted_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("sunwake.sources.tables.GRACE_SECONDS", 0)
    monkeypatch.setattr(Table, "merge_commits", 4)
    table = Table(spark, tmp_path)
    for batch_id in range(30):
        table = Table(spark, tmp_path) if batch_id % 10 == 0 else table
        for _ in ("attempt", "retry"):
            table.append(
                spark.range(batch_id // 2, batch_id // 2 + 1, numPartitions=1),
                f"batch-{batch_id}",
            )
        assert len(list(tmp_path.glob("commit=*"))) <= 4
    assert_same_rows(table.read(), [(batch_id // 2,) for batch_id in range(30)])


def test_empty_append_leaves_files_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(0))
    files_before = list_files_recursively(tmp_path)
    assert (
        table.appended(spark.range(9).where("id < 0")).isEmpty()
        and table.read().isEmpty()
    )
    assert list_files_recursively(tmp_path) == files_before


def test_keyed_table_keeps_latest_row_without_rewriting_large_base(spark, tmp_path):
    table = KeyedTable(spark, tmp_path)
    base_commit = table.replace(spark.range(20_000).selectExpr("id", "-1 AS turn"))
    for i in range(12):
        table.append(spark.sql(f"SELECT {i % 5}L AS id, {i} AS turn"))
    assert (
        table.commits.current()[0] == base_commit
        and len(table.commits.current()) <= table.merge_commits
    )
    assert table.read().count() == 20_000
    assert_same_rows(table.read(ids=spark.range(6)), enumerate([10, 11, 7, 8, 9, -1]))


def test_concurrent_writer_is_detected(spark, tmp_path):
    table = Table(spark, tmp_path)

    def commit_conflicting_write() -> dict:
        table.append(spark.range(1))
        return {}

    with pytest.raises(RuntimeError, match="another writer"):
        table.write(spark.range(5), "append", notes=commit_conflicting_write)
    assert table.read().count() == 1


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_setup_seeds_state_and_is_idempotent(store, tmp_path):
    assert_same_rows(
        status(store), [("latest", None, None, None), ("history", None, None, None)]
    )
    set_up_tables(store, SMALL_CATALOG)
    seed_df = store.latest.read().select(
        "id", "timestamp", "speed", "soc", "pack_voltage", "fan_speed"
    )
    assert to_tuples(seed_df) == [("latest", 0, 0, 100, 105, None)]
    assert_same_rows(
        status(store).drop("last_update"), [("latest", 1, 10), ("history", 0, 13)]
    )
    files_before = list_files_recursively(tmp_path)
    set_up_tables(store, SMALL_CATALOG)
    assert list_files_recursively(tmp_path) == files_before


def test_ids_continue_across_loads_and_each_load_is_reported(spark, store):
    jobs.append_records(
        make_records_df(spark, {"timestamp": 5}, {}, {"timestamp": 5}), store
    )
    jobs.append_records(
        make_records_df(spark, {"timestamp": 1}), Store(spark, store.path)
    )
    assert_same_rows(
        store.history.read().select("id", "timestamp"), [(1, 5), (2, 5), (3, 1)]
    )
    assert store.history.loads() == [LoadReport(3, 2, 1), LoadReport(1, 1, 0)]
    assert to_tuples(store.rejected_records.read().select("seq", "reason")) == [
        (1, "no_timestamp")
    ]


def test_range_read_prunes_date_partitions(spark, store):
    timestamps = [MIN_DATE_MS - 1, MIN_DATE_MS, -1, 0, DAY_MS - 1, DAY_MS, 2 * DAY_MS]
    timestamps += [MAX_DATE_MS, MAX_DATE_MS + 1]
    df = spark.createDataFrame(
        enumerate(timestamps), "id long, timestamp long"
    ).selectExpr("*", "'a' AS device_id")
    store.history.replace(conform_to_schema(df, HISTORY_SCHEMA))

    def read_timestamps(start_ms: int | None, end_ms: int | None) -> list[int]:
        return sorted(
            row.timestamp for row in store.history.read(start_ms, end_ms).collect()
        )

    assert (
        read_timestamps(None, 0)
        + read_timestamps(0, DAY_MS)
        + read_timestamps(DAY_MS, None)
        == timestamps
    )
    assert read_timestamps(MAX_DATE_MS + 1, MAX_DATE_MS + 2) == timestamps[-1:]
    for file in Path(store.path).rglob("*.parquet"):
        if "1970-01-02" not in str(file):
            file.write_text("made unreadable for the test")
    assert read_timestamps(DAY_MS, 2 * DAY_MS) == [DAY_MS]


def test_repeated_backfill_writes_nothing(spark, store, tmp_path):
    records_df = make_records_df(
        spark,
        {"timestamp": 1, "soc": 1.0},
        {"timestamp": 2},
        {"timestamp": 1, "soc": 2.0},
    )
    inserted_df = jobs.backfill(records_df, store.history)
    assert_same_rows(
        inserted_df.select("id", "timestamp", "soc"), [(1, 2, None), (2, 1, 2.0)]
    )
    files_before = list_files_recursively(tmp_path)
    assert jobs.backfill(records_df, store.history).isEmpty()
    assert list_files_recursively(tmp_path) == files_before


def test_loads_continue_after_compaction_and_schema_evolution(spark, store):
    records_df = make_records_df(
        spark, {"timestamp": 1, "fan_speed": 3}, {"timestamp": 1}
    )
    jobs.append_records(records_df, store)
    jobs.compact(store.history)
    jobs.add_signals(store.history, records_df, SMALL_CATALOG, ["FAN_SPEED"])
    jobs.append_records(make_records_df(spark, {"timestamp": 2, "fan_speed": 4}), store)
    assert_same_rows(
        store.history.read().select("id", "timestamp", "fan_speed"),
        [(2, 1, 3), (3, 2, 4)],
    )


@pytest.mark.parametrize(
    "name, complaint",
    [("tyre_kpa", "not in the catalog"), ("soc", "already in history")],
)
def test_adding_unknown_or_existing_signal_is_rejected(spark, store, name, complaint):
    with pytest.raises(ValueError, match=complaint):
        jobs.add_signals(store.history, make_records_df(spark), SMALL_CATALOG, [name])


@pytest.mark.parametrize("fault", ["missing", "no files", "no Parquet"])
def test_table_status_tolerates_unreadable_table(spark, tmp_path, fault):
    if fault != "missing":
        (tmp_path / "telemetry_latest.parquet").mkdir()
    if fault == "no Parquet":
        (tmp_path / "telemetry_latest.parquet" / "part").write_text(
            "made unreadable for the test"
        )
    spark.range(3).selectExpr("timestamp(null) AS created_at").write.parquet(
        f"{tmp_path}/telemetry_history.parquet"
    )
    expected = [
        ("telemetry_latest", None, None, None),
        ("telemetry_history", 3, 1, None),
    ]
    assert_same_rows(table_status(spark, str(tmp_path)), expected)


def test_peek_returns_existing_row_from_each_table(spark, data_dir):
    sample_by_table = {
        name: repr(row)
        for name, *row in to_tuples(peek(spark, data_dir).drop("written_at"))
    }
    for name in ("telemetry_latest", "telemetry_history"):
        rows = [
            repr([str(r["id"]), r["timestamp"], r["speed"], r["soc"]])
            for r in read_table_rows(data_dir, name)
        ]
        assert sample_by_table.get(name) in (rows or [None])
