"""Tests for migrating a store, its streams and its subscribers to a new catalog."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import PySparkException

from sunwake import Catalog, Signal
from sunwake.jobs.setup import set_up_tables
from sunwake.jobs.state import merge_records
from sunwake.jobs.upgrade import convert_to_catalog, upgrade_catalog
from sunwake.layout import drop_unknown_signals, latest_schema
from sunwake.operators.state import compute_latest_state
from sunwake.plans.streams.handovers import stream_across_upgrade
from sunwake.sources.store import Store
from sunwake.sources.tables import Table
from sunwake.streaming.latest import (
    follow_changes,
    follow_records,
    publish_changes,
    upgrade_stream_catalog,
)
from sunwake.streaming.runs import Run
from tests.support import (
    SMALL_CATALOG,
    assert_same_rows,
    list_files_recursively,
    make_records_df,
    to_tuples,
)


def modify_catalog(
    catalog: Catalog, without: str = "", **type_overrides: str
) -> Catalog:
    retained_signals = (signal for signal in catalog if signal.column != without)
    return Catalog(
        replace(signal, data_type=type_overrides.get(signal.column, signal.data_type))
        for signal in retained_signals
    )


OLD_CATALOG = modify_catalog(SMALL_CATALOG, without="speed")
NEW_CATALOG = modify_catalog(SMALL_CATALOG, without="pack_voltage", fan_speed="float")
FULL_RECORD = {
    "device_id": "a",
    "speed": 1.0,
    "soc": 2.5,
    "pack_voltage": 3.0,
    "fan_speed": 4,
    "tstamp_unix": 2**53 + 1,
}


@pytest.fixture
def filled(spark, store) -> Store:
    set_up_tables(store, OLD_CATALOG)
    merge_records(
        drop_unknown_signals(make_records_df(spark, FULL_RECORD), OLD_CATALOG), store
    )
    return store


def test_upgrade_adds_drops_and_casts_columns_and_is_idempotent(
    spark, filled, tmp_path
):
    assert upgrade_catalog(filled, OLD_CATALOG, NEW_CATALOG) == (
        ["speed"],
        ["pack_voltage"],
        ["fan_speed"],
    )
    assert filled.latest.schema() == latest_schema(NEW_CATALOG)
    for df in (filled.latest.read(), filled.changes.read()):
        expected = [
            ("a", None, 2.5, 4.0, 2**53 + 1),
            ("latest", None, 100.0, None, None),
        ]
        assert_same_rows(
            df.select("id", "speed", "soc", "fan_speed", "tstamp_unix"), expected
        )

    files_before = list_files_recursively(tmp_path)
    upgrade_catalog(filled, OLD_CATALOG, NEW_CATALOG)
    with pytest.raises(
        ValueError,
        match="differs from the old catalog in fan_speed, pack_voltage, speed",
    ):
        upgrade_catalog(filled, OLD_CATALOG, SMALL_CATALOG)
    with pytest.raises(ValueError, match="has retired pack_voltage"):
        merge_records(make_records_df(spark, FULL_RECORD), filled)
    with pytest.raises(ValueError, match="fan_speed is stored as float"):
        filled.latest.append(spark.sql("SELECT 'a' AS id, 1S AS fan_speed"))
    assert list_files_recursively(tmp_path) == files_before

    upgrade_catalog(filled, NEW_CATALOG, SMALL_CATALOG)
    merge_records(make_records_df(spark, FULL_RECORD), filled)
    assert_same_rows(
        filled.latest.read().select("id", "pack_voltage"),
        [("a", 3.0), ("latest", None)],
    )


def test_lossy_cast_fails_upgrade_and_leaves_state_unchanged(filled):
    rows_before = filled.latest.read().collect()
    with pytest.raises(PySparkException, match="soc of a is 2.5, which is no smallint"):
        upgrade_catalog(filled, OLD_CATALOG, modify_catalog(OLD_CATALOG, soc="uint8"))
    assert filled.latest.schema() == latest_schema(OLD_CATALOG)
    assert_same_rows(filled.latest.read().collect(), rows_before)


@pytest.mark.parametrize(
    "old_type, new_type, values, expected",
    [
        (
            "float",
            "uint16",
            [3.0, 0.5, 1e6, float("nan"), None],
            [3, None, None, None, None],
        ),
        ("smallint", "bool", [0, 1, 2], [False, True, None]),
        ("boolean", "float", [True, False], [1.0, 0.0]),
        ("bigint", "float", [2**24, 2**24 + 1], [2.0**24, None]),
        ("bigint", "int32", [2**31 - 1, 2**31], [2**31 - 1, None]),
    ],
)
def test_non_strict_conversion_returns_null_for_lossy_casts(
    spark, old_type, new_type, values, expected
):
    catalog = Catalog([Signal("level", 4, new_type, "", 0, 1, "Test")])
    df = spark.createDataFrame(
        [("a", value) for value in values], f"id string, level {old_type}"
    )
    assert [
        row.level for row in convert_to_catalog(df, catalog, strict=False).collect()
    ] == expected


def test_retry_recovers_from_failures_before_and_during_upgrade(
    spark, filled, monkeypatch
):
    def run_with_commit_failure(table: Table, step) -> None:
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(table.commits, "publish", lambda *_: 1 / 0)
            step()

    merge = partial(
        merge_records,
        drop_unknown_signals(make_records_df(spark, {"fan_speed": 5}), OLD_CATALOG),
        filled,
        "last-merge",
    )
    upgrade = partial(upgrade_catalog, filled, OLD_CATALOG, NEW_CATALOG)
    run_with_commit_failure(filled.latest, merge)
    with pytest.raises(ValueError, match="has not reached the state"):
        upgrade()
    merge()
    run_with_commit_failure(filled.changes, upgrade)
    upgrade()
    assert_same_rows(
        filled.changes.read().select("id", "fan_speed"),
        [("latest", None), ("a", 4.0), ("latest", 5.0)],
    )


def test_late_record_does_not_overwrite_newer_values_after_upgrade(
    spark, store, deliver
):
    set_up_tables(store, OLD_CATALOG, publish=False)
    late_record = {"speed": 1.0, "soc": 1.0, "mainio_temp": 1.0}
    newer_record = {"speed": 2.0, "soc": 2.0, "fan_speed": 2}
    records_df = make_records_df(spark, late_record, newer_record)
    deliver(partial(follow_records, catalog=OLD_CATALOG), records_df.where("seq = 1"))
    upgrade_catalog(store, OLD_CATALOG, NEW_CATALOG)
    deliver(partial(follow_records, catalog=NEW_CATALOG), records_df.where("seq = 0"))
    state_df = store.latest.read().selectExpr(
        "unix_seconds(updated_at)", "speed", "soc", "mainio_temp", "fan_speed"
    )
    assert to_tuples(state_df) == [(1, 1, 2, 1, 2)]


def test_later_arrivals_take_precedence_and_added_signals_are_stored_after_cutover(
    spark, store
):
    state_df = compute_latest_state(make_records_df(spark, FULL_RECORD))
    records_df = make_records_df(
        spark,
        {"soc": 1.0},
        {"device_id": "b", "speed": 2.0},
        {"speed": 3.0, "soc": 3.0},
    )
    stream_across_upgrade(
        store,
        state_df,
        records_df.withColumn("seq", -records_df.seq),
        OLD_CATALOG,
        NEW_CATALOG,
        handover_ms=2_000,
    )
    expected = [
        ("a", None, 2.5, 4.0),
        ("b", None, None, None),
        ("latest", 3.0, 3.0, None),
    ]
    assert_same_rows(
        store.latest.read().select("id", "speed", "soc", "fan_speed"), expected
    )


def test_running_stream_and_subscriber_resume_with_new_catalog(spark, filled, tmp_path):
    replica = Store(spark, tmp_path / "mirror")
    subscriber_config = Run(tmp_path / "subscriber")
    follow_changes(filled, subscriber_config, replica).awaitTermination()
    records_df = make_records_df(
        spark,
        *({"device_id": device_id, "speed": 1.0, "fan_speed": 3} for device_id in "bc"),
    )
    records_df.where("seq = 0").write.parquet(f"{tmp_path}/inbox")
    start_query = partial(
        publish_changes,
        spark.readStream.schema(records_df.schema).parquet(f"{tmp_path}/inbox"),
    )
    run_config = Run(tmp_path / "position", "100 milliseconds")
    query = upgrade_stream_catalog(
        start_query(run_config, filled, OLD_CATALOG),
        start_query,
        run_config,
        filled,
        OLD_CATALOG,
        NEW_CATALOG,
    )
    records_df.where("seq = 1").write.mode("append").parquet(f"{tmp_path}/inbox")
    query.processAllAvailable()
    query.stop()

    streamed_df = (
        filled.changes.read()
        .where("writer = 'record'")
        .select("id", "speed", "fan_speed")
    )
    assert_same_rows(streamed_df, [("b", None, 3.0), ("c", 1.0, 3.0)])
    upgrade_catalog(replica, OLD_CATALOG, NEW_CATALOG)
    follow_changes(filled, subscriber_config, replica).awaitTermination()
    assert_same_rows(replica.latest.read(), filled.latest.read())
