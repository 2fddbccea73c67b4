"""Tests for registering a store's tables and querying them by name in Spark SQL."""

import uuid
from collections.abc import Iterator
from dataclasses import replace

import pytest

from sunwake import Catalog
from sunwake.analytics.overview import fleet_overview
from sunwake.functions.times import DAY_MS, MAX_DATE_MS
from sunwake.jobs import history as jobs
from sunwake.jobs.setup import register_tables, set_up_tables
from sunwake.jobs.state import merge_records
from sunwake.jobs.upgrade import upgrade_catalog
from sunwake.sources.names import TableRegistry
from sunwake.sources.store import Store
from sunwake.streaming.latest import merge_batches
from tests.support import SMALL_CATALOG, assert_same_rows, make_records_df, to_tuples


@pytest.fixture
def database(spark, store) -> Iterator[str]:
    db_name = f"fleet_{uuid.uuid4().hex}"
    set_up_tables(store, SMALL_CATALOG, publish=False)
    assert register_tables(store, db_name) == (
        f"{db_name}.telemetry_latest",
        f"{db_name}.telemetry",
    )
    yield db_name
    spark.sql(f"DROP DATABASE IF EXISTS {db_name} CASCADE")


def assert_named_tables_match_store(session, store: Store) -> None:
    for table_name, expected_df in (
        ("telemetry_latest", store.latest.read()),
        ("telemetry", store.history.table.read()),
    ):
        assert session.table(table_name).dtypes == expected_df.dtypes
        assert_same_rows(session.table(table_name).collect(), expected_df.collect())


def test_other_session_sees_appends_merges_and_new_columns(
    spark, early_merging, store, database
):
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase(database)
    assert_named_tables_match_store(reader_session, store)
    for step in range(5):
        writer_store = Store(spark, store.path)
        records_df = make_records_df(
            spark,
            {
                "device_id": "ab"[step % 2],
                "timestamp": step * DAY_MS,
                "soc": float(step),
            },
        )
        merge_records(records_df, writer_store)
        jobs.append_records(records_df, writer_store)
        assert_named_tables_match_store(reader_session, store)
    assert_same_rows(
        reader_session.sql("SELECT id, soc FROM telemetry_latest"),
        [("a", 4.0), ("b", 3.0), ("latest", 100.0)],
    )

    jobs.add_signals(store.history, records_df, SMALL_CATALOG, ["fan_speed"])
    merge_records(records_df.selectExpr("*", "1F AS tyre_pressure"), store)
    assert_named_tables_match_store(reader_session, store)
    assert reader_session.sql("SHOW TABLES").count() == 4


def test_registered_table_reflects_streaming_writes_and_catalog_upgrade(
    spark, store, database, deliver
):
    deliver(merge_batches, make_records_df(spark, {"soc": 7.0, "fan_speed": 3}))
    assert to_tuples(
        spark.sql(f"SELECT soc, fan_speed FROM {database}.telemetry_latest")
    ) == [(7, 3)]
    (fan_speed,) = SMALL_CATALOG.pick(["fan_speed"])
    upgrade_catalog(
        store, SMALL_CATALOG, Catalog([replace(fan_speed, data_type="float")])
    )
    latest_df = spark.table(f"{database}.telemetry_latest")
    assert (
        latest_df.dtypes[3:] == [("fan_speed", "float")]
        and latest_df.first().fan_speed == 3
    )


def test_time_filter_prunes_date_partitions(spark, store, database, tmp_path):
    timestamps = [DAY_MS - 1, DAY_MS, 2 * DAY_MS - 1, 2 * DAY_MS, MAX_DATE_MS + 1]
    jobs.append_records(
        make_records_df(
            spark, *({"timestamp": ms, "speed": float(ms % 7)} for ms in timestamps)
        ),
        store,
    )
    assert spark.table(f"{database}.telemetry").where("event_date IS NULL").count() == 1
    pruned_files = [
        path
        for path in tmp_path.rglob("event_date=*/*.parquet")
        if path.parent.name != "event_date=1970-01-02"
    ]
    for path in pruned_files:
        path.write_text("spoilt on purpose, so that reading it would fail")
    overview_df = fleet_overview(spark, DAY_MS, 2 * DAY_MS, database).select(
        "device_id", "soc", "readings", "last_ms"
    )
    assert len(pruned_files) == 3 and to_tuples(overview_df) == [
        ("latest", 100, 2, 2 * DAY_MS - 1)
    ]


def test_retried_write_refreshes_stale_registered_table(
    spark, store, database, monkeypatch
):
    records_df = make_records_df(spark, {"timestamp": 1})
    with monkeypatch.context() as patch:
        patch.setattr(TableRegistry, "_define", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.append_records(records_df, store, "first")
    assert spark.table(f"{database}.telemetry").count() == 0
    jobs.append_records(records_df, store, "first")
    assert spark.table(f"{database}.telemetry").count() == 1


def test_register_rejects_conflicting_or_invalid_names_and_reuses_dropped_names(
    spark, store, database, tmp_path
):
    other_store = Store(spark, tmp_path / "other")
    set_up_tables(other_store, SMALL_CATALOG, publish=False)
    register_tables(store, database)
    for table_name in ("telemetry_latest", "two words"):
        with pytest.raises(ValueError, match="name of"):
            register_tables(other_store, database, latest=table_name)

    spark.sql(f"DROP DATABASE {database} CASCADE")
    merge_records(make_records_df(spark, {"device_id": "a"}), store)
    register_tables(other_store, database)
    merge_records(make_records_df(spark, {"device_id": "b"}), store)
    assert (
        store.latest.read().count(),
        spark.table(f"{database}.telemetry_latest").count(),
    ) == (3, 1)


def test_registered_table_reflects_writes_when_path_and_database_trigger_redaction(
    spark, tmp_path
):
    # Spark redacts displayed properties that appear to contain a URL, and "hourly" contains "url".
    store = Store(spark, tmp_path / "hourly")
    database = f"hourly_{uuid.uuid4().hex}"
    set_up_tables(store, SMALL_CATALOG, publish=False)
    latest_table, _ = register_tables(store, database)
    merge_records(make_records_df(spark, {"soc": 7.0}), store)
    assert to_tuples(spark.table(latest_table).select("soc")) == [(7,)]
    assert register_tables(store, database)[0] == latest_table
    spark.sql(f"DROP DATABASE {database} CASCADE")


def test_writer_can_resolve_store_from_table_name(spark, store, database):
    session = spark.newSession()
    session.catalog.setCurrentDatabase(database)
    records_df = make_records_df(
        session, {"device_id": "a", "timestamp": 1, "soc": 7.0}
    )
    merge_records(records_df, Store.named(session, "telemetry_latest"))
    jobs.append_records(records_df, Store.named(session, f"{database}.TELEMETRY"))
    assert (store.latest.read().count(), store.history.read().count()) == (2, 1)
    assert_named_tables_match_store(session, store)

    session.sql("CREATE VIEW other AS SELECT 1 AS one")
    for table_name in ("other", "unknown", "two words"):
        with pytest.raises(ValueError, match="name of"):
            Store.named(session, table_name)
