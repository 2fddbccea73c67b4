"""End-to-end CLI tests, from generating logs to querying the tables."""

import pytest

from sunwake import cli
from sunwake.layout import PRESENT_COLUMN
from sunwake.sources.store import Store
from tests.support import assert_same_rows, make_records_df, write_catalog


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_generated_logs_load_into_history_and_latest_tables(
    spark, run, tmp_path, capsys
):
    catalog_path = write_catalog(tmp_path)
    logs_dir = tmp_path / "logs"
    store_dir = tmp_path / "store"
    run("setup", store_dir, catalog_path)
    run(
        "generate",
        logs_dir,
        catalog_path,
        "--devices",
        2,
        "--records",
        5,
        "--start",
        "2025-07-01T00:00:00Z",
    )
    for _ in range(2):
        run("upload", logs_dir, store_dir, "--mode", "batch")
        run(
            "follow",
            logs_dir,
            store_dir,
            catalog_path,
            "--checkpoint",
            tmp_path / "position",
        )
    store = Store(spark, store_dir)
    assert store.history.read().count() == 20
    assert_same_rows(
        store.latest.read().select("id"),
        [("latest",), ("car-000000",), ("car-000001",)],
    )

    run("compact", store_dir)
    capsys.readouterr()
    run("status", store_dir)
    assert "|history   |10 " in capsys.readouterr().out


def test_records_can_be_exported_and_backfilled(spark, run, tmp_path):
    make_records_df(spark, {"timestamp": 1}).write.parquet(f"{tmp_path}/records")
    run("export", tmp_path / "records", tmp_path / "logs", write_catalog(tmp_path))
    run("backfill", tmp_path / "records", tmp_path / "store")
    assert (
        len(list(tmp_path.glob("logs/*/*/*.csv")))
        == Store(spark, tmp_path / "store").history.last_id()
        == 1
    )


def test_clear_field_upgrade_catalog_and_query_tables_by_name(
    spark, run, tmp_path, capsys
):
    old_catalog = write_catalog(tmp_path)
    new_catalog = tmp_path / "new.json"
    store_dir = tmp_path / "store"
    new_catalog.write_text(old_catalog.read_text().replace("fan_speed", "fan_level"))
    make_records_df(spark, {"timestamp": 1, PRESENT_COLUMN: ["soc"]}).write.parquet(
        f"{tmp_path}/records"
    )
    run("setup", store_dir, old_catalog)
    run("merge", tmp_path / "records", store_dir)
    run("backfill", tmp_path / "records", store_dir)
    capsys.readouterr()
    run("upgrade", store_dir, old_catalog, new_catalog)
    run("loads", store_dir)
    run("name", store_dir)
    query = "SELECT now.soc, now.speed, fan_level FROM telemetry_latest now JOIN telemetry ON now.id = device_id"
    run("sql", store_dir, query, "--output", tmp_path / "result")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), [(None, 0.0, None)])
    stdout = capsys.readouterr().out
    assert (
        stdout.startswith("added: fan_level\nretired: fan_speed\nretyped: none\n")
        and "|history|1 " in stdout
    )
    assert stdout.endswith("default.telemetry_latest\ndefault.telemetry\n")


def test_query_writes_result_to_output_path(spark, run, datasets, tmp_path):
    run("query", "newest_k", datasets["sample"], "--output", tmp_path / "result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 100


def test_upload_exits_with_error_when_logs_are_missing(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("upload", tmp_path / "nowhere", tmp_path / "store")
    assert exc_info.value.code == 1
    assert "no logs at" in capsys.readouterr().err
