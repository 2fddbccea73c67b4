"""Test CSV and JSON exports and synthetic record generation."""

import gzip
import json
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from sunwake import Catalog, Signal
from sunwake.jobs.export import export_csv, export_json, generate_logs
from sunwake.jobs.upload import upload
from sunwake.operators.synthetic import generate_records
from sunwake.plans.exports.queries import generate_csv_logs, json_payload
from sunwake.plans.records import queries as record_queries
from sunwake.sources.logs import LogFolder
from sunwake.sources.store import Store
from tests.support import (
    SMALL_CATALOG,
    assert_same_rows,
    make_records_df,
    read_table_rows,
    to_tuples,
)


def test_json_payloads_round_trip_to_source_records(spark, data_dir):
    names = [
        "timestamp",
        *(spec["signal_name"] for spec in read_table_rows(data_dir, "signal_specs")),
    ]
    records_by_seq = {
        record["seq"]: record for record in read_table_rows(data_dir, "sensor_records")
    }
    for seq, payload, field_count, null_count in to_tuples(
        json_payload(spark, data_dir)
    ):
        record = records_by_seq.pop(seq)
        non_null_values = {
            name: record[name.lower()]
            for name in names
            if record[name.lower()] is not None
        }
        expected = {
            "id": "latest" if record["device_id"] is None else record["device_id"],
            "updated_at": record["received_at"]
            .isoformat(timespec="milliseconds")
            .replace("+00:00", "Z"),
            **{
                name: value if math.isfinite(value) else None
                for name, value in non_null_values.items()
            },
        }
        parsed = json.loads(payload, parse_float=lambda text: float(np.float32(text)))
        assert parsed == expected
        assert not any(isinstance(value, bool) for value in parsed.values())
        assert (field_count, null_count) == (
            len(parsed),
            list(parsed.values()).count(None),
        )
    assert not records_by_seq


def test_payloads_are_written_one_per_line(spark, tmp_path):
    export_json(
        make_records_df(spark, {}, {"device_id": 'a\n":"NaN"}', "speed": math.nan}),
        SMALL_CATALOG,
        tmp_path,
    )
    lines = [
        line
        for file in tmp_path.rglob("*.txt")
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == [
        '{"id":"a\\n\\":\\"NaN\\"}","updated_at":"1970-01-01T00:00:01.000Z","speed":null}',
        '{"id":"latest","updated_at":"1970-01-01T00:00:00.000Z"}',
    ]


def test_payloads_are_stored_once_and_compressed(
    spark, datasets, tmp_path, monkeypatch
):
    monkeypatch.setattr("sunwake.sources.scratch.shared_root", lambda _: str(tmp_path))
    payloads = [
        payload
        for payload, in to_tuples(
            json_payload(spark, datasets["awkward"]).select("payload")
        )
    ]
    files = list(tmp_path.rglob("part-*"))
    assert {file.suffix for file in files} == {".gz"}
    lines = [
        line.decode()
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert sorted(lines) == sorted(payloads)


@pytest.mark.parametrize(
    "export, file_format", [(export_csv, "csv"), (export_json, "json")]
)
def test_readers_see_only_last_successful_export(spark, tmp_path, export, file_format):
    for timestamp in (1, 2):
        export(
            make_records_df(spark, {"timestamp": timestamp}), SMALL_CATALOG, tmp_path
        )
    failing_df = make_records_df(spark, {"timestamp": 3}).selectExpr(
        "* EXCEPT (soc)", "float(raise_error('made up')) AS soc"
    )
    with pytest.raises(PySparkException, match="made up"):
        export(failing_df, SMALL_CATALOG, tmp_path)
    assert to_tuples(
        spark.read.load(str(tmp_path), file_format, header=True).selectExpr(
            "int(timestamp)"
        )
    ) == [(2,)]
    assert len(list(tmp_path.glob("_superseded/*"))) == 1


def test_csv_export_overwrites_previous_export_and_uploads_in_order(
    spark, small_slices, tmp_path
):
    devices = ["busy"] * 5 + ["BUSY", "", "試作/" + "x" * 300]
    log = [
        {"device_id": devices[n % 8], "timestamp": n, "soc": n / 16} for n in range(120)
    ]
    export_csv(
        make_records_df(spark, {"device_id": "stale", "timestamp": 1}),
        SMALL_CATALOG,
        tmp_path / "out",
    )
    export_csv(
        make_records_df(spark, *log).repartition(3),
        SMALL_CATALOG,
        tmp_path / "out",
        {"soc": 4},
    )

    exported = LogFolder(spark, tmp_path / "out")
    files = [
        file
        for file in Path(exported.folder.path.removeprefix("file:")).rglob("*.csv")
        if file.is_file()
    ]
    assert len(files) > 4
    header = (
        "timestamp,speed,soc,pack_voltage,mainIO_temp,fan_speed,bps_fault,tstamp_unix"
    )
    assert {file.read_text().split("\n")[0] for file in files} == {header}

    store = Store(spark, tmp_path / "store")
    upload(exported, store, "batch")
    loaded = to_tuples(
        store.history.read()
        .orderBy("device_id", "id")
        .select("device_id", "timestamp", "soc")
    )
    assert loaded == sorted(tuple(record.values()) for record in log)


def expected_range(spec: dict) -> tuple[float, float]:
    name = spec["signal_name"]
    low = spec["nominal_min"]
    high = spec["nominal_max"]
    if spec["data_type"] == "bool":
        is_liveness_flag = any(
            keyword in name for keyword in ("heartbeat", "enabled", "contactor")
        )
        healthy_value = (
            "fault" not in name
            and "failsafe" not in name
            and (is_liveness_flag or low != 0)
        )
        return healthy_value, healthy_value
    if name.startswith("cell_group"):
        return 3.3, 3.4
    return (
        (25, 35) if spec["unit"] == "degC" or "temp" in name else (low, max(low, high))
    )


@pytest.mark.parametrize("query", [generate_csv_logs, record_queries.synthesize])
def test_generated_values_are_uniform_independent_and_in_range(spark, datasets, query):
    rows = to_tuples(query(spark, datasets["sample"]))
    device_ids = [
        row["id"] for row in read_table_rows(datasets["sample"], "telemetry_latest")
    ]
    expected_keys = [
        (id_, position, 1_751_328_000_000 + 1_000 * position)
        for id_ in device_ids
        for position in range(30)
    ]
    assert_same_rows([row[:3] for row in rows], expected_keys)

    type_order = {"float": 0, "bool": 1}
    specs = read_table_rows(datasets["sample"], "signal_specs")
    specs.sort(key=lambda spec: (type_order.get(spec["data_type"], 2), spec["ordinal"]))
    columns = np.array(
        [floats + flags + integers for *_, floats, flags, integers in sorted(rows)],
        np.float32,
    ).T
    normalized = []
    for spec, values in zip(specs, columns, strict=True):
        low, high = np.float32(expected_range(spec))
        assert low <= values.min() and values.max() <= high, spec
        if spec["data_type"] == "float" and low < high:
            normalized.append((values - low) / (high - low))
    assert np.allclose(np.mean(normalized, axis=1), 0.5, atol=0.05)
    assert np.allclose(np.std(normalized, axis=1), 12**-0.5, atol=0.03)
    lagged_by_position = np.roll(normalized[0], 1)
    lagged_by_device = np.roll(normalized[0], 30)
    assert np.allclose(
        np.corrcoef([*normalized, lagged_by_position, lagged_by_device]),
        np.eye(len(normalized) + 2),
        atol=0.15,
    )


def test_logs_are_generated_for_every_device(spark, data_dir):
    expected = [(row["id"], 0) for row in read_table_rows(data_dir, "telemetry_latest")]
    assert_same_rows(
        generate_csv_logs(spark, data_dir, records=1).select("device_id", "position"),
        expected,
    )


def test_generation_depends_on_seed_not_partitioning(spark):
    devices_df = spark.range(4).selectExpr("string(id) AS device_id")

    def generate_rows(df, seed: int) -> list[tuple]:
        return sorted(
            to_tuples(
                generate_records(
                    df, SMALL_CATALOG, 0, 3, seed, {"SPEED": "position * 3"}
                )
            )
        )

    assert (
        generate_rows(devices_df, 1)
        == generate_rows(devices_df.coalesce(1), 1)
        != generate_rows(devices_df, 2)
    )
    assert [row[3] for row in generate_rows(devices_df, 1)] == [0, 3, 6] * 4


def test_generated_logs_load_when_nominal_range_exceeds_column_type(spark, tmp_path):
    max_by_type = {"uint16": 2**16, "uint32": 2**32, "uint64": 2**64, "float": 1e300}
    catalog = Catalog(
        Signal(f"any_{dtype}", 4, dtype, "", 0, max_value, "")
        for dtype, max_value in max_by_type.items()
    )
    written_df = generate_logs(
        spark.sql("SELECT 'car' AS device_id"),
        catalog,
        tmp_path,
        start_ms=0,
        records=200,
    )
    assert len(written_df.dropna().collect()) == 200
