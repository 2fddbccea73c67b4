"""Test each query's boundary conditions using small synthetic inputs and hand-computed results."""

import json
import math
from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from sunwake.plans import discover_queries
from tests.support import assert_same_rows, read_table_rows, to_tuples

SERIAL_COLUMNS = {
    "sensor_records": "seq",
    "telemetry_history": "id",
    "read_requests": "request_id",
    "format_copies": "copy_id",
    "log_files": "file_id",
    "log_lines": "line_no",
}
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def from_epoch_seconds(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def make_time_series(signal: str, values: dict[int, object], **constants) -> list[dict]:
    return [
        {"timestamp": timestamp, signal: value, **constants}
        for timestamp, value in values.items()
    ]


@pytest.fixture
def run(spark, sample_dir, tmp_path) -> Callable[..., DataFrame]:
    """Return a query runner. By default, input rows use device ``a``, are numbered from 0 and arrive one second apart."""

    def run_query(name: str, **tables: list[dict]) -> DataFrame:
        pq.write_table(
            pq.read_table(f"{sample_dir}/signal_specs.parquet"),
            tmp_path / "signal_specs.parquet",
        )
        for table, rows in tables.items():
            defaults = (
                {
                    SERIAL_COLUMNS[table]: n,
                    "device_id": "a",
                    "received_at": from_epoch_seconds(n),
                }
                for n in range(len(rows))
            )
            rows = [default | row for default, row in zip(defaults, rows)]
            schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{table}.parquet"
            )
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def test_load_report_counts_blank_lines_as_failed_and_includes_empty_files(run):
    texts = [
        "timestamp,SPEED,fan_speed",
        "1,2e1x,junk",
        "",
        "2,Infinity",
        "2.5,1",
        "3,4e41",
        "Infinity,1",
        "4,n/a",
    ]
    lines = [{"file_id": 0, "line_text": text} for text in texts]
    report_df = run("load_report", log_files=[{}, {"device_id": None}], log_lines=lines)
    assert_same_rows(
        report_df,
        [
            ("device", "a", 1, 7, 2, 5),
            ("device", "latest", 1, 0, 0, 0),
            ("all", "", 2, 7, 2, 5),
        ],
    )


def test_phase_labels_and_derived_signals_for_thirty_records(run):
    records = [{"soc": 85.0, "mppt_current_out": 2.5}] * 30
    phases = [
        row.phase
        for row in run("label_phase", sensor_records=records).sort("position").collect()
    ]
    assert Counter(phases) == {
        "idle": 6,
        "accelerate": 7,
        "cruise": 10,
        "decelerate": 7,
    }
    assert [i for i in range(1, 30) if phases[i] != phases[i - 1]] == [3, 10, 20, 27]
    derived = run("derive_signals").sort("seq").collect()
    assert [row.seq for row in derived if row.foot_brake] == [26]
    assert [row.seq for row in derived if row.park_brake] == [28, 29]
    assert (derived[0].pack_voltage, derived[0].mppt_power_out) == pytest.approx(
        (107.8025, 262.5)
    )


def test_row_defaults_fill_null_device_id_and_created_at(run):
    filled_df = run(
        "row_defaults", sensor_records=[{"device_id": None}, {"device_id": ""}]
    )
    assert_same_rows(
        filled_df.select("device_id", "created_at"),
        [("latest", from_epoch_seconds(0)), ("", from_epoch_seconds(1))],
    )


def test_newest_k_breaks_ties_by_latest_arrival(run):
    newest_df = run(
        "newest_k", telemetry_history=[{"timestamp": 2**62}, *[{"timestamp": 5}] * 101]
    )
    assert [row.id for row in newest_df.sort("place").collect()] == [
        0,
        *range(101, 2, -1),
    ]


def test_state_as_of_excludes_records_received_at_cutoff(run):
    records = [{"speed": 1.0, "soc": 2.0}, {"speed": math.nan}, {"soc": 3.0}]
    requests = [{"end_ms": end_ms} for end_ms in (0, 2_000, 2_001, None)]
    result_df = run("state_as_of", sensor_records=records, read_requests=requests)
    expected = [
        (0, None, None, None),
        (1, 1, math.nan, 2.0),
        (2, 2, math.nan, 3.0),
        (3, 2, math.nan, 3.0),
    ]
    assert_same_rows(
        result_df.select("request_id", "last_seq", "speed", "soc"), expected
    )


def test_flag_change_log_ignores_nulls_and_repeated_values(run):
    log_df = run(
        "flag_change_log",
        sensor_records=[{"eco": flag} for flag in (None, True, None, True, False)],
    )
    assert_same_rows(
        log_df,
        [
            (1, "eco", "a", True, from_epoch_seconds(1), from_epoch_seconds(4)),
            (4, "eco", "a", False, from_epoch_seconds(4), None),
        ],
    )


def test_time_range_includes_start_and_excludes_end(run):
    history = make_time_series(
        "speed", {10: 1.0, 20: math.inf, 30: 3.0}
    ) + make_time_series("speed", {10: 2.0})
    requests = [
        {"start_ms": start, "end_ms": end}
        for start, end in ((10, 30), (20, 20), (30, 10), (11, None))
    ]
    result_df = run(
        "time_range_requests", telemetry_history=history, read_requests=requests
    )
    expected = [
        (0, 3, 10, 20, 2.0),
        (1, 0, None, None, None),
        (2, 0, None, None, None),
        (3, 2, 20, 30, 3.0),
    ]
    assert_same_rows(result_df.drop("min_soc", "mean_pack_power"), expected)


def test_fault_episode_ends_only_on_false_value(run):
    records = make_time_series(
        "bps_fault",
        {
            9_000_000: True,
            1: True,
            2: None,
            None: False,
            9_000_001: False,
            9_000_002: True,
        },
    )
    expected = [(1, 1, 9_000_000, 9_000_001, 2), (5, 9_000_002, 9_000_002, None, 1)]
    assert_same_rows(
        run("fault_episodes", sensor_records=records).drop("signal_name", "device_id"),
        expected,
    )


def test_fault_lookback_window_is_exactly_thirty_seconds(run):
    records = make_time_series(
        "pack_temp", {9_999: 90.0, 10_000: 40.0, 39_999: math.nan}, bps_fault=False
    )
    faults_df = run(
        "fault_lead_up",
        sensor_records=records
        + make_time_series("pack_temp", {40_000: 99.0, 0: 1.0}, bps_fault=True),
    )
    assert to_tuples(
        faults_df.select("seq", "records", "max_pack_temp", "mean_speed")
    ) == [(3, 2, 40, None)]


def test_heartbeat_expires_after_ten_seconds(run):
    records = make_time_series(
        "hv_can_heartbeat",
        {0: True, 10_000: True, 20_001: False, 21_000: None, 25_001: True},
    )
    assert to_tuples(run("heartbeat_uptime", sensor_records=records)) == [
        ("a", "hv_can_heartbeat", 20_000, 5_000, 1, 0.8)
    ]


def test_sensor_is_stuck_after_twenty_identical_values(run):
    values = [7.0] * 19 + [8.0] * 10 + [math.nan, None] + [8.0] * 10
    stuck_df = run(
        "stuck_sensors",
        sensor_records=make_time_series("pack_temp", dict(enumerate(values))),
    )
    assert to_tuples(stuck_df) == [("a", "pack_temp", 19, 40, 20, 8)]


def test_resampling_interpolates_gaps_up_to_ten_seconds(run):
    history = make_time_series(
        "speed", {500: 0.0, 3_000: math.nan, 10_500: 10.0, 20_501: 99.0, 40_000: 4.0}
    )
    expected = [
        *((1_000 * second, second - 0.5) for second in range(1, 11)),
        (40_000, 4.0),
    ]
    assert_same_rows(
        run("resample_history", telemetry_history=history).select("second_ms", "speed"),
        expected,
    )


def test_drive_sessions_split_on_gaps_over_five_minutes(run):
    history = make_time_series(
        "speed", {0: 30.0, 10_000: 42.0, 20_001: 50.0, 320_001: math.inf, 620_002: None}
    )
    expected = [
        ("a", 1, 0, 320_001, 4, 2, 0.1, 50.0, None),
        ("a", 2, 620_002, 620_002, 1, 0, 0.0, None, None),
    ]
    assert_same_rows(run("drive_sessions", telemetry_history=history), expected)


def test_lap_ends_only_when_counter_increments_by_one_and_ties_share_rank(run):
    records = make_time_series(
        "lap_count", {0: 1, 100: 2, 200: 3, 300_200: 4, 600_201: 5, 600_300: 7}
    )
    laps_df = run("lap_summary", sensor_records=records).select(
        "lap_count", "lap_ms", "lap_rank"
    )
    assert_same_rows(laps_df, [(1, 100, 1), (2, 100, 1), (3, 300_000, 3)])


def test_lap_trace_uses_earliest_time_each_distance_is_reached(run):
    records = make_time_series("speed", {0: 20.0, 1_000: 0.0, 5_000: 0.0}, lap_count=1)
    records += make_time_series("lap_count", {6_000: 2, 8_000: 3}, speed=20.0)
    trace_df = run("lap_trace_comparison", sensor_records=records).where(
        "start_ms = 0 AND distance_pct IN (50, 55)"
    )
    assert_same_rows(
        trace_df,
        [("a", 0, 50, 1_000.0, 6_000, 1_000.0), ("a", 0, 55, 5_100.0, 6_000, 1_100.0)],
    )


def test_capacity_estimate_ignores_charge_gained_during_gaps(run):
    records = make_time_series(
        "soc", {0: 50.0, 10_000: 49.5, 20_001: 90.0, 30_001: 89.5}, pack_current=72.0
    )
    records += make_time_series(
        "soc",
        {0: 50.0, 10_000: 49.75},
        pack_current=72.0,
        device_id="b",
        adaptive_total_capacity=38.0,
    )
    expected = [("a", 4, 2, 40.0, None), ("b", 2, 1, None, 38.0)]
    assert_same_rows(run("pack_capacity_estimate", sensor_records=records), expected)


def test_gps_distance_excludes_lost_fixes_gaps_and_jumps(run):
    history = make_time_series(
        "lat",
        {0: 1.0, 5_000: 0.0, 10_000: 1 + 2**-8, 20_001: 1 + 2**-7, 21_001: 2.0},
        lon=0.0,
    )
    assert_same_rows(
        run("gps_distance", telemetry_history=history),
        [("a", 0, 4, 1, METRES_PER_DEGREE / 256)],
    )


def test_catalog_drift_compares_numbers_by_value_and_names_case_sensitively(
    run, sample_dir
):
    fields = (
        "num_bytes",
        "data_type",
        "unit",
        "nominal_min",
        "nominal_max",
        "group_label",
    )
    specs = read_table_rows(sample_dir, "signal_specs")
    baseline = {
        spec["signal_name"]: [spec[field] for field in fields]
        for spec in reversed(specs)
    }
    drifted = baseline | {
        "speed": ["4", *baseline["speed"][1:]],
        "lat": [4.0, *baseline["lat"][1:]],
        "lon": [4],
    }
    drifted["SOC"] = drifted.pop("soc")
    copies = [
        {"body": body, "holder": "app"}
        for body in (json.dumps(baseline), json.dumps(drifted), None)
    ]
    expected = [
        (1, "speed", "num_bytes"),
        (1, "lon", "malformed"),
        (1, "SOC", "extra"),
        (1, "soc", "missing"),
    ]
    assert_same_rows(
        run("catalog_drift", format_copies=copies).drop("holder"),
        [*expected, (2, "", "unreadable")],
    )
