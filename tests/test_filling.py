"""Test that forward-filled state matches sequential upserts, regardless of batch and slice boundaries."""

import random
from collections.abc import Iterator

import pytest

from sunwake.jobs.setup import set_up_tables
from sunwake.jobs.upload import upload
from sunwake.layout import PRESENT_COLUMN
from sunwake.operators.series import Series
from sunwake.operators.state import (
    to_state_updates,
    build_change_rows,
    compute_latest_state,
)
from sunwake.session import unless_set
from sunwake.sources.logs import LogFolder
from sunwake.sources.tables import Table
from tests.support import (
    SMALL_CATALOG,
    assert_same_rows,
    get_executed_plan,
    make_records_df,
)

FIELD_VALUES = {
    "speed": [1.5, float("nan"), -0.0],
    "bps_fault": [True, False],
    "tstamp_unix": [1, 2**53 + 1],
}


@pytest.fixture(autouse=True)
def short_batches(spark, small_slices) -> Iterator[None]:
    with unless_set(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 3):
        yield


def partial_records(rng: random.Random) -> list[dict]:
    devices = ["busy"] * 6 + ["new"] * 4 + ["a", "b"]
    fields_per_record = [
        [name for name in FIELD_VALUES if rng.random() < 0.1] for _ in range(200)
    ]
    return [
        {
            "device_id": rng.choice(devices),
            **{n: rng.choice(FIELD_VALUES[n]) for n in names},
        }
        for names in fields_per_record
    ]


def assert_matches_sequential_upserts(spark, log: list[dict]) -> str:
    """Assert that the change rows match upserting one record at a time, and return their executed plan."""
    state_by_device = {"busy": {"speed": 9.0}, "a": {"tstamp_unix": 7}}
    state_df = compute_latest_state(
        make_records_df(
            spark, *({"device_id": id_, **row} for id_, row in state_by_device.items())
        )
    )
    expected = []
    for seq, record in enumerate(log):
        change_type = "UPDATE" if record["device_id"] in state_by_device else "INSERT"
        row = state_by_device.setdefault(record["device_id"], {})
        names = (
            record
            if record.get(PRESENT_COLUMN) is None
            else map(str.lower, filter(None, record[PRESENT_COLUMN]))
        )
        row.update({name: record.get(name) for name in names})
        expected.append((seq, change_type, *map(row.get, FIELD_VALUES)))
    records_df = make_records_df(spark, *log)
    series = Series.measure(to_state_updates(records_df), ["id"], ["seq"])
    assert series.cuts
    changes_df = build_change_rows(state_df, records_df, series)
    assert_same_rows(changes_df.select("seq", "change_type", *FIELD_VALUES), expected)
    return get_executed_plan(changes_df)


def test_forward_fill_avoids_per_signal_window_aggregates(spark):
    assert "last(" not in assert_matches_sequential_upserts(
        spark, partial_records(random.Random(0))
    )


def test_forward_fill_with_present_fields_avoids_per_signal_array_contains(spark):
    rng = random.Random(1)
    present_options = [
        None,
        [],
        [],
        ["speed"],
        ["SPEED", None, "unknown"],
        [*FIELD_VALUES],
    ]
    log = [
        {**record, PRESENT_COLUMN: rng.choice(present_options)}
        for record in partial_records(rng)
    ]
    assert "array_contains" not in assert_matches_sequential_upserts(spark, log)


def test_publishing_log_records_avoids_per_signal_window_aggregates(
    spark, store, tmp_path, monkeypatch
):
    # Synthetic log that repeats four lines: set a value, carry it forward, clear it, leave it null.
    (tmp_path / "a.csv").write_text(
        "soc\n" + "".join(f"{value}\n\nInfinity\n\n" for value in range(25))
    )
    original_append, plans = Table.append, []

    def capture_plan_and_append(table: Table, df, *args, **kwargs):
        plans.append(get_executed_plan(df))
        return original_append(table, df, *args, **kwargs)

    set_up_tables(store, SMALL_CATALOG)
    monkeypatch.setattr(Table, "append", capture_plan_and_append)
    upload(
        LogFolder(spark, tmp_path / "a.csv", device_id="car"),
        store,
        catalog=SMALL_CATALOG,
    )
    expected = [(line + 1, line // 4 if line % 4 < 2 else None) for line in range(100)]
    assert_same_rows(
        store.changes.read().where("id = 'car'").selectExpr("line_no", "int(soc)"),
        expected,
    )
    assert plans and not any("last(" in plan for plan in plans)
