"""Test explicit nulls: typed records can list their present fields so that a null clears the stored value."""

import json
import math
import random
from functools import partial
from itertools import pairwise

import pytest

from sunwake import Catalog, Signal
from sunwake.analytics.coverage import signal_staleness, subsystem_coverage
from sunwake.analytics.faults import flag_change_log
from sunwake.jobs.setup import create_latest
from sunwake.jobs.state import merge_records, enable_publishing
from sunwake.layout import PRESENT_COLUMN, latest_schema, empty_dataframe
from sunwake.operators.encoding import encode_json_payloads
from sunwake.operators.state import (
    build_change_rows,
    get_latest_state_from_changes,
    compute_latest_state,
    state_as_of,
    upsert,
)
from sunwake.plans.streams.handovers import run_batch_then_stream
from sunwake.streaming.latest import follow_records, follow_requests, publish_changes
from tests.support import SMALL_CATALOG, assert_same_rows, make_records_df, to_tuples

FIELD_VALUES = {
    "timestamp": [0, -(2**63), 2**63 - 1],
    "speed": [1.5, math.nan, -math.inf],
    "mainio_temp": [20.0, 21.0],
    "fan_speed": [0, 6],
    "bps_fault": [False, True],
    "tstamp_unix": [2**53 + 1, 7],
}


def random_log(size: int) -> list[dict]:
    rng = random.Random(size)
    names = [*FIELD_VALUES, "mainIO_temp", "unknown", "id", "seq", None]
    log = []
    for _ in range(size):
        record = {
            name: rng.choice([*values, None, None])
            for name, values in FIELD_VALUES.items()
        }
        present = rng.choice(
            [None, [], *(rng.choices(names, k=count) for count in (2, 4, 8))]
        )
        log.append(
            {
                **record,
                "device_id": rng.choice(["a", "a", "a", "A", "b", None]),
                PRESENT_COLUMN: present,
            }
        )
    return log


def reference_changes_and_state(log: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Apply the records sequentially and return one change row per record, plus the final state."""
    state, changes = {}, []
    for seq, record in enumerate(log):
        device = record["device_id"] or "latest"
        present = record[PRESENT_COLUMN]
        change_type = "UPDATE" if device in state else "INSERT"
        updated_fields = (
            [name for name in FIELD_VALUES if record[name] is not None]
            if present is None
            else map(str, present)
        )
        state.setdefault(device, {}).update(
            {
                name: record[name]
                for name in map(str.lower, updated_fields)
                if name in FIELD_VALUES
            }
        )
        changes.append(
            (change_type, device, seq, *map(state[device].get, FIELD_VALUES))
        )
    return changes, [*{change[1]: change[1:] for change in changes}.values()]


def select_state_columns(df, *leading_columns: str):
    return df.selectExpr(
        *leading_columns, "id", "unix_seconds(updated_at)", *FIELD_VALUES
    )


def test_explicit_null_clears_field_and_unlisted_value_is_ignored(spark):
    state_df = compute_latest_state(
        make_records_df(
            spark, {"timestamp": 1, "speed": 2.0, "soc": 3.0, "fan_speed": 4}
        )
    )
    update_df = make_records_df(
        spark,
        {"timestamp": 9, "soc": 8.0, PRESENT_COLUMN: ["SPEED", "soc", "fan_speed"]},
    ).drop("fan_speed")
    for result_df in (
        upsert(state_df, update_df),
        build_change_rows(state_df, update_df),
    ):
        assert PRESENT_COLUMN not in result_df.columns
        assert to_tuples(
            result_df.select("timestamp", "speed", "soc", "fan_speed")
        ) == [(1, None, 8, None)]


def test_merge_matches_reference_with_skewed_device(spark, small_slices):
    expected_changes, expected_state = reference_changes_and_state(random_log(400))
    records_df = make_records_df(spark, *random_log(400))
    initial_state_df = compute_latest_state(records_df.where("seq < 2"))
    updates_df = records_df.where("seq >= 2")
    assert_same_rows(
        select_state_columns(compute_latest_state(records_df)), expected_state
    )
    assert_same_rows(
        select_state_columns(upsert(initial_state_df, updates_df)), expected_state
    )
    assert_same_rows(
        select_state_columns(
            build_change_rows(initial_state_df, updates_df), "change_type"
        ),
        expected_changes[2:],
    )


def test_batch_then_restarted_stream_publishes_every_record(spark, store):
    expected_changes, expected_state = reference_changes_and_state(random_log(60))
    records_df = make_records_df(spark, *random_log(60))
    stages_df = run_batch_then_stream(
        store,
        empty_dataframe(spark, latest_schema(SMALL_CATALOG)),
        records_df,
        20_000,
        deliveries=2,
    )
    after_batch_df = stages_df.where("stage = 'batch'").selectExpr(
        "id", "unix_seconds(updated_at)", "timestamp"
    )
    assert_same_rows(
        after_batch_df,
        [row[:3] for row in reference_changes_and_state(random_log(60)[:20])[1]],
    )
    assert store.latest.read().dtypes[3:] == [
        (f.name, f.dataType.simpleString()) for f in SMALL_CATALOG.fields
    ]
    assert_same_rows(
        select_state_columns(store.changes.read(), "change_type"), expected_changes
    )
    assert_same_rows(select_state_columns(store.latest.read()), expected_state)


def test_late_arriving_value_does_not_restore_cleared_field(spark, store, deliver):
    create_latest(store, SMALL_CATALOG)
    enable_publishing(store)
    records_df = make_records_df(spark, *random_log(61))
    merge_records(records_df.where("seq < 20"), store)
    for batch_filter in ("seq >= 45", "seq BETWEEN 20 AND 44"):
        deliver(follow_records, records_df.where(batch_filter))
    _, expected_state = reference_changes_and_state(random_log(61))
    assert_same_rows(select_state_columns(store.latest.read()), expected_state)
    assert_same_rows(
        select_state_columns(get_latest_state_from_changes(store.changes.read())),
        expected_state,
    )


def test_state_as_of_reflects_fields_cleared_before_cutoff(spark):
    expected_changes, _ = reference_changes_and_state(random_log(80))
    request_rows = [
        (seq, device, 1_000 * seq + 1) for _, device, seq, *_ in expected_changes
    ]
    requests_df = spark.createDataFrame(
        request_rows, "request_id long, device_id string, end_ms long"
    )
    as_of_df = state_as_of(
        requests_df, make_records_df(spark, *random_log(80)), [*FIELD_VALUES]
    )
    assert_same_rows(
        as_of_df.drop("request_id"), [change[2:] for change in expected_changes]
    )


def test_staleness_and_coverage_count_explicit_nulls_but_not_unlisted_fields(spark):
    def fill_present_fields(record: dict) -> dict:
        present = record[PRESENT_COLUMN]
        names = (
            [name for name in FIELD_VALUES if record[name] is not None]
            if present is None
            else map(str, present)
        )
        non_null_values = {
            name: FIELD_VALUES[name][0]
            for name in map(str.lower, names)
            if name in FIELD_VALUES
        }
        return {"device_id": record["device_id"], **non_null_values}

    log = random_log(70)
    records_df = make_records_df(spark, *log).drop("soc")
    filled_df = make_records_df(spark, *map(fill_present_fields, log))
    for report in (signal_staleness, subsystem_coverage):
        assert_same_rows(
            report(records_df, SMALL_CATALOG), report(filled_df, SMALL_CATALOG)
        )


def test_flag_change_log_matches_reference_with_explicit_nulls(spark, small_slices):
    rng = random.Random(5)
    names = [f"flag_{i}" for i in range(34)]
    log, versions_by_key = [], {}
    for seq in range(150):
        device = rng.choice("aaaab")
        values = rng.choices([True, True, True, False, None], k=len(names))
        present = rng.choice([None, [], names, rng.sample(names, 9)])
        log.append((seq, device, present, *values))
        for name, value in zip(names, values):
            versions = versions_by_key.setdefault((name, device), [(None, None)])
            if (
                value is not None if present is None else name in present
            ) and value != versions[-1][1]:
                versions.append((seq, value))
    expected = [
        (seq, *key, value, seq, end)
        for key, (_, *versions) in versions_by_key.items()
        for (seq, value), (end, _) in pairwise([*versions, (None, None)])
    ]
    schema = ", ".join(
        [
            f"seq long, device_id string, {PRESENT_COLUMN} array<string>",
            *(f"{name} boolean" for name in names),
        ]
    )
    records_df = spark.createDataFrame(log, schema).selectExpr(
        "*", "timestamp_seconds(seq) AS received_at"
    )
    result_df = flag_change_log(
        records_df,
        Catalog([Signal(name, 1, "bool", "", 0, 1, "Cockpit") for name in names]),
    )
    validity_exprs = ("unix_seconds(valid_from)", "unix_seconds(valid_to)")
    assert_same_rows(
        result_df.selectExpr("* EXCEPT (valid_from, valid_to)", *validity_exprs),
        expected,
    )


def test_explicit_nulls_round_trip_through_json_payloads(spark, store, deliver):
    log = [record | {"speed": record["speed"] and 1.5} for record in random_log(50)]
    records_df = make_records_df(spark, *log)
    payloads_df = encode_json_payloads(records_df, SMALL_CATALOG)
    for _, payload, field_count, null_count in payloads_df.collect():
        assert (field_count, null_count) == (
            len(body := json.loads(payload)),
            [*body.values()].count(None),
        )
    messages_df = payloads_df.join(records_df, "seq").selectExpr(
        "seq", "received_at", "payload AS body"
    )
    deliver(partial(follow_requests, catalog=SMALL_CATALOG), messages_df)
    assert_same_rows(
        select_state_columns(store.latest.read()), reference_changes_and_state(log)[1]
    )


@pytest.mark.parametrize("job", [follow_records, publish_changes])
def test_wall_clock_sets_timestamp_when_not_listed_as_present(
    spark, store, deliver, job
):
    deliver(
        partial(job, wall_clock=True),
        make_records_df(spark, {"soc": 1.0, PRESENT_COLUMN: ["speed"]}),
    )
    assert to_tuples(
        store.latest.read().selectExpr("timestamp = unix_millis(updated_at)", "soc")
    ) == [(True, None)]
