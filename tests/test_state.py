"""Tests for upserting partial records into the latest state, and for filling, deriving and restamping their fields."""

import time

from hypothesis import given, settings
from hypothesis import strategies as st

from sunwake.operators.signals import Derivation, derive_signals, fill_nominal, restamp
from sunwake.operators.state import (
    build_change_rows,
    insert_if_absent,
    compute_latest_state,
    upsert,
)
from tests.support import SMALL_CATALOG, assert_same_rows, make_records_df, to_tuples

FIELD_STRATEGIES = {
    "timestamp": st.integers(-(2**63), 2**63 - 1),
    "speed": st.floats(width=32),
    "bps_fault": st.booleans(),
}
RECORDS_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {}, optional={"device_id": st.sampled_from("aA"), **FIELD_STRATEGIES}
    ),
    max_size=12,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(RECORDS_STRATEGY, st.integers(0, 12))
def test_upsert_matches_dict_merge_for_any_batch_split(spark, records, split_seq):
    state_by_id = {}
    for record in records:
        state_by_id.setdefault(record.get("device_id", "latest"), {}).update(record)
    expected = [
        (id_, *map(row.get, FIELD_STRATEGIES)) for id_, row in state_by_id.items()
    ]
    records_df = make_records_df(spark, *records)
    incremental_df = upsert(
        compute_latest_state(records_df.where(f"seq < {split_seq}")),
        records_df.where(f"seq >= {split_seq}"),
    )
    assert_same_rows(incremental_df.select("id", *FIELD_STRATEGIES), expected)
    assert_same_rows(
        upsert(compute_latest_state(records_df), records_df).select(
            "id", *FIELD_STRATEGIES
        ),
        expected,
    )


def test_changes_contain_full_row_and_follow_arrival_order_not_event_time(spark):
    state_df = compute_latest_state(
        make_records_df(spark, {"timestamp": 0, "speed": 0.0, "soc": 100.0})
    )
    records = [
        {"timestamp": 2000, "speed": 10.0},
        {"timestamp": 1000, "soc": 80.0},
        {"device_id": "car2", "speed": 5.0},
    ]
    changes_df = build_change_rows(
        state_df, make_records_df(spark, *records).drop("fan_speed")
    )
    assert_same_rows(
        changes_df.select("seq", "change_type", "id", "timestamp", "speed", "soc"),
        [
            (0, "UPDATE", "latest", 2000, 10.0, 100.0),
            (1, "UPDATE", "latest", 1000, 10.0, 80.0),
            (2, "INSERT", "car2", None, 5.0, None),
        ],
    )


def test_new_signal_column_is_added_to_state(spark):
    state_df = compute_latest_state(
        make_records_df(spark, {"speed": 1.0}, {"device_id": "b"}).drop("soc")
    )
    records_df = make_records_df(spark, {"soc": 50.0})
    assert_same_rows(
        upsert(state_df, records_df).select("id", "speed", "soc"),
        [("latest", 1.0, 50.0), ("b", None, None)],
    )
    assert to_tuples(
        build_change_rows(state_df, records_df).select("speed", "soc")
    ) == [(1, 50)]


def test_insert_if_absent_is_idempotent(spark):
    state_df = compute_latest_state(make_records_df(spark, {"device_id": "a"}))
    candidates_df = spark.createDataFrame(
        [(1, "a", 1.0), (2, "b", None), (3, "b", 3.0)], "seq long, id string, soc float"
    )
    result_df = insert_if_absent(
        insert_if_absent(state_df, candidates_df), candidates_df
    )
    assert_same_rows(result_df.select("id", "soc"), [("a", None), ("b", None)])


def test_selected_signals_are_filled_even_if_column_is_missing(spark):
    records_df = spark.createDataFrame([(None, None)], "speed float, soc float")
    filled_df = fill_nominal(records_df, SMALL_CATALOG, ["soc", "bps_fault"])
    assert filled_df.first().asDict() == {
        "speed": None,
        "filled_signals": 2,
        "soc": 20,
        "bps_fault": False,
    }


def test_signal_is_derived_only_when_inputs_are_present(spark):
    df = spark.createDataFrame([(2.5,)], "mppt_current_out float")
    assert derive_signals(df).first().asDict() == {
        "mppt_current_out": 2.5,
        "mppt_power_out": 262.5,
    }
    custom_derivations = {
        "milliamps": Derivation(("mppt_current_out",), "mppt_current_out * 1000")
    }
    assert derive_signals(df, custom_derivations).first().milliamps == 2_500


def test_restamp_sets_timestamp_to_current_time(spark):
    before_ms = time.time_ns() // 1_000_000
    [(old_ms, new_ms)] = to_tuples(
        restamp(make_records_df(spark, {"timestamp": 7})).select(
            "old_timestamp", "timestamp"
        )
    )
    assert old_ms == 7
    assert before_ms <= new_ms <= time.time_ns() // 1_000_000
