"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest

from sunwake.operators.joins import join_lookup
from sunwake.operators.readings import get_history_readings
from sunwake.plans import discover_queries
from sunwake.sources.dataset import read_history
from tests.support import get_executed_plan

DEVICE_ORDERED_QUERIES = [
    "arrival_disorder",
    "clock_offsets",
    "controller_transitions",
    "daily_energy",
    "derive_signals",
    "drive_sessions",
    "fault_lead_up",
    "gps_distance",
    "heartbeat_uptime",
    "label_phase",
    "resample_history",
    "restamp",
    "rolling_power",
    "signal_staleness",
    "smooth_pack_voltage",
    "state_as_of",
    "stuck_sensors",
]


@pytest.mark.parametrize("name", DEVICE_ORDERED_QUERIES)
def test_windows_split_skewed_devices_across_partitions(
    spark, datasets, small_slices, name
):
    plan = get_executed_plan(discover_queries()[name](spark, datasets["awkward"]))
    window_specs = re.findall(
        r"windowspecdefinition\(([^()]*device_id[^()]*), specifiedwindowframe", plan
    )
    assert window_specs
    assert all(
        "_slice" in spec or "block" in spec or spec.startswith("timestamp")
        for spec in window_specs
    )
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_drive_sessions_use_one_scan_and_two_full_shuffles_despite_skew(
    spark, datasets, small_slices
):
    plan = get_executed_plan(
        discover_queries()["drive_sessions"](spark, datasets["awkward"])
    )
    pre_aggregation_plan = plan[plan.rindex("partial_") :]
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        pre_aggregation_plan.count("Exchange"),
    ) == (1, 4, 2)


@pytest.mark.parametrize(
    "name",
    ["stuck_sensors", "fault_lead_up", "pack_capacity_estimate", "simplify_tracks"],
)
def test_chained_scan_summaries_do_not_recompute_readings(
    spark, datasets, small_slices, name
):
    plan = get_executed_plan(discover_queries()[name](spark, datasets["awkward"]))
    assert "_summary" in plan
    assert (
        plan.count("FileScan"),
        plan.count("Exchange hashpartitioning(timestamp"),
    ) == (1, 1)


def test_readings_are_deduplicated_before_the_only_shuffle(spark, datasets):
    plan = get_executed_plan(
        get_history_readings(read_history(spark, datasets["sample"]), "soc")
    )
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert (
        "ReadSchema: struct<id:bigint,device_id:string,timestamp:bigint,soc:float>"
        in pre_shuffle_plan
    )


def test_newest_k_avoids_global_sort(spark, datasets):
    assert "TakeOrderedAndProject" in get_executed_plan(
        discover_queries()["newest_k"](spark, datasets["sample"])
    )


def test_time_range_requests_use_equi_join(spark, datasets):
    plan = get_executed_plan(
        discover_queries()["time_range_requests"](spark, datasets["sample"])
    )
    assert re.search(r"Join \[device_id#\d+, width#\d+, parent#\d+L\]", plan)


def test_lookup_on_skewed_key_uses_adaptive_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "hash(id) AS payload"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_csv_round_trip_join_broadcasts_neither_side(spark, datasets):
    plan = get_executed_plan(
        discover_queries()["export_precision_loss"](spark, datasets["awkward"])
    )
    assert re.findall(r"(\w+Join) \[seq#", plan) == ["SortMergeJoin"]
