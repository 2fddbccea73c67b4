"""Test rainflow cycle counts against a reference implementation, and the consistency audit against known values."""

import math
import random
from collections import defaultdict
from itertools import groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sunwake.analytics.consistency import consistency_audit
from sunwake.analytics.wear import cycle_counts
from sunwake.kernels import rainflow
from sunwake.plans.health.queries import battery_cycle_counts
from tests.support import (
    SMALL_CATALOG,
    assert_same_rows,
    load_readings_by_device,
    make_records_df,
)


def reference_cycles(levels: list[float]) -> list[tuple[float, int]]:
    """Return (depth, half-cycle count) for each cycle. Unlike the library, this removes pairs starting from the end."""
    deduped = [level for level, _ in groupby(levels)]
    reversals = (
        b for a, b, c in zip(deduped, deduped[1:], deduped[2:]) if (a < b) != (b < c)
    )
    points = [*deduped[:1], *reversals, *deduped[1:][-1:]]
    cycles, start = [], len(points) - 4
    while start >= 0:
        a, b, c, d = points[start : start + 4]
        if min(a, d) <= min(b, c) and max(b, c) <= max(a, d):
            cycles.append((abs(b - c), 2))
            del points[start + 1 : start + 3]
            start = min(start + 2, len(points) - 3)
        start -= 1
    return cycles + [(abs(a - b), 1) for a, b in pairwise(points)]


def reference_cycle_counts(levels_by_device: dict[str, list[float]]) -> list[tuple]:
    cycles_by_depth = defaultdict(list)
    for device, levels in levels_by_device.items():
        for depth, half_cycles in reference_cycles(
            [level for level in levels if level is not None and 0 <= level <= 100]
        ):
            cycles_by_depth[device, math.floor(depth)].append(
                (half_cycles == 2, half_cycles == 1, depth * half_cycles / 200)
            )
    return [(*key, *map(sum, zip(*cycles))) for key, cycles in cycles_by_depth.items()]


def make_history_df(spark, levels_by_device: dict[str, list[float]]):
    rows = [
        (device, *point)
        for device, levels in levels_by_device.items()
        for point in enumerate(levels)
    ]
    rows_with_id = [(row_id, *row) for row_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_id, "id long, device_id string, timestamp long, soc float"
    )


def test_cycle_counts_match_reference(spark, data_dir):
    soc_by_device = {
        device: [row["soc"] for row in rows]
        for device, rows in load_readings_by_device(data_dir).items()
    }
    assert_same_rows(
        battery_cycle_counts(spark, data_dir), reference_cycle_counts(soc_by_device)
    )


def test_recharge_during_discharge_counts_as_one_full_cycle(spark):
    levels = {
        "a": [100.0, 80.0, 60.0, 60.0, 70.5, 101.0, math.nan, None, 0.0, 50.0],
        "flat": [5.0, 5.0],
        "one": [1.0],
    }
    expected = [("a", 10, 1, 0, 0.105), ("a", 100, 0, 1, 0.5), ("a", 50, 0, 1, 0.25)]
    assert_same_rows(cycle_counts(make_history_df(spark, levels)), expected)


def test_cycles_spanning_slices_of_skewed_device_are_counted_once(spark, small_slices):
    rng = random.Random(0)
    oscillation = [50 + (-1) ** step * abs(step - 400) / 8 for step in range(800)]
    levels = {
        "noisy": [float(rng.randrange(0, 101, 20)) for _ in range(900)],
        "spiral": oscillation,
        "quiet": [1.0, 2.0],
    }
    assert_same_rows(
        cycle_counts(make_history_df(spark, levels)), reference_cycle_counts(levels)
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(0, 5).map(float), min_size=1, max_size=30), st.integers(1, 8)
)
def test_batched_rainflow_matches_reference(levels, batch_size):
    points = pa.table(
        {
            "device_id": ["a"] * len(levels),
            "timestamp": range(len(levels)),
            "level": levels,
        }
    )
    actual = pa.Table.from_batches(
        rainflow.cycles(points.to_batches(batch_size), ["device_id"])
    ).to_pylist()
    assert sorted(
        (row["depth"], row["halves"]) for row in actual if row["depth"]
    ) == sorted(reference_cycles(levels))


def test_consistency_audit_flags_errors_above_tolerance_and_skips_non_finite_inputs(
    spark,
):
    pairs = [
        (3.0, 1.0),
        (0.5, 1.0),
        (9.0, 1.0),
        (math.inf, math.inf),
        (1.0, None),
        (math.nan, 1.0),
    ]
    records_df = make_records_df(
        spark,
        *({"speed": speed, "soc": soc} for speed, soc in pairs),
        {"device_id": "silent"}
    )
    audit_df = consistency_audit(
        records_df, SMALL_CATALOG, {"speed": "2 * double(soc)"}
    )
    assert_same_rows(audit_df, [("latest", "speed", 3, 6.5 / 3, 7.0, 2, 1)])
