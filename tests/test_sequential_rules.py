"""Tests that compare algorithms not expressible in SQL with simple sequential reference implementations."""

import math
import random
from collections import Counter, defaultdict
from collections.abc import Iterator

import pytest

from sunwake.analytics import tracks
from sunwake.analytics.deadband import deadband_thinning
from sunwake.analytics.gps import stop_places
from sunwake.analytics.timeseries import CONTINUOUS_SIGNALS, smooth
from sunwake.analytics.tracks import simplify_tracks
from sunwake.operators.components import find_component_roots
from sunwake.plans.driving import queries
from sunwake.sources.dataset import read_history
from tests.support import (
    SMALL_CATALOG,
    assert_same_rows,
    is_finite,
    load_readings_by_device,
    read_table_rows,
)


@pytest.fixture(autouse=True)
def small_batches(spark) -> Iterator[None]:
    """Reduce the Arrow batch size so that groups span multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def has_fix(row: dict) -> bool:
    lat, lon = row["lat"], row["lon"]
    return (
        is_finite(lat, lon)
        and abs(lat) <= 90
        and abs(lon) <= 180
        and (lat, lon) != (0, 0)
    )


def smoothed(readings: list[dict]) -> Iterator[tuple]:
    ewma, prev_ms = 0.0, -math.inf
    for row in readings:
        if is_finite(row["pack_voltage"]):
            decay = math.exp((prev_ms - row["timestamp"]) / 10_000)
            ewma = decay * ewma + (1 - decay) * row["pack_voltage"]
            prev_ms = row["timestamp"]
            yield row["id"], row["device_id"], row["timestamp"], ewma


def test_smoothing_matches_ewma_recurrence(spark, data_dir):
    expected = [
        row
        for readings in load_readings_by_device(data_dir).values()
        for row in smoothed(readings)
    ]
    assert_same_rows(queries.smooth_pack_voltage(spark, data_dir), expected)


def test_smoothing_propagates_extreme_spikes_across_blocks(spark):
    voltage_expr = "float(if(id % 450 = 0, 3e38, 100 + sin(id))) AS pack_voltage"
    history_df = spark.range(8_000).selectExpr(
        "id", "'a' AS device_id", "(id - 4000) * 7001 AS timestamp", voltage_expr
    )
    assert_same_rows(smooth(history_df), smoothed(history_df.toArrow().to_pylist()))


def test_smoothing_does_not_truncate_old_readings(spark):
    voltage_expr = "float(if(id = 0, 3e38, 0)) AS pack_voltage"
    history_df = spark.range(14).selectExpr(
        "id", "'a' AS device_id", "(id - 7) * 500000 AS timestamp", voltage_expr
    )
    smoothed_values = [row.smoothed for row in smooth(history_df).sort("id").collect()]
    assert smoothed_values == pytest.approx(
        [row[3] for row in smoothed(history_df.toArrow().to_pylist())], rel=1e-9, abs=0
    )
    assert smoothed_values[-1] > 0


def reference_deadband_filter(
    readings: list[dict], signal: str, deadband: float
) -> Iterator[tuple]:
    last_emitted = math.inf
    for row in readings:
        if is_finite(row[signal]) and abs(row[signal] - last_emitted) > deadband:
            last_emitted = row[signal]
            yield row["id"], signal, row["device_id"], row["timestamp"], last_emitted


def test_deadband_thinning_matches_sequential_reference(spark, data_dir):
    nominal_spans = {
        s["signal_name"]: s["nominal_max"] - s["nominal_min"]
        for s in read_table_rows(data_dir, "signal_specs")
    }
    expected = [
        row
        for readings in load_readings_by_device(data_dir).values()
        for signal in CONTINUOUS_SIGNALS
        for row in reference_deadband_filter(
            readings, signal, nominal_spans[signal] / 100
        )
    ]
    assert_same_rows(queries.deadband_thinning(spark, data_dir), expected)


def test_deadband_thinning_is_exact_across_slices_with_steady_drift(
    spark, small_slices
):
    history_df = spark.range(4_000).selectExpr(
        "id",
        "'a' AS device_id",
        "id AS timestamp",
        "float(100 - id / 90) AS soc",
        "float(pmod(hash(id), 9) / 8 + 3 * sin(id / 200)) AS speed",
        "float(if(id % 1500 = 700, id / 5000, null)) AS pack_voltage",
    )
    signal_names = ["soc", "speed", "pack_voltage"]
    rows = history_df.toArrow().to_pylist()
    expected = [
        row
        for s in SMALL_CATALOG.pick(signal_names)
        for row in reference_deadband_filter(rows, s.name, s.nominal_span / 100)
    ]
    assert_same_rows(
        deadband_thinning(history_df, SMALL_CATALOG, signal_names), expected
    )


def select_interior_fixes(track: list[dict]) -> list[dict]:
    """Return the GPS fixes retained by Douglas-Peucker simplification, excluding the endpoints."""
    dx, dy = (track[-1][axis] - track[0][axis] for axis in ("lon", "lat"))

    def distance_to_chord(index: int) -> float:
        x, y = (track[index][axis] - track[0][axis] for axis in ("lon", "lat"))
        return (
            abs(dx * y - dy * x) / math.hypot(dx, dy) if dx or dy else math.hypot(x, y)
        )

    farthest_index = max(range(len(track)), key=distance_to_chord)
    if distance_to_chord(farthest_index) <= 0.00005:
        return []
    return [
        *select_interior_fixes(track[: farthest_index + 1]),
        track[farthest_index],
        *select_interior_fixes(track[farthest_index:]),
    ]


def reference_simplified_tracks(data_dir: str) -> set[tuple]:
    raw_tracks = []
    for readings in load_readings_by_device(data_dir).values():
        prev_ms = -math.inf
        for fix in filter(has_fix, readings):
            if fix["timestamp"] - prev_ms > 300_000:
                raw_tracks.append([])
            raw_tracks[-1].append(fix)
            prev_ms = fix["timestamp"]
    return {
        (
            fix["id"],
            fix["device_id"],
            track[0]["timestamp"],
            fix["timestamp"],
            fix["lat"],
            fix["lon"],
        )
        for track in raw_tracks
        for fix in (track[0], *select_interior_fixes(track), track[-1])
    }


def test_simplify_tracks_matches_recursive_reference(spark, data_dir):
    assert_same_rows(
        queries.simplify_tracks(spark, data_dir), reference_simplified_tracks(data_dir)
    )


def test_tracks_split_across_tasks_match_reference(spark, datasets):
    history_df = read_history(spark, datasets["awkward"])
    assert_same_rows(
        simplify_tracks(history_df, max_fixes=60),
        reference_simplified_tracks(datasets["awkward"]),
    )


@pytest.mark.parametrize("lap_fixes", [12, 30])
def test_multi_lap_track_converges_in_few_passes(spark, monkeypatch, lap_fixes):
    angle_expr = f"id % {lap_fixes} / {lap_fixes} * 2 * pi()"
    position_exprs = (
        f"float(40 + sin({angle_expr}) / 100) AS lat",
        f"float(cos({angle_expr}) / 70) AS lon",
    )
    history_df = spark.range(1_800).selectExpr(
        "id", "'a' AS device_id", "id AS timestamp", *position_exprs
    )
    original_split, split_calls = tracks._split, []
    monkeypatch.setattr(
        tracks,
        "_split",
        lambda *args: split_calls.append(args) or original_split(*args),
    )
    assert_same_rows(
        simplify_tracks(history_df, max_fixes=900), simplify_tracks(history_df)
    )
    assert len(split_calls) <= 3


def test_long_straight_track_keeps_only_endpoints(spark):
    history_df = spark.range(100).selectExpr(
        "id", "'a' AS device_id", "id AS timestamp", "1F AS lat", "float(id) AS lon"
    )
    assert_same_rows(
        simplify_tracks(history_df, max_fixes=10).select("id"), [(0,), (99,)]
    )


def flood_fill_stop_places(history_rows: list[dict]) -> Iterator[tuple]:
    counts_by_cell = defaultdict(Counter)
    for row in history_rows:
        if has_fix(row) and is_finite(row["speed"]) and 0 <= row["speed"] < 1:
            counts_by_cell[
                math.floor(row["lat"] * 2000), math.floor(row["lon"] * 2000)
            ][row["device_id"]] += 1
    unvisited = set(counts_by_cell)
    while unvisited:
        component = [unvisited.pop()]
        for y, x in component:
            neighbors = unvisited & {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            }
            unvisited -= neighbors
            component += neighbors
        device_ids = {
            device_id for cell in component for device_id in counts_by_cell[cell]
        }
        yield from (
            (
                *cell,
                counts_by_cell[cell].total(),
                *min(component),
                len(component),
                len(device_ids),
            )
            for cell in component
        )


def test_stop_places_match_flood_fill(spark, data_dir):
    assert_same_rows(
        queries.stop_places(spark, data_dir),
        flood_fill_stop_places(read_table_rows(data_dir, "telemetry_history")),
    )


def test_stop_place_can_span_many_tiles(spark):
    rng = random.Random(0)
    cells = [(n, -1 - n) for n in range(-900, 900) if n != 512] + [
        (n, n + 5_120) for n in range(600)
    ]
    cells += [(rng.randrange(2_030, 2_070), rng.randrange(-20, 20)) for _ in range(700)]
    rows = [
        (rng.choice("abc"), 0.0, (y + 0.5) / 2000, (x + 0.5) / 2000) for y, x in cells
    ]
    history_df = spark.createDataFrame(
        rows, "device_id string, speed float, lat float, lon float"
    )
    assert_same_rows(
        stop_places(history_df),
        flood_fill_stop_places(history_df.toArrow().to_pylist()),
    )


def test_component_root_of_long_chain_is_minimum_node(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (500, 500), (601, 600)], "a long, b long"
    )
    assert_same_rows(
        find_component_roots(edges_df),
        [*((node, 0) for node in range(1, 300)), (601, 600)],
    )
