"""Tests that compare models with NumPy fits on the same data and check their holdout accuracy."""

import math

import numpy as np
import pytest

from sunwake.layout import CELL_VOLTAGES
from sunwake.models.battery import RISK_SIGNALS, fit_pack_voltage_model
from sunwake.models.modes import MODE_SIGNALS, cluster_driving_modes
from sunwake.models.strategy import METRES_PER_MILE, SensorBounds, compute_race_targets
from sunwake.plans.models import queries
from sunwake.plans.models.queries import TRAIN_BEFORE_MS
from sunwake.sources.dataset import read_records
from tests.support import (
    assert_same_rows,
    to_numpy_columns,
    is_finite,
    load_readings_by_device,
    read_table_rows,
    to_tuples,
)


def test_pack_voltage_model_matches_least_squares(spark, data_dir):
    expected = []
    for device_id, readings in load_readings_by_device(data_dir).items():
        rows = [
            (row["soc"], row["pack_current"], row["pack_voltage"]) for row in readings
        ]
        rows = [
            (s, c, v)
            for s, c, v in rows
            if is_finite(s, c, v) and 0 <= s <= 100 and abs(c) <= 100 and v > 0
        ]
        if len(rows) < 30:
            continue
        soc, current, voltage = np.array(rows).T
        fit = [None] * 4
        if (
            np.ptp(soc)
            and np.ptp(current)
            and abs(np.corrcoef(soc, current)[0, 1]) <= 0.9999
        ):
            weights, [squared_error], *_ = np.linalg.lstsq(
                np.column_stack([soc**0, soc, -current]), voltage
            )
            fit = [*weights, math.sqrt(squared_error / len(rows))]
        expected.append((device_id, len(rows), *fit))
    assert_same_rows(queries.pack_voltage_model(spark, data_dir), expected)


@pytest.mark.parametrize("current", ["0.1", "id / 2"])
def test_pack_voltage_fit_is_null_when_current_is_constant_or_collinear_with_soc(
    spark, current
):
    signal_exprs = (
        "float(id) AS soc",
        f"float({current}) AS pack_current",
        "100F AS pack_voltage",
    )
    history_df = spark.range(30).selectExpr(
        "id", "'a' AS device_id", "id AS timestamp", *signal_exprs
    )
    history_df = history_df.repartition(7, "timestamp", "device_id")
    assert to_tuples(fit_pack_voltage_model(history_df)) == [
        ("a", 30, None, None, None, None)
    ]


def pair_nearest_readings(
    data_dir: str, bounded_col: str, power_col: str, nearest_ms: int, farthest_ms: int
) -> list[tuple]:
    """Pair each valid reading with the nearest one from the same device within the given time offsets."""
    pairs = []
    min_offset_ms, max_offset_ms = sorted([nearest_ms, farthest_ms])
    for readings in load_readings_by_device(data_dir).values():
        valid_rows = [
            row
            for row in readings
            if is_finite(row[bounded_col], row[power_col])
            and 0 <= row[bounded_col] <= 100
        ]
        for row in valid_rows:
            if candidates := [
                other
                for other in valid_rows
                if min_offset_ms
                <= other["timestamp"] - row["timestamp"]
                <= max_offset_ms
            ]:
                pairs.append((row, candidates[0] if nearest_ms > 0 else candidates[-1]))
    return pairs


def held_out(examples: list[tuple[dict, list[float], float]]) -> dict[int, float]:
    """Fit least squares on the earlier (row, features, target) examples and return holdout predictions by row ID."""
    train_examples = [
        example[1:] for example in examples if example[0]["timestamp"] < TRAIN_BEFORE_MS
    ]
    weights = (
        np.linalg.lstsq(*map(np.array, zip(*train_examples)))[0]
        if train_examples
        else 0
    )
    return {
        row["id"]: np.sum(weights * np.array(x))
        for row, x, _ in examples
        if row["timestamp"] >= TRAIN_BEFORE_MS
    }


def test_power_predictions_match_road_load_regression(spark, data_dir):
    accelerations, examples = {}, []
    for row, prev_row in pair_nearest_readings(
        data_dir, "speed", "motor_power", -900, -2_000
    ):
        speed = row["speed"]
        accelerations[row["id"]] = (
            (speed - prev_row["speed"])
            * 1_000
            / (row["timestamp"] - prev_row["timestamp"])
        )
        examples.append(
            (
                row,
                [1, speed, speed**3, speed * accelerations[row["id"]]],
                row["motor_power"],
            )
        )
    actual_powers = {row["id"]: power for row, _, power in examples}
    expected = [
        (id_, accelerations[id_], actual_powers[id_], power)
        for id_, power in held_out(examples).items()
    ]
    assert_same_rows(queries.power_demand_model(spark, data_dir), expected)


def test_soc_forecast_matches_linear_regression_on_power(spark, data_dir):
    pairs = pair_nearest_readings(data_dir, "soc", "pack_power", 30_000, 35_000)
    predicted_deltas = held_out(
        [
            (row, [1, row["pack_power"]], future_row["soc"] - row["soc"])
            for row, future_row in pairs
        ]
    )
    expected = [
        (
            row["id"],
            row["soc"],
            future_row["soc"],
            row["soc"] + predicted_deltas[row["id"]],
        )
        for row, future_row in pairs
        if row["id"] in predicted_deltas
    ]
    assert_same_rows(queries.soc_forecast(spark, data_dir), expected)


def test_holdout_predictions_beat_naive_baselines(spark, datasets):
    sample_dir = datasets["sample"]
    power, predicted_power = to_numpy_columns(
        queries.power_demand_model(spark, sample_dir), "motor_power", "predicted_power"
    )
    assert np.mean((predicted_power - power) ** 2) < 0.5 * power.var()
    soc, future_soc, predicted_soc = to_numpy_columns(
        queries.soc_forecast(spark, sample_dir), "soc", "future_soc", "forecast_soc"
    )
    assert np.mean((predicted_soc - future_soc) ** 2) < np.mean((soc - future_soc) ** 2)


def test_fault_risk_matches_logistic_regression(spark, data_dir):
    records = [
        row
        for row in read_table_rows(data_dir, "sensor_records")
        if row["timestamp"] is not None
    ]
    for row in records:
        row["device_id"] = "latest" if row["device_id"] is None else row["device_id"]
    faults = [
        (row["device_id"], row["timestamp"]) for row in records if row["bps_fault"]
    ]
    examples = sorted(
        (
            row["seq"],
            row["timestamp"] < TRAIN_BEFORE_MS,
            any(
                device_id == row["device_id"]
                and 0 < fault_ms - row["timestamp"] <= 30_000
                for device_id, fault_ms in faults
            ),
            [1, *map(row.get, RISK_SIGNALS)],
        )
        for row in records
        if row["bps_fault"] is False and is_finite(*map(row.get, RISK_SIGNALS))
    )
    scored_rows = sorted(to_tuples(queries.fault_risk_model(spark, data_dir)))
    assert [row[:3] for row in scored_rows] == [example[:3] for example in examples]
    if examples:
        _, train_mask, labels, features = map(np.array, zip(*examples))
        x = features[train_mask]
        y = labels[train_mask]
        weights = np.zeros(4)
        for _ in range(30):
            risk = 1 / (1 + np.exp(-x @ weights))
            weights += np.linalg.solve(x.T * risk * (1 - risk) @ x, x.T @ (y - risk))
        assert np.allclose(
            [row[3] for row in scored_rows],
            1 / (1 + np.exp(-features @ weights)),
            atol=1e-5,
        )


def test_driving_mode_clusters_are_converged_compact_and_ordered_by_speed(
    spark, datasets
):
    mode_by_seq = dict(
        to_tuples(queries.driving_mode_clusters(spark, datasets["sample"]))
    )
    seq, *signals = to_numpy_columns(
        read_records(spark, datasets["sample"]), "seq", *MODE_SIGNALS
    )
    valid_mask = (
        np.isfinite(signals).all(axis=0) & (signals[0] >= 0) & (signals[0] <= 100)
    )
    assert sorted(mode_by_seq) == sorted(seq[valid_mask])
    points, labels = np.array(signals).T[valid_mask], np.array(
        [mode_by_seq[seq_no] for seq_no in seq[valid_mask]]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == mode].mean(axis=0) for mode in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 0]) >= 0).all()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_clustering_raises_when_not_converged(spark):
    signal_exprs = (
        f"float(pmod(hash(id, '{signal}'), 100)) AS {signal}" for signal in MODE_SIGNALS
    )
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_driving_modes(
            spark.range(2_000).selectExpr("id AS seq", *signal_exprs), max_passes=1
        )


def test_clustering_is_independent_of_partitioning(spark, data_dir):
    records_df = read_records(spark, data_dir)
    assert_same_rows(
        cluster_driving_modes(records_df.repartition(7)),
        cluster_driving_modes(records_df),
    )


@pytest.mark.parametrize(
    "speed, modes",
    [("7", 1), ("id % 3", 3), ("if(id = 1234, 20.01, id % 3 * 10)", 4)],
    ids=["one", "three", "rare"],
)
def test_cluster_count_drops_only_with_too_few_distinct_points(spark, speed, modes):
    constant_exprs = (f"1F AS {signal}" for signal in MODE_SIGNALS[1:])
    records_df = spark.range(100_000).selectExpr(
        "id AS seq", f"float({speed}) AS speed", *constant_exprs
    )
    modes_df = (
        cluster_driving_modes(records_df)
        .join(records_df, "seq")
        .select("speed", "mode_no")
        .distinct()
    )
    assert [mode for _, mode in sorted(to_tuples(modes_df))] == list(range(modes))


def test_anomaly_scores_equal_distance_from_first_principal_axis(spark, data_dir):
    seq, *cell_voltages = to_numpy_columns(
        read_records(spark, data_dir), "seq", *CELL_VOLTAGES
    )
    complete_mask = np.isfinite(cell_voltages).all(axis=0)
    points = np.array(cell_voltages).T[complete_mask]
    expected_scores = []
    if len(points):
        points -= points.mean(axis=0)
        principal_axis = np.linalg.svd(points, full_matrices=False).Vh[0]
        expected_scores = np.linalg.norm(
            points - np.outer(points @ principal_axis, principal_axis), axis=1
        )
    scores_df = queries.cell_anomaly_scores(spark, data_dir).select("seq", "score")
    assert_same_rows(
        scores_df, zip(seq[complete_mask].astype(int).tolist(), expected_scores)
    )


def test_race_targets_recover_road_load_and_use_exact_energy_budget(spark):
    history_df = spark.range(200).selectExpr(
        "id", "'a' AS device_id", "id AS timestamp", "float(8 + id % 48) AS speed"
    )
    history_df = history_df.selectExpr(
        "*", "float(8 * speed + power(speed, 3) / 128) AS motor_power"
    )
    records_df = spark.createDataFrame(
        [
            (1, "a", 90.0, 40.0, 320.0),
            (2, "a", 70.0, None, 320.0),
            (3, "new", 10.0, None, None),
        ],
        "seq long, device_id string, soc float, pack_amphours float, mppt_power_out float",
    ).selectExpr(
        "*",
        "100F AS pack_voltage",
        "float(null) AS adaptive_total_capacity",
        "timestamp(0) AS received_at",
    )
    targets = {
        row.device_id: row
        for row in compute_race_targets(
            records_df, history_df, hours=4, reserve_soc=20
        ).collect()
    }
    implausible_solar_df = compute_race_targets(
        records_df, history_df, plausible=SensorBounds(solar_watts=(0, 300))
    )
    assert {row.solar_watts for row in implausible_solar_df.collect()} == {0}
    assert targets["a"][2:] == pytest.approx(
        (2_000, 320, True, 40, 0.82, 160 * METRES_PER_MILE)
    )
    assert (targets["new"].own_curve, targets["new"].optimized_target_power) == (
        False,
        pytest.approx(0.32),
    )


def test_race_targets_stay_within_energy_budget(spark, data_dir):
    for row in queries.race_strategy_targets(spark, data_dir).collect():
        assert (
            0
            <= 1_000 * row.optimized_target_power
            <= row.usable_wh / 4 + row.solar_watts + 1e-6
        )
        assert 0 <= row.maximum_distance_traveled <= 4 * 65 * METRES_PER_MILE
