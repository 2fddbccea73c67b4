"""Tests that compare correlations with NumPy and approximate aggregates with exact results."""

import math
from itertools import combinations

import numpy as np

from sunwake.analytics.coverage import QUANTILES
from sunwake.analytics.delivery import activity_between, daily_sketches
from sunwake.analytics.sensors import signal_correlations
from sunwake.functions.times import DAY_MS
from sunwake.plans.health import queries
from sunwake.sources.dataset import read_catalog, read_records
from tests.support import (
    SMALL_CATALOG,
    assert_same_rows,
    to_numpy_columns,
    read_table_rows,
    to_tuples,
)


def collect_correlations(records_df, catalog) -> list[tuple]:
    columns = zip(
        catalog.analogue,
        to_numpy_columns(records_df, *(signal.column for signal in catalog.analogue)),
    )
    rows = []
    for (signal_x, x), (signal_y, y) in combinations(columns, 2):
        finite_mask = np.isfinite(x) & np.isfinite(y)
        has_variance = (
            finite_mask.any()
            and np.ptp(x[finite_mask]) > 0
            and np.ptp(y[finite_mask]) > 0
        )
        rows.append(
            (
                signal_x.name,
                signal_y.name,
                int(finite_mask.sum()),
                (
                    np.corrcoef(x[finite_mask], y[finite_mask])[0, 1]
                    if has_variance
                    else None
                ),
            )
        )
    return rows


def test_correlations_match_numpy(spark, data_dir):
    expected = collect_correlations(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )
    assert_same_rows(queries.signal_correlations(spark, data_dir), expected)


def test_unpaired_values_do_not_affect_correlation_precision(spark):
    records_df = spark.range(0, 50_000, numPartitions=3).selectExpr(
        "float(if(id % 5 = 0, 1e30, sin(id))) AS speed",
        "float(if(id % 5 = 0, null, sin(id + 1))) AS soc",
        "float(if(id % 5 = 0, id, 0.1)) AS pack_voltage",
        "float(1e6 + id % 3) AS mainio_temp",
    )
    assert_same_rows(
        signal_correlations(records_df, SMALL_CATALOG),
        collect_correlations(records_df, SMALL_CATALOG),
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    signals = read_catalog(spark, data_dir).analogue
    actual = {
        name: row
        for name, *row in to_tuples(queries.approx_signal_quantiles(spark, data_dir))
    }
    assert len(actual) == len(signals)
    for signal, column in zip(
        signals,
        to_numpy_columns(read_records(spark, data_dir), *(s.column for s in signals)),
    ):
        values = np.sort(column[np.isfinite(column)])
        count, *estimates = actual[signal.name]
        assert count == len(values)
        for probability, estimate in zip(QUANTILES.values(), estimates):
            rank_mask = (
                np.abs(np.arange(1, count + 1) - probability * count)
                <= 0.002 * count + 1
            )
            assert estimate in (values[rank_mask].tolist() if count else [None])


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return math.isclose(estimate, exact, abs_tol=max(2, 0.05 * exact))


def test_activity_estimates_are_close_to_exact_counts(spark, data_dir):
    history = [
        (row["device_id"], row["timestamp"])
        for row in read_table_rows(data_dir, "telemetry_history")
    ]
    actual = to_tuples(queries.approx_fleet_activity(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(
        {ms - ms % DAY_MS for _, ms in history}
    )
    for day_ms, row_count, device_count, reading_count, week_device_count in actual:
        day_rows = [row for row in history if day_ms <= row[1] < day_ms + DAY_MS]
        week_devices = {
            device
            for device, ms in history
            if day_ms - 6 * DAY_MS <= ms < day_ms + DAY_MS
        }
        assert row_count == len(day_rows)
        assert is_within_tolerance(
            device_count, len(dict(day_rows))
        ) and is_within_tolerance(reading_count, len(set(day_rows)))
        assert is_within_tolerance(week_device_count, len(week_devices))


def test_daily_sketches_merge_over_date_range(spark):
    history_df = spark.range(400_000).selectExpr(
        "string(id % 150000) AS device_id", "id * 864 AS timestamp"
    )
    row_count, device_count, reading_count = activity_between(
        daily_sketches(history_df), DAY_MS, 3 * DAY_MS
    ).first()
    assert (
        row_count == 200_000
        and is_within_tolerance(device_count, 150_000)
        and is_within_tolerance(reading_count, 200_000)
    )
