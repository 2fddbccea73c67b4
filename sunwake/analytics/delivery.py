"""Delivery reports: arrival order, latency, logger clock skew and fleet activity."""

from pyspark.sql import DataFrame

from sunwake.functions.sql import named
from sunwake.functions.times import DAY_MS, MINUTE_MS, floor_to, time_of_day
from sunwake.operators.readings import (
    series_by_arrival,
    select_keyed,
    select_timestamped,
)
from sunwake.operators.series import Series, max_before, sum_before, total

_TIME_OF_DAY_COLUMNS = ("tstamp_hr", "tstamp_mn", "tstamp_sc", "tstamp_ms")

# 2**14 registers give a standard error of 0.8% and use at most 16 kB.
_HLL_LG_CONFIG_K = 14


def arrival_disorder(
    records: DataFrame, late_threshold_ms: int = MINUTE_MS
) -> DataFrame:
    """Count the untimestamped, out-of-order, resent and late records per device.

    ``state_behind`` is true if the last timestamped record to arrive is older than the device's newest reading.
    """
    arrivals = select_keyed(
        records,
        "timestamp",
        "try_subtract(unix_millis(received_at), timestamp) AS delay_ms",
    )
    return (
        series_by_arrival(records)
        .scan(arrivals, newest_before=max_before("timestamp"))
        .groupBy("device_id")
        .agg(
            *named(
                records="count(*)",
                untimed="count_if(timestamp IS NULL)",
                out_of_order="count_if(timestamp < newest_before)",
                resent="count(timestamp) - count(DISTINCT timestamp)",
                late=f"count_if(delay_ms > {late_threshold_ms})",
                max_delay_ms="max(delay_ms)",
                state_behind="nvl(max_by(timestamp, if(timestamp IS NULL, null, seq)) < max(timestamp), false)",
            )
        )
    )


def clock_offsets(records: DataFrame) -> DataFrame:
    """Compute each device's clock offset from record time, and count time-of-day mismatches with that clock.

    The median is exact and takes the lower middle offset for even counts. It is derived from a cumulative count
    over the distinct offsets, so no task has to hold all of a device's values.
    """
    is_mismatch = " OR ".join(
        map("{} != {}".format, _TIME_OF_DAY_COLUMNS, time_of_day("tstamp_unix"))
    )
    records_with_clock = records.where("tstamp_unix IS NOT NULL")
    offsets = select_timestamped(
        records_with_clock,
        "tstamp_unix - timestamp AS offset_ms",
        f"{is_mismatch} AS differs",
    )
    histogram = offsets.groupBy("device_id", "offset_ms").agg(
        *named(n="count(*)", mismatches="count_if(differs)")
    )
    return (
        Series.measure(offsets, ["device_id"], ["offset_ms"])
        .scan(histogram, smaller=sum_before("n"), records=total("n"))
        .groupBy("device_id")
        .agg(
            *named(
                records="sum(n)",
                min_offset_ms="min(offset_ms)",
                median_offset_ms="max(if(2 * smaller < records, offset_ms, null))",
                max_offset_ms="max(offset_ms)",
                field_mismatches="sum(mismatches)",
            )
        )
    )


def daily_sketches(history: DataFrame) -> DataFrame:
    """Compute daily row counts and HyperLogLog sketches of devices and readings, for storing and merging later."""
    return history.groupBy(*named(day_ms=floor_to("timestamp", DAY_MS))).agg(
        *named(
            row_count="count(*)",
            device_sketch=f"hll_sketch_agg(xxhash64(device_id), {_HLL_LG_CONFIG_K})",
            reading_sketch=f"hll_sketch_agg(xxhash64(device_id, timestamp), {_HLL_LG_CONFIG_K})",
        )
    )


def activity_between(sketches: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Return one row with the row count and approximate distinct counts for days starting in ``[start_ms, end_ms)``."""
    return sketches.where(f"day_ms >= {start_ms} AND day_ms < {end_ms}").selectExpr(
        "nvl(sum(row_count), 0) AS row_count",
        f"{_estimate_distinct_count('device_sketch')} AS devices",
        f"{_estimate_distinct_count('reading_sketch')} AS readings",
    )


def fleet_activity(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct devices and readings per day, and distinct devices over the trailing ``window_days``."""

    def current_day_only(column: str) -> str:
        return f"if(age = 0, {column}, null)"

    return (
        sketches.selectExpr("*", f"explode(sequence(0L, {window_days - 1})) AS age")
        .groupBy(*named(day_ms=f"try_add(day_ms, age * {DAY_MS})"))
        .agg(
            *named(
                row_count=f"sum({current_day_only('row_count')})",
                devices=_estimate_distinct_count(current_day_only("device_sketch")),
                readings=_estimate_distinct_count(current_day_only("reading_sketch")),
                week_devices=_estimate_distinct_count("device_sketch"),
            )
        )
        .where("row_count IS NOT NULL")
    )


def _estimate_distinct_count(sketch_expr: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg({sketch_expr}, true))"
