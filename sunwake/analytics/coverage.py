"""Signal profiling and per-vehicle coverage reports. Records are not deduplicated."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame

from sunwake.catalog import Catalog
from sunwake.functions import bitsets
from sunwake.functions.signals import (
    above_range,
    below_range,
    has_value,
    signal_name_at,
)
from sunwake.functions.sql import (
    array,
    finite_or_null,
    is_finite,
    literal,
    named,
    has_variance,
)
from sunwake.operators.readings import series_by_arrival, select_keyed
from sunwake.operators.series import POSITION_SCAN
from sunwake.operators.slots import (
    fill_missing_slots,
    aggregate_by_slot,
    explode_slot_values,
)
from sunwake.operators.supplied import build_supplied_conditions

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def signal_profile(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each signal's count, min, max, mean and standard deviation. Flags are treated as 0 and 1."""
    profile = (
        explode_slot_values(records, catalog)
        .selectExpr("slot", f"{finite_or_null('value')} AS value")
        .groupBy("slot")
        .agg(
            *named(
                supplied="count(*)",
                non_finite="count(*) - count(value)",
                min_value="min(value)",
                max_value="max(value)",
                mean_value="avg(value)",
                std_dev=f"stddev_samp(value) * int({has_variance('value')})",
            )
        )
    )
    units = literal([signal.unit for signal in catalog])
    return fill_missing_slots(
        profile, len(catalog), ["supplied", "non_finite"]
    ).selectExpr(
        f"{signal_name_at(catalog)} AS signal_name",
        f"{units}[slot] AS unit",
        "* EXCEPT (slot)",
    )


def signal_quantiles(
    records: DataFrame,
    catalog: Catalog,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate each analogue signal's quantiles with a mergeable sketch. Every estimate is an observed value."""
    signals = catalog.analogue
    estimates = f"percentile_approx(value, {literal(list(quantiles.values()))}, {round(1 / rank_error)})"
    summaries = (
        explode_slot_values(records, signals)
        .where(is_finite("value"))
        .groupBy("slot")
        .agg(*named(value_count="count(*)", estimates=estimates))
    )
    return fill_missing_slots(summaries, len(signals), ["value_count"]).selectExpr(
        f"{signal_name_at(signals)} AS signal_name",
        "value_count",
        *(
            f"float(estimates[{index}]) AS {name}"
            for index, name in enumerate(quantiles)
        ),
    )


def subsystem_coverage(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute signal coverage per device and subsystem, counting records that supply none or all of its signals."""
    subsystem_slots = defaultdict(list)
    for slot, signal in enumerate(catalog):
        category, _, subsystem = signal.group_label.partition(";")
        subsystem_slots[category, subsystem].append(slot)
    supplied_counts = array(
        bitsets.count_among("supplied", slots) for slots in subsystem_slots.values()
    )
    signal_count = (
        f"{literal([len(slots) for slots in subsystem_slots.values()])}[part]"
    )
    return (
        _with_supplied_signals(records, catalog)
        .selectExpr("device_id", f"posexplode({supplied_counts}) AS (part, filled)")
        .groupBy("device_id", "part")
        .agg(
            *named(
                category=f"{literal(list(subsystem_slots))}[part][0]",
                subsystem=f"{literal(list(subsystem_slots))}[part][1]",
                signals=signal_count,
                records="count(*)",
                silent_records="count_if(filled = 0)",
                complete_records=f"count_if(filled = {signal_count})",
                coverage=f"sum(filled) / ({signal_count} * count(*))",
            )
        )
        .drop("part")
    )


def signal_staleness(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Report when each signal in a device's latest state was last supplied, and its age in records and milliseconds.

    A record with an explicit field list supplies only those fields, so clearing a signal counts as an update.
    """
    numbered = series_by_arrival(records).scan(
        _with_supplied_signals(records, catalog, "received_at"), position=POSITION_SCAN
    )
    latest_aggs = {
        "seq": "max(seq)",
        "position": "max(position)",
        "received_at": "max_by(received_at, seq)",
    }
    supplied_at = "max_by(received_at, if(supplied, seq, null))"
    return (
        aggregate_by_slot(numbered, ["supplied"], len(catalog), latest_aggs)
        .groupBy("device_id", "slot")
        .agg(
            *named(
                signal_name=signal_name_at(catalog),
                last_seq="max(if(supplied, seq, null))",
                supplied_at=supplied_at,
                records_since="max(position) - max(if(supplied, position, -1))",
                age_ms=f"unix_millis(max_by(received_at, seq)) - unix_millis({supplied_at})",
            )
        )
        .drop("slot")
    )


def nominal_range_audit(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Report the violation counts and first offending record for each device and signal with out-of-range values."""
    signals = [signal for signal in catalog if signal.has_range]
    checks = {"checked": has_value, "below": below_range, "above": above_range}
    bitset_exprs = (
        f"{bitsets.pack([check(signal) for signal in signals])} AS {name}"
        for name, check in checks.items()
    )
    return (
        aggregate_by_slot(
            select_keyed(records, *bitset_exprs),
            list(checks),
            len(signals),
            {"n": "count(*)", "seq": "min(seq)"},
        )
        .where("checked")
        .groupBy("device_id", "slot")
        .agg(
            *named(
                signal_name=signal_name_at(signals),
                checked="sum(n)",
                below="sum(if(below, n, 0))",
                above="sum(if(above, n, 0))",
                first_seq="min(if(below OR above, seq, null))",
            )
        )
        .where("first_seq IS NOT NULL")
        .drop("slot")
    )


def _with_supplied_signals(
    records: DataFrame, catalog: Catalog, *columns: str
) -> DataFrame:
    """Apply `select_keyed` and add ``supplied``, a bitset of the signals that each record supplies."""
    records, conditions = build_supplied_conditions(records, catalog.fields)
    return select_keyed(records, *columns, f"{bitsets.pack(conditions)} AS supplied")
