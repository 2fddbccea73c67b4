"""Reports on boolean flags: change history, fault episodes, fault co-occurrence and heartbeat uptime."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.catalog import Catalog
from sunwake.functions import bitsets
from sunwake.functions.signals import signal_name_at
from sunwake.functions.sql import array, named
from sunwake.layout import LOGGING_GAP_MS, PRESENT_COLUMN, empty_dataframe
from sunwake.operators.blocks import with_trailing_measures
from sunwake.operators.flags import (
    detect_clearable_flag_changes,
    detect_flag_changes,
    extract_flag_events,
    pack_clearable_flags,
    pack_flags,
)
from sunwake.operators.measures import ROWS, Measure, mean, mean_measures
from sunwake.operators.readings import (
    series_by_arrival,
    series_by_timestamp,
    select_keyed,
    get_record_readings,
    select_timestamped,
)
from sunwake.operators.series import following, previous
from sunwake.operators.supplied import build_supplied_conditions
from sunwake.sources.scratch import checkpoint_rows

LEAD_UP_MS = 30_000

_UPTIME_SCHEMA = "device_id string, signal_name string, up_ms bigint, down_ms bigint, drops bigint, uptime double"


def flag_change_log(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Build an SCD Type 2 history of each flag in a device's latest state, with a validity interval per value.

    A record with an explicit field list can clear a flag, which closes the current version and opens a null one.
    """
    flags = catalog.flags
    series = series_by_arrival(records)
    flag_exprs = [flag.sql for flag in flags]
    if PRESENT_COLUMN in records.columns:
        records, supplied_conditions = build_supplied_conditions(
            records, [flag.field for flag in flags]
        )
        packed = select_keyed(
            records,
            "received_at AS valid_from",
            *pack_clearable_flags(flag_exprs, supplied_conditions),
        )
        versions = detect_clearable_flag_changes(series, packed, len(flags))
    else:
        packed = select_keyed(
            records, "received_at AS valid_from", *pack_flags(flag_exprs)
        )
        versions = detect_flag_changes(
            series, extract_flag_events(series, packed, len(flags))
        )
    return (
        series.per("slot")
        .scan(versions, valid_to=following("valid_from"))
        .selectExpr(
            "seq",
            f"{signal_name_at(flags)} AS signal_name",
            "device_id",
            "flag",
            "valid_from",
            "valid_to",
        )
    )


def fault_episodes(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Group each fault's consecutive true values into event-time episodes, keyed by the false value that ends them."""
    faults = catalog.faults
    series = series_by_timestamp(records, "seq")
    packed = select_timestamped(records, *pack_flags([fault.sql for fault in faults]))
    events = extract_flag_events(series, packed, len(faults), every_true=True)
    return (
        series.per("slot")
        .scan(events, cleared=following("if(flag, null, struct(timestamp, seq))"))
        .where("flag")
        .groupBy("device_id", "slot", "cleared")
        .agg(
            *named(
                first="min(struct(timestamp, seq))",
                last_ms="max(timestamp)",
                records="count(*)",
            )
        )
        .selectExpr(
            f"{signal_name_at(faults)} AS signal_name",
            "first.seq AS first_seq",
            "device_id",
            "first.timestamp AS start_ms",
            "last_ms",
            "cleared.timestamp AS cleared_ms",
            "records",
        )
    )


def fault_lead_up(records: DataFrame, lookback_ms: int = LEAD_UP_MS) -> DataFrame:
    """Aggregate battery metrics over the ``lookback_ms`` before each reading where ``bps_fault`` turns true."""
    signals = ("bps_fault", "pack_temp", "pack_current", "pack_voltage", "speed")
    series, readings = series_by_timestamp(records).staged(
        get_record_readings(records, *signals)
    )
    with_onsets = series.scan(readings, was=previous("bps_fault")).selectExpr(
        "*", "bps_fault AND NOT was AS trips"
    )
    lead_up_readings = series.scan(
        with_onsets, trip_ms=following("if(trips, timestamp, null)")
    ).where(f"trips OR try_subtract(trip_ms, timestamp) <= {lookback_ms}")
    measures = {
        "records": ROWS,
        "max_pack_temp": Measure.of_finite("max", "pack_temp"),
        "max_pack_current": Measure.of_finite("max", "pack_current"),
        "min_pack_voltage": Measure.of_finite("min", "pack_voltage"),
    }
    return (
        with_trailing_measures(
            lead_up_readings,
            lookback_ms,
            measures | mean_measures("speed"),
            inclusive=False,
        )
        .where("trips")
        .selectExpr("seq", "device_id", "timestamp", *measures, mean("speed"))
    )


def fault_cooccurrence(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the record count, device count and Jaccard similarity for each pair of faults that share a record.

    Records are pre-aggregated by device and fault set, so pairs are generated once per set and their number is
    bounded by the catalog. Self-pairs provide each fault's total count.
    """
    fault_set_counts = (
        _build_fault_bitsets(records, catalog).groupBy("device_id", "raised").count()
    )
    pairs = (
        fault_set_counts.selectExpr(
            "device_id", "count", f"{_decode_fault_names('raised', catalog)} AS names"
        )
        .selectExpr("*", "explode_outer(names) AS signal_a")
        .selectExpr("*", "explode_outer(names) AS signal_b")
        .where("signal_a <= signal_b")
        .groupBy("signal_a", "signal_b")
        .agg(*named(together="sum(count)", devices="count(DISTINCT device_id)"))
    )
    total_template = (
        "max(if(signal_a = signal_b, together, null)) OVER (PARTITION BY {})"
    )
    union_count = f"{total_template.format('signal_a')} + {total_template.format('signal_b')} - together"
    return pairs.selectExpr("*", f"together / ({union_count}) AS overlap").where(
        "signal_a < signal_b"
    )


def frequent_fault_patterns(
    records: DataFrame, catalog: Catalog, min_percent: float = 1
) -> DataFrame:
    """Return exact counts of the fault sets that account for at least ``min_percent`` of records with any fault."""
    fault_set_counts = checkpoint_rows(
        _build_fault_bitsets(records, catalog)
        .groupBy("raised")
        .agg(*named(records="count(*)"))
    )
    faulty_count = fault_set_counts.selectExpr("nvl(sum(records), 0)").first()[0]
    return fault_set_counts.where(
        F.col("records") * 100 >= min_percent * faulty_count
    ).selectExpr(
        f"array_join({_decode_fault_names('raised', catalog)}, ',') AS pattern",
        "records",
        f"{faulty_count}L AS faulty_records",
    )


def _build_fault_bitsets(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Select the records with any fault and pack their active faults into the ``raised`` bitset."""
    fault_exprs = [fault.sql for fault in catalog.faults]
    return select_keyed(
        records.where(" OR ".join(["false", *fault_exprs])),
        f"{bitsets.pack(fault_exprs)} AS raised",
    )


def _decode_fault_names(bitset: str, catalog: Catalog) -> str:
    return f"transform({bitsets.positions(bitset, len(catalog.faults))}, slot -> {signal_name_at(catalog.faults)})"


def heartbeat_uptime(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each board's uptime and downtime. A heartbeat value holds until the next, for at most ``LOGGING_GAP_MS``."""
    heartbeats = [flag for flag in catalog.flags if "heartbeat" in flag.column]
    if not heartbeats:
        return empty_dataframe(records.sparkSession, _UPTIME_SCHEMA)
    scans, board_aggs = {}, []
    for slot, heartbeat in enumerate(heartbeats):
        prev_value = f"was{slot}"
        prev_timestamp = f"since{slot}"
        scans[prev_value] = previous(heartbeat.sql)
        scans[prev_timestamp] = previous(
            f"if({heartbeat.sql} IS NULL, null, timestamp)"
        )
        duration_ms = f"if({heartbeat.sql} IS NULL, 0, least(try_subtract(timestamp, {prev_timestamp}), {LOGGING_GAP_MS}))"
        board_aggs.append(
            f"struct(count({heartbeat.sql}) AS beats, sum(if({prev_value}, {duration_ms}, 0)) AS up_ms, "
            f"sum(if(NOT {prev_value}, {duration_ms}, 0)) AS down_ms, count_if({prev_value} AND NOT {heartbeat.sql}) AS drops)"
        )
    return (
        series_by_timestamp(records, "seq")
        .scan(
            select_timestamped(records, *(heartbeat.sql for heartbeat in heartbeats)),
            **scans,
        )
        .groupBy("device_id")
        .agg(*named(boards=array(board_aggs)))
        .selectExpr("device_id", "posexplode(boards) AS (slot, board)")
        .where("board.beats > 0")
        .selectExpr(
            "device_id",
            f"{signal_name_at(heartbeats)} AS signal_name",
            "board.up_ms",
            "board.down_ms",
            "board.drops",
        )
        .selectExpr("*", "try_divide(up_ms, up_ms + down_ms) AS uptime")
    )
