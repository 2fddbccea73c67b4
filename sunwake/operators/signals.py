"""Enrich records with healthy defaults, drive phases, derived signals and rebased timestamps."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.catalog import Catalog
from sunwake.functions import bitsets
from sunwake.functions.sql import literal, quoted
from sunwake.functions.times import SECOND_MS, iso_time
from sunwake.operators.readings import with_position

# Phases of the standard test drive as (phase, exclusive end position). The car is idle after the last phase.
DRIVE_PHASES = (("idle", 3), ("accelerate", 10), ("cruise", 20), ("decelerate", 27))


class Derivation(NamedTuple):
    inputs: tuple[str, ...]
    sql: str


# Signals derived from the state of charge, the solar current and the phase of the standard test drive.
DERIVATIONS = {
    "pack_voltage": Derivation(("soc",), "77.5D + double(soc) / 100 * 35.65D"),
    "mppt_power_out": Derivation(
        ("mppt_current_out",), "double(mppt_current_out) * 105"
    ),
    "mcc_state": Derivation(
        ("phase",),
        "smallint(CASE phase WHEN 'accelerate' THEN 3 WHEN 'cruise' THEN 6 WHEN 'decelerate' THEN 4 ELSE 0 END)",
    ),
    "mppt_mode": Derivation(("phase",), "phase != 'idle'"),
    "foot_brake": Derivation(
        ("phase", "position"), "phase = 'decelerate' AND position > 25"
    ),
    "park_brake": Derivation(("phase", "position"), "phase = 'idle' AND position > 27"),
}


def fill_nominal(
    records: DataFrame, catalog: Catalog, names: Sequence[str] | None = None
) -> DataFrame:
    """Fill null or missing signals with their healthy default, and count them in ``filled_signals``."""
    signals = list(catalog) if names is None else catalog.pick(names)
    input_columns = {column.lower() for column in records.columns}
    value_exprs = [
        signal.sql if signal.column in input_columns else "null" for signal in signals
    ]
    null_masks = bitsets.words([f"{value} IS NULL" for value in value_exprs])
    signal_columns = {signal.column for signal in signals}
    return records.selectExpr(
        *(
            quoted(column)
            for column in records.columns
            if column.lower() not in signal_columns
        ),
        f"{' + '.join(f'bit_count({mask})' for mask in null_masks)} AS filled_signals",
        *(
            f"coalesce({value}, cast({literal(signal.healthy_default)} AS {signal.stored_type.simpleString()})) "
            f"AS {signal.sql}"
            for signal, value in zip(signals, value_exprs)
        ),
    )


def label_phase(
    df: DataFrame, phases: Sequence[tuple[str, int]] = DRIVE_PHASES
) -> DataFrame:
    """Add a ``phase`` column based on ``position``, which is first computed per device if it is missing."""
    when_clauses = " ".join(
        f"WHEN position < {end} THEN {literal(phase)}" for phase, end in phases
    )
    return _ensure_position(df).selectExpr(
        "*", f"CASE {when_clauses} ELSE 'idle' END AS phase"
    )


def derive_signals(
    df: DataFrame, rules: Mapping[str, Derivation] = DERIVATIONS
) -> DataFrame:
    """Add or replace each derived signal whose input columns are all present."""
    columns = set(df.columns)
    return df.withColumns(
        {
            name: F.expr(rule.sql)
            for name, rule in rules.items()
            if columns >= set(rule.inputs)
        }
    )


def restamp(
    records: DataFrame, base_ms: int | None = None, step_ms: int = SECOND_MS
) -> DataFrame:
    """Reassign each device's timestamps ``step_ms`` apart from ``base_ms``, or to the current time if it is None.

    The original timestamp is kept as ``old_timestamp``, and ``iso_time`` holds the new one formatted in UTC.
    """
    if base_ms is None:
        df = records
        timestamp_expr = "unix_millis(current_timestamp())"
    else:
        df = _ensure_position(records)
        timestamp_expr = f"{base_ms}L + position * {step_ms}L"
    other_columns = [
        quoted(column) for column in records.columns if column != "timestamp"
    ]
    restamped_df = df.selectExpr(
        *other_columns, "timestamp AS old_timestamp", f"{timestamp_expr} AS timestamp"
    )
    return restamped_df.selectExpr("*", f"{iso_time('timestamp')} AS iso_time")


def _ensure_position(df: DataFrame) -> DataFrame:
    return df if "position" in df.columns else with_position(df)
