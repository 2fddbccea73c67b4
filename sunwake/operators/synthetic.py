"""Generate synthetic test records for any catalog and fleet.

Values are hashes of the seed, device, position and signal, so they are deterministic regardless of
partitioning or task retries.
"""

import zlib
from collections.abc import Mapping

from pyspark.sql import DataFrame

from sunwake.catalog import Catalog, Signal
from sunwake.functions.parsing import integer_bits
from sunwake.functions.sql import literal
from sunwake.functions.times import SECOND_MS
from sunwake.session import get_task_count

DEFAULT_RECORD_COUNT = 30

# Plausible resting values for signals whose nominal range is much wider.
CELL_VOLTAGE_RANGE = (3.30, 3.40)
AMBIENT_TEMP_RANGE = (25.0, 35.0)

_RECORDS_PER_CHUNK = 100_000


def generate_records(
    fleet: DataFrame,
    catalog: Catalog,
    start_ms: int,
    record_count: int = DEFAULT_RECORD_COUNT,
    seed: int = 0,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Generate ``record_count`` rows at one-second intervals for each ``device_id`` in ``fleet``.

    ``overrides`` maps signal names to SQL expressions over ``device_id``, ``position`` and ``timestamp``.
    """
    if record_count < 1:
        raise ValueError(f"the record count must be positive, not {record_count}")
    overrides = overrides or {}
    override_exprs = dict(zip(catalog.pick(overrides), overrides.values()))
    chunks = fleet.selectExpr(
        "device_id",
        f"explode(sequence(0L, {record_count - 1}L, {_RECORDS_PER_CHUNK}L)) AS start",
    )
    position_expr = f"explode(sequence(start, least(start + {_RECORDS_PER_CHUNK}, {record_count}L) - 1)) AS position"
    return (
        chunks.repartition(get_task_count(fleet.sparkSession))
        .selectExpr("device_id", position_expr)
        .selectExpr(
            "*",
            f"{start_ms}L + position * {SECOND_MS} AS timestamp",
            f"xxhash64({seed}L, device_id, position) AS _draw",
        )
        .selectExpr(
            "* EXCEPT (_draw)",
            *(
                f"cast({override_exprs.get(signal) or _value(signal)} AS {signal.stored_type.simpleString()}) AS {signal.sql}"
                for signal in catalog
            ),
        )
    )


def get_value_range(signal: Signal) -> tuple[float, float]:
    """Return the sampling range of a numeric signal, clamped to the limits of its column type."""
    if signal.column.startswith("cell_group") and signal.column.endswith("_voltage"):
        return CELL_VOLTAGE_RANGE
    if signal.unit == "degC" or "temp" in signal.column:
        return AMBIENT_TEMP_RANGE
    limit = (
        3.4e38
        if signal.is_analogue
        else min(2.0 ** (integer_bits(signal.stored_type) - 1) - 1, 9.2e18)
    )
    low, high = (
        min(max(float(bound), -limit), limit)
        for bound in (signal.nominal_min, signal.nominal_max)
    )
    return low, max(low, high)


def _value(signal: Signal) -> str:
    if signal.is_flag:
        return literal(signal.healthy_default)
    low, high = get_value_range(signal)
    uniform = f"shiftrightunsigned(xxhash64(_draw, {zlib.crc32(signal.column.encode())}L), 11) / {2**53}D"
    value = f"{literal(low)} + {literal(high - low)} * ({uniform})"
    return value if signal.is_analogue else f"floor({value})"
