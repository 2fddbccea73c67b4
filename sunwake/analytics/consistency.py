"""Cross-field validation of the signals in a record, to detect values that are in range but incorrect."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sunwake.catalog import Catalog
from sunwake.functions.sql import array, is_finite, literal, named, quoted
from sunwake.layout import CELL_VOLTAGES
from sunwake.operators.readings import select_keyed

# SQL expression for each signal's expected value, evaluated in double precision.
EXPECTED_VALUE_EXPRS = {
    "pack_power": "double(pack_voltage) * double(pack_current)",
    "motor_power": "double(pack_voltage) * double(motor_current)",
    "pack_voltage": " + ".join(f"double({cell})" for cell in CELL_VOLTAGES),
}


def consistency_audit(
    records: DataFrame,
    catalog: Catalog,
    expected_exprs: Mapping[str, str] = EXPECTED_VALUE_EXPRS,
    tolerance_divisor: int = 100,
) -> DataFrame:
    """Compute error statistics against ``expected_exprs`` and count out-of-tolerance records per device and signal.

    The tolerance is the signal's nominal range divided by ``tolerance_divisor``. Only finite errors are checked.
    For sums and products of floats, the error is finite if and only if every input is.
    """
    tolerances = literal(
        [
            signal.nominal_span / tolerance_divisor
            for signal in catalog.pick(expected_exprs)
        ]
    )
    errors = array(
        f"double({quoted(name)}) - ({expr})" for name, expr in expected_exprs.items()
    )
    is_mismatch = f"abs(error) > {tolerances}[slot]"
    aggregates = named(
        checked="count(*)",
        mean_error="avg(error)",
        max_error="max(abs(error))",
        mismatches=f"count_if({is_mismatch})",
        first_seq=f"min(if({is_mismatch}, seq, null))",
    )
    finite_errors = select_keyed(
        records, f"posexplode({errors}) AS (slot, error)"
    ).where(is_finite("error"))
    return finite_errors.groupBy(
        "device_id", *named(signal_name=f"{literal([*expected_exprs])}[slot]")
    ).agg(*aggregates)
