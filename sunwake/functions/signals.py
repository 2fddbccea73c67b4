"""SQL expressions derived from a signal's catalog entry."""

from collections.abc import Iterable

from sunwake.catalog import Signal
from sunwake.functions.sql import array, literal


def signal_name_at(signals: Iterable[Signal], slot: str = "slot") -> str:
    """Look up a signal's catalog name by index. Jobs shuffle the index and resolve the name at the end."""
    return f"string({literal([signal.name for signal in signals])}[{slot}])"


def as_doubles(signals: Iterable[Signal]) -> str:
    """Return the signal values as an array of doubles, with booleans as 0 and 1."""
    return (
        f"cast({array(f'double({signal.sql})' for signal in signals)} AS array<double>)"
    )


def has_value(signal: Signal) -> str:
    """Check that the signal is neither null nor NaN, so it can be compared with its range."""
    not_null = f"{signal.sql} IS NOT NULL"
    return (
        f"({not_null} AND NOT isnan({signal.sql}))"
        if signal.is_analogue
        else f"({not_null})"
    )


def below_range(signal: Signal) -> str:
    return f"(double({signal.sql}) < {_cast_bound(signal, signal.nominal_min)})"


def above_range(signal: Signal) -> str:
    """Check the upper bound using negated values, since NaN sorts above every bound but is not out of range."""
    return f"(-double({signal.sql}) < -{_cast_bound(signal, signal.nominal_max)})"


def _cast_bound(signal: Signal, bound: float) -> str:
    """Cast a float signal's bound to the precision of its values, so that a reading of 4.8 is not below 4.8."""
    return (
        f"float({literal(float(bound))})"
        if signal.is_analogue
        else literal(float(bound))
    )
