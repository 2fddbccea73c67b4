"""SQL quoting and helpers shared by the expression builders."""

import json
import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = "double('Infinity')"
NAN = "double('NaN')"
MIN_BIGINT = "-9223372036854775808L"
MAX_BIGINT = "9223372036854775807L"

# Escape dollar signs because Spark substitutes ${...} even inside string literals.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: bool | int | float | str | list | tuple | None) -> str:
    """Render a Python constant as a SQL literal. Lists and tuples become arrays."""
    if value is None:
        return "null"
    if isinstance(value, bool | int):
        return str(value).lower()
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    return array(literal(item) for item in value)


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def index_of_name(name: str, names: Sequence[str], otherwise: str = "-1") -> str:
    """Return the index of ``name`` in the constant list ``names``, or ``otherwise`` if it is not found.

    Spark searches arrays and maps linearly, so the names are hashed into small buckets by CRC32.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(len(names) + 1)]
    for index, key in enumerate(names):
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = index
    hash_table = f"from_json({literal(json.dumps(buckets))}, 'array<map<string,int>>')"
    return (
        f"nvl({hash_table}[int(crc32({name}) % {len(buckets)})][{name}], {otherwise})"
    )


def first_indexes(slots: str, size: int) -> str:
    """For each integer in ``range(size)``, return its first index in the array ``slots``, or -1 if absent.

    Searching a comma-separated string is many times faster than ``array_position`` inside a lambda.
    """
    all_slots = f"cast(slice(sequence(0, {size}), 1, {size}) AS array<string>)"
    joined_slots = f"array_join(cast({slots} AS array<string>), ',')"
    return bind(
        "listed",
        joined_slots,
        f"transform({all_slots}, slot -> find_in_set(slot, listed) - 1)",
    )


def is_finite(value: str) -> str:
    """Check that a value is finite. Spark sorts NaN above infinity, so one comparison excludes both."""
    return f"(abs({value}) < {INFINITY})"


def all_finite(values: Iterable[str]) -> str:
    return " AND ".join(is_finite(value) for value in values)


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return f"if({is_finite(value)}, {value}, null)"


def has_variance(value: str) -> str:
    """Check whether a group's values differ. Merging partial variances of equal values may not give exactly 0."""
    return f"(min({value}) < max({value}))"


def bind(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and let ``body`` refer to it as ``name``.

    A column from an earlier ``select`` does not guarantee this: the optimizer may inline it into a lambda,
    where it is recomputed for every array element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def named(**expressions: str) -> list[Column]:
    """Build aliased columns from SQL expressions, for use in ``agg`` and ``select``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
