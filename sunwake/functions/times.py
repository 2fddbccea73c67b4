"""Epoch-millisecond arithmetic, independent of the session time zone."""

from datetime import datetime

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The first and last millisecond of the years 1 to 9999.
MIN_DATE_MS = -62_135_596_800_000
MAX_DATE_MS = 253_402_300_799_999


def epoch_ms(iso_timestamp: str) -> int:
    """An ISO-8601 instant with a zone, such as ``2025-07-01T00:00:00Z``, as a Python number."""
    return round(datetime.fromisoformat(iso_timestamp).timestamp() * SECOND_MS)


def floor_div(value: str, step: int) -> str:
    """Divide ``value`` by ``step``, rounding toward negative infinity."""
    return f"(({value}) div {step} - int(({value}) % {step} < 0))"


def floor_to(value: str, step: int | str) -> str:
    """Round ``value`` down to a multiple of ``step``."""
    return f"({value} - pmod({value}, {step}))"


def utc_date(ms: str) -> str:
    """Return the UTC date of a timestamp, or null outside the years 1 to 9999."""
    in_range = f"{ms} >= {MIN_DATE_MS} AND {ms} <= {MAX_DATE_MS}"
    return f"if({in_range}, date_from_unix_date(int({floor_div(ms, DAY_MS)})), null)"


def time_of_day(ms: str) -> tuple[str, str, str, str]:
    """Return the UTC hour, minute, second and millisecond of a timestamp."""
    return (
        f"(pmod({ms}, {DAY_MS}) div {HOUR_MS})",
        f"(pmod({ms}, {HOUR_MS}) div {MINUTE_MS})",
        f"(pmod({ms}, {MINUTE_MS}) div {SECOND_MS})",
        f"pmod({ms}, {SECOND_MS})",
    )


def iso_time(ms: str) -> str:
    """Format a timestamp as an ISO-8601 UTC string, such as ``2025-07-01T00:00:01.000Z``."""
    hour, minute, second, millis = (f"string({part})" for part in time_of_day(ms))
    return (
        f"concat(string({utc_date(ms)}), 'T', lpad({hour}, 2, '0'), ':', lpad({minute}, 2, '0'), ':', "
        f"lpad({second}, 2, '0'), '.', lpad({millis}, 3, '0'), 'Z')"
    )
