"""Strict parsing of JSON objects whose schema is not known in advance.

``from_json`` with a map of strings preserves every member in order, but cannot distinguish ``"12"`` from ``12``,
rounds or rejects long numbers, and ignores text after the closing brace. To work around this, every string is
prefixed with a marker, and every number is quoted verbatim and suffixed with the marker. An unmarked sentinel
object is appended to the document, and is only parsed if there is no trailing text.

The parsed values are *tokens*, to be decoded with `kind_of`, `as_string`, `as_number` and similar functions.
"""

from sunwake.functions.sql import bind, literal

_MARKER = "~"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"(?<![\w.+-])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
_BIGINT_DIGITS = 19
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def members(document: str, *, ignore_case: bool = False) -> str:
    """Parse an object's members into ``array<struct<name, token>>``; null unless it is a single valid JSON object.

    A duplicate name keeps its first position and its last value. With ``ignore_case``, names are lowercased.
    """
    string_or_number = literal(f"{_STRING_PATTERN}|{_NUMBER_PATTERN}")
    marked = f"""regexp_replace({document}, {string_or_number}, '"$2{_MARKER}$1"')"""
    parsed = f"""from_json(concat('[', {marked}, ',{{"end":1}}]'), 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"""
    name = "lower(substr(entry.key, 2))" if ignore_case else "substr(entry.key, 2)"
    entries = f"transform(map_entries(objects[0]), entry -> struct({name} AS name, entry.value AS token))"
    is_valid = "size(objects) = 2 AND map_contains_key(get(objects, 1), 'end')"
    return bind(
        "objects", parsed, f"if({is_valid}, {_deduplicate_entries(entries)}, null)"
    )


def _deduplicate_entries(entries: str) -> str:
    last_per_name = "transform(names, name -> element_at(filter(entries, entry -> entry.name = name), -1))"
    deduplicated = f"if(size(names) = size(entries), entries, {last_per_name})"
    return bind(
        "entries", entries, bind("names", "array_distinct(entries.name)", deduplicated)
    )


def _is_number(token: str) -> str:
    """Check for a number. Other tokens start with a bracket, brace, lowercase letter or marker, which sort later."""
    return f"{token} < '['"


def kind_of(token: str) -> str:
    """Return a token's JSON type: ``null``, ``number``, ``string``, ``array``, ``object`` or ``boolean``."""
    return f"""CASE
        WHEN {token} IS NULL THEN 'null'
        WHEN {_is_number(token)} THEN 'number'
        WHEN startswith({token}, '{_MARKER}') THEN 'string'
        WHEN startswith({token}, '[') THEN 'array'
        WHEN startswith({token}, '{{') THEN 'object'
        ELSE 'boolean'
    END"""


def as_string(token: str) -> str:
    """Return the value of a string token; null for any other type."""
    return f"if(startswith({token}, '{_MARKER}'), substr({token}, 2), null)"


def as_number(token: str) -> str:
    """Convert a number token to the nearest double, which may be infinite; null for any other type."""
    return f"if({_is_number(token)}, double({_extract_number_text(token)}), null)"


def as_integer(token: str) -> str:
    """Convert a number token in any notation to an exact bigint; null unless it is an integer within range."""
    fits_bigint = f"shift >= 0 AND length(digits) + shift <= {_BIGINT_DIGITS}"
    plain_notation = f"concat(if(startswith({token}, '-'), '-0', '0'), digits, repeat('0', int(shift)))"
    normalised = _bind_decimal_parts(
        token, f"if({fits_bigint}, try_cast({plain_notation} AS bigint), null)"
    )
    is_plain_integer = f"{token} RLIKE '^-?[0-9]{{1,{_BIGINT_DIGITS - 1}}}{_MARKER}'"
    return f"CASE WHEN {is_plain_integer} THEN bigint({_extract_number_text(token)}) WHEN {_is_number(token)} THEN {normalised} END"


def has_fraction(token: str) -> str:
    """Check whether a number has a fractional part, based on its digits rather than its nearest double."""
    return _bind_decimal_parts(token, "shift < 0")


def _extract_number_text(token: str) -> str:
    return f"substring_index({token}, '{_MARKER}', 1)"


def _bind_decimal_parts(token: str, body: str) -> str:
    """Bind ``digits`` and ``shift`` for use in ``body``, where the number's magnitude is ``digits * 10**shift``.

    ``digits`` has no leading or trailing zeros.
    """
    pattern = literal(r"([0-9]+)\.?([0-9]*)[eE]?([+-]?[0-9]*)")
    integer_part, fraction, exponent = (
        f"regexp_extract({token}, {pattern}, {group})" for group in (1, 2, 3)
    )
    exponent_value = f"if({exponent} = '', 0D, double({exponent}))"
    shift = f"if(digits = '', 0D, {exponent_value} + length({integer_part}) - length(trim(TRAILING '0' FROM written)))"
    with_digits = bind("digits", "btrim(written, '0')", bind("shift", shift, body))
    return bind("written", f"concat({integer_part}, {fraction})", with_digits)


def as_boolean(token: str) -> str:
    """Convert ``true`` or ``false``, quoted or unquoted, to a boolean; null for anything else."""
    return f"""CASE
        WHEN {token} IN ('true', '{_MARKER}true') THEN true
        WHEN {token} IN ('false', '{_MARKER}false') THEN false
    END"""


def as_array(token: str) -> str:
    """Parse an array token into its element tokens; null for any other type."""
    return f"if(startswith({token}, '['), from_json({token}, 'array<string>'), null)"
