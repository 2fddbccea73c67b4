"""Reading numbers from log cells, and checking them against a column type."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

from sunwake.functions.sql import INFINITY, literal

# Unicode white space, then the byte order mark.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
_NUMBER_PATTERN = r"[+-]?(?:Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
NUMBER_PREFIX_PATTERN = f"^[{WHITESPACE_CHARS}]*({_NUMBER_PATTERN})"
# In Arrow's syntax: a cell with a leading number, or one that is a boolean's word or blank.
PARSABLE_CELL_PATTERN = f"^[{WHITESPACE_CHARS}]*(?:(?P<number>{_NUMBER_PATTERN})|(?P<word>true|false|)[{WHITESPACE_CHARS}]*$)"
# Casts also take hexadecimal numbers, any spelling of inf and nan, and control characters as padding.
_CAST_UNSAFE_PATTERN = (
    "[xXnN"
    + "".join(
        rf"\x{code:02x}" for code in range(32) if chr(code) not in WHITESPACE_CHARS
    )
    + "]"
)

_INTEGER_BITS = {
    FloatType(): 0,
    BooleanType(): 1,
    ShortType(): 16,
    IntegerType(): 32,
    LongType(): 64,
}


def trim_whitespace(text: str) -> str:
    return f"btrim({text}, {literal(WHITESPACE_CHARS)})"


def is_castable(line: str) -> str:
    """Whether a cast of any cell of this line gives its leading number, if it succeeds at all."""
    return f"NOT regexp_like({line}, {literal(_CAST_UNSAFE_PATTERN)})"


def parse_leading_number(text: str, castable: str = "false") -> str:
    """The longest numeric prefix of a cell as a double, or null: ``12.5V`` is 12.5 and ``0x10`` is 0.

    A cast is several times faster than the pattern, so it is tried first where the line `is_castable`.
    """
    prefix = f"nullif(regexp_extract({text}, {literal(NUMBER_PREFIX_PATTERN)}), '')"
    return f"coalesce(if({castable} AND {text} != '', try_cast({text} AS double), null), double({prefix}))"


def integer_bits(data_type: DataType) -> int:
    """How `misfit` identifies a stored type: its width if integer, 1 for boolean and 0 for float."""
    return _INTEGER_BITS[data_type]


def cast_error_reason(number: str, bits: str) -> str:
    """Why a double cannot be stored in a column of `integer_bits` ``bits``; null if it can.

    NaN stands for input that is no number at all. Casts alone would truncate 3.47 to 3, take 2 for true
    and turn 4e41 into a float infinity.
    """
    return f"""CASE
        WHEN {number} IS NULL THEN null
        WHEN isnan({number}) THEN 'not_a_number'
        WHEN {bits} = 0 THEN if(abs(float({number})) = {INFINITY}, 'overflow', null)
        WHEN {bits} = 1 THEN if({number} = 0 OR {number} = 1, null, 'not_boolean')
        WHEN {number} != rint({number}) THEN 'fraction'
        WHEN {number} < -power(2, {bits} - 1) OR {number} >= power(2, {bits} - 1) THEN 'overflow'
    END"""
