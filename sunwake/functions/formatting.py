"""Number formatting for logs: whole numbers without decimals, all others with a fixed number of decimal places.

Values are rounded from their exact binary representation, with ties away from zero. Spark's built-in formatters
either round the shortest decimal representation (2.675 becomes 2.68) or round half to even (0.125 becomes 0.12).
"""

from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType

from sunwake.functions.sql import bind, is_finite

DEFAULT_DECIMALS = 2
MAX_DECIMALS = 9


def cell_text(value: str, data_type: DataType, decimals: int = DEFAULT_DECIMALS) -> str:
    """Format a value of any scalar type as a log cell string. Booleans become 0 or 1; null stays null."""
    if not 1 <= decimals <= MAX_DECIMALS:
        raise ValueError(f"decimals must be from 1 to {MAX_DECIMALS}, not {decimals}")
    if isinstance(data_type, FloatType):
        return _format_number(
            value, _format_float_decimals(value, decimals), _format_large_float("rare")
        )
    if isinstance(data_type, DoubleType):
        return _format_number(
            value,
            _format_double_decimals(value, decimals),
            "format_string('%.0f', abs(rare))",
        )
    if isinstance(data_type, BooleanType):
        return f"CASE WHEN {value} THEN '1' WHEN NOT {value} THEN '0' END"
    return f"string({value})"


def _format_number(value: str, fractional_expr: str, large_expr: str) -> str:
    """Format a floating-point value.

    Non-finite values and those outside the bigint range are bound to ``rare`` and handled in a lambda, which keeps
    that branch out of the generated code for each column.
    """
    fallback_expr = f"if({is_finite('rare')}, concat(if(rare < 0, '-', ''), {large_expr}), string(rare))"
    return f"""CASE
        WHEN {value} IS NULL THEN null
        WHEN {value} != rint({value}) THEN concat(if({value} < 0, '-', ''), {fractional_expr})
        WHEN abs({value}) < {2**63}F THEN string(bigint({value}))
        ELSE {bind("rare", value, fallback_expr)}
    END"""


def _format_fraction(scaled_int: str, decimals: int) -> str:
    scale = 10**decimals
    if decimals > DEFAULT_DECIMALS:
        return f"'.', lpad(string({scaled_int} % {scale}), {decimals}, '0')"
    suffixes = " ".join(f".{number:0{decimals}d}" for number in range(scale))
    return f"get(split('{suffixes}', ' '), int({scaled_int} % {scale}))"


def _format_float_decimals(value: str, decimals: int) -> str:
    """Format a non-integer float. It has 24 significant bits, so scaling it in double precision is exact."""
    scaled_int = f"bigint(abs(double({value})) * {10**decimals} + 0.5D)"
    return f"{scaled_int} div {10**decimals}, {_format_fraction(scaled_int, decimals)}"


def _format_double_decimals(value: str, decimals: int) -> str:
    """Format a non-integer double.

    Scaling can produce a false tie, so the error term of Dekker's exact product (1971) decides which way to round.
    """
    scale = 10**decimals
    fraction = f"(abs({value}) % 1)"
    scaled = f"({fraction} * {scale})"
    split_product = f"({fraction} * {2**27 + 1})"
    high = f"({split_product} - ({split_product} - {fraction}))"
    error = f"(({high} * {scale} - {scaled}) + ({fraction} - {high}) * {scale})"
    rounds_up = f"{scaled} % 1 > 0.5D OR ({scaled} % 1 = 0.5D AND {error} >= 0)"
    scaled_int = f"(bigint({scaled}) + int({rounds_up}))"
    return f"bigint(abs({value})) + {scaled_int} div {scale}, {_format_fraction(scaled_int, decimals)}"


def _format_large_float(value: str) -> str:
    """Return the exact digits of a float outside the bigint range, computed as a bigint times a power of two.

    The largest floats have 39 digits, one more than Spark's decimal type holds, so the last is computed separately.
    """

    def format_digits(exponent: int) -> str:
        tens, ones = divmod(2**exponent, 10)
        factor = f"bigint(abs({value}) / {2**exponent}D)"
        return f"concat({factor} * {tens}BD + {factor} * {ones} div 10, {factor} * {ones} % 10)"

    return f"if(abs({value}) < {2**96}D, {format_digits(40)}, {format_digits(72)})"
