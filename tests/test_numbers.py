"""Tests for parsing and formatting numbers and timestamps."""

import math
import random
import struct
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.types import FloatType

from sunwake.functions.formatting import cell_text
from sunwake.functions.parsing import is_castable, parse_leading_number
from sunwake.functions.sql import literal
from sunwake.functions.times import MIN_DATE_MS, MAX_DATE_MS, epoch_ms, iso_time
from sunwake.operators.encoding import format_columns

NUMERIC_PREFIX_CASES = {
    "12abc": 12,
    "1.2.3": 1.2,
    "2024-02-01": 2024,
    "0x10": 0,
    "0x1p3": 0,
    "1e3": 1000,
    "1e": 1,
    ".5": 0.5,
    "5.": 5,
    "+7": 7,
    " 1.5": 1.5,
    "1\r": 1,
    "\N{BYTE ORDER MARK}\N{EM SPACE}3": 3,
    "Infinity": math.inf,
    "-Infinityx": -math.inf,
    "1e999": math.inf,
    "inf": None,
    "NaN": None,
    "true": None,
    "": None,
    '"1"': None,
    "\x001": None,
    "\N{FULLWIDTH DIGIT ONE}": None,
}


def test_parses_longest_numeric_prefix(spark):
    cells_df = spark.createDataFrame(
        [(text,) for text in NUMERIC_PREFIX_CASES], "cell string"
    )
    assert (
        dict(
            cells_df.selectExpr(
                "cell", parse_leading_number("cell", is_castable("cell"))
            ).collect()
        )
        == NUMERIC_PREFIX_CASES
    )


def test_cast_fast_path_matches_full_parse(spark):
    rng = random.Random(0)
    tokens = [
        *"0123456789+-..eEdDfFxXp_ \t\r\x0b\x00\x1c\x7f\x85",
        "Infinity",
        "inf",
        "NaN",
        "0x1",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(30_000)}
    cells_df = spark.createDataFrame([(text,) for text in texts], "cell string")
    mismatch_expr = f"NOT {parse_leading_number('cell', is_castable('cell'))} <=> {parse_leading_number('cell')}"
    assert cells_df.where(mismatch_expr).collect() == []


def reference_format_decimal(value: float | None, decimals: int) -> str | None:
    if value is None:
        return None
    if not math.isfinite(value):
        return str(Decimal(value)).replace("-NaN", "NaN")
    if value == int(value):
        return str(int(value))
    return f"{Decimal(value).quantize(Decimal(10) ** -decimals, ROUND_HALF_UP):f}"


@pytest.mark.parametrize("decimals", [1, 2, 6, 9])
def test_floats_of_any_magnitude_are_formatted_exactly(spark, decimals):
    rng = random.Random(decimals)
    values = [
        None,
        -0.0,
        math.inf,
        -math.inf,
        2.0**63,
        -(2.0**63),
        2.0**96,
        *(n / 128 for n in range(-300, 300)),
    ]
    values += struct.unpack("4000f", rng.randbytes(16_000))
    df = spark.createDataFrame(
        [(value, value) for value in values], "value float, text float"
    )
    for value, text in format_columns(df, ["text"], {"text": decimals}).collect():
        assert text == reference_format_decimal(value, decimals)


@pytest.mark.parametrize("decimals", [2, 6])
def test_doubles_are_rounded_from_their_binary_value(spark, decimals):
    near_ties = [(n + 0.5) / 10**decimals for n in range(-2_000, 2_000)]
    values = [
        57.0,
        2.5,
        2.999,
        1.005,
        2.675,
        0.125,
        -0.125,
        -0.001,
        1234.5,
        2.0**51 + 0.5,
        math.nan,
        *near_ties,
    ]
    df = spark.createDataFrame(
        [(value, value) for value in values], "value double, text double"
    )
    for value, text in format_columns(df, ["text"], {"text": decimals}).collect():
        assert text == reference_format_decimal(value, decimals)


def test_rejects_too_many_decimals():
    with pytest.raises(ValueError, match="decimals"):
        cell_text("value", FloatType(), 10)


def test_iso_time_is_utc_regardless_of_session_time_zone(spark):
    dst_gap_ms = epoch_ms("2025-03-09T02:30:00Z")
    timestamps = [0, -1, 1_751_328_001_007, dst_gap_ms, MIN_DATE_MS, MAX_DATE_MS]
    for ms, text in (
        spark.createDataFrame(zip(timestamps), "ms long")
        .selectExpr("ms", iso_time("ms"))
        .collect()
    ):
        expected = datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=ms)
        assert text == expected.isoformat(timespec="milliseconds").replace(
            "+00:00", "Z"
        )


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's a \\ ${env:HOME} %_ \n \\u0041 試"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
