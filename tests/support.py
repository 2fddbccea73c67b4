"""Helpers for building inputs and comparing results."""

import json
import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import astuple
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructType

from sunwake import Catalog, Signal
from sunwake.layout import PRESENT_COLUMN
from tests.awkward import TABLES

SMALL_CATALOG = Catalog(
    [
        Signal("speed", 4, "float", "mph", 0, 100, "Drive;Motor"),
        Signal("soc", 4, "float", "%", 20, 100, "Battery;Pack"),
        Signal("pack_voltage", 4, "float", "V", 77.5, 113.15, "Battery;Pack"),
        Signal("mainIO_temp", 4, "float", "degC", 0, 65, "Chassis"),
        Signal("fan_speed", 1, "uint8", "", 0, 6, "Battery;Pack"),
        Signal("bps_fault", 1, "bool", "", 0, 0, "Battery;Protection"),
        Signal("tstamp_unix", 8, "uint64", "ms", 0, 0, "Logger;Clock"),
    ]
)


def write_catalog(folder: Path) -> Path:
    path = folder / "catalog.json"
    path.write_text(
        json.dumps(
            {signal.name: astuple(signal)[1:] for signal in SMALL_CATALOG}, indent=1
        )
    )
    return path


def make_records_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame with the `SMALL_CATALOG` signals and one record per dict, received one second apart."""
    schema = StructType(
        [
            *StructType.fromDDL("seq long, device_id string, timestamp long"),
            *SMALL_CATALOG.fields,
        ]
    )
    if any(PRESENT_COLUMN in fields for fields in rows):
        schema.add(PRESENT_COLUMN, ArrayType(StringType()))
    records_df = spark.createDataFrame(
        [{"seq": seq, **fields} for seq, fields in enumerate(rows)], schema
    )
    return records_df.selectExpr("*", "timestamp_seconds(seq) AS received_at")


def list_files_recursively(folder: Path) -> set[Path]:
    return set(folder.rglob("*"))


def to_numpy_columns(df: DataFrame, *names: str) -> list[np.ndarray]:
    """Return the named columns as float64 arrays, with nulls converted to NaN."""
    return [
        column.to_numpy().astype(np.float64)
        for column in df.select(*names).toArrow().columns
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_readings_by_device(data_dir: str) -> dict[str, list[dict]]:
    """Return each device's history in time order, deduplicated by timestamp (keeping the highest id)."""
    history = sorted(
        read_table_rows(data_dir, "telemetry_history"),
        key=lambda row: (row["timestamp"], row["id"]),
    )
    rows_by_device = defaultdict(dict)
    for row in history:
        rows_by_device[row["device_id"]][row["timestamp"]] = row
    return {device: list(rows.values()) for device, rows in rows_by_device.items()}


def is_finite(*values: float | None) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert rows are equal, ignoring order. NaN equals NaN, and floats use a tolerance to allow for summation order."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert got == want or _values_match(
            got, want
        ), f"{got} != {want} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Like `assert_same_rows`, but also compare column names and types."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [_describe_field(field) for field in table.schema] == [
        _describe_field(field) for field in expected.schema
    ]
    assert_same_rows(table, expected)


def _describe_field(field: pa.Field) -> tuple[str, str]:
    return field.name, (
        f"list<{field.type.value_type}>"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(first: object, second: object) -> bool:
    if isinstance(first, list | tuple) and isinstance(second, list | tuple):
        return len(first) == len(second) and all(map(_values_match, first, second))
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(first) and math.isnan(second)
        )
    return first == second
