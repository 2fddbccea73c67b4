"""Table schemas and conventions shared by all jobs.

*Records* are the input from senders: ``seq`` (arrival order), ``device_id``, ``timestamp`` (event time in epoch
milliseconds), ``received_at``, any subset of the signals and, optionally, `PRESENT_COLUMN`. The *latest state* has
one row per device. *History* has one row per loaded record. A *reading* is a (device, timestamp) pair.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sunwake.catalog import METADATA_COLUMNS, CHANGE_COLUMNS, Catalog
from sunwake.functions.sql import array, quoted

# Device key used when the sender provides no id.
DEFAULT_DEVICE = "latest"

# Optional column listing the fields (``timestamp`` and signals) that a record updates in the latest state.
# A listed null clears the stored value, and an unlisted value is ignored. Without a list, a record updates
# only its non-null fields.
PRESENT_COLUMN = "_present"

# Signals stored in the history table unless its schema is widened.
HISTORY_SIGNALS = (
    "speed",
    "soc",
    "pack_voltage",
    "pack_current",
    "pack_power",
    "motor_power",
    "lat",
    "lon",
    "elev",
)

CELL_VOLTAGES = tuple(f"cell_group{number}_voltage" for number in range(1, 32))

# An interval between readings longer than this is a logging gap and is excluded from integration.
LOGGING_GAP_MS = 10_000
# A pause longer than this ends a drive.
DRIVE_PAUSE_MS = 300_000

# Leading columns of the latest state table, before the signal columns.
STATE_COLUMNS = ("id", "timestamp", "updated_at")

TIMESTAMP_FIELD = StructField("timestamp", LongType())
REQUIRED_TIMESTAMP_FIELD = StructField("timestamp", LongType(), nullable=False)
UPDATED_AT_FIELD = StructField("updated_at", TimestampType())

CHANGE_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type in CHANGE_COLUMNS.items()]
)
# Sort key for a device's changes. For a log, ``seq`` is its position in the batch; other changes have no ``line_no``.
CHANGE_ORDER = ("write_no", "seq", "line_no")

HISTORY_SCHEMA = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("device_id", StringType(), nullable=False),
        REQUIRED_TIMESTAMP_FIELD,
        StructField("created_at", TimestampType()),
        *(StructField(name, FloatType()) for name in HISTORY_SIGNALS),
    ]
)


def latest_schema(catalog: Catalog) -> StructType:
    key_field = StructField("id", StringType(), nullable=False)
    return StructType([key_field, TIMESTAMP_FIELD, UPDATED_AT_FIELD, *catalog.fields])


def device_key(column: str = "device_id") -> str:
    return f"coalesce({column}, '{DEFAULT_DEVICE}')"


def signal_fields(fields: Iterable[StructField]) -> list[StructField]:
    """Return the signal fields of a record, state or history schema."""
    return [field for field in fields if field.name not in METADATA_COLUMNS]


def drop_unknown_signals(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Drop the signal columns that are not in the catalog."""
    known_columns = {signal.column for signal in catalog}
    return records.drop(
        *(
            field.name
            for field in signal_fields(records.schema)
            if field.name.lower() not in known_columns
        )
    )


def pack_signals(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Select ``keep_columns`` and pack all other signals into float, boolean and integer arrays, in column order."""
    signals = [
        field for field in signal_fields(df.schema) if field.name not in keep_columns
    ]

    def build_array_expr(data_type: type, element_type: str) -> str:
        values = array(
            quoted(field.name)
            for field in signals
            if isinstance(field.dataType, data_type)
        )
        return f"cast({values} AS array<{element_type}>)"

    return df.selectExpr(
        *keep_columns,
        f"{build_array_expr(FloatType, 'float')} AS float_signals",
        f"{build_array_expr(BooleanType, 'boolean')} AS bool_signals",
        f"{build_array_expr(IntegralType, 'bigint')} AS int_signals",
    )


def conform_to_schema(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Select and cast exactly the given fields, matching names case-insensitively. Missing columns become null."""
    existing_columns = {column.lower() for column in df.columns}

    def build_cast_expr(field: StructField) -> str:
        value = quoted(field.name) if field.name.lower() in existing_columns else "null"
        return (
            f"cast({value} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )

    return df.selectExpr(*map(build_cast_expr, fields))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return conform_to_schema(spark.range(1).drop("id"), fields).limit(0)
