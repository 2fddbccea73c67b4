"""Status checks and previews for the latest-state and history tables."""

import logging
from collections.abc import Callable, Mapping

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sunwake.functions.sql import literal

logger = logging.getLogger(__name__)

_STATUS_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "row_count": pa.int64(),
        "column_count": pa.int32(),
        "last_update": pa.timestamp("us", "UTC"),
    }
)


def _write_time_column(table: DataFrame) -> str:
    return "updated_at" if "updated_at" in table.columns else "created_at"


def get_table_status(
    spark: SparkSession, table_loaders: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Return each table's row count, column count and last write time. Read failures are logged and yield nulls."""

    def read_status(name: str) -> dict:
        try:
            table = table_loaders[name]()
            row_count, last_update = table.selectExpr(
                "count(*)", f"unix_micros(max({_write_time_column(table)}))"
            ).first()
        except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
            logger.warning(
                "%s cannot be read: %s", name, " ".join(str(error).splitlines()[:2])
            )
            return {"table_name": name}
        return {
            "table_name": name,
            "row_count": row_count,
            "column_count": len(table.columns),
            "last_update": last_update,
        }

    return spark.createDataFrame(
        pa.Table.from_pylist(
            [read_status(name) for name in table_loaders], _STATUS_SCHEMA
        )
    )


def preview_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], num_rows: int = 1
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows from each table to confirm that it is readable.

    Rows are collected eagerly, which stops at the first file with rows. A lazy limit would open every file.
    """
    projections = [
        table.selectExpr(
            f"{literal(name)} AS table_name",
            "string(id) AS row_id",
            "timestamp",
            f"unix_micros({_write_time_column(table)}) AS written_at",
            "speed",
            "soc",
        )
        for name, table in tables.items()
    ]
    sample_rows = [row.asDict() for df in projections for row in df.take(num_rows)]
    preview_df = spark.createDataFrame(
        pa.Table.from_pylist(sample_rows, to_arrow_schema(projections[0].schema))
    )
    return preview_df.withColumn("written_at", F.timestamp_micros("written_at"))
