"""Export records as CSV logs or JSON requests, and generate test logs.

An export atomically overwrites the previous one: once the new version is committed, readers see only that version,
and a failed export changes nothing. Previous versions are retained in ``_superseded``, which Spark ignores.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sunwake.catalog import Catalog
from sunwake.functions.sql import quoted
from sunwake.layout import REQUIRED_TIMESTAMP_FIELD
from sunwake.operators.cells import log_columns
from sunwake.operators.conform import LogFormat
from sunwake.operators.encoding import (
    csv_line_sql,
    encode_json_payloads,
    measure_precision_loss,
)
from sunwake.operators.readings import series_by_arrival, select_keyed
from sunwake.operators.series import SLICE_COLUMN
from sunwake.operators.synthetic import DEFAULT_RECORD_COUNT, generate_records
from sunwake.session import get_task_count
from sunwake.sources.logs import DEVICES_TABLE, LogFolder
from sunwake.sources.tables import CommitLog, CommitMetadata
from sunwake.sources.text_files import write_files

# Each task runs codegen for the full line expression, so it needs many lines to amortize the cost.
_MIN_LINES_PER_TASK = 10_000

# Device ids can be long, non-ASCII, or differ only in case, so file names combine a readable prefix with a hash.
_FILE_STEM_EXPR = "concat('log_', regexp_replace(left(device_id, 40), '[^A-Za-z0-9-]', '_'), '_', md5(device_id))"


def export_csv(
    records: DataFrame,
    catalog: Catalog,
    path: str,
    decimals: Mapping[str, int] | None = None,
) -> None:
    """Write each device's records to CSV logs in ``seq`` order, using the catalog's signal names in the header."""
    write_logs(log_lines(records, catalog, decimals), catalog, path)


def log_lines(
    records: DataFrame, catalog: Catalog, decimals: Mapping[str, int] | None = None
) -> DataFrame:
    """Return each record's ``seq``, ``device_id``, ``text`` and ``file``, with each file's lines in one partition.

    A high-volume device is split across several files, whose names sort in record order.
    """
    columns = log_columns(catalog)
    row_count = records.count()
    series = series_by_arrival(records, row_count)
    num_tasks = get_task_count(
        records.sparkSession, at_most=row_count // _MIN_LINES_PER_TASK
    )
    input_columns = {column.lower() for column in records.columns}
    sliced_df = series.sliced(
        select_keyed(
            records, *(quoted(column) for column in columns if column in input_columns)
        )
    )
    part_number = f"greatest({SLICE_COLUMN}, 0)" if series.cuts else "0"
    return sliced_df.repartition(num_tasks, *series.partition).selectExpr(
        "seq",
        "device_id",
        f"{csv_line_sql(sliced_df, columns, decimals)} AS text",
        f"concat({_FILE_STEM_EXPR}, '.', lpad({part_number}, 5, '0'), '.csv') AS file",
    )


def write_logs(lines: DataFrame, catalog: Catalog, path: str) -> None:
    """Write the output of `log_lines`, along with the file-to-device lookup table used by uploads."""

    def write(folder: str) -> None:
        write_files(
            lines,
            "seq",
            folder,
            header=",".join(["timestamp", *(signal.name for signal in catalog)]),
        )
        devices_df = (
            lines.select("device_id")
            .distinct()
            .selectExpr(f"{_FILE_STEM_EXPR} AS stem", "device_id")
        )
        devices_df.write.parquet(f"{folder}/{DEVICES_TABLE}")

    _overwrite(lines.sparkSession, path, write)


def export_json(
    records: DataFrame, catalog: Catalog, path: str, compression: str | None = None
) -> None:
    """Write each record as a JSON upsert request, one per line.

    Field names repeat on every line, so a ``compression`` codec such as ``gzip`` greatly reduces the output size.
    """
    write_payloads(encode_json_payloads(records, catalog), path, compression)


def write_payloads(
    payloads: DataFrame, path: str, compression: str | None = None
) -> None:
    _overwrite(
        payloads.sparkSession,
        path,
        partial(payloads.select("payload").write.text, compression=compression),
    )


def _overwrite(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    def write_without_metadata(folder: str) -> CommitMetadata:
        write(folder)
        return {}

    CommitLog(spark, path, grace_seconds=0).publish(write_without_metadata, "replace")


def generate_logs(
    fleet: DataFrame,
    catalog: Catalog,
    path: str,
    start_ms: int,
    records: int = DEFAULT_RECORD_COUNT,
    seed: int = 0,
) -> DataFrame:
    """Export synthetic logs for a fleet using `generate_records`, and return the typed records read back from them.

    Evaluating the result fails if an upload would reject any of the records.
    """
    generated_df = generate_records(fleet, catalog, start_ms, records, seed)
    export_csv(generated_df.withColumnRenamed("position", "seq"), catalog, path)
    logs = LogFolder(fleet.sparkSession, path)
    log_format = LogFormat([REQUIRED_TIMESTAMP_FIELD, *catalog.fields])
    validation_expr = "if(bad_cells = 0, log_name, raise_error(concat('a bad record in ', log_name))) AS log_name"
    typed_df = log_format.typed(
        log_format.parse(logs.lines(log_format.columns)), validation_expr
    )
    return logs.with_devices(typed_df).drop("log_name")


def csv_precision_loss(records: DataFrame, catalog: Catalog, path: str) -> DataFrame:
    """Round-trip the float signals through CSV in a new folder and return the `measure_precision_loss` report."""
    schema = StructType(
        [records.schema["seq"], *(signal.field for signal in catalog.analogue)]
    )
    records.selectExpr(csv_line_sql(records, schema.names)).write.text(path)
    return measure_precision_loss(
        records, records.sparkSession.read.csv(path, schema), catalog.analogue
    )
