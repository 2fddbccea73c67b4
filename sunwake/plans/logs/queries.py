"""Queries that read, validate and upload the dataset's archived logs, ``log_files`` and ``log_lines``."""

from pyspark.sql import DataFrame, SparkSession

from sunwake.jobs.upload import load_history, split_records, upload
from sunwake.layout import (
    HISTORY_SCHEMA,
    REQUIRED_TIMESTAMP_FIELD,
    TIMESTAMP_FIELD,
    pack_signals,
    signal_fields,
)
from sunwake.operators import log_audits
from sunwake.operators.cells import (
    parse_archived_lines,
    log_columns,
    parse_numbers,
    parse_text_records,
)
from sunwake.operators.conform import LogFormat
from sunwake.session import run_concurrently
from sunwake.sources.dataset import (
    read_catalog,
    read_history,
    read_repartitioned,
    read_table,
)
from sunwake.sources.logs import (
    ARCHIVE_FILE_ID_SQL,
    LogFolder,
    build_archive_manifest,
    restore_archive,
)
from sunwake.sources.scratch import new_scratch_path
from sunwake.sources.store import Store


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all log records as strings, with their cells in catalog order."""
    catalog = read_catalog(spark, data_dir)
    columns = log_columns(catalog)
    return parse_text_records(
        _restore_log_folder(spark, data_dir).lines(columns), columns
    ).selectExpr(
        f"{ARCHIVE_FILE_ID_SQL} AS file_id",
        "line_no",
        "header_cells",
        "line_cells",
        "timestamp",
        f"slice(cells, 2, {len(catalog)}) AS signal_cells",
    )


def parse_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric prefix of each cell, keeping the raw text of cells that have none."""
    return parse_numbers(_read_archived_lines(spark, data_dir, []))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record to the catalog's types. Invalid cells are set to null and counted; no record is dropped."""
    log_format = LogFormat([TIMESTAMP_FIELD, *read_catalog(spark, data_dir).fields])
    parsed_df = log_format.parse(
        _read_archived_lines(spark, data_dir, log_format.columns)
    )
    passthrough_cols = ("file_id", "line_no", "bad_cells")
    return pack_signals(
        log_format.typed(parsed_df, *passthrough_cols), *passthrough_cols, "timestamp"
    )


def reject_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected records to separate tables, and return each invalid cell with its rejection reason."""
    catalog = read_catalog(spark, data_dir)
    store = Store.scratch(spark)
    lines = _read_archived_lines(spark, data_dir, log_columns(catalog))
    split_records(lines, catalog, store.table("accepted_lines"), store.rejected_lines)
    return store.rejected_lines.read().selectExpr(
        "file_id", "line_no", "inline(faults)"
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that a history load would accept and reject, per device and in total."""
    log_format = LogFormat([REQUIRED_TIMESTAMP_FIELD, *signal_fields(HISTORY_SCHEMA)])
    parsed_df = log_format.parse(
        _read_archived_lines(spark, data_dir, log_format.columns)
    )
    return log_audits.load_report(read_table(spark, data_dir, "log_files"), parsed_df)


def log_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unknown, duplicate, missing and dropped columns in each log's header."""
    return log_audits.audit_headers(
        read_table(spark, data_dir, "log_lines"), read_catalog(spark, data_dir)
    )


def duplicate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each log to the first log with identical content; loading both would duplicate their history rows."""
    log_files, log_lines = (
        read_table(spark, data_dir, name) for name in ("log_files", "log_lines")
    )
    return log_audits.find_duplicate_files(log_files, log_lines)


def batch_upload_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all log files to the history table and return its contents."""
    store = Store.scratch(spark)
    history_df = read_history(spark, data_dir)
    log_folder, _ = run_concurrently(
        spark,
        lambda: _restore_log_folder(spark, data_dir),
        lambda: store.history.replace(history_df),
    )
    load_history(log_folder, store)
    return store.history.read()


def upload_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload each log file to the target table for its mode, and report the outcome per file."""
    outcomes = upload(
        _restore_log_folder(spark, data_dir),
        Store.scratch(spark),
        catalog=read_catalog(spark, data_dir),
    )
    return outcomes.drop("log_name")


def _read_archived_lines(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    return parse_archived_lines(
        read_repartitioned(spark, data_dir, "log_lines"), columns
    )


def _restore_log_folder(spark: SparkSession, data_dir: str) -> LogFolder:
    """Restore the archived logs as CSV files in a scratch directory."""
    path = new_scratch_path(spark, "logs")
    restore_archive(read_table(spark, data_dir, "log_lines"), path)
    return LogFolder(
        spark, path, build_archive_manifest(read_table(spark, data_dir, "log_files"))
    )
