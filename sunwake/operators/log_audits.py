"""Audit reports for CSV logs: load outcomes, header mismatches and duplicate uploads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunwake.catalog import Catalog
from sunwake.functions.sql import literal, named
from sunwake.layout import HISTORY_SIGNALS, device_key
from sunwake.operators.cells import header_names_sql, extract_headers, log_columns
from sunwake.operators.measures import ROWS, Measure, with_group_totals
from sunwake.operators.series import POSITION_SCAN, Series
from sunwake.sources.scratch import checkpoint_rows

RECORD_COUNTS = {
    "total": "count(bad_cells)",
    "loaded": "count_if(bad_cells = 0)",
    "failed": "count_if(bad_cells > 0)",
}

_HISTORY_COLUMNS = ("timestamp", *HISTORY_SIGNALS)
_DIGEST_WORDS = 4
_WORD_DIGITS = 15


def summarize_file_outcomes(files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Add `RECORD_COUNTS` to each listed file, plus a ``found`` flag that is true if any of its lines were read."""
    counts = parsed_lines.groupBy("file_id").agg(*named(**RECORD_COUNTS))
    return files.join(counts, "file_id", "left").selectExpr(
        *files.columns,
        "total IS NOT NULL AS found",
        *(f"nvl({name}, 0) AS {name}" for name in RECORD_COUNTS),
    )


def load_report(files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Count files and records per device, plus a grand total row that is present even if there are no files."""
    outcomes = checkpoint_rows(
        summarize_file_outcomes(
            files.selectExpr("file_id", f"{device_key()} AS device_id"), parsed_lines
        )
    )
    aggregates = named(
        files="count(*)", **{name: f"nvl(sum({name}), 0)" for name in RECORD_COUNTS}
    )
    per_device = (
        outcomes.groupBy("device_id")
        .agg(*aggregates)
        .selectExpr("'device' AS scope", "*")
    )
    return per_device.unionByName(
        outcomes.agg(*aggregates).selectExpr("'all' AS scope", "'' AS device_id", "*")
    )


def audit_headers(archive: DataFrame, catalog: Catalog) -> DataFrame:
    """Compare each file's header with the catalog and with the columns stored in history."""
    signal_columns = literal([signal.column for signal in catalog])
    duplicate_names = "filter(names, (name, place) -> name = get(names, place - 1))"
    return (
        extract_headers(archive)
        .selectExpr("file_id", f"sort_array({header_names_sql('header')}) AS names")
        .selectExpr(
            "file_id",
            "size(names) AS column_count",
            "array_contains(names, 'timestamp') AS has_timestamp",
            f"size(array_except({signal_columns}, names)) AS missing_signals",
            f"array_except(names, {literal(log_columns(catalog))}) AS unknown_names",
            f"array_distinct({duplicate_names}) AS repeated_names",
            f"size(array_except(names, {literal(_HISTORY_COLUMNS)})) AS dropped_by_history",
        )
    )


def dropped_columns(lines: DataFrame, selected_columns: Sequence[str]) -> DataFrame:
    """List the columns in each header line that are dropped when only ``selected_columns`` are loaded."""
    dropped_names = f"array_except({header_names_sql('line_text')}, {literal(list(selected_columns))})"
    return lines.where("is_header").selectExpr(
        "file_id", "log_name", f"{dropped_names} AS dropped"
    )


def find_duplicate_files(files: DataFrame, archive: DataFrame) -> DataFrame:
    """Group the listed files by content, and map each to the first file in its group.

    A file's fingerprint is the XOR of 240 bits of the SHA-256 hash of each line and its position. It is
    aggregated line by line, so files are never reassembled and only digests are shuffled.
    """
    line_series = Series.measure(archive, ["file_id"], ["line_no"])
    digests = archive.selectExpr("file_id", "line_no", "sha2(line_text, 256) AS digest")
    fingerprint_words = ", ".join(
        f"bit_xor(bigint(conv(substr(digest, {index * _WORD_DIGITS + 1}, {_WORD_DIGITS}), 16, 10)))"
        for index in range(_DIGEST_WORDS)
    )
    fingerprints = (
        line_series.scan(digests, position=POSITION_SCAN)
        .selectExpr("file_id", "sha2(concat(digest, position), 256) AS digest")
        .groupBy("file_id")
        .agg(
            *named(
                line_count="count(*)",
                fingerprint=f"concat_ws(':', {fingerprint_words})",
            )
        )
        .join(files.selectExpr("file_id", f"{device_key()} AS device_id"), "file_id")
    )
    measures = {
        "copies": ROWS,
        "original": Measure("min", "struct(file_id, device_id)"),
    }
    return with_group_totals(
        checkpoint_rows(fingerprints), ["fingerprint"], ["file_id"], measures
    ).selectExpr(
        "file_id",
        "line_count",
        "original.file_id AS first_file_id",
        "copies",
        "device_id = original.device_id AS same_device",
    )
