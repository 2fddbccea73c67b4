"""Read folders of CSV logs into the log line format described in `sunwake.operators.cells`.

Spark's CSV reader applies one header to all files, skips blank lines and has no line numbers, so logs are
read as text. Small logs are read whole and need no shuffle. Large logs are read in parallel as input splits,
and their line numbers are derived from the line count of each split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwake.functions.sql import literal, named
from sunwake.layout import empty_dataframe
from sunwake.operators.cells import header_layout_sql, with_header
from sunwake.session import clone_session, get_task_count
from sunwake.sources.folders import Folder
from sunwake.sources.scratch import checkpoint_rows
from sunwake.sources.tables import CommitLog
from sunwake.sources.text_files import write_small_files

WHOLE_FILE_BYTES = 16 * 2**20
LINES_PER_PART = 4_096

# By default Spark counts every file as at least 4 MB, which creates far too many tasks for small logs.
OPEN_COST_CONF_KEY = "spark.sql.files.openCostInBytes"
OPEN_COST_BYTES = 4 * 2**10

# Lookup table stored alongside exported logs, mapping each file name's ``stem`` to its ``device_id``.
DEVICES_TABLE = "_export/devices"
# Extracts the ``file_id`` from the name of a restored log.
ARCHIVE_FILE_ID_SQL = "bigint(substr(log_name, length('log-') + 1))"

# A task stores its parsed lines in a single block, which is several times larger than the raw text.
_BYTES_PER_TASK = 16 * 2**20
# Assumed ratio of a log's uncompressed size to its compressed size.
_COMPRESSION_RATIO = 64
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst|zstd|lz4|snappy|deflate)$"
_FILE_STEM_PATTERN = r"[/=]([^/=.]+)\.\d+\.csv(/[^/]*)?$"
# Matches a part file restored from the archive, capturing the log name and the line number assigned to its header.
_PART_FILE_PATTERN = r"[/=](log--?\d+)\.from-(-?\d+)\.csv(/[^/]*)?$"
_LOG_NAME_SQL = (
    f"nvl(nullif(regexp_extract(path, {literal(_PART_FILE_PATTERN)}, 1), ''), path)"
)
_HEADER_LINE_NO_SQL = f"nvl(try_cast(regexp_extract(path, {literal(_PART_FILE_PATTERN)}, 2) AS bigint), 0)"

_FILE_METADATA_COLUMNS = (
    "_metadata.file_path AS path",
    "_metadata.file_modification_time AS modified_at",
)
_SPLIT_LINE_COLUMNS = (
    *_FILE_METADATA_COLUMNS,
    "_metadata.file_block_start AS split_start",
    "value",
)
_NUMBERED_LINE_COLUMNS = (
    "log_name",
    "header_no + position AS line_no",
    "line_text",
    "position = 0 AS is_header",
    "layout",
)


class LogFolder:
    """Reader for the logs at or below a path, or for the latest export if the path contains exports.

    The *manifest* has one row per log: ``log_name``, ``file_id``, ``device_id``, ``uploaded_at`` and, unless the
    ids are already in upload order, an ``upload_no`` sort key. The default manifest lists every file ordered by
    modification time and then path, with a hash of both as its id. All files in an export share one timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        manifest: DataFrame | None = None,
        device_id: str | None = None,
    ) -> None:
        self.spark = spark
        exports = CommitLog(spark, path)
        self._export = next(map(exports.path, reversed(exports.current())), None)
        self.folder = Folder(spark, self._export or path)
        self._manifest = manifest
        self._device_id = device_id

    def manifest(self, batch_df: DataFrame | None = None) -> DataFrame:
        """Return the manifest for the whole folder, or one that covers a micro-batch from `stream`."""
        if self._manifest is not None:
            return self._manifest
        if batch_df is None:
            listing_df = self.spark.read.load(
                self.folder.path, "binaryFile", recursiveFileLookup=True
            )
            batch_df = listing_df.selectExpr(*_FILE_METADATA_COLUMNS)
        if self._export:
            batch_df = batch_df.selectExpr(
                "path", f"timestamp_millis({self.folder.modified_ms()}L) AS modified_at"
            )
        files_df = (
            batch_df.select("modified_at", "path")
            .distinct()
            .sort("modified_at", "path")
            .selectExpr(
                "path AS log_name",
                "xxhash64(path, modified_at) AS file_id",
                "monotonically_increasing_id() AS upload_no",
                "modified_at AS uploaded_at",
            )
        )
        return self.with_devices(checkpoint_rows(files_df))

    def with_devices(self, rows: DataFrame) -> DataFrame:
        """Add ``device_id``, using the configured id or else looking up ``log_name`` in the export's devices table."""
        if self._device_id is not None or not self.folder.exists(DEVICES_TABLE):
            return rows.withColumn("device_id", F.lit(self._device_id).cast("string"))
        devices_df = self.spark.read.parquet(self.folder.child(DEVICES_TABLE))
        stems_df = rows.selectExpr(
            "*", f"regexp_extract(log_name, {literal(_FILE_STEM_PATTERN)}) AS stem"
        )
        return stems_df.join(devices_df, "stem", "left").drop("stem")

    def lines(self, columns: Sequence[str]) -> DataFrame:
        """Read the lines of all logs, each with its ``log_name`` and the header layout for ``columns``."""
        ratio_sql = f"if(_metadata.file_name RLIKE {literal(_COMPRESSED_SUFFIX_PATTERN)}, {_COMPRESSION_RATIO}, 1)"
        is_small = f"_metadata.file_size * {ratio_sql} <= {WHOLE_FILE_BYTES}"
        total_bytes = self.folder.size()
        lines_df = _parse_whole_file_lines(
            self._whole_files(is_small, total_bytes), columns
        )
        if total_bytes * _COMPRESSION_RATIO <= WHOLE_FILE_BYTES:
            return lines_df
        splits_df = self.spark.read.text(
            self.folder.path, lineSep="\n", recursiveFileLookup=True
        )
        return lines_df.unionByName(
            parse_split_lines(
                splits_df.where(f"NOT {is_small}").selectExpr(*_SPLIT_LINE_COLUMNS),
                columns,
            )
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the raw text of new logs. Use `parse_split_lines` to convert a micro-batch into log lines.

        Spark reads up to ``max_files`` per trigger, by modification time. An export is read as a single batch to
        keep its parts in order.
        """
        # By default Spark ignores files last modified more than a week before the newest one.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if max_files and not self._export:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.text(
            self.folder.path, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(*_SPLIT_LINE_COLUMNS)

    def _whole_files(self, condition: str, size: int) -> DataFrame:
        """Read one row per file, balancing bytes across tasks.

        Spark sorts files by size, so coalescing its many default partitions would put all the largest in one task.
        """
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, size // _BYTES_PER_TASK
        )
        scan_conf = {
            OPEN_COST_CONF_KEY: OPEN_COST_BYTES,
            "spark.sql.files.minPartitionNum": num_partitions,
        }
        raw_df = clone_session(self.spark, scan_conf).read.text(
            self.folder.path, wholetext=True, recursiveFileLookup=True
        )
        files_df = raw_df.where(condition).selectExpr(*_FILE_METADATA_COLUMNS, "value")
        # A union uses the session of its left side, so downstream steps run in the caller's session.
        return empty_dataframe(self.spark, files_df.schema).union(files_df)


def _parse_whole_file_lines(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    header_sql = r"substring_index(value, '\n', 1)"
    trimmed_text_sql = (
        r"if(endswith(value, '\n'), left(value, length(value) - 1), value)"
    )
    per_file_df = files.selectExpr(
        f"{_LOG_NAME_SQL} AS log_name",
        f"{_HEADER_LINE_NO_SQL} AS header_no",
        f"{header_layout_sql(header_sql, columns)} AS layout",
        "value",
    )
    explode_lines_sql = (
        rf"posexplode(split({trimmed_text_sql}, '\n')) AS (position, line_text)"
    )
    return per_file_df.selectExpr("* EXCEPT (value)", explode_lines_sql).selectExpr(
        *_NUMBERED_LINE_COLUMNS
    )


def parse_split_lines(splits_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the input splits of complete files into numbered log lines. Each split must still be in file order."""
    text_df = splits_df.selectExpr(
        "path",
        "split_start",
        "value AS line_text",
        "monotonically_increasing_id() AS tick",
    )
    # Counting and numbering both reuse this shuffle, so the files are opened only once.
    text_df = text_df.repartition("path", "split_start")
    file_window = "OVER (PARTITION BY path ORDER BY split_start)"
    split_offsets_df = (
        text_df.groupBy("path", "split_start")
        .agg(*named(lines="count(*)", opening="min_by(line_text, tick)"))
        .repartition(get_task_count(splits_df.sparkSession), "path")
        .selectExpr(
            "*",
            f"sum(lines) {file_window} - lines AS lines_before",
            f"first(opening) {file_window} AS header",
        )
        .selectExpr(
            "path",
            "split_start",
            "lines_before",
            f"{_LOG_NAME_SQL} AS log_name",
            f"{_HEADER_LINE_NO_SQL} AS header_no",
            f"{header_layout_sql('header', columns)} AS layout",
        )
    )
    return (
        text_df.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY path, split_start ORDER BY tick) AS place",
        )
        .join(split_offsets_df, ["path", "split_start"])
        .selectExpr("*", "lines_before + place - 1 AS position")
        .selectExpr(*_NUMBERED_LINE_COLUMNS)
    )


def restore_archive(archive: DataFrame, path: str) -> None:
    """Write a table of ``file_id``, ``line_no`` and ``line_text`` back out as CSV logs.

    A log that is very long, or has gaps in its line numbers, is split into several files. Each repeats the header
    and encodes its line offset in its name, so reading them back reproduces the archived line numbers.
    """
    lines_df = with_header(archive, "header").selectExpr(
        "*", f"(line_no - header_no) div {LINES_PER_PART} AS part"
    )
    part_window = "OVER (PARTITION BY file_id, part ORDER BY line_no)"
    needs_header = "opens AND line_no > header_no"
    output_df = (
        lines_df.selectExpr(
            "*", f"NOT lag(line_no) {part_window} <=> line_no - 1 AS opens"
        )
        .selectExpr(
            "*",
            f"max(if(opens, line_no - int({needs_header}), null)) {part_window} AS origin",
        )
        .selectExpr(
            "concat('log-', file_id, '.from-', origin, '.csv') AS file",
            "line_no",
            rf"concat_ws('\n', if({needs_header}, header, null), line_text) AS text",
        )
    )
    write_small_files(output_df, "line_no", path)


def build_archive_manifest(files: DataFrame) -> DataFrame:
    """Build the manifest for restored logs from the table of archived files."""
    return files.selectExpr("concat('log-', file_id) AS log_name", "*")
