"""The store: a folder containing the latest-state table, the history table, and their jobs' auxiliary tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sunwake.functions.times import MIN_DATE_MS, MAX_DATE_MS, utc_date
from sunwake.layout import (
    HISTORY_SCHEMA,
    conform_to_schema,
    empty_dataframe,
    signal_fields,
)
from sunwake.operators.history import assign_ids
from sunwake.sources.loads import LoadLog, LoadReport
from sunwake.sources.names import TableRegistry, resolve_table_path
from sunwake.sources.scratch import new_scratch_path
from sunwake.sources.tables import Commit, KeyedTable, Table

EVENT_DATE = "event_date"
DATE_SORT_COLUMNS = (EVENT_DATE, "device_id", "timestamp")

_REQUIRED_COLUMNS = [field.name for field in HISTORY_SCHEMA if not field.nullable]


class HistoryTable:
    """The history table, partitioned by the UTC date of ``timestamp``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark,
            path,
            partition_by=[EVENT_DATE],
            required=_REQUIRED_COLUMNS,
            sort_by=DATE_SORT_COLUMNS,
        )
        self.names, self.load_log = TableRegistry(self.table), LoadLog(self.table)

    def schema(self) -> StructType:
        """Return the stored schema without the partition column, or the default schema if the table does not exist."""
        table_schema = self.table.schema() if self.table.exists() else HISTORY_SCHEMA
        return StructType([field for field in table_schema if field.name != EVENT_DATE])

    def signals(self) -> list[StructField]:
        return signal_fields(self.schema())

    def last_id(self) -> int:
        """Return the largest stored id, or 0 if there is none. Reads commit metadata to avoid a table scan."""
        return self.table.notes().get("last_id", 0)

    def loads(self) -> list[LoadReport]:
        """Collect the counts of all loads, oldest first. For a long-running stream, use ``load_log.read()`` instead."""
        return [
            LoadReport(*row)
            for row in self.load_log.read()
            .sort("load_no")
            .select(*LoadReport._fields)
            .collect()
        ]

    def read(self, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
        """Read the rows with a timestamp in ``[start_ms, end_ms)``, pruning date partitions outside the range."""
        if not self.table.exists():
            return empty_dataframe(self.table.spark, HISTORY_SCHEMA)
        df = self.table.read()
        last_ms = None if end_ms is None else end_ms - 1
        bounds_have_date = [
            ms is not None and MIN_DATE_MS <= ms <= MAX_DATE_MS
            for ms in (start_ms, last_ms)
        ]
        null_date_clause = "" if all(bounds_have_date) else f" OR {EVENT_DATE} IS NULL"
        for ms, comparison, has_date in zip(
            (start_ms, last_ms), (">=", "<="), bounds_have_date
        ):
            if ms is not None:
                df = df.where(f"timestamp {comparison} {ms}")
            if has_date:
                df = df.where(
                    f"{EVENT_DATE} {comparison} {utc_date(f'{ms}L')}{null_date_clause}"
                )
        return df.drop(EVENT_DATE)

    def append(
        self,
        rows: DataFrame,
        order: Sequence[str],
        report: LoadReport,
        label: str | None = None,
    ) -> Commit:
        """Append a load's ``report.loaded`` rows, assigning sequential ids in ``order`` after the last stored id."""
        last_id = self.last_id()
        numbered_df = assign_ids(rows, order, last_id, row_count=report.loaded)
        output_df = partition_by_date(conform_to_schema(numbered_df, self.schema()))
        metadata = {
            "last_id": last_id + report.loaded,
            **self.load_log.entering(label, report),
        }
        return self.table.write(output_df, "append", label, lambda: metadata)

    def replace(self, rows: DataFrame) -> Commit:
        """Atomically overwrite the table with ``rows``, keeping their ids. Readers see the old data until it commits."""
        observation = Observation()

        def get_metadata() -> dict[str, Any]:
            return {"last_id": observation.get["last_id"] or 0}

        output_df = partition_by_date(rows).observe(
            observation, F.max("id").alias("last_id")
        )
        return self.table.write(output_df, "replace", notes=get_metadata)


def partition_by_date(rows: DataFrame) -> DataFrame:
    """Add the date partition column, then rebalance and sort the rows for writing.

    Rebalancing splits skewed dates across tasks and coalesces small ones. Sorting lets queries for one device
    or a short time range skip row groups.
    """
    dated_df = rows.selectExpr("*", f"{utc_date('timestamp')} AS {EVENT_DATE}")
    return dated_df.hint("rebalance", EVENT_DATE).sortWithinPartitions(
        *DATE_SORT_COLUMNS
    )


def read_matching_dates(
    table: Table, rows: DataFrame, max_days: int = 5_000, max_ranges: int = 64
) -> DataFrame:
    """Read the partitions of a `partition_by_date` table that could share a timestamp with ``rows``.

    For up to ``max_ranges`` distinct dates, the scan is also filtered to the timestamp range of ``rows`` on each date.
    For more than ``max_days`` distinct dates, the whole table is read.
    """
    grouped_by_day = rows.groupBy(F.expr(f"unix_date({utc_date('timestamp')})"))
    day_ranges = grouped_by_day.agg(F.min("timestamp"), F.max("timestamp")).take(
        max_days + 1
    )
    if len(day_ranges) > max_days:
        return table.read()
    dates_sql = ", ".join(
        [
            "null",
            *(
                f"date_from_unix_date({day})"
                for day, _, _ in day_ranges
                if day is not None
            ),
        ]
    )
    pruned_df = table.read().where(
        f"{EVENT_DATE} IS NULL OR {EVENT_DATE} IN ({dates_sql})"
    )
    range_filters = [
        f"timestamp >= {min_ms}L AND timestamp <= {max_ms}L"
        for _, min_ms, max_ms in day_ranges
        if min_ms is not None
    ]
    return (
        pruned_df.where(" OR ".join(range_filters) or "false")
        if len(range_filters) <= max_ranges
        else pruned_df
    )


class Store:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.latest = KeyedTable(spark, f"{self.path}/latest")
        self.latest_names, self.latest_load_log = TableRegistry(self.latest), LoadLog(
            self.latest
        )
        self.history = HistoryTable(spark, f"{self.path}/history")
        self.changes = self.table("changes")
        self.rejected_lines = self.table("rejected_lines")
        self.rejected_records = self.table("rejected_records")
        self.rejected_messages = self.table("rejected_messages")
        self.dropped_columns = self.table("dropped_columns")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store under the session's checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "Store":
        """Open a store by the catalog name of its latest-state or history table, so that writers need no path."""
        return cls(spark, resolve_table_path(spark, name).rpartition("/")[0])

    def publishes(self) -> bool:
        """Return whether writes to the latest-state table are also published to the ``changes`` table."""
        return self.changes.exists()

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        return Table(self.spark, f"{self.path}/{name}", partition_by)
