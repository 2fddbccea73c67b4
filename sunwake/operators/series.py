"""Skew-resistant window calculations per key.

A window partitioned by device sends all rows of a hot key to one task. A `Series` samples the table, splits
each hot key into slices of consecutive rows, and runs the window per slice. Values needed across slices are
aggregated to one row per slice and joined back, so the result is identical to that of a plain window. Sampling
affects only the slice boundaries. Other keys are not split, and if there are no hot keys, only the plain
window runs.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwake.functions.sql import bind, literal, named, quoted
from sunwake.session import get_task_count
from sunwake.sources.scratch import checkpoint_rows

HOT_KEY_ROWS_SETTING = "spark.sunwake.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
MAX_SLICES = 16_384
SLICE_COLUMN = "_slice"

PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

_SAMPLES_PER_SLICE = 20
_SLICES_PER_PARTITION = 4
_LARGE_SLICE_ROWS = 2_000_000


@dataclass(frozen=True)
class Scan:
    """A window calculation over ``value``, defined by SQL templates.

    ``window`` is evaluated over ``frame`` within each slice, then over the per-slice ``summary`` aggregates to
    get the carry-over from other slices. ``merge`` combines the two results.
    """

    value: str
    window: str
    frame: str
    summary: str
    merge: str = "coalesce({local}, {carried})"

    @property
    def slice_frame(self) -> str:
        """The window frame across slices. Cumulative frames exclude the current slice, which also has later rows."""
        return PRECEDING_FRAME if self.frame == CUMULATIVE_FRAME else self.frame


# A scan over entire rows that are too wide for a window. Takes the series, its sliced DataFrame and a column name.
WideScan = Callable[["Series", DataFrame, str], DataFrame]

_LAST_NON_NULL_SQL = "max_by({value}, if(({value}) IS NULL, null, {order}))"
_FIRST_NON_NULL_SQL = "min_by({value}, if(({value}) IS NULL, null, {order}))"


def previous(value: str) -> Scan:
    """Build a scan for the last non-null value before the current row."""
    return Scan(value, "last({value}, true)", PRECEDING_FRAME, _LAST_NON_NULL_SQL)


def latest(value: str) -> Scan:
    """Build a scan for the last non-null value up to and including the current row (forward fill)."""
    return Scan(value, "last({value}, true)", CUMULATIVE_FRAME, _LAST_NON_NULL_SQL)


def following(value: str) -> Scan:
    """Build a scan for the first non-null value after the current row."""
    return Scan(value, "lead({value}) IGNORE NULLS", "", _FIRST_NON_NULL_SQL)


def sum_before(value: str) -> Scan:
    """Build a scan for the sum of all preceding rows, or 0 if there are none."""
    return Scan(
        value,
        "sum({value})",
        PRECEDING_FRAME,
        "sum({value})",
        "nvl({local}, 0) + nvl({carried}, 0)",
    )


def max_before(value: str) -> Scan:
    return Scan(
        value,
        "max({value})",
        PRECEDING_FRAME,
        "max({value})",
        "greatest({local}, {carried})",
    )


def total(value: str) -> Scan:
    """Build a scan for the sum of all rows with the same key."""
    return Scan(
        value,
        "sum({value})",
        FULL_PARTITION_FRAME,
        "sum({value})",
        "coalesce({carried}, {local})",
    )


POSITION_SCAN = sum_before("1")


def _target_slice_rows(spark: SparkSession, row_count: int) -> int:
    """Return the target rows per slice: a fraction of an average shuffle partition, so slices distribute evenly."""
    num_partitions = max(
        get_task_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_slices = max(
        _SLICES_PER_PARTITION * num_partitions, row_count // _LARGE_SLICE_ROWS
    )
    return math.ceil(row_count / min(num_slices, MAX_SLICES))


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``key`` and ordered, without ties, by the non-null integer columns in ``order``.

    ``cuts`` holds up to `MAX_SLICES` slice boundaries, each a key hash followed by the order column values.
    They are valid for any table with these columns, so one `measure` call can be reused across pipeline steps.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...] = ()
    subkey: tuple[str, ...] = ()
    is_staged: bool = False

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        *,
        row_count: int | None = None,
        min_rows: int = DEFAULT_HOT_KEY_ROWS,
    ) -> "Series":
        """Choose slice boundaries from a bounded sample, reading only the key and order columns.

        A key is split if its row count exceeds both the average shuffle partition size and ``min_rows``.
        """
        series = cls(tuple(key), tuple(order))
        row_count = rows.count() if row_count is None else row_count
        min_rows = int(rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(min_rows)))
        if row_count <= 2 * min_rows:
            return series
        slice_rows = max(
            _target_slice_rows(rows.sparkSession, row_count),
            min_rows // _SLICES_PER_PARTITION,
        )
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        sample_df = rows.selectExpr(series._key_hash, *order).sample(
            stride / slice_rows, seed=0
        )
        sample = sorted(tuple(sort_key) for sort_key in sample_df.dropna().collect())
        key_counts = Counter(sort_key[0] for sort_key in sample)
        hot_key_threshold = stride * max(_SLICES_PER_PARTITION, min_rows / slice_rows)
        boundaries = [
            sort_key
            for sort_key in sample[stride::stride]
            if key_counts[sort_key[0]] > hot_key_threshold
        ]
        return replace(series, cuts=tuple(dict.fromkeys(boundaries))[:MAX_SLICES])

    def per(self, *subkey: str) -> "Series":
        """Return a copy with the same slice boundaries that is also partitioned by the ``subkey`` columns."""
        return replace(self, subkey=subkey)

    @property
    def group(self) -> list[str]:
        """The columns that identify a complete series."""
        return [*self.key, *self.subkey]

    @property
    def partition(self) -> list[str]:
        """The columns that identify a slice. Keep them between steps to avoid another shuffle."""
        return [*self.group, SLICE_COLUMN] if self.cuts else self.group

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the slice index: the number of boundaries at or before the row (binary search), or -1 for unsplit keys."""
        if not self.cuts or SLICE_COLUMN in rows.columns:
            return rows
        comparison = "true"
        for column, values in reversed(
            list(zip(["key_hash", *self.order], zip(*self.cuts)))
        ):
            boundary = (
                f"get(from_json('{[0, *values]}', 'array<bigint>'), passed | step)"
            )
            comparison = (
                f"if({boundary} = {column}, {comparison}, {boundary} < {column})"
            )
        steps = literal(
            [2**bit for bit in reversed(range(len(self.cuts).bit_length()))]
        )
        binary_search = f"aggregate({steps}, 0, (passed, step) -> if({comparison}, passed | step, passed))"
        slice_index = f"if({self._is_cut}, {bind('key_hash', self._key_hash, binary_search)}, null)"
        return rows.selectExpr("*", f"coalesce({slice_index}, -1) AS {SLICE_COLUMN}")

    def staged(self, rows: DataFrame) -> tuple["Series", DataFrame]:
        """Eagerly checkpoint the hot-key rows. Return the updated series and a DataFrame of all rows.

        Each scan rereads the hot-key rows for its summaries, so call this before chaining scans over rows that are
        expensive to compute. Other rows stay lazy, and their constant slice index prunes them from the summaries.
        """
        if not self.cuts:
            return self, rows
        unsplit_df = rows.where(f"NOT {self._is_cut}").withColumn(
            SLICE_COLUMN, F.lit(-1)
        )
        return replace(self, is_staged=True), unsplit_df.unionByName(
            checkpoint_rows(self.cut_rows(rows))
        )

    def over(self, frame: str = "") -> str:
        """Return the OVER clause for a window within one slice."""
        return _window_sql(self.partition, self.order, frame)

    def scan(self, rows: DataFrame, /, **scans: Scan | WideScan) -> DataFrame:
        """Add one column per scan."""
        rows, window_scans = self.sliced(rows), {}
        for name, scan in scans.items():
            if isinstance(scan, Scan):
                window_scans[name] = scan
            else:
                rows = scan(self, rows, name)
        return self._windowed(rows, window_scans) if window_scans else rows

    def _windowed(self, rows: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        passthrough_columns = [
            quoted(column) for column in rows.columns if column not in scans
        ]
        local_exprs = [
            f"{scan.window.format(value=scan.value)} {self.over(scan.frame)} AS _local{index}"
            for index, scan in enumerate(scans.values())
        ]
        result = rows.selectExpr(*passthrough_columns, *local_exprs)
        if self.cuts:
            result = self.join_slices(result, self._carried(rows, list(scans.values())))
        merged_exprs = [
            scan.merge.format(
                local=f"_local{index}",
                carried=f"_carried{index}" if self.cuts else "null",
            )
            + f" AS {quoted(name)}"
            for index, (name, scan) in enumerate(scans.items())
        ]
        return result.selectExpr(*passthrough_columns, *merged_exprs)

    def neighbourhoods(self, rows: DataFrame, value: str, radius: int) -> DataFrame:
        """Collect ``value`` over a centred window into ``around``, keeping rows with ``radius`` rows on each side.

        Rows near a slice boundary are handled by a second window over only the edge rows.
        """
        rows = self.sliced(rows)
        collect_template = f"collect_list({value}) {{}} AS around"
        frame = f"ROWS BETWEEN {radius} PRECEDING AND {radius} FOLLOWING"
        is_complete = f"size(around) = {2 * radius + 1}"
        interior_df = rows.selectExpr(
            "*", collect_template.format(self.over(frame))
        ).where(is_complete)
        if not self.cuts:
            return interior_df
        row_number = f"row_number() {self.over()}"
        margin = f"least({row_number} - 1, count(*) {self.over(FULL_PARTITION_FRAME)} - {row_number}) AS _margin"
        edge_df = (
            self.cut_rows(rows).selectExpr("*", margin).where(f"_margin < {2 * radius}")
        )
        edge_df = edge_df.selectExpr(
            "*", collect_template.format(_window_sql(self.group, self.order, frame))
        )
        return interior_df.unionByName(
            edge_df.where(f"_margin < {radius} AND {is_complete}").drop("_margin")
        )

    def cut_rows(self, rows: DataFrame) -> DataFrame:
        """Return only the hot-key rows, with their slice index."""
        return self.sliced(rows).where(
            f"{SLICE_COLUMN} >= 0" if self.is_staged else self._is_cut
        )

    def join_slices(self, rows: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Left join one row per slice. Without a subkey, `MAX_SLICES` bounds the right side, so it is broadcast."""
        return rows.join(
            per_slice_df if self.subkey else F.broadcast(per_slice_df),
            self.partition,
            "left",
        )

    def _carried(self, rows: DataFrame, scans: Sequence[Scan]) -> DataFrame:
        order = (
            self.order[0]
            if len(self.order) == 1
            else f"struct({', '.join(self.order)})"
        )
        summaries = {
            f"_summary{index}": scan.summary.format(value=scan.value, order=order)
            for index, scan in enumerate(scans)
        }
        carry_exprs = [
            f"{scan.window.format(value=summary)} {_window_sql(self.group, [SLICE_COLUMN], scan.slice_frame)} "
            f"AS _carried{index}"
            for index, (summary, scan) in enumerate(zip(summaries, scans))
        ]
        per_slice_df = (
            self.cut_rows(rows).groupBy(*self.partition).agg(*named(**summaries))
        )
        return per_slice_df.selectExpr(*self.partition, *carry_exprs)

    @property
    def _key_hash(self) -> str:
        return f"xxhash64({', '.join(self.key)})" if self.key else "0L"

    @property
    def _is_cut(self) -> str:
        return f"{self._key_hash} IN ({', '.join(sorted({f'{boundary[0]}L' for boundary in self.cuts}))})"


def _window_sql(partition: Sequence[str], order: Sequence[str], frame: str) -> str:
    partition_by = f"PARTITION BY {', '.join(partition)} " if partition else ""
    return f"OVER ({partition_by}ORDER BY {', '.join(order)} {frame})"
