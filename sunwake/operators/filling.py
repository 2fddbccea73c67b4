"""Forward fill for wide rows.

A window function evaluates a running aggregate per column and row, and the join needed for a sliced key doubles the
column count. Instead, Spark partitions and sorts the rows, and each task fills whole columns of Arrow batches.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from sunwake.functions.sql import MIN_BIGINT
from sunwake.kernels.filling import (
    GROUP_START_COLUMN,
    SLOTS_COLUMN,
    filled_rows,
    group_summaries,
)
from sunwake.operators.series import SLICE_COLUMN, Series


def fill_forward(
    initial_state: DataFrame, df: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill ``columns`` with the last supplied value, starting from each key's row in ``initial_state``.

    A row supplies the columns whose indices are in its `SLOTS_COLUMN`, even if they are null. Without that list, it
    supplies its non-null columns. Adds `GROUP_START_COLUMN`, which is true for the first row of a key that is missing
    from ``initial_state``.
    """
    timeline = df.unionByName(
        _order_full_rows_first(initial_state, series), allowMissingColumns=True
    )
    filled = series.scan(
        timeline, **{GROUP_START_COLUMN: partial(_fill_across_slices, columns=columns)}
    )
    return filled.where(f"{series.order[0]} > {MIN_BIGINT}").drop(SLICE_COLUMN)


def _fill_across_slices(
    series: Series, timeline: DataFrame, output_column: str, columns: Sequence[str]
) -> DataFrame:
    if series.cuts:
        timeline = timeline.unionByName(
            _order_full_rows_first(
                _compute_slice_starts(timeline, series, columns), series
            )
        )
    return _fill_partitions(
        timeline, series.partition, series.order, columns
    ).withColumnRenamed(GROUP_START_COLUMN, output_column)


def _order_full_rows_first(df: DataFrame, series: Series) -> DataFrame:
    """Give full state rows the minimum sort key, so that they sort before all other rows."""
    return df.withColumns(
        {
            **dict.fromkeys(series.order, F.expr(MIN_BIGINT)),
            SLOTS_COLUMN: F.lit(None).cast("array<int>"),
        }
    )


def _compute_slice_starts(
    timeline: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Compute the state carried over from earlier slices, for every slice of a sliced key except the first."""
    sliced_df = series.cut_rows(timeline)
    slice_summaries = _map_sorted_partitions(
        group_summaries,
        sliced_df,
        series.partition,
        series.order,
        columns,
        sliced_df.schema,
    )
    next_slice = F.expr(
        f"lead({SLICE_COLUMN}) OVER (PARTITION BY {', '.join(series.group)} ORDER BY {SLICE_COLUMN})"
    )
    carryover = slice_summaries.withColumn(SLICE_COLUMN, next_slice).where(
        f"{SLICE_COLUMN} IS NOT NULL"
    )
    return _fill_partitions(carryover, series.group, [SLICE_COLUMN], columns).drop(
        GROUP_START_COLUMN
    )


def _fill_partitions(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    schema = StructType(
        [
            *(field for field in df.schema if field.name != SLOTS_COLUMN),
            StructField(GROUP_START_COLUMN, BooleanType()),
        ]
    )
    return _map_sorted_partitions(filled_rows, df, key, order_by, columns, schema)


def _map_sorted_partitions(
    kernel: Callable,
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    output_schema: StructType,
) -> DataFrame:
    sorted_df = df.repartition(*key).sortWithinPartitions(*key, *order_by)
    return sorted_df.mapInArrow(
        partial(kernel, key=key, columns=columns), output_schema.toNullable()
    )
