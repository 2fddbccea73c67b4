"""Aggregates that support partial aggregation and merging."""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame

from sunwake.functions.sql import finite_or_null, named

AggregateFunction = Literal["count", "sum", "min", "max"]

_MERGE_FUNCTIONS = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}
_NUM_SALTS = 1_024


class Measure(NamedTuple):
    function: AggregateFunction
    value: str

    @classmethod
    def of_finite(cls, function: AggregateFunction, column: str) -> "Measure":
        return cls(function, finite_or_null(column))

    @property
    def sql(self) -> str:
        return f"{self.function}({self.value})"

    def where(self, condition: str) -> "Measure":
        return Measure(self.function, f"if({condition}, {self.value}, null)")

    def merge(self, partial_column: str) -> str:
        """Return the SQL aggregate that merges a column of partial results."""
        return f"{_MERGE_FUNCTIONS[self.function]}({partial_column})"

    def combine(self, left: str, right: str) -> str:
        """Return a SQL expression that combines two partial results, either of which may be null."""
        if self.function == "min":
            return f"least({left}, {right})"
        if self.function == "max":
            return f"greatest({left}, {right})"
        return f"coalesce({left} + {right}, {left}, {right})"


ROWS = Measure("count", "1")


def build_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Build the aggregate columns that compute the measures from input rows."""
    return named(**{name: measure.sql for name, measure in measures.items()})


def build_merge_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Build the aggregate columns that merge partial results stored under the measures' names."""
    return named(**{name: measure.merge(name) for name, measure in measures.items()})


def mean_measures(column: str) -> dict[str, Measure]:
    """Return the sum and count measures that `mean` needs to average a column's finite values."""
    return {
        f"{column}_sum": Measure.of_finite("sum", column),
        f"{column}_count": Measure.of_finite("count", column),
    }


def mean(column: str) -> str:
    return f"try_divide({column}_sum, {column}_count) AS mean_{column}"


def with_group_totals(
    df: DataFrame,
    group_by: Sequence[str],
    salt_columns: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add group-level measures to every row without shuffling a large group into a single partition.

    Groups are salted with a hash of ``salt_columns``. Only a group's per-salt subtotals are merged in one task.
    """
    salted = df.selectExpr(
        "*", f"pmod(xxhash64({', '.join(salt_columns)}), {_NUM_SALTS}) AS _salt"
    )
    subtotals = salted.groupBy(*group_by, "_salt").agg(*build_aggregates(measures))
    group_window = f"OVER (PARTITION BY {', '.join(group_by)})"
    totals = subtotals.selectExpr(
        *group_by,
        "_salt",
        *(
            f"{measure.merge(name)} {group_window} AS {name}"
            for name, measure in measures.items()
        ),
    )
    return salted.join(totals, [*group_by, "_salt"]).drop("_salt")
