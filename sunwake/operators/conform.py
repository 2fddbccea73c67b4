"""Casting the cells of log lines to a schema, and separating valid from invalid records.

Cells are parsed and validated in Arrow batches, because Spark would interpret a lambda for each cell. This keeps the
query plan small regardless of the number of signals, and jobs that only count or aggregate never build the wide row.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from sunwake.functions.parsing import (
    PARSABLE_CELL_PATTERN,
    integer_bits,
    cast_error_reason,
    trim_whitespace,
)
from sunwake.functions.sql import INFINITY, bind, literal, quoted
from sunwake.kernels.cells import (
    SUPPLIED_COLUMN,
    OutputFormatter,
    as_columns,
    as_lists,
    parsed_lines,
    value_column,
)
from sunwake.kernels.filling import SLOTS_COLUMN
from sunwake.operators.cells import select_cells_sql

_PARSED_FIELDS = (
    StructField("numbers", ArrayType(DoubleType())),
    StructField("bad_cells", IntegerType()),
)
_SLOTS_FIELD = StructField(SLOTS_COLUMN, ArrayType(IntegerType()))


class LogFormat:
    """The schema that a job reads from logs. Non-nullable fields are required in every record."""

    def __init__(self, fields: Sequence[StructField]) -> None:
        self.fields = list(fields)
        self.columns = [field.name for field in fields]
        self._bits = literal([integer_bits(field.dataType) for field in fields])
        self._if_null = literal(
            [None if field.nullable else f"no_{field.name}" for field in fields]
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add ``numbers``, one per column, and the count of ``bad_cells``. Both are null for header lines.

        A number is null for a missing value, infinite for an explicit null, and NaN for non-numeric
        text. Nominal ranges are not checked. The raw text is dropped from valid records.
        """
        return self._parse(lines)

    def parse_supplied(self, lines: DataFrame) -> DataFrame:
        """Like `parse`, but store valid records sparsely in `SUPPLIED_COLUMN` and `SLOTS_COLUMN`, not ``numbers``.

        Record size is then proportional to line length, regardless of how many columns the log omits.
        """
        return self._parse(
            lines,
            as_lists,
            _SLOTS_FIELD,
            StructField(SUPPLIED_COLUMN, ArrayType(DoubleType())),
        )

    def parse_columns(self, lines: DataFrame) -> DataFrame:
        """Like `parse`, but store valid records in typed columns (see `values`) instead of ``numbers``.

        If a record has an explicit null, `SLOTS_COLUMN` lists the indexes of all supplied values; otherwise it is null.
        """
        value_fields = (
            StructField(value_column(index), field.dataType)
            for index, field in enumerate(self.fields)
        )
        return self._parse(lines, as_columns, _SLOTS_FIELD, *value_fields)

    @property
    def values(self) -> list[str]:
        """Expressions that select the typed columns of `parse_columns`, aliased to their field names."""
        return [
            f"{value_column(index)} AS {quoted(column)}"
            for index, column in enumerate(self.columns)
        ]

    def typed(self, parsed: DataFrame, *passthrough_exprs: str) -> DataFrame:
        """Select ``passthrough_exprs`` and one typed column per field, with invalid cells set to null."""
        number_or_null = (
            f"if(abs(number) < {INFINITY} AND {self._reason} IS NULL, number, null)"
        )
        all_valid = f"bad_cells = 0 AND array_max(numbers) < {INFINITY} AND array_min(numbers) > -{INFINITY}"
        return (
            parsed.where("NOT is_header")
            .selectExpr(
                "*",
                f"if({all_valid}, numbers, transform(numbers, (number, slot) -> {number_or_null})) AS usable",
            )
            .selectExpr(
                *passthrough_exprs,
                *(
                    f"cast(usable[{index}] AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
                    for index, field in enumerate(self.fields)
                ),
            )
        )

    def accepted(self, parsed: DataFrame, *passthrough_exprs: str) -> DataFrame:
        """Return the records with no invalid cells, cast to the schema."""
        return self.typed(parsed.where("bad_cells = 0"), *passthrough_exprs)

    def rejected(self, parsed: DataFrame, *passthrough_exprs: str) -> DataFrame:
        """Return invalid records with their raw line and ``faults``: each invalid cell's column, reason and text."""
        error_struct = (
            f"struct({literal(self.columns)}[slot] AS column_name, reason AS reason, "
            f"{trim_whitespace('cells[slot]')} AS cell_text)"
        )
        reasons = f"transform(numbers, (number, slot) -> {self._reason})"
        errors = f"array_compact(transform({reasons}, (reason, slot) -> if(reason IS NULL, null, {error_struct})))"
        return parsed.where("bad_cells > 0").selectExpr(
            *passthrough_exprs,
            "line_text",
            f"{bind('cells', select_cells_sql(), errors)} AS faults",
        )

    def _parse(
        self,
        lines: DataFrame,
        form: OutputFormatter | None = None,
        *extra_fields: StructField,
    ) -> DataFrame:
        bit_widths = [integer_bits(field.dataType) for field in self.fields]
        required = [not field.nullable for field in self.fields]
        parse_batches = partial(
            parsed_lines,
            pattern=PARSABLE_CELL_PATTERN,
            bits=bit_widths,
            required=required,
            form=form,
        )
        return lines.mapInArrow(
            parse_batches,
            StructType([*lines.schema, *_PARSED_FIELDS, *extra_fields]).toNullable(),
        )

    @property
    def _reason(self) -> str:
        """SQL for the validation error of the ``number`` at index ``slot``, or null if it is valid."""
        is_null = f"number IS NULL OR abs(number) = {INFINITY}"
        return f"if({is_null}, string({self._if_null}[slot]), {cast_error_reason('number', f'{self._bits}[slot]')})"
