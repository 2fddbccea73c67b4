"""Splitting CSV log lines into cells, where each log has its own header.

Lines are split on every comma; quoting is not supported. Header names are trimmed and matched case-insensitively,
and the last column is used if a name is duplicated.

Readers produce *log lines*: ``line_no``, ``line_text``, ``is_header``, and the ``layout`` that
`header_layout_sql` computes once per log for the requested columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunwake.catalog import Catalog
from sunwake.functions.parsing import is_castable, parse_leading_number, trim_whitespace
from sunwake.functions.sql import bind, named, index_of_name, first_indexes, quoted
from sunwake.session import get_task_count

# Salt the header join to avoid skew from long logs: chunks of lines are assigned round-robin to a fixed number of salts.
_LINES_PER_CHUNK = 4_096
_NUM_SALTS = 4_096
_SALT_SQL = f"pmod(line_no div {_LINES_PER_CHUNK}, {_NUM_SALTS}) AS salt"


def log_columns(catalog: Catalog) -> list[str]:
    """Return all columns that a log can supply."""
    return ["timestamp", *(signal.column for signal in catalog)]


def header_names_sql(header: str) -> str:
    return f"transform(split(lower({header}), ','), name -> {trim_whitespace('name')})"


def header_layout_sql(header: str, columns: Sequence[str]) -> str:
    """Build SQL for a struct of the header's ``width`` and ``places``: each requested column's index, or null."""
    reversed_indexes = first_indexes(
        f"transform(reverse(names), name -> {index_of_name('name', columns)})",
        len(columns),
    )
    cell_indexes = f"transform({reversed_indexes}, place -> if(place < 0, null, size(names) - 1 - place))"
    return bind(
        "names",
        header_names_sql(header),
        f"struct(size(names) AS width, {cell_indexes} AS places)",
    )


def extract_headers(archive: DataFrame) -> DataFrame:
    """Return the ``header`` of each file in a table of ``file_id``, ``line_no`` and ``line_text``."""
    return archive.groupBy("file_id").agg(*named(header="min_by(line_text, line_no)"))


def with_header(archive: DataFrame, header_expr: str) -> DataFrame:
    """Join each archived line to its file's ``header_no`` and ``header_expr``, evaluated on that file's ``header``."""
    salted_lines = archive.selectExpr("file_id", "line_no", "line_text", _SALT_SQL)
    first_lines = salted_lines.groupBy("file_id", "salt").agg(
        *named(first="min(struct(line_no, line_text))")
    )
    salted_headers = (
        first_lines.repartition(get_task_count(archive.sparkSession), "file_id")
        .selectExpr(
            "file_id", "salt", "min(first) OVER (PARTITION BY file_id) AS first"
        )
        .selectExpr(
            "file_id", "salt", "first.line_no AS header_no", "first.line_text AS header"
        )
        .selectExpr("file_id", "salt", "header_no", header_expr)
    )
    return salted_lines.join(salted_headers, ["file_id", "salt"]).drop("salt")


def parse_archived_lines(archive: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert a table of ``file_id``, ``line_no`` and ``line_text`` to log lines."""
    return with_header(
        archive, f"{header_layout_sql('header', columns)} AS layout"
    ).selectExpr(
        "file_id", "line_no", "line_text", "line_no = header_no AS is_header", "layout"
    )


def select_cells_sql() -> str:
    """Build SQL for a line's cell in each requested column; null if the header lacks it or the line is too short."""
    return bind(
        "cells",
        "split(line_text, ',')",
        "transform(layout.places, place -> get(cells, place))",
    )


def parse_text_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse non-header lines into an array of the requested raw ``cells``, plus a string column for each."""
    return (
        lines.where("NOT is_header")
        .selectExpr("*", f"{select_cells_sql()} AS cells")
        .selectExpr(
            "* EXCEPT (line_text, is_header, layout)",
            "layout.width AS header_cells",
            "octet_length(line_text) - octet_length(replace(line_text, ',')) + 1 AS line_cells",
            *(
                f"cells[{index}] AS {quoted(column)}"
                for index, column in enumerate(columns)
            ),
        )
    )


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Parse each cell's leading number into ``numbers``, keeping the text of non-numeric cells in ``leftovers``."""
    numbers_sql = (
        f"transform(cells, cell -> {parse_leading_number('cell', 'castable')})"
    )
    return (
        lines.where("NOT is_header")
        .selectExpr("*", "split(line_text, ',') AS cells")
        .selectExpr(
            "*", f"{bind('castable', is_castable('line_text'), numbers_sql)} AS numbers"
        )
        .selectExpr(
            "* EXCEPT (line_text, is_header, layout, cells)",
            "zip_with(cells, numbers, (cell, number) -> if(number IS NULL, cell, null)) AS leftovers",
        )
    )
