"""Typing and publishing the cells of logs. The lines, faulty ones too, are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
)

from sunwake.functions.parsing import parse_leading_number, trim_whitespace
from sunwake.functions.sql import NAN
from sunwake.jobs.setup import set_up_tables
from sunwake.jobs.upload import upload
from sunwake.kernels.filling import SLOTS_COLUMN
from sunwake.layout import REQUIRED_TIMESTAMP_FIELD
from sunwake.operators.cells import parse_archived_lines, select_cells_sql
from sunwake.operators.conform import LogFormat
from sunwake.sources.logs import LogFolder, restore_archive
from sunwake.sources.tables import Table
from sunwake.streaming.latest import follow_logs
from sunwake.streaming.runs import Run
from tests.support import SMALL_CATALOG, assert_same_rows, get_executed_plan, to_tuples

ARCHIVE_SCHEMA = "file_id long, line_no long, line_text string"
COLUMN_TYPES = {
    "b": BooleanType(),
    "f": FloatType(),
    "s": ShortType(),
    "i": IntegerType(),
    "l": LongType(),
}
LOG_FORMAT = LogFormat(
    [
        *(StructField(*column) for column in COLUMN_TYPES.items()),
        REQUIRED_TIMESTAMP_FIELD,
    ]
)
EDGE_CASE_CELLS = [
    *(
        "",
        " ",
        "\ufeff\r",
        "true",
        " false\r",
        "True",
        "truex",
        "-0",
        "+1",
        "2e1x",
        "1e",
        "5.",
        ".5",
        "0x10",
        "1d",
    ),
    *(
        "Infinity",
        "+Infinity",
        "-Infinityx",
        "inf",
        "NaN",
        "1e999",
        "-1e-999",
        "4.9e-324",
        "1e" + "9" * 30,
        "9" * 400,
    ),
    *(
        "3.4028235e38",
        "3.4028235677973362e38",
        "3.4028235677973366e38",
        "9007199254740993",
        "\x001",
        "試",
    ),
    *(
        str(sign * 2**bits + offset)
        for sign in (1, -1)
        for bits in (15, 31, 63)
        for offset in (-1_025, -1, 0, 1)
    ),
]


@pytest.fixture(scope="module")
def lines(spark) -> DataFrame:
    """Return log lines with each edge-case cell in each column, plus lines with too few or too many cells."""
    rng = random.Random(0)
    tokens = [*"0011279+-..eEx \t\x85\u2003,", "Infinity", "true", "false"]
    cells = [
        *EDGE_CASE_CELLS,
        *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(1_000)),
    ]
    archive_rows = []
    for file_id, column in enumerate(LOG_FORMAT.columns):
        log_lines = [
            f"timestamp,note,{column}",
            "",
            "1",
            *(f"1,x,{cell}" for cell in cells),
        ]
        archive_rows += [(file_id, *line) for line in enumerate(log_lines)]
    return parse_archived_lines(
        spark.createDataFrame(archive_rows, ARCHIVE_SCHEMA), LOG_FORMAT.columns
    ).localCheckpoint()


def test_parse_matches_per_cell_transform_without_using_lambdas(lines):
    trimmed_expr = trim_whitespace("cell")
    is_boolean_expr = f"slot = 0 AND {trimmed_expr} IN ('true', 'false')"
    fallback_expr = f"CASE WHEN {is_boolean_expr} THEN double({trimmed_expr} = 'true') WHEN {trimmed_expr} != '' THEN {NAN} END"
    numbers_expr = f"transform({select_cells_sql()}, (cell, slot) -> coalesce({parse_leading_number('cell')}, {fallback_expr}))"
    parsed_df = LOG_FORMAT.parse(lines)
    expected_df = lines.selectExpr(
        "file_id", "line_no", f"if(is_header, null, string({numbers_expr}))"
    )
    assert_same_rows(
        parsed_df.selectExpr("file_id", "line_no", "string(numbers)"), expected_df
    )
    assert "lambda" not in get_executed_plan(parsed_df)


def test_bad_cell_count_matches_number_of_rejection_reasons(lines):
    records_df = LOG_FORMAT.parse(lines).where("NOT is_header")
    flagged_df = records_df.selectExpr(
        "* EXCEPT (bad_cells)", "bad_cells AS counted", "1 AS bad_cells"
    )
    counts_df = (
        LOG_FORMAT.rejected(flagged_df, "counted")
        .selectExpr("counted", "size(faults)")
        .distinct()
    )
    assert_same_rows(counts_df, [(0, 0), (1, 1)])


def test_parse_columns_matches_typed_records_and_lists_explicit_nulls(lines):
    key_cols = ("file_id", "line_no")
    parsed_df = LOG_FORMAT.parse(lines)
    wide_df = LOG_FORMAT.parse_columns(lines)
    valid_df = wide_df.where("bad_cells = 0")
    assert_same_rows(
        valid_df.selectExpr(*key_cols, *LOG_FORMAT.values),
        LOG_FORMAT.accepted(parsed_df, *key_cols),
    )
    assert_same_rows(
        LOG_FORMAT.rejected(wide_df, *key_cols),
        LOG_FORMAT.rejected(parsed_df, *key_cols),
    )
    explicit_nulls_df = parsed_df.where(
        "bad_cells = 0 AND exists(numbers, number -> abs(number) = double('Infinity'))"
    )
    slots_df = valid_df.where(f"{SLOTS_COLUMN} IS NOT NULL").select(
        *key_cols, SLOTS_COLUMN
    )
    assert_same_rows(
        slots_df, explicit_nulls_df.selectExpr(*key_cols, "array(int(file_id), 5)")
    )


def test_invalid_utf8_affects_only_its_own_cell(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"timestamp,f,note\n1,2\xff,\xc3\n2,\xff3\n")
    parsed_df = LOG_FORMAT.parse(LogFolder(spark, tmp_path).lines(LOG_FORMAT.columns))
    typed_df = LOG_FORMAT.typed(parsed_df, "bad_cells").select(
        "timestamp", "f", "bad_cells"
    )
    assert_same_rows(typed_df, [(1, 2.0, 0), (2, None, 1)])


def test_log_records_are_published_without_per_signal_expressions(
    spark, store, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_text("soc,speed\n1,2\n,Infinity\n3\n")
    original_append, plans_by_path = Table.append, {}

    def capture_plan_and_append(table: Table, df, *args, **kwargs):
        plans_by_path[table.path] = get_executed_plan(df)
        return original_append(table, df, *args, **kwargs)

    set_up_tables(store, SMALL_CATALOG)
    monkeypatch.setattr(Table, "append", capture_plan_and_append)
    upload(
        LogFolder(spark, tmp_path / "a.csv", device_id="car"),
        store,
        catalog=SMALL_CATALOG,
    )
    changes_df = store.changes.read().where("id = 'car'")
    assert_same_rows(
        changes_df.select("line_no", "soc", "speed"),
        [(1, 1.0, 2.0), (2, 1.0, None), (3, 3.0, None)],
    )
    assert to_tuples(
        changes_df.selectExpr("count(DISTINCT timestamp)", "count(DISTINCT updated_at)")
    ) == [(3, 3)]
    assert not re.search(r"\) AS soc#", plans_by_path[store.changes.path])


def test_stream_reads_each_line_of_manifest_logs_once(spark, store, tmp_path):
    restore_archive(
        spark.createDataFrame(
            [(1, 0, "soc"), (1, 1, "5"), (1, 2, "x")], ARCHIVE_SCHEMA
        ),
        f"{tmp_path}/logs",
    )
    manifest_df = spark.sql(
        "SELECT 'log-1' AS log_name, 1L AS file_id, 'car' AS device_id, timestamp(0) AS uploaded_at"
    )
    query = follow_logs(
        LogFolder(spark, tmp_path / "logs", manifest_df),
        Run(tmp_path / "position"),
        store,
        SMALL_CATALOG,
    )
    query.awaitTermination()
    assert to_tuples(store.latest.read().select("id", "soc")) == [("car", 5)]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
