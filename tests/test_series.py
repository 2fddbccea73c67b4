"""Tests that sliced running calculations match plain window functions for any split points."""

from hypothesis import given, settings
from hypothesis import strategies as st

from sunwake.operators.history import assign_ids
from sunwake.operators.series import (
    SLICE_COLUMN,
    Series,
    following,
    latest,
    max_before,
    previous,
    sum_before,
    total,
)
from tests.support import assert_same_rows

ROWS = st.lists(
    st.tuples(
        st.sampled_from("aaab"), st.integers(0, 5), st.none() | st.integers(-9, 9)
    ),
    max_size=40,
)
SPLIT_POINTS = st.sets(
    st.tuples(st.integers(-1, 6), st.integers(0, 40)), min_size=1, max_size=9
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(ROWS, SPLIT_POINTS)
def test_scans_match_sequential_reference_per_key(spark, generated_rows, split_points):
    rows = sorted(
        (key, time, serial, value)
        for serial, (key, time, value) in enumerate(generated_rows)
    )
    key_hash = spark.sql("SELECT xxhash64('a')").first()[0]
    series = Series(
        ("key",),
        ("time", "serial"),
        tuple((key_hash, *point) for point in sorted(split_points)),
    )
    df = spark.createDataFrame(rows, "key string, time long, serial long, value long")
    scans = {
        scan.__name__: scan("value")
        for scan in (previous, latest, following, sum_before, max_before, total)
    }

    expected_scans, expected_neighbourhoods = [], []
    for key in "ab":
        serials, values = (
            [row[column] for row in rows if row[0] == key] for column in (2, 3)
        )
        for i, serial in enumerate(serials):
            frames = (values[:i], values[: i + 1], values[i + 1 :], values)
            before, up_to_current, after, all_values = (
                [value for value in frame if value is not None] for frame in frames
            )
            nearest = (
                [None, *before][-1],
                [None, *up_to_current][-1],
                [*after, None][0],
            )
            expected_scans.append(
                (
                    serial,
                    *nearest,
                    sum(before),
                    max(before, default=None),
                    sum(all_values) if all_values else None,
                )
            )
        expected_neighbourhoods += [
            (serials[i], serials[i - 2 : i + 3]) for i in range(2, len(serials) - 2)
        ]

    for scanner, input_df in ((series, df), series.staged(df)):
        assert_same_rows(
            scanner.scan(input_df, **scans).select("serial", *scans), expected_scans
        )
    assert_same_rows(
        series.neighbourhoods(df, "serial", 2).select("serial", "around"),
        expected_neighbourhoods,
    )


def test_only_skewed_key_is_split_into_balanced_slices(spark, small_slices):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id * id AS time"
    )
    slice_counts = (
        Series.measure(df, ["key"], ["time"])
        .sliced(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .collect()
    )
    assert {row.key for row in slice_counts if row[SLICE_COLUMN] >= 0} == {-1}
    assert max(row["count"] for row in slice_counts) < 6_000


def test_small_table_is_not_split(spark):
    assert (
        Series.measure(
            spark.range(1_000).selectExpr("0 AS key", "id"), ["key"], ["id"]
        ).cuts
        == ()
    )


def test_slice_lookup_handles_thousands_of_split_points(spark):
    series = Series((), ("id",), tuple((0, 10 * i) for i in range(1, 16_000)))
    sliced_df = series.scan(spark.range(160_000), position=sum_before("1"))
    assert sliced_df.where(f"{SLICE_COLUMN} != id div 10 OR position != id").isEmpty()


def test_ids_are_consecutive_regardless_of_partitioning(spark):
    df = (
        spark.range(20_000)
        .selectExpr("id AS place", "id div 7000 AS file", "id * 13 AS line")
        .repartition(5)
    )
    assert (
        assign_ids(df, ["file", "line"], after=41).where("id != place + 42").isEmpty()
    )
