"""Change detection for many boolean conditions per device at once.

Flags rarely change, so exploding every record into one row per flag would inflate the table needlessly.
Instead, each record's flags are packed into bitset words and compared with those of earlier records. Only
the bits that may have changed are exploded into rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunwake.functions import bitsets
from sunwake.functions.sql import array, named
from sunwake.operators.series import PRECEDING_FRAME, Series, previous
from sunwake.sources.scratch import checkpoint_rows

_BOOLEAN_LITERALS = ("TRUE", "FALSE")


def pack_flags(conditions: Sequence[str]) -> list[str]:
    """Return the bitset column expressions for `extract_flag_events`. A null condition is neither on nor off."""
    on_words = bitsets.words(conditions)
    non_null_words = bitsets.words(
        [f"({condition}) IS NOT NULL" for condition in conditions]
    )
    return [
        *(f"{word} AS _on{index}" for index, word in enumerate(on_words)),
        *(
            f"{word} & ~{on_words[index]} AS _off{index}"
            for index, word in enumerate(non_null_words)
        ),
    ]


def extract_flag_events(
    series: Series, packed_df: DataFrame, num_flags: int, *, every_true: bool = False
) -> DataFrame:
    """Return a row with ``slot`` and ``flag`` for every flag change, and for a few unchanged values.

    A value is skipped if the previous row has the same value, or if it is the only value seen so far in its
    slice. With ``every_true``, only false values are skipped.
    """

    def candidate_bits_sql(word: str, opposite_word: str) -> str:
        previous_word = f"nvl(lag({word}) {series.over()}, 0)"
        seen, seen_opposite = (
            f"nvl(bit_or({name}) {series.over(PRECEDING_FRAME)}, 0)"
            for name in (word, opposite_word)
        )
        return f"({word} & ~{previous_word} & (~{seen} | {seen_opposite}))"

    word_pairs = [
        (f"_on{index}", f"_off{index}")
        for index in range(bitsets.word_count(num_flags))
    ]
    event_mask = array(
        f"{on if every_true else candidate_bits_sql(on, off)} | {candidate_bits_sql(off, on)}"
        for on, off in word_pairs
    )
    word_columns = ", ".join(word for pair in word_pairs for word in pair)
    events = (
        series.sliced(packed_df)
        .selectExpr(
            f"* EXCEPT ({word_columns})",
            f"{array(on for on, _ in word_pairs)} AS _on",
            f"{event_mask} AS _wanted",
        )
        .where("array_max(_wanted) > 0")
        .selectExpr(
            "* EXCEPT (_wanted)",
            f"explode({bitsets.positions('_wanted', num_flags)}) AS slot",
        )
        .selectExpr("* EXCEPT (_on)", f"{bitsets.contains('_on', 'slot')} AS flag")
    )
    # Checkpoint because each scan over sliced keys reads its input twice, and there are far fewer events than records.
    return checkpoint_rows(events) if series.cuts else events


def detect_flag_changes(series: Series, events: DataFrame) -> DataFrame:
    """Filter the output of `extract_flag_events` to each flag's first value (``was`` is null) and later changes."""
    return (
        series.per("slot").scan(events, was=previous("flag")).where("NOT flag <=> was")
    )


def pack_clearable_flags(
    values: Sequence[str], presence_conditions: Sequence[str]
) -> list[str]:
    """Like `pack_flags`, but an explicit null clears a flag. Each is tracked as two flags: "is true" and "is false"."""
    pairs = zip(values, presence_conditions, strict=True)
    return pack_flags(
        [
            f"if({is_present}, {value} IS {bool_literal}, null)"
            for value, is_present in pairs
            for bool_literal in _BOOLEAN_LITERALS
        ]
    )


def detect_clearable_flag_changes(
    series: Series, packed_df: DataFrame, num_flags: int
) -> DataFrame:
    """Return ``slot`` and ``flag`` for every change in rows packed by `pack_clearable_flags`. Flags start as null."""
    bit_changes = detect_flag_changes(
        series,
        extract_flag_events(series, packed_df, len(_BOOLEAN_LITERALS) * num_flags),
    ).where("flag OR was")
    record_columns = bit_changes.drop("slot", "flag", "was").columns
    flag_changes = bit_changes.selectExpr(
        *record_columns,
        "int(slot DIV 2) AS slot",
        "if(flag, slot % 2 = 0, null) AS became",
    )
    return flag_changes.groupBy(*record_columns, "slot").agg(*named(flag="max(became)"))
