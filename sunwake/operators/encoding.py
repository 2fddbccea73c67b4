"""Serialize records as CSV lines in the log readers' input format, or as JSON upsert requests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sunwake.catalog import Catalog, Signal
from sunwake.functions import bitsets
from sunwake.functions.formatting import DEFAULT_DECIMALS, cell_text
from sunwake.functions.signals import signal_name_at
from sunwake.functions.sql import array, is_finite, literal, named, quoted
from sunwake.functions.times import iso_time
from sunwake.layout import PRESENT_COLUMN, TIMESTAMP_FIELD, device_key
from sunwake.operators.slots import fill_missing_slots
from sunwake.operators.supplied import CLEARED_SLOTS, with_cleared_slots

_NON_FINITE_VALUE = r':"(?:NaN|-?Infinity)"'


def format_columns(
    df: DataFrame, columns: Sequence[str], decimals: Mapping[str, int] | None = None
) -> DataFrame:
    """Format ``columns`` as export strings. ``decimals`` overrides the default of two decimal places per column."""
    format_exprs = dict(zip(columns, _format_cells_sql(df, columns, decimals)))
    return df.selectExpr(
        *(
            f"{format_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def csv_line_sql(
    df: DataFrame, columns: Sequence[str], decimals: Mapping[str, int] | None = None
) -> str:
    """Return a SQL expression that formats a row as a CSV line, writing nulls as empty cells."""
    return f"array_join({array(_format_cells_sql(df, columns, decimals))}, ',', '')"


def _format_cells_sql(
    df: DataFrame, columns: Sequence[str], decimals: Mapping[str, int] | None
) -> list[str]:
    types = {field.name.lower(): field.dataType for field in df.schema}
    decimal_places = {name.lower(): count for name, count in (decimals or {}).items()}
    return [
        (
            cell_text(
                quoted(name), types[name], decimal_places.get(name, DEFAULT_DECIMALS)
            )
            if name in types
            else "null"
        )
        for name in map(str.lower, columns)
    ]


def encode_json_payloads(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Encode each record as a JSON upsert request, returning ``seq``, ``payload``, ``field_count`` and ``null_count``.

    Absent fields are omitted and cleared fields are written as null. JSON has no NaN or infinity, so these also
    become null. Signals are encoded separately from the id so that this replacement cannot alter the id string.
    """
    if PRESENT_COLUMN not in records.columns:
        return _build_payloads(records, catalog)
    null_entries = literal(
        [
            f',"{name}":null'
            for name in ("timestamp", *(signal.name for signal in catalog))
        ]
    )
    cleared_json = (
        f"array_join(transform({CLEARED_SLOTS}, slot -> {null_entries}[slot]), '')"
    )
    return _build_payloads(
        with_cleared_slots(records, [TIMESTAMP_FIELD, *catalog.fields]),
        catalog,
        CLEARED_SLOTS,
    ).selectExpr(
        "seq",
        f"concat(rtrim('}}', payload), {cleared_json}, '}}') AS payload",
        *(
            f"{column} + size({CLEARED_SLOTS}) AS {column}"
            for column in ("field_count", "null_count")
        ),
    )


def _build_payloads(
    records: DataFrame, catalog: Catalog, *passthrough_columns: str
) -> DataFrame:
    signals = [signal for signal in catalog if signal.column in records.columns]
    metadata_json = f"to_json(struct({device_key()} AS id, {iso_time('unix_millis(received_at)')} AS updated_at))"
    fields = ", ".join(
        [
            "timestamp",
            *(
                f"{f'int({s.sql})' if s.is_flag else s.sql} AS {quoted(s.name)}"
                for s in signals
            ),
        ]
    )
    non_null_words = bitsets.words(
        ["timestamp IS NOT NULL", *(f"{signal.sql} IS NOT NULL" for signal in signals)]
    )
    non_finite_words = bitsets.words(
        [f"NOT {is_finite(signal.sql)}" for signal in signals if signal.is_analogue]
    )
    values_json = f"if(null_count = 0, encoded, regexp_replace(encoded, {literal(_NON_FINITE_VALUE)}, ':null'))"
    payload = f"if(field_count = 2, sender, concat(rtrim('}}', sender), ',', ltrim('{{', {values_json})))"
    return records.selectExpr(
        "seq",
        f"{metadata_json} AS sender",
        f"to_json(struct({fields}), map('ignoreNullFields', 'true')) AS encoded",
        f"2 + {' + '.join(f'bit_count({word})' for word in non_null_words)} AS field_count",
        f"{' + '.join(f'bit_count({word})' for word in non_finite_words)} AS null_count",
        *passthrough_columns,
    ).selectExpr(
        "seq",
        f"{payload} AS payload",
        "field_count",
        "null_count",
        *passthrough_columns,
    )


def measure_precision_loss(
    before_df: DataFrame, after_df: DataFrame, signals: Sequence[Signal]
) -> DataFrame:
    """Report how each float signal's finite values differ between two versions of the records, joined on ``seq``."""
    values = f"cast({array(signal.sql for signal in signals)} AS array<float>)"
    # Spark's size estimate assumes one element per array. Without the merge hint, it would broadcast a side
    # that is many times too large.
    value_pairs = (
        before_df.selectExpr("seq", f"{values} AS olds")
        .join(after_df.selectExpr("seq", f"{values} AS news").hint("merge"), "seq")
        .selectExpr("posexplode_outer(olds) AS (slot, old)", "news")
        .where(is_finite("old"))
        .groupBy("slot", "old", *named(new="news[slot]"))
        .count()
    )
    loss_stats = value_pairs.groupBy("slot").agg(
        *named(
            checked="sum(count)",
            changed="sum(if(old = new, 0, count))",
            max_error="max(abs(double(new) - double(old)))",
            distinct_before="count(*)",
            distinct_after="count(DISTINCT new)",
        )
    )
    count_columns = ["checked", "changed", "distinct_before", "distinct_after"]
    return fill_missing_slots(loss_stats, len(signals), count_columns).selectExpr(
        f"{signal_name_at(signals)} AS signal_name", "* EXCEPT (slot)"
    )
