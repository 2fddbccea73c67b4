"""Use a record's `PRESENT_COLUMN` list to determine which fields it supplies and which it explicitly sets to null.

The listed names are resolved to slots once per row, so each per-field check compares only small integers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from sunwake.functions.sql import array, literal, named, index_of_name, quoted
from sunwake.kernels.filling import SLOTS_COLUMN
from sunwake.layout import PRESENT_COLUMN, conform_to_schema

CLEARED_SLOTS = "_cleared"


def supplied_slots_sql(
    fields: Sequence[StructField], always_supplied: Sequence[str] = ()
) -> str:
    """Return SQL for the column that `is_supplied_sql` reads. Matching is case-insensitive and ignores unknown names."""
    names = [field.name.lower() for field in fields]
    # Lowercasing costs more than the lookup, so try an exact match first.
    slot_expr = index_of_name(
        "name", names, otherwise=index_of_name("lower(name)", names)
    )
    return f"transform(concat({PRESENT_COLUMN}, {literal(list(always_supplied))}), name -> {slot_expr}) AS {SLOTS_COLUMN}"


def is_supplied_sql(slot: int | str, value: str) -> str:
    return f"coalesce(array_contains({SLOTS_COLUMN}, {slot}), {value} IS NOT NULL)"


def build_supplied_conditions(
    records: DataFrame, fields: Sequence[StructField]
) -> tuple[DataFrame, list[str]]:
    """Return the records and, per field, a SQL predicate for whether it is supplied. `PRESENT_COLUMN` is optional."""
    names = [quoted(field.name) for field in fields]
    if PRESENT_COLUMN not in records.columns:
        return records, [f"{name} IS NOT NULL" for name in names]
    other_fields = records.drop(*(field.name for field in fields)).schema
    df = conform_to_schema(records, [*other_fields, *fields]).selectExpr(
        "*", supplied_slots_sql(fields)
    )
    return df, [is_supplied_sql(slot, name) for slot, name in enumerate(names)]


def with_cleared_slots(records: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Set unsupplied ``fields`` to null, and list the slots of explicit nulls in `CLEARED_SLOTS`."""
    other_columns = records.drop(*(field.name for field in fields)).columns
    df, is_supplied = build_supplied_conditions(records, fields)
    value_exprs, cleared_exprs = {}, []
    for slot, field in enumerate(fields):
        name = quoted(field.name)
        value_exprs[field.name] = f"if({is_supplied[slot]}, {name}, null)"
        cleared_exprs.append(
            f"if({name} IS NULL AND {is_supplied[slot]}, {slot}, null)"
        )
    return df.select(
        *map(quoted, other_columns),
        *named(
            **value_exprs, **{CLEARED_SLOTS: f"array_compact({array(cleared_exprs)})"}
        ),
    )
