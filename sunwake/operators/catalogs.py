"""Parsing catalog documents and detecting drift from the active catalog.

A document is a JSON object mapping signal names to ``[bytes, type, unit, min, max, "Category;Subsystem"]``.
Each document is processed within its own row, so no shuffle is needed.
"""

from pyspark.sql import DataFrame

from sunwake.catalog import ENTRY_FIELDS, Catalog
from sunwake.functions import json
from sunwake.functions.sql import array, literal, index_of_name

_NUMERIC_FIELDS = ("num_bytes", "nominal_min", "nominal_max")


def _entry_field_sql(field: str) -> str:
    """Build SQL that extracts one field from an entry's ``items``, or null if it has the wrong JSON type."""
    parse_value = json.as_number if field in _NUMERIC_FIELDS else json.as_string
    return parse_value(f"get(items, {ENTRY_FIELDS.index(field)})")


def parse_documents(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed ``members``, which are null unless it is a single valid JSON object."""
    return documents.selectExpr("* EXCEPT (body)", f"{json.members('body')} AS members")


def explode_catalog_entries(documents: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per signal, in file order, keeping the other columns.

    A malformed entry has ``well_formed`` set to false and only its name and ordinal populated. An
    unparseable document produces no rows.
    """
    passthrough_columns = [
        column for column in documents.columns if column != "members"
    ]
    has_all_fields = " AND ".join(f"{field} IS NOT NULL" for field in ENTRY_FIELDS)
    is_well_formed = f"size(items) = {len(ENTRY_FIELDS)} AND {has_all_fields} AND try_cast(num_bytes AS int) = num_bytes"
    output_exprs = {
        **{field: field for field in ENTRY_FIELDS},
        "num_bytes": "try_cast(num_bytes AS int)",
        "category": "substring_index(group_label, ';', 1)",
        "subsystem": "get(split(group_label, ';', 2), 1)",
    }
    return (
        documents.selectExpr(
            *passthrough_columns, "posexplode(members) AS (ordinal, entry)"
        )
        .selectExpr(
            *passthrough_columns,
            "entry.name AS signal_name",
            "ordinal",
            f"{json.as_array('entry.token')} AS items",
        )
        .selectExpr(
            "*", *(f"{_entry_field_sql(field)} AS {field}" for field in ENTRY_FIELDS)
        )
        .selectExpr("*", f"nvl({is_well_formed}, false) AS well_formed")
        .selectExpr(
            *passthrough_columns,
            "signal_name",
            "ordinal",
            "well_formed",
            *(
                f"if(well_formed, {expr}, null) AS {name}"
                for name, expr in output_exprs.items()
            ),
        )
    )


def catalog_drift(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per parsed document, ``signal_name`` and ``difference`` from the catalog, keeping other columns.

    A difference is ``missing``, ``extra``, ``malformed``, the name of a changed field, or ``unreadable`` for the
    whole document. Entry order and formatting are ignored.
    """
    passthrough_columns = [
        column for column in documents.columns if column != "members"
    ]
    signal_names = [signal.name for signal in catalog]

    def expected_value_sql(field: str) -> str:
        values = [getattr(signal, field) for signal in catalog]
        return f"{literal([float(value) for value in values] if field in _NUMERIC_FIELDS else values)}[slot]"

    def placeholder_entries_sql(names_sql: str, status: str) -> str:
        return f"transform({names_sql}, name -> struct(name AS name, '' AS token, '{status}' AS verdict))"

    present_entries = "transform(members, entry -> struct(entry.name, entry.token, string(null) AS verdict))"
    missing_entries = placeholder_entries_sql(
        f"array_except({literal(signal_names)}, members.name)", "missing"
    )
    all_entries = f"nvl(concat({present_entries}, {missing_entries}), {placeholder_entries_sql(literal(['']), 'unreadable')})"
    changed_fields = array(
        f"if({_entry_field_sql(field)} <=> {expected_value_sql(field)}, null, '{field}')"
        for field in ENTRY_FIELDS
    )
    differences = f"""CASE
        WHEN verdict IS NOT NULL THEN array(verdict)
        WHEN slot < 0 THEN array('extra')
        WHEN NOT size(items) <=> {len(ENTRY_FIELDS)} THEN array('malformed')
        ELSE array_compact({changed_fields})
    END"""
    return (
        documents.selectExpr(*passthrough_columns, f"inline({all_entries})")
        .selectExpr(
            "*",
            f"{index_of_name('name', signal_names)} AS slot",
            f"{json.as_array('token')} AS items",
        )
        .selectExpr(
            *passthrough_columns,
            "name AS signal_name",
            f"explode({differences}) AS difference",
        )
    )
