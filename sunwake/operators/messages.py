"""Parse and audit JSON upsert requests: ``seq``, ``received_at`` and a ``body`` with a partial state row.

Delivery is at-least-once, so rows with the same ``seq`` are duplicates. Field names are matched
case-insensitively, and the last occurrence of a duplicate name takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from sunwake.catalog import Catalog
from sunwake.functions import json
from sunwake.functions.parsing import integer_bits, cast_error_reason
from sunwake.functions.sql import MIN_BIGINT, NAN, bind, literal, named, index_of_name
from sunwake.layout import DEFAULT_DEVICE
from sunwake.operators.joins import join_lookup

_BODY_MEMBERS_SQL = json.members("body", ignore_case=True)


def parse_requests(messages: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Parse each request into its device ``id``, the ``cells`` it supplies and, if invalid, a rejection ``reason``.

    A cell holds its field index as ``slot`` and its value as ``number``, where null clears the field. ``whole``
    holds the exact integer value, since a double cannot represent every bigint; it is also used to validate
    integers and flags. Unknown field names are ignored.
    """
    field_names = literal([field.name for field in fields])
    bit_width = (
        f"{literal([integer_bits(field.dataType) for field in fields])}[member.slot]"
    )
    slot = index_of_name("member.name", [field.name for field in fields])
    indexed_member = f"struct({slot} AS slot, member.token AS token)"
    known_members = f"filter(transform(members, member -> {indexed_member}), member -> member.slot >= 0)"
    boolean_value = (
        f"if({bit_width} = 1, double({json.as_boolean('member.token')}), null)"
    )
    numeric_value = f"if(member.token IS NULL, null, coalesce({json.as_number('member.token')}, {boolean_value}, {NAN}))"
    integer_value = f"if({bit_width} > 0, {json.as_integer('member.token')}, null)"
    cells = f"transform(known, member -> struct(member.slot AS slot, {numeric_value} AS number, {integer_value} AS whole))"
    token = "known[place].token"
    cell_error = f"""CASE
        WHEN member.whole IS NOT NULL AND {bit_width} = 64 THEN null
        WHEN member.whole IS NOT NULL OR {bit_width} = 0 OR {json.kind_of(token)} != 'number'
            THEN {cast_error_reason("member.number", bit_width)}
        WHEN {bit_width} = 1 THEN 'not_boolean'
        ELSE if({json.has_fraction(token)}, 'fraction', 'overflow')
    END"""
    cell_errors = f"concat_ws(', ', transform(cells, (member, place) -> concat({cell_error}, ' in ', {field_names}[member.slot])))"
    device_id_expr = bind(
        "given",
        "filter(members, member -> member.name = 'id')",
        f"if(size(given) = 0, '{DEFAULT_DEVICE}', {json.as_string('given[0].token')})",
    )
    rejection_reason = f"""CASE
        WHEN members IS NULL THEN 'unreadable'
        WHEN id IS NULL THEN 'id_not_text'
        ELSE {bind("problems", cell_errors, "nullif(problems, '')")}
    END"""
    return (
        messages.selectExpr("*", f"{_BODY_MEMBERS_SQL} AS members")
        .selectExpr("*", f"{known_members} AS known")
        .selectExpr("*", f"{device_id_expr} AS id", f"{cells} AS cells")
        .selectExpr("* EXCEPT (members, known)", f"{rejection_reason} AS reason")
    )


def drop_stale_cells(
    requests: DataFrame, applied_requests: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Drop ``cells`` whose field is listed in the ``fields`` column of an applied request with a higher ``seq``."""
    field_updates = applied_requests.join(
        requests.select("id").distinct(), "id", "semi"
    ).selectExpr("*", "explode(fields) AS field")
    latest_per_field = field_updates.groupBy("id", "field").agg(*named(seq="max(seq)"))
    per_device = latest_per_field.groupBy("id").agg(
        *named(set_by="map_from_entries(collect_list(struct(field, seq)))")
    )
    field_names = literal([field.name for field in fields])
    current_cells = f"filter(cells, cell -> seq >= coalesce(set_by[{field_names}[cell.slot]], {MIN_BIGINT})) AS cells"
    return join_lookup(requests, per_device, ["id"]).selectExpr(
        "* EXCEPT (cells, set_by)", current_cells
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the parsed requests that failed validation, deduplicated."""
    return (
        requests.where("reason IS NOT NULL")
        .select("seq", "received_at", "body", "reason")
        .distinct()
    )


def count_rejections_by_reason(requests: DataFrame) -> DataFrame:
    """Count the distinct parsed requests and devices for each individual rejection reason."""
    return (
        requests.selectExpr("seq", "id", "explode(split(reason, ', ')) AS reason")
        .distinct()
        .groupBy("reason")
        .agg(
            *named(
                messages="count(*)", devices="count(DISTINCT id)", first_seq="min(seq)"
            )
        )
    )


def audit_fields(messages: DataFrame, catalog: Catalog) -> DataFrame:
    """Count requests by field name and JSON value type, and flag whether each name is known."""
    known_names = literal(
        ["id", "timestamp", "updated_at", *(signal.column for signal in catalog)]
    )
    field_struct = f"struct(member.name AS field_name, {json.kind_of('member.token')} AS value_kind)"
    unreadable_fallback = "array(struct('' AS field_name, 'unreadable' AS value_kind))"
    return (
        messages.select("seq", "body")
        .distinct()
        .selectExpr(
            "seq",
            f"inline(nvl(transform({_BODY_MEMBERS_SQL}, member -> {field_struct}), {unreadable_fallback}))",
        )
        .groupBy("field_name", "value_kind")
        .agg(
            *named(
                known=f"array_contains({known_names}, field_name)",
                messages="count(*)",
                first_seq="min(seq)",
                last_seq="max(seq)",
            )
        )
    )
