"""Migrate a store to a new signal catalog, deriving the schema changes from a diff of the two catalogs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from sunwake.catalog import METADATA_COLUMNS, Catalog, CatalogChanges
from sunwake.functions.sql import literal, quoted
from sunwake.layout import signal_fields
from sunwake.sources.store import Store

logger = logging.getLogger(__name__)


def upgrade_catalog(store: Store, old: Catalog, new: Catalog) -> CatalogChanges:
    """Migrate the latest state to one column per signal in ``new``. Must not run concurrently with other writers.

    Added signals start as null, retired signals are dropped, and retyped signals keep their values. The upgrade fails
    if a stored value cannot be cast losslessly, and any failure leaves a complete state readable. A rerun performs
    only the remaining steps. Afterwards, writes that still use a retired signal or an old type are rejected.

    The published changes are migrated too, so subscribers can resume from their current position. In that table,
    past values that cannot be cast losslessly become null.
    """
    changes = old.changes_to(new)
    stored_fields = signal_fields(store.latest.schema())
    if stored_fields != new.fields:
        metadata = store.latest.notes()
        if set(stored_fields) != set(old.fields):
            mismatched_names = sorted(
                {field.name for field in set(stored_fields) ^ set(old.fields)}
            )
            raise ValueError(
                f"the stored state differs from the old catalog in {', '.join(mismatched_names)}"
            )
        if metadata.get("write_no", 0) < store.changes.notes().get("write_no", 0):
            raise ValueError(
                "a published write has not reached the state; repeat the job that failed, then upgrade"
            )
        retired = {*metadata.get("retired", ()), *changes.retired} - {*changes.added}
        store.latest.replace(
            convert_to_catalog(store.latest.read(), new), retired=sorted(retired)
        )
        logger.info("latest state upgraded: %s", changes)
    if store.publishes() and signal_fields(store.changes.schema()) != new.fields:
        store.changes.replace(
            convert_to_catalog(store.changes.read(), new, strict=False)
        )
    return changes


def convert_to_catalog(
    df: DataFrame, catalog: Catalog, *, strict: bool = True
) -> DataFrame:
    """Conform state or change rows to the catalog's signals. Lossy casts fail if ``strict``, otherwise yield null."""
    stored_types = {field.name: field.dataType for field in signal_fields(df.schema)}

    def build_cast_expr(field: StructField) -> str:
        name = quoted(field.name)
        new_type = field.dataType.simpleString()
        if field.name not in stored_types:
            return f"cast(null AS {new_type})"
        if stored_types[field.name] == field.dataType:
            return name
        cast = f"try_cast({name} AS {new_type})"
        error_message = f"concat({literal(f'{field.name} of ')}, id, ' is ', {name}, ', which is no {new_type}')"
        fallback = f"raise_error({error_message})" if strict else "null"
        return f"if(try_cast({cast} AS {stored_types[field.name].simpleString()}) <=> {name}, {cast}, {fallback})"

    metadata_columns = (
        quoted(column) for column in df.columns if column in METADATA_COLUMNS
    )
    return df.selectExpr(
        *metadata_columns,
        *(
            f"{build_cast_expr(field)} AS {quoted(field.name)}"
            for field in catalog.fields
        ),
    )
