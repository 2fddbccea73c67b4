"""Queries that parse the catalog copies in ``format_copies`` and the requests in ``upsert_messages``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sunwake.layout import TIMESTAMP_FIELD
from sunwake.operators import catalogs
from sunwake.operators.messages import (
    audit_fields,
    parse_requests,
    count_rejections_by_reason,
)
from sunwake.sources.dataset import read_catalog, read_repartitioned, read_table
from sunwake.sources.scratch import checkpoint_rows, new_scratch_path

logger = logging.getLogger(__name__)


def signal_catalog(
    spark: SparkSession, data_dir: str, unreadable_path: str | None = None
) -> DataFrame:
    """Return one typed row per catalog copy and signal, in file order.

    Copies that cannot be parsed are written to a new Parquet table, whose path is logged.
    """
    copies = checkpoint_rows(_parse_catalog_copies(spark, data_dir))
    unreadable_copies = copies.where("members IS NULL").drop("members")
    if count := unreadable_copies.count():
        path = unreadable_path or new_scratch_path(spark, "unreadable-copies")
        unreadable_copies.write.parquet(path)
        logger.warning(
            "%d catalog copies are unreadable; they are listed in %s", count, path
        )
    return catalogs.explode_catalog_entries(copies).drop("holder", "group_label")


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the differences between each catalog copy and the active catalog."""
    drift = catalogs.catalog_drift(
        _parse_catalog_copies(spark, data_dir), read_catalog(spark, data_dir)
    )
    return drift.select("copy_id", "signal_name", "difference", "holder")


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and value types that senders use in their requests."""
    return audit_fields(
        read_table(spark, data_dir, "upsert_messages"), read_catalog(spark, data_dir)
    )


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that would be rejected, by reason and field, to help identify faulty firmware."""
    fields = [TIMESTAMP_FIELD, *read_catalog(spark, data_dir).fields]
    return count_rejections_by_reason(
        parse_requests(read_repartitioned(spark, data_dir, "upsert_messages"), fields)
    )


def _parse_catalog_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.parse_documents(
        read_repartitioned(spark, data_dir, "format_copies")
    )
