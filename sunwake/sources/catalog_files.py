"""Readers for catalog documents stored as JSON files."""

from pyspark.sql import DataFrame, SparkSession

from sunwake.catalog import Catalog
from sunwake.operators.catalogs import explode_catalog_entries, parse_documents


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as a single row with its ``path`` and full text ``body``."""
    return spark.read.text(str(path), wholetext=True).selectExpr(
        "_metadata.file_path AS path", "value AS body"
    )


def load_catalog(spark: SparkSession, path: str) -> Catalog:
    """Load a catalog from a JSON file, failing if the file is unreadable or any part of it is malformed."""
    document_df = parse_documents(read_documents(spark, path))
    if not document_df.where("members IS NULL").isEmpty():
        raise ValueError(f"{path} is not a JSON object")
    return Catalog.from_specs(explode_catalog_entries(document_df))
