"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous stage's output.

A stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory containing ``labels``
and ``benchmark``. Every stage except the last preserves the columns of ``docs``. Rows with a null text or id get no
special treatment, texts are never truncated, and empty input produces empty output. Duplicate rows are kept or
dropped together, except in the second stage, which deduplicates them.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from sunwake.llm.corpus import stored, stored_briefly
from sunwake.llm.decontamination import drop_contaminated
from sunwake.llm.jaccard_join import drop_near_duplicates
from sunwake.llm.packing import split_into_pieces, pack_pieces
from sunwake.llm.quality_model import drop_low_quality, fit_quality_model
from sunwake.llm.queries import load_training_labels
from sunwake.llm.secrets import redact_secrets
from sunwake.llm.tokenizing import load_encoder
from sunwake.sources.dataset import read_repartitioned, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the dataset's labels and drop documents that score below 0.3."""
    return drop_low_quality(
        docs, fit_quality_model(docs, load_training_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (Jaccard threshold of 0.8 over five-word shingles)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in 13-grams that also appear in the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and return each piece's token ids and position in a 2,048-token sequence."""
    pieces = split_into_pieces(docs, load_encoder("byte_bpe_50k.json", end_id=0))
    piece_columns = ("doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32")
    return pack_pieces(pieces).selectExpr(
        *piece_columns, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table.

    Each intermediate result is materialized as Parquet and deleted once the next stage has written its output.
    """
    docs = read_repartitioned(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(stored_briefly(stage(spark, docs, sf_dir)))
        return stored(final_stage(spark, docs, sf_dir))
