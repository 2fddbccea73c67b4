"""Helpers for normalizing a corpus, materializing intermediate results and joining them back to the input rows."""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sunwake.functions.sql import named
from sunwake.llm.kernels.memory import BATCH_BYTES, Kernel, run_frugally
from sunwake.operators.joins import broadcast_if_small
from sunwake.session import release_native_memory, unless_set
from sunwake.sources.scratch import materialize_to_parquet, temporary_path

# Join key for documents. The text hash distinguishes rows with a duplicate or null id.
DOC_KEY = ("doc_id", "text_key")

# Writes a DataFrame to shared storage and reads it back: either `stored` or the function yielded by `workspace`.
Materializer = Callable[[DataFrame], DataFrame]

_TEXT_EXPR = "coalesce(string(text), '')"
# After a step that runs this long, the cost of releasing driver memory is negligible.
_LONG_STEP_SECONDS = 1


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the `DOC_KEY` columns, a non-null ``text`` column and any extra columns."""
    base_exprs = (
        "bigint(doc_id) AS doc_id",
        f"xxhash64({_TEXT_EXPR}) AS text_key",
        f"{_TEXT_EXPR} AS text",
    )
    return docs.select(*map(F.expr, base_exprs), *extra_columns)


def with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and nest the input columns in a ``row`` struct to avoid name collisions."""
    return select_texts(docs, F.struct("*").alias("row")).drop("text")


def join_documents(
    rows: DataFrame,
    other: DataFrame,
    how: str = "inner",
    also: Sequence[str] = (),
    condition: str = "true",
) -> DataFrame:
    """Join on `DOC_KEY`, the columns in ``also`` and an extra ``condition``. The ``doc_id`` match is null-safe."""
    aliases = {name: f"_other_{name}" for name in (*DOC_KEY, *also)}
    key_conditions = [
        F.expr(f"{name} {'<=>' if name == 'doc_id' else '='} {alias}")
        for name, alias in aliases.items()
    ]
    return rows.join(
        other.withColumnsRenamed(aliases), [*key_conditions, F.expr(condition)], how
    ).drop(*aliases.values())


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose `DOC_KEY` is not in ``excluded``, with their columns unchanged."""
    return join_documents(
        with_row_struct(docs),
        materialize_lookup(excluded.select(*DOC_KEY)),
        "left_anti",
    ).select("row.*")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to a megabyte, since the JVM and Python each hold several off-heap copies of a batch."""
    return unless_set(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_in_arrow(rows: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Like ``mapInArrow``, but emit small output batches and release the kernel's memory on the worker."""
    return rows.mapInArrow(partial(run_frugally, kernel=kernel), schema)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, read it back and clean up its upstream shuffle files."""
    return _write_and_reload(rows, None)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `stored`, but use a temporary path. The data must not be read after the context exits."""
    with temporary_path(rows.sparkSession, "stash") as path:
        yield _write_and_reload(rows, path)


@contextmanager
def workspace() -> Iterator[Materializer]:
    """Yield a `Materializer` for intermediate results. Everything it writes is deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(stored_briefly(rows))


def materialize_with_metrics(
    rows: DataFrame, materialize: Materializer = stored, /, **aggregates: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a DataFrame and compute aggregate metrics during the write. Metrics are 0 for empty input."""
    observation = Observation()
    rows = materialize(rows.observe(observation, *named(**aggregates)))
    return rows, {name: observation.get[name] or 0 for name in aggregates}


def row_location_hash(rows: DataFrame) -> Column:
    """Hash each row's location in a `stored` table. It distinguishes duplicate rows and is stable across retries."""
    metadata = rows.metadataColumn("_metadata")
    return F.xxhash64(metadata["file_name"], metadata["row_index"]).alias("address")


def materialize_lookup(
    rows: DataFrame, materialize: Materializer = stored
) -> DataFrame:
    """Materialize and count a narrow lookup table, and broadcast it if small to avoid shuffling the corpus."""
    rows, metrics = materialize_with_metrics(rows, materialize, rows="count(*)")
    return broadcast_if_small(rows, metrics["rows"])


def _write_and_reload(rows: DataFrame, path: str | None) -> DataFrame:
    spark = rows.sparkSession
    start_time = time.monotonic()
    with (
        unless_set(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        unless_set(spark, "spark.sql.parquet.compression.codec", "zstd"),
        limit_arrow_batch_size(spark),
    ):
        rows = materialize_to_parquet(rows, path)
    if time.monotonic() - start_time > _LONG_STEP_SECONDS:
        release_native_memory(spark)
    return rows
