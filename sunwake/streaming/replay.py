"""Replay a stored table through a streaming job, to rebuild the job's tables or test it on historical data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sunwake.functions.sql import literal
from sunwake.session import get_task_count, unless_set
from sunwake.sources.logs import (
    OPEN_COST_CONF_KEY,
    LogFolder,
    build_archive_manifest,
    restore_archive,
)
from sunwake.sources.scratch import temporary_path
from sunwake.streaming.runs import Run

StreamingJob = Callable[[DataFrame, Run], StreamingQuery]

DEFAULT_BATCH_COUNT = 2

# By default, Spark launches a separate listing task for each new file in a stream.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Opening a text file takes about as long as reading this many bytes from it.
_OPEN_COST_BYTES = 24 * 2**10


def split_into_batches(
    df: DataFrame, order_by: str, deliveries: int
) -> Iterator[DataFrame]:
    """Split rows into consecutive ranges of roughly equal size by ``order_by``, a non-null bigint expression."""
    boundaries = []
    if deliveries > 1:
        quantiles_sql = literal([index / deliveries for index in range(1, deliveries)])
        boundaries = sorted(
            set(
                df.selectExpr(
                    f"percentile_approx({order_by}, {quantiles_sql}, 100)"
                ).first()[0]
                or ()
            )
        )
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        batch_df = (
            df if lower_bound is None else df.where(f"{order_by} > {lower_bound}")
        )
        yield (
            batch_df
            if upper_bound is None
            else batch_df.where(f"{order_by} <= {upper_bound}")
        )


class LandingZone(NamedTuple):
    """A folder that holds incoming data and the checkpoints of the jobs that consume it."""

    folder: str

    def play(
        self,
        df: DataFrame,
        order_by: str,
        *jobs: StreamingJob,
        deliveries: int = DEFAULT_BATCH_COUNT,
    ) -> None:
        """Feed rows to jobs in ``order_by`` order. Jobs stop after each batch and restart from their checkpoints."""
        for batch_df in split_into_batches(df, order_by, deliveries):
            batch_df.write.mode("append").parquet(f"{self.folder}/inbox")
            stream_df = df.sparkSession.readStream.schema(df.schema).parquet(
                f"{self.folder}/inbox"
            )
            for job_index, start_query in enumerate(jobs):
                start_query(
                    stream_df, Run(f"{self.folder}/checkpoint-{job_index}")
                ).awaitTermination()


@contextmanager
def inbox(spark: SparkSession) -> Iterator[LandingZone]:
    with temporary_path(spark, "replay") as folder:
        yield LandingZone(folder)


def replay(
    df: DataFrame,
    order_by: str,
    *jobs: StreamingJob,
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> None:
    """Run `LandingZone.play` in a temporary landing zone, so the jobs start with fresh checkpoints."""
    with inbox(df.sparkSession) as landing_zone:
        landing_zone.play(df, order_by, *jobs, deliveries=deliveries)


def replay_logs(
    files_df: DataFrame,
    archive_df: DataFrame,
    start_query: Callable[[LogFolder, Run], StreamingQuery],
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> None:
    """Like `replay`, but feed archived logs to the job as CSV files in upload order."""
    spark = archive_df.sparkSession
    with temporary_path(spark, "replay") as folder, unless_set(
        spark, _LISTING_PARALLELISM_KEY, get_task_count(spark)
    ):
        log_folder = LogFolder(
            spark, f"{folder}/inbox", build_archive_manifest(files_df)
        )
        for batch_df in split_into_batches(archive_df, "file_id", deliveries):
            restore_archive(batch_df, log_folder.folder.path)
            with unless_set(spark, OPEN_COST_CONF_KEY, _OPEN_COST_BYTES):
                start_query(log_folder, Run(f"{folder}/checkpoint")).awaitTermination()
