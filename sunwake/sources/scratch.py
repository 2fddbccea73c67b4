"""Fault-tolerant storage for intermediate results, so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sunwake.sources.folders import Folder


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset and get a temporary folder, which goes when the process ends;
    executors of a cluster could not reach that.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="sunwake-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for files that a lazy DataFrame will read later."""
    folder = _get_application_folder(spark)
    return folder.child(folder.new_name(prefix))


@contextmanager
def temporary_path(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory and delete it on exit."""
    folder = _get_application_folder(spark)
    name = folder.new_name(prefix)
    try:
        yield folder.child(name)
    finally:
        folder.discard(name)


def _get_application_folder(spark: SparkSession) -> Folder:
    return Folder(
        spark, f"{shared_root(spark)}/sunwake-{spark.sparkContext.applicationId}"
    )


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Like `checkpoint_rows`, but use Parquet, which is far smaller for long strings but changes the partitioning."""
    path = path or new_scratch_path(df.sparkSession, "stash")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across actions within the context. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
