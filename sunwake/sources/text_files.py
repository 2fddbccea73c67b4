"""Write text files in parallel, one per distinct value of the ``file`` column."""

from functools import partial

from pyspark.sql import DataFrame

from sunwake.kernels.files import write_pieces
from sunwake.sources.folders import Folder


def write_files(
    lines_df: DataFrame, order_by: str, path: str, header: str | None = None
) -> None:
    """Write the ``text`` column, sorted by ``order_by``, to a single part file in each ``file=<name>`` folder.

    All rows of a file must be in the same partition, and the caller is responsible for limiting their number.
    """
    sorted_df = lines_df.sortWithinPartitions("file", order_by).select("file", "text")
    if header is None:
        sorted_df.write.mode("append").partitionBy("file").text(path)
    else:
        # Write the header as the name of a single CSV column, with quoting disabled.
        writer = sorted_df.toDF("file", header).write.mode("append").partitionBy("file")
        writer.csv(path, header=True, sep="\x1f", quote="")


def write_small_files(lines_df: DataFrame, order_by: str, path: str) -> None:
    """Like `write_files`, but for many small files. On a mounted file system, write plain files named by ``file``.

    On such a file system, Spark's writer creates a folder and a checksum per file, spawns a process to set permissions
    on each of the three, and moves them serially on the driver. That overhead far exceeds the cost of writing the text.
    """
    folder = Folder(lines_df.sparkSession, path)
    if (mounted_path := folder.mounted_path()) is None:
        write_files(lines_df, order_by, path)
        return
    folder.create()
    chunks_df = lines_df.sortWithinPartitions("file", order_by).selectExpr(
        "file", r"binary(concat(text, '\n')) AS piece"
    )
    chunks_df.mapInArrow(
        partial(write_pieces, folder=mounted_path), "files long"
    ).write.save(format="noop", mode="append")
