"""Directory access on any Hadoop-compatible file system, using the session's Hadoop configuration and credentials."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for the file operations that jobs need beyond Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop_path = self._java("hadoop.fs.Path")
        root_path = self._hadoop_path(str(path))
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root_path).toString()
        self._made: set[str] = set()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the directory is only accessible through a Hadoop client."""
        uri = self._hadoop_path(self.path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(
            self._at(""), self._java("hadoop.fs.GlobFilter")(pattern)
        )
        # Fetch all paths as one "{path,path}" string; a Py4J call per entry would take seconds in a large directory.
        joined_paths = self._java("commons.lang3.ArrayUtils").toString(
            self._java("hadoop.fs.FileUtil").stat2Paths(statuses)
        )
        return sorted(name[:-1] for name in joined_paths.split(self.child(""))[1:])

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def modified_ms(self, name: str = "") -> int:
        return self._files.getFileStatus(self._at(name)).getModificationTime()

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name owned by this instance. ``rename`` and ``discard`` accept only owned entries."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def made(self, name: str) -> bool:
        return name in self._made

    def rename(self, old_name: str, new_name: str) -> None:
        self._made.remove(old_name)
        self._move(old_name, new_name)
        self._made.add(new_name)

    @contextmanager
    def filling(self, name: str) -> Iterator[str]:
        """Yield the name of a hidden staging entry, which is renamed to ``name`` on success and deleted on failure."""
        staging_name = self.new_name("_pending")
        try:
            yield staging_name
            self.rename(staging_name, name)
        finally:
            if self.made(staging_name):
                self.discard(staging_name)

    def change_suffixes(self, name: str, old_suffix: str, new_suffix: str) -> None:
        """Change the suffix of the non-empty files in a subdirectory owned by this instance."""
        if not self.made(name):
            raise ValueError(f"{self.child(name)} was not made by this run")

        def rename_file(filename: str) -> None:
            if self.size(f"{name}/{filename}"):
                self._move(
                    f"{name}/{filename}",
                    f"{name}/{filename.removesuffix(old_suffix)}{new_suffix}",
                )

        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    rename_file,
                    Folder(self.spark, self.child(name)).names(f"*{old_suffix}"),
                )
            )

    def shelve(self, name: str, archive_dir: str) -> None:
        """Move any entry intact into an archive subdirectory. This never makes it eligible for ``discard``."""
        self._files.mkdirs(self._at(archive_dir))
        self._move(name, f"{archive_dir}/{name}")

    def discard(self, name: str) -> None:
        self._made.remove(name)
        self._files.delete(self._at(name), True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return self._java("commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _move(self, old_name: str, new_name: str) -> None:
        if self.exists(new_name) or not self._files.rename(
            self._at(old_name), self._at(new_name)
        ):
            raise OSError(f"could not rename {self.child(old_name)} to {new_name}")

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(self.child(name))

    def _java(self, name: str) -> JavaClass:
        return _get_apache_class(self.spark._jvm, name)


@cache
def _get_apache_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, f"org.apache.{name}")
