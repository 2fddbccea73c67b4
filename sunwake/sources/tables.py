"""Parquet tables with atomic, idempotent writes.

Each write is staged in a hidden folder and then renamed to ``commit=<number>.<mode>.<label>``. An ``append`` adds
rows, a ``replace`` supersedes all earlier commits, and a ``merge`` compacts the most recent commits without changing
their rows. Readers never see a partial write, and a write is skipped if a commit with its label still exists. This
requires a single writer per table and a file system with atomic folder renames.

Small commits are compacted as they accumulate, and superseded commits are removed after a grace period, so the folder
listing stays short however long a stream runs. A writer deletes only its own commits; those from earlier runs are
moved to ``_superseded``.
"""

import json
import math
import re
import time
import uuid
from collections.abc import Callable, Sequence
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunwake.layout import empty_dataframe
from sunwake.sources.folders import Folder

CommitMode = Literal["append", "replace", "merge"]
CommitMetadata = dict[str, Any]

GRACE_SECONDS = 900

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_COMMIT_PATTERN = re.compile(
    rf"commit=(\d+)\.(append|replace|merge)\.({_LABEL_PATTERN.pattern})"
)
_METADATA_FILE = "_notes.json"
_SUPERSEDED_MARKER = "_superseded"


class Commit(NamedTuple):
    name: str
    number: int
    mode: str
    label: str

    @property
    def first(self) -> int:
        """The lowest commit number that this commit covers. A merge commit stores it as the prefix of its label."""
        if self.mode == "merge":
            return int(self.label.partition("-")[0])
        return self.number if self.mode == "append" else 0


class CommitLog:
    """Tracks the committed writes in a folder, independently of their file format."""

    def __init__(
        self, spark: SparkSession, path: str, grace_seconds: float | None = None
    ) -> None:
        self.folder = Folder(spark, path)
        self.grace_seconds = GRACE_SECONDS if grace_seconds is None else grace_seconds

    def all(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_PATTERN.fullmatch, self.folder.names("commit=*"))
        )
        return [
            Commit(match[0], int(match[1]), match[2], match[3]) for match in matches
        ]

    def current(self, as_of: float = math.inf) -> list[Commit]:
        """Return the commits in the latest snapshot, or in the snapshot at commit number ``as_of``, oldest first."""
        commits = []
        for commit in reversed(self.all()):
            if commit.number <= as_of:
                commits.append(commit)
                as_of = commit.first - 1
        return commits[::-1]

    def superseded(self) -> list[str]:
        """Return the paths of superseded commits, which new readers no longer use."""
        active_commits = set(self.current())
        archive_folder = Folder(
            self.folder.spark, self.folder.child(_SUPERSEDED_MARKER)
        )
        return [
            *map(archive_folder.child, archive_folder.names("commit=*")),
            *(
                self.path(commit)
                for commit in self.all()
                if commit not in active_commits
            ),
        ]

    def find(self, label: str | None) -> Commit | None:
        return next((commit for commit in self.all() if commit.label == label), None)

    def path(self, commit: Commit) -> str:
        return self.folder.child(commit.name)

    def notes(self, commit: Commit | None = None) -> CommitMetadata:
        """Return the metadata of a commit (by default the latest), or an empty dict if there are no commits."""
        commit = commit or next(reversed(self.all()), None)
        return (
            json.loads(self.folder.read_text(f"{commit.name}/{_METADATA_FILE}"))
            if commit
            else {}
        )

    def publish(
        self,
        write_fn: Callable[[str], CommitMetadata | None],
        mode: CommitMode,
        label: str | None = None,
    ) -> Commit | None:
        """Run ``write_fn`` on a staging folder and commit it with the returned metadata, or abort if that is None."""
        label = label or uuid.uuid4().hex
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label has only letters, digits, '_' and '-', unlike {label!r}"
            )
        previous_commits = self.all()
        if existing_commit := next(
            (commit for commit in previous_commits if commit.label == label), None
        ):
            return existing_commit
        number = previous_commits[-1].number + 1 if previous_commits else 0
        commit = Commit(f"commit={number:010d}.{mode}.{label}", number, mode, label)
        staging_dir = self.folder.new_name("_pending")
        try:
            if (metadata := write_fn(self.folder.child(staging_dir))) is None:
                return None
            self.folder.write_text(
                f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata)
            )
            if self.all()[-1:] != previous_commits[-1:]:
                raise RuntimeError(
                    f"another writer changed {self.folder.path} during this write"
                )
            self.folder.rename(staging_dir, commit.name)
        finally:
            if self.folder.made(staging_dir):
                self.folder.discard(staging_dir)
        # Skip cleanup after a merge, since the append that follows may still read the commits it superseded.
        if mode != "merge":
            self._retire([*previous_commits, commit])
        return commit

    def _retire(self, commits: Sequence[Commit]) -> None:
        """Delete or archive superseded commits once the grace period for in-flight readers has expired."""
        active_commits: list[Commit] = []
        for commit in commits:
            while active_commits and active_commits[-1].number >= commit.first:
                if (
                    max(time.time() - self.folder.modified_ms(commit.name) / 1000, 0)
                    < self.grace_seconds
                ):
                    return
                if self.folder.made(name := active_commits.pop().name):
                    self.folder.discard(name)
                else:
                    self.folder.shelve(name, _SUPERSEDED_MARKER)
            active_commits.append(commit)


class Table:
    """A Parquet table backed by a `CommitLog`. Each commit's metadata holds the schema and any totals from its writer.

    A write fails if a ``required`` column contains a null or if an append changes a column's type. Compacted files
    are sorted by ``sort_by``.
    """

    # Compaction starts once the latest ``merge_commits`` commits total at most ``merge_bytes``.
    merge_commits = 32
    merge_bytes: float = 2**30

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        required: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.commits = CommitLog(spark, path)
        self.path = self.commits.folder.path
        self.partition_by = list(partition_by)
        self.required = list(required)
        self.sort_by = list(sort_by)
        self.after_write: list[Callable[[], None]] = []

    def exists(self) -> bool:
        return bool(self.commits.all())

    def notes(self) -> CommitMetadata:
        return self.commits.notes()

    def schema(self) -> StructType:
        """Return the declared schema. Unlike the schema of a scan, it marks required columns as non-nullable."""
        metadata = self.notes()
        if not metadata:
            raise FileNotFoundError(f"no table at {self.path}")
        return StructType.fromJson(metadata["schema"])

    def read(self, *commits: Commit) -> DataFrame:
        """Read the current snapshot, or only the given commits."""
        return self._scan(commits or self.commits.current()).drop("commit")

    def read_if_exists(self) -> DataFrame | None:
        return self.read() if self.exists() else None

    def read_stream(self) -> DataFrame:
        """Stream appended rows. Appends compacted more than the grace period ago are available only through `read`."""
        return (
            self.spark.readStream.schema(self.schema())
            .parquet(f"{self.path}/commit=*.append.*")
            .drop("commit")
        )

    def append(
        self, rows: DataFrame, label: str | None = None, **notes: Any
    ) -> Commit | None:
        """Append rows. If ``rows`` is empty and the table already exists, no commit is created."""
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        return self.write(
            observed_df,
            "append",
            label,
            lambda: notes if observation.get["rows"] or not self.exists() else None,
        )

    def appended(
        self, rows: DataFrame, label: str | None = None, **notes: Any
    ) -> DataFrame:
        """Like `append`, but return the committed rows. A retry returns the rows of the write that succeeded."""
        commit = self.append(rows, label, **notes)
        return self.read(commit) if commit else empty_dataframe(self.spark, rows.schema)

    def replace(
        self, rows: DataFrame, label: str | None = None, **notes: Any
    ) -> Commit:
        return self.write(rows, "replace", label, notes=lambda: notes)

    def write(
        self,
        rows: DataFrame,
        mode: CommitMode,
        label: str | None = None,
        notes: Callable[[], CommitMetadata | None] = dict,
    ) -> Commit | None:
        """Commit rows. ``notes`` is called after they are written and returns metadata updates, or None to abort."""

        def write_parquet(path: str) -> CommitMetadata | None:
            if (previous_metadata := self.notes()) and mode == "append":
                _validate_column_types(
                    StructType.fromJson(previous_metadata["schema"]), rows.schema
                )
            _enforce_not_null(rows, self.required).write.partitionBy(
                self.partition_by
            ).parquet(path)
            schema = StructType()
            for field in rows.schema:
                schema.add(
                    field.name, field.dataType, nullable=field.name not in self.required
                )
            return (
                None
                if (new_metadata := notes()) is None
                else {**previous_metadata, **new_metadata, "schema": schema.jsonValue()}
            )

        # Compact before appending, so the latest append keeps its own folder and label until the next one.
        if (
            mode == "append"
            and (commits_to_compact := self._piled_up())
            and not self.commits.find(label)
        ):
            compacted_df = self.read(*commits_to_compact).hint(
                "rebalance", *self.partition_by
            )
            compacted_df = (
                compacted_df.sortWithinPartitions(self.sort_by)
                if self.sort_by
                else compacted_df
            )
            self.write(
                compacted_df,
                "merge",
                f"{commits_to_compact[0].first}-{commits_to_compact[-1].number}",
            )
        commit = self.commits.publish(write_parquet, mode, label)
        self.announce()
        return commit

    def announce(self) -> None:
        """Run the post-write hooks. A retried write reruns them, since the first attempt may have failed here."""
        for hook in self.after_write:
            hook()

    def _piled_up(self) -> list[Commit]:
        """Select commits to compact, from the oldest no larger than all later ones combined, to limit write amplification."""
        commits = self.commits.current()
        if len(commits) < self.merge_commits:
            return []
        start, sizes = len(commits), []
        for index, commit in reversed(list(enumerate(commits))):
            size = self.commits.folder.size(commit.name)
            if size + sum(sizes) > self.merge_bytes:
                break
            if size <= sum(sizes):
                start = index
            sizes.append(size)
        return commits[start:] if len(sizes) >= self.merge_commits else []

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.schema(self.schema()).option("basePath", self.path)
        return reader.parquet(*map(self.commits.path, commits))


class KeyedTable(Table):
    """A merge-on-read table keyed by ``id``. An append upserts complete rows and must have at most one row per id.

    The cost of a write is therefore proportional to the changed rows. Compaction rewrites the remaining rows only
    after an equal number of bytes has been appended.
    """

    merge_commits = 8
    merge_bytes = math.inf

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, required=["id"])

    def read(self, *commits: Commit, ids: DataFrame | None = None) -> DataFrame:
        """Read the latest row per ``id`` from the table or the given commits, optionally filtered to ``ids``."""
        commits = commits or self.commits.current()
        if ids is not None:
            return _get_latest_rows(
                self._scan(commits).join(ids.select("id").distinct(), "id", "semi"),
                len(commits),
            )
        base_df = self._scan(commits[:1]).drop("commit")
        delta_commits = commits[1:]
        if not delta_commits:
            return base_df
        return base_df.join(self._scan(delta_commits), "id", "anti").unionByName(
            _get_latest_rows(self._scan(delta_commits), len(delta_commits))
        )


def _get_latest_rows(rows: DataFrame, commit_count: int) -> DataFrame:
    if commit_count > 1:
        row_number_sql = (
            "row_number() OVER (PARTITION BY id ORDER BY commit DESC) AS _age"
        )
        rows = rows.selectExpr("*", row_number_sql).where("_age = 1")
    return rows.drop("_age", "commit")


def _validate_column_types(stored: StructType, incoming: StructType) -> None:
    stored_types = {field.name: field.dataType.simpleString() for field in stored}
    for field in incoming:
        if (
            stored_types.get(field.name, incoming_type := field.dataType.simpleString())
            != incoming_type
        ):
            raise ValueError(
                f"{field.name} is stored as {stored_types[field.name]}, and cannot be appended as {incoming_type}"
            )


def _enforce_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    null_checks = {
        name: F.coalesce(name, F.raise_error(f"null in the required column {name}"))
        for name in columns
    }
    return rows.withColumns(null_checks) if null_checks else rows
