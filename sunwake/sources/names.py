"""Register stored tables in the Spark catalog so that they can be queried by name in SQL.

Each name is a view that selects the current commits from an external table over the table's folder. The external table
is partitioned by commit and date, so a filter on ``event_date`` prunes partitions in the catalog before any file is
listed. Marker files in the folder record the registered names, and every writer refreshes the views after a commit.
All sessions that share the catalog, for example through a Hive metastore, then see the write. Dropping a view
unregisters the name without deleting any data.
"""

import re
import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from sunwake.functions.sql import literal, quoted
from sunwake.sources.folders import Folder
from sunwake.sources.tables import Commit, KeyedTable, Table

_NAME_MARKER_PREFIX = "_name-"
_PATH_PROPERTY = "sunwake.path"
_FILES_PROPERTY = "sunwake.files"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def resolve_table_path(spark: SparkSession, name: str) -> str:
    """Return the path of the table registered as ``name``. Unqualified names use the current database."""
    if not (
        path := _read_view_properties(spark, _qualify_name(spark, name)).get(
            _PATH_PROPERTY
        )
    ):
        raise ValueError(f"{name} is not the name of a stored table")
    return path


class TableRegistry:
    def __init__(self, table: Table) -> None:
        self._table = table
        self._folder = table.commits.folder
        self._spark = table.spark
        table.after_write.append(self.refresh)

    def add(self, name: str) -> str:
        """Register the table as ``name``, by default in the current database, and return the qualified name.

        Registration is idempotent. Raises ``ValueError`` if the name belongs to another table or view.
        """
        name = _qualify_name(self._spark, name)
        external_table = self._files_behind(name)
        if not external_table and self._spark.catalog.tableExists(name):
            raise ValueError(f"{name} is the name of another table")
        self._define(name, external_table)
        if not self._folder.exists(_NAME_MARKER_PREFIX + name):
            self._folder.write_text(_NAME_MARKER_PREFIX + name, "")
        return name

    def refresh(self) -> None:
        """Refresh the table's registered views that exist in this session's catalog."""
        for name in (
            marker.removeprefix(_NAME_MARKER_PREFIX)
            for marker in self._folder.names(f"{_NAME_MARKER_PREFIX}*")
        ):
            if external_table := self._files_behind(name):
                self._define(name, external_table)

    def _files_behind(self, name: str) -> str | None:
        """Return the external table backing the view, or None if ``name`` is not registered for this table."""
        properties = _read_view_properties(self._spark, name)
        return (
            properties[_FILES_PROPERTY]
            if properties.get(_PATH_PROPERTY) == self._table.path
            else None
        )

    def _define(self, name: str, previous_table: str | None) -> None:
        """Create or update the view. Sessions cache table schemas, so each schema gets its own external table."""
        sql = self._spark.sql
        path = literal(self._table.path)
        schema = self._table.schema()
        commits = self._table.commits.current()
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        external_table = (
            f"{name}_files_{zlib.crc32(f'{path} {columns_ddl}'.encode()):08x}"
        )
        storage_ddl = f"USING parquet PARTITIONED BY ({', '.join(['`commit`', *self._table.partition_by])}) LOCATION {path}"
        sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({columns_ddl}, `commit` string) {storage_ddl}"
        )

        catalog_partitions = {
            partition
            for (partition,) in sql(f"SHOW PARTITIONS {external_table}").collect()
        }
        catalog_commits = set(map(_get_partition_commit, catalog_partitions))
        if new_partitions := [
            partition
            for commit in commits
            if commit.name not in catalog_commits
            for partition in self._partitions(commit)
        ]:
            sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(map(_partition_spec_sql, new_partitions))}"
            )
        view_query = self._select(
            external_table, ", ".join(map(quoted, schema.names)), commits
        )
        if external_table == previous_table:
            sql(f"ALTER VIEW {name} AS {view_query}")
        else:
            properties = f"{_format_property(_PATH_PROPERTY, self._table.path)}, {_format_property(_FILES_PROPERTY, external_table)}"
            sql(
                f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({properties}) AS {view_query}"
            )

        existing_commits = {commit.name for commit in self._table.commits.all()}
        if stale_partitions := [
            partition
            for partition in catalog_partitions
            if _get_partition_commit(partition) not in existing_commits
        ]:
            sql(
                f"ALTER TABLE {external_table} DROP IF EXISTS {', '.join(map(_partition_spec_sql, stale_partitions))}"
            )
        if previous_table not in (None, external_table):
            sql(f"DROP TABLE IF EXISTS {previous_table}")

    def _partitions(self, commit: Commit) -> list[str]:
        """List a commit's partition paths, such as ``commit=.../event_date=2025-06-01``."""
        paths = [commit.name]
        for column in self._table.partition_by:
            parent_folders = (
                (path, Folder(self._spark, self._folder.child(path))) for path in paths
            )
            paths = [
                f"{path}/{name}"
                for path, folder in parent_folders
                for name in folder.names(f"{column}=*")
            ]
        return paths

    def _select(
        self, external_table: str, columns: str, commits: Sequence[Commit]
    ) -> str:
        """Build the SQL query equivalent to the table's ``read`` method."""

        def build_subquery(selected_commits: Iterable[Commit]) -> str:
            values = ", ".join(
                literal(commit.name.partition("=")[2]) for commit in selected_commits
            )
            return f"(SELECT * FROM {external_table} WHERE `commit` IN ({values}))"

        if len(commits) == 1 or not isinstance(self._table, KeyedTable):
            return f"SELECT {columns} FROM {build_subquery(commits)}"
        base_sql = build_subquery(commits[:1])
        updates_sql = build_subquery(commits[1:])
        ranked_sql = f"(SELECT *, row_number() OVER (PARTITION BY id ORDER BY `commit` DESC) AS _age FROM {updates_sql})"
        unchanged_sql = (
            f"SELECT {columns} FROM {base_sql} ANTI JOIN {updates_sql} USING (id)"
        )
        return f"{unchanged_sql} UNION ALL SELECT {columns} FROM {ranked_sql} WHERE _age = 1"


def _qualify_name(spark: SparkSession, name: str) -> str:
    if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
        raise ValueError(f"{name!r} cannot be the name of a table")
    return (
        name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
    ).lower()


def _format_property(key: str, value: str) -> str:
    """Format a table property in hex, because Spark redacts values containing "url" or "token" (such as "hourly")."""
    return f"'{key}' = '{value.encode().hex()}'"


def _read_view_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Decode the view properties written by `_format_property`. Empty if ``name`` is not a registered view."""
    property_rows = (
        spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        if spark.catalog.tableExists(name)
        else []
    )
    return {
        key: bytes.fromhex(value).decode()
        for key, value in property_rows
        if key in (_PATH_PROPERTY, _FILES_PROPERTY)
    }


def _get_partition_commit(partition: str) -> str:
    return partition.partition("/")[0]


def _partition_spec_sql(partition: str) -> str:
    pairs = (part.split("=") for part in partition.split("/"))
    terms = (
        f"{quoted(column)} = {literal(None if value == _NULL_PARTITION else value)}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(terms)})"
