"""Audit log of the loads into a table, with each load's label, row counts and timestamp.

A load's entry is stored in the metadata of the commit that holds its rows, so the two are written atomically. Commit
metadata is carried forward through compactions and overwrites, and full pages of entries move to a separate table.
"""

import json
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from sunwake.functions.sql import literal
from sunwake.sources.tables import CommitMetadata, Table

_LOG_ENTRY_SCHEMA = "load_no bigint, label string, total bigint, loaded bigint, failed bigint, loaded_at timestamp"


class LoadReport(NamedTuple):
    total: int
    loaded: int
    failed: int


class LoadLog:
    page_entries = 32

    def __init__(self, table: Table) -> None:
        self._table = table
        self._pages = Table(table.spark, f"{table.path}_loads")

    def read(self) -> DataFrame:
        """Return one row per load: ``load_no`` (1-based), ``label``, the `LoadReport` counts, and ``loaded_at``."""
        recent_entries = self._recent()
        if not self._pages.exists():
            return self._frame(recent_entries)
        return (
            self._pages.read()
            .where(f"load_no < {recent_entries[0]['load_no']}")
            .union(self._frame(recent_entries))
        )

    def find(self, label: str | None) -> LoadReport | None:
        """Return the counts of the load with this label, searching both recent and archived entries."""
        if label is None:
            return None
        entries = [entry for entry in self._recent() if entry["label"] == label]
        if not entries and self._pages.exists():
            entries = self._pages.read().where(f"label = {literal(label)}").collect()
        return (
            LoadReport(*(entries[0][name] for name in LoadReport._fields))
            if entries
            else None
        )

    def repeated(self, label: str | None) -> LoadReport | None:
        """Like `find`, but rerun the post-write hooks if the load exists. For jobs that skip committed loads."""
        if report := self.find(label):
            self._table.announce()
        return report

    def entering(self, label: str | None, report: LoadReport) -> CommitMetadata:
        """Return the commit metadata for the next load, first archiving the recent entries if they fill a page."""
        recent_entries = self._recent()
        last_load_no = recent_entries[-1]["load_no"] if recent_entries else 0
        if len(recent_entries) >= self.page_entries:
            if self._pages.notes().get("last_load", 0) < last_load_no:
                self._pages.append(self._frame(recent_entries), last_load=last_load_no)
            recent_entries = []
        entry = {
            "load_no": last_load_no + 1,
            "label": label,
            "loaded_at": datetime.now(UTC).isoformat(),
        }
        return {"loads": [*recent_entries, entry | report._asdict()]}

    def _recent(self) -> list[dict]:
        return self._table.notes().get("loads", [])

    def _frame(self, entries: list[dict]) -> DataFrame:
        entries_sql = f"from_json({literal(json.dumps(entries))}, 'array<struct<{_LOG_ENTRY_SCHEMA}>>')"
        return self._table.spark.range(0, 1, numPartitions=1).selectExpr(
            f"inline({entries_sql})"
        )
