"""Helpers for starting streaming queries with exactly-once semantics.

Spark retries a micro-batch until it completes, and only then advances the checkpoint. Every write carries the
batch's label as an idempotency key, which makes retries safe (see `sunwake.sources.tables`). A stateful job
writes its output first and its state last, so a retry starts from the same state.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sunwake.sources.scratch import checkpoint_rows
from sunwake.sources.store import Store

BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Run:
    """A stream's checkpoint location and trigger interval, such as ``"1 second"``.

    Without an interval, the stream processes the available data and stops; the next run resumes from the checkpoint.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its label."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query id is stored in the checkpoint, so a new checkpoint never reuses an old label.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        return writer.option("checkpointLocation", str(self.checkpoint)).start()

    def start_aggregation(
        self, aggregated_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with the groups updated by each micro-batch.

        Spark commits aggregation state only when the batch is evaluated, so the batch is materialized exactly once
        here, even if ``handler`` skips writes that are already committed.
        """
        return self.start(
            aggregated_df,
            lambda updated_df, label: handler(checkpoint_rows(updated_df), label),
            "update",
        )


class LiveTable:
    """A table split into open (mutable) and finalized rows, so that a batch rewrites only the few open ones."""

    def __init__(self, store: Store, name: str) -> None:
        self._final = store.table(f"{name}/final")
        self._open = store.table(f"{name}/open")

    def exists(self) -> bool:
        return self._open.exists()

    def with_open(self, df: DataFrame) -> DataFrame:
        """Return the union of ``df`` and the open rows."""
        return (
            df.unionByName(self._open.read(), allowMissingColumns=True)
            if self.exists()
            else df
        )

    def advance(self, df: DataFrame, final_condition: str, label: str) -> None:
        """Permanently finalize the rows matching ``final_condition``, and overwrite the open rows with the rest."""
        self._final.append(df.where(final_condition), label)
        self._open.replace(
            df.where(f"NOT ({final_condition})"),
            label,
            final_as_of=self._final.commits.all()[-1].number,
        )

    def read(self) -> DataFrame:
        """Return a snapshot as of the last completed batch, so a row that is being finalized appears exactly once."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self._open.path}")
        open_commit = self._open.commits.all()[-1]
        final_commits = self._final.commits.current(
            self._open.commits.notes(open_commit)["final_as_of"]
        )
        return self._final.read(*final_commits).unionByName(
            self._open.read(open_commit)
        )
