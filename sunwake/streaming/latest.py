"""Streaming jobs that update the latest-state table from records, CSV logs or JSON requests.

A micro-batch reads and writes only the rows of the devices it contains. If the store has publishing enabled,
all of these jobs also write to its change feed.
"""

from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunwake.catalog import Catalog
from sunwake.functions.sql import literal
from sunwake.jobs.setup import create_latest
from sunwake.jobs.state import (
    merge_records,
    publish_records,
    save_changes,
    enable_publishing,
    read_device_state,
)
from sunwake.jobs.upgrade import upgrade_catalog
from sunwake.jobs.upload import merge_latest, state_columns
from sunwake.layout import (
    PRESENT_COLUMN,
    TIMESTAMP_FIELD,
    UPDATED_AT_FIELD,
    drop_unknown_signals,
)
from sunwake.operators import state as rules
from sunwake.operators.messages import (
    parse_requests,
    get_rejected_requests,
    drop_stale_cells,
)
from sunwake.operators.series import Series
from sunwake.sources.logs import LogFolder, parse_split_lines
from sunwake.sources.scratch import cached
from sunwake.sources.store import Store
from sunwake.sources.tables import CommitLog
from sunwake.streaming.runs import BatchHandler, Run


def follow_records(
    records: DataFrame,
    run: Run,
    store: Store,
    catalog: Catalog | None = None,
    *,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Upsert a stream of partial records into the latest state, with one write per device per batch.

    Streaming state tracks the ``seq`` of the latest value for each device and signal, so batches may arrive out of
    order. That state must never expire, grows only with fleet size, and survives catalog changes.
    If ``catalog`` is given, signals outside it are dropped. With ``wall_clock``, the batch's processing time
    replaces each record's own timestamps.
    """
    updates_df = rules.to_state_updates(
        _prepare_records(records, catalog, wall_clock), store.latest.read_if_exists()
    )
    cells_df, fields = rules.get_latest_streaming_cells(updates_df)

    def process_batch(updated_df: DataFrame, label: str) -> None:
        changes = rules.build_upsert_changes(
            read_device_state(store, updated_df),
            rules.resolve_slot_indices(updated_df, fields),
            fields,
        )
        save_changes(changes, store, "merge", label)

    return run.start_aggregation(cells_df, process_batch)


def merge_batches(
    records: DataFrame,
    run: Run,
    store: Store,
    catalog: Catalog | None = None,
    *,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Stateless variant of `follow_records`: ``seq`` orders records within a batch, and later batches take precedence."""
    return run.start(
        _prepare_records(records, catalog, wall_clock),
        lambda batch_df, label: merge_records(batch_df, store, label),
    )


def publish_changes(
    records: DataFrame,
    run: Run,
    store: Store,
    catalog: Catalog | None = None,
    *,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Upsert a stream of records that arrive in ``seq`` order, and publish the resulting state row for each record."""
    records = _prepare_records(records, catalog, wall_clock)
    enable_publishing(store, records)
    return run.start(
        records, lambda batch_df, label: publish_records(batch_df, store, label)
    )


def follow_logs(
    logs: LogFolder,
    run: Run,
    store: Store,
    catalog: Catalog,
    max_files: int | None = None,
    *,
    wall_clock: bool = False,
    own_ids: bool = False,
) -> StreamingQuery:
    """Merge each new log file in a folder into the latest state. See `merge_latest` for the merge semantics."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        lines = parse_split_lines(batch_df, state_columns(catalog))
        merge_latest(
            lines,
            logs.manifest(batch_df),
            store,
            catalog,
            label,
            wall_clock=wall_clock,
            own_ids=own_ids,
        )

    return run.start(logs.stream(max_files), process_batch)


def follow_requests(
    messages: DataFrame, run: Run, store: Store, catalog: Catalog
) -> StreamingQuery:
    """Apply JSON upsert requests, deduplicated by ``seq``. Invalid requests go to the store's ``rejected_messages``.

    The final state is the same as if the requests had arrived in ``seq`` order. The ``seen_requests`` table records
    the fields each request set, and is read only when a batch overlaps the ``seq`` range already applied. Within that
    range, a request found in the table is a duplicate and is skipped. Any other is a late arrival and sets only the
    fields that no later request has set.
    """
    request_fields = [TIMESTAMP_FIELD, *catalog.fields]
    fields = [*request_fields, UPDATED_AT_FIELD]
    field_names_sql = literal([field.name for field in fields])
    updated_at_cell_sql = f"struct({len(request_fields)} AS slot, double(null) AS number, unix_micros(received_at) AS whole)"
    all_cells_sql = f"array_append(cells, {updated_at_cell_sql})"
    seen_table = store.table("seen_requests")
    create_latest(store, catalog)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        min_seq, max_seq = batch_df.selectExpr("min(seq)", "max(seq)").first()
        if max_seq is None:
            return
        last_applied_seq = store.latest.notes().get("last_request", min_seq - 1)
        seen_df = None
        if min_seq <= last_applied_seq:
            seen_df = seen_table.read().where(
                f"seq >= {min_seq} AND batch != {literal(label)}"
            )
            batch_df = batch_df.join(seen_df.where(f"seq <= {max_seq}"), "seq", "anti")
        with cached(parse_requests(batch_df, request_fields)) as requests_df:
            store.rejected_messages.append(get_rejected_requests(requests_df), label)
            updates_df = requests_df.selectExpr(
                "id", "seq", f"if(reason IS NULL, {all_cells_sql}, null) AS cells"
            )
            updated_fields_sql = (
                f"transform(cells, cell -> {field_names_sql}[cell.slot]) AS fields"
            )
            seen_table.append(
                updates_df.selectExpr(
                    "seq", "id", updated_fields_sql, f"{literal(label)} AS batch"
                ),
                label,
            )
            updates_df = updates_df.where("cells IS NOT NULL")
            state_df = read_device_state(store, updates_df)
            if seen_df is not None:
                updates_df = drop_stale_cells(updates_df, seen_df, fields)
            if store.publishes():
                series = Series.measure(updates_df, ["id"], ["seq"])
                changes = rules.build_changes_from_boxed(
                    state_df,
                    rules.box_cells(updates_df.distinct(), fields),
                    fields,
                    series,
                )
            else:
                cells_df = rules.get_latest_cells(
                    updates_df.selectExpr("id", "seq", "inline(cells)"), ["seq"]
                )
                changes = rules.upsert_cells(state_df, cells_df, fields)
            save_changes(
                changes,
                store,
                "request",
                label,
                last_request=max(last_applied_seq, max_seq),
            )

    return run.start(messages, process_batch)


def subscribe(source: Store, run: Run, handler: BatchHandler) -> StreamingQuery:
    """Pass each change in a store's change feed to ``handler`` once, resuming from the last delivered offset.

    The stream only supplies the feed's latest offset. Rows are read from the table itself, so changes that were
    compacted or migrated to a new catalog while the subscriber was offline are also delivered, in their current form.
    """
    offset_log = CommitLog(source.spark, f"{run.checkpoint}/delivered")
    commit_log = source.changes.commits

    def process_batch(batch_df: DataFrame, label: str) -> None:
        delivered_offset = offset_log.notes().get("write_no", 0)
        latest_offset = batch_df.selectExpr("nvl(max(write_no), 0)").first()[0]
        if delivered_offset < latest_offset:
            new_commits = takewhile(
                lambda commit: commit_log.notes(commit)["write_no"] > delivered_offset,
                reversed(commit_log.current()),
            )
            handler(
                source.changes.read(*new_commits).where(
                    f"write_no BETWEEN {delivered_offset + 1} AND {latest_offset}"
                ),
                label,
            )
            offset_log.publish(lambda _: {"write_no": latest_offset}, "replace", label)

    return run.start(source.changes.read_stream().select("write_no"), process_batch)


def follow_changes(source: Store, run: Run, store: Store) -> StreamingQuery:
    """Replicate the latest state of ``source`` to ``store`` via its change feed. Apply catalog upgrades to both."""
    return subscribe(
        source,
        run,
        lambda changes_df, label: store.latest.append(
            rules.get_latest_state_from_changes(changes_df), label
        ),
    )


def upgrade_stream_catalog(
    query: StreamingQuery,
    start_query: Callable[..., StreamingQuery],
    run: Run,
    store: Store,
    old_catalog: Catalog,
    new_catalog: Catalog,
) -> StreamingQuery:
    """Migrate a running stream and its store to a new catalog, and return the replacement query.

    ``query`` must come from ``start_query(run, store, old_catalog)``, where ``start_query`` is one of the jobs above
    with its source bound. Data pending when the query stops is drained under the old catalog. If the upgrade fails,
    no stream is left running, and the old one can be restarted.
    """
    query.stop()
    start_query(Run(run.checkpoint), store, old_catalog).awaitTermination()
    upgrade_catalog(store, old_catalog, new_catalog)
    return start_query(run, store, new_catalog)


def _prepare_records(
    records: DataFrame, catalog: Catalog | None, wall_clock: bool
) -> DataFrame:
    records = records if catalog is None else drop_unknown_signals(records, catalog)
    if not wall_clock:
        return records
    now = F.current_timestamp()
    presence_update = (
        {PRESENT_COLUMN: F.array_append(PRESENT_COLUMN, "timestamp")}
        if PRESENT_COLUMN in records.columns
        else {}
    )
    return records.withColumns(
        {"timestamp": F.unix_millis(now), "received_at": now, **presence_update}
    )
