"""Upload CSV logs. Batch mode appends to history, and stream mode upserts into the latest state.

Invalid records never fail an upload: they go to the store's ``rejected_lines`` with their location and reasons.
"""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.catalog import Catalog
from sunwake.functions.parsing import trim_whitespace
from sunwake.functions.sql import finite_or_null, literal, named
from sunwake.functions.times import floor_div
from sunwake.jobs.setup import create_latest
from sunwake.jobs.state import save_changes, read_device_state
from sunwake.kernels.cells import SUPPLIED_COLUMN
from sunwake.kernels.filling import SLOTS_COLUMN
from sunwake.layout import (
    REQUIRED_TIMESTAMP_FIELD,
    TIMESTAMP_FIELD,
    UPDATED_AT_FIELD,
    device_key,
)
from sunwake.operators.conform import LogFormat
from sunwake.operators.log_audits import (
    RECORD_COUNTS,
    dropped_columns,
    summarize_file_outcomes,
)
from sunwake.operators.series import Series
from sunwake.operators.state import (
    get_latest_cells,
    build_changes_from_slots,
    upsert_cells,
)
from sunwake.session import run_concurrently
from sunwake.sources.loads import LoadReport
from sunwake.sources.logs import LogFolder
from sunwake.sources.scratch import cached, checkpoint_rows
from sunwake.sources.store import Store
from sunwake.sources.tables import Table

logger = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 32 * 2**20

_LINE_LOCATION_COLUMNS = ("file_id", "log_name", "line_no")
_MANIFEST_ENTRY_BYTES = 64


def upload(
    source: LogFolder,
    destination: Store,
    mode: str | None = "stream",
    catalog: Catalog | None = None,
    label: str | None = None,
) -> DataFrame:
    """Route each log to history if its mode is exactly ``batch``, and to the latest state otherwise.

    An ``upload_mode`` in the manifest overrides ``mode`` for that log. Nothing is written if the source is
    missing, or if a log targets the latest state and no catalog is given. Returns one row per manifest entry
    with its ``target``, ``status`` (``done`` or ``missing``) and record counts. ``label`` is an idempotency key:
    retrying a failed upload with the same label performs only the remaining writes, and repeating a successful
    one writes nothing.
    """
    if not source.folder.exists():
        raise FileNotFoundError(f"no logs at {source.folder.path}")
    manifest = source.manifest()
    mode_expr = (
        f"nvl(upload_mode, {literal(mode)})"
        if "upload_mode" in manifest.columns
        else literal(mode)
    )
    manifest = checkpoint_rows(
        manifest.selectExpr(
            "*", f"if({mode_expr} = 'batch', 'history', 'latest') AS target"
        )
    )
    history_manifest, latest_manifest = (
        manifest.where(f"target = '{target}'") for target in ("history", "latest")
    )
    if latest_manifest.isEmpty():
        outcomes_df = load_history(source, destination, history_manifest, label)
    elif catalog is None:
        raise ValueError("stream mode needs a catalog")
    else:
        outcomes_df = merge_latest(
            source.lines(state_columns(catalog)),
            latest_manifest,
            destination,
            catalog,
            label,
        )
        if not history_manifest.isEmpty():
            outcomes_df = outcomes_df.unionByName(
                load_history(source, destination, history_manifest, label)
            )
    status_expr = "if(found, 'done', 'missing') AS status"
    return outcomes_df.selectExpr(
        "file_id", "log_name", "target", status_expr, *RECORD_COUNTS
    )


def load_history(
    source: LogFolder,
    store: Store,
    manifest: DataFrame | None = None,
    label: str | None = None,
) -> DataFrame:
    """Append valid records from the manifest's logs to history, and return the `summarize_file_outcomes` result.

    Ids are assigned in file and line order. Reloading a log appends its records again. Header names with no
    matching history column are recorded in the store's ``dropped_columns``.
    """
    manifest = source.manifest() if manifest is None else manifest
    log_format = LogFormat([REQUIRED_TIMESTAMP_FIELD, *store.history.signals()])
    with cached(
        _parse_log_lines(source.lines(log_format.columns), manifest, log_format.parse)
    ) as parsed_df:
        outcomes_df = checkpoint_rows(summarize_file_outcomes(manifest, parsed_df))
        report, found_count = _summarize_outcomes(outcomes_df)
        if found_count and not store.history.load_log.repeated(label):
            run_concurrently(
                store.spark,
                lambda: store.rejected_lines.append(
                    log_format.rejected(parsed_df, *_LINE_LOCATION_COLUMNS), label
                ),
                lambda: store.dropped_columns.append(
                    dropped_columns(parsed_df, log_format.columns), label
                ),
            )
            default_exprs = (
                f"{device_key()} AS device_id",
                "uploaded_at AS created_at",
            )
            valid_df = log_format.accepted(
                parsed_df, "upload_no", "line_no", *default_exprs
            )
            store.history.append(valid_df, ["upload_no", "line_no"], report, label)
    logger.info("%d logs sent to history: %s", found_count, report)
    return outcomes_df


def state_columns(catalog: Catalog) -> list[str]:
    """Return the column layout that `merge_latest` expects for its input lines."""
    return [*(signal.column for signal in catalog), "id"]


def merge_latest(
    lines: DataFrame,
    manifest: DataFrame,
    store: Store,
    catalog: Catalog,
    label: str | None = None,
    *,
    wall_clock: bool = False,
    own_ids: bool = False,
) -> DataFrame:
    """Upsert valid records from the manifest's logs into the latest state, and return `summarize_file_outcomes`.

    An empty cell keeps the stored value and an infinite value sets it to null. Record timestamps are overwritten:
    each log is replayed at one record per second from its upload time or, with ``wall_clock``, records get the write
    time, which never decreases. With ``own_ids``, a record's ``id`` cell takes precedence over the log's device id.
    """
    log_format = LogFormat(catalog.fields)
    is_publishing = store.publishes()
    id_index = f"layout.places[{len(catalog)}]"
    id_cell = (
        trim_whitespace(
            f"if({id_index} IS NULL, null, split_part(line_text, ',', {id_index} + 1))"
        )
        if own_ids
        else "''"
    )
    lines = lines.selectExpr("*", f"nullif({id_cell}, '') AS own_id")
    with cached(
        _parse_log_lines(
            lines,
            manifest,
            log_format.parse_columns if is_publishing else log_format.parse_supplied,
        )
    ) as parsed_df:
        outcomes_df = checkpoint_rows(summarize_file_outcomes(manifest, parsed_df))
        report, found_count = _summarize_outcomes(outcomes_df)
        if found_count and not store.latest_load_log.repeated(label):
            create_latest(store, catalog)
            store.rejected_lines.append(
                log_format.rejected(parsed_df, *_LINE_LOCATION_COLUMNS), label
            )
            clock_us = max(
                time.time_ns() // 1_000, store.latest.notes().get("clock_us", 0)
            )
            timestamp_expr = (
                f"{clock_us}L"
                if wall_clock
                else "unix_micros(uploaded_at) + line_no * 1000000"
            )
            valid_df = parsed_df.where("bad_cells = 0").selectExpr(
                "*",
                f"coalesce(own_id, {device_key()}) AS id",
                "upload_no AS seq",
                f"{timestamp_expr} AS stamp_us",
            )
            state_df = read_device_state(store, valid_df)
            if is_publishing:
                changes_df = _compute_record_changes(
                    state_df, valid_df, log_format, report.loaded
                )
            else:
                changes_df = _compute_final_state(state_df, valid_df, catalog)
            metadata = {
                "clock_us": clock_us,
                **store.latest_load_log.entering(label, report),
            }
            save_changes(changes_df, store, "log", label, **metadata)
    logger.info("%d logs sent to the latest state: %s", found_count, report)
    return outcomes_df


def split_records(
    lines: DataFrame, catalog: Catalog, accepted: Table, rejected: Table
) -> None:
    """Validate log lines against the full catalog and append each record to either ``accepted`` or ``rejected``."""
    log_format = LogFormat([REQUIRED_TIMESTAMP_FIELD, *catalog.fields])
    location_columns = [
        column for column in _LINE_LOCATION_COLUMNS if column in lines.columns
    ]
    with cached(log_format.parse(lines)) as parsed_df:
        accepted.append(log_format.accepted(parsed_df, *location_columns))
        rejected.append(log_format.rejected(parsed_df, *location_columns))


def _parse_log_lines(
    lines: DataFrame, manifest: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the parsed lines of the manifest's logs, joined to their manifest entries.

    A small manifest is broadcast and joined first, which avoids parsing unlisted logs. A large one requires a
    shuffle join, so lines are parsed first to keep the raw text of valid records out of the shuffle.
    """
    order_expr = (
        "upload_no" if "upload_no" in manifest.columns else "file_id AS upload_no"
    )
    entries_df = manifest.selectExpr(
        "log_name", "file_id", order_expr, "device_id", "uploaded_at"
    )
    size_bytes = entries_df.selectExpr(
        f"sum(octet_length(concat_ws('', log_name, device_id)) + {_MANIFEST_ENTRY_BYTES})"
    ).first()[0]
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        return parse(lines.join(F.broadcast(entries_df), "log_name"))
    return parse(lines).join(entries_df, "log_name")


def _summarize_outcomes(outcomes: DataFrame) -> tuple[LoadReport, int]:
    """Return the total record counts across all logs and the number of logs found."""
    sum_exprs = {name: f"nvl(sum({name}), 0)" for name in LoadReport._fields}
    *counts, found_count = outcomes.agg(
        *named(**sum_exprs, found="count_if(found)")
    ).first()
    return LoadReport(*counts), found_count


def _compute_record_changes(
    state: DataFrame, records: DataFrame, log_format: LogFormat, row_count: int
) -> DataFrame:
    """Return one change row for each of the ``row_count`` records."""
    fields = [*log_format.fields, TIMESTAMP_FIELD, UPDATED_AT_FIELD]
    timestamp_exprs = (
        f"{floor_div('stamp_us', 1_000)} AS timestamp",
        "timestamp_micros(stamp_us) AS updated_at",
    )
    slots_expr = f"concat({SLOTS_COLUMN}, array({len(fields) - 2}, {len(fields) - 1})) AS {SLOTS_COLUMN}"
    updates_df = records.selectExpr(
        "id",
        "seq",
        "file_id",
        "line_no",
        *log_format.values,
        *timestamp_exprs,
        slots_expr,
    )
    series = Series.measure(updates_df, ["id"], ["seq", "line_no"], row_count=row_count)
    return build_changes_from_slots(state, updates_df, fields, series)


def _compute_final_state(
    state: DataFrame, records: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return one row per device. Without subscribers, an aggregation can replace the far more expensive window."""
    timestamp_expr = f"CASE slot - {len(catalog)} WHEN 0 THEN {floor_div('stamp_us', 1_000)} WHEN 1 THEN stamp_us END"
    slots_expr = (
        f"concat({SLOTS_COLUMN}, array({len(catalog)}, {len(catalog) + 1})) AS slots"
    )
    cells_df = (
        records.selectExpr(
            "id",
            "seq",
            "line_no",
            "stamp_us",
            slots_expr,
            f"concat({SUPPLIED_COLUMN}, array(0D, 0D)) AS numbers",
        )
        .selectExpr(
            "* EXCEPT (numbers)", "posexplode_outer(numbers) AS (place, number)"
        )
        .selectExpr("*", "slots[place] AS slot")
        .selectExpr(
            "id",
            "seq",
            "line_no",
            "slot",
            f"{finite_or_null('number')} AS number",
            f"{timestamp_expr} AS whole",
        )
    )
    return upsert_cells(
        state,
        get_latest_cells(cells_df, ["seq", "line_no"]),
        [*catalog.fields, TIMESTAMP_FIELD, UPDATED_AT_FIELD],
    )
