"""Tests that streams produce the same tables regardless of micro-batch boundaries or write failures."""

import re
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from sunwake.jobs.setup import set_up_tables
from sunwake.jobs.state import merge_records, seed
from sunwake.operators.series import Series
from sunwake.plans import discover_queries
from sunwake.plans.statements import load_statement
from sunwake.sources.logs import LogFolder
from sunwake.sources.store import Store
from sunwake.sources.tables import CommitLog, Table
from sunwake.streaming import alerts, archive, drives, latest, silences, windows
from sunwake.streaming.runs import Run
from tests.support import (
    SMALL_CATALOG,
    assert_same_rows,
    assert_same_table,
    get_executed_plan,
    make_records_df,
    run_sql,
    to_tuples,
)


@pytest.mark.parametrize(
    "name, last_table",
    [
        ("stream_latest", "latest"),
        ("stream_upload_latest", "latest"),
        ("stream_resume", "latest"),
        ("stream_changes", "latest"),
        ("publish_state_writes", "latest"),
        ("stream_history_append", "history"),
        ("stream_drop_resends", "first_arrivals"),
        ("stream_window_stats", "windows/open"),
        ("stream_drive_sessions", "drives/open"),
        ("stream_range_alerts", "open_alerts"),
        ("stream_link_silences", "pauses/open"),
    ],
)
def test_recovers_from_failures_before_and_after_last_write_of_batch(
    spark, datasets, monkeypatch, name, last_table
):
    pending_failures = ["before", "after"]
    original_publish = CommitLog.publish
    original_start = Run.start

    def failing_publish(commits, write, mode, label=None):
        is_later_batch = label and label.endswith(("-1", "-2"))
        if (
            pending_failures
            and is_later_batch
            and commits.folder.path.endswith(last_table)
        ):
            if pending_failures.pop(0) == "after":
                original_publish(commits, write, mode, label)
            raise OSError("a failure made up for the test")
        return original_publish(commits, write, mode, label)

    def start_with_retries(*args):
        while True:
            query = original_start(*args)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as error:
                assert "made up for the test" in str(error)

    monkeypatch.setattr(CommitLog, "publish", failing_publish)
    monkeypatch.setattr(Run, "start", start_with_retries)
    result_df = discover_queries()[name](spark, datasets["awkward"], deliveries=3)
    assert not pending_failures
    assert_same_table(result_df, run_sql(load_statement(name), datasets["awkward"]))


def make_messages_df(spark, *bodies: str) -> DataFrame:
    messages_df = spark.createDataFrame(enumerate(bodies), "seq long, body string")
    return messages_df.selectExpr("*", "timestamp_seconds(seq) AS received_at")


@pytest.mark.parametrize("publish", [False, True])
def test_late_request_updates_only_fields_not_set_by_newer_requests(
    spark, store, deliver, publish
):
    bodies = [
        '{"id": "a", "soc": 1}',
        '{"id": "b", "soc": 2, "speed": 2}',
        "[]",
        '{"id": "b", "soc": null}',
    ]
    messages_df = make_messages_df(spark, *bodies)
    set_up_tables(store, SMALL_CATALOG, publish=publish)
    for batch_filter in ("seq = 3", "seq < 3", "true"):
        deliver(
            partial(latest.follow_requests, catalog=SMALL_CATALOG),
            messages_df.where(batch_filter),
        )
    state_df = (
        store.latest.read()
        .where("id != 'latest'")
        .selectExpr("id", "soc", "speed", "unix_seconds(updated_at)")
    )
    assert_same_rows(state_df, [("a", 1.0, None, 0), ("b", None, 2.0, 3)])
    assert to_tuples(store.rejected_messages.read().select("seq")) == [(2,)]
    assert store.publishes() == publish and (
        not publish or store.changes.read().count() == 4
    )


def test_each_request_is_published_with_full_row(spark, store, deliver):
    set_up_tables(store, SMALL_CATALOG)
    messages_df = make_messages_df(
        spark,
        '{"timestamp": 2000, "speed": 10}',
        '{"id": "latest", "timestamp": 1000, "soc": 80}',
        '{"id": "car2", "timestamp": 3000, "speed": 5}',
        '{"id": "latest", "timestamp": 4000, "speed": null}',
    )
    deliver(
        partial(latest.follow_requests, catalog=SMALL_CATALOG),
        messages_df.union(messages_df),
    )
    seed(spark.sql("SELECT 0L AS seq, 'latest' AS id, 100F AS soc"), store)
    changes_df = store.changes.read().sort("write_no", "seq")
    assert to_tuples(
        changes_df.select(
            "writer", "change_type", "id", "timestamp", "speed", "soc", "pack_voltage"
        )
    ) == [
        ("seed", "INSERT", "latest", 0, 0, 100, 105),
        ("request", "UPDATE", "latest", 2000, 10, 100, 105),
        ("request", "UPDATE", "latest", 1000, 10, 80, 105),
        ("request", "INSERT", "car2", 3000, 5, None, None),
        ("request", "UPDATE", "latest", 4000, None, 80, 105),
    ]


def test_log_stream_supports_wall_clock_timestamps_and_per_record_ids(
    spark, store, tmp_path
):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.csv").write_text(
        "timestamp,ID,soc,speed\n1,,5,6\n2, 007 ,7\n3,,bad\n4,,Infinity\n"
    )
    set_up_tables(store, SMALL_CATALOG)
    logs = LogFolder(spark, tmp_path / "logs", device_id="car")
    started_ms = time.time_ns() // 1_000_000
    run_config = Run(tmp_path / "position")
    latest.follow_logs(
        logs, run_config, store, SMALL_CATALOG, wall_clock=True, own_ids=True
    ).awaitTermination()
    changes_df = store.changes.read().where("writer = 'log'")
    expected = [
        (1, "INSERT", "car", 5.0, 6.0),
        (2, "INSERT", "007", 7.0, None),
        (4, "UPDATE", "car", None, 6.0),
    ]
    assert_same_rows(
        changes_df.select("line_no", "change_type", "id", "soc", "speed"), expected
    )
    for timestamp, updated_ms in to_tuples(
        changes_df.selectExpr("timestamp", "unix_millis(updated_at)")
    ):
        assert started_ms <= timestamp == updated_ms <= time.time_ns() // 1_000_000


def test_live_feed_matches_reference_sql_except_for_timestamps(spark, data_dir):
    feed_df = discover_queries()["live_upload_feed"](spark, data_dir)
    assert_same_table(
        feed_df.drop("timestamp", "updated_at"),
        run_sql(load_statement("log_changes"), data_dir),
    )


def test_single_device_batch_does_not_scan_or_rewrite_other_devices(
    spark, store, deliver, monkeypatch
):
    merge_records(
        make_records_df(
            spark, *({"device_id": f"car-{i}", "soc": 1.0} for i in range(300))
        ),
        store,
    )
    original_scan = Series.scan
    scanned_row_counts = []

    def counting_scan(series: Series, df: DataFrame, /, **scans) -> DataFrame:
        scanned_row_counts.append(df.count())
        return original_scan(series, df, **scans)

    monkeypatch.setattr(Series, "scan", counting_scan)
    deliver(
        latest.publish_changes,
        make_records_df(spark, {"device_id": "car-7", "speed": 2.0}),
    )
    written_df = store.latest.read(store.latest.commits.current()[-1])
    assert scanned_row_counts == [2] and to_tuples(
        written_df.select("id", "soc", "speed")
    ) == [("car-7", 1, 2)]
    assert store.latest.read().count() == 300


def test_lagging_subscriber_catches_up_on_compacted_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sunwake.sources.tables.GRACE_SECONDS", 0)
    store = Store(spark, tmp_path / "store")
    received = []
    store.changes.merge_commits = 3

    def collect_batch(batch_df: DataFrame, label: str) -> None:
        received.extend(row.soc for row in batch_df.sort("write_no").collect())

    set_up_tables(store, SMALL_CATALOG)
    for soc in range(6):
        merge_records(make_records_df(spark, {"soc": float(soc)}), store)
        if soc in (0, 4, 5):
            latest.subscribe(
                store, Run(tmp_path / "subscriber"), collect_batch
            ).awaitTermination()
    assert received == [100, *range(6)] and len(store.changes.commits.all()) <= 4


def test_deduplicates_resends_without_shuffling_stored_partition(
    spark, store, deliver, monkeypatch
):
    records_df = make_records_df(
        spark,
        {"timestamp": 5},
        {"timestamp": 5},
        {},
        {"timestamp": 5},
        {"timestamp": 7},
        {},
    )
    deliver(archive.drop_resends, records_df.where("seq < 3"))
    original_append, plans = Table.append, []

    def capture_plan_and_append(table: Table, df: DataFrame, label: str):
        df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 1_000)
        plans.append(get_executed_plan(df))
        return original_append(table, df, label)

    monkeypatch.setattr(Table, "append", capture_plan_and_append)
    deliver(archive.drop_resends, records_df.where("seq >= 3"))
    assert sorted(row.seq for row in archive.first_arrivals(store).collect()) == [
        0,
        2,
        4,
        5,
    ]
    stored_side_plan = re.search(
        r"BroadcastHashJoin [^\n]*LeftSemi(.*?FileScan[^\n]*)", plans[0], re.DOTALL
    )[1]
    assert (
        "Exchange" not in stored_side_plan
        and "LessThanOrEqual(timestamp,7)" in stored_side_plan
    )


def test_alert_is_raised_outside_range_and_cleared_at_boundary(spark, store, deliver):
    records_df = make_records_df(
        spark,
        *({"speed": speed} for speed in (100.0, 100.5, -1.0, float("nan"), None, 0.0)),
    )
    for batch_filter in ("seq < 2", "seq >= 2"):
        deliver(
            partial(alerts.watch_ranges, catalog=SMALL_CATALOG),
            records_df.where(batch_filter),
        )
    expected = [
        (1, "speed", "latest", "raised", 100.5),
        (5, "speed", "latest", "cleared", 0.0),
    ]
    assert_same_rows(store.table("range_alerts").read(), expected)


def test_alerts_join_values_without_broadcasting_readings(spark, tmp_path):
    make_records_df(spark, {"speed": 100.5}, {"speed": 3.0}).write.parquet(
        f"{tmp_path}/records"
    )
    alerts_df = alerts.range_alerts(
        spark.read.parquet(f"{tmp_path}/records"), SMALL_CATALOG.pick(["speed"])
    )
    assert re.findall(r"(\w+Join) \[seq#", get_executed_plan(alerts_df)) == [
        "SortMergeJoin"
    ]
    assert_same_rows(
        alerts_df.select("alert", "signal_value"), [("raised", 100.5), ("cleared", 3.0)]
    )


def test_request_redelivery_is_idempotent(spark, store, deliver):
    # The second body is intentionally truncated.
    bodies = [
        '{"soc": 1, "speed": 5}',
        '{"so',
        '{"soc": 2, "speed": null, "tstamp_unix": 9007199254740993}',
    ]
    messages_df = make_messages_df(spark, *bodies)
    job = partial(latest.follow_requests, catalog=SMALL_CATALOG)
    deliver(job, messages_df.union(messages_df))
    deliver(job, messages_df.where("seq < 2"))
    assert to_tuples(store.latest.read().select("soc", "speed", "tstamp_unix")) == [
        (2, None, 2**53 + 1)
    ]
    assert to_tuples(store.rejected_messages.read().select("seq", "reason")) == [
        (1, "unreadable")
    ]


def test_subscriber_receives_each_change_exactly_once(spark, store, deliver, tmp_path):
    records_df = make_records_df(spark, {"soc": 1.0}, {"speed": 2.0}, {})
    received = []

    def collect_batch(batch_df: DataFrame, label: str) -> None:
        received.extend(
            to_tuples(batch_df.select("seq", "change_type", "soc", "speed"))
        )

    deliver(latest.publish_changes, records_df.where("seq = 0"))
    subscriber = Run(tmp_path / "subscriber", interval="100 milliseconds").start(
        store.changes.read_stream(), collect_batch
    )
    deliver(latest.publish_changes, records_df.where("seq > 0"))
    subscriber.processAllAvailable()
    subscriber.stop()
    assert sorted(received) == [
        (0, "INSERT", 1, None),
        (1, "UPDATE", 1, 2),
        (2, "UPDATE", 1, 2),
    ]
    assert to_tuples(store.latest.read().select("id", "soc", "speed")) == [
        ("latest", 1, 2)
    ]


def test_subscriber_can_replicate_state(spark, store, deliver, tmp_path):
    records_df = make_records_df(
        spark, {"soc": 1.0}, {"device_id": "a"}, {"soc": 2.0}, {"speed": 3.0}
    )
    replica = Store(spark, tmp_path / "copy")
    for batch_filter in ("seq < 2", "seq >= 2"):
        deliver(latest.publish_changes, records_df.where(batch_filter))
        latest.follow_changes(
            store, Run(tmp_path / "subscriber"), replica
        ).awaitTermination()
    assert_same_rows(replica.latest.read(), store.latest.read())


def make_arrivals_df(spark, *rows: tuple[str, int, int | None]) -> DataFrame:
    """Build records from (device ID, arrival time, event time) tuples, with both times in seconds."""
    return spark.createDataFrame(
        rows, "device_id string, seq long, event long"
    ).selectExpr(
        "device_id",
        "seq",
        "timestamp_seconds(seq) AS received_at",
        "event * 1000 AS timestamp",
        "false AS bps_fault",
        *(f"1F AS {signal}" for signal in windows.SIGNALS),
    )


def test_silence_is_reported_as_open_then_only_as_closed(spark, store, deliver):
    def read_reported_silences() -> DataFrame:
        return silences.read_silences(store).selectExpr(
            "device_id", "unix_seconds(last_heard)", "unix_seconds(resumed_at)"
        )

    deliver(
        silences.track_silences,
        make_arrivals_df(spark, ("a", 0, None), ("b", 1, None), ("b", 31, None)),
    )
    assert to_tuples(read_reported_silences()) == [("a", 0, None)]
    deliver(silences.track_silences, make_arrivals_df(spark, ("a", 61, None)))
    assert to_tuples(read_reported_silences()) == [("a", 0, 61)]


def test_late_record_merges_drive_sessions_and_closed_sessions_are_evicted(
    spark, store, deliver
):
    def collect_sessions() -> list[tuple]:
        return sorted(
            to_tuples(
                drives.drives(store).selectExpr(
                    "start_ms div 1000", "end_ms div 1000", "records"
                )
            )
        )

    deliver(drives.track_drives, make_arrivals_df(spark, ("a", 0, 0), ("a", 900, 600)))
    assert collect_sessions() == [(0, 0, 1), (600, 600, 1)]
    deliver(
        drives.track_drives,
        make_arrivals_df(spark, ("a", 900, 300), ("a", 5_000, 5_000)),
    )
    assert collect_sessions() == [(0, 600, 3), (5_000, 5_000, 1)]
    assert store.table("drives/open").read().count() == 1


def test_missing_future_and_late_timestamps_are_quarantined_with_reason(
    spark, store, deliver
):
    deliver(
        windows.set_aside_untimely,
        make_arrivals_df(
            spark, ("a", 1, None), ("a", 2, 603), ("a", 601, 0), ("a", 602, 2)
        ),
    )
    quarantined_df = store.table("untimely_records").read().select("seq", "reason")
    assert_same_rows(
        quarantined_df, [(1, "no_timestamp"), (2, "in_the_future"), (601, "too_old")]
    )


def test_oldest_allowed_event_is_counted_after_newest_allowed_event(
    spark, store, deliver
):
    for event_time in (9_029, 10_229, 10_229, 9_029):
        deliver(
            windows.track_windows, make_arrivals_df(spark, ("a", 9_629, event_time))
        )
    counts_df = windows.read_window_stats(store).selectExpr(
        "window_start_ms div 1000", "records"
    )
    assert_same_rows(counts_df, [(8_970, 2), (9_000, 2), (10_170, 2), (10_200, 2)])


def test_out_of_order_batch_does_not_overwrite_newer_values(spark, store, deliver):
    records_df = make_records_df(spark, {"soc": 1.0, "speed": 1.0}, {"soc": 2.0})
    deliver(latest.follow_records, records_df.where("seq = 1"))
    deliver(latest.follow_records, records_df.where("seq = 0"))
    assert to_tuples(store.latest.read().select("soc", "speed")) == [(2, 1)]


@pytest.mark.parametrize("job", [latest.follow_records, latest.publish_changes])
def test_record_stream_supports_wall_clock_timestamps(spark, store, deliver, job):
    started_ms = time.time_ns() // 1_000_000
    deliver(partial(job, wall_clock=True), make_records_df(spark, {"timestamp": 7}))
    [(timestamp, updated_ms)] = to_tuples(
        store.latest.read().selectExpr("timestamp", "unix_millis(updated_at)")
    )
    assert started_ms <= timestamp == updated_ms <= time.time_ns() // 1_000_000
