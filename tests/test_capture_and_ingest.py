"""Tests for change data capture and ingestion, from change logs through topics to landed tables."""

import json
import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pytest

from shelfwatch.catalog import JOBS
from shelfwatch.feeds import FEEDS, INVENTORY, ORDERS
from shelfwatch.operators.publishing import decode_changes, encode_changes
from shelfwatch.plans import capture, capture_sql, ingest
from shelfwatch.sources.inputs import read_table, stream_table
from shelfwatch.sources.streams import BATCH_BYTES_SETTING, FILES_IN_ORDER_SETTING
from shelfwatch.streaming.inventory import LowStockWarnings
from shelfwatch.streaming.listener import ChangeListener
from shelfwatch.streaming.orders import OrderDeduplicator, OrderAdmission
from shelfwatch.streaming.windows import WindowAlerts
from tests import plain
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    at,
    collect_dicts,
    run_sql,
    settings,
    read_table_rows,
    collect_tuples,
    write_tables,
)

PUBLISHERS = {
    ORDERS: capture.publish_order_changes,
    INVENTORY: capture.publish_inventory_changes,
}
SHORT_INTERVAL = timedelta(milliseconds=200)

parametrize_feeds = pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)


@contextmanager
def running(spark, job, *arguments):
    """Run a continuous job in a background thread and stop all streaming queries on exit."""
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, *arguments)
        try:
            yield future
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.1)


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@parametrize_feeds
def test_change_encoding_round_trips(spark, awkward_dir, feed):
    changes_df = read_table(spark, awkward_dir, feed.change_table)
    decoded_df = decode_changes(encode_changes(changes_df, feed), feed).select(
        changes_df.columns
    )
    assert (
        decoded_df.count() == changes_df.count()
        and decoded_df.exceptAll(changes_df).isEmpty()
    )


@parametrize_feeds
def test_every_change_is_published_once_as_standard_json(
    spark, awkward_dir, tmp_path, feed
):
    PUBLISHERS[feed](spark, awkward_dir, str(tmp_path))
    published = collect_dicts(PUBLISHERS[feed](spark, awkward_dir, str(tmp_path)))
    changes_by_id = {
        row["change_id"]: row for row in read_table_rows(awkward_dir, feed.change_table)
    }
    assert sorted(row["change_id"] for row in published) == sorted(changes_by_id)
    for row in published:
        change = changes_by_id[row["change_id"]]
        payload = json.loads(row["payload"], parse_constant=pytest.fail)
        document = json.loads(json.dumps(change["full_document"]), parse_constant=str)
        assert payload["fullDocument"] == document
        assert (
            payload["operationType"]
            == row["operation_type"]
            == change["operation_type"]
        )
        assert (row["topic"], row["has_document"]) == (feed.topic, document is not None)
        expected_values = [
            (change["full_document"] or {}).get(key) for key in feed.document.names
        ]
        assert repr([row[name] for name in feed.row.names]) == repr(expected_values)


def test_idle_feed_sends_heartbeats_and_survives_other_feed_crash(
    spark, workspace, tmp_path
):
    data_dir = write_tables(tmp_path / "input", {})
    # Write an invalid Parquet file to crash the inventory feed.
    (tmp_path / "input/inventory_changes.parquet/broken.parquet").write_text(
        "not Parquet"
    )
    listener = ChangeListener(
        workspace, every=SHORT_INTERVAL, heartbeat_period=SHORT_INTERVAL
    )

    def count_heartbeats() -> Counter:
        return Counter(
            row["feed"] for row in collect_dicts(workspace.heartbeats().read())
        )

    def stream_changes(feed):
        return stream_table(spark, data_dir, feed.change_table)

    with running(spark, listener.run, stream_changes) as future:
        wait_until(
            lambda: count_heartbeats()["orders"] >= 5 and len(spark.streams.active) == 1
        )
        initial_counts = count_heartbeats()
        wait_until(lambda: count_heartbeats()["orders"] >= initial_counts["orders"] + 3)
        assert count_heartbeats()["inventory"] <= initial_counts["inventory"] + 1
        wait_until(
            lambda: collect_tuples(workspace.outbox().read(), "alert_type")
            == [("crash",)]
        )
        reports_df = workspace.crash_reports().read()
        assert collect_tuples(reports_df, "feed", "stage") == [("inventory", "publish")]
        write_tables(
            tmp_path / "input", generate_edge_case_tables(seed=4, size=20), part=1
        )
        wait_until(lambda: workspace.topic(ORDERS).read().count() == 20)
    assert len(future.exception().exceptions) == 1


def test_supervisor_restarts_failed_stage_after_input_is_repaired(
    spark, workspace, tmp_path
):
    tables = generate_edge_case_tables(seed=4, size=20)
    data_dir = write_tables(tmp_path / "input", tables)
    part_path = tmp_path / "input/order_changes.parquet/part-0.parquet"
    original_bytes = part_path.read_bytes()
    # Deliberately corrupt the file.
    part_path.write_bytes(bytes(len(original_bytes)))

    def count_published(feed) -> int:
        return workspace.topic(feed).read().count()

    with running(
        spark,
        capture.supervised_feeds,
        spark,
        data_dir,
        workspace.root.path,
        5 * SHORT_INTERVAL,
    ):
        wait_until(
            lambda: count_published(INVENTORY) == 20
            and workspace.crash_reports().read().count()
        )
        assert count_published(ORDERS) == 0
        part_path.write_bytes(original_bytes)
        wait_until(
            lambda: count_published(ORDERS) == 20
            and workspace.landed(ORDERS).read().count()
        )
    assert set(collect_tuples(workspace.crash_reports().read(), "feed", "stage")) == {
        ("orders", "publish")
    }


def test_pipeline_runs_continuously_end_to_end(spark, workspace, tmp_path):
    tables = generate_edge_case_tables(seed=5, size=60)
    data_dir = write_tables(tmp_path / "input", {})
    outbox = WindowAlerts(workspace).table
    with running(
        spark,
        capture.changes_to_alerts,
        spark,
        data_dir,
        workspace.root.path,
        SHORT_INTERVAL,
    ):
        for part in (1, 2):
            batch = {name: rows[part - 1 :: 2] for name, rows in tables.items()}
            write_tables(tmp_path / "input", batch, part)
            expected = collect_tuples(run_sql(capture_sql.CHANGES_TO_ALERTS, data_dir))
            wait_until(lambda: collect_tuples(outbox.read()) == expected)


@pytest.mark.parametrize(
    "job, kind",
    [
        ("stream_dedup_orders", OrderDeduplicator),
        ("stream_order_admission", OrderAdmission),
        ("stream_low_stock_warnings", LowStockWarnings),
    ],
)
def test_order_dependent_stream_processes_new_files(
    spark, workspace, tmp_path, job, kind
):
    data_dir = write_tables(tmp_path / "input", {})
    with running(
        spark, JOBS[job], spark, data_dir, workspace.root.path, SHORT_INTERVAL
    ):
        for part in (1, 2):
            keys = dict.fromkeys(["id", "order_id", "product_id"], str(part))
            timestamps = dict.fromkeys(["timestamp", "landed_ts"], at(part))
            rows = [keys | timestamps | {"requested_quantity": 1, "quantity_after": 0}]
            table_names = ["order_events", "order_requests", "inventory_events"]
            write_tables(tmp_path / "input", dict.fromkeys(table_names, rows), part)
            wait_until(lambda: kind(workspace).table.read().count() == part)


@pytest.mark.parametrize("folder", ["shop_dir", "awkward_dir"])
def test_every_rejected_message_produces_one_dead_letter(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    start_time = datetime.now(UTC)
    expected = []
    for message in read_table_rows(data_dir, "feed_messages"):
        for feed in FEEDS:
            payload = message["value"]
            reason = plain.validate_payload(payload, feed)
            if message["topic"] == feed.topic and isinstance(reason, str):
                raw_payload = (
                    payload.hex().upper()
                    if reason == "invalid_utf8"
                    else payload.decode()
                )
                source_by_prefix = {"invalid": "parse", "bad": f"sink.{feed.name}"}
                source = source_by_prefix.get(reason.partition("_")[0], feed.name)
                expected.append(
                    (message["message_id"], feed.name, source, raw_payload, reason)
                )
    dead_letters_df = ingest.stream_dead_letters(spark, data_dir)
    assert collect_tuples(dead_letters_df.drop("timestamp")) == sorted(expected)
    assert all(
        start_time <= row["timestamp"] <= datetime.now(UTC)
        for row in collect_dicts(dead_letters_df)
    )


def test_restart_simulations_interrupt_before_input_is_exhausted(
    spark, workspace, awkward_dir
):
    capture.change_listener_restart(spark, awkward_dir, workspace.root.path)
    ingest.stream_ingest_restart(spark, awkward_dir, workspace.root.path)
    for feed in FEEDS:
        assert workspace.topic(feed).writer("listener").log.numbers() == [0, 1]
        assert workspace.landed(feed).writer(f"ingest-{feed.name}").log.numbers() == [
            0,
            1,
        ]
        assert workspace.dead_letters().writer(f"ingest-{feed.name}").log.numbers() == [
            0,
            1,
        ]


def test_backlog_is_processed_in_bounded_batches(spark, workspace, tmp_path):
    messages = generate_edge_case_tables(seed=6, size=90)["feed_messages"]
    for part in range(3):
        data_dir = write_tables(
            tmp_path / "input", {"feed_messages": messages[part::3]}, part
        )
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        ingest.stream_ingest_orders(spark, data_dir, workspace.root.path)
    assert workspace.landed(ORDERS).writer("ingest-orders").last_batch() == 2


@pytest.mark.parametrize(
    "landings, in_order, batches", [((2, 1), "false", 1), ((1, 2), "true", 2)]
)
def test_order_dependent_backlog_is_split_only_if_files_are_in_order(
    spark, workspace, tmp_path, landings, in_order, batches
):
    for part, offset_seconds in enumerate(landings):
        orders = [{"id": "a", "order_id": "same", "landed_ts": at(offset_seconds)}]
        data_dir = write_tables(tmp_path / "input", {"order_events": orders}, part)
        os.utime(
            f"{data_dir}/order_events.parquet/part-{part}.parquet", (part + 1, part + 1)
        )
    with settings(spark, {BATCH_BYTES_SETTING: "1", FILES_IN_ORDER_SETTING: in_order}):
        deduplicated_df = JOBS["stream_dedup_orders"](
            spark, data_dir, workspace.root.path
        )
    assert collect_tuples(deduplicated_df, "landed_ts") == [(at(1),)]
    assert (
        len((workspace.progress_folder("clean-orders") / "commits").names()) == batches
    )


@pytest.mark.parametrize("folder", ["shop_dir", "awkward_dir"])
def test_compaction_preserves_orders_and_writes_one_file_per_date(
    spark, request, workspace, folder
):
    data_dir = request.getfixturevalue(folder)
    expected_sql = """
        SELECT timestamp::DATE AS event_date, count(*) AS row_count,
            count(DISTINCT id) AS documents,
            count(*) FILTER (order_status = 'failed') AS failed_rows,
            min(landed_ts) AS first_landed_ts, max(landed_ts) AS last_landed_ts, 1 AS data_files
        FROM order_events GROUP BY event_date"""
    for _ in range(2):
        result_df = ingest.compact_landed_orders(spark, data_dir, workspace.root.path)
        assert_rows_equal(result_df, run_sql(expected_sql, data_dir))


def test_landed_tables_are_compacted_in_place(spark, workspace, tmp_path):
    messages = generate_edge_case_tables(seed=6, size=90)["feed_messages"]
    workspace_dir = workspace.root.path
    for part in range(2):
        data_dir = write_tables(
            tmp_path / "input", {"feed_messages": messages[part::2]}, part
        )
        ingest.stream_dead_letters(spark, data_dir, workspace_dir)
    snapshots = {
        name: table.read().toArrow()
        for name, table in workspace.landed_tables().items()
    }
    partition_stats_df = ingest.compact_landed_tables(
        spark, workspace_dir, workspace_dir
    )
    # Expect one file per date partition and writer; both feeds write dead letters.
    max_files = {"order_events": 1, "inventory_events": 1, "failed_events": 2}
    assert (
        dict(collect_tuples(partition_stats_df, "table_name", "data_files"))
        == max_files
    )
    for name, table in workspace.landed_tables().items():
        assert all("/base/" in file for file in table.read().inputFiles())
        assert_rows_equal(table.read(), snapshots[name])
