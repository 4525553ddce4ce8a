"""Boundary tests for the liveness and backlog alerts."""

import pytest

from shelfwatch.operators import backlog, liveness
from shelfwatch.plans import monitoring, monitoring_sql
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    run_sql,
    collect_tuples,
    write_tables,
)


def test_reports_only_heartbeat_gaps_longer_than_one_minute(spark):
    heartbeats_df = create_df(
        spark, "heartbeats", [(1, "orders", at(s)) for s in (0, 60, 60, 90, 200, 999)]
    )
    assert collect_tuples(liveness.find_heartbeat_gaps(heartbeats_df, at(300))) == [
        ("orders", 1, at(90), at(200), 110.0, False),
        ("orders", 1, at(200), at(300), 100.0, True),
    ]


def test_late_heartbeats_split_then_remove_outage(spark, workspace, tmp_path):
    batches = [
        ((0, 200), [(0, 200)]),
        ((100,), [(0, 100), (100, 200)]),
        ((60, 140), []),
    ]
    for part, (seconds, outages) in enumerate(batches):
        heartbeats = [
            {"watcher_id": part, "feed": "orders", "ts": at(second)}
            for second in seconds
        ]
        data_dir = write_tables(tmp_path / "input", {"heartbeats": heartbeats}, part)
        result_df = monitoring.stream_feed_outages(spark, data_dir, workspace.root.path)
        assert collect_tuples(result_df, "silent_from", "silent_until") == [
            (at(start), at(end)) for start, end in outages
        ]


@pytest.mark.parametrize(
    "second, pending, firing",
    [(-1, 0, False), (300, 1, False), (301, 1, True), (400, 0, False)],
)
def test_backlog_alert_fires_after_five_minutes_until_acknowledged(
    spark, second, pending, firing
):
    deliveries_df = create_df(spark, "delivery_log", [(1, "s", at(0), at(400))] * 2)
    result_df = backlog.compute_backlog_age(deliveries_df, at(second))
    assert collect_tuples(result_df, "pending_messages", "firing") == [
        (pending, firing)
    ]


def test_backlog_notifications_are_sent_once_regardless_of_run_times(
    spark, awkward_dir, tmp_path
):
    expected = run_sql(monitoring_sql.BACKLOG_NOTIFICATIONS, awkward_dir)
    timestamps = [ts for (ts,) in collect_tuples(expected, "as_of")]
    for as_of in (timestamps[2], timestamps[5], timestamps[3], at()):
        outbox_df = monitoring.backlog_notifications(
            spark, awkward_dir, str(tmp_path), as_of
        )
    assert_rows_equal(outbox_df, expected)
