"""Tests for the stockout and health checks, their alert messages, and the outbox."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import raise_error

from shelfwatch.batch.alerting import catch_up_checks, run_checks
from shelfwatch.batch.loading import import_rows
from shelfwatch.feeds import ORDERS
from shelfwatch.operators import alerts
from shelfwatch.plans import alerts_sql
from shelfwatch.plans.alerts import stockout_recent, stream_health_windows
from shelfwatch.sources.inputs import read_tables
from shelfwatch.sources.tables import BATCHES_PER_COMPACTION_SETTING
from tests.support import (
    assert_rows_equal,
    at,
    collect_dicts,
    create_df,
    get_physical_plan,
    run_sql,
    settings,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def orders(spark):
    columns = [
        "id",
        "product_id",
        "product_name",
        "category",
        "order_status",
        "timestamp",
    ]
    rows = [
        ("too old", "1", "widget", "A", "failed", at(-300.000001)),
        ("on the bound", "1", "widget", "A", "failed", at(-300)),
        ("on the bound", "1", "widget", "A", "failed", at(-300)),
        ("same label", "2", "widget", "A", "failed", at(-240)),
        ("future", "3", "Zip 100%", None, "failed", at(1500)),
        ("undated", "3", "widget", "B", "failed", None),
        ("sold", "4", "bolt", "A", "completed", at(-180)),
        ("other case", "4", "bolt", "A", "FAILED", at(-120)),
    ]
    return create_df(spark, "order_events", [dict(zip(columns, row)) for row in rows])


@pytest.fixture
def letters(spark):
    return create_df(
        spark, "failed_events", [{"timestamp": at(s)} for s in (-301, -300, -300, 60)]
    )


def test_counts_recent_stockouts_by_name_and_category(orders):
    counts_df = alerts.count_recent_stockouts(orders, at())
    assert collect_tuples(counts_df) == [("Zip 100%", None, 1), ("widget", "A", 3)]


def test_stockout_alert_lists_every_product(orders):
    assert collect_dicts(alerts.stockout_alert(orders, at())) == [
        {
            "alert_type": "stockout",
            "as_of": at(),
            "item_count": 2,
            "subject": "[STOCKOUT ALERT] 2 product(s) out of stock",
            "body": "The following products have insufficient stock and are failing orders:\n\n"
            "- Zip 100% (None): 1 failed orders\n- widget (A): 3 failed orders\n\n"
            "Timestamp: 2025-03-17T00:00:00+00:00",
        }
    ]


def test_health_alert_uses_as_of_time_and_lookback(letters):
    as_of = datetime(2025, 3, 17, 1, 0, 5, 250, timezone(timedelta(hours=1)))
    [alert] = collect_dicts(alerts.health_alert(letters, as_of, timedelta(minutes=10)))
    assert alert["subject"] == "[PIPELINE ALERT] 4 failed events detected"
    assert alert["body"].startswith(
        "4 messages failed to process in the last 10 minutes"
    )
    assert alert["body"].endswith("Timestamp: 2025-03-17T00:00:05.000250+00:00")


def test_no_alerts_without_recent_failures(workspace, orders, letters):
    assert (
        collect_tuples(
            run_checks(workspace, at(days=1), orders=orders, letters=letters)
        )
        == []
    )
    assert collect_tuples(alerts.count_recent_dead_letters(letters, at(days=1))) == [
        (0,)
    ]


def test_checks_are_idempotent_per_as_of_time(workspace, orders, letters):
    for as_of in (at(), at(), at(300)):
        run_checks(workspace, as_of, orders=orders, letters=letters)
    assert collect_tuples(
        workspace.outbox().read(), "as_of", "alert_type", "item_count"
    ) == [
        (at(), "health", 3),
        (at(), "stockout", 2),
        (at(300), "health", 1),
        (at(300), "stockout", 1),
    ]


def test_check_returns_only_its_own_alert_from_shared_outbox(
    workspace, orders, letters
):
    run_checks(workspace, at(300), orders=orders, letters=letters)
    run_checks(workspace, at(), letters=letters)
    alerts_df = run_checks(workspace, at(), orders=orders)
    assert collect_tuples(alerts_df, "as_of", "alert_type") == [(at(), "stockout")]


def test_missed_check_can_be_backfilled_after_compaction(spark, workspace, orders):
    with settings(spark, {BATCHES_PER_COMPACTION_SETTING: "1"}):
        for as_of in (at(300), at(), at(-1), at()):
            assert collect_tuples(
                run_checks(workspace, as_of, orders=orders), "as_of"
            ) == [(as_of,)]
    assert collect_tuples(workspace.outbox().read(), "as_of") == [
        (at(-1),),
        (at(),),
        (at(300),),
    ]


def test_error_in_one_check_does_not_suppress_the_other(workspace, orders, letters):
    unreadable_df = letters.withColumn(
        "timestamp", raise_error("unreadable").cast("timestamp")
    )
    with pytest.raises(ExceptionGroup):
        run_checks(workspace, at(), orders=orders, letters=unreadable_df)
    assert collect_tuples(workspace.outbox().read(), "alert_type") == [("stockout",)]
    retry_df = run_checks(workspace, at(), orders=orders, letters=letters)
    assert collect_tuples(retry_df, "alert_type") == [("health",), ("stockout",)]


def test_backfills_missed_checks_without_duplicates(spark, workspace, awkward_dir):
    tables = read_tables(spark, awkward_dir, "order_events", "failed_events")
    for end_time in (at(days=-2), at(-3599), at(-5400), at(), at()):
        result_df = catch_up_checks(workspace, *tables, end_time)
    assert_rows_equal(result_df, run_sql(alerts_sql.SCHEDULED_ALERT_RUNS, awkward_dir))
    outbox_rows = collect_dicts(workspace.outbox().read())
    assert collect_tuples(
        outbox_rows, "as_of", "alert_type", "item_count"
    ) == collect_tuples(result_df.drop("row_count"))
    stockouts = [row for row in outbox_rows if row["alert_type"] == "stockout"]
    assert all(row["body"].count("\n- ") == row["item_count"] for row in stockouts)


def test_stockout_check_pushes_down_filters_and_prunes_columns(spark, shop_dir):
    plan = get_physical_plan(stockout_recent(spark, shop_dir))
    assert (
        "EqualTo(order_status,failed)" in plan
        and "GreaterThanOrEqual(timestamp," in plan
    )
    assert "customer_id" not in plan


def test_stockout_check_prunes_date_partitions(workspace, orders):
    import_rows(workspace.landed(ORDERS), orders)
    result_df = alerts.count_recent_stockouts(workspace.landed(ORDERS).read(), at())
    assert (
        ">= 2025-03-16)"
        in get_physical_plan(result_df).partition("PartitionFilters")[2]
    )
    assert_rows_equal(result_df, alerts.count_recent_stockouts(orders, at()))


def test_alert_pages_list_each_product_once_by_descending_failures(orders, tiny_slices):
    pages = collect_dicts(
        alerts.build_stockout_alert_pages(orders, at(), lines_per_page=1).orderBy(
            "page"
        )
    )
    assert [(page["page"], page["body"].split("\n\n")[1]) for page in pages] == [
        (1, "- widget (A): 3 failed orders"),
        (2, "- Zip 100% (None): 1 failed orders"),
    ]


def test_window_accepts_late_rows_unless_lateness_is_bounded(spark, tmp_path):
    for part, minutes in enumerate([(1, 60), (2, 55)]):
        dead_letters = [{"timestamp": at(minutes=minute)} for minute in minutes]
        data_dir = write_tables(
            tmp_path / "input", {"failed_events": dead_letters}, part
        )
        unbounded_df, bounded_df = (
            stream_health_windows(
                spark, data_dir, str(tmp_path / name), lateness=lateness
            )
            for name, lateness in (("patient", None), ("strict", timedelta(minutes=10)))
        )
    later_windows = [(at(minutes=55), 1), (at(minutes=60), 1)]
    assert collect_tuples(unbounded_df, "window_start", "dead_letters") == [
        (at(), 2),
        *later_windows,
    ]
    assert collect_tuples(bounded_df, "window_start", "dead_letters") == [
        (at(), 1),
        *later_windows,
    ]
