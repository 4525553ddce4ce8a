"""Tests for the side outputs that jobs persist in their workspace."""

from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from shelfwatch.catalog import JOBS
from shelfwatch.operators.sales import estimate_rolling_affected_customers
from shelfwatch.plans.shared_sql import judged
from shelfwatch.streaming.windows import HealthWindows
from tests.support import (
    assert_rows_equal,
    at,
    collect_dicts,
    run_sql,
    collect_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    "job, feed",
    [
        ("merge_staged_orders", "orders"),
        ("stream_stockouts_from_messages", "orders"),
        ("stream_current_stock", "inventory"),
    ],
)
def test_secondary_consumers_quarantine_once_without_alerting(
    spark, workspace, awkward_dir, job, feed
):
    for _ in range(2):
        JOBS[job](spark, awkward_dir, workspace.root.path)
    rejected_sql = f"SELECT message_id, failure_reason FROM {judged(feed)} WHERE failure_reason NOT NULL"
    quarantined = (
        workspace.dead_letters("quarantine")
        .read()
        .select("message_id", "failure_reason")
    )
    assert_rows_equal(quarantined, run_sql(rejected_sql, awkward_dir))
    assert workspace.dead_letters().read().isEmpty()


def test_merge_writes_only_changed_rows(spark, workspace, shop_dir):
    for _ in range(2):
        staged = JOBS["merge_staged_orders"](spark, shop_dir, workspace.root.path)
    written = spark.read.parquet((workspace.table_folder("staged_orders") / "log").path)
    assert (
        0
        < written.count()
        == staged.filter("action <> 'kept'").count()
        < staged.count() / 2
    )


def test_late_dead_letter_updates_window_notification(spark, workspace, tmp_path):
    for part, seconds in enumerate([(10, 400), (20,)]):
        failed_events = [{"timestamp": at(second)} for second in seconds]
        data_dir = write_tables(
            tmp_path / "input", {"failed_events": failed_events}, part
        )
        JOBS["stream_health_windows"](spark, data_dir, workspace.root.path)
    assert collect_tuples(
        HealthWindows(workspace).table.read(), "as_of", "subject"
    ) == [
        (at(300), "[PIPELINE ALERT] 2 failed events detected"),
        (at(600), "[PIPELINE ALERT] 1 failed events detected"),
    ]


@pytest.mark.parametrize("job", ["stream_stockout_windows", "changes_to_alerts"])
def test_window_has_single_notification_listing_all_products(
    spark, workspace, tmp_path, job
):
    for part, name in enumerate(["Soap", "Balm"]):
        order = {"product_name": name, "category": "Skin", "order_status": "failed"}
        change = {
            "change_id": part,
            "full_document": order | {"timestamp": at(9).isoformat()},
        }
        tables = {
            "order_events": [order | {"timestamp": at(9)}],
            "order_changes": [change],
        }
        JOBS[job](
            spark, write_tables(tmp_path / "input", tables, part), workspace.root.path
        )
    [notification] = collect_dicts(workspace.outbox().read())
    assert notification["subject"] == "[STOCKOUT ALERT] 2 product(s) out of stock"
    assert (
        "- Balm (Skin): 1 failed orders\n- Soap (Skin): 1 failed orders"
        in notification["body"]
    )
    assert notification["as_of"] == at(300)


def test_late_failure_merges_two_incidents_and_deletes_originals(
    spark, workspace, tmp_path
):
    for part, failures in enumerate([[("a", 0), ("a", 60)], [("b", 30)]]):
        orders = [
            {"id": key, "order_status": "failed", "timestamp": at(minutes=minute)}
            for key, minute in failures
        ]
        data_dir = write_tables(tmp_path / "input", {"order_events": orders}, part)
        incidents = JOBS["stream_stockout_incidents"](
            spark, data_dir, workspace.root.path
        )
        assert incidents.count() == 2 - part
    assert collect_tuples(incidents) == [(None, None, at(), at(minutes=60), 3, 2)]


def test_daily_snapshot_is_partitioned_by_date(spark, awkward_dir):
    files = JOBS["daily_stock_snapshot"](spark, awkward_dir, days=2).inputFiles()
    partitions = sorted(Path(file).parent.name for file in files)
    assert partitions == ["stock_date=2025-03-15", "stock_date=2025-03-16"]


def test_stored_sketches_can_be_merged_over_any_window(spark, workspace, shop_dir):
    JOBS["approx_affected_customers"](spark, shop_dir, workspace.root.path)
    folder = workspace.table_folder("affected_customer_sketches") / "base"
    monthly_estimates = estimate_rolling_affected_customers(
        spark.read.parquet(folder.path), days=30
    )
    exact_counts_sql = """
        SELECT count(DISTINCT customer_id) FROM order_events
        WHERE order_status = 'failed' AND timestamp IS NOT NULL GROUP BY category"""
    [expected_max] = max(collect_tuples(run_sql(exact_counts_sql, shop_dir)))
    assert (
        max(row["customers_30d"] for row in collect_dicts(monthly_estimates))
        == expected_max
    )


def test_each_training_run_saves_new_model_version(spark, workspace, awkward_dir):
    for _ in range(2):
        JOBS["stockout_risk_model"](spark, awkward_dir, workspace.root.path)
    model_folder = workspace.root / "models" / "stockout_risk"
    assert model_folder.names() == ["version=1", "version=2"]
    assert (
        LogisticRegressionModel.load((model_folder / "version=1").path).numClasses == 2
    )
