"""Tests for reading input tables from different file formats and from upstream job output."""

import pytest

from shelfwatch.feeds import ORDERS
from shelfwatch.plans import alerts, capture, ingest, monitoring
from shelfwatch.sources.inputs import read_table
from tests.support import assert_rows_equal, at, get_physical_plan, collect_tuples


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_results_match_across_file_formats(spark, awkward_dir, tmp_path, file_format):
    for name in ("order_events", "inventory_changes"):
        writer = read_table(spark, awkward_dir, name).write.format(file_format)
        writer = writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        writer.save(f"{tmp_path}/{name}.{file_format}")
    for job in (alerts.stockout_recent, capture.publish_inventory_changes):
        assert_rows_equal(job(spark, str(tmp_path)), job(spark, awkward_dir))


def test_missing_table_raises_instead_of_reading_as_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_events"):
        alerts.alert_run(spark, str(tmp_path))


def test_jobs_can_be_chained_through_a_workspace(
    spark, awkward_dir, workspace, tmp_path
):
    work_dir = workspace.root.path
    capture.publish_order_changes(spark, awkward_dir, work_dir)
    ingest.stream_dead_letters(spark, work_dir, work_dir)
    export_dir = str(tmp_path / "exported")
    workspace.landed(ORDERS).read().write.parquet(f"{export_dir}/order_events.parquet")
    workspace.dead_letters().read().write.parquet(f"{export_dir}/failed_events.parquet")
    workspace.compact_landed_tables()

    for job in (alerts.alert_run, alerts.stream_stockout_windows):
        result_df = job(spark, work_dir, work_dir)
        assert result_df.count() >= 2
        assert_rows_equal(result_df, job(spark, export_dir))
    physical_plan = get_physical_plan(alerts.stockout_recent(spark, work_dir))
    assert "PartitionFilters: [isnotnull(event_date" in physical_plan
    gaps_df = monitoring.heartbeat_gaps(spark, work_dir, as_of=at(days=100_000))
    assert collect_tuples(gaps_df, "feed", "still_open") == [("orders", True)]


def test_backfill_does_not_import_workspace_into_itself(spark, awkward_dir, workspace):
    work_dir = workspace.root.path
    landed_count = ingest.stream_ingest_orders(spark, awkward_dir, work_dir).count()
    ingest.backfill_ingest(spark, work_dir, work_dir)
    assert workspace.landed(ORDERS).read().count() == landed_count
