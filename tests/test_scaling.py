"""Query plans must scale to long histories and skewed data (a third of all rows on one key)."""

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_micros, when, xxhash64

from shelfwatch.catalog import JOBS
from shelfwatch.operators.admission import enrich_requests
from shelfwatch.operators.keyed import null_safe_join, get_latest_versions_between
from shelfwatch.streaming.stockouts import StockoutIncidents
from tests.support import (
    at,
    create_df,
    get_physical_plan,
    settings,
    collect_tuples,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_join_to_own_aggregate_splits_skewed_partition(spark):
    key = when(col("id") % 3 > 0, col("id"))
    df = spark.range(60_000, numPartitions=8).select(key.alias("key"), xxhash64("id"))
    with settings(spark, NO_BROADCAST_CONF | AGGRESSIVE_SKEW_JOIN_CONF):
        joined = null_safe_join(df, df.groupBy("key").count(), ["key"], "inner")
        assert len(joined.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined)


def create_skewed_df(spark):
    """Create a DataFrame with a wide string ``id``, where a third of the rows have ``key`` 0."""
    key = when(col("id") % 3 > 0, col("id") % 997 + 1).otherwise(0).cast("string")
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), expr("md5(id || '') id")
    )


def test_request_enrichment_splits_skewed_partition(spark):
    requests = create_skewed_df(spark).withColumnRenamed("key", "product_id")
    products = create_df(
        spark, "products", [{"product_id": str(key)} for key in range(998)]
    )
    with settings(spark, NO_BROADCAST_CONF | AGGRESSIVE_SKEW_JOIN_CONF):
        enriched = enrich_requests(requests, products)
        assert len(enriched.collect()) == 60_000
    assert "skew=true" in get_physical_plan(enriched)


def test_incident_order_count_splits_skewed_partition(spark, workspace):
    product_columns = {"product_name": col("key"), "category": lit("c")}
    time_columns = {"timestamp": timestamp_micros(lit(0)), "period": lit(0)}
    failures = (
        create_skewed_df(spark).withColumns(product_columns | time_columns).drop("key")
    )
    incidents = failures.selectExpr(
        *product_columns, "timestamp AS first_ts", "timestamp AS last_ts"
    )
    with settings(spark, NO_BROADCAST_CONF | AGGRESSIVE_SKEW_JOIN_CONF):
        order_counts = StockoutIncidents(workspace)._count_orders(
            incidents.distinct(), failures, 0
        )
        assert sum(row["failed_orders"] for row in order_counts.collect()) == 60_000
    assert "skew=true" in get_physical_plan(order_counts)


def test_skewed_date_partition_is_compacted_by_multiple_tasks(spark, tmp_path):
    orders = [
        {
            "id": str(n**3),
            "timestamp": at(days=n % 30 if n % 3 else 0),
            "landed_ts": at(n),
        }
        for n in range(9000)
    ]
    data_dir = write_tables(tmp_path, {"order_events": orders})
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        partition_stats = JOBS["compact_landed_orders"](spark, data_dir, appends=8)
    assert max(collect_tuples(partition_stats, "row_count", "data_files")) >= (3000, 3)


@pytest.mark.parametrize(
    "job", ["stream_stockout_incidents", "changes_to_alerts", "refresh_sales_report"]
)
def test_batch_of_recent_rows_prunes_old_date_partitions(spark, tmp_path, job):
    for part, ts in enumerate([at(days=-9), at()]):
        order = {"product_id": "p", "product_name": "p", "order_status": "failed"}
        document = order | {"_id": str(part), "timestamp": ts.isoformat()}
        tables = {
            "order_events": [
                order | {"id": str(part), "timestamp": ts, "landed_ts": ts}
            ],
            "order_changes": [
                {"change_id": part, "wall_time": ts, "full_document": document}
            ],
        }
        old_files = {
            file: file.read_bytes()
            for file in tmp_path.glob("**/event_date=*/*.parquet")
        }
        for file in old_files:
            # Corrupt the file for the duration of the job so that any read of it fails.
            file.write_bytes(bytes(len(old_files[file])))
        result = JOBS[job](
            spark, write_tables(tmp_path / "in", tables, part), f"{tmp_path}/work"
        )
        for file in old_files:
            file.write_bytes(old_files[file])
    assert old_files and result.count() == 2


@pytest.mark.parametrize(
    "job", ["enrich_requests", "current_stock", "fast_sellers", "stock_cover"]
)
def test_catalogue_join_does_not_force_broadcast(spark, shop_dir, job):
    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in get_physical_plan(JOBS[job](spark, shop_dir))


@pytest.mark.parametrize(
    "job", ["fast_sellers", "substitute_pairs", "dead_letter_sample"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, shop_dir, job):
    lines = get_physical_plan(JOBS[job](spark, shop_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


@pytest.mark.parametrize(
    "job", ["match_movements_to_orders", "stock_at_failed_order", "stockout_episodes"]
)
def test_orders_and_movements_are_never_joined(spark, shop_dir, job):
    assert "Join" not in get_physical_plan(JOBS[job](spark, shop_dir))


def test_latest_versions_skip_old_rows_but_honour_late_and_early_arrivals(spark):
    columns = ["id", "quantity", "timestamp", "landed_ts"]
    rows = [
        ("long ago", 1, at(days=-9), at(days=-9)),
        ("clock ahead", 2, at(hours=-1), at(days=-3)),
        ("redated", 3, at(hours=-2), at(hours=-2)),
        ("redated", 3, at(days=-9), at(days=5)),
    ]
    orders = create_df(spark, "order_events", [dict(zip(columns, row)) for row in rows])
    recent = get_latest_versions_between(
        orders, at(days=-1), at(), "quantity", where=lit(True)
    )
    assert collect_tuples(recent) == [("clock ahead", 2)]
