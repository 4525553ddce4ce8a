"""Tests that compare sketches and samples with the exact values they approximate."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit

from shelfwatch.functions.times import DAY, period_start
from shelfwatch.operators import backlog, sales
from shelfwatch.operators.dead_letters import sample_dead_letters
from shelfwatch.plans.alerts import approx_hot_products
from shelfwatch.plans.dead_letters import dead_letter_sample
from shelfwatch.plans.monitoring import approx_ack_latency
from shelfwatch.plans.sales import approx_affected_customers
from shelfwatch.streaming.stockouts import HotProducts
from tests.support import (
    assert_rows_equal,
    at,
    collect_dicts,
    create_df,
    run_sql,
    read_table_rows,
    collect_tuples,
    write_tables,
)

parametrize_data_dirs = pytest.mark.parametrize("folder", ["shop_dir", "awkward_dir"])


@parametrize_data_dirs
def test_affected_customer_counts_are_exact_at_low_cardinality(spark, request, folder):
    exact_sql = """
        WITH failures AS (
            SELECT category, timestamp::DATE AS event_date, customer_id FROM order_events
            WHERE order_status = 'failed' AND customer_id IS NOT NULL AND timestamp IS NOT NULL
        )
        SELECT category, event_date, count(*) AS failed_rows,
            count(DISTINCT customer_id) AS customers_1d,
            (SELECT count(DISTINCT customer_id) FROM failures week
                WHERE week.category IS NOT DISTINCT FROM f.category
                AND week.event_date BETWEEN f.event_date - 6 AND f.event_date) AS customers_7d
        FROM failures f GROUP BY category, event_date"""
    data_dir = request.getfixturevalue(folder)
    assert_rows_equal(
        approx_affected_customers(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_high_cardinality_customer_estimates_are_accurate_and_ignore_duplicates(spark):
    day = floor(col("id") / 40_000)
    orders_df = spark.range(9 * 40_000).select(
        lit("failed").alias("order_status"),
        lit("Skin").alias("category"),
        period_start(day, DAY).alias("timestamp"),
        (col("id") - day * 20_000).cast("string").alias("customer_id"),
    )

    def estimate(df):
        return sales.estimate_rolling_affected_customers(
            sales.affected_customer_sketches(df)
        )

    for day_index, row in enumerate(
        collect_dicts(estimate(orders_df).orderBy("event_date"))
    ):
        assert row["customers_1d"] == pytest.approx(40_000, rel=0.05)
        assert row["customers_7d"] == pytest.approx(
            40_000 + 20_000 * min(day_index, 6), rel=0.05
        )
    with_duplicates_df = estimate(
        orders_df.union(orders_df.sample(0.5, seed=1)).repartition(5)
    )
    assert_rows_equal(
        with_duplicates_df.drop("failed_rows"), estimate(orders_df).drop("failed_rows")
    )


def check_latencies(result_df, deliveries: list[dict]) -> None:
    hourly_latencies = defaultdict(list)
    for row in {
        (row["subscription"], row["message_id"]): row for row in deliveries
    }.values():
        if row["ack_ts"] and row["ack_ts"] >= row["publish_ts"]:
            hour = row["publish_ts"].replace(minute=0, second=0, microsecond=0)
            latency = (row["ack_ts"] - row["publish_ts"]).total_seconds()
            hourly_latencies[row["subscription"], hour].append(latency)
    rows = collect_dicts(result_df)
    assert len(rows) == len(hourly_latencies)
    for row in rows:
        latencies = sorted(hourly_latencies[row["subscription"], row["hour_start"]])
        count = len(latencies)
        assert (row["messages"], row["max_seconds"]) == (count, latencies[-1])
        assert row["p50_seconds"] <= row["p95_seconds"] <= row["p99_seconds"]
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * count), 1)
            max_rank = min(math.ceil((percentile + 0.5) / 100 * count), count)
            assert (
                latencies[min_rank - 1]
                <= row[f"p{percentile}_seconds"]
                <= latencies[max_rank - 1]
            )


@parametrize_data_dirs
def test_latency_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_latencies(
        approx_ack_latency(spark, data_dir), read_table_rows(data_dir, "delivery_log")
    )


def test_latency_quantiles_are_accurate_for_high_volume_hour(spark):
    sample_delay = random.Random(1).expovariate
    deliveries = [
        {
            "message_id": n,
            "subscription": "s",
            "publish_ts": at(),
            "ack_ts": at(sample_delay(0.1)),
        }
        for n in range(150_000)
    ]
    check_latencies(
        backlog.compute_ack_latency(create_df(spark, "delivery_log", deliveries)),
        deliveries,
    )


def test_finds_heavy_hitters_when_products_far_outnumber_counters(
    spark, workspace, tmp_path
):
    # One product is a heavy hitter from the first batch and one only in the last. A third is spread
    # evenly and totals exactly the threshold; a fourth stays just below the reportable range.
    batches = [[f"rare-{part}-{n}" for n in range(4856)] for part in range(4)]
    for batch in batches:
        batch += ["steady"] * 25 + ["lukewarm"] * 19
    batches[0] += ["early"] * 200
    batches[3] += ["late"] * 200
    for part, batch in enumerate(batches):
        orders = [
            {"product_id": key, "order_status": "failed"} for key in [*batch, None]
        ]
        orders += [{"product_id": "lukewarm", "order_status": "completed"}] * 50
        data_dir = write_tables(tmp_path / "input", {"order_events": orders}, part)
        result_df = approx_hot_products(spark, data_dir, workspace.root.path)

    exact_counts = Counter(key for batch in batches for key in batch)
    assert collect_tuples(result_df, "product_id") == [
        ("early",),
        ("late",),
        ("steady",),
    ]
    for row in collect_dicts(result_df):
        assert (
            row["total_failed"] == exact_counts.total() == 200 * exact_counts["steady"]
        )
        assert (
            abs(row["estimated_failed"] - exact_counts[row["product_id"]])
            <= exact_counts.total() / 1000
        )
    job = HotProducts(workspace)
    assert job.table.read().count() <= job.counters + 1


@parametrize_data_dirs
def test_samples_up_to_five_distinct_dead_letters_per_stratum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    dead_letters = defaultdict(set)
    samples = defaultdict(list)
    for row in read_table_rows(data_dir, "failed_events"):
        dead_letters[row["feed"], row["failure_reason"]].add(
            (row["message_id"], row["raw_message"])
        )
    for row in collect_dicts(dead_letter_sample(spark, data_dir)):
        samples[row["feed"], row["failure_reason"]].append(row)
    assert samples.keys() == dead_letters.keys()
    for stratum, rows in samples.items():
        size = min(5, len(dead_letters[stratum]))
        expected = [(n + 1, len(dead_letters[stratum])) for n in range(size)]
        assert collect_tuples(rows, "sample_no", "letters") == expected
        assert (
            len(
                dead_letters[stratum]
                & set(collect_tuples(rows, "message_id", "raw_message"))
            )
            == size
        )


def test_dead_letter_sampling_is_uniform_despite_repeated_failures(spark):
    rows = [
        dict(
            feed="orders",
            failure_reason=f"kind {stratum}",
            message_id=n,
            raw_message="x" * n,
        )
        for stratum in range(200)
        for n in [*range(10), *[0] * 20]
    ]
    dead_letters_df = create_df(spark, "failed_events", rows)
    samples = [sample_dead_letters(dead_letters_df, seed=seed) for seed in range(4)]
    selection_counts = Counter(
        row["message_id"] for df in samples for row in collect_dicts(df)
    )
    assert all(selection_counts[n] == pytest.approx(400, abs=60) for n in range(10))
    assert collect_tuples(samples[0]) != collect_tuples(samples[1])
    assert_rows_equal(
        sample_dead_letters(
            create_df(spark, "failed_events", rows[::-1]).repartition(3)
        ),
        samples[0],
    )
