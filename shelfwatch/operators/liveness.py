"""Heartbeat-based liveness checks that distinguish a failed watcher from an idle feed."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lead,
    lit,
    when,
)

from shelfwatch.feeds import SUBSCRIPTION_SUFFIX
from shelfwatch.functions import times
from shelfwatch.operators.alerts import CHECK_INTERVAL

HEARTBEAT_PERIOD = timedelta(seconds=30)
MAX_HEARTBEAT_GAP = 2 * HEARTBEAT_PERIOD


def compute_heartbeat_spans(
    heartbeats: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Return the first and last heartbeat per key and tumbling window of length ``max_gap``.

    A gap within one window cannot exceed ``max_gap``, so no reportable gap is lost. The row count
    per key depends on the time range rather than the heartbeat frequency.
    """
    return (
        heartbeats.groupBy(*keys, times.period_of("ts", max_gap).alias("period"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .drop("period")
    )


def find_gaps_between_spans(
    spans: DataFrame, keys: Sequence[str], as_of_ts: Column, max_gap: timedelta
) -> DataFrame:
    """Find gaps over ``max_gap`` between a key's disjoint spans or from its last to ``as_of_ts``."""
    next_span_start = lead("first_ts").over(
        Window.partitionBy(*keys).orderBy("first_ts")
    )
    return (
        spans.select(
            *keys, col("last_ts").alias("gap_start"), next_span_start.alias("resumed")
        )
        .withColumn("gap_end", coalesce("resumed", as_of_ts))
        .filter(times.micros_between("gap_start", "gap_end") > times.to_micros(max_gap))
        .withColumn("gap_seconds", times.seconds_between("gap_start", "gap_end"))
        .withColumn("still_open", col("resumed").isNull())
        .drop("resumed")
    )


def find_heartbeat_gaps(
    heartbeats: DataFrame, as_of: datetime, max_gap: timedelta = MAX_HEARTBEAT_GAP
) -> DataFrame:
    """Find each watcher's heartbeat gaps longer than ``max_gap``, up to ``as_of``."""
    watcher_keys = ["feed", "watcher_id"]
    as_of_ts = times.timestamp_literal(as_of)
    spans = compute_heartbeat_spans(
        heartbeats.filter(col("ts") <= as_of_ts), watcher_keys, max_gap
    )
    return find_gaps_between_spans(spans, watcher_keys, as_of_ts, max_gap)


def classify_feed_liveness(
    heartbeats: DataFrame,
    deliveries: DataFrame,
    as_of: datetime,
    window_duration: timedelta = CHECK_INTERVAL,
) -> DataFrame:
    """Classify each feed as active, quiet (heartbeats only) or dead per window ending by ``as_of``."""
    last_period = times.period_at(as_of, window_duration) - 1
    time_spine = (
        heartbeats.groupBy("feed")
        .agg(times.period_of(F.min("ts"), window_duration).alias("first"))
        .select(
            "feed",
            concat("feed", lit(SUBSCRIPTION_SUFFIX)).alias("subscription"),
            times.explode_periods(col("first"), lit(last_period)).alias("period"),
        )
    )
    heartbeat_counts = (
        heartbeats.groupBy(
            "feed", times.period_of("ts", window_duration).alias("period"), "watcher_id"
        )
        .agg(count_distinct("ts").alias("beats"))
        .groupBy("feed", "period")
        .agg(F.sum("beats").alias("beats"), count("*").alias("watchers"))
    )
    message_counts = deliveries.groupBy(
        "subscription", times.period_of("publish_ts", window_duration).alias("period")
    ).agg(count_distinct("message_id").alias("published"))
    count_columns = ["beats", "watchers", "published"]
    state = when(col("published") > 0, "active").when(col("beats") > 0, "quiet")
    return (
        time_spine.join(heartbeat_counts, ["feed", "period"], "left")
        .join(message_counts, ["subscription", "period"], "left")
        .fillna(0, count_columns)
        .select(
            "feed",
            times.period_start(col("period"), window_duration).alias("window_start"),
            *count_columns,
            state.otherwise("dead").alias("state"),
        )
    )
