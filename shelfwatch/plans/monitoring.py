"""Monitoring jobs for listener liveness and consumer lag."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.batch.alerting import store_backlog_alerts
from shelfwatch.operators import backlog, liveness
from shelfwatch.plans import DEFAULT_AS_OF
from shelfwatch.sources.inputs import read_table, read_tables, stream_table
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.watchdogs import FeedOutages


def heartbeat_gaps(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    tolerance: timedelta = liveness.MAX_HEARTBEAT_GAP,
) -> DataFrame:
    """Find each watcher's heartbeat gaps longer than ``tolerance`` (one minute by default).

    Watchers send a heartbeat every 30 seconds, so the default tolerates one missed heartbeat.
    Returns one row per gap; the last may be ``still_open`` at ``as_of``.
    """
    return liveness.find_heartbeat_gaps(
        read_table(spark, data_dir, "heartbeats"), as_of, tolerance
    )


def feed_silence_diagnosis(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each feed as ``active``, ``quiet`` or ``dead`` per five-minute window.

    An idle topic is normal at night but critical if the listener has crashed. Heartbeats
    distinguish the two cases.
    """
    heartbeats, deliveries = read_tables(spark, data_dir, "heartbeats", "delivery_log")
    return liveness.classify_feed_liveness(heartbeats, deliveries, as_of)


def stream_feed_outages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of outages: periods when a feed had no live watcher and lost change events.

    Heartbeats are combined across a feed's watchers, so one of them crashing is not an outage.
    An ongoing outage is measured up to the latest heartbeat from any feed.
    """
    job = FeedOutages(Workspace(spark, work_dir), every)
    job.start(stream_table(spark, data_dir, "heartbeats")).awaitTermination()
    return job.table.read()


def backlog_age(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    max_age: timedelta = backlog.MAX_AGE,
) -> DataFrame:
    """Check whether each subscription's oldest unacknowledged message is older than ``max_age``.

    The default is five minutes. A stopped consumer raises no error, so only this check detects it.
    Returns one row per subscription, including those with no pending messages.
    """
    return backlog.compute_backlog_age(
        read_table(spark, data_dir, "delivery_log"), as_of, max_age
    )


def backlog_episodes(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List when each subscription's backlog alert fired and when it recovered.

    Returns one row per episode, with its overdue message count and peak message age.
    ``recovered_ts`` is null while the episode is ongoing.
    """
    return backlog.backlog_episodes(read_table(spark, data_dir, "delivery_log"), as_of)


def backlog_notifications(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write a notification to the outbox whenever a backlog alert fires or recovers.

    Each run covers the period since the previous run, so every event produces one notification.
    """
    deliveries = read_table(spark, data_dir, "delivery_log")
    return store_backlog_alerts(Workspace(spark, work_dir), deliveries, as_of)


def backlog_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each subscription's backlog size and age per minute.

    Idle minutes are zero-filled so that the result can be plotted directly.
    """
    return backlog.backlog_timeline(read_table(spark, data_dir, "delivery_log"), as_of)


def backlog_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the orders and stockout signals that the checks missed during each consumer stall.

    An order that lands more than five minutes after it was placed falls outside every check's
    lookback window. Returns one row per backlog episode of the order feed.
    """
    deliveries, orders = read_tables(spark, data_dir, "delivery_log", "order_events")
    return backlog.backlog_impact(deliveries, orders, as_of)


def approx_ack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subscription's median and tail latency per hour.

    Latency is measured from publication to acknowledgement. The count and maximum are exact; the
    quantiles are approximated with a bounded-size sketch.
    """
    return backlog.compute_ack_latency(read_table(spark, data_dir, "delivery_log"))
