"""Stockout and health alert jobs: point-in-time, scheduled and streaming."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwatch.batch.alerting import catch_up_checks, run_checks
from shelfwatch.functions.times import shift_timestamp
from shelfwatch.operators import alerts
from shelfwatch.plans import DEFAULT_AS_OF
from shelfwatch.sources.inputs import read_table, read_tables, stream_table
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.alert_service import AlertService
from shelfwatch.streaming.crashes import ALERT, ALL_FEEDS, crashes_reported
from shelfwatch.streaming.stockouts import (
    HotProducts,
    MessageStockouts,
    StockoutIncidents,
)
from shelfwatch.streaming.windows import HealthWindows, StockoutWindows


def stockout_recent(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = alerts.LOOKBACK,
) -> DataFrame:
    """Count each product's orders that failed for lack of stock in the last five minutes.

    Products are keyed by name and category, as in the notification. Redelivered rows are not
    deduplicated, and future-dated rows are included.
    """
    orders_df = read_table(spark, data_dir, "order_events", dated=True)
    return alerts.count_recent_stockouts(orders_df, as_of, lookback)


def failed_events_recent(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = alerts.LOOKBACK,
) -> DataFrame:
    """Count the dead letters in the last five minutes.

    This is the metric behind the health alert. Unlike the alert, it reports zeros for dashboards.
    """
    dead_letters_df = read_table(spark, data_dir, "failed_events", dated=True)
    return alerts.count_recent_dead_letters(dead_letters_df, as_of, lookback)


def stockout_alert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = alerts.LOOKBACK,
) -> DataFrame:
    """Write one notification to the outbox listing all products with recent failed orders.

    Sending one message per check, rather than per product, avoids alert storms. Nothing is written
    if no order failed.
    """
    orders_df = read_table(spark, data_dir, "order_events", dated=True)
    return run_checks(
        Workspace(spark, work_dir), as_of, orders=orders_df, lookback=lookback
    )


def stockout_alert_pages(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = alerts.LOOKBACK,
    lines_per_page: int = 20,
) -> DataFrame:
    """Paginate the stockout notification for a large catalogue, by descending failed order count.

    Each page is a separate notification, and no task has to hold more than one page.
    """
    orders_df = read_table(spark, data_dir, "order_events", dated=True)
    return alerts.build_stockout_alert_pages(orders_df, as_of, lines_per_page, lookback)


def health_alert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = alerts.LOOKBACK,
) -> DataFrame:
    """Write one notification to the outbox if any message was recently dead-lettered.

    Ingestion never fails on an invalid message, so a faulty producer would otherwise go unnoticed.
    """
    dead_letters_df = read_table(spark, data_dir, "failed_events", dated=True)
    return run_checks(
        Workspace(spark, work_dir), as_of, letters=dead_letters_df, lookback=lookback
    )


def alert_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = alerts.LOOKBACK,
    attempts: int = 2,
) -> DataFrame:
    """Run both checks at ``as_of`` and return the notifications written to the outbox.

    The checks run ``attempts`` times to simulate scheduler retries. Retries are idempotent: they
    find the checks already stored, read no table and add nothing.
    """
    workspace = Workspace(spark, work_dir)
    orders_df, dead_letters_df = read_tables(
        spark, data_dir, "order_events", "failed_events", dated=True
    )
    for _ in range(max(attempts, 1)):
        alerts_df = run_checks(
            workspace,
            as_of,
            orders=orders_df,
            letters=dead_letters_df,
            lookback=lookback,
        )
    return alerts_df


def scheduled_alert_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Backfill every five-minute check, using only the data ingested by each check's time.

    Returns one row per check and alert type that fired. The result matches a scheduler that never
    missed a run, so a late order may appear in no check and a future-dated one in many. The
    notifications themselves are written to the outbox.
    """
    orders_df, dead_letters_df = read_tables(
        spark, data_dir, "order_events", "failed_events", dated=True
    )
    return catch_up_checks(
        Workspace(spark, work_dir), orders_df, dead_letters_df, as_of
    )


def live_alert_service(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Ingest both feeds and run the five-minute checks in one job that writes to the outbox.

    Checks are driven by message time, so those missed during downtime are backfilled with the same
    results. Returns one row per check and alert type that fired, with its subject and body.
    """
    job = AlertService(Workspace(spark, work_dir), every)
    with crashes_reported(job.workspace, ALL_FEEDS, ALERT):
        job.start(
            stream_table(spark, data_dir, "feed_messages", ordered=True)
        ).awaitTermination()
    return job.notifications().select(
        "as_of", "alert_type", "item_count", "subject", "body"
    )


def polling_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failed orders that five-minute checks miss or report more than once.

    Shows the accuracy lost by polling compared with streaming windows: an order is ``missed`` if it
    was ingested after the last check covering it, and ``repeated`` if several checks included it.
    """
    return alerts.polling_blind_spots(read_table(spark, data_dir, "order_events"))


def stream_stockout_windows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of failed order counts per product and five-minute window.

    Streaming version of the stockout check. A late row updates the count of its event-time window.
    """
    job = StockoutWindows(Workspace(spark, work_dir), every, lateness=lateness)
    job.start(stream_table(spark, data_dir, "order_events")).awaitTermination()
    return job.table.read()


def stream_health_windows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Maintain one health notification per five-minute window and return the per-window counts.

    Streaming version of the health check. A late dead letter rewrites its window's notification.
    """
    job = HealthWindows(Workspace(spark, work_dir), every, lateness=lateness)
    job.start(stream_table(spark, data_dir, "failed_events")).awaitTermination()
    return job.table.read().select(
        shift_timestamp("as_of", -job.length).alias("window_start"),
        col("as_of").alias("window_end"),
        col("item_count").alias("dead_letters"),
    )


def stream_stockouts_from_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Count distinct failed orders per product and window on the raw topic, before ingestion.

    Redeliveries and updates are deduplicated. ``first_publish_ts`` is the earliest time the
    stockout could have been detected.
    """
    job = MessageStockouts(Workspace(spark, work_dir), every)
    job.start(stream_table(spark, data_dir, "feed_messages")).awaitTermination()
    return job.table.read()


def stream_stockout_incidents(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Sessionize each product's failed orders into incidents instead of alerting on every check.

    An incident ends when its product has had no failure for more than 30 minutes. The result has
    its first and last failure times, row count and distinct order count.
    """
    job = StockoutIncidents(Workspace(spark, work_dir), every)
    job.start(stream_table(spark, data_dir, "order_events")).awaitTermination()
    return job.table.read()


def approx_hot_products(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Track products with at least 0.5% of all failed orders in a fixed-size heavy-hitters sketch.

    Estimates never overcount, and undercount by at most 0.05% of all failures.
    """
    job = HotProducts(Workspace(spark, work_dir), every)
    job.start(stream_table(spark, data_dir, "order_events")).awaitTermination()
    return job.report()
