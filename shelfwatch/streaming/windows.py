"""Streaming versions of the periodic checks, as counts over five-minute tumbling windows.

Unlike polling, these count every row exactly once, in its event-time window. Counts are written as
soon as they change, so the latest window does not wait for later data when traffic is low.
Each job also maintains a notification per window in the outbox, as of the window's end.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.terms import is_failed
from shelfwatch.functions.times import utc_date
from shelfwatch.operators import alerts
from shelfwatch.operators.alerts import CHECK_INTERVAL, PRODUCT_LABEL
from shelfwatch.schemas import LABEL, LONG, TEXT, TIMESTAMP, record
from shelfwatch.sources.folders import materialize
from shelfwatch.sources.tables import DatePartitionedTable
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.job import (
    StreamingJob,
    format_interval,
    filter_to_affected_dates,
)

_WINDOW_SCHEMA = record(window_start=TIMESTAMP, window_end=TIMESTAMP)


class WindowCounts(StreamingJob):
    """Base class for jobs that count rows per tumbling window of ``length``.

    By default late rows are always counted, so state grows without bound: one counter per window
    and group. ``lateness`` sets a watermark, which evicts older windows and drops their late rows.
    """

    def __init__(
        self,
        workspace: Workspace,
        every: timedelta | None = None,
        length: timedelta = CHECK_INTERVAL,
        lateness: timedelta | None = None,
    ):
        super().__init__(workspace, every)
        self.length = length
        self.lateness = lateness

    def _count(
        self, df: DataFrame, group_keys: list[str], count_column: str
    ) -> DataFrame:
        if self.lateness is not None:
            df = df.withWatermark("timestamp", format_interval(self.lateness))
        return (
            df.groupBy(window("timestamp", format_interval(self.length)), *group_keys)
            .agg(count("*").alias(count_column))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .drop("window")
        )

    def _whole_windows(
        self, table: DatePartitionedTable, updates: DataFrame, batch: int
    ) -> DataFrame:
        """Upsert the updated counts and return all counts for the affected windows."""
        table.upsert(updates, batch)
        windows = updates.select(
            "window_start", utc_date("window_start").alias("event_date")
        )
        stored_counts = filter_to_affected_dates(
            table.read(batch + 1, dated=True), windows
        )
        return stored_counts.join(windows.distinct(), windows.columns, "left_semi")

    def _notify(self, name: str, counts: DataFrame, batch: int) -> None:
        counts_as_of = counts.withColumnRenamed("window_end", "as_of")
        notifications = alerts.notifications(counts_as_of, self.length)
        self.workspace.outbox().revisable(name).upsert(notifications, batch)


class StockoutWindows(WindowCounts):
    """Counts failed orders per window and product."""

    @property
    def table(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.workspace.table_folder("stockout_windows"),
            record(_WINDOW_SCHEMA, LABEL, failed_orders=LONG),
            ["window_start", *PRODUCT_LABEL],
            "window_start",
        )

    def start(self, orders: DataFrame) -> StreamingQuery:
        counts = self._count(orders.filter(is_failed()), PRODUCT_LABEL, "failed_orders")
        return self._start("stockout-windows", counts, self._store)

    def _store(self, updates: DataFrame, batch: int) -> None:
        counts = self._whole_windows(self.table, updates, batch)
        signals = counts.withColumn("alert_type", lit(alerts.STOCKOUT))
        self._notify(
            "stockout-windows",
            signals.withColumnRenamed("failed_orders", "rows"),
            batch,
        )


class HealthWindows(WindowCounts):
    """Maintains one health notification for each window that contains dead letters."""

    @property
    def table(self) -> DatePartitionedTable:
        return self.workspace.outbox().revisable("health-windows")

    def start(self, dead_letters: DataFrame) -> StreamingQuery:
        counts = self._count(dead_letters, [], "dead_letters").withColumnRenamed(
            "window_end", "as_of"
        )
        notifications = alerts.build_health_notifications(counts, self.length)
        return self._start("health-windows", notifications, self.table.upsert)


class WindowAlerts(WindowCounts):
    """Aggregates the stockout and health checks into one row per window and alert type."""

    @property
    def table(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.workspace.table_folder("window_alerts"),
            record(
                window_start=TIMESTAMP, alert_type=TEXT, row_count=LONG, item_count=LONG
            ),
            ["window_start", "alert_type"],
            "window_start",
        )

    def start(self, orders: DataFrame, dead_letters: DataFrame) -> StreamingQuery:
        signals = alerts.build_alert_signals(orders, dead_letters)
        counts = self._count(signals, ["alert_type", *PRODUCT_LABEL], "rows")
        return self._start("window-alerts", counts, self._store)

    def _store(self, updates: DataFrame, batch: int) -> None:
        # Streaming aggregations do not support distinct counts, so re-aggregate the affected
        # windows from their per-product counts.
        alert_keys = self.table.keys
        details_table = DatePartitionedTable(
            self.workspace.table_folder("window_alert_details"),
            record(_WINDOW_SCHEMA, LABEL, alert_type=TEXT, rows=LONG),
            [*alert_keys, *PRODUCT_LABEL],
            "window_start",
        )
        counts = materialize(self._whole_windows(details_table, updates, batch))
        totals = counts.groupBy(*alert_keys).agg(
            F.sum("rows").alias("row_count"),
            alerts.item_count(F.sum("rows"), count("*")),
        )
        self._notify("window-alerts", counts, batch)
        self.table.upsert(totals, batch)
