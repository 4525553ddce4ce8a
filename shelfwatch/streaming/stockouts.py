"""Streaming jobs that aggregate failed orders: early detection, incidents and heavy hitters."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    floor,
    lit,
    try_divide,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.feeds import ORDERS
from shelfwatch.functions import times
from shelfwatch.functions.terms import is_failed, or_zero, all_not_null
from shelfwatch.operators.alerts import CHECK_INTERVAL, PRODUCT_LABEL
from shelfwatch.operators.keyed import null_safe_join
from shelfwatch.operators.timeline import Timeline
from shelfwatch.schemas import DATE, LABEL, LONG, TEXT, TIMESTAMP, record
from shelfwatch.sources.folders import materialize
from shelfwatch.sources.tables import (
    DELETED,
    AppendTable,
    DatePartitionedTable,
    MergeTable,
    SnapshotTable,
)
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.ingest import TopicConsumer
from shelfwatch.streaming.job import StreamingJob, filter_to_affected_dates

INCIDENT_GAP = timedelta(minutes=30)

_PRODUCT_WINDOW_SCHEMA = record(record(window_start=TIMESTAMP), LABEL)


class MessageStockouts(TopicConsumer):
    """Counts distinct failed orders per window and product from the topic, before they land."""

    def __init__(self, workspace: Workspace, every: timedelta | None = None):
        super().__init__(workspace, ORDERS, "message-stockouts", every)

    @property
    def table(self) -> MergeTable:
        def merge_counts(counts: DataFrame) -> DataFrame:
            return counts.groupBy(*_PRODUCT_WINDOW_SCHEMA.names).agg(
                F.sum("failed_orders").alias("failed_orders"),
                F.min("first_publish_ts").alias("first_publish_ts"),
            )

        schema = record(
            _PRODUCT_WINDOW_SCHEMA, failed_orders=LONG, first_publish_ts=TIMESTAMP
        )
        folder = self.workspace.table_folder("message_stockouts")
        return MergeTable(folder, schema, _PRODUCT_WINDOW_SCHEMA.names, merge_counts)

    def accept(self, df: DataFrame, batch: int) -> None:
        seen_orders_table = AppendTable(
            self.workspace.table_folder("message_stockout_orders"),
            record(_PRODUCT_WINDOW_SCHEMA, id=TEXT, event_date=DATE),
            partition_by=["event_date"],
        )
        dedup_keys = seen_orders_table.schema.names
        failures = (
            df.filter(is_failed() & all_not_null("id", "timestamp"))
            .withColumn(
                "window_start", times.floor_to_period("timestamp", CHECK_INTERVAL)
            )
            .select(*dedup_keys, col("publish_ts").alias("first_publish_ts"))
        )
        # Semi-join the history to the smaller micro-batch first to keep the anti-join small.
        batch_orders = failures.select(dedup_keys).distinct()
        history = filter_to_affected_dates(
            seen_orders_table.read(before=batch), failures
        )
        duplicates = null_safe_join(history, batch_orders, dedup_keys, "left_semi")
        seen_orders_table.append(
            null_safe_join(batch_orders, duplicates, dedup_keys, "left_anti"), batch
        )

        # Only new orders increment the count, but a duplicate may have an earlier publish time.
        increments = seen_orders_table.read_batch(batch).withColumn(
            "failed_orders", lit(1)
        )
        self.table.merge(
            increments.unionByName(failures, allowMissingColumns=True), batch
        )


class StockoutIncidents(StreamingJob):
    """Sessionizes each product's failed orders into incidents, with at most ``gap`` between orders.

    Spark's session windows emit a session only after the watermark closes it. Here an open incident
    is visible immediately, and an arbitrarily late row can extend one or merge two. Incidents are
    partitioned by end date, so partitions too old for a batch to affect are pruned.
    """

    def __init__(
        self,
        workspace: Workspace,
        every: timedelta | None = None,
        gap: timedelta = INCIDENT_GAP,
    ):
        super().__init__(workspace, every)
        self.gap = gap

    @property
    def table(self) -> DatePartitionedTable:
        schema = record(
            LABEL,
            first_ts=TIMESTAMP,
            last_ts=TIMESTAMP,
            failed_rows=LONG,
            failed_orders=LONG,
        )
        folder = self.workspace.table_folder("stockout_incidents")
        return DatePartitionedTable(
            folder, schema, [*PRODUCT_LABEL, "last_ts"], "last_ts"
        )

    def start(self, orders: DataFrame) -> StreamingQuery:
        # Bucket into periods of length ``gap``: a product's rows in one period share an incident.
        period = times.period_of("timestamp", self.gap).alias("period")
        failures = orders.filter(is_failed() & all_not_null("timestamp")).select(
            *PRODUCT_LABEL, "id", "timestamp", period
        )
        return self._start("stockout-incidents", failures, self._store)

    def _store(self, failures: DataFrame, batch: int) -> None:
        keys = self.table.keys
        spans = materialize(self._chain(self._within_reach(failures, batch), failures))
        incidents = spans.groupBy(
            *PRODUCT_LABEL, col("run_start").alias("first_ts")
        ).agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("failed_rows").alias("failed_rows"),
            bool_and("stored").alias("stored"),
        )
        stale_keys = null_safe_join(
            spans.filter("stored").select(keys),
            incidents.select(keys),
            keys,
            "left_anti",
        )
        updates = self._count_orders(incidents.filter(~col("stored")), failures, batch)
        tombstones = stale_keys.withColumn(DELETED, lit(True))
        changes = updates.withColumn(DELETED, lit(False)).unionByName(
            tombstones, allowMissingColumns=True
        )
        self.table.upsert(changes, batch)

    def _within_reach(self, failures: DataFrame, batch: int) -> DataFrame:
        """Return stored incidents within ``gap`` of the time range of their product's failures."""
        earliest = times.shift_timestamp(F.min("timestamp"), -self.gap)
        first_day = failures.agg(times.period_of(earliest, times.DAY)).first()[0]
        time_bounds = failures.groupBy(*PRODUCT_LABEL).agg(
            earliest.alias("earliest"),
            times.shift_timestamp(F.max("timestamp"), self.gap).alias("latest"),
        )
        recent_incidents = self.table.read(batch, dated=True).filter(
            unix_date("event_date") >= first_day
        )
        return (
            null_safe_join(recent_incidents, time_bounds, PRODUCT_LABEL, "inner")
            .filter("last_ts >= earliest AND first_ts <= latest")
            .select(*PRODUCT_LABEL, "first_ts", "last_ts", "failed_rows")
        )

    def _chain(self, incidents: DataFrame, failures: DataFrame) -> DataFrame:
        """Build one span of failures per product and period, then sessionize with ``incidents``."""
        new_spans = failures.groupBy(*PRODUCT_LABEL, "period").agg(
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            count("*").alias("failed_rows"),
            lit(False).alias("stored"),
        )
        spans = new_spans.drop("period").unionByName(
            incidents.withColumn("stored", lit(True))
        )
        return Timeline(PRODUCT_LABEL, ["first_ts", "stored"]).runs(
            spans, "last_ts", self.gap
        )

    def _count_orders(
        self, incidents: DataFrame, failures: DataFrame, batch: int
    ) -> DataFrame:
        """Add ``failed_orders``. Order ids are stored because distinct counts are not additive."""
        orders_table = AppendTable(
            self.workspace.table_folder("stockout_incident_orders"),
            record(LABEL, period=LONG, id=TEXT, event_date=DATE),
            partition_by=["event_date"],
        )
        event_date = times.utc_date(times.period_start(col("period"), self.gap))
        orders_table.append(
            failures.drop("timestamp").distinct().withColumn("event_date", event_date),
            batch,
        )

        period_bounds = (
            times.period_of(column, self.gap) for column in ("first_ts", "last_ts")
        )
        periods = incidents.withColumn("period", times.explode_periods(*period_bounds))
        orders = filter_to_affected_dates(
            orders_table.read(before=batch + 1),
            periods.withColumn("event_date", event_date),
        )
        return (
            null_safe_join(orders, periods, [*PRODUCT_LABEL, "period"], "inner")
            .groupBy(*incidents.columns)
            .agg(count_distinct("id").alias("failed_orders"))
        )


class HotProducts(StreamingJob):
    """Tracks the products with the most failed orders, using at most ``counters`` counters.

    Uses a Misra-Gries summary, merged with each micro-batch's counts as in Agarwal et al.,
    "Mergeable summaries" (2012). Each count is underestimated by at most ``1 / (counters + 1)`` of
    all failures, regardless of arrival order. The row with a null ``product_id`` holds the number
    of failures discarded from the summary.
    """

    def __init__(
        self, workspace: Workspace, every: timedelta | None = None, counters: int = 2000
    ):
        super().__init__(workspace, every)
        self.counters = counters

    @property
    def table(self) -> SnapshotTable:
        folder = self.workspace.table_folder("hot_product_summary")
        return SnapshotTable(folder, record(product_id=TEXT, failures=LONG))

    def start(self, orders: DataFrame) -> StreamingQuery:
        failures = orders.filter(is_failed() & all_not_null("product_id")).select(
            "product_id", lit(1).alias("failures")
        )
        return self._start("hot-products", failures, self._store, single_pass=True)

    def report(self, min_share: float = 0.005) -> DataFrame:
        """Return every product that may account for at least ``min_share`` of all failed orders."""
        summary = self.table.read()
        failures = col("failures")
        discarded = (
            summary.filter(~all_not_null("product_id")).agg(F.sum(failures)).scalar()
        )
        upper_bound = failures + floor(discarded / (self.counters + 1))
        return (
            summary.withColumn("total_failed", summary.agg(F.sum(failures)).scalar())
            .filter(
                all_not_null("product_id")
                & (try_divide(upper_bound, "total_failed") >= min_share)
            )
            .select("product_id", failures.alias("estimated_failed"), "total_failed")
        )

    def _store(self, new_failures: DataFrame, batch: int) -> None:
        failures = col("failures")
        counts = materialize(
            new_failures.unionByName(self.table.read(before=batch))
            .groupBy("product_id")
            .agg(F.sum(failures).alias("failures"))
        )
        sorted_counts = counts.filter(all_not_null("product_id")).orderBy(
            failures.desc()
        )
        decrement = or_zero(
            sorted_counts.offset(self.counters).limit(1).select(failures).scalar()
        )
        retained = counts.filter(
            all_not_null("product_id") & (failures > decrement)
        ).withColumn("failures", failures - decrement)
        discarded = counts.agg(or_zero(F.sum(failures)).alias("failures")).withColumn(
            "failures", failures - or_zero(retained.agg(F.sum(failures)).scalar())
        )
        self.table.replace(
            retained.unionByName(discarded, allowMissingColumns=True), batch
        )
