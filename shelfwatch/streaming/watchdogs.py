"""Streaming jobs that detect missing events: stock movements after sales, and heartbeats."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions import times
from shelfwatch.functions.terms import (
    is_completed,
    is_reduction,
    all_not_null,
    stock_decrease,
)
from shelfwatch.operators.liveness import (
    MAX_HEARTBEAT_GAP,
    compute_heartbeat_spans,
    find_gaps_between_spans,
)
from shelfwatch.operators.reconciliation import MATCH_WINDOW, SALE_COLUMNS, mark_matched
from shelfwatch.operators.timeline import Timeline
from shelfwatch.schemas import BOOLEAN, DATE, DOUBLE, LONG, TEXT, TIMESTAMP, record
from shelfwatch.sources.tables import DELETED, AppendTable, SnapshotTable, UpsertTable
from shelfwatch.streaming.job import StreamingJob, filter_to_affected_dates

_REDUCTION_SCHEMA = record(product_id=TEXT, quantity=LONG, timestamp=TIMESTAMP)
_SALE_SCHEMA = record(record(id=TEXT), _REDUCTION_SCHEMA)


class UnmatchedSales(StreamingJob):
    """Tracks sales that have no matching stock reduction yet.

    A stream-stream outer join would emit a sale only after the watermark had passed it, and could
    not retract it. Here a sale is inserted immediately and deleted whenever its reduction arrives.
    """

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.workspace.table_folder("unmatched_sales"), _SALE_SCHEMA, SALE_COLUMNS
        )

    def start(self, orders: DataFrame, movements: DataFrame) -> StreamingQuery:
        sales = orders.filter(is_completed()).select(
            *SALE_COLUMNS, lit(True).alias("is_sale")
        )
        reductions = (
            movements.filter(is_reduction())
            .withColumn("quantity", stock_decrease())
            .select(*SALE_COLUMNS, lit(False).alias("is_sale"))
        )
        events = sales.unionByName(reductions).filter(all_not_null(*SALE_COLUMNS))
        return self._start("unmatched-sales", events, self._store)

    def _store(self, events: DataFrame, batch: int) -> None:
        reductions_table = AppendTable(
            self.workspace.table_folder("seen_reductions"),
            record(_REDUCTION_SCHEMA, event_date=DATE),
            partition_by=["event_date"],
        )
        sales = events.filter("is_sale").select(SALE_COLUMNS)
        reductions = events.filter(~col("is_sale")).select(_REDUCTION_SCHEMA.names)
        reductions_table.append(_add_event_date(reductions), batch)

        # Re-evaluate only the historical rows that could match a row in this batch.
        unmatched_sales = _find_match_candidates(
            _add_event_date(self.table.read(before=batch)), reductions
        )
        prior_reductions = _find_match_candidates(
            reductions_table.read(before=batch), sales
        )
        candidates = sales.withColumn("listed", lit(False)).unionByName(
            unmatched_sales.withColumn("listed", lit(True))
        )
        match_results = mark_matched(
            candidates, reductions.unionByName(prior_reductions)
        )
        # Delete stored sales that are now matched, and insert new sales that are unmatched.
        changes = match_results.filter(col("matched") == col("listed"))
        self.table.upsert(changes.withColumnRenamed("matched", DELETED), batch)


class FeedOutages(StreamingJob):
    """Tracks periods in which a feed had no heartbeats from any watcher.

    The only state is each feed's uptime spans, one more than its number of outages. A late
    heartbeat can extend or merge spans, and so shorten, split or remove an outage.
    """

    @property
    def table(self) -> SnapshotTable:
        schema = record(
            feed=TEXT,
            silent_from=TIMESTAMP,
            silent_until=TIMESTAMP,
            silent_seconds=DOUBLE,
            still_open=BOOLEAN,
        )
        return SnapshotTable(self.workspace.table_folder("feed_outages"), schema)

    def start(
        self, heartbeats: DataFrame, max_gap: timedelta = MAX_HEARTBEAT_GAP
    ) -> StreamingQuery:
        uptime_table = SnapshotTable(
            self.workspace.table_folder("feed_alive_spans"),
            record(feed=TEXT, first_ts=TIMESTAMP, last_ts=TIMESTAMP),
        )

        def process_batch(new_heartbeats: DataFrame, batch: int) -> None:
            spans = compute_heartbeat_spans(
                new_heartbeats, ["feed"], max_gap
            ).unionByName(uptime_table.read(before=batch))
            merged_spans = (
                Timeline(["feed"], ["first_ts", "last_ts"])
                .runs(spans.distinct(), "last_ts", max_gap)
                .groupBy("feed", col("run_start").alias("first_ts"))
                .agg(F.max("last_ts").alias("last_ts"))
            )
            uptime_table.replace(merged_spans, batch)

            spans = uptime_table.read(before=batch + 1)
            latest_heartbeat = spans.agg(F.max("last_ts")).scalar()
            outages = find_gaps_between_spans(
                spans, ["feed"], latest_heartbeat, max_gap
            )
            self.table.replace(outages.toDF(*self.table.schema.names), batch)

        return self._start(
            "feed-outages",
            heartbeats.select("feed", "ts"),
            process_batch,
            single_pass=True,
        )


def _add_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", times.utc_date("timestamp"))


def _find_match_candidates(dated_history: DataFrame, events: DataFrame) -> DataFrame:
    """Return history rows whose product, quantity and minute bucket could match ``events``."""
    join_keys = ["product_id", "quantity", "minute"]
    minute = times.period_of("timestamp", times.MINUTE)
    window_bounds = array(
        *[times.shift_timestamp("timestamp", sign * MATCH_WINDOW) for sign in (-1, 1)]
    )
    event_bounds = events.withColumn("timestamp", explode(window_bounds))
    return (
        filter_to_affected_dates(dated_history, _add_event_date(event_bounds))
        .withColumn("minute", minute)
        .join(
            event_bounds.withColumn("minute", minute).select(join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .drop("minute", "event_date")
    )
