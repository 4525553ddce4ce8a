"""Streaming inventory jobs: live stock levels, a collection mirror and low-stock warnings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.feeds import INVENTORY, Feed
from shelfwatch.functions.terms import all_not_null
from shelfwatch.operators import staging
from shelfwatch.operators.alerts import build_low_stock_notifications
from shelfwatch.operators.keyed import get_last_row_per_key
from shelfwatch.operators.timeline import Timeline, running_max, nearest_non_null, total
from shelfwatch.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, record
from shelfwatch.sources.folders import materialize
from shelfwatch.sources.tables import AppendTable, MergeTable, UpsertTable
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.ingest import TopicConsumer
from shelfwatch.streaming.job import StreamingJob

LOW_STOCK_THRESHOLD = 5
RECOVERED_STOCK_THRESHOLD = 10

READING_SCHEMA = record(
    product_id=TEXT,
    id=TEXT,
    timestamp=TIMESTAMP,
    landed_ts=TIMESTAMP,
    quantity_after=LONG,
)


class LiveStock(TopicConsumer):
    """Tracks each product's stock from inventory messages. Older events never overwrite newer."""

    def __init__(self, workspace: Workspace, every: timedelta | None = None):
        super().__init__(workspace, INVENTORY, "live-stock", every)

    @property
    def table(self) -> MergeTable:
        schema = record(
            product_id=TEXT,
            stock=LONG,
            last_movement_ts=TIMESTAMP,
            message_id=LONG,
            sold_out=BOOLEAN,
        )

        def get_latest_levels(stock_levels: DataFrame) -> DataFrame:
            return get_last_row_per_key(
                stock_levels, ["product_id"], ["last_movement_ts", "message_id"]
            )

        return MergeTable(
            self.workspace.table_folder("live_stock"),
            schema,
            ["product_id"],
            get_latest_levels,
        )

    def accept(self, valid_df: DataFrame, batch_id: int) -> None:
        stock_levels = valid_df.filter(
            all_not_null("product_id", "quantity_after", "timestamp")
        ).select(
            "product_id",
            col("quantity_after").alias("stock"),
            col("timestamp").alias("last_movement_ts"),
            "message_id",
            (col("quantity_after") <= 0).alias("sold_out"),
        )
        self.table.merge(stock_levels, batch_id)


class CollectionMirror(StreamingJob):
    """Replicates a collection from its change log, tolerating out-of-order changes."""

    def __init__(
        self, workspace: Workspace, feed: Feed, every: timedelta | None = None
    ):
        super().__init__(workspace, every)
        self.feed = feed

    @property
    def table(self) -> MergeTable:
        """The latest state of each document, including tombstones."""
        schema = record(
            self.feed.row, timestamp=TEXT, last_change_id=LONG, deleted=BOOLEAN
        )
        folder = self.workspace.table_folder(f"{self.feed.name}_mirror")
        return MergeTable(folder, schema, ["id"], staging.newest_states)

    def documents(self) -> DataFrame:
        return staging.drop_deleted(self.table.read())

    def start(self, changes: DataFrame) -> StreamingQuery:
        states = staging.to_document_states(changes, self.feed)
        return self._start(
            f"mirror-{self.feed.name}", states, self.table.merge, single_pass=True
        )


class LowStockWarnings(StreamingJob):
    """Warns when a product's stock falls to ``low_threshold`` or below.

    Further warnings are suppressed until the stock has reached ``recovery_threshold``. A movement
    is ignored as stale unless it is newer than all previously received movements for the product.
    """

    @property
    def table(self) -> AppendTable:
        schema = record(record(product_id=TEXT, warning_no=LONG), READING_SCHEMA)
        return AppendTable(self.workspace.table_folder("low_stock_warnings"), schema)

    @property
    def state(self) -> UpsertTable:
        """Per-product state: latest movement, low-stock flag and warning count."""
        schema = record(
            product_id=TEXT, id=TEXT, timestamp=TIMESTAMP, low=BOOLEAN, warning_no=LONG
        )
        return UpsertTable(
            self.workspace.table_folder("low_stock_state"), schema, ["product_id"]
        )

    def start(
        self,
        movements: DataFrame,
        low_threshold: int = LOW_STOCK_THRESHOLD,
        recovery_threshold: int = RECOVERED_STOCK_THRESHOLD,
    ) -> StreamingQuery:
        stock = col("quantity_after")
        readings = movements.filter(all_not_null(*READING_SCHEMA.names)).select(
            *READING_SCHEMA.names,
            when(stock <= low_threshold, True)
            .when(stock >= recovery_threshold, False)
            .alias("low"),
        )
        return self._start("low-stock-warnings", readings, self._store)

    def _store(self, readings: DataFrame, batch_id: int) -> None:
        state_updates = materialize(
            _update_warning_state(self.state.read(before=batch_id), readings)
        )
        warnings = state_updates.filter("warns")
        self.table.append(warnings, batch_id)
        self.workspace.outbox().writer("low-stock").append(
            build_low_stock_notifications(warnings), batch_id
        )
        self.state.upsert(
            get_last_row_per_key(state_updates, ["product_id"], ["timestamp", "id"]),
            batch_id,
        )


def _update_warning_state(state: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the non-stale readings, each with the resulting product state and a ``warns`` flag.

    A product's saved state has a null ``landed_ts``, so it sorts before the readings and serves as
    their initial state.
    """
    timeline = Timeline(["product_id"], ["landed_ts", "id"]).balanced_for(readings)
    initial_state = state.join(
        readings.select("product_id").distinct(), "product_id", "left_semi"
    )
    history = timeline.pinned(
        readings.distinct().unionByName(initial_state, allowMissingColumns=True)
    )

    event_order = struct("timestamp", "id")
    history = timeline.before(history, newest=running_max(event_order))
    history = history.filter(col("newest").isNull() | (event_order > col("newest")))

    history = timeline.before(history, was_low=nearest_non_null(col("low")))
    became_low = col("low").eqNullSafe(True) & ~col("was_low").eqNullSafe(True)
    history = history.withColumn("warns", all_not_null("landed_ts") & became_low)

    warning_increment = coalesce("warning_no", col("warns").cast("long"))
    return timeline.before(history, earlier=total(warning_increment)).select(
        *READING_SCHEMA.names,
        "warns",
        coalesce("low", "was_low").alias("low"),
        (col("earlier") + warning_increment).alias("warning_no"),
    )
