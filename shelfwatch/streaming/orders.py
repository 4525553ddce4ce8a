"""Streaming jobs for orders: deduplication, admission and sales velocity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.feeds import INVENTORY, ORDERS
from shelfwatch.functions.terms import is_sale, all_not_null
from shelfwatch.operators import admission
from shelfwatch.operators.publishing import to_insert_changes
from shelfwatch.operators.reconciliation import SALE_COLUMNS
from shelfwatch.schemas import INPUT_TABLES, LONG, TEXT, TIMESTAMP, WIDE_INTEGER, record
from shelfwatch.sources.folders import materialize
from shelfwatch.sources.tables import AppendTable, MergeTable, UpsertTable
from shelfwatch.streaming.job import StreamingJob, format_interval

VELOCITY_WINDOW = timedelta(hours=1)
VELOCITY_SLIDE = timedelta(minutes=15)

_CHANGES_PER_BATCH = 2**40


class OrderDeduplicator(StreamingJob):
    """Appends the first record for each order and drops duplicates, however late they arrive."""

    @property
    def table(self) -> AppendTable:
        folder = self.workspace.table_folder("clean_orders")
        return AppendTable(folder, INPUT_TABLES["order_events"])

    def start(self, orders: DataFrame, key: str = "order_id") -> StreamingQuery:
        def process_batch(deduplicated: DataFrame, batch: int) -> None:
            if self.table.log.folder(batch).exists():
                # A retry has nothing to write, but must consume the rows to commit the dedup state.
                deduplicated.count()
            self.table.append(deduplicated, batch)

        order_by = ["landed_ts", "id"]
        return self._start_on_first_arrivals(
            "clean-orders", orders, process_batch, [key], order_by
        )


class OrderAdmission(StreamingJob):
    """Allocates stock to incoming requests and writes the orders, movements and remaining stock.

    Stock is stored in a table rather than in per-key streaming state. This lets each micro-batch
    use the batch operator, which handles skew by spreading a hot product over many tasks.
    """

    name = "admission"

    @property
    def table(self) -> AppendTable:
        schema = record(ORDERS.row, requested_quantity=LONG, stock_after=LONG)
        return AppendTable(self.workspace.table_folder(f"{self.name}_orders"), schema)

    @property
    def movements(self) -> AppendTable:
        return AppendTable(
            self.workspace.table_folder(f"{self.name}_movements"), INVENTORY.row
        )

    @property
    def stock(self) -> UpsertTable:
        """The remaining stock of each product with at least one stock movement."""
        folder = self.workspace.table_folder(f"{self.name}_stock")
        return UpsertTable(
            folder, record(product_id=TEXT, stock=WIDE_INTEGER), ["product_id"]
        )

    def start(
        self,
        requests: DataFrame,
        products: DataFrame,
        movements: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start the query. Any ``movements`` whose first version is a restock increase stock."""
        order_by = admission.INTAKE_ORDER.order

        def process_batch(deduplicated: DataFrame, batch: int) -> None:
            observation = Observation()
            valid_events = deduplicated.filter(all_not_null("wanted"))
            batch_events = materialize(
                valid_events.observe(observation, count("*").alias("rows"))
            )
            row_count = observation.get["rows"]
            if not row_count:
                return
            catalogue = products.join(
                self.stock.read(before=batch), "product_id", "left"
            )
            catalogue = catalogue.withColumn(
                "opening_stock", coalesce("stock", "opening_stock")
            )
            enriched = admission.enrich_requests(batch_events, catalogue)
            timeline = admission.INTAKE_ORDER.balanced_for(batch_events, row_count)
            allocated = materialize(
                admission.allocate_stock(enriched, timeline, movements is not None)
            )
            self.record(
                admission.to_orders(allocated), admission.to_ledger(allocated), batch
            )
            latest_stock = max_by("stock_after", struct(*order_by)).alias("stock")
            self.stock.upsert(
                allocated.filter("taken <> 0").groupBy("product_id").agg(latest_stock),
                batch,
            )

        events = admission.build_intake_events(requests, movements)
        return self._start_on_first_arrivals(
            self.name, events, process_batch, ["is_request", "id"], order_by
        )

    def record(self, orders: DataFrame, movements: DataFrame, batch: int) -> None:
        self.table.append(orders, batch)
        self.movements.append(movements, batch)


class OrderIntake(OrderAdmission):
    """Order admission with restocking, using its own tables and checkpoint."""

    name = "intake"


class Checkout(OrderAdmission):
    """Order admission that writes orders and movements to their change logs as insert events."""

    name = "checkout"

    def record(self, orders: DataFrame, movements: DataFrame, batch: int) -> None:
        for feed, df in ((ORDERS, orders), (INVENTORY, movements)):
            changes = to_insert_changes(df, feed, after=batch * _CHANGES_PER_BATCH)
            self.workspace.change_log(feed).writer(self.name).append(changes, batch)


class SalesVelocity(StreamingJob):
    """Aggregates sales per product and sliding window, deduplicating redelivered sales."""

    @property
    def table(self) -> MergeTable:
        key_schema = record(
            window_start=TIMESTAMP, window_end=TIMESTAMP, product_id=TEXT
        )

        def merge_counts(counts: DataFrame) -> DataFrame:
            return counts.groupBy(*key_schema.names).agg(
                F.sum("order_count").alias("order_count"), F.sum("units").alias("units")
            )

        schema = record(key_schema, order_count=LONG, units=WIDE_INTEGER)
        return MergeTable(
            self.workspace.table_folder("sales_velocity"),
            schema,
            key_schema.names,
            merge_counts,
        )

    def start(
        self,
        orders: DataFrame,
        length: timedelta = VELOCITY_WINDOW,
        slide: timedelta = VELOCITY_SLIDE,
    ) -> StreamingQuery:
        def process_batch(sales: DataFrame, batch: int) -> None:
            window = F.window(
                "timestamp", format_interval(length), format_interval(slide)
            )
            increments = sales.withColumn("window", window).select(
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                "product_id",
                lit(1).alias("order_count"),
                col("quantity").cast(WIDE_INTEGER).alias("units"),
            )
            self.table.merge(increments, batch)

        sales = orders.filter(is_sale() & all_not_null(*SALE_COLUMNS)).select(
            SALE_COLUMNS
        )
        return self._start_on_first_arrivals(
            "sales-velocity", sales, process_batch, SALE_COLUMNS, SALE_COLUMNS
        )
