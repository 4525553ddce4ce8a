"""The daily sales report, updated incrementally from newly landed orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    inline,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions import times
from shelfwatch.functions.terms import (
    has_valid_price,
    is_completed,
    is_failed,
    is_sale,
    try_cast_long,
    or_zero,
    decimal_sum,
)
from shelfwatch.operators.keyed import null_safe_join
from shelfwatch.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, record
from shelfwatch.sources.tables import DELETED, DatePartitionedTable
from shelfwatch.streaming.job import StreamingJob, filter_to_affected_dates

_REPORT_KEY_SCHEMA = record(day_start=TIMESTAMP, product_id=TEXT)
_ORDER_VALUES_SCHEMA = record(order_status=TEXT, quantity=LONG, price=DOUBLE)


class SalesReport(StreamingJob):
    """Aggregates orders, units and revenue per day and product from each order's latest version.

    The streaming state tracks every (day, product) key an order has had. A micro-batch recomputes
    only those keys, from its own orders and the date-partitioned order history. This avoids reading
    other partitions and accumulating rounding error from subtracting old amounts.
    """

    @property
    def table(self) -> DatePartitionedTable:
        totals_schema = record(
            completed_orders=LONG, failed_orders=LONG, units=LONG, revenue=DOUBLE
        )
        folder = self.workspace.table_folder("sales_report")
        return DatePartitionedTable(
            folder,
            record(_REPORT_KEY_SCHEMA, totals_schema),
            _REPORT_KEY_SCHEMA.names,
            "day_start",
        )

    def report(self) -> DataFrame:
        df = self.table.read(dated=True)
        return df.select("event_date", *df.drop("event_date", "day_start").columns)

    def start(self, orders: DataFrame) -> StreamingQuery:
        orders_with_day = orders.withColumn(
            "day_start", times.floor_to_period("timestamp", times.DAY)
        )
        # Wrap the id in a struct for the same reason as in ``_start_on_first_arrivals``.
        order_state = orders_with_day.groupBy(struct("id").alias("order")).agg(
            max_by(
                struct(*_REPORT_KEY_SCHEMA.names, *_ORDER_VALUES_SCHEMA.names),
                "landed_ts",
            ).alias("last"),
            collect_set(struct(*_REPORT_KEY_SCHEMA.names)).alias("cells"),
        )
        # Explode to one row per order and report key. Do this before the micro-batch is cached:
        # while it still has its partitioning column, a plan that uses it twice recomputes it.
        updates = order_state.select("order.id", "last", inline("cells"))
        is_stale_key = struct(*_REPORT_KEY_SCHEMA.names) != struct(
            *[f"last.{name}" for name in _REPORT_KEY_SCHEMA.names]
        )
        latest_values = {name: col("last")[name] for name in _ORDER_VALUES_SCHEMA.names}
        updates = updates.withColumns(latest_values | {DELETED: is_stale_key}).drop(
            "last"
        )
        return self._start("sales-report", updates, self._store)

    def _store(self, updates: DataFrame, batch: int) -> None:
        folder = self.workspace.table_folder("sales_report_orders")
        schema = record(_REPORT_KEY_SCHEMA, _ORDER_VALUES_SCHEMA, id=TEXT)
        orders_table = DatePartitionedTable(
            folder, schema, [*_REPORT_KEY_SCHEMA.names, "id"], "day_start"
        )
        orders_table.upsert(updates, batch)

        affected_keys = updates.select(
            *_REPORT_KEY_SCHEMA.names, times.utc_date("day_start").alias("event_date")
        )
        unchanged = filter_to_affected_dates(
            orders_table.read(batch, dated=True, without=updates), affected_keys
        )
        unchanged = null_safe_join(
            unchanged, affected_keys.distinct(), affected_keys.columns, "left_semi"
        )
        # Null the status under an order's stale keys, so those keys are recomputed without it.
        masked_updates = updates.withColumn(
            "order_status", when(~col(DELETED), col("order_status"))
        )
        units_sold = when(is_sale(), col("quantity"))
        totals = (
            unchanged.unionByName(masked_updates, allowMissingColumns=True)
            .groupBy(*_REPORT_KEY_SCHEMA.names)
            .agg(
                count_if(is_completed()).alias("completed_orders"),
                count_if(is_failed()).alias("failed_orders"),
                decimal_sum(units_sold).alias("units"),
                or_zero(
                    F.sum(when(has_valid_price(), units_sold * col("price")))
                ).alias("revenue"),
            )
        )
        is_empty = col("completed_orders") + col("failed_orders") == 0
        totals = totals.withColumns(
            {"units": try_cast_long("units"), DELETED: is_empty}
        )
        self.table.upsert(totals, batch)
