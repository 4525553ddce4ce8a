"""Reconciliation of the order feed against the inventory feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shelfwatch.functions import times
from shelfwatch.functions.terms import (
    is_completed,
    is_reduction,
    try_cast_long,
    all_not_null,
    stock_decrease,
    decimal_sum,
)
from shelfwatch.operators.keyed import get_latest_versions
from shelfwatch.operators.timeline import Timeline, nearest_non_null, total

# Maximum delay between an order and the stock reduction it causes.
MATCH_WINDOW = timedelta(seconds=2)

SALE_COLUMNS = ["id", "product_id", "quantity", "timestamp"]

_WINDOW_OPENS, _ORDER, _WINDOW_CLOSES = range(3)


def reconcile_sales(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Compare units sold with units removed from stock, per product and UTC day."""
    keys = ["product_id", times.utc_date("timestamp").alias("event_date")]
    sales = get_latest_versions(
        orders, "product_id", "timestamp", "quantity", where=is_completed()
    )
    reductions = _get_stock_reductions(movements)
    events = sales.select(*keys, lit(True).alias("is_sale"), "quantity").unionByName(
        reductions.select(*keys, lit(False).alias("is_sale"), "quantity")
    )
    is_sale = col("is_sale")
    units = col("quantity")
    sum_columns = ["units_sold", "units_reduced", "difference"]
    return (
        events.groupBy("product_id", "event_date")
        .agg(
            count_if(is_sale).alias("completed_orders"),
            count_if(~is_sale).alias("reductions"),
            decimal_sum(when(is_sale, units)).alias("units_sold"),
            decimal_sum(when(~is_sale, units)).alias("units_reduced"),
        )
        .withColumn("difference", col("units_sold") - col("units_reduced"))
        .withColumn(
            "balanced",
            (col("difference") == 0) & (col("completed_orders") == col("reductions")),
        )
        .withColumns({name: try_cast_long(name) for name in sum_columns})
    )


def match_movements_to_orders(
    orders: DataFrame, movements: DataFrame, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Match each stock reduction to completed orders in the preceding ``window``.

    Candidates have the same product and quantity, and are counted without a range join. Each
    reduction adds window start and end markers to the order timeline. The candidate count is the
    difference between the running order counts at the two markers, and the match is the last
    order before the end marker.
    """
    keys = ["product_id", "quantity"]

    def build_events(sales: DataFrame, reductions: DataFrame) -> DataFrame:
        def make_marker(kind: int, ts: Column) -> Column:
            return struct(ts.alias("timestamp"), lit(kind).alias("kind"))

        markers = array(
            make_marker(_WINDOW_OPENS, times.shift_timestamp("timestamp", -window)),
            make_marker(_WINDOW_CLOSES, col("timestamp")),
        )
        order_events = sales.filter(all_not_null(*SALE_COLUMNS)).select(
            *SALE_COLUMNS, lit(_ORDER).alias("kind")
        )
        return order_events.unionByName(reductions.select("id", *keys, inline(markers)))

    timeline = Timeline(keys, ["timestamp", "kind", "id"]).balanced_for(
        build_events(orders, movements.withColumn("quantity", stock_decrease()))
    )
    sales = get_latest_versions(orders, *keys, "timestamp", where=is_completed())
    is_order = col("kind") == _ORDER
    is_window_end = col("kind") == _WINDOW_CLOSES
    markers = timeline.before(
        build_events(sales, _get_stock_reductions(movements)),
        orders=total(is_order.cast("long")),
        latest=nearest_non_null(when(is_order, struct("id", "timestamp"))),
    ).filter(~is_order)
    lag_micros = times.micros_between("latest.timestamp", "timestamp")
    is_match = is_window_end & (lag_micros <= times.to_micros(window))
    return markers.groupBy(
        col("id").alias("movement_id"), "product_id", col("quantity").alias("units")
    ).agg(
        (F.max("orders") - F.min("orders")).alias("candidates"),
        F.max(when(is_match, col("latest.id"))).alias("matched_id"),
        (F.max(when(is_match, lag_micros)) / times.to_micros(times.SECOND)).alias(
            "lag_seconds"
        ),
    )


def mark_matched(
    sales: DataFrame, reductions: DataFrame, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Flag each sale as ``matched`` if a corresponding reduction follows within ``window``.

    Rows are matched on product and quantity. Both inputs must have non-null ``product_id``,
    ``quantity`` and ``timestamp`` columns. Duplicate rows are dropped.
    """
    events = sales.withColumn("is_reduction", lit(False)).unionByName(
        reductions.withColumn("is_reduction", lit(True)), allowMissingColumns=True
    )
    timeline = Timeline(["product_id", "quantity"], ["timestamp", "is_reduction", "id"])
    reduced_ts = when(col("is_reduction"), col("timestamp"))
    is_match = col("reduced_ts") <= times.shift_timestamp("timestamp", window)
    return (
        timeline.balanced_for(events)
        .after(events.distinct(), reduced_ts=nearest_non_null(reduced_ts))
        .filter(~col("is_reduction"))
        .select(*sales.columns, coalesce(is_match, lit(False)).alias("matched"))
    )


def _get_stock_reductions(movements: DataFrame) -> DataFrame:
    with_quantity = movements.withColumn("quantity", stock_decrease())
    return get_latest_versions(
        with_quantity, "product_id", "quantity", "timestamp", where=is_reduction()
    )
