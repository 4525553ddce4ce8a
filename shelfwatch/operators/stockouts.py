"""Stockout analysis: correlate failed orders with recorded stock levels.

No join key links a movement to a specific order, so they are matched by as-of lookups of the
previous or next event. A range join would pair every order in a burst with every movement in it, so
both are unioned into one sorted timeline per product instead. Only the latest version of each
document is used.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from shelfwatch.functions import times
from shelfwatch.functions.terms import (
    MAX_NORMAL_ORDER_QUANTITY,
    is_failed,
    all_not_null,
)
from shelfwatch.operators.keyed import get_latest_versions
from shelfwatch.operators.timeline import Timeline, exact_median, nearest_non_null
from shelfwatch.sources.folders import materialize

BACKTEST_THRESHOLDS = (2, 5, 10, 20)


def stock_at_failed_order(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Match each failed order to its product's latest movement at or before the order time."""
    timeline, events = _build_failure_movement_timeline(
        orders, movements, "quantity_after", where=all_not_null("quantity_after")
    )
    stock_record = struct(
        col("id").alias("movement_id"), col("quantity_after").alias("stock")
    )
    stock = col("stock")
    verdict = (
        when(stock.isNull(), "unknown")
        .when(stock <= 0, "sold_out")
        .when(stock < MAX_NORMAL_ORDER_QUANTITY, "low")
        .otherwise("unexplained")
    )
    return (
        timeline.before(
            events, on_record=nearest_non_null(when(~col("is_order"), stock_record))
        )
        .filter("is_order")
        .select("id", "product_id", "timestamp", "on_record.*")
        .withColumn("verdict", verdict)
    )


def stockout_episodes(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each product's continuous out-of-stock periods with their failed order counts.

    An episode's movements, its failed orders and the restock that ends it all share the same
    preceding in-stock movement, so that movement's ID serves as the grouping key.
    """
    timeline, events = _build_failure_movement_timeline(
        orders, movements, "quantity_after", where=all_not_null("quantity_after")
    )
    level = col("quantity_after")
    ts = col("timestamp")
    events = timeline.before(
        events,
        previous_level=nearest_non_null(level),
        last_stocked=nearest_non_null(when(level > 0, col("id"))),
    )
    return (
        events.filter((level <= 0) | (col("previous_level") <= 0))
        .groupBy("product_id", "last_stocked")
        .agg(
            F.min(when(level <= 0, struct("timestamp", "id"))).alias("start"),
            F.max(when(level > 0, ts)).alias("end_ts"),
            count_if("is_order").alias("failed_orders"),
            F.min(when(col("is_order"), ts)).alias("first_failed_ts"),
        )
        .select(
            col("start.id").alias("start_id"),
            "product_id",
            col("start.timestamp").alias("start_ts"),
            "end_ts",
            times.seconds_between("start.timestamp", "end_ts").alias(
                "duration_seconds"
            ),
            "failed_orders",
            "first_failed_ts",
        )
    )


def backtest_low_stock_warnings(
    orders: DataFrame,
    movements: DataFrame,
    thresholds: Sequence[int] = BACKTEST_THRESHOLDS,
    horizon: timedelta = times.DAY,
) -> DataFrame:
    """Compute the warning count, hit rate and median lead time for each low-stock threshold.

    A warning fires when stock drops from above the threshold to at or below it. It is a hit if an
    order for the product then fails within ``horizon``.
    """
    threshold_array = lit(sorted(set(thresholds))).cast("array<long>")

    def crosses_threshold(threshold: Column | int) -> Column:
        return (col("quantity_before") > threshold) & (
            col("quantity_after") <= threshold
        )

    timeline, events = _build_failure_movement_timeline(
        orders,
        # Shift warnings one microsecond later so that only failures strictly after them count.
        movements.withColumn(
            "timestamp", times.shift_timestamp("timestamp", times.MICROSECOND)
        ),
        "quantity_before",
        "quantity_after",
        where=reduce(or_, map(crosses_threshold, thresholds)),
    )
    failure_ts = when(col("is_order"), col("timestamp"))
    lead_micros = times.micros_between("timestamp", "next_failure") + 1
    lead_times = materialize(
        timeline.after(events, next_failure=nearest_non_null(failure_ts))
        .withColumn("threshold", explode(threshold_array))
        .filter(crosses_threshold(col("threshold")))
        .groupBy(
            "threshold",
            when(lead_micros <= times.to_micros(horizon), lead_micros).alias("lead"),
        )
        .agg(count("*").alias("warnings"))
    )
    counts = lead_times.groupBy("threshold").agg(
        F.sum("warnings").alias("warnings"),
        F.sum(when(all_not_null("lead"), col("warnings"))).alias("hits"),
    )
    medians = exact_median(
        lead_times.filter(all_not_null("lead")),
        ["threshold"],
        "lead",
        weight="warnings",
    )
    return (
        orders.sparkSession.range(1)
        .select(explode(threshold_array).alias("threshold"))
        .join(counts, "threshold", "left")
        .join(medians, "threshold", "left")
        .fillna(0, ["warnings", "hits"])
        .select(
            "threshold",
            "warnings",
            "hits",
            try_divide("hits", "warnings").alias("hit_rate"),
            (col("median") / times.to_micros(times.SECOND)).alias(
                "median_lead_seconds"
            ),
        )
    )


def _build_failure_movement_timeline(
    orders: DataFrame, movements: DataFrame, *movement_columns: str, where: Column
) -> tuple[Timeline, DataFrame]:
    """Return a timeline and the union of failed orders with the movements matching ``where``.

    ``is_order`` distinguishes the two event types. Movements sort first when timestamps tie.
    """

    def union_events(orders: DataFrame, movements: DataFrame) -> DataFrame:
        return orders.withColumn("is_order", lit(True)).unionByName(
            movements.withColumn("is_order", lit(False)), allowMissingColumns=True
        )

    where &= all_not_null("product_id", "timestamp")
    timeline = Timeline(["product_id"], ["timestamp", "is_order", "id"]).balanced_for(
        union_events(orders.filter(is_failed()), movements.filter(where))
    )
    return timeline, union_events(
        get_latest_versions(orders, "product_id", "timestamp", where=is_failed()),
        get_latest_versions(
            movements, "product_id", "timestamp", *movement_columns, where=where
        ),
    )
