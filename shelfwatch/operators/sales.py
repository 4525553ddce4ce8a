"""Sales metrics: top sellers, demand spikes and the impact of failed orders."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from shelfwatch.functions import times
from shelfwatch.functions.terms import (
    has_valid_price,
    is_completed,
    is_failed,
    is_sale,
    try_cast_long,
    or_zero,
    all_not_null,
    decimal_sum,
)
from shelfwatch.operators.keyed import (
    get_earliest_versions,
    get_latest_versions,
    get_latest_versions_between,
)


def fast_sellers(
    orders: DataFrame, products: DataFrame, day: date, top_n: int = 10
) -> DataFrame:
    """Return each category's ``top_n`` products by units sold on ``day``, with day-over-day growth."""
    days_ago = times.period_at(day, times.DAY) - times.period_of("timestamp", times.DAY)

    def sum_units_sold(day_offset: int) -> Column:
        return decimal_sum(when(days_ago == day_offset, col("quantity")))

    columns = ["product_id", "quantity", "timestamp"]
    product_sales = (
        get_latest_versions_between(
            orders, day - times.DAY, day + times.DAY, *columns, where=is_sale()
        )
        .groupBy("product_id")
        .agg(
            sum_units_sold(0).alias("units"), sum_units_sold(1).alias("previous_units")
        )
        .filter(col("units") > 0)
    )
    # Filtering on the rank lets each task keep only its local top N rows before the shuffle.
    rank_window = Window.partitionBy("category").orderBy(desc("units"), "product_id")
    return (
        product_sales.join(products, "product_id")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "category",
            col("position").cast("long"),
            "product_id",
            "product_name",
            try_cast_long("units"),
            try_cast_long("previous_units"),
            try_divide(col("units").cast("double"), "previous_units").alias("growth"),
        )
    )


def detect_demand_spikes(
    orders: DataFrame, baseline_hours: int = 72, min_lift: int = 10, min_orders: int = 5
) -> DataFrame:
    """Find hours when a product's order count is at least ``min_lift`` times its trailing mean.

    Hourly counts include failed orders.
    """
    hourly_counts = (
        get_earliest_versions(
            orders,
            "product_id",
            "timestamp",
            where=all_not_null("product_id", "timestamp"),
        )
        .groupBy("product_id", times.period_of("timestamp", times.HOUR).alias("hour"))
        .agg(count("*").alias("order_count"))
    )
    baseline_window = (
        Window.partitionBy("product_id")
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    scaled_count = col("order_count") * baseline_hours
    baseline = col("baseline_orders")
    return (
        hourly_counts.withColumn(
            "baseline_orders", or_zero(F.sum("order_count").over(baseline_window))
        )
        .filter(
            (col("order_count") >= min_orders) & (scaled_count >= baseline * min_lift)
        )
        .select(
            "product_id",
            times.period_start(col("hour"), times.HOUR).alias("hour_start"),
            "order_count",
            "baseline_orders",
            try_divide(scaled_count, baseline).alias("lift"),
        )
    )


def lost_revenue(orders: DataFrame) -> DataFrame:
    """Estimate the revenue each product lost to failed orders.

    Failed orders do not record the requested quantity, so it is imputed from the product's mean
    quantity per sale.
    """
    price = when(has_valid_price(), col("price"))
    sold_quantity = when(is_sale(), col("quantity"))
    is_eligible = all_not_null("product_id") & (is_failed() | is_sale())
    lost_amount = col("lost_revenue")
    return (
        get_latest_versions(
            orders, "product_id", "order_status", "quantity", "price", where=is_eligible
        )
        .groupBy("product_id")
        .agg(
            count_if(is_failed()).alias("failed_orders"),
            coalesce(avg(sold_quantity), lit(1.0)).alias("typical_quantity"),
            or_zero(F.sum(sold_quantity * price)).alias("revenue"),
            or_zero(F.sum(when(is_failed(), price))).alias("failed_prices"),
        )
        .filter(col("failed_orders") > 0)
        .withColumn("lost_revenue", col("typical_quantity") * col("failed_prices"))
        .withColumn("lost_share", try_divide(lost_amount, lost_amount + col("revenue")))
        .drop("failed_prices")
    )


def build_failure_rate_cube(orders: DataFrame) -> DataFrame:
    """Compute failure rates by day, category and channel, with all subtotals.

    ``level`` is the grouping ID, which identifies the rolled-up dimensions. Orders are
    pre-aggregated because the cube expands each input row into eight.
    """
    dimensions = ["event_date", "category", "channel"]
    facts = orders.withColumns(
        {
            "event_date": times.utc_date("timestamp"),
            "failed": is_failed(),
            "affected": when(is_failed(), col("customer_id")),
        }
    )
    has_outcome = is_completed() | is_failed()
    return (
        get_latest_versions(facts, *dimensions, "failed", "affected", where=has_outcome)
        .groupBy(*dimensions, "affected")
        .agg(count("*").alias("orders"), count_if("failed").alias("failures"))
        .cube(*dimensions)
        .agg(
            grouping_id().alias("level"),
            F.sum("orders").alias("order_count"),
            F.sum("failures").alias("failed_orders"),
            count_distinct("affected").alias("affected_customers"),
        )
        .select(
            "level",
            *dimensions,
            "order_count",
            "failed_orders",
            (col("failed_orders") / col("order_count")).alias("failure_rate"),
            "affected_customers",
        )
    )


def affected_customer_sketches(orders: DataFrame, log2_entries: int = 13) -> DataFrame:
    """Build a theta sketch of the customers with failed orders, per category and day.

    A theta sketch retains the smallest hashes, so unlike a HyperLogLog estimate it is unaffected by
    row order and duplicates. By default it takes at most 64 KiB, is exact up to 8,192 customers,
    and has a standard error of about 1% above that.
    """
    return (
        orders.filter(is_failed() & all_not_null("customer_id", "timestamp"))
        .groupBy("category", times.utc_date("timestamp").alias("event_date"))
        .agg(
            count("*").alias("failed_rows"),
            # Hash the ID first because the sketch ignores empty strings.
            theta_sketch_agg(xxhash64("customer_id"), log2_entries).alias("customers"),
        )
    )


def estimate_rolling_affected_customers(
    sketches: DataFrame, days: int = 7, log2_entries: int = 13
) -> DataFrame:
    """Estimate distinct customers per day and over a rolling ``days`` window, using only sketches."""
    date_window = Window.partitionBy("category").orderBy(unix_date("event_date"))
    merged_sketch = theta_union_agg("customers", log2_entries).over(
        date_window.rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "category",
        "event_date",
        "failed_rows",
        theta_sketch_estimate("customers").alias("customers_1d"),
        theta_sketch_estimate(merged_sketch).alias(f"customers_{days}d"),
    )
