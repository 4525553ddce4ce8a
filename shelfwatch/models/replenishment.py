"""Estimate sales lost to stockouts and plan the restocks needed to prevent them."""

from datetime import datetime, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    stack,
    timestamp_micros,
    try_divide,
    try_multiply,
    unix_micros,
    when,
)

from shelfwatch.functions import times
from shelfwatch.functions.terms import (
    FAILED,
    is_failed,
    is_sale,
    try_cast_long,
    or_zero,
    all_not_null,
)
from shelfwatch.operators.keyed import (
    null_safe_join,
    get_latest_versions,
    get_first_row_per_key,
)
from shelfwatch.operators.stock import current_stock
from shelfwatch.operators.stockouts import stockout_episodes
from shelfwatch.sources.folders import materialize

LEAD_TIME = timedelta(days=1)
ORDER_CYCLE = timedelta(days=7)

# Prior weight, in customers, for shrinking a product's attempt ratio towards the shop-wide ratio.
_PRIOR_CUSTOMERS = 20


def estimate_lost_sales(
    orders: DataFrame, movements: DataFrame, products: DataFrame, as_of: datetime
) -> DataFrame:
    """Estimate the units each product would have sold during its stockouts before ``as_of``.

    ``attempted_units`` comes from recorded failures: one average-sized order per customer and day,
    so that retries count once. ``silent_units`` estimates the demand from customers who saw the
    product was out of stock and never tried to order. ``hidden_units`` is the sum of the two.

    Stockout time is weighted by shop-wide traffic, so a night counts for less than a Saturday
    afternoon. ``traffic_missed`` is the share of traffic during which the product was sold out.
    """
    return (
        _estimate_true_demand(orders, movements, as_of)
        .filter(col("stockouts") > 0)
        .join(products, "product_id")
        .select(
            "product_id",
            "stockouts",
            "sold_out_hours",
            "traffic_missed",
            try_cast_long("units_sold"),
            "attempted_units",
            "silent_units",
            "hidden_units",
            (col("hidden_units") * col("price")).alias("hidden_revenue"),
        )
    )


def plan_restocks(
    orders: DataFrame,
    movements: DataFrame,
    products: DataFrame,
    as_of: datetime,
    lead_time: timedelta = LEAD_TIME,
    cycle: timedelta = ORDER_CYCLE,
    service_level: float = 0.95,
    suppliers: DataFrame | None = None,
) -> DataFrame:
    """Return the products to reorder within the next ``cycle``, with quantities and deadlines.

    An order is due when stock falls to the ``reorder_point``: the demand expected during the
    ``lead_time`` plus a safety stock that covers its variation with probability ``service_level``.
    The order raises stock to the reorder point plus one cycle's demand. Demand includes lost sales;
    otherwise a product that is often sold out would be ordered less and less. A positive
    ``lead_days`` in ``suppliers`` overrides ``lead_time`` for that product.
    """
    lead_days = lit(lead_time / times.DAY)
    cycle_days = cycle / times.DAY
    demand = _estimate_true_demand(orders, movements, as_of)
    if suppliers is not None:
        supplier_lead_times = suppliers.filter(col("lead_days") > 0).select(
            "product_id", "lead_days"
        )
        demand = demand.join(supplier_lead_times, "product_id", "left")
        lead_days = coalesce("lead_days", lead_days)
    daily_units = col("daily_units")
    on_hand = greatest("stock", lit(0))
    variance = daily_units * col("dispersion") * lead_days
    safety_stock = NormalDist().inv_cdf(service_level) * sqrt(variance)
    reorder_point = col("reorder_point")
    days_to_reorder = greatest(
        try_divide(on_hand - reorder_point, daily_units), lit(0.0)
    )
    urgency = (
        when(on_hand == 0, "sold_out")
        .when(on_hand <= reorder_point, "order_now")
        .otherwise("order_soon")
    )
    deadline_micros = times.epoch_micros(as_of) + floor(
        days_to_reorder * 24
    ) * times.to_micros(times.HOUR)
    return (
        current_stock(movements, products, before=as_of)
        .join(demand, "product_id")
        .withColumn("reorder_point", ceil(daily_units * lead_days + safety_stock))
        .filter((daily_units > 0) & (days_to_reorder < cycle_days))
        .select(
            "product_id",
            "product_name",
            "category",
            "stock",
            "daily_units",
            "failed_orders_24h",
            "reorder_point",
            ceil(
                reorder_point + daily_units * cycle_days - least(on_hand, reorder_point)
            ).alias("order_quantity"),
            timestamp_micros(deadline_micros).alias("order_by"),
            urgency.alias("urgency"),
        )
    )


def apply_supplier_terms(plan: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Raise each ``plan_restocks`` quantity to the supplier's minimum and round up to whole packs.

    A minimum order or pack size that is missing or not positive is ignored.
    """
    pack_size = greatest("pack_size", lit(1))
    packs = -times.floor_divide(-greatest("order_quantity", "min_order"), pack_size)
    return plan.join(suppliers, "product_id", "left").select(
        "supplier_id",
        "product_id",
        "product_name",
        "urgency",
        "order_by",
        col("order_quantity").alias("needed_units"),
        packs.alias("packs"),
        try_multiply(packs, pack_size).alias("order_quantity"),
    )


def _estimate_true_demand(
    orders: DataFrame, movements: DataFrame, as_of: datetime
) -> DataFrame:
    """Return units sold, estimated lost sales and demand dispersion per product.

    Assumes that customer arrivals are proportional to shop-wide traffic. All customers are observed
    while the product is in stock, but only those who still try to order during a stockout.
    """
    attempts = materialize(_get_order_attempts(orders, as_of))
    # Count only days with orders, so that one outlier timestamp does not dilute every rate.
    active_days = attempts.agg(count_distinct("age")).first()[0] or 1
    episodes = stockout_episodes(_get_first_failed_orders(attempts), movements)
    stockout_summary = _summarise_stockouts(episodes, attempts, as_of)
    observed_demand = materialize(
        _recorded_demand(attempts)
        .join(stockout_summary, "product_id", "full")
        .fillna(0)
    )

    unobserved_share = col("traffic_missed") * (
        1 - _stockout_attempt_ratio(observed_demand)
    )
    unobserved_customers = or_zero(
        try_divide(col("customers") * unobserved_share, 1 - unobserved_share)
    )
    units_sold = col("units_sold")
    # Orders arrive at random, so floor the variance at Poisson's: a few steady days understate it.
    dispersion = greatest(
        try_divide("squares", units_sold) - units_sold / active_days, lit(1.0)
    )
    return (
        observed_demand.withColumn(
            "attempted_units", col("refused") * col("typical_order")
        )
        .withColumn("silent_units", unobserved_customers * col("typical_order"))
        .withColumn("hidden_units", col("attempted_units") + col("silent_units"))
        .withColumn(
            "daily_units", F.round((units_sold + col("hidden_units")) / active_days, 6)
        )
        .withColumn("dispersion", dispersion)
    )


def _stockout_attempt_ratio(observed_demand: DataFrame) -> Column:
    """Estimate a product's order attempt rate during stockouts relative to its in-stock rate.

    Short stockouts provide little data, so the estimate is shrunk towards the shop-wide
    Mantel-Haenszel rate ratio. A product that is mostly sold out (e.g. stocked only for flash
    sales) has no representative in-stock rate, so it uses the shop-wide ratio.
    """
    traffic_missed = col("traffic_missed")
    stockout_customers = col("refused_while_out")
    in_stock_customers = greatest(col("customers") - stockout_customers, lit(0))
    is_mostly_stocked = traffic_missed <= 0.5
    ratio = try_divide(
        F.sum(stockout_customers * (1 - traffic_missed)),
        F.sum(in_stock_customers * traffic_missed),
    )
    shop_ratio = (
        observed_demand.filter(is_mostly_stocked)
        .agg(F.round(least(ratio, lit(1.0)), 6))
        .first()[0]
    )
    expected_customers = in_stock_customers * traffic_missed / (1 - traffic_missed)
    product_ratio = (stockout_customers + shop_ratio * _PRIOR_CUSTOMERS) / (
        expected_customers + _PRIOR_CUSTOMERS
    )
    return when(is_mostly_stocked, least(product_ratio, lit(1.0))).otherwise(shop_ratio)


def _get_order_attempts(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return sales and failed orders, with their ``age`` in whole days before ``as_of``."""
    outcomes = orders.withColumns(
        {
            "units": when(is_sale(), col("quantity")),
            "refused": when(is_failed(), coalesce("customer_id", "id")),
        }
    )
    elapsed = times.micros_between("timestamp", times.timestamp_literal(as_of))
    columns = ["product_id", "timestamp", "units", "refused"]
    attempts = get_latest_versions(
        outcomes, *columns, where=(is_sale() | is_failed()) & (elapsed > 0)
    )
    return attempts.withColumn(
        "age", times.floor_divide(elapsed - 1, times.to_micros(times.DAY))
    )


def _get_first_failed_orders(attempts: DataFrame) -> DataFrame:
    """Return the first failed order per customer, product and day, formatted as a landed order."""
    failed_orders = attempts.filter(all_not_null("refused"))
    return get_first_row_per_key(
        failed_orders, ["product_id", "age", "refused"], ["timestamp", "id"]
    ).withColumns({"order_status": lit(FAILED), "landed_ts": col("timestamp")})


def _recorded_demand(attempts: DataFrame) -> DataFrame:
    """Aggregate units sold and ``customers``, both served and ``refused``, per product."""
    daily = attempts.groupBy("product_id", "age").agg(
        count("units").alias("sales"),
        F.sum(col("units").cast("double")).alias("units"),
        count("refused").alias("failures"),
        count_distinct("refused").alias("refused"),
    )
    avg_order_size = coalesce(try_divide(F.sum("units"), F.sum("sales")), lit(1.0))
    return daily.groupBy("product_id").agg(
        (F.sum("sales") + F.sum("refused")).alias("customers"),
        F.sum("refused").alias("refused"),
        avg_order_size.alias("typical_order"),
        F.sum("units").alias("units_sold"),
        F.sum(F.pow("units", 2)).alias("squares"),
        F.sum(when(col("age") == 0, col("failures"))).alias("failed_orders_24h"),
    )


def _summarise_stockouts(
    episodes: DataFrame, attempts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the count, hours and traffic share of each product's stockouts before ``as_of``.

    An episode's traffic is the cumulative traffic at its end minus that at its start.
    """
    as_of_ts = times.timestamp_literal(as_of)
    sign = col("sign")
    hour_micros = times.to_micros(times.HOUR)
    start = col("start_ts")
    end = least("end_ts", as_of_ts)
    hour_fraction = pmod(unix_micros("ts"), lit(hour_micros)) / hour_micros
    cumulative_share = col("share_before") + col("share") * hour_fraction
    stacked_boundaries = stack(lit(2), start, lit(-1), end, lit(1))
    boundaries = materialize(
        episodes.filter(start < end)
        .select("product_id", "failed_orders", stacked_boundaries.alias("ts", "sign"))
        .withColumn("hour", times.period_of("ts", times.HOUR))
    )
    return (
        null_safe_join(
            boundaries, _hourly_traffic(attempts, boundaries), ["hour"], "inner"
        )
        .groupBy("product_id")
        .agg(
            count_if(sign > 0).alias("stockouts"),
            F.sum(when(sign > 0, col("failed_orders"))).alias("refused_while_out"),
            (F.sum(sign * times.micros_between(as_of_ts, "ts")) / hour_micros).alias(
                "sold_out_hours"
            ),
            F.round(F.sum(sign * cumulative_share), 9).alias("traffic_missed"),
        )
    )


def _hourly_traffic(attempts: DataFrame, required_hours: DataFrame) -> DataFrame:
    """Return each ``hour``'s traffic ``share`` and the cumulative ``share_before`` it.

    Covers every hour that has orders or appears in ``required_hours``. The unpartitioned window
    runs over one row per hour, so its size grows with the time range, not with order volume.
    """
    orders = attempts.select(times.period_of("timestamp", times.HOUR), lit(1)).toDF(
        "hour", "n"
    )
    hourly_counts = (
        orders.union(required_hours.select("hour", lit(0)))
        .groupBy("hour")
        .agg(F.sum("n").alias("n"))
    )
    preceding_count = F.sum("n").over(Window.orderBy("hour")) - col("n")
    total_count = attempts.count() or 1
    shares = {
        "share": col("n") / total_count,
        "share_before": preceding_count / total_count,
    }
    return hourly_counts.withColumns(shares).drop("n")
