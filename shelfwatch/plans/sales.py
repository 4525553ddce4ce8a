"""Sales and customer jobs: sales performance, stockout costs and product substitution."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.terms import try_cast_long
from shelfwatch.functions.times import DAY, as_utc
from shelfwatch.operators import sales, stock, substitution
from shelfwatch.plans import DEFAULT_AS_OF
from shelfwatch.sources.inputs import read_table, read_tables, stream_table
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.orders import SalesVelocity
from shelfwatch.streaming.sales_report import SalesReport


def fast_sellers(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, top: int = 10
) -> DataFrame:
    """Rank the top products in each category by units sold on the last complete day.

    ``growth`` is the ratio of that day's units to the previous day's, showing whether sales are
    still rising.
    """
    orders, products = read_tables(spark, data_dir, "order_events", "products")
    return sales.fast_sellers(orders, products, as_utc(as_of).date() - DAY, top)


def stream_sales_velocity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of sales per product over a one-hour window sliding every 15 minutes.

    Each sale falls in four windows. Returns order and unit counts per window and product; unit
    totals that overflow a 64-bit integer are null.
    """
    job = SalesVelocity(Workspace(spark, work_dir), every)
    job.start(stream_table(spark, data_dir, "order_events")).awaitTermination()
    return job.table.read().withColumn("units", try_cast_long("units"))


def refresh_sales_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Incrementally refresh the stored report of daily sales per product from new orders.

    Only the latest ingested version of an order counts, so an update also corrects the totals for
    its previous date and product, however old. Only the affected dates are read or written.
    """
    job = SalesReport(Workspace(spark, work_dir), every)
    job.start(stream_table(spark, data_dir, "order_events")).awaitTermination()
    return job.report()


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a product's demand reaches ten times its trailing three-day average.

    A spike can deplete stock that looked sufficient. Hours with fewer than five orders are ignored
    as noise.
    """
    return sales.detect_demand_spikes(read_table(spark, data_dir, "order_events"))


def lost_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue that each product lost to failed orders.

    Returns one row per product with a failed order. ``lost_share`` is the fraction of potential
    revenue that was lost.
    """
    return sales.lost_revenue(read_table(spark, data_dir, "order_events"))


def failure_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures and affected customers by day, category and channel, with all subtotals.

    ``level`` is the grouping ID, a bitmask of the rolled-up dimensions (date = 4, category = 2,
    channel = 1). It distinguishes subtotal rows from null dimension values.
    """
    return sales.build_failure_rate_cube(read_table(spark, data_dir, "order_events"))


def approx_affected_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate daily and rolling seven-day counts of customers affected by stockouts per category.

    Distinct counts are not additive, so a small sketch is stored per category and day. Sketches
    can be merged to estimate any longer period without rescanning the orders.
    """
    sketches = sales.affected_customer_sketches(
        read_table(spark, data_dir, "order_events")
    )
    stored_sketches = Workspace(spark, work_dir).store(
        "affected_customer_sketches", sketches
    )
    return sales.estimate_rolling_affected_customers(stored_sketches)


def customer_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often customers retry, switch product, fail again or leave after a failed order.

    Reactions are classified by the customer's next order within 30 minutes. A product whose
    customers leave is more urgent to restock than one whose customers switch.
    """
    return substitution.count_customer_reactions(
        read_table(spark, data_dir, "order_events")
    )


def substitute_pairs(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the substitutes most often bought after a failed order for each product.

    ``share`` is the substitute's fraction of all switches away from the product.
    """
    return substitution.get_top_substitutes(
        _load_product_switches(spark, data_dir), top
    )


def substitute_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that substitute for each other, so that they can be restocked together.

    Each group is a connected component of the product switch graph, identified by its minimum
    product ID.
    """
    return substitution.find_substitute_groups(_load_product_switches(spark, data_dir))


def nearest_stocked_substitute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest in-stock substitute for each sold-out product in the product switch graph.

    The top substitute is often sold out too. ``hops`` is the path length. The substitute columns
    are null if no in-stock product is reachable.
    """
    stock_levels = stock.current_stock(
        *read_tables(spark, data_dir, "inventory_events", "products")
    )
    return substitution.find_nearest_stocked_substitutes(
        _load_product_switches(spark, data_dir), stock_levels
    )


def _load_product_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    return substitution.count_product_switches(
        read_table(spark, data_dir, "order_events")
    )
