"""Planning jobs: demand forecasting, stockout risk, recommendations and replenishment."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.times import DAY, as_utc
from shelfwatch.models import (
    demand_shapes,
    forecast,
    recommendations,
    replenishment,
    risk,
)
from shelfwatch.plans import DEFAULT_AS_OF
from shelfwatch.sources.inputs import read_table, read_tables
from shelfwatch.sources.workspace import Workspace

# The default training cutoff holds out the last three days of history, so that predictions can be
# compared with actuals.
BACKTEST_AS_OF = DEFAULT_AS_OF - 3 * DAY

_TRADE = ["order_events", "inventory_events", "products"]


def demand_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = BACKTEST_AS_OF, days: int = 3
) -> DataFrame:
    """Forecast each product's daily orders for the next ``days`` days, using only earlier days.

    Each row also includes the actual orders and those of the last observed day, so that the
    forecast can be evaluated against a naive baseline.
    """
    orders, products = read_tables(spark, data_dir, "order_events", "products")
    return forecast.forecast_demand(orders, products, as_utc(as_of).date(), days)


def stockout_risk_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = BACKTEST_AS_OF,
    days: int = 3,
    training_days: int | None = None,
) -> DataFrame:
    """Train and save a next-day stockout model, then score every product with it.

    Training uses data that landed before ``as_of``: the full history, or the last ``training_days``
    days. Returns one row per product and day, with the ``probability`` of a failed order based on
    the data available at the start of that day.
    """
    tables = read_tables(spark, data_dir, *_TRADE)
    examples = risk.build_daily_examples(
        *tables, as_utc(as_of).date(), days, training_days
    )
    model = risk.train_risk_model(examples)
    if model is not None:
        model_dir = Workspace(spark, work_dir).new_model_folder("stockout_risk")
        model.save(model_dir.path)
        model = LogisticRegressionModel.load(model_dir.path)
    return risk.score(model, examples)


def demand_shape_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster products by hourly demand profile to help schedule checks and restocks.

    Products with fewer than 20 orders have too little data for a profile and are excluded.
    """
    orders = read_table(spark, data_dir, "order_events")
    return demand_shapes.cluster_demand_shapes(orders, clusters)


def substitute_recommendations(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = BACKTEST_AS_OF,
    offers: int = 5,
    min_confidence: float = recommendations.MIN_CONFIDENCE,
) -> DataFrame:
    """For each customer affected by a stockout, recommend products they have not ordered before.

    Trains only on orders before ``as_of``. Returns one row per recommendation; position 1 is best.
    """
    orders, products = read_tables(spark, data_dir, "order_events", "products")
    return recommendations.recommend(orders, products, as_of, offers, min_confidence)


def hidden_demand_estimate(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate sales lost to stockouts, including demand from customers who never placed an order.

    Returns one row per product that has ever been out of stock, with its stockout duration and the
    estimated lost units and revenue.
    """
    return replenishment.estimate_lost_sales(
        *read_tables(spark, data_dir, *_TRADE), as_of
    )


def restock_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    lead_time: timedelta = replenishment.LEAD_TIME,
    cycle: timedelta = replenishment.ORDER_CYCLE,
) -> DataFrame:
    """Plan reorder quantities and deadlines for the coming week.

    Returns one row per product that will reach its reorder point in that period. ``urgency`` is
    ``sold_out``, ``order_now`` or ``order_soon``.
    """
    tables = read_tables(spark, data_dir, *_TRADE)
    return replenishment.plan_restocks(*tables, as_of, lead_time, cycle)


def purchase_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    cycle: timedelta = replenishment.ORDER_CYCLE,
) -> DataFrame:
    """Plan restocks using each supplier's lead time and order quantity constraints.

    Returns one row per product to reorder in the coming week, with the units needed and the whole
    packs to order. Products without a supplier are included so that one can be assigned.
    """
    suppliers, *tables = read_tables(spark, data_dir, "product_suppliers", *_TRADE)
    plan = replenishment.plan_restocks(*tables, as_of, cycle=cycle, suppliers=suppliers)
    return replenishment.apply_supplier_terms(plan, suppliers)
