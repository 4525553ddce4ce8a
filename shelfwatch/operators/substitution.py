"""Analysis of customer behavior and product substitution after failed orders.

A *switch* from A to B occurs when an order for product A fails and the customer's next order,
placed within the follow-up window, is a completed order for a different product B.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    struct,
    when,
)

from shelfwatch.functions import times
from shelfwatch.functions.terms import is_completed, is_failed, all_not_null
from shelfwatch.operators.graph import connected_components, find_nearest_goals
from shelfwatch.operators.keyed import null_safe_join, get_latest_versions
from shelfwatch.operators.timeline import Timeline, nearest_non_null
from shelfwatch.sources.folders import materialize

FOLLOW_UP_WINDOW = timedelta(minutes=30)

_REACTIONS = ["recovered", "switched", "unserved", "abandoned"]


def find_follow_up_orders(
    orders: DataFrame, window: timedelta = FOLLOW_UP_WINDOW
) -> DataFrame:
    """Return each failed order with the customer's ``reaction`` and the product they ordered next."""
    columns = ["customer_id", "product_id", "timestamp"]
    order_history = get_latest_versions(
        orders, *columns, "order_status", where=all_not_null(*columns)
    )
    timeline = Timeline(["customer_id"], ["timestamp", "id"]).balanced_for(
        orders.filter(all_not_null("customer_id"))
    )
    order_fields = struct("product_id", "timestamp", is_completed().alias("completed"))
    return (
        timeline.after(order_history, following=nearest_non_null(order_fields))
        .filter(is_failed())
        .select(
            "customer_id",
            "product_id",
            col("following.product_id").alias("next_product_id"),
            _classify_reaction(col("following"), window).alias("reaction"),
        )
    )


def count_customer_reactions(
    orders: DataFrame, window: timedelta = FOLLOW_UP_WINDOW
) -> DataFrame:
    """Count each product's failed orders, broken down by customer reaction."""
    reaction_counts = [
        count_if(col("reaction") == name).alias(name) for name in _REACTIONS
    ]
    by_product = find_follow_up_orders(orders, window).groupBy("product_id")
    return by_product.agg(count("*").alias("failed_orders"), *reaction_counts)


def count_product_switches(
    orders: DataFrame, window: timedelta = FOLLOW_UP_WINDOW
) -> DataFrame:
    """Count ``switches`` and distinct ``customers`` for each product and substitute pair."""
    return (
        find_follow_up_orders(orders, window)
        .filter(col("reaction") == "switched")
        .groupBy("product_id", col("next_product_id").alias("substitute_id"))
        .agg(
            count("*").alias("switches"),
            count_distinct("customer_id").alias("customers"),
        )
    )


def get_top_substitutes(switches: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each product's ``top_n`` substitutes with their share of its outgoing switches."""
    switches = materialize(switches)
    totals = switches.groupBy("product_id").agg(F.sum("switches").alias("all_switches"))
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("switches"), "substitute_id"
    )
    return (
        switches.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .join(totals, "product_id")
        .select(
            "product_id",
            "substitute_id",
            col("position").cast("long"),
            "switches",
            (col("switches") / col("all_switches")).alias("share"),
            "customers",
        )
    )


def find_substitute_groups(switches: DataFrame) -> DataFrame:
    """Group products into the connected components of the undirected switch graph."""
    switches = materialize(switches.select("product_id", "substitute_id", "switches"))
    outgoing_switches = switches.groupBy("product_id").agg(
        F.sum("switches").alias("switches")
    )
    members = connected_components(_to_edges(switches)).toDF("product_id", "group_id")
    group_stats = (
        members.join(outgoing_switches, "product_id", "left")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), F.sum("switches").alias("group_switches"))
    )
    return null_safe_join(members, group_stats, ["group_id"], "inner").select(
        "product_id", "group_id", "group_size", "group_switches"
    )


def find_nearest_stocked_substitutes(
    switches: DataFrame, stock: DataFrame
) -> DataFrame:
    """Find each sold-out product's nearest in-stock substitute in the switch graph, if any.

    Ties in hop count are broken by highest stock, then lowest product ID.
    """
    stock = materialize(stock.select("product_id", "stock"))
    sort_key = struct((-col("stock")).alias("scarcity"), "product_id", "stock")
    goals = stock.filter(col("stock") > 0).select(
        col("product_id").alias("node"), sort_key.alias("goal")
    )
    substitutes = find_nearest_goals(_to_edges(switches), goals).select(
        col("node").alias("product_id"),
        col("goal.product_id").alias("substitute_id"),
        "hops",
        col("goal.stock").alias("substitute_stock"),
    )
    return (
        stock.filter(col("stock") <= 0)
        .select("product_id")
        .join(substitutes, "product_id", "left")
    )


def _to_edges(switches: DataFrame) -> DataFrame:
    return switches.select("product_id", "substitute_id").toDF("source", "target")


def _classify_reaction(next_order: Column, window: timedelta) -> Column:
    has_follow_up = next_order["timestamp"] <= times.shift_timestamp(
        "timestamp", window
    )
    follow_up_completed = has_follow_up & next_order["completed"]
    return (
        when(
            follow_up_completed & (next_order["product_id"] == col("product_id")),
            "recovered",
        )
        .when(follow_up_completed, "switched")
        .when(has_follow_up, "unserved")
        .otherwise("abandoned")
    )
