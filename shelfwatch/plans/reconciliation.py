"""Reconciliation jobs: detect missing rows within the inventory feed and against the order feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import reconciliation, stock
from shelfwatch.sources.inputs import read_table, read_tables, stream_table
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.watchdogs import UnmatchedSales

_EVENTS = ["order_events", "inventory_events"]


def ledger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements whose opening stock differs from the previous movement's closing stock.

    Each break indicates a missing or out-of-order movement, and ``difference`` is the quantity
    that is unaccounted for.
    """
    return stock.ledger_breaks(read_table(spark, data_dir, "inventory_events"))


def sales_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile units sold with units deducted from stock, per product and day.

    The feeds are delivered independently, so a day that is not ``balanced`` is missing rows in one.
    """
    return reconciliation.reconcile_sales(*read_tables(spark, data_dir, *_EVENTS))


def match_movements_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stock reduction to the order that most likely caused it.

    There is no direct join key, so the match is the latest completed order with the same product
    and quantity in the preceding two seconds. ``candidates`` counts the possible matches.
    """
    return reconciliation.match_movements_to_orders(
        *read_tables(spark, data_dir, *_EVENTS)
    )


def stream_unmatched_orders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of completed orders that have no matching stock reduction yet.

    A reduction matches if it has the same product and quantity and is timestamped up to two seconds
    after the order. The result does not depend on which feed arrives first.
    """
    job = UnmatchedSales(Workspace(spark, work_dir), every)
    job.start(
        *[stream_table(spark, data_dir, name) for name in _EVENTS]
    ).awaitTermination()
    return job.table.read()
