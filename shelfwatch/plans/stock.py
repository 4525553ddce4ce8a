"""Stock level and stockout jobs: current state, daily snapshots and streaming updates."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.feeds import INVENTORY
from shelfwatch.functions.times import DAY, as_utc
from shelfwatch.operators import stock, stockouts
from shelfwatch.plans import DEFAULT_AS_OF
from shelfwatch.sources.inputs import read_tables, stream_table
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.inventory import LiveStock, LowStockWarnings, CollectionMirror

_EVENTS = ["order_events", "inventory_events"]


def current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known stock for every product, including those with no movements.

    The latest movement is selected by event time rather than ingestion time.
    """
    return stock.current_stock(
        *read_tables(spark, data_dir, "inventory_events", "products")
    )


def daily_stock_snapshot(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 14,
) -> DataFrame:
    """Write daily closing stock, inflow and outflow per product for the last ``days`` full days.

    Stock is forward-filled over days without movements, so every product has a row on every date.
    """
    movements, products = read_tables(spark, data_dir, "inventory_events", "products")
    today = as_utc(as_of).date()
    snapshot = stock.daily_stock(movements, products, today - days * DAY, today - DAY)
    return Workspace(spark, work_dir).store(
        "daily_stock", snapshot, partition_by=["stock_date"]
    )


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each product's hours of stock cover at its trailing 24-hour sales rate.

    This warns before orders fail: a product is ``at_risk`` if it has less than a day of cover.
    """
    return stock.stock_cover(*read_tables(spark, data_dir, *_EVENTS, "products"), as_of)


def stock_at_failed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stockout signal against the recorded stock level as of each failed order.

    A failure is ``unexplained`` if stock could cover any normal order, which suggests missing
    movements or a checkout fault rather than a stockout.
    """
    return stockouts.stock_at_failed_order(*read_tables(spark, data_dir, *_EVENTS))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stockout episode with its duration and failed order count.

    An episode starts at the movement that depletes the stock. Its end is null until a restock.
    """
    return stockouts.stockout_episodes(*read_tables(spark, data_dir, *_EVENTS))


def low_stock_warning_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest low-stock thresholds by how often and how early they predicted a failed order.

    A warning is a hit if an order for the product failed within a day. Use the hit rate and the
    median lead time to choose the threshold for ``stream_low_stock_warnings``.
    """
    return stockouts.backtest_low_stock_warnings(
        *read_tables(spark, data_dir, *_EVENTS)
    )


def stream_current_stock(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a live table of stock per product directly from the raw inventory messages.

    The latest movement by event time sets the level, so redelivered old messages have no effect.
    """
    job = LiveStock(Workspace(spark, work_dir), every)
    job.start(stream_table(spark, data_dir, "feed_messages")).awaitTermination()
    return job.table.read()


def stream_inventory_mirror(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a CDC replica of the inventory collection, applying updates and deletes.

    The raw table keeps every version of a document, whereas the replica holds only current state.
    """
    job = CollectionMirror(Workspace(spark, work_dir), INVENTORY, every)
    job.start(stream_table(spark, data_dir, "inventory_changes")).awaitTermination()
    return job.documents()


def stream_low_stock_warnings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream inventory movements and emit one warning each time a product runs low.

    A warning fires at five units or fewer and resets only once stock reaches ten or more. This
    hysteresis prevents repeated alerts when stock fluctuates around the threshold.
    """
    job = LowStockWarnings(Workspace(spark, work_dir), every)
    job.start(
        stream_table(spark, data_dir, "inventory_events", ordered=True)
    ).awaitTermination()
    return job.table.read()
