"""Jobs that build order staging tables from the raw history and audit its data quality."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.batch.merging import CurrentOrders, StagedOrders
from shelfwatch.operators import audits, staging
from shelfwatch.sources.inputs import read_table, read_tables, stream_table
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.orders import OrderDeduplicator


def dedup_orders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    key: str = "order_id",
) -> DataFrame:
    """Write the earliest row of each order to a staging table, leaving the raw table unchanged.

    At-least-once delivery inflates counts on the raw table. ``copies`` is the number of raw rows
    for each order.
    """
    orders = staging.deduplicate_orders(
        read_table(spark, data_dir, "order_events"), key
    )
    return Workspace(spark, work_dir).store("deduplicated_orders", orders)


def stream_dedup_orders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
    key: str = "order_id",
) -> DataFrame:
    """Deduplicate the order stream, keeping the first row to arrive for each key.

    Unlike ``dedup_orders``, this never updates a row, so downstream consumers can treat the output
    table as append-only.
    """
    job = OrderDeduplicator(Workspace(spark, work_dir), every)
    job.start(
        stream_table(spark, data_dir, "order_events", ordered=True), key
    ).awaitTermination()
    return job.table.read()


def merge_staged_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert pending order messages into the staging table, writing only changed rows.

    New orders are ``inserted``. A staged order is ``replaced`` only by an earlier record with the
    same order ID; all others are ``kept``. Returns the merged table. Subsequent runs process only
    new messages.
    """
    staged_orders = StagedOrders(Workspace(spark, work_dir))
    staged_orders.initialise(read_table(spark, data_dir, "order_events"))
    staged_orders.merge(stream_table(spark, data_dir, "feed_messages", ordered=True))
    return staged_orders.table.read()


def apply_order_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply CDC inserts, updates and deletes to the current orders table.

    The table is initialised from each document's latest ingested row. Returns the non-deleted
    documents, each with the ID of the last change applied to it, if any.
    """
    orders, changes = read_tables(spark, data_dir, "order_events", "order_changes")
    current_orders = CurrentOrders(Workspace(spark, work_dir))
    current_orders.initialise(orders)
    current_orders.apply(changes)
    return current_orders.documents()


def order_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of order documents, with a validity interval per version.

    A version is valid until the document's next version or its deletion. ``ended_by`` records the
    operation that closed it.
    """
    history = staging.build_version_history(
        read_table(spark, data_dir, "order_changes")
    )
    return Workspace(spark, work_dir).store("order_versions", history)


def order_value_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a table of invalid ingested orders and the data quality rules they violate.

    Ingestion validates only keys and types. This audit finds nulls, unknown statuses and products,
    invalid quantities, prices and timestamps, and names that do not match the catalogue.
    """
    findings = audits.audit_order_values(
        *read_tables(spark, data_dir, "order_events", "products")
    )
    return Workspace(spark, work_dir).store("order_findings", findings)


def order_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs shared by distinct documents, which deduplication would collapse.

    Order IDs are short and random, so they can collide. Each row is an ID for which
    ``dedup_orders`` drops real orders unless called with ``key="id"``.
    """
    return audits.find_order_id_collisions(read_table(spark, data_dir, "order_events"))


def redelivery_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redeliveries and updates inflate daily raw order and failure counts.

    The alerts count rows, so ``inflation`` is the factor by which they overstate failed orders.
    """
    return audits.compute_redelivery_inflation(
        read_table(spark, data_dir, "order_events")
    )
