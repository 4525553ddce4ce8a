"""Order admission jobs: check requests against available stock and compute stock requirements."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwatch.operators import admission, service_level
from shelfwatch.sources.inputs import read_table, read_tables, stream_table
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.orders import OrderAdmission, OrderIntake

_INPUTS = ["order_requests", "products"]
_VERDICT = [
    "id",
    "product_id",
    "timestamp",
    "requested_quantity",
    "order_status",
    "quantity",
]


def enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with the product's catalogue name, category, price and opening stock.

    No request is dropped. Requests for unknown products get ``known_product`` false and zero stock.
    """
    return admission.enrich_requests(*read_tables(spark, data_dir, *_INPUTS))


def order_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each request as completed or failed based on the stock available at request time.

    There are no partial fills: a request exceeding the remaining stock fails with quantity 0.
    Retries are deduplicated, and requests for less than one unit are filtered out.
    """
    return admission.admit_requests(*read_tables(spark, data_dir, *_INPUTS))


def inventory_ledger(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one stock movement, with the stock before and after, for each completed request.

    Each movement starts from the product's previous closing balance, so the ledger has no gaps.
    """
    movements_df = admission.build_stock_movements(order_admission(spark, data_dir))
    return Workspace(spark, work_dir).store("inventory_ledger", movements_df)


def stream_order_admission(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream order requests, checking each micro-batch against the remaining stock.

    Applies the same rules as ``order_admission`` and persists the orders, their movements and the
    remaining stock. Returns one row per request, with the stock before and after it.
    """
    job = OrderAdmission(Workspace(spark, work_dir), every)
    requests_df = stream_table(spark, data_dir, "order_requests", ordered=True)
    job.start(requests_df, read_table(spark, data_dir, "products")).awaitTermination()
    return job.table.read().select(
        *_VERDICT,
        (col("stock_after") + col("quantity")).alias("quantity_before"),
        col("stock_after").alias("quantity_after"),
    )


def live_order_intake(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream order requests and restocks, checking each request against the current stock.

    A restock takes effect at its ingestion time, before any request with the same timestamp. Every
    sale and restock is written to a ledger. Returns one row per request, with the stock after it.
    """
    job = OrderIntake(Workspace(spark, work_dir), every)
    requests_df = stream_table(spark, data_dir, "order_requests", ordered=True)
    movements_df = stream_table(spark, data_dir, "inventory_events", ordered=True)
    job.start(
        requests_df, read_table(spark, data_dir, "products"), movements_df
    ).awaitTermination()
    return job.table.read().select(*_VERDICT, "stock_after")


def stock_for_service_level(
    spark: SparkSession, data_dir: str, percent: int = 95
) -> DataFrame:
    """Compute the minimum opening stock each product needed to fill ``percent``% of its requests.

    ``shortfall`` is the extra stock required beyond the product's actual opening stock.
    """
    return service_level.compute_stock_for_service_level(
        *read_tables(spark, data_dir, *_INPUTS), percent
    )
