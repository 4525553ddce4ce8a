"""Data quality reports on landed orders. Ingestion checks keys and types, not business rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    input_file_name,
    min_by,
    struct,
    try_divide,
    when,
)

from shelfwatch.feeds import ORDERS
from shelfwatch.functions import times
from shelfwatch.functions.terms import (
    MAX_NORMAL_ORDER_QUANTITY,
    has_valid_price,
    is_completed,
    is_failed,
    or_zero,
    all_not_null,
)
from shelfwatch.operators.alerts import PRODUCT_LABEL
from shelfwatch.operators.keyed import (
    get_earliest_versions,
    null_safe_join,
    get_latest_versions,
    nulls_last,
)

_REQUIRED_COLUMNS = [
    "order_id",
    "product_id",
    "quantity",
    "price",
    "order_status",
    "timestamp",
]


def audit_order_values(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per rule violation in the latest version of each order."""
    quantity = col("quantity")
    catalogue_label = col("listed_as")
    row_rules = {
        "null_field": ~all_not_null(*_REQUIRED_COLUMNS),
        "unknown_status": ~is_completed() & ~is_failed(),
        "bad_quantity": (
            is_completed() & ~quantity.between(1, MAX_NORMAL_ORDER_QUANTITY)
        )
        | (is_failed() & (quantity != 0)),
        "bad_price": ~has_valid_price(),
        "future_dated": col("timestamp") > col("landed_ts"),
    }
    catalogue_rules = {
        "unknown_product": all_not_null("product_id") & catalogue_label.isNull(),
        "catalogue_mismatch": struct(*PRODUCT_LABEL) != catalogue_label,
    }
    catalogue = products.select("product_id", struct(*PRODUCT_LABEL).alias("listed_as"))
    violations = [when(col(rule), rule) for rule in row_rules | catalogue_rules]
    return (
        get_latest_versions(
            orders.withColumns(row_rules), "product_id", *PRODUCT_LABEL, *row_rules
        )
        .join(catalogue, "product_id", "left")
        .withColumns(catalogue_rules)
        .select("id", explode(array(*violations)).alias("rule"), "product_id")
        .filter(all_not_null("rule"))
    )


def find_order_id_collisions(orders: DataFrame) -> DataFrame:
    """Find order ids shared by multiple documents, where deduplication would drop real orders.

    Collisions are rare, so the ids are identified first and only their documents are summarized.
    """
    columns = ["order_id", "product_id", "customer_id", "order_status", "timestamp"]
    documents = get_earliest_versions(orders, *columns, where=all_not_null("order_id"))
    colliding_ids = documents.groupBy("order_id").count().filter(col("count") > 1)
    return (
        null_safe_join(documents, colliding_ids, ["order_id"], "left_semi")
        .groupBy("order_id")
        .agg(
            count("*").alias("documents"),
            count_distinct("product_id").alias("products"),
            count_distinct("customer_id").alias("customers"),
            count_if(is_failed()).alias("failed_orders"),
            min_by("id", struct(*nulls_last("timestamp"), "id")).alias("first_id"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


def compute_redelivery_inflation(orders: DataFrame) -> DataFrame:
    """Measure how much redeliveries and updates inflate order and failure counts per UTC day."""
    document_counts = (
        orders.groupBy(*ORDERS.row.names)
        .agg(count("*").alias("rows"))
        .groupBy(times.utc_date("timestamp").alias("event_date"), "id")
        .agg(
            F.sum("rows").alias("rows"),
            count("*").alias("versions"),
            F.sum(when(is_failed(), col("rows"))).alias("failures"),
        )
    )
    return (
        document_counts.groupBy("event_date")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("documents"),
            F.sum("versions").alias("versions"),
            F.sum(col("rows") - col("versions")).alias("redelivered"),
            or_zero(F.sum("failures")).alias("failed_rows"),
            count("failures").alias("failed_documents"),
        )
        .withColumn("inflation", try_divide("failed_rows", "failed_documents"))
    )


def describe_date_partitions(stored_orders: DataFrame) -> DataFrame:
    """Return row statistics and the file count for each ``event_date`` partition of orders."""
    partition_stats = stored_orders.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("documents"),
        count_if(is_failed()).alias("failed_rows"),
        F.min("landed_ts").alias("first_landed_ts"),
        F.max("landed_ts").alias("last_landed_ts"),
    )
    file_counts = (
        stored_orders.withColumn("file", input_file_name())
        .groupBy("event_date")
        .agg(count_distinct("file").alias("data_files"))
    )
    return null_safe_join(partition_stats, file_counts, ["event_date"], "inner")
