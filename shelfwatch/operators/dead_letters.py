"""Dead-letter analysis and schema drift detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    inline_outer,
    lit,
    map_entries,
    min_by,
    row_number,
    struct,
    transform,
    unix_micros,
    xxhash64,
)

from shelfwatch.feeds import INVENTORY, ORDERS
from shelfwatch.functions import payloads, times
from shelfwatch.functions.terms import all_not_null
from shelfwatch.operators.validation import DOCUMENT_PATH, parse_messages, failure_layer

_VALIDATION_LAYERS = ["parse", "extract", "insert"]


def summarize_failures(dead_letters: DataFrame) -> DataFrame:
    """Report frequency, peak hour and latest payload per feed, source and failure reason."""
    group_keys = ["feed", "source", "failure_reason"]
    newest_first = struct(
        (-unix_micros("timestamp")).alias("age"), "message_id", "raw_message"
    )
    hourly_stats = dead_letters.groupBy(
        *group_keys, times.floor_to_period("timestamp", times.HOUR).alias("hour")
    ).agg(
        count("*").alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.min(newest_first).alias("newest"),
    )
    failure_stats = hourly_stats.groupBy(*group_keys).agg(
        F.sum("rows").alias("dead_letters"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        min_by("hour", struct(-col("rows"), "hour")).alias("peak_hour"),
        F.max("rows").alias("peak_rows"),
        F.min("newest")["raw_message"].alias("example"),
    )
    # Count distinct messages separately to avoid shuffling every payload.
    message_counts = dead_letters.groupBy(*group_keys).agg(
        count_distinct("message_id").alias("messages")
    )
    share = col("dead_letters") / F.sum("dead_letters").over(Window.partitionBy("feed"))
    return failure_stats.join(message_counts, group_keys).select(
        *group_keys,
        "dead_letters",
        "messages",
        share.alias("share"),
        "first_ts",
        "last_ts",
        "peak_hour",
        "peak_rows",
        "example",
    )


def compute_hourly_failure_rates(
    orders: DataFrame, movements: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Compute landed rows, failures by validation layer and the failure rate per feed and hour."""
    outcomes = dead_letters.select("feed", "timestamp", failure_layer().alias("layer"))
    for feed, landed_rows in ((ORDERS, orders), (INVENTORY, movements)):
        outcomes = outcomes.union(
            landed_rows.select(lit(feed.name), "landed_ts", lit(None))
        )
    layer = col("layer")
    hour = times.floor_to_period("timestamp", times.HOUR).alias("hour_start")
    return outcomes.groupBy("feed", hour).agg(
        count_if(layer.isNull()).alias("landed_rows"),
        *[
            count_if(layer == name).alias(f"{name}_failures")
            for name in _VALIDATION_LAYERS
        ],
        (count(layer) / count("*")).alias("failure_rate"),
    )


def sample_dead_letters(
    dead_letters: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` distinct dead letters per feed and failure reason.

    Rows are ranked by a seeded hash, so the sample is independent of row order and task retries.
    """
    group_keys = ["feed", "failure_reason"]
    message_columns = ["message_id", "raw_message"]
    deduplicated = dead_letters.select(*group_keys, *message_columns).distinct()
    sample_window = Window.partitionBy(*group_keys).orderBy(
        xxhash64(lit(seed), *group_keys, *message_columns), *message_columns
    )
    return (
        deduplicated.withColumn("sample_no", row_number().over(sample_window))
        .filter(col("sample_no") <= sample_size)
        .join(
            deduplicated.groupBy(*group_keys).agg(count("*").alias("letters")),
            group_keys,
        )
        .select(*group_keys, col("sample_no").cast("long"), "letters", *message_columns)
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report frequency and first and last occurrence per topic, document field and JSON type.

    Each payload is reduced to its schema (field names and types) before the shuffle, and identical
    schemas are aggregated before being exploded into fields.
    """

    def describe_field(entry: Column) -> Column:
        field_type = payloads.json_type(entry["value"])
        return struct(entry["key"].alias("field"), field_type.alias("json_type"))

    document = payloads.get_payload_field(
        col("parsed"), DOCUMENT_PATH, "map<string, variant>"
    )
    time_bounds = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    schema_stats = (
        parse_messages(messages, whole_objects=True)
        .select(
            "topic",
            "message_id",
            "publish_ts",
            transform(map_entries(document), describe_field).alias("shape"),
        )
        .distinct()
        .groupBy("topic", "shape")
        .agg(
            count("shape").alias("messages"),
            F.min("publish_ts").alias("first_seen"),
            F.max("publish_ts").alias("last_seen"),
        )
        .filter(col("messages") > 0)
    )
    topic_totals = schema_stats.groupBy("topic").agg(
        F.sum("messages").alias("documents")
    )
    return (
        schema_stats.select("*", inline_outer("shape"))
        .filter(all_not_null("field"))
        .groupBy("topic", "field", "json_type")
        .agg(F.sum("messages").alias("messages"), *time_bounds)
        .join(topic_totals, "topic")
        .select(
            "topic",
            "field",
            "json_type",
            "messages",
            (col("messages") / col("documents")).alias("share"),
            "first_seen",
            "last_seen",
        )
    )
