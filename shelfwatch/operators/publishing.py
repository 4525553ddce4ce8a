"""Convert rows to change records, and serialize change records to and from messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    from_json,
    lit,
    struct,
    to_json,
)

from shelfwatch.feeds import Feed
from shelfwatch.functions.times import format_iso_timestamp
from shelfwatch.operators.timeline import add_global_row_number
from shelfwatch.schemas import build_change_log_schema, column_name, record

# Maps each change log column to its JSON payload key.
_PAYLOAD_KEYS = {
    "change_id": "changeId",
    "operation_type": "operationType",
    "wall_time": "wallTime",
    "document_id": "documentId",
    "full_document": "fullDocument",
    "updated_fields": "updatedFields",
}

# By default Spark drops null fields, which ingestion reports as missing, and truncates timestamps.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def to_insert_changes(df: DataFrame, feed: Feed, after: int = 0) -> DataFrame:
    """Convert rows to insert change records, numbered in timestamp order from ``after + 1``."""
    fields = {key: col(column_name(key)) for key in feed.document.names}
    fields["timestamp"] = format_iso_timestamp("timestamp")
    return add_global_row_number(df, ["timestamp", "id"], "change_id").select(
        (col("change_id") + after).alias("change_id"),
        lit("insert").alias("operation_type"),
        col("timestamp").alias("wall_time"),
        col("id").alias("document_id"),
        struct(*[value.alias(key) for key, value in fields.items()]).alias(
            "full_document"
        ),
        lit(None).alias("updated_fields"),
    )


def encode_changes(changes: DataFrame, feed: Feed) -> DataFrame:
    """Serialize each change as a UTF-8 JSON message, regardless of operation type.

    The message id and timestamp come from the change, so republishing yields an identical message.
    """
    payload = struct(*[col(column).alias(key) for column, key in _PAYLOAD_KEYS.items()])
    return changes.select(
        col("change_id").alias("message_id"),
        lit(feed.topic).alias("topic"),
        col("wall_time").alias("publish_ts"),
        to_json(payload, _JSON_OPTIONS).cast("binary").alias("value"),
    )


def decode_changes(messages: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``encode_changes`` output into ``topic``, ``payload`` text and change log columns."""
    change_schema = build_change_log_schema(feed.document)
    payload_schema = record(
        **{key: change_schema[column].dataType for column, key in _PAYLOAD_KEYS.items()}
    )
    return (
        messages.select("topic", col("value").cast("string").alias("payload"))
        .withColumn("change", from_json("payload", payload_schema, _JSON_OPTIONS))
        .select(
            "topic",
            "payload",
            *[
                col("change")[key].alias(column)
                for column, key in _PAYLOAD_KEYS.items()
            ],
        )
    )


def describe_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return each published payload alongside its parsed document fields."""
    document = col("full_document")
    return decode_changes(messages, feed).select(
        "change_id",
        "topic",
        "payload",
        "operation_type",
        document.isNotNull().alias("has_document"),
        *[document[key].alias(column_name(key)) for key in feed.document.names],
    )


def count_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Count messages per topic and operation. ``messages > changes`` indicates duplicates."""
    return (
        decode_changes(messages, feed)
        .groupBy("topic", "operation_type")
        .agg(
            count("*").alias("messages"),
            count_distinct("change_id").alias("changes"),
            count("full_document").alias("with_document"),
            F.min("change_id").alias("first_change_id"),
            F.max("change_id").alias("last_change_id"),
        )
    )
