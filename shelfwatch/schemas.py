"""The shapes of the shop's documents, messages and tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
WIDE_INTEGER = DecimalType(38, 0)
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()


def record(*bases: StructType, **columns: DataType) -> StructType:
    """The columns of ``bases``, then ``columns``. All are nullable."""
    inherited = {field.name: field.dataType for base in bases for field in base}
    return StructType(
        [StructField(name, kind) for name, kind in (inherited | columns).items()]
    )


def column_name(key: str) -> str:
    """The table column that holds a document's key."""
    return "id" if key == "_id" else key


def build_row_schema(document: StructType) -> StructType:
    """A document as a table row: ``_id`` is called ``id`` and the time is no longer text."""
    columns = {column_name(field.name): field.dataType for field in document}
    return record(**columns | {"timestamp": TIMESTAMP})


def build_change_log_schema(document: StructType) -> StructType:
    """The change log of a collection. A later change has a greater ``change_id``."""
    return record(
        change_id=LONG,
        operation_type=TEXT,
        wall_time=TIMESTAMP,
        document_id=TEXT,
        full_document=document,
        updated_fields=ArrayType(TEXT),
    )


ORDER_DOCUMENT = record(
    _id=TEXT,
    order_id=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    quantity=LONG,
    price=DOUBLE,
    customer_id=TEXT,
    channel=TEXT,
    order_status=TEXT,
    timestamp=TEXT,
)

INVENTORY_DOCUMENT = record(
    _id=TEXT,
    inventory_id=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    quantity_before=LONG,
    quantity_after=LONG,
    movement_type=TEXT,
    timestamp=TEXT,
)

MESSAGE = record(message_id=LONG, topic=TEXT, publish_ts=TIMESTAMP, value=BinaryType())

DEAD_LETTER = record(
    message_id=LONG,
    feed=TEXT,
    source=TEXT,
    raw_message=TEXT,
    failure_reason=TEXT,
    timestamp=TIMESTAMP,
)

HEARTBEAT = record(watcher_id=LONG, feed=TEXT, ts=TIMESTAMP)

# A product as alerts name it.
LABEL = record(product_name=TEXT, category=TEXT)

ALERT = record(
    alert_type=TEXT, as_of=TIMESTAMP, item_count=LONG, subject=TEXT, body=TEXT
)

CRASH_REPORT = record(feed=TEXT, stage=TEXT, error=TEXT, crashed_ts=TIMESTAMP)

INPUT_TABLES = {
    "products": record(
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        price=DOUBLE,
        opening_stock=LONG,
    ),
    "order_requests": record(
        id=TEXT,
        order_id=TEXT,
        product_id=TEXT,
        requested_quantity=LONG,
        customer_id=TEXT,
        channel=TEXT,
        timestamp=TIMESTAMP,
    ),
    "order_changes": build_change_log_schema(ORDER_DOCUMENT),
    "inventory_changes": build_change_log_schema(INVENTORY_DOCUMENT),
    "feed_messages": MESSAGE,
    "order_events": record(build_row_schema(ORDER_DOCUMENT), landed_ts=TIMESTAMP),
    "inventory_events": record(
        build_row_schema(INVENTORY_DOCUMENT), landed_ts=TIMESTAMP
    ),
    "failed_events": DEAD_LETTER,
    "delivery_log": record(
        message_id=LONG, subscription=TEXT, publish_ts=TIMESTAMP, ack_ts=TIMESTAMP
    ),
    "heartbeats": HEARTBEAT,
    "product_suppliers": record(
        product_id=TEXT,
        supplier_id=LONG,
        lead_days=LONG,
        min_order=LONG,
        pack_size=LONG,
    ),
}
