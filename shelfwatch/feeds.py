"""Definitions of the orders and inventory feeds, including all feed-specific settings."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from shelfwatch.schemas import INVENTORY_DOCUMENT, ORDER_DOCUMENT, build_row_schema


@dataclass(frozen=True)
class Feed:
    """Configuration for streaming a document collection's change log through a topic to a table."""

    name: str
    document: StructType
    change_table: str
    landed_table: str

    @property
    def topic(self) -> str:
        return f"{self.name}-events"

    @property
    def subscription(self) -> str:
        return self.name + SUBSCRIPTION_SUFFIX

    @property
    def row(self) -> StructType:
        return build_row_schema(self.document)


SUBSCRIPTION_SUFFIX = "-events-sub"

ORDERS = Feed("orders", ORDER_DOCUMENT, "order_changes", "order_events")
INVENTORY = Feed(
    "inventory", INVENTORY_DOCUMENT, "inventory_changes", "inventory_events"
)
FEEDS = (ORDERS, INVENTORY)
