"""Incrementally update order tables, writing only the changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfwatch.feeds import ORDERS
from shelfwatch.functions.payloads import parse_timestamp
from shelfwatch.operators import staging
from shelfwatch.operators.keyed import get_last_row_per_key
from shelfwatch.schemas import BOOLEAN, LONG, TEXT, record
from shelfwatch.sources.tables import MergeTable, UpsertTable
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.ingest import TopicConsumer


class StagedOrders(TopicConsumer):
    """Stages one row per ``order_id``. ``action`` shows whether a merge inserted or replaced it."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, ORDERS, "staged-orders")
        schema = record(ORDERS.row, action=TEXT)
        self.table = UpsertTable(
            workspace.table_folder("staged_orders"), schema, ["order_id"]
        )

    def initialise(self, orders: DataFrame) -> None:
        """Create the table from the deduplicated landed orders if it does not exist."""
        if self.table.last_batch() is None:
            deduplicated_df = staging.deduplicate_orders(orders)
            self.table.replace(deduplicated_df.withColumn("action", lit("kept")))

    def merge(self, messages: DataFrame) -> None:
        """Merge new messages from the stream and quarantine each rejected message once."""
        self.start(messages, col("publish_ts")).awaitTermination()

    def accept(self, batch_df: DataFrame, batch_id: int) -> None:
        # Offset the batch ID by one because the table's batch 0 is the initial load.
        changes = staging.compute_staging_changes(
            self.table.read(before=batch_id + 1), batch_df
        )
        self.table.upsert(changes, batch_id + 1)


class CurrentOrders:
    """Tracks the current state of each order document. Older changes never overwrite newer ones."""

    def __init__(self, workspace: Workspace):
        schema = record(ORDERS.row, last_change_id=LONG, deleted=BOOLEAN)
        folder = workspace.table_folder("current_orders")
        self.table = MergeTable(folder, schema, ["id"], staging.newest_states)

    def initialise(self, orders: DataFrame) -> None:
        """Create the table from the latest landed row per document if it does not exist."""
        if self.table.last_batch() is None:
            cdc_defaults = {"last_change_id": lit(None), "deleted": lit(False)}
            self.table.replace(
                get_last_row_per_key(orders, ["id"], ["landed_ts"]).withColumns(
                    cdc_defaults
                )
            )

    def apply(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes. Unparseable timestamps become null."""
        states = staging.to_document_states(changes, ORDERS)
        parsed_df = states.withColumn("timestamp", parse_timestamp(col("timestamp")))
        self.table.merge(parsed_df, self.table.next_batch())

    def documents(self) -> DataFrame:
        return staging.drop_deleted(self.table.read())
