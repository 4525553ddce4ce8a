"""Storage layout for a job's tables and checkpoints."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.feeds import FEEDS, Feed
from shelfwatch.schemas import (
    CRASH_REPORT,
    DATE,
    DEAD_LETTER,
    HEARTBEAT,
    LONG,
    MESSAGE,
    TIMESTAMP,
    build_change_log_schema,
    record,
)
from shelfwatch.session import apply_job_defaults
from shelfwatch.sources.folders import Folder, shared_folder
from shelfwatch.sources.tables import Outbox, SharedTable, SnapshotTable

_EVENT_TIME_LAYOUT = {
    "partition_by": ["event_date"],
    "sort_by": ["timestamp"],
    "self_compacting": False,
}


class Workspace:
    """A directory of tables, topics and checkpoints.

    A job restarted with the same ``root`` resumes where it stopped. If no root is given, a new
    directory is used under the cluster's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = apply_job_defaults(spark)
        if root:
            self.root = Folder(spark, root)
        else:
            self.root = shared_folder(spark) / f"shelfwatch-{uuid4().hex}"

    def is_in_use(self) -> bool:
        return bool({"tables", "topics", "progress"} & set(self.root.names()))

    def table_folder(self, name: str) -> Folder:
        return self.root / "tables" / name

    def progress_folder(self, job_name: str) -> Folder:
        return self.root / "progress" / job_name

    def replay_folder(self, name: str) -> Folder:
        return self.root / "replays" / name

    def new_model_folder(self, name: str) -> Folder:
        """Return the directory for a model's next version. Earlier versions are retained."""
        model_dir = self.root / "models" / name
        return (
            model_dir / f"version={max(model_dir.numbers('version='), default=0) + 1}"
        )

    def change_log(self, feed: Feed) -> SharedTable:
        """Return the log of changes that jobs have made to a feed's collection."""
        folder = self.table_folder(feed.change_table)
        return SharedTable(
            folder, build_change_log_schema(feed.document), self_compacting=False
        )

    def topic(self, feed: Feed) -> SharedTable:
        """Return the table of messages published for a feed."""
        return SharedTable(
            self.root / "topics" / feed.topic, MESSAGE, self_compacting=False
        )

    def landed(self, feed: Feed) -> SharedTable:
        """Return the table of a feed's valid rows, partitioned by UTC event date."""
        schema = record(
            record(message_id=LONG), feed.row, landed_ts=TIMESTAMP, event_date=DATE
        )
        return SharedTable(
            self.table_folder(feed.landed_table), schema, **_EVENT_TIME_LAYOUT
        )

    def dead_letters(self, name: str = "failed_events") -> SharedTable:
        """Return the dead-letter table for all feeds, partitioned by UTC failure date."""
        schema = record(DEAD_LETTER, event_date=DATE)
        return SharedTable(self.table_folder(name), schema, **_EVENT_TIME_LAYOUT)

    def heartbeats(self) -> SharedTable:
        return SharedTable(self.table_folder("heartbeats"), HEARTBEAT, sort_by=["ts"])

    def outbox(self) -> Outbox:
        """Return the table of notifications awaiting delivery."""
        return Outbox(self.table_folder("outbox"))

    def crash_reports(self) -> SharedTable:
        return SharedTable(self.table_folder("crash_reports"), CRASH_REPORT)

    def landed_tables(self) -> dict[str, SharedTable]:
        """Return the three tables written by ingestion, keyed by name."""
        feed_tables = {feed.landed_table: self.landed(feed) for feed in FEEDS}
        return feed_tables | {"failed_events": self.dead_letters()}

    def inputs_for_other_jobs(self) -> dict[str, list[SharedTable]]:
        """Return the tables that downstream jobs can read, keyed by input table name."""
        return {
            **{feed.change_table: [self.change_log(feed)] for feed in FEEDS},
            "feed_messages": [self.topic(feed) for feed in FEEDS],
            **{name: [table] for name, table in self.landed_tables().items()},
            "heartbeats": [self.heartbeats()],
        }

    def compact_landed_tables(self) -> None:
        """Compact the batches ingested since the last compaction. Safe to run during ingestion."""
        for table in self.landed_tables().values():
            table.compact()

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a new snapshot of the table and return the stored rows."""
        table = SnapshotTable(self.table_folder(name), record(df.schema), partition_by)
        table.replace(df.hint("rebalance", *partition_by) if partition_by else df)
        return table.read()
