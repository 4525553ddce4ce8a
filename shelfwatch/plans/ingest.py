"""Ingest jobs: load raw messages into the order, inventory and dead-letter tables."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    lit,
)

from shelfwatch.batch.loading import IMPORT_WRITER, Backfill, FileImporter
from shelfwatch.concurrency import run_concurrently
from shelfwatch.feeds import FEEDS, INVENTORY, ORDERS, Feed
from shelfwatch.functions.times import utc_date
from shelfwatch.operators.audits import describe_date_partitions
from shelfwatch.operators.validation import count_outcomes, failure_layer
from shelfwatch.sources.inputs import detect_file_format, read_table, stream_table
from shelfwatch.sources.replay import Replay, split_into_equal_parts
from shelfwatch.sources.tables import AppendTable
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.ingest import Ingest


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending messages by validation outcome without writing anything.

    Use it before a backfill or to test a new producer release. Returns one row per feed and outcome.
    """
    messages = read_table(spark, data_dir, "feed_messages")
    return reduce(
        DataFrame.unionByName, [count_outcomes(messages, feed) for feed in FEEDS]
    )


def stream_ingest_orders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Parse order messages into typed rows, routing invalid ones to the dead-letter table.

    Returns the landed table. It is append-only, so redeliveries and updates each add a row.
    See ``operators.validation`` for the validation rules.
    """
    workspace = _ingest(Workspace(spark, work_dir), data_dir, [ORDERS], every)
    return workspace.landed(ORDERS).read().select("message_id", *ORDERS.row.names)


def stream_ingest_inventory(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Parse inventory messages into typed rows, routing invalid ones to the dead-letter table.

    Returns the landed table. It is append-only, so redeliveries and updates each add a row.
    See ``operators.validation`` for the validation rules.
    """
    workspace = _ingest(Workspace(spark, work_dir), data_dir, [INVENTORY], every)
    return workspace.landed(INVENTORY).read().select("message_id", *INVENTORY.row.names)


def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Ingest both feeds and return each rejected message with its payload and first error.

    The feeds share a dead-letter table so that one health check covers both. Dead letters are
    timestamped with processing time, and payloads that are not valid text are hex-encoded.
    """
    workspace = _ingest(Workspace(spark, work_dir), data_dir, FEEDS, every)
    return workspace.dead_letters().read().drop("event_date")


def stream_ingest_restart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate a crash between a micro-batch's two writes, restart, and count the stored rows.

    Returns one row per feed and outcome: landed, or the layer that rejected the message. Counts
    match an uninterrupted run, so ``row_count`` exceeds ``messages`` only by broker redeliveries.
    """
    workspace = Workspace(spark, work_dir)
    replay = Replay(
        workspace.replay_folder("feed_messages"),
        stream_table(spark, data_dir, "feed_messages"),
        split_into_equal_parts("publish_ts", 2),
    )
    replay.deliver(0)
    try:
        _CrashingIngest.run(workspace, lambda feed: replay.stream())
    except* StreamingQueryException as exc_group:
        if not all(_CrashingIngest.REASON in str(exc) for exc in exc_group.exceptions):
            raise
    replay.deliver()
    Ingest.run(workspace, lambda feed: replay.stream())

    dead_letters = workspace.dead_letters().read()
    outcomes = dead_letters.select(
        "feed", failure_layer().alias("outcome"), "message_id"
    )
    for feed in FEEDS:
        landed = workspace.landed(feed).read()
        outcomes = outcomes.union(
            landed.select(lit(feed.name), lit("landed"), "message_id")
        )
    return outcomes.groupBy("feed", "outcome").agg(
        count("*").alias("row_count"), count_distinct("message_id").alias("messages")
    )


def backfill_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill pending messages into the existing tables in one batch and count rows by date.

    Use it to catch up after a long outage. The existing tables are imported into the workspace,
    and the result compares ``old_rows`` with ``new_rows`` for each table and event date. Later runs
    are incremental and process only new files.
    """
    workspace = Workspace(spark, work_dir)
    messages = stream_table(spark, data_dir, "feed_messages")
    event_time = col("publish_ts")
    backfill = partial(Backfill.run, workspace, lambda feed: messages, clock=event_time)
    run_concurrently(spark, [*_build_import_jobs(workspace, data_dir), backfill])

    writer_dfs = [
        table.writer(writer)
        .read()
        .select(
            lit(name).alias("table_name"), "event_date", lit(writer).alias("writer")
        )
        for name, table in workspace.landed_tables().items()
        for writer in table.writers()
    ]
    is_imported = col("writer") == IMPORT_WRITER
    return (
        reduce(DataFrame.unionByName, writer_dfs)
        .groupBy("table_name", "event_date")
        .agg(
            count_if(is_imported).alias("old_rows"),
            count_if(~is_imported).alias("new_rows"),
        )
    )


def compact_landed_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, appends: int = 48
) -> DataFrame:
    """Write the orders as small appends, compact them by event date, and summarize the partitions.

    Streaming ingest produces many small files in arrival order, all of which a five-minute check
    would have to scan. Returns one row per event date, with its statistics and file count.
    """
    table_dir = Workspace(spark, work_dir).table_folder("compacted_orders")
    orders = stream_table(spark, data_dir, "order_events")
    orders_with_date = orders.withColumn("event_date", utc_date("timestamp"))
    Replay(
        table_dir, orders_with_date, split_into_equal_parts("landed_ts", appends)
    ).deliver()

    table = AppendTable(
        table_dir,
        orders_with_date.schema,
        partition_by=["event_date"],
        sort_by=["timestamp"],
    )
    table.compact()
    return describe_date_partitions(table.read())


def compact_landed_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact a workspace's three landed tables into large, sorted files.

    Pass the workspace as both ``data_dir`` and ``work_dir``; tables from any other ``data_dir`` are
    imported first. Only new appends are rewritten, and ingest can run concurrently. Returns one row
    per table and event date.
    """
    workspace = Workspace(spark, work_dir)
    run_concurrently(spark, _build_import_jobs(workspace, data_dir))
    workspace.compact_landed_tables()
    table_dfs = [
        table.read().select(lit(name), "event_date", input_file_name())
        for name, table in workspace.landed_tables().items()
    ]
    return (
        reduce(DataFrame.union, table_dfs)
        .toDF("table_name", "event_date", "file")
        .groupBy("table_name", "event_date")
        .agg(count("*").alias("row_count"), count_distinct("file").alias("data_files"))
    )


class _CrashingIngest(Ingest):
    """An ingest job that fails after writing valid rows but before writing dead letters."""

    REASON = "rehearsed crash between the two writes of a batch"

    def quarantine(self, letters: DataFrame, batch: int) -> None:
        raise RuntimeError(self.REASON)


def _build_import_jobs(workspace: Workspace, data_dir: str) -> list[Callable[[], None]]:
    """Build jobs that import the landed tables in ``data_dir``, skipping the workspace's own."""
    spark = workspace.spark
    input_is_workspace = Workspace(spark, data_dir).root.path == workspace.root.path
    return [
        partial(
            FileImporter(workspace).run,
            name,
            table,
            stream_table(spark, data_dir, name),
        )
        for name, table in workspace.landed_tables().items()
        if detect_file_format(spark, data_dir, name) or not input_is_workspace
    ]


def _ingest(
    workspace: Workspace, data_dir: str, feeds: Sequence[Feed], every: timedelta | None
) -> Workspace:
    messages = stream_table(workspace.spark, data_dir, "feed_messages")
    Ingest.run(workspace, lambda feed: messages, feeds, every)
    return workspace
