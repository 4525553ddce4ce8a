"""Streaming ingestion: parse messages into typed rows and dead letters."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.concurrency import run_concurrently
from shelfwatch.feeds import FEEDS, Feed
from shelfwatch.operators.validation import (
    get_accepted_rows,
    dead_letters,
    validate_messages,
    filter_by_topic,
)
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.crashes import INGEST, crashes_reported
from shelfwatch.streaming.job import StreamingJob


class TopicConsumer(StreamingJob, ABC):
    """Validates a topic's messages, passes valid rows to ``accept`` and quarantines the rest.

    Each message is parsed once, with no shuffle. A micro-batch's two writes are not one atomic
    commit; if the job fails between them, the missing write is completed on restart.

    ``clock`` supplies the processing time of valid rows and dead letters. It defaults to the
    micro-batch timestamp, which is stable across retries.
    """

    def __init__(
        self,
        workspace: Workspace,
        feed: Feed,
        name: str,
        every: timedelta | None = None,
    ):
        super().__init__(workspace, every)
        self.feed = feed
        self.name = name

    def start(self, messages: DataFrame, clock: Column | None = None) -> StreamingQuery:
        clock = current_timestamp() if clock is None else clock
        return self._start(self.name, self.judged(messages, clock), self.store)

    def judged(self, messages: DataFrame, clock: Column) -> DataFrame:
        return validate_messages(
            filter_by_topic(messages, self.feed), self.feed
        ).withColumn("processed_ts", clock)

    @abstractmethod
    def accept(self, valid_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch's valid rows and write the result."""

    def quarantine(self, dead_letter_df: DataFrame, batch_id: int) -> None:
        """Store rejected messages apart from ingestion's to avoid double counting in alerts."""
        self.workspace.dead_letters("quarantine").writer(self.name).append(
            dead_letter_df, batch_id
        )

    def store(self, validated_df: DataFrame, batch_id: int) -> None:
        processed_ts = col("processed_ts")
        self.accept(get_accepted_rows(validated_df, processed_ts), batch_id)
        self.quarantine(dead_letters(validated_df, self.feed, processed_ts), batch_id)


class Ingest(TopicConsumer):
    """Appends valid rows to a feed's landed table and failures to the shared dead-letter table."""

    kind = "ingest"

    def __init__(
        self, workspace: Workspace, feed: Feed, every: timedelta | None = None
    ):
        super().__init__(workspace, feed, f"{self.kind}-{feed.name}", every)

    def accept(self, valid_df: DataFrame, batch_id: int) -> None:
        self.workspace.landed(self.feed).writer(self.name).append(valid_df, batch_id)

    def quarantine(self, dead_letter_df: DataFrame, batch_id: int) -> None:
        self.workspace.dead_letters().writer(self.name).append(dead_letter_df, batch_id)

    @classmethod
    def run(
        cls,
        workspace: Workspace,
        get_messages: Callable[[Feed], DataFrame],
        feeds: Sequence[Feed] = FEEDS,
        every: timedelta | None = None,
        clock: Column | None = None,
    ) -> None:
        """Run one query per feed until all terminate. Each checkpoints and fails independently."""

        def ingest_feed(feed: Feed) -> None:
            with crashes_reported(workspace, feed.name, INGEST):
                cls(workspace, feed, every).start(
                    get_messages(feed), clock
                ).awaitTermination()

        run_concurrently(
            workspace.spark, [partial(ingest_feed, feed) for feed in feeds]
        )
