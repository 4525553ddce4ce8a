"""Publish each collection's change stream to its topic."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.concurrency import run_concurrently
from shelfwatch.feeds import FEEDS, Feed
from shelfwatch.functions import times
from shelfwatch.operators.liveness import HEARTBEAT_PERIOD
from shelfwatch.operators.publishing import encode_changes
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.crashes import PUBLISH, crashes_reported
from shelfwatch.streaming.job import StreamingJob


class ChangeListener(StreamingJob):
    """Publishes every change exactly once and emits heartbeats for liveness monitoring."""

    def __init__(
        self,
        workspace: Workspace,
        every: timedelta | None = None,
        watcher_id: int = 0,
        heartbeat_period: timedelta = HEARTBEAT_PERIOD,
    ):
        super().__init__(workspace, every)
        self.watcher_id = watcher_id
        self.heartbeat_period = heartbeat_period

    def run(
        self, read_changes: Callable[[Feed], DataFrame], feeds: Sequence[Feed] = FEEDS
    ) -> None:
        """Run one query per feed until all terminate. Each checkpoints and fails independently."""
        tasks = [partial(self._watch, feed, read_changes) for feed in feeds]
        run_concurrently(self.workspace.spark, tasks)

    def start(self, feed: Feed, changes: DataFrame) -> StreamingQuery:
        writer = self.workspace.topic(feed).writer("listener")
        messages = encode_changes(changes, feed)
        return self._start(
            f"listen-{feed.name}", messages, writer.append, single_pass=True
        )

    def attend(self, feed: Feed, query: StreamingQuery) -> None:
        """Emit heartbeats for ``feed`` until ``query`` terminates."""
        try:
            # Emit on a timer rather than per micro-batch, since an idle stream has no batches.
            self._beat(feed)
            while not query.awaitTermination(self.heartbeat_period.total_seconds()):
                self._beat(feed)
        finally:
            query.stop()

    def _watch(self, feed: Feed, read_changes: Callable[[Feed], DataFrame]) -> None:
        with crashes_reported(self.workspace, feed.name, PUBLISH):
            self.attend(feed, self.start(feed, read_changes(feed)))

    def _beat(self, feed: Feed) -> None:
        now = datetime.now(UTC)
        heartbeat = self.workspace.spark.range(1, numPartitions=1).select(
            lit(self.watcher_id).alias("watcher_id"),
            lit(feed.name).alias("feed"),
            times.timestamp_literal(now).alias("ts"),
        )
        writer = self.workspace.heartbeats().writer(f"{feed.name}-{self.watcher_id}")
        writer.append(heartbeat, times.epoch_micros(now))
