"""Supervise both feeds from change log to table, running each stage independently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.feeds import FEEDS, Feed
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.crashes import INGEST, PUBLISH, crashes_reported
from shelfwatch.streaming.ingest import Ingest
from shelfwatch.streaming.listener import ChangeListener

Stage = tuple[str, Feed]

_STAGES = [(stage, feed) for stage in (PUBLISH, INGEST) for feed in FEEDS]
_COUNTS = ("published", "landed", "dead_letters", "crash_reports")


class Supervisor:
    """Runs the publish and ingest stages of each feed until closed.

    A failed stage is reported immediately and stays down until ``revive`` restarts it from its
    checkpoint. The other stages keep running, so its backlog grows but no data is lost.
    """

    def __init__(
        self,
        workspace: Workspace,
        read_changes: Callable[[Feed], DataFrame],
        every: timedelta,
        ingest_factory: Callable[[Workspace, Feed, timedelta], Ingest] = Ingest,
    ):
        self.workspace = workspace
        self._changes_of = read_changes
        self._listener = ChangeListener(workspace, every)
        self.ingests = {feed: ingest_factory(workspace, feed, every) for feed in FEEDS}
        self._running: dict[Stage, tuple[StreamingQuery, Future]] = {}
        self._watchers = ThreadPoolExecutor(len(_STAGES))

    def revive(self) -> None:
        """Start every stage that is not running."""
        monitor_stage = inheritable_thread_target(self.workspace.spark)(self._watch)
        for stage in _STAGES:
            if self._is_down(stage):
                query = self._start(*stage)
                self._running[stage] = query, self._watchers.submit(
                    monitor_stage, *stage, query
                )

    def catch_up(self) -> None:
        """Block until each stage has processed its backlog, or has failed and been reported."""
        for query, future in self._running.values():
            with suppress(StreamingQueryException):
                # Call twice: a source poll already in flight can make the first call return early.
                query.processAllAvailable()
                query.processAllAvailable()
            if query.exception():
                wait([future])

    def was_stopped(self) -> bool:
        """Return whether any stage was stopped deliberately, i.e. ended without an error."""
        return any(
            future.done() and not future.exception()
            for _, future in self._running.values()
        )

    def status(self) -> DataFrame:
        """Return each feed's ``state``, table row counts and message backlog (``waiting``)."""
        workspace, kind = self.workspace, col("kind")
        feed_names = explode(lit([feed.name for feed in FEEDS]))
        df = workspace.spark.range(1).select(
            feed_names.alias("feed"), lit("").alias("kind")
        )
        for name in ("dead_letters", "crash_reports"):
            df = df.union(getattr(workspace, name)().read().select("feed", lit(name)))
        for feed in FEEDS:
            for name, get_table in (
                ("published", workspace.topic),
                ("landed", workspace.landed),
            ):
                df = df.union(get_table(feed).read().select(lit(feed.name), lit(name)))
        failed_feeds = [stage[1].name for stage in _STAGES if self._is_down(stage)]
        return (
            df.filter(col("feed").isin([feed.name for feed in FEEDS]))
            .groupBy("feed")
            .agg(*[count_if(kind == name).alias(name) for name in _COUNTS])
            .select(
                "feed",
                when(col("feed").isin(failed_feeds), "failed")
                .otherwise("running")
                .alias("state"),
                *_COUNTS[:3],
                expr("published - landed - dead_letters").alias("waiting"),
                "crash_reports",
            )
        )

    def close(self) -> None:
        for query, _ in self._running.values():
            query.stop()
        self._watchers.shutdown()

    def _is_down(self, stage: Stage) -> bool:
        return stage not in self._running or self._running[stage][1].done()

    def _start(self, stage: str, feed: Feed) -> StreamingQuery:
        if stage == PUBLISH:
            return self._listener.start(feed, self._changes_of(feed))
        return self.ingests[feed].start(
            self.workspace.topic(feed).stream(), col("publish_ts")
        )

    def _watch(self, stage: str, feed: Feed, query: StreamingQuery) -> None:
        with crashes_reported(self.workspace, feed.name, stage):
            if stage == PUBLISH:
                self._listener.attend(feed, query)
            else:
                query.awaitTermination()
