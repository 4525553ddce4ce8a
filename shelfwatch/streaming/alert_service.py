"""A long-running job that combines ingestion with the five-minute alert checks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.batch.alerting import notify_on_schedule
from shelfwatch.concurrency import run_concurrently
from shelfwatch.feeds import FEEDS, ORDERS
from shelfwatch.functions import times
from shelfwatch.streaming.ingest import Ingest
from shelfwatch.streaming.job import StreamingJob


class _ServiceIngest(Ingest):
    kind = "alert-service"


class AlertService(StreamingJob):
    """Ingests both feeds and runs each check once ``publish_ts`` passes its scheduled time.

    ``publish_ts`` is the only time source, so processing a backlog produces the same notifications
    as an uninterrupted run. They are written to the outbox once and never updated.
    """

    name = _ServiceIngest.kind

    def notifications(self) -> DataFrame:
        return self.workspace.outbox().writer(self.name).read()

    def start(self, messages: DataFrame) -> StreamingQuery:
        return self._start(self.name, messages, self._store, single_pass=True)

    def _store(self, messages: DataFrame, batch_id: int) -> None:
        workspace = self.workspace
        ingest_jobs = {feed: _ServiceIngest(workspace, feed) for feed in FEEDS}

        def ingest_batch(job: Ingest) -> None:
            validated_df = job.judged(messages, col("publish_ts")).persist()
            try:
                job.store(validated_df, batch_id)
            finally:
                validated_df.unpersist()

        run_concurrently(
            workspace.spark,
            [partial(ingest_batch, job) for job in ingest_jobs.values()],
        )
        max_publish_micros = messages.agg(F.max(unix_micros("publish_ts"))).first()[0]
        if max_publish_micros is not None:
            orders = workspace.landed(ORDERS).writer(ingest_jobs[ORDERS].name).read()
            dead_letter_dfs = [
                workspace.dead_letters().writer(job.name).read()
                for job in ingest_jobs.values()
            ]
            cutoff = times.EPOCH + (max_publish_micros - 1) * times.MICROSECOND
            notify_on_schedule(
                workspace, self.name, orders, DataFrame.union(*dead_letter_dfs), cutoff
            )
