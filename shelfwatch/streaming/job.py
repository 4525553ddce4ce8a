"""Shared trigger, checkpoint and micro-batch handling for streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, unix_date
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.concurrency import run_concurrently
from shelfwatch.operators.keyed import get_first_row_per_key
from shelfwatch.sources.folders import scratch_scope
from shelfwatch.sources.workspace import Workspace

_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"


class StreamingJob:
    """Base class for streaming jobs that store their output and checkpoints in a workspace.

    If ``every`` is set, the job triggers at that interval until stopped. Otherwise it processes
    the available input and terminates, and the next run resumes from the checkpoint.
    """

    def __init__(self, workspace: Workspace, every: timedelta | None = None):
        self.workspace = workspace
        self.every = every

    def _start(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        single_pass: bool = False,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or changed rows to ``write_batch``.

        ``write_batch`` must be idempotent, since a retry calls it with the same rows and batch ID.
        The rows are computed once and cached unless ``single_pass`` is set. In that case, streaming
        state is committed only if ``write_batch`` consumes every row.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                if single_pass:
                    write_batch(batch_df, batch_id)
                    return
                try:
                    # The count also commits the streaming state, which is required even if an
                    # earlier attempt left ``write_batch`` nothing to write.
                    if batch_df.persist().count():
                        with self._adaptive(batch_df.sparkSession):
                            write_batch(batch_df, batch_id)
                finally:
                    batch_df.unpersist()

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.every))
        checkpoint_path = self.workspace.progress_folder(name).path
        return (
            writer.queryName(checkpoint_path)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )

    def _start_on_first_arrivals(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> StreamingQuery:
        """Like ``_start``, but deduplicate the stream by ``keys``.

        Keeps each key's first row by ``order_by`` from the first micro-batch containing that key.
        The state store holds only the keys, read by a scan of the key columns. Full rows bypass it
        and are not cached, so ``write_batch`` must consume them once, including on a retry.
        """
        # Pack the keys into a struct: Spark cannot cache a micro-batch that it knows is sorted by
        # one of the source columns.
        batch_keys = _flag_new_keys(stream.withColumn("_key", struct(*keys)))
        if set(keys) == set(stream.columns):
            return self._start(
                name, batch_keys.filter("_is_new").select("_key.*"), write_batch
            )

        # A key seen in an earlier micro-batch gets a sentinel row that sorts before its real rows.
        sentinels = batch_keys.filter(~col("_is_new")).select("_key.*", "_is_new")
        candidates = stream.withColumn("_is_new", lit(True)).unionByName(
            sentinels, True
        )
        sort_cols = ["_is_new", *[column for column in order_by if column not in keys]]

        def write_deduplicated(batch_df: DataFrame, batch_id: int) -> None:
            with self._adaptive(batch_df.sparkSession):
                write_batch(
                    get_first_row_per_key(batch_df, keys, sort_cols)
                    .filter("_is_new")
                    .drop("_is_new"),
                    batch_id,
                )

        return self._start(name, candidates, write_deduplicated, single_pass=True)

    @contextmanager
    def _adaptive(self, stream_session: SparkSession) -> Iterator[None]:
        """Temporarily apply the workspace's adaptive query execution (AQE) setting.

        Stateful streaming queries disable AQE, but batch joins need it to handle skewed keys.
        """
        previous = stream_session.conf.get(_AQE_ENABLED_SETTING)
        stream_session.conf.set(
            _AQE_ENABLED_SETTING, self.workspace.spark.conf.get(_AQE_ENABLED_SETTING)
        )
        try:
            yield
        finally:
            stream_session.conf.set(_AQE_ENABLED_SETTING, previous)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark triggers, windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def run_stages(
    spark: SparkSession, stages: Sequence[Callable[[], None]], every: timedelta | None
) -> None:
    """Run dependent stages sequentially, or concurrently if ``every`` keeps them running."""
    if every is None:
        for stage in stages:
            stage()
    else:
        run_concurrently(spark, stages)


def filter_to_affected_dates(history: DataFrame, affected_df: DataFrame) -> DataFrame:
    """Filter ``history`` to the ``event_date`` partitions present in ``affected_df``."""
    day = unix_date("event_date")
    affected_days = [row[0] for row in affected_df.select(day).distinct().collect()]
    return history.filter(
        day.isin(affected_days) | day.isNull()
        if None in affected_days
        else day.isin(affected_days)
    )


def _flag_new_keys(stream: DataFrame) -> DataFrame:
    """Return each micro-batch's distinct ``_key`` values, flagging unseen ones as ``_is_new``.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas partial
    aggregation combines them before the shuffle. The aggregation emits a key each time it recurs,
    so a key counts as new only while it has appeared in a single micro-batch.
    """
    return (
        stream.select("_key", current_timestamp().alias("batch_ts"))
        .groupBy("_key")
        .agg((F.min("batch_ts") == F.max("batch_ts")).alias("_is_new"))
    )
