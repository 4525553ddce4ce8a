"""Change data capture (CDC) jobs: publish change logs to topics and generate alerts from them."""

import time
from collections.abc import Callable
from contextlib import closing
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwatch.concurrency import run_concurrently
from shelfwatch.feeds import FEEDS, INVENTORY, ORDERS, Feed
from shelfwatch.functions.times import timestamp_literal
from shelfwatch.operators.publishing import count_messages, describe_messages
from shelfwatch.schemas import LONG, record
from shelfwatch.sources.inputs import read_table, stream_table
from shelfwatch.sources.replay import Replay, split_into_equal_parts
from shelfwatch.sources.tables import UpsertTable
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.crashes import ADMIT, ALERT, ALL_FEEDS, crashes_reported
from shelfwatch.streaming.ingest import Ingest
from shelfwatch.streaming.job import run_stages
from shelfwatch.streaming.listener import ChangeListener
from shelfwatch.streaming.orders import Checkout
from shelfwatch.streaming.supervisor import Supervisor
from shelfwatch.streaming.windows import WindowAlerts

# Default time range of the changes affected by the simulated outage in ``supervised_feeds``.
OUTAGE_START = datetime(2025, 3, 19, 8, tzinfo=UTC)
OUTAGE_END = datetime(2025, 3, 19, 16, tzinfo=UTC)

_REHEARSAL_PACE = timedelta(milliseconds=100)


def publish_order_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Publish every change event from the order collection as JSON.

    Deletes and events without a document are also published, leaving filtering to consumers.
    Returns one row per message, with its payload and decoded fields.
    """
    return _publish(Workspace(spark, work_dir), data_dir, ORDERS, every)


def publish_inventory_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Publish every change event from the inventory collection as JSON.

    The inventory feed has its own topic and checkpoint, so a stalled order feed never delays it.
    Returns one row per message, with its payload and decoded fields.
    """
    return _publish(Workspace(spark, work_dir), data_dir, INVENTORY, every)


def change_listener_restart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate a listener restart halfway through both change logs and count published messages.

    Returns one row per topic and operation. If ``messages`` equals ``changes`` in every row, the
    restart caused no data loss or duplicates.
    """
    workspace = Workspace(spark, work_dir)
    replays = _create_feed_replays(
        workspace, data_dir, split_into_equal_parts("change_id", 2)
    )
    for part in (0, 1):
        for replay in replays.values():
            replay.deliver(part)
        ChangeListener(workspace).run(lambda feed: replays[feed].stream())
    counts = [count_messages(workspace.topic(feed).read(), feed) for feed in FEEDS]
    return reduce(DataFrame.unionByName, counts)


def changes_to_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Run the pipeline end to end: publish changes, ingest them and alert on five-minute windows.

    Returns one row per window and alert type, and writes a notification for each to the outbox.
    Stockout rows count failed orders and their products; health rows count the change events that
    were dead-lettered.
    """
    return _run_pipeline(
        Workspace(spark, work_dir), partial(_stream_changes, spark, data_dir), every
    )


def requests_to_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Run the pipeline end to end from order admission, alerting on rejected requests.

    The processed orders and their stock movements are inserted into the workspace's change logs,
    then pass through the same stages as in ``changes_to_alerts``.
    """
    workspace = Workspace(spark, work_dir)

    def run_admission() -> None:
        requests = stream_table(spark, data_dir, "order_requests", ordered=True)
        products = read_table(spark, data_dir, "products")
        with crashes_reported(workspace, ALL_FEEDS, ADMIT):
            Checkout(workspace, every).start(requests, products).awaitTermination()

    return _run_pipeline(
        workspace,
        lambda feed: workspace.change_log(feed).stream(),
        every,
        run_admission,
    )


def supervised_feeds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: timedelta | None = None,
    outage_start: datetime = OUTAGE_START,
    outage_end: datetime = OUTAGE_END,
) -> DataFrame:
    """Run both feeds from change log to table, reporting and restarting failed stages.

    With ``every``, runs continuously, restarts failed stages at that interval and returns each
    feed's counts when stopped. Otherwise, simulates an outage in three phases: changes before
    ``outage_start`` are processed normally, those up to ``outage_end`` crash the order ingest, and
    the rest are processed after a restart. The simulation returns one row per phase and feed, with
    the published, stored and pending counts at the end of that phase.
    """
    workspace = Workspace(spark, work_dir)
    if every is None:
        outage_bounds = (outage_start, outage_end)
        phase = sum(
            (col("wall_time") >= timestamp_literal(ts)).cast("int")
            for ts in outage_bounds
        )
        return _simulate_outage(
            workspace, _create_feed_replays(workspace, data_dir, lambda rows: phase + 1)
        )
    with closing(
        Supervisor(workspace, partial(_stream_changes, spark, data_dir), every)
    ) as supervisor:
        while not supervisor.was_stopped():
            supervisor.revive()
            time.sleep(every.total_seconds())
        return supervisor.status()


class _FaultInjectingIngest(Ingest):
    """An ingest job that fails before writing its next batch while ``is_doomed`` is set."""

    is_doomed = False

    def accept(self, rows: DataFrame, batch: int) -> None:
        if self.is_doomed:
            raise RuntimeError("rehearsed outage of the ingest")
        super().accept(rows, batch)


def _simulate_outage(workspace: Workspace, replays: dict[Feed, Replay]) -> DataFrame:
    supervisor = Supervisor(
        workspace,
        lambda feed: replays[feed].stream(),
        _REHEARSAL_PACE,
        _FaultInjectingIngest,
    )
    schema = record(record(phase=LONG), supervisor.status().schema)
    reports = UpsertTable(
        workspace.table_folder("outage_phases"), schema, ["phase", "feed"]
    )
    with closing(supervisor):
        # A rerun resumes at the interrupted phase, or repeats the last phase if all completed.
        for phase in range(min(reports.next_batch() + 1, 3), 4):
            supervisor.ingests[ORDERS].is_doomed = phase == 2
            for replay in replays.values():
                replay.deliver(phase)
            supervisor.revive()
            supervisor.catch_up()
            reports.upsert(
                supervisor.status().withColumn("phase", lit(phase)),
                reports.next_batch(),
            )
    return reports.read()


def _create_feed_replays(
    workspace: Workspace, data_dir: str, partitioner: Callable[[DataFrame], Column]
) -> dict[Feed, Replay]:
    def create_replay(feed: Feed) -> Replay:
        changes = _stream_changes(workspace.spark, data_dir, feed)
        return Replay(workspace.replay_folder(feed.change_table), changes, partitioner)

    replays = run_concurrently(
        workspace.spark, [partial(create_replay, feed) for feed in FEEDS]
    )
    return dict(zip(FEEDS, replays))


def _run_pipeline(
    workspace: Workspace,
    get_change_stream: Callable[[Feed], DataFrame],
    every: timedelta | None,
    *upstream_stages: Callable[[], None],
) -> DataFrame:
    alerts = WindowAlerts(workspace, every)

    def publish() -> None:
        ChangeListener(workspace, every).run(get_change_stream)

    def ingest() -> None:
        # Timestamp failures with the change's event time so a backlog does not alert as one burst.
        event_time = col("publish_ts")
        Ingest.run(
            workspace,
            lambda feed: workspace.topic(feed).stream(),
            FEEDS,
            every,
            event_time,
        )

    def alert() -> None:
        orders = workspace.landed(ORDERS).stream()
        dead_letters = workspace.dead_letters().stream()
        with crashes_reported(workspace, ALL_FEEDS, ALERT):
            alerts.start(orders, dead_letters).awaitTermination()

    run_stages(workspace.spark, [*upstream_stages, publish, ingest, alert], every)
    return alerts.table.read()


def _stream_changes(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return stream_table(spark, data_dir, feed.change_table)


def _publish(
    workspace: Workspace, data_dir: str, feed: Feed, every: timedelta | None
) -> DataFrame:
    ChangeListener(workspace, every).run(
        partial(_stream_changes, workspace.spark, data_dir), [feed]
    )
    return describe_messages(workspace.topic(feed).read(), feed)
