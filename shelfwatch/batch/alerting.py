"""Run alert checks and write triggered alerts to the outbox. Outbox consumers handle delivery."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from shelfwatch.concurrency import run_concurrently
from shelfwatch.functions import times
from shelfwatch.operators import alerts, backlog
from shelfwatch.schemas import LONG, TEXT, TIMESTAMP, record
from shelfwatch.sources.tables import AppendTable
from shelfwatch.sources.workspace import Workspace


def run_checks(
    workspace: Workspace,
    as_of: datetime,
    *,
    orders: DataFrame | None = None,
    letters: DataFrame | None = None,
    lookback: timedelta = alerts.LOOKBACK,
) -> DataFrame:
    """Run the stockout check on orders and the health check on dead letters, and return any alerts.

    Each check is written once per ``as_of``, so retries do not create duplicate alerts. If one
    check raises an error, the other's result is still written.
    """

    def run_check(alert_type: str, check: Callable, df: DataFrame) -> DataFrame:
        batch_id = times.epoch_micros(as_of)
        outbox = workspace.outbox().for_check(alert_type, batch_id)
        outbox.append(check(df, as_of, lookback), batch_id)
        return outbox.read_batch(batch_id)

    checks = []
    if letters is not None:
        checks.append(partial(run_check, alerts.HEALTH, alerts.health_alert, letters))
    if orders is not None:
        checks.append(
            partial(run_check, alerts.STOCKOUT, alerts.stockout_alert, orders)
        )
    return reduce(DataFrame.union, run_concurrently(workspace.spark, checks))


def catch_up_checks(
    workspace: Workspace, orders: DataFrame, letters: DataFrame, until: datetime
) -> DataFrame:
    """Run pending scheduled checks up to ``until`` and return the results of all runs so far."""
    results_table = AppendTable(
        workspace.table_folder("scheduled_checks"),
        record(as_of=TIMESTAMP, alert_type=TEXT, row_count=LONG, item_count=LONG),
    )
    store_counts = partial(
        _append_due_checks,
        results_table,
        partial(alerts.scheduled_checks, orders, letters),
        until,
    )
    notify = partial(notify_on_schedule, workspace, "scheduled", orders, letters, until)
    run_concurrently(workspace.spark, [store_counts, notify])
    return results_table.read()


def notify_on_schedule(
    workspace: Workspace,
    job: str,
    orders: DataFrame,
    letters: DataFrame,
    until: datetime,
) -> None:
    """Write notifications for the checks up to ``until`` that ``job`` has not yet run."""
    checks = partial(alerts.scheduled_notifications, orders, letters)
    _append_due_checks(workspace.outbox().writer(job), checks, until)


def store_backlog_alerts(
    workspace: Workspace, deliveries: DataFrame, until: datetime
) -> DataFrame:
    """Append backlog alerts and recoveries since the last run, and return the full history."""
    outbox = workspace.outbox().writer("backlog")
    last_batch_id = outbox.last_batch()
    batch_id = times.epoch_micros(until)
    if last_batch_id is None or last_batch_id < batch_id:
        as_of_micros = unix_micros("as_of")
        notifications = backlog.build_backlog_notifications(
            backlog.backlog_episodes(deliveries, until)
        )
        if last_batch_id is not None:
            notifications = notifications.filter(as_of_micros >= last_batch_id)
        outbox.append(notifications.filter(as_of_micros < batch_id), batch_id)
    return outbox.read()


def _append_due_checks(
    table: AppendTable, checks: Callable[..., DataFrame], until: datetime
) -> None:
    # The batch ID is the period of the last check it covers, so no separate checkpoint is needed.
    last_batch_id = table.last_batch()
    batch_id = times.period_at(until, alerts.CHECK_INTERVAL)
    if last_batch_id is None or last_batch_id < batch_id:
        last_check_time = (
            None
            if last_batch_id is None
            else times.EPOCH + last_batch_id * alerts.CHECK_INTERVAL
        )
        table.append(checks(until, last_check_time), batch_id)
