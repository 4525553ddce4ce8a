"""Report a failed streaming query immediately, while other queries keep running."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from shelfwatch.functions import times
from shelfwatch.operators.alerts import build_crash_notifications
from shelfwatch.sources.workspace import Workspace

ADMIT = "admit"
PUBLISH = "publish"
INGEST = "ingest"
ALERT = "alert"

# Feed name reported by stages that process both feeds.
ALL_FEEDS = "all"

# In Spark's error message, the full query plan follows this heading.
_PLAN_HEADING = "=== Streaming Query ==="

_log = logging.getLogger(__name__)


@contextmanager
def crashes_reported(workspace: Workspace, feed: str, stage: str) -> Iterator[None]:
    """Report the failure of a streaming query awaited in this context.

    Logs the failure, writes a crash report and a notification, then re-raises the exception.
    """
    try:
        yield
    except StreamingQueryException as exc:
        _log.error("the %s stage of feed %s has died", stage, feed)
        now = datetime.now(UTC)
        report = workspace.spark.range(1, numPartitions=1).select(
            lit(feed).alias("feed"),
            lit(stage).alias("stage"),
            lit(str(exc).partition(_PLAN_HEADING)[0].strip()).alias("error"),
            times.timestamp_literal(now).alias("crashed_ts"),
        )
        writer_name = f"crash-{stage}-{feed}"
        batch_id = times.epoch_micros(now)
        workspace.crash_reports().writer(writer_name).append(report, batch_id)
        workspace.outbox().writer(writer_name).append(
            build_crash_notifications(report), batch_id
        )
        raise
