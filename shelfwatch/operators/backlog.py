"""Consumer lag metrics derived from the broker's publish and acknowledgement log.

There is only one subscription per feed, so these operators avoid sorting all of a subscription's
messages in a single task: they either pre-aggregate or use a balanced ``Timeline``.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    format_string,
    inline,
    least,
    lit,
    percentile_approx,
    stack,
    struct,
    when,
)

from shelfwatch.feeds import ORDERS
from shelfwatch.functions import times
from shelfwatch.functions.terms import is_failed, or_zero
from shelfwatch.operators.alerts import LOOKBACK
from shelfwatch.operators.keyed import get_earliest_versions
from shelfwatch.operators.timeline import Timeline, nearest_non_null
from shelfwatch.sources.folders import materialize

MAX_AGE = timedelta(minutes=5)

_LATENCY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def compute_backlog_age(
    deliveries: DataFrame, as_of: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Compute each subscription's backlog at ``as_of``, firing if its age exceeds ``max_age``."""
    as_of_ts = times.timestamp_literal(as_of)
    is_pending = (col("publish_ts") <= as_of_ts) & _is_unacknowledged(as_of_ts)
    return (
        deliveries.groupBy("subscription")
        .agg(
            count_distinct(when(is_pending, col("message_id"))).alias(
                "pending_messages"
            ),
            F.min(when(is_pending, col("publish_ts"))).alias("oldest_publish_ts"),
        )
        .withColumn(
            "age_seconds", or_zero(times.seconds_between("oldest_publish_ts", as_of_ts))
        )
        .withColumn("firing", col("age_seconds") > max_age.total_seconds())
    )


def backlog_episodes(
    deliveries: DataFrame, as_of: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Find when the backlog alert fired and recovered by merging overlapping overdue intervals."""
    as_of_ts = times.timestamp_literal(as_of)
    is_pending = _is_unacknowledged(as_of_ts)
    overdue = deliveries.select(
        "subscription",
        "message_id",
        times.shift_timestamp("publish_ts", max_age).alias("due_ts"),
        when(is_pending, as_of_ts).otherwise(col("ack_ts")).alias("end_ts"),
        is_pending.alias("pending"),
    ).filter(col("end_ts") > col("due_ts"))
    timeline = Timeline(["subscription"], ["due_ts", "message_id"]).balanced_for(
        overdue
    )
    age_seconds = times.seconds_between(
        times.shift_timestamp("due_ts", -max_age), "end_ts"
    )
    return (
        timeline.runs(overdue.distinct(), end="end_ts")
        .groupBy("subscription", col("run_start").alias("fired_ts"))
        .agg(
            when(~bool_or("pending"), F.max("end_ts")).alias("recovered_ts"),
            count("*").alias("overdue_messages"),
            F.max(age_seconds).alias("peak_age_seconds"),
        )
    )


def build_backlog_notifications(episodes: DataFrame) -> DataFrame:
    """Build a firing notification for each episode, and a recovery notification if it has ended."""
    firing_message = format_string(
        "%s is not keeping up: a message is overdue.", "subscription"
    )
    recovery_message = format_string(
        "%s has caught up after %s overdue message(s).",
        "subscription",
        "overdue_messages",
    )
    firing_fields = [lit("firing"), "fired_ts", firing_message]
    recovery_fields = [lit("recovered"), "recovered_ts", recovery_message]
    events = stack(lit(2), *firing_fields, *recovery_fields)
    return (
        episodes.select("subscription", events.alias("state", "as_of", "news"))
        .filter(col("as_of").isNotNull())
        .select(
            concat(lit("backlog_"), "state").alias("alert_type"),
            "as_of",
            lit(1).alias("item_count"),
            format_string("[BACKLOG ALERT] %s %s", "subscription", "state").alias(
                "subject"
            ),
            format_string(
                "%s\n\nTimestamp: %s", "news", times.format_iso_timestamp("as_of")
            ).alias("body"),
        )
    )


def backlog_timeline(
    deliveries: DataFrame, as_of: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Compute each subscription's backlog at every minute boundary up to ``as_of``.

    Each message emits one enqueue and one dequeue delta, regardless of how long it is pending. The
    backlog size is the running sum of these deltas. The oldest pending message is the one with the
    earliest publish time among those dequeued later.
    """
    last_minute = times.period_at(as_of, times.MINUTE)
    enqueue_minute = times.ceil_period("publish_ts", times.MINUTE)
    dequeue_minute = least(
        times.ceil_period("ack_ts", times.MINUTE), lit(last_minute + 1)
    )

    def build_delta(minute: Column, delta: int, dequeued_publish_ts: Column) -> Column:
        return struct(
            minute.alias("minute"),
            lit(delta).alias("step"),
            dequeued_publish_ts.alias("leaver"),
        )

    delta_pair = array(
        build_delta(enqueue_minute, 1, lit(None)),
        build_delta(dequeue_minute, -1, col("publish_ts")),
    )
    deltas = (
        deliveries.filter(enqueue_minute < dequeue_minute)
        .distinct()
        .select("subscription", inline(delta_pair))
    )
    time_spine = (
        deliveries.groupBy("subscription")
        .agg(F.min("publish_ts").alias("publish_ts"))
        .select(
            "subscription",
            times.explode_periods(enqueue_minute, lit(last_minute)).alias("minute"),
        )
    )
    deltas_by_minute = (
        deltas.unionByName(time_spine, allowMissingColumns=True)
        .groupBy("subscription", "minute")
        .agg(F.sum("step").alias("step"), F.min("leaver").alias("leaver"))
    )
    subscription_window = Window.partitionBy("subscription")
    lookahead_window = subscription_window.orderBy(desc("minute")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    age_seconds = when(
        col("pending_messages") > 0, times.seconds_between("oldest", "minute_ts")
    )
    return (
        deltas_by_minute.select(
            "subscription",
            times.period_start(col("minute"), times.MINUTE).alias("minute_ts"),
            or_zero(F.sum("step").over(subscription_window.orderBy("minute"))).alias(
                "pending_messages"
            ),
            F.min("leaver").over(lookahead_window).alias("oldest"),
        )
        .filter(col("minute_ts") <= times.timestamp_literal(as_of))
        .withColumn("oldest_age_seconds", or_zero(age_seconds))
        .withColumn("firing", col("oldest_age_seconds") > max_age.total_seconds())
        .drop("oldest")
    )


def backlog_impact(
    deliveries: DataFrame,
    orders: DataFrame,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Summarize orders that landed too late for any check, per order backlog episode."""
    order_deliveries = deliveries.filter(col("subscription") == ORDERS.subscription)
    episode_columns = ["fired_ts", "recovered_ts"]
    episodes = materialize(backlog_episodes(order_deliveries, as_of))
    orders = orders.withColumn("subscription", lit(ORDERS.subscription))
    is_late = col("landed_ts") > times.shift_timestamp("timestamp", lookback)

    # Episode rows have a null id, so they sort before orders with the same landed_ts.
    episode_starts = episodes.select(
        "subscription",
        col("fired_ts").alias("landed_ts"),
        struct(*episode_columns).alias("starting"),
    )
    columns = ["subscription", "product_id", "order_status", "timestamp", "landed_ts"]
    late_orders = get_earliest_versions(orders, *columns, where=is_late)
    timeline = Timeline(["subscription"], ["landed_ts", "id"]).balanced_for(
        orders.filter(is_late)
    )
    events = late_orders.unionByName(episode_starts, allowMissingColumns=True)
    return (
        timeline.before(events, started=nearest_non_null(col("starting")))
        .withColumn("episode", coalesce("starting", "started"))
        .filter(col("episode").isNotNull())
        .select("*", "episode.*")
        .filter(
            col("recovered_ts").isNull() | (col("landed_ts") <= col("recovered_ts"))
        )
        .groupBy(*episode_columns)
        .agg(
            count("id").alias("late_orders"),
            count_if(is_failed()).alias("late_failed_orders"),
            count_distinct(when(is_failed(), col("product_id"))).alias(
                "failed_products"
            ),
            F.max(times.seconds_between("timestamp", "landed_ts")).alias(
                "max_delay_seconds"
            ),
        )
    )


def compute_ack_latency(deliveries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute hourly ack latency quantiles, with relative rank error at most ``1 / accuracy``."""
    latency = times.seconds_between("publish_ts", "ack_ts")
    quantiles = percentile_approx(latency, list(_LATENCY_QUANTILES.values()), accuracy)
    return (
        deliveries.filter(col("ack_ts") >= col("publish_ts"))
        .distinct()
        .groupBy(
            "subscription",
            times.floor_to_period("publish_ts", times.HOUR).alias("hour_start"),
        )
        .agg(
            count("*").alias("messages"),
            F.max(latency).alias("max_seconds"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_LATENCY_QUANTILES)
            ],
        )
    )


def _is_unacknowledged(as_of_ts: Column) -> Column:
    return col("ack_ts").isNull() | (col("ack_ts") > as_of_ts)
