"""DuckDB reference queries for the monitoring jobs."""

from shelfwatch.plans.shared_sql import (
    AS_OF,
    EARLIEST_ORDERS,
    ceil_to,
    floor_to,
    seconds,
)

_DELIVERIES = "(SELECT DISTINCT * FROM delivery_log)"

HEARTBEAT_GAPS = f"""
SELECT feed, watcher_id, ts AS gap_start, coalesce(next_ts, {AS_OF}) AS gap_end,
    {seconds("gap_start", "gap_end")} AS gap_seconds, next_ts IS NULL AS still_open
FROM (
    SELECT *, lead(ts) OVER (PARTITION BY feed, watcher_id ORDER BY ts) AS next_ts
    FROM heartbeats WHERE ts <= {AS_OF}
)
WHERE gap_seconds > 60
"""

FEED_SILENCE_DIAGNOSIS = f"""
WITH windows AS (
    SELECT feed, unnest(range({floor_to("min(ts)", 5)}, {AS_OF}, INTERVAL 5 MINUTE)) AS window_start
    FROM heartbeats GROUP BY feed
), alive AS (
    SELECT feed, {floor_to("ts", 5)} AS window_start, count(DISTINCT (watcher_id, ts)) AS beats,
        count(DISTINCT watcher_id) AS watchers
    FROM heartbeats GROUP BY ALL
), traffic AS (
    SELECT subscription, {floor_to("publish_ts", 5)} AS started, count(*) AS published
    FROM {_DELIVERIES} GROUP BY ALL
)
SELECT feed, window_start, coalesce(beats, 0) AS beats, coalesce(watchers, 0) AS watchers,
    coalesce(published, 0) AS published,
    CASE WHEN published > 0 THEN 'active' WHEN beats > 0 THEN 'quiet' ELSE 'dead' END AS state
FROM windows LEFT JOIN alive USING (feed, window_start)
LEFT JOIN traffic ON subscription = feed || '-events-sub' AND started = window_start
"""

STREAM_FEED_OUTAGES = f"""
SELECT feed, ts AS silent_from, coalesce(next_ts, latest) AS silent_until,
    {seconds("silent_from", "silent_until")} AS silent_seconds, next_ts IS NULL AS still_open
FROM (
    SELECT *, lead(ts) OVER (PARTITION BY feed ORDER BY ts) AS next_ts, max(ts) OVER () AS latest
    FROM heartbeats
)
WHERE silent_seconds > 60
"""

BACKLOG_AGE = f"""
SELECT subscription, count(*) FILTER (pending) AS pending_messages,
    min(publish_ts) FILTER (pending) AS oldest_publish_ts,
    coalesce({seconds("oldest_publish_ts", AS_OF)}, 0) AS age_seconds, age_seconds > 300 AS firing
FROM (
    SELECT *, publish_ts <= {AS_OF} AND (ack_ts IS NULL OR ack_ts > {AS_OF}) AS pending
    FROM {_DELIVERIES}
)
GROUP BY subscription
"""

BACKLOG_EPISODES = f"""
WITH overdue AS (
    SELECT *, ack_ts IS NULL OR ack_ts > {AS_OF} AS pending,
        publish_ts + INTERVAL 5 MINUTE AS due_ts, if(pending, {AS_OF}, ack_ts) AS end_ts
    FROM {_DELIVERIES} WHERE end_ts > due_ts
), openings AS (
    SELECT DISTINCT subscription, due_ts AS fired_ts FROM overdue o
    WHERE NOT EXISTS (
        FROM overdue e
        WHERE e.subscription = o.subscription AND e.due_ts < o.due_ts AND e.end_ts >= o.due_ts
    )
)
SELECT o.subscription, fired_ts, if(bool_or(pending), NULL, max(end_ts)) AS recovered_ts,
    count(*) AS overdue_messages, max({seconds("publish_ts", "end_ts")}) AS peak_age_seconds
FROM overdue o ASOF JOIN openings e ON e.subscription = o.subscription AND due_ts >= fired_ts
GROUP BY ALL
"""

BACKLOG_NOTIFICATIONS = f"""
WITH episodes AS ({BACKLOG_EPISODES}), events(subscription, state, as_of, news) AS (
    SELECT subscription, 'firing', fired_ts, ' is not keeping up: a message is overdue.'
    FROM episodes
    UNION ALL
    SELECT subscription, 'recovered', recovered_ts,
        ' has caught up after ' || overdue_messages || ' overdue message(s).'
    FROM episodes
)
SELECT 'backlog_' || state AS alert_type, as_of, 1::BIGINT AS item_count,
    '[BACKLOG ALERT] ' || subscription || ' ' || state AS subject,
    subscription || news || chr(10) || chr(10) || 'Timestamp: '
        || replace(strftime(timezone('UTC', as_of), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS body
FROM events WHERE as_of < {AS_OF}
"""

BACKLOG_TIMELINE = f"""
WITH minutes AS (
    SELECT subscription,
        unnest(generate_series({ceil_to("min(publish_ts)", 1)}, {AS_OF}, INTERVAL 1 MINUTE))
            AS minute_ts
    FROM delivery_log GROUP BY subscription
)
SELECT m.subscription, minute_ts, count(message_id) AS pending_messages,
    coalesce({seconds("min(publish_ts)", "minute_ts")}, 0) AS oldest_age_seconds,
    oldest_age_seconds > 300 AS firing
FROM minutes m LEFT JOIN {_DELIVERIES} d
    ON d.subscription = m.subscription AND publish_ts <= minute_ts
    AND coalesce(ack_ts, 'infinity') > minute_ts
GROUP BY m.subscription, minute_ts
"""

BACKLOG_IMPACT = f"""
SELECT fired_ts, recovered_ts, count(id) AS late_orders,
    count(*) FILTER (order_status = 'failed') AS late_failed_orders,
    count(DISTINCT product_id) FILTER (order_status = 'failed') AS failed_products,
    max({seconds("timestamp", "landed_ts")}) AS max_delay_seconds
FROM (FROM ({BACKLOG_EPISODES}) WHERE subscription = 'orders-events-sub')
LEFT JOIN (FROM {EARLIEST_ORDERS} WHERE landed_ts > timestamp + INTERVAL 5 MINUTE)
    ON landed_ts BETWEEN fired_ts AND coalesce(recovered_ts, 'infinity')
GROUP BY ALL
"""
