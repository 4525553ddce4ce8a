"""DuckDB SQL reference queries for the alert jobs."""

from shelfwatch.plans.shared_sql import (
    AS_OF,
    accepted_messages,
    ceil_to,
    floor_to,
    judged,
    seconds,
)

_IS_RECENT = f"timestamp >= {AS_OF} - INTERVAL 5 MINUTE"
_PARAGRAPH_BREAK = "chr(10) || chr(10)"
_TIMESTAMP_LINE = (
    "strftime(timezone('UTC', as_of), 'Timestamp: %Y-%m-%dT%H:%M:%S+00:00')"
)
_WINDOW_START = floor_to("timestamp", 5)
_CHECK_TIMES = f"""generate_series(
    {ceil_to("landed_ts", 5)}, timestamp + INTERVAL 5 MINUTE, INTERVAL 5 MINUTE)"""

STOCKOUT_RECENT = f"""
SELECT product_name, category, count(*) AS failed_orders
FROM order_events WHERE order_status = 'failed' AND {_IS_RECENT}
GROUP BY ALL
"""

FAILED_EVENTS_RECENT = (
    f"SELECT count(*) AS dead_letters FROM failed_events WHERE {_IS_RECENT}"
)

_LINE = """'- ' || coalesce(product_name, 'None') || ' (' || coalesce(category, 'None') || '): '
    || failed_orders || ' failed orders'"""
_LINES = f"""(
    SELECT {AS_OF} AS as_of, {_LINE} AS line,
        (row_number() OVER (ORDER BY failed_orders DESC, line) + 19) // 20 AS page
    FROM ({STOCKOUT_RECENT})
)"""
_DIGEST = f"""count(*) AS item_count,
    '[STOCKOUT ALERT] ' || count(*) || ' product(s) out of stock' AS subject,
    'The following products have insufficient stock and are failing orders:' || {_PARAGRAPH_BREAK}
        || string_agg(line, chr(10) ORDER BY line) || {_PARAGRAPH_BREAK} || {_TIMESTAMP_LINE} AS body"""
_HEALTH = f"""dead_letters AS item_count,
    '[PIPELINE ALERT] ' || dead_letters || ' failed events detected' AS subject,
    dead_letters
        || ' messages failed to process in the last 5 minutes and were routed to failed_events.'
        || {_PARAGRAPH_BREAK} || 'Check the failed_events table for details.' || {_PARAGRAPH_BREAK} || {_TIMESTAMP_LINE} AS body
"""

STOCKOUT_ALERT = (
    f"SELECT 'stockout' AS alert_type, as_of, {_DIGEST} FROM {_LINES} GROUP BY as_of"
)

STOCKOUT_ALERT_PAGES = f"""
SELECT 'stockout' AS alert_type, as_of, page, {_DIGEST} FROM {_LINES} GROUP BY as_of, page
"""

HEALTH_ALERT = f"""
SELECT 'health' AS alert_type, {AS_OF} AS as_of, {_HEALTH}
FROM ({FAILED_EVENTS_RECENT}) WHERE dead_letters > 0
"""

ALERT_RUN = f"({HEALTH_ALERT}) UNION ALL ({STOCKOUT_ALERT})"

SCHEDULED_ALERT_RUNS = f"""
WITH signals AS (
    SELECT 'stockout' AS alert_type, product_name, category, timestamp, landed_ts
    FROM order_events WHERE order_status = 'failed'
    UNION ALL
    SELECT 'health', NULL, NULL, timestamp, timestamp FROM failed_events
)
SELECT as_of, alert_type, count(*) AS row_count,
    if(alert_type = 'health', count(*), count(DISTINCT (product_name, category))) AS item_count
FROM (SELECT *, unnest({_CHECK_TIMES}) AS as_of FROM signals)
WHERE as_of <= {AS_OF}
GROUP BY as_of, alert_type
"""

LIVE_ALERT_SERVICE = f"""
WITH orders AS MATERIALIZED (FROM {judged("orders")}), signals AS (
    SELECT 'stockout' AS alert_type, product_name, category, timestamp, publish_ts AS landed_ts
    FROM orders WHERE failure_reason IS NULL AND order_status = 'failed'
    UNION ALL
    SELECT 'health', NULL, NULL, publish_ts, publish_ts FROM orders WHERE failure_reason NOT NULL
    UNION ALL
    SELECT 'health', NULL, NULL, publish_ts, publish_ts
    FROM {judged("inventory")} WHERE failure_reason NOT NULL
), seen AS (
    SELECT as_of, alert_type, product_name, category,
        count(*) AS failed_orders, count(*) AS dead_letters
    FROM (SELECT *, unnest({_CHECK_TIMES}) AS as_of FROM signals)
    WHERE as_of < (SELECT max(publish_ts) FROM feed_messages)
    GROUP BY ALL
)
SELECT as_of, alert_type, {_DIGEST}
FROM (SELECT *, {_LINE} AS line FROM seen) WHERE alert_type = 'stockout' GROUP BY as_of, alert_type
UNION ALL
SELECT as_of, alert_type, {_HEALTH} FROM seen WHERE alert_type = 'health'
"""

POLLING_BLIND_SPOTS = f"""
SELECT id, product_id, timestamp, landed_ts, {seconds("timestamp", "landed_ts")} AS delay_seconds,
    len({_CHECK_TIMES}) AS times_seen, if(times_seen = 0, 'missed', 'repeated') AS verdict
FROM (
    FROM order_events WHERE order_status = 'failed' AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_ts) = 1
)
WHERE times_seen <> 1
"""

STREAM_STOCKOUT_WINDOWS = f"""
SELECT {_WINDOW_START} AS window_start, {_WINDOW_START} + INTERVAL 5 MINUTE AS window_end,
    product_name, category, count(*) AS failed_orders
FROM order_events WHERE order_status = 'failed' AND timestamp IS NOT NULL
GROUP BY ALL
"""

STREAM_HEALTH_WINDOWS = f"""
SELECT {_WINDOW_START} AS window_start, {_WINDOW_START} + INTERVAL 5 MINUTE AS window_end,
    count(*) AS dead_letters
FROM failed_events GROUP BY ALL
"""

STREAM_STOCKOUTS_FROM_MESSAGES = f"""
SELECT {_WINDOW_START} AS window_start, product_name, category, count(DISTINCT id) AS failed_orders,
    min(publish_ts) AS first_publish_ts
FROM {accepted_messages("orders")}
WHERE order_status = 'failed' AND id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
"""

STREAM_STOCKOUT_INCIDENTS = """
WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER product + INTERVAL 30 MINUTE AS opens
    FROM order_events WHERE order_status = 'failed' AND timestamp IS NOT NULL
    WINDOW product AS (PARTITION BY product_name, category ORDER BY timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER product AS incident FROM marked
    WINDOW product AS (PARTITION BY product_name, category ORDER BY timestamp)
)
SELECT product_name, category, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
    count(*) AS failed_rows, count(DISTINCT id) AS failed_orders
FROM numbered GROUP BY product_name, category, incident
"""
