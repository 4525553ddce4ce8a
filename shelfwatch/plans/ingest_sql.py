"""DuckDB reference queries for the ingest jobs."""

from shelfwatch.plans.shared_sql import (
    INVENTORY_COLUMNS,
    ORDER_COLUMNS,
    accepted_messages,
    judged,
    utc_date,
)

_OUTCOMES = f"""(
    SELECT 'orders' AS feed, 'order_events' AS home, message_id, publish_ts, timestamp,
        failure_reason
    FROM {judged("orders")}
    UNION ALL
    SELECT 'inventory', 'inventory_events', message_id, publish_ts, timestamp, failure_reason
    FROM {judged("inventory")}
)"""

INGEST_DRY_RUN = f"""
SELECT feed, coalesce(failure_reason, 'landed') AS outcome, count(*) AS messages,
    min(publish_ts) AS first_publish_ts, max(publish_ts) AS last_publish_ts
FROM {_OUTCOMES}
GROUP BY ALL
"""

STREAM_INGEST_ORDERS = (
    f"SELECT message_id, {ORDER_COLUMNS} FROM {accepted_messages('orders')}"
)

STREAM_INGEST_INVENTORY = (
    f"SELECT message_id, {INVENTORY_COLUMNS} FROM {accepted_messages('inventory')}"
)

STREAM_INGEST_RESTART = f"""
SELECT feed,
    CASE WHEN failure_reason IS NULL THEN 'landed'
        WHEN failure_reason LIKE 'invalid%' THEN 'parse'
        WHEN failure_reason LIKE 'bad_type%' THEN 'insert'
        ELSE 'extract' END AS outcome,
    count(*) AS row_count, count(DISTINCT message_id) AS messages
FROM {_OUTCOMES}
GROUP BY ALL
"""

BACKFILL_INGEST = f"""
SELECT table_name, {utc_date("timestamp")} AS event_date,
    count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
FROM (
    SELECT 'order_events' AS table_name, timestamp, true AS is_old FROM order_events
    UNION ALL SELECT 'inventory_events', timestamp, true FROM inventory_events
    UNION ALL SELECT 'failed_events', timestamp, true FROM failed_events
    UNION ALL
    SELECT if(failure_reason IS NULL, home, 'failed_events'),
        if(failure_reason IS NULL, timestamp, publish_ts), false
    FROM {_OUTCOMES}
)
GROUP BY ALL
"""
