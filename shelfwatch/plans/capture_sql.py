"""DuckDB reference queries for the change data capture jobs."""

from shelfwatch.plans.admission_sql import ORDER_ADMISSION
from shelfwatch.plans.shared_sql import floor_to, parse_timestamp

CHANGE_LISTENER_RESTART = """
SELECT topic, operation_type, count(*) AS messages, count(DISTINCT change_id) AS changes,
    count(*) FILTER (has_document) AS with_document,
    min(change_id) AS first_change_id, max(change_id) AS last_change_id
FROM (
    SELECT 'orders-events' AS topic, operation_type, change_id,
        full_document IS NOT NULL AS has_document
    FROM order_changes
    UNION ALL
    SELECT 'inventory-events', operation_type, change_id, full_document IS NOT NULL
    FROM inventory_changes
)
GROUP BY ALL
"""

_VALIDATED_CHANGES = f"""
changes AS (
    SELECT 'orders' AS feed, wall_time,
        full_document IS NULL OR NOT isfinite(full_document.price) AS broken,
        full_document.timestamp AS time_text, full_document.order_status,
        full_document.product_name, full_document.category
    FROM order_changes
    UNION ALL
    SELECT 'inventory', wall_time, full_document IS NULL, full_document.timestamp, NULL, NULL, NULL
    FROM inventory_changes
), judged AS (
    SELECT *, {parse_timestamp("time_text")} AS ts,
        broken IS TRUE OR (time_text IS NOT NULL AND ts IS NULL) AS dead
    FROM changes
)"""

CHANGES_TO_ALERTS = f"""
WITH {_VALIDATED_CHANGES}
SELECT {floor_to("wall_time", 5)} AS window_start, 'health' AS alert_type,
    count(*) AS row_count, count(*) AS item_count
FROM judged WHERE dead GROUP BY ALL
UNION ALL
SELECT {floor_to("ts", 5)}, 'stockout', count(*), count(DISTINCT (product_name, category))
FROM judged WHERE NOT dead AND order_status = 'failed' AND ts IS NOT NULL GROUP BY ALL
"""

SUPERVISED_FEEDS = f"""
WITH {_VALIDATED_CHANGES}, phased AS (
    SELECT *, 1 + (wall_time >= TIMESTAMPTZ '2025-03-19 08:00:00+00')::INT
        + (wall_time >= TIMESTAMPTZ '2025-03-19 16:00:00+00')::INT AS arrival
    FROM judged
), reports AS (
    SELECT phase, name, name = 'orders' AND phase >= 2 AND doomed > 0 AS has_crashed,
        if(has_crashed AND phase = 2, 1, phase) AS ingested
    FROM range(1, 4) phases(phase), (VALUES ('orders'), ('inventory')) feeds(name),
        (SELECT count(*) AS doomed FROM phased WHERE feed = 'orders' AND arrival = 2)
)
SELECT phase, name AS feed, if(ingested < phase, 'failed', 'running') AS state,
    count(arrival) AS published,
    count(*) FILTER (arrival <= ingested AND NOT dead) AS landed,
    count(*) FILTER (arrival <= ingested AND dead) AS dead_letters,
    count(*) FILTER (arrival > ingested) AS waiting, has_crashed::BIGINT AS crash_reports
FROM reports LEFT JOIN phased ON name = phased.feed AND arrival <= phase
GROUP BY phase, name, has_crashed, ingested
"""

REQUESTS_TO_ALERTS = f"""
SELECT {floor_to("timestamp", 5)} AS window_start, 'stockout' AS alert_type, count(*) AS row_count,
    count(DISTINCT (product_name, category)) AS item_count
FROM ({ORDER_ADMISSION}) WHERE order_status = 'failed' GROUP BY ALL
"""
