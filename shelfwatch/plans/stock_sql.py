"""DuckDB reference queries for the stock jobs."""

from shelfwatch.plans.shared_sql import (
    AS_OF,
    INVENTORY_COLUMNS,
    LATEST_MOVEMENTS,
    LATEST_ORDERS,
    accepted_messages,
    seconds,
    utc_date,
)

_STOCK_LEVELS = f"""(
    FROM {LATEST_MOVEMENTS}
    WHERE product_id IS NOT NULL AND timestamp IS NOT NULL AND quantity_after IS NOT NULL
)"""
_FAILED_ORDERS = f"(FROM {LATEST_ORDERS} WHERE order_status = 'failed')"
_LATEST_LEVEL = "last(quantity_after ORDER BY timestamp, id)"

CURRENT_STOCK = f"""
SELECT product_id, product_name, category, coalesce(level, opening_stock) AS stock,
    last_movement_ts, stock <= 0 AS sold_out
FROM products LEFT JOIN (
    SELECT product_id, {_LATEST_LEVEL} AS level, max(timestamp) AS last_movement_ts
    FROM {_STOCK_LEVELS} GROUP BY ALL
) USING (product_id)
"""

DAILY_STOCK_SNAPSHOT = f"""
WITH days AS (
    SELECT product_id, opening_stock, DATE '2025-03-03' + unnest(range(14))::INT AS stock_date
    FROM products
), levels AS (
    SELECT *, {utc_date("timestamp")} AS moved, quantity_before - quantity_after AS fall
    FROM {_STOCK_LEVELS}
)
SELECT d.product_id, stock_date, coalesce({_LATEST_LEVEL}, opening_stock) AS closing_stock,
    count(*) FILTER (moved = stock_date) AS movements,
    coalesce(sum(fall) FILTER (moved = stock_date AND fall > 0), 0)::BIGINT AS units_out,
    coalesce(sum(-fall) FILTER (moved = stock_date AND fall < 0), 0)::BIGINT AS units_in
FROM days d LEFT JOIN levels l ON l.product_id = d.product_id AND moved <= stock_date
GROUP BY d.product_id, stock_date, opening_stock
"""

STOCK_COVER = f"""
SELECT product_id, coalesce(level, opening_stock) AS stock, coalesce(units, 0) AS units_24h,
    if(stock <= 0, 0, 24 * stock::DOUBLE / nullif(units_24h, 0)) AS hours_of_cover,
    CASE WHEN stock <= 0 THEN 'sold_out' WHEN stock < units_24h THEN 'at_risk' ELSE 'ok' END AS risk
FROM products LEFT JOIN (
    SELECT product_id, {_LATEST_LEVEL} AS level FROM {_STOCK_LEVELS} WHERE timestamp < {AS_OF}
    GROUP BY ALL
) USING (product_id) LEFT JOIN (
    SELECT product_id, sum(quantity)::BIGINT AS units FROM {LATEST_ORDERS}
    WHERE order_status = 'completed' AND quantity > 0
        AND timestamp >= {AS_OF} - INTERVAL 24 HOUR AND timestamp < {AS_OF}
    GROUP BY ALL
) USING (product_id)
"""

STOCK_AT_FAILED_ORDER = f"""
SELECT o.id, o.product_id, o.timestamp, m.id AS movement_id, quantity_after AS stock,
    CASE WHEN stock IS NULL THEN 'unknown' WHEN stock <= 0 THEN 'sold_out'
        WHEN stock <= 2 THEN 'low' ELSE 'unexplained' END AS verdict
FROM {_FAILED_ORDERS} o ASOF LEFT JOIN (
    FROM {_STOCK_LEVELS}
    QUALIFY row_number() OVER (PARTITION BY product_id, timestamp ORDER BY id DESC) = 1
) m ON m.product_id = o.product_id AND m.timestamp <= o.timestamp
"""

STOCKOUT_EPISODES = f"""
WITH turns AS (
    SELECT *, quantity_after <= 0 AS is_out FROM {_STOCK_LEVELS}
    QUALIFY is_out <> lag(is_out, 1, false) OVER (PARTITION BY product_id ORDER BY timestamp, id)
), episodes AS (
    SELECT id AS start_id, product_id, timestamp AS start_ts,
        lead(timestamp) OVER (PARTITION BY product_id ORDER BY timestamp, id) AS end_ts
    FROM turns QUALIFY is_out
)
SELECT e.*, {seconds("start_ts", "end_ts")} AS duration_seconds, count(o.id) AS failed_orders,
    min(o.timestamp) AS first_failed_ts
FROM episodes e LEFT JOIN {_FAILED_ORDERS} o ON o.product_id = e.product_id
    AND o.timestamp >= start_ts AND o.timestamp < coalesce(end_ts, 'infinity')
GROUP BY ALL
"""

LOW_STOCK_WARNING_BACKTEST = f"""
WITH thresholds AS (SELECT unnest([2, 5, 10, 20])::BIGINT AS threshold), warned AS (
    SELECT threshold, m.id, min({seconds("m.timestamp", "o.timestamp")}) AS lead_seconds
    FROM {_STOCK_LEVELS} m JOIN thresholds ON quantity_before > threshold AND quantity_after <= threshold
    LEFT JOIN {_FAILED_ORDERS} o ON o.product_id = m.product_id
        AND o.timestamp > m.timestamp AND o.timestamp <= m.timestamp + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT threshold, count(id) AS warnings, count(lead_seconds) AS hits,
    hits / nullif(warnings, 0) AS hit_rate, median(lead_seconds) AS median_lead_seconds
FROM thresholds LEFT JOIN warned USING (threshold) GROUP BY threshold
"""

STREAM_CURRENT_STOCK = f"""
SELECT product_id, quantity_after AS stock, timestamp AS last_movement_ts, message_id,
    quantity_after <= 0 AS sold_out
FROM {accepted_messages("inventory")}
WHERE product_id IS NOT NULL AND quantity_after IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY timestamp DESC, message_id DESC) = 1
"""

STREAM_INVENTORY_MIRROR = f"""
SELECT {INVENTORY_COLUMNS}, change_id AS last_change_id
FROM (
    SELECT change_id, operation_type, document_id AS id, unnest(full_document)
    FROM inventory_changes
    WHERE document_id IS NOT NULL AND (operation_type = 'delete'
        OR operation_type IN ('insert', 'update', 'replace') AND full_document IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY change_id DESC) = 1
)
WHERE operation_type <> 'delete'
"""

STREAM_LOW_STOCK_WARNINGS = """
WITH fresh AS (
    FROM inventory_events
    WHERE product_id IS NOT NULL AND timestamp IS NOT NULL AND quantity_after IS NOT NULL
    QUALIFY coalesce((timestamp, id) > max((timestamp, id)) OVER (
        PARTITION BY product_id ORDER BY landed_ts, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
), warned AS (
    FROM fresh WHERE quantity_after <= 5 OR quantity_after >= 10
    QUALIFY quantity_after <= 5
        AND lag(quantity_after, 1, 10) OVER (PARTITION BY product_id ORDER BY landed_ts, id) >= 10
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY landed_ts, id) AS warning_no,
    id, timestamp, landed_ts, quantity_after
FROM warned
"""
