"""DuckDB reference queries for the reconciliation jobs."""

from shelfwatch.plans.shared_sql import (
    LATEST_MOVEMENTS,
    LATEST_ORDERS,
    seconds,
    utc_date,
)

LEDGER_BREAKS = f"""
SELECT id, product_id, timestamp, quantity_before, lag(id) OVER product AS previous_id,
    lag(quantity_after) OVER product AS previous_after,
    quantity_before - previous_after AS difference
FROM {LATEST_MOVEMENTS}
WHERE product_id IS NOT NULL AND timestamp IS NOT NULL
    AND quantity_before IS NOT NULL AND quantity_after IS NOT NULL
WINDOW product AS (PARTITION BY product_id ORDER BY timestamp, id)
QUALIFY difference <> 0
"""

SALES_STOCK_RECONCILIATION = f"""
WITH sold AS (
    SELECT product_id, {utc_date("timestamp")} AS event_date, count(*) AS n, sum(quantity) AS units
    FROM {LATEST_ORDERS} WHERE order_status = 'completed' GROUP BY ALL
), taken AS (
    SELECT product_id, {utc_date("timestamp")} AS event_date, count(*) AS n,
        sum(quantity_before - quantity_after) AS units
    FROM {LATEST_MOVEMENTS} WHERE movement_type = 'reduction' GROUP BY ALL
)
SELECT coalesce(s.product_id, t.product_id) AS product_id,
    coalesce(s.event_date, t.event_date) AS event_date,
    coalesce(s.n, 0) AS completed_orders, coalesce(t.n, 0) AS reductions,
    coalesce(s.units, 0)::BIGINT AS units_sold, coalesce(t.units, 0)::BIGINT AS units_reduced,
    units_sold - units_reduced AS difference,
    difference = 0 AND completed_orders = reductions AS balanced
FROM sold s FULL JOIN taken t ON s.product_id IS NOT DISTINCT FROM t.product_id
    AND s.event_date IS NOT DISTINCT FROM t.event_date
"""

MATCH_MOVEMENTS_TO_ORDERS = f"""
SELECT m.id AS movement_id, m.product_id, quantity_before - quantity_after AS units,
    count(o.id) AS candidates, last(o.id ORDER BY o.timestamp, o.id) AS matched_id,
    min({seconds("o.timestamp", "m.timestamp")}) AS lag_seconds
FROM {LATEST_MOVEMENTS} m LEFT JOIN (FROM {LATEST_ORDERS} WHERE order_status = 'completed') o
    ON o.product_id = m.product_id AND quantity = quantity_before - quantity_after
    AND o.timestamp BETWEEN m.timestamp - INTERVAL 2 SECOND AND m.timestamp
WHERE movement_type = 'reduction'
GROUP BY ALL
"""

STREAM_UNMATCHED_ORDERS = """
SELECT DISTINCT id, product_id, quantity, timestamp FROM order_events o
WHERE order_status = 'completed'
    AND product_id IS NOT NULL AND quantity IS NOT NULL AND timestamp IS NOT NULL
    AND NOT EXISTS (
        FROM inventory_events m
        WHERE movement_type = 'reduction' AND m.product_id = o.product_id
            AND quantity_before - quantity_after = o.quantity
            AND m.timestamp BETWEEN o.timestamp AND o.timestamp + INTERVAL 2 SECOND
    )
"""
