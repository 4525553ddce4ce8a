"""DuckDB reference queries for the sales and customer jobs."""

from shelfwatch.plans.shared_sql import (
    EARLIEST_ORDERS,
    LATEST_ORDERS,
    floor_to,
    utc_date,
)
from shelfwatch.plans.stock_sql import CURRENT_STOCK

_FOLLOW_UPS = f"""(
    SELECT *, lead(product_id) OVER customer AS next_product,
        (lead(timestamp) OVER customer <= timestamp + INTERVAL 30 MINUTE) IS TRUE AS came_back,
        came_back AND (lead(order_status) OVER customer = 'completed') IS TRUE AS served
    FROM {LATEST_ORDERS}
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW customer AS (PARTITION BY customer_id ORDER BY timestamp, id)
    QUALIFY order_status = 'failed'
)"""
_SWITCHES = f"""
switched AS MATERIALIZED (
    SELECT product_id, next_product AS substitute_id, customer_id
    FROM {_FOLLOW_UPS} WHERE served AND next_product <> product_id
)"""

FAST_SELLERS = f"""
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY units DESC, product_id) AS position,
    product_id, product_name, units, previous_units, units / nullif(previous_units, 0) AS growth
FROM products JOIN (
    SELECT product_id,
        sum(if({utc_date("timestamp")} = '2025-03-16', quantity, 0))::BIGINT AS units,
        sum(if({utc_date("timestamp")} = '2025-03-15', quantity, 0))::BIGINT AS previous_units
    FROM {LATEST_ORDERS} WHERE order_status = 'completed' AND quantity > 0 GROUP BY ALL
) USING (product_id)
WHERE units > 0 QUALIFY position <= 10
"""

STREAM_SALES_VELOCITY = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, product_id,
    count(*) AS order_count, sum(quantity)::BIGINT AS units
FROM (
    SELECT *, {floor_to("timestamp", 15)} - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (
        SELECT DISTINCT id, product_id, quantity, timestamp FROM order_events
        WHERE order_status = 'completed' AND quantity > 0
            AND product_id IS NOT NULL AND timestamp IS NOT NULL
    )
)
GROUP BY ALL
"""

DEMAND_SPIKES = f"""
WITH hourly AS (
    SELECT product_id, {floor_to("timestamp", 60)} AS hour_start, count(*) AS order_count
    FROM {EARLIEST_ORDERS} WHERE product_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
)
SELECT h.*, coalesce(sum(past.order_count), 0)::BIGINT AS baseline_orders,
    72 * h.order_count / nullif(baseline_orders, 0) AS lift
FROM hourly h LEFT JOIN hourly past ON past.product_id = h.product_id
    AND past.hour_start >= h.hour_start - INTERVAL 72 HOUR AND past.hour_start < h.hour_start
WHERE h.order_count >= 5
GROUP BY h.product_id, h.hour_start, h.order_count
HAVING 72 * h.order_count >= 10 * baseline_orders
"""

LOST_REVENUE = f"""
SELECT product_id, count(*) FILTER (failed) AS failed_orders,
    coalesce(avg(quantity) FILTER (sold), 1) AS typical_quantity,
    coalesce(sum(quantity * price) FILTER (sold AND priced), 0) AS revenue,
    typical_quantity * coalesce(sum(price) FILTER (failed AND priced), 0) AS lost_revenue,
    lost_revenue / nullif(lost_revenue + revenue, 0) AS lost_share
FROM (
    SELECT *, order_status = 'failed' AS failed,
        order_status = 'completed' AND quantity > 0 AS sold,
        price > 0 AND isfinite(price) AS priced
    FROM {LATEST_ORDERS} WHERE product_id IS NOT NULL
)
GROUP BY product_id HAVING failed_orders > 0
"""

FAILURE_RATE_CUBE = f"""
SELECT grouping(event_date, category, channel) AS level, event_date, category, channel,
    count(*) AS order_count, count(*) FILTER (order_status = 'failed') AS failed_orders,
    failed_orders / order_count AS failure_rate,
    count(DISTINCT customer_id) FILTER (order_status = 'failed') AS affected_customers
FROM (SELECT *, {utc_date("timestamp")} AS event_date FROM {LATEST_ORDERS})
WHERE order_status IN ('completed', 'failed')
GROUP BY CUBE (event_date, category, channel) HAVING order_count > 0
"""

CUSTOMER_REACTION = f"""
SELECT product_id, count(*) AS failed_orders,
    count(*) FILTER (served AND next_product = product_id) AS recovered,
    count(*) FILTER (served AND next_product <> product_id) AS switched,
    count(*) FILTER (came_back AND NOT served) AS unserved,
    count(*) FILTER (NOT came_back) AS abandoned
FROM {_FOLLOW_UPS} GROUP BY ALL
"""

SUBSTITUTE_PAIRS = f"""
WITH {_SWITCHES}
SELECT product_id, substitute_id,
    row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, substitute_id) AS position,
    count(*) AS switches, count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share,
    count(DISTINCT customer_id) AS customers
FROM switched GROUP BY product_id, substitute_id QUALIFY position <= 3
"""

SUBSTITUTE_GROUPS = f"""
WITH RECURSIVE {_SWITCHES}, links(a, b) AS (
    SELECT product_id, substitute_id FROM switched
    UNION SELECT substitute_id, product_id FROM switched
), reach(product_id, origin) AS (
    SELECT a, a FROM links
    UNION SELECT b, origin FROM reach JOIN links ON a = product_id AND origin < b
), members AS (
    SELECT product_id, min(origin) AS group_id FROM reach GROUP BY ALL
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, group_switches
FROM members JOIN (
    SELECT group_id, count(*) AS group_switches FROM switched JOIN members USING (product_id)
    GROUP BY ALL
) USING (group_id)
"""

NEAREST_STOCKED_SUBSTITUTE = f"""
WITH RECURSIVE {_SWITCHES}, levels AS ({CURRENT_STOCK}),
found(product_id, substitute_id, hops, substitute_stock) USING KEY (product_id) AS (
    SELECT product_id, product_id, 0::BIGINT, stock FROM levels WHERE stock > 0
    UNION ALL (
        SELECT DISTINCT ON (s.product_id) s.product_id, f.substitute_id, hops + 1, substitute_stock
        FROM switched s JOIN found f ON f.product_id = s.substitute_id
        WHERE s.product_id NOT IN (SELECT product_id FROM recurring.found)
        ORDER BY substitute_stock DESC, f.substitute_id
    )
)
SELECT product_id, substitute_id, hops, substitute_stock
FROM levels LEFT JOIN found USING (product_id) WHERE sold_out
"""

REFRESH_SALES_REPORT = f"""
SELECT {utc_date("timestamp")} AS event_date, product_id,
    count(*) FILTER (order_status = 'completed') AS completed_orders,
    count(*) FILTER (order_status = 'failed') AS failed_orders,
    try_cast(coalesce(sum(sold), 0) AS BIGINT) AS units,
    coalesce(sum(sold * price) FILTER (isfinite(price) AND price > 0), 0) AS revenue
FROM (
    SELECT *, CASE WHEN order_status = 'completed' AND quantity > 0 THEN quantity END AS sold
    FROM {LATEST_ORDERS} WHERE order_status IN ('completed', 'failed')
)
GROUP BY ALL
"""
