"""DuckDB SQL reference queries for the admission jobs."""

_REQUEST_QUEUE_CTE = """
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY timestamp, id) AS turn
    FROM (SELECT DISTINCT * FROM order_requests WHERE requested_quantity >= 1)
    LEFT JOIN products USING (product_id)
)"""

ENRICH_REQUESTS = """
SELECT r.*, p.product_id IS NOT NULL AS known_product, product_name, category, price,
    coalesce(opening_stock, 0) AS opening_stock
FROM order_requests r LEFT JOIN products p ON p.product_id = r.product_id
"""

ORDER_ADMISSION = f"""
WITH RECURSIVE {_REQUEST_QUEUE_CTE}, walk(product, step, quantity, stock_after) AS (
    SELECT DISTINCT product_id, 0::BIGINT, 0::BIGINT, coalesce(opening_stock, 0) FROM queue
    UNION ALL
    SELECT product, turn, if(requested_quantity <= stock_after, requested_quantity, 0) AS taken,
        stock_after - taken
    FROM walk JOIN queue ON product_id IS NOT DISTINCT FROM product AND turn = step + 1
)
SELECT id, order_id, product_id, product_name, category, quantity, price, customer_id, channel,
    if(quantity > 0, 'completed', 'failed') AS order_status, timestamp, requested_quantity,
    stock_after
FROM queue JOIN walk ON product_id IS NOT DISTINCT FROM product AND turn = step
"""

STREAM_ORDER_ADMISSION = f"""
SELECT id, product_id, timestamp, requested_quantity, order_status, quantity,
    stock_after + quantity AS quantity_before, stock_after AS quantity_after
FROM ({ORDER_ADMISSION})
"""

LIVE_ORDER_INTAKE = """
WITH RECURSIVE events AS (
    SELECT DISTINCT id, product_id, timestamp, requested_quantity::HUGEINT AS wanted
    FROM order_requests WHERE requested_quantity >= 1
    UNION ALL
    SELECT id, product_id, landed_ts, quantity_before::HUGEINT - quantity_after
    FROM (FROM inventory_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_ts) = 1)
    SEMI JOIN products USING (product_id)
    WHERE movement_type = 'restock' AND quantity_after > quantity_before
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY timestamp, wanted > 0, id) AS turn
    FROM events LEFT JOIN products USING (product_id)
), walk(product, step, quantity, stock) AS (
    SELECT DISTINCT product_id, 0::BIGINT, 0::HUGEINT, coalesce(opening_stock, 0)::HUGEINT
    FROM queue
    UNION ALL
    SELECT product, turn, if(wanted < 0 OR wanted <= stock, wanted, 0) AS taken, stock - taken
    FROM walk JOIN queue ON product_id IS NOT DISTINCT FROM product AND turn = step + 1
)
SELECT id, product_id, timestamp, wanted::BIGINT AS requested_quantity,
    if(quantity > 0, 'completed', 'failed') AS order_status, quantity::BIGINT AS quantity,
    try_cast(stock AS BIGINT) AS stock_after
FROM queue JOIN walk ON product_id IS NOT DISTINCT FROM product AND turn = step
WHERE wanted > 0
"""

# Brute-force search over stock levels, from the sum of the `target` smallest requests to the sum of
# the first `target` requests.
STOCK_FOR_SERVICE_LEVEL = f"""
WITH {_REQUEST_QUEUE_CTE}, histories AS (
    SELECT product_id, opening_stock, count(*) AS requests, (95 * count(*) + 99) // 100 AS target,
        list(requested_quantity ORDER BY turn) AS sizes
    FROM queue WHERE opening_stock IS NOT NULL GROUP BY ALL
), stocks AS (
    SELECT *, unnest(generate_series(
        list_sum(list_sort(sizes)[:target])::BIGINT, list_sum(sizes[:target])::BIGINT
    )) AS stock
    FROM histories
), trials AS (
    SELECT *, list_reduce(
        [[stock, 0]] || [[size, 0] FOR size IN sizes],
        lambda state, next: if(next[1] <= state[1], [state[1] - next[1], state[2] + 1], state)
    )[2] AS completed
    FROM stocks
)
SELECT product_id, requests, min(stock) AS needed_stock,
    arg_min(completed, stock) AS completed_requests, opening_stock,
    greatest(min(stock) - opening_stock, 0) AS shortfall
FROM trials WHERE completed >= target GROUP BY product_id, requests, opening_stock
"""
