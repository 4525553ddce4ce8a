"""DuckDB reference queries for the staging and audit jobs."""

from shelfwatch.plans.shared_sql import (
    EARLIEST_ORDERS,
    LATEST_ORDERS,
    ORDER_COLUMNS,
    accepted_messages,
    parse_timestamp,
    utc_date,
)

_EFFECTIVE_CHANGES = """(
    FROM order_changes
    WHERE document_id IS NOT NULL AND (operation_type = 'delete'
        OR operation_type IN ('insert', 'update', 'replace') AND full_document IS NOT NULL)
)"""

DEDUP_ORDERS = """
SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM order_events
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp NULLS LAST, id, landed_ts) = 1
"""

STREAM_DEDUP_ORDERS = """
SELECT * FROM order_events
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_ts, id) = 1
"""

MERGE_STAGED_ORDERS = f"""
SELECT {ORDER_COLUMNS},
    CASE WHEN message_id IS NULL THEN 'kept'
        WHEN bool_or(message_id IS NULL) OVER (PARTITION BY order_id) THEN 'replaced'
        ELSE 'inserted' END AS action
FROM (
    SELECT {ORDER_COLUMNS}, NULL AS message_id FROM ({DEDUP_ORDERS})
    UNION ALL
    SELECT {ORDER_COLUMNS}, message_id FROM {accepted_messages("orders")}
)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY timestamp NULLS LAST, id NULLS LAST, message_id NULLS FIRST
) = 1
"""

APPLY_ORDER_CHANGES = f"""
WITH deciding AS (
    SELECT change_id, operation_type, document_id AS id, unnest(full_document)
    FROM {_EFFECTIVE_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY change_id DESC) = 1
)
SELECT {ORDER_COLUMNS}, change_id AS last_change_id
FROM (SELECT * REPLACE ({parse_timestamp("timestamp")} AS timestamp) FROM deciding)
WHERE operation_type <> 'delete'
UNION ALL
SELECT {ORDER_COLUMNS}, NULL FROM {LATEST_ORDERS} ANTI JOIN deciding USING (id)
"""

ORDER_VERSION_HISTORY = f"""
SELECT change_id, document_id,
    count(*) FILTER (operation_type <> 'delete') OVER document AS version,
    full_document.order_status, full_document.quantity, full_document.channel,
    wall_time AS valid_from, lead(wall_time) OVER document AS valid_to,
    lead(operation_type) OVER document AS ended_by, ended_by IS NULL AS is_current
FROM {_EFFECTIVE_CHANGES}
WINDOW document AS (PARTITION BY document_id ORDER BY change_id)
QUALIFY operation_type <> 'delete'
"""

ORDER_VALUE_AUDIT = f"""
SELECT * FROM (
    SELECT id, unnest([
        if(order_id IS NULL OR o.product_id IS NULL OR quantity IS NULL OR o.price IS NULL
            OR order_status IS NULL OR timestamp IS NULL, 'null_field', NULL),
        if(order_status NOT IN ('completed', 'failed'), 'unknown_status', NULL),
        if(order_status = 'completed' AND quantity NOT BETWEEN 1 AND 3
            OR order_status = 'failed' AND quantity <> 0, 'bad_quantity', NULL),
        if(o.price <= 0 OR NOT isfinite(o.price), 'bad_price', NULL),
        if(o.product_id IS NOT NULL AND p.product_id IS NULL, 'unknown_product', NULL),
        if(timestamp > landed_ts, 'future_dated', NULL),
        if(p.product_id IS NOT NULL AND (o.product_name IS DISTINCT FROM p.product_name
            OR o.category IS DISTINCT FROM p.category), 'catalogue_mismatch', NULL)
    ]) AS rule, o.product_id
    FROM {LATEST_ORDERS} o LEFT JOIN products p ON p.product_id = o.product_id
)
WHERE rule IS NOT NULL
"""

ORDER_ID_COLLISIONS = f"""
SELECT order_id, count(*) AS documents, count(DISTINCT product_id) AS products,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (order_status = 'failed') AS failed_orders,
    first(id ORDER BY timestamp NULLS LAST, id) AS first_id,
    min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM {EARLIEST_ORDERS} WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1
"""

REDELIVERY_INFLATION = f"""
SELECT {utc_date("timestamp")} AS event_date, count(*) AS row_count,
    count(DISTINCT id) AS documents, count(DISTINCT ({ORDER_COLUMNS})) AS versions,
    row_count - versions AS redelivered,
    count(*) FILTER (order_status = 'failed') AS failed_rows,
    count(DISTINCT id) FILTER (order_status = 'failed') AS failed_documents,
    failed_rows / nullif(failed_documents, 0) AS inflation
FROM order_events GROUP BY event_date
"""
