"""DuckDB reference queries for the dead-letter jobs."""

from shelfwatch.plans.shared_sql import FIELDS, floor_to, judged, parsed

DEAD_LETTER_TRIAGE = f"""
WITH letters AS (
    SELECT *, {floor_to("timestamp", 60)} AS hour_start,
        count(*) OVER (PARTITION BY feed, source, failure_reason, hour_start) AS hour_rows,
        count(*) OVER (PARTITION BY feed) AS feed_rows
    FROM failed_events
)
SELECT feed, source, failure_reason, count(*) AS dead_letters,
    count(DISTINCT message_id) AS messages, count(*) / max(feed_rows) AS share,
    min(timestamp) AS first_ts, max(timestamp) AS last_ts,
    first(hour_start ORDER BY hour_rows DESC, hour_start) AS peak_hour, max(hour_rows) AS peak_rows,
    first(raw_message ORDER BY timestamp DESC, message_id, raw_message) AS example
FROM letters GROUP BY ALL
"""

_DEAD_LETTERS_TEMPLATE = """(
    SELECT DISTINCT feed, message_id, encode(raw_message) AS value
    FROM failed_events WHERE feed = '{}' AND failure_reason <> 'invalid_utf8'
)"""

DEAD_LETTER_REPLAY = " UNION ALL ".join(f"""
    SELECT feed, message_id, failure_reason IS NULL AS recovered, failure_reason,
        if(recovered, id, NULL) AS id, if(recovered, product_id, NULL) AS product_id,
        if(recovered, timestamp, NULL) AS timestamp
    FROM {judged(feed, _DEAD_LETTERS_TEMPLATE.format(feed), id_stands_in=True)}
    """ for feed in FIELDS)

INGEST_FAILURE_RATE = f"""
SELECT feed, {floor_to("timestamp", 60)} AS hour_start,
    count(*) FILTER (source IS NULL) AS landed_rows,
    count(*) FILTER (source = 'parse') AS parse_failures,
    count(*) FILTER (source <> 'parse' AND source NOT LIKE 'sink.%') AS extract_failures,
    count(*) FILTER (source LIKE 'sink.%') AS insert_failures,
    count(source) / count(*) AS failure_rate
FROM (
    SELECT feed, timestamp, source FROM failed_events
    UNION ALL SELECT 'orders', landed_ts, NULL FROM order_events
    UNION ALL SELECT 'inventory', landed_ts, NULL FROM inventory_events
)
GROUP BY ALL
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH taken AS (
    SELECT topic, publish_ts, fields, count(*) OVER (PARTITION BY topic) AS topic_messages
    FROM {parsed("(SELECT DISTINCT * FROM feed_messages)")} WHERE document_type = 'OBJECT'
)
SELECT topic, entry.key AS field,
    CASE WHEN entry.value.kind = 'VARCHAR' THEN 'string'
        WHEN entry.value.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.value.kind) END AS json_type,
    count(*) AS messages, count(*) / max(topic_messages) AS share,
    min(publish_ts) AS first_seen, max(publish_ts) AS last_seen
FROM (SELECT *, unnest(map_entries(fields)) AS entry FROM taken)
GROUP BY ALL
"""
