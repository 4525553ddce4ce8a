"""Shared SQL fragments for the ``*_sql`` modules.

Those modules define each job's expected output as a DuckDB reference query, written for clarity
rather than scale. Each query constant is named after its job, and the tests compare their results.
"""

AS_OF = "TIMESTAMPTZ '2025-03-17 00:00:00+00'"

ORDER_FIELDS = {
    "_id": "text",
    "order_id": "text",
    "product_id": "text",
    "product_name": "text",
    "category": "text",
    "quantity": "whole",
    "price": "number",
    "customer_id": "text",
    "channel": "text",
    "order_status": "text",
    "timestamp": "time",
}
INVENTORY_FIELDS = {
    "_id": "text",
    "inventory_id": "text",
    "product_id": "text",
    "product_name": "text",
    "category": "text",
    "quantity_before": "whole",
    "quantity_after": "whole",
    "movement_type": "text",
    "timestamp": "time",
}
FIELDS = {"orders": ORDER_FIELDS, "inventory": INVENTORY_FIELDS}
ORDER_COLUMNS = ", ".join(key.lstrip("_") for key in ORDER_FIELDS)
INVENTORY_COLUMNS = ", ".join(key.lstrip("_") for key in INVENTORY_FIELDS)

_VERSION_TEMPLATE = (
    "(FROM {} QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_ts {}) = 1)"
)
EARLIEST_ORDERS = _VERSION_TEMPLATE.format("order_events", "ASC")
LATEST_ORDERS = _VERSION_TEMPLATE.format("order_events", "DESC")
LATEST_MOVEMENTS = _VERSION_TEMPLATE.format("inventory_events", "DESC")


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def floor_to(ts: str, minutes: int) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTE, {ts}, 'UTC')"


def ceil_to(ts: str, minutes: int) -> str:
    return floor_to(
        f"{ts} + INTERVAL {minutes} MINUTE - INTERVAL 1 MICROSECOND", minutes
    )


def utc_date(ts: str) -> str:
    return f"timezone('UTC', {ts})::DATE"


def parse_timestamp(text: str) -> str:
    datetime_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    offset_pattern = r"([+-])([01]\d|2[0-3]):([0-5]\d)"

    def extract_offset_group(index: int) -> str:
        return f"regexp_extract({text}, '{offset_pattern}$', {index})"

    return f"""
        CASE WHEN regexp_full_match({text}, '{datetime_pattern}(Z|{offset_pattern})?') AND {text} NOT LIKE '0000%' THEN
            timezone('UTC', try_cast(regexp_extract({text}, '{datetime_pattern}') AS TIMESTAMP) - to_minutes(
                coalesce(try_cast({extract_offset_group(1)} || {extract_offset_group(2)} AS INT) * 60
                    + try_cast({extract_offset_group(1)} || {extract_offset_group(3)} AS INT), 0)))
        END"""


def parsed(messages: str) -> str:
    """Build SQL that parses messages into ``text``, ``body`` (strict JSON only) and ``fields``."""
    return rf"""(
        WITH texts AS MATERIALIZED (
            SELECT row_number() OVER () AS n, * EXCLUDE (value),
                hex(value) AS hex_text, try(decode(value)) AS text
            FROM {messages}
        ), bodies AS MATERIALIZED (
            SELECT *, CASE WHEN json_valid(text) AND NOT regexp_matches(
                regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}}\]]'
            ) THEN text END AS body
            FROM texts
        ), documents AS MATERIALIZED (
            SELECT n, arg_max(e.type, e.id) AS document_type, arg_max(e.value, e.id) AS document
            FROM bodies, json_each(body) e WHERE e.key = 'fullDocument' GROUP BY n
        ), entries AS (
            SELECT n, e.key, arg_max({{kind: e.type, text: e.value ->> '$'}}, e.id) AS entry
            FROM documents, json_each(document) e WHERE document_type = 'OBJECT' GROUP BY ALL
        )
        SELECT * FROM bodies LEFT JOIN documents USING (n) LEFT JOIN (
            SELECT n, map_from_entries(list((key, entry))) AS fields FROM entries GROUP BY n
        ) USING (n)
    )"""


def judged(feed: str, messages: str | None = None, id_stands_in: bool = False) -> str:
    """Build SQL that validates a feed's messages, adding typed columns and ``failure_reason``."""
    messages = messages or f"(FROM feed_messages WHERE topic = '{feed}-events')"
    entries = {key: f"fields['{key}']" for key in FIELDS[feed]}
    if id_stands_in:
        entries["_id"] = "(coalesce(fields['_id'], fields['id']))"
    cast_exprs = {
        key: _read(entries[key], field_type) for key, field_type in FIELDS[feed].items()
    }
    missing_field_cases = [
        f"WHEN {entries[key]} IS NULL THEN 'missing_field:{key}'" for key in entries
    ]
    bad_type_cases = [
        f"WHEN {entries[key]}.kind <> 'NULL' AND {cast_exprs[key]} IS NULL THEN 'bad_type:{key}'"
        for key in entries
    ]
    columns = [f"{cast_exprs[key]} AS {key.lstrip('_')}" for key in cast_exprs]
    return f"""(
        SELECT *, {", ".join(columns)},
            CASE
                WHEN text IS NULL THEN 'invalid_utf8'
                WHEN body IS NULL THEN 'invalid_json'
                WHEN json_type(body) <> 'OBJECT' THEN 'not_an_object'
                WHEN document_type IS NULL THEN 'missing_field:fullDocument'
                WHEN document_type <> 'OBJECT' THEN 'not_an_object'
                {" ".join(missing_field_cases + bad_type_cases)}
            END AS failure_reason
        FROM {parsed(messages)}
    )"""


def accepted_messages(feed: str) -> str:
    return f"(FROM {judged(feed)} WHERE failure_reason IS NULL)"


def _read(entry: str, target_type: str) -> str:
    json_type, text = f"{entry}.kind", f"{entry}.text"
    return {
        "text": f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END",
        "whole": rf"""CASE WHEN regexp_full_match({text}, '[+-]?\d+(\.0+)?')
            THEN try_cast(split_part({text}, '.', 1) AS BIGINT) END""",
        "number": rf"""CASE WHEN isfinite(try_cast({text} AS DOUBLE))
            AND ({json_type} = 'DOUBLE' OR regexp_full_match({text}, '[+-]?\d+(\.\d+)?'))
            THEN try_cast({text} AS DOUBLE) END""",
        "time": parse_timestamp(text),
    }[target_type]
