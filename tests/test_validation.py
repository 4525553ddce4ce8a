"""Tests for the three validation layers. All payloads, valid or corrupted, are synthetic."""

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, current_timestamp, lit

from shelfwatch.feeds import INVENTORY, ORDERS
from shelfwatch.functions.payloads import replace_lone_surrogates
from shelfwatch.operators.dead_letters import detect_schema_drift
from shelfwatch.operators.validation import (
    get_accepted_rows,
    dead_letters,
    validate_messages,
)
from shelfwatch.sources.inputs import read_table
from tests import plain
from tests.support import (
    at,
    collect_dicts,
    create_df,
    get_physical_plan,
    collect_tuples,
)

ORDER = {
    "_id": '"a1"',
    "order_id": '"ORD-00000001"',
    "product_id": '"P1"',
    "product_name": '"red widget"',
    "category": '"Tools"',
    "quantity": "2",
    "price": "9.5",
    "customer_id": '"C1"',
    "channel": '"web"',
    "order_status": '"completed"',
    "timestamp": '"2025-03-17T00:00:00"',
}


def order(**overrides: str | None) -> bytes:
    """Build an order message, overriding or adding fields as JSON literals. None omits a field."""
    fields = ", ".join(
        f'"{key}": {text}' for key, text in (ORDER | overrides).items() if text
    )
    return f'{{"operationType": "insert", "fullDocument": {{{fields}}}}}'.encode()


REJECTED_CASES = [
    (b"\xff" + order(), "invalid_utf8"),
    (order(channel='"?"').replace(b"?", b"\xed\xa0\x80"), "invalid_utf8"),
    (order(channel='"?"').replace(b"?", b"\xc0\xaf"), "invalid_utf8"),
    (b"", "invalid_json"),
    (b"  ", "invalid_json"),
    (order()[:-1], "invalid_json"),
    (order() + b" x", "invalid_json"),
    (order() + b"]", "invalid_json"),
    (order() + b',"x"]', "invalid_json"),
    (order() + b",1", "invalid_json"),
    (order() + order(), "invalid_json"),
    (order().replace(b'"', b"'"), "invalid_json"),
    (b"\xef\xbb\xbf" + order(), "invalid_json"),
    (order(price="NaN"), "invalid_json"),
    (order(note="-Infinity"), "invalid_json"),
    (order(quantity="02"), "invalid_json"),
    (order(note="[1,]"), "invalid_json"),
    (order(note='"a\nb"'), "invalid_json"),
    (b"42", "not_an_object"),
    (b"null", "not_an_object"),
    (b"[" + order() + b"]", "not_an_object"),
    (b'{"fullDocument": null}', "not_an_object"),
    (b'{"fullDocument": "{}"}', "not_an_object"),
    (order()[:-1] + b', "fullDocument": 1}', "not_an_object"),
    (b'{"operationType": "delete"}', "missing_field:fullDocument"),
    (order().replace(b"fullDocument", b"fulldocument"), "missing_field:fullDocument"),
    (b'{"fullDocument": {}}', "missing_field:_id"),
    (order(_id=None, id='"a1"'), "missing_field:_id"),
    (order(channel=None, price=None), "missing_field:price"),
    (order(quantity=None, Quantity="2"), "missing_field:quantity"),
    (order(_id="1", timestamp=None), "missing_field:timestamp"),
    (order(_id='{"$oid": "a1"}'), "bad_type:_id"),
    (order(category='{"a":' * 900 + "1" + "}" * 900), "bad_type:category"),
    (order(category='{"\\ud800": 1, "\\ud801": 2}'), "bad_type:category"),
    (order(category="-1", channel="[]"), "bad_type:category"),
    *[
        (order(channel=text), "bad_type:channel")
        for text in ("true", "false", "0.5", "1e400")
    ],
    *[
        (order(quantity=text), "bad_type:quantity")
        for text in ("1e-400", "1e400", "9223372036854775808e0", "3." + "0" * 60 + "1")
    ],
    (order(category="7", price="true"), "bad_type:category"),
    *[
        (order(quantity=text), "bad_type:quantity")
        for text in (
            "2.5",
            "true",
            '"two"',
            '""',
            '" 2"',
            '"2\\n"',
            '"2e0"',
            '"٢"',
            "[2]",
            "1e19",
        )
    ],
    (order(quantity=str(2**63)), "bad_type:quantity"),
    (order(quantity="25e-1"), "bad_type:quantity"),
    *[
        (order(price=text), "bad_type:price")
        for text in (
            '"NaN"',
            '"Infinity"',
            "1e400",
            '"1e2"',
            '"9.5d"',
            '"9,5"',
            "false",
            "{}",
        )
    ],
    *[
        (order(timestamp=json.dumps(text)), "bad_type:timestamp")
        for text in (
            "soon",
            "2026",
            "10:30:00",
            "2025-03-17",
            "2025-03-17 00:00:00",
            "2025-02-29T00:00:00",
            "2025-03-17T24:00:00",
            "2025-03-17T23:59:60",
            "0000-01-01T00:00:00",
            "2025-03-17T00:00:00.1234567",
            "2025-03-17T00:00:00+0100",
            "2025-03-17T00:00:00+24:00",
            "2025-03-17T00:00:00Z\n",
            1742169600,
        )
    ],
]

ACCEPTED_CASES = [
    (order(), "timestamp", at()),
    (b"\n " + order() + b"\r\n", "id", "a1"),
    (order(note=json.dumps("long " * 20_000)), "id", "a1"),
    (order().replace(b"insert", b"delete"), "id", "a1"),
    (order(_id="null"), "id", None),
    (order(timestamp="null"), "timestamp", None),
    *[
        (order(channel=json.dumps(text)), "channel", text)
        for text in ("null", "", "true", "-1", "[1]", '{"a":1}', "{")
    ],
    (order(channel='" \\u00e9\\ud83c\\udf38\\n"'), "channel", " é🌸\n"),
    (order().replace(b'"channel"', b'"\\u0063hannel"'), "channel", "web"),
    (order(quantity='"x", "quantity": 3'), "quantity", 3),
    (order(quantity="-4"), "quantity", -4),
    (order(quantity="2.0"), "quantity", 2),
    (order(quantity="1.5e10"), "quantity", 15 * 10**9),
    (order(quantity='"-2.0"'), "quantity", -2),
    (order(quantity=f"{2**63 - 1}.0"), "quantity", 2**63 - 1),
    (order(quantity=str(-(2**63))), "quantity", -(2**63)),
    (order(price='"19.99"'), "price", 19.99),
    (order(price="7"), "price", 7.0),
    (order(price="1e-7"), "price", 1e-7),
    (order(quantity="9007199254740993e0"), "quantity", 2**53 + 1),
    (
        order(quantity="-9.223372036854775808E+18", channel=r'"7 \" -1"'),
        "quantity",
        -(2**63),
    ),
    (order(quantity="1200e-2"), "quantity", 12),
    (order(quantity="0.0e999"), "quantity", 0),
    (order(quantity="3." + "0" * 60), "quantity", 3),
    (order(timestamp='"2025-03-17T00:00:00.25Z"'), "timestamp", at(0.25)),
    (order(timestamp='"2025-03-17T05:30:00+05:30"'), "timestamp", at()),
    (order(timestamp='"2025-03-16T00:01:00-23:59"'), "timestamp", at()),
]


def messages(spark, payloads):
    rows = [{"message_id": n, "value": payload} for n, payload in enumerate(payloads)]
    return create_df(spark, "feed_messages", rows)


def collect_validation_results(
    spark, payloads, feed=ORDERS, **options
) -> list[dict | str]:
    rows = collect_dicts(validate_messages(messages(spark, payloads), feed, **options))
    return [
        row["failure_reason"] or {name: row[name] for name in feed.row.names}
        for row in sorted(rows, key=lambda row: row["message_id"])
    ]


@pytest.fixture(scope="module")
def outcome_of(spark):
    payloads = [case[0] for case in REJECTED_CASES + ACCEPTED_CASES]
    return dict(zip(payloads, collect_validation_results(spark, payloads)))


@pytest.mark.parametrize(
    "payload, reason", REJECTED_CASES, ids=range(len(REJECTED_CASES))
)
def test_failure_reason_is_first_violated_rule(outcome_of, payload, reason):
    assert outcome_of[payload] == reason == plain.validate_payload(payload, ORDERS)


@pytest.mark.parametrize(
    "payload, column, value", ACCEPTED_CASES, ids=range(len(ACCEPTED_CASES))
)
def test_valid_edge_case_messages_are_accepted(outcome_of, payload, column, value):
    assert outcome_of[payload] == plain.validate_payload(payload, ORDERS)
    assert outcome_of[payload][column] == value


@st.composite
def damaged_orders(draw) -> bytes:
    payload = order()
    start = draw(st.integers(0, len(payload)))
    json_fragments = st.text('{}[]",:\\ 019.eE+-Ztnu', max_size=3).map(str.encode)
    replacement = draw(json_fragments | st.binary(max_size=2))
    return payload[:start] + replacement + payload[start + draw(st.integers(0, 3)) :]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(damaged_orders(), min_size=200, max_size=200))
def test_validation_matches_strict_parser_on_fuzzed_payloads(spark, payloads):
    assert collect_validation_results(spark, payloads) == [
        plain.validate_payload(payload, ORDERS) for payload in payloads
    ]


def test_each_feed_has_its_own_required_fields(spark):
    assert collect_validation_results(spark, [order()], INVENTORY) == [
        "missing_field:inventory_id"
    ]


def test_fallback_field_is_used_only_when_required_field_is_absent(spark):
    payloads = [order(_id=None, id='"b"'), order(id='"b"'), order(_id="null", id='"b"')]
    assert [
        row["id"]
        for row in collect_validation_results(spark, payloads, stand_ins={"_id": "id"})
    ] == [
        "b",
        "a1",
        None,
    ]


def test_dead_letters_record_validation_layer_and_raw_payload(spark):
    bad_type_payload = order(price="true")
    validated = validate_messages(
        messages(spark, [b"\xff{", b"", b"[1]", bad_type_payload, order()]), ORDERS
    )
    dead_letter_df = dead_letters(validated, ORDERS, current_timestamp())
    assert collect_tuples(
        dead_letter_df, "message_id", "feed", "source", "raw_message"
    ) == [
        (0, "orders", "parse", "FF7B"),
        (1, "orders", "parse", ""),
        (2, "orders", "orders", "[1]"),
        (3, "orders", "sink.orders", bad_type_payload.decode()),
    ]


def test_message_is_parsed_once_in_jvm_without_shuffle(spark, shop_dir):
    validated = validate_messages(read_table(spark, shop_dir, "feed_messages"), ORDERS)
    plan = get_physical_plan(
        get_accepted_rows(validated, col("publish_ts")).filter("quantity > 1")
    )
    # The second parseJson call receives null unless the quantity was written as a double.
    assert plan.count("parseJson") == 2
    assert re.search(
        r"parseJson\(concat\(\[, regexp_replace\(CASE WHEN .{,30}DOUBLE", plan
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_only_unpaired_surrogate_escapes_are_replaced(spark):
    high = r"\ud83c"
    low = r"\uDF38"
    replacement = "\N{REPLACEMENT CHARACTER}"
    text = lit(f'"{high} {high}{low} \\{high} {low}{low}"')
    repaired = spark.range(1).select(replace_lone_surrogates(text)).first()[0]
    assert json.loads(repaired) == f"{replacement} 🌸 {high} {replacement}{replacement}"


def test_schema_drift_reports_json_type_of_edge_case_values(spark):
    fields = {
        "deep": ('{"a":' * 900 + "1" + "}" * 900, "object"),
        "halves": (r'[{"\ud800": 1, "\ud801": 2}]', "array"),
        "huge": ("1e400", "number"),
        "lookalike": ('"{}"', "string"),
        "twice": ('1, "twice": true', "boolean"),
        "unset": ("null", "null"),
    }
    payload = order(**{key: literal for key, (literal, _) in fields.items()})
    drift = detect_schema_drift(
        messages(spark, [payload]).withColumn("topic", lit(ORDERS.topic))
    )
    detected_types = dict(collect_tuples(drift, "field", "json_type"))
    assert [detected_types[key] for key in fields] == [
        json_type for _, json_type in fields.values()
    ]
