"""Unoptimized pure-Python reference implementations used to verify Spark results."""

import json
import math
import re
from datetime import datetime
from decimal import Decimal

from shelfwatch.feeds import Feed
from shelfwatch.functions.times import as_utc
from shelfwatch.schemas import DOUBLE, LONG, TEXT

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
)


def validate_payload(payload: bytes, feed: Feed) -> dict | str:
    """Return the parsed row if the payload is valid, otherwise the rejection reason."""
    try:
        text = payload.decode()
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        message = json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except ValueError:
        return "invalid_json"
    if not isinstance(message, dict):
        return "not_an_object"
    if "fullDocument" not in message:
        return "missing_field:fullDocument"
    document = message["fullDocument"]
    if not isinstance(document, dict):
        return "not_an_object"
    if missing_fields := [key for key in feed.document.names if key not in document]:
        return f"missing_field:{missing_fields[0]}"
    row = {}
    for key, field in zip(feed.document.names, feed.row):
        try:
            row[field.name] = _convert(document[key], field.dataType)
        except ValueError:
            return f"bad_type:{key}"
    return row


def admit(stock: int, quantities: list[int]) -> list[int]:
    """Return the quantity allocated to each request in order, or 0 where stock is insufficient."""
    allocations = []
    for quantity in quantities:
        allocations.append(quantity if quantity <= stock else 0)
        stock -= allocations[-1]
    return allocations


def _convert(value, data_type):
    if value is None or (data_type == TEXT and isinstance(value, str)):
        return value
    if data_type in (LONG, DOUBLE):
        if isinstance(value, str) and re.fullmatch(
            r"[+-]?\d+(\.\d+)?", value, re.ASCII
        ):
            value = Decimal(value)
        if isinstance(value, Decimal) and data_type == DOUBLE and math.isfinite(value):
            return float(value)
        if (
            isinstance(value, Decimal)
            and -(2**63) <= value < 2**63
            and value == int(value)
        ):
            return int(value)
    elif isinstance(value, str) and re.fullmatch(_TIMESTAMP_PATTERN, value, re.ASCII):
        return as_utc(datetime.fromisoformat(value))
    raise ValueError(value)
