"""Strict parsing of untrusted JSON. Invalid input yields null instead of raising an error.

Payloads are parsed as variants because, unlike ``from_json``, a variant distinguishes a missing key
(SQL null) from a JSON null and preserves each value's JSON type.

``schema_of_variant`` infers a container's full schema, so deep nesting causes a stack overflow that
crashes the executor. Its argument is therefore always set to null for containers. Wrapping the call
in a condition is not enough, because Spark may hoist it out of the branch.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    repeat,
    schema_of_variant,
    struct,
    substring,
    substring_index,
    timestamp_micros,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    unix_micros,
    when,
)

from shelfwatch.functions.terms import is_finite
from shelfwatch.functions.times import MINUTE, to_micros

_DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+(\.0+)?\z"
_NUMBER_PARTS_PATTERN = r"\A(-?)(\d+)\.?(\d*)[eE]?([+-]?\d*)\z"
# Captures the text before the next unquoted number (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][-+.\deE]*+)'
_LONG_DIGITS = 19
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"

# Possible first characters of a non-string value. "I" covers doubles that overflow to "Infinity".
_NON_STRING_START_CHARS = "{[tf-0123456789I"
_CONTAINER_TYPES = ("struct<>", "array<string>")
_SCALAR_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}

# Patterns for JSON-escaped high, low and unpaired surrogates.
_HIGH = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE_PATTERN = (
    rf"(?=\\)(?<!\\)((?:\\\\)*+)(?:{_HIGH}(?!{_LOW})|(?<!{_HIGH}){_LOW})"
)

# Spark's parser ignores trailing content after the first value. To detect it, the payload is
# wrapped in an array and followed by a sentinel that producers cannot guess. If the sentinel is
# parsed as the second element, the payload was exactly one value.
_END_SENTINEL = uuid4().hex


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def replace_lone_surrogates(text: Column) -> Column:
    """Replace unpaired surrogate escapes so that objects can be safely extracted as variants.

    Spark maps all unpaired surrogates to the same character after parsing. If that creates
    duplicate keys in an object, copying the object raises an error.
    """
    sanitized = regexp_replace(
        text, _LONE_SURROGATE_PATTERN, "$1\N{REPLACEMENT CHARACTER}"
    )
    return when(text.contains(r"\ud") | text.contains(r"\uD"), sanitized).otherwise(
        text
    )


def parse_payload(text: Column) -> Column:
    """Parse a payload once, for use with ``is_json`` and ``get_payload_field``."""
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def is_json(parsed: Column) -> Column:
    """Check that the payload was exactly one valid JSON value with no trailing content."""
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def get_payload_field(parsed: Column, path: str, data_type: str) -> Column:
    """Extract the value at ``path`` (empty for the whole payload), or null if the cast fails."""
    return when(is_json(parsed), try_variant_get(parsed, f"$[0]{path}", data_type))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    is_object, is_array = (
        value.try_cast(data_type).isNotNull() for data_type in _CONTAINER_TYPES
    )
    scalar_type = schema_of_variant(when(~is_object & ~is_array, value))
    type_names = map_from_arrays(
        lit(list(_SCALAR_TYPES)), lit(list(_SCALAR_TYPES.values()))
    )
    return coalesce(
        type_names[scalar_type],
        when(is_object, "object").when(is_array, "array").otherwise("number"),
    )


def extract_typed_value(parsed: Column, path: str, text: Column) -> Column:
    """Return a ``(kind, text)`` struct for the value at ``path``, shared by the converters below.

    Most values are identifiable as strings from their first character, avoiding a second lookup.
    """

    def extract_as(data_type: str) -> Column:
        return try_variant_get(parsed, f"$[0]{path}", data_type)

    first_char = substring(text, 1, 1)
    starts_with_bracket = coalesce(first_char.isin("{", "["), lit(False))
    is_object, is_array = (
        extract_as(data_type).isNotNull() for data_type in _CONTAINER_TYPES
    )
    value_type = (
        when(~lit(_NON_STRING_START_CHARS).contains(first_char), "STRING")
        .when(
            starts_with_bracket,
            when(is_object | is_array, "CONTAINER").otherwise("STRING"),
        )
        .otherwise(schema_of_variant(when(~starts_with_bracket, extract_as("variant"))))
    )
    return struct(value_type.alias("kind"), text.alias("text"))


def with_exact_number(value: Column, payload: Column, paths: Sequence[str]) -> Column:
    """If ``value`` is a double, restore its original text from the first match in ``paths``.

    Doubles underflow ``1e-400`` to 0 and lose precision beyond 2^53, so in this rare case the
    payload is reparsed with its numbers quoted.
    """
    is_double = value["kind"] == "DOUBLE"
    parsed = parse_payload(
        regexp_replace(when(is_double, payload), _NEXT_NUMBER_PATTERN, '$1"$2"')
    )
    original_texts = [
        try_variant_get(parsed, f"$[0]{path}", "string") for path in paths
    ]
    return value.withField("text", coalesce(*original_texts, value["text"]))


def is_absent(value: Column) -> Column:
    return value["kind"].isNull()


def is_json_null(value: Column) -> Column:
    return value["kind"] == "VOID"


def as_text(value: Column) -> Column:
    """Return a JSON string unchanged, or null for any other type."""
    return when(value["kind"] == "STRING", value["text"])


def as_whole_number(value: Column) -> Column:
    """Convert an integral JSON number (``2``, ``2.0``, ``2e0``) or plain decimal string to long."""
    text = value["text"]
    return (
        when(value["kind"] == "BIGINT", text.try_cast("long"))
        .when(
            value["kind"] == "DOUBLE",
            _parse_exact_long(when(value["kind"] == "DOUBLE", text)),
        )
        .when(
            text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("long")
        )
    )


def _parse_exact_long(number_text: Column) -> Column:
    """Parse a JSON number without precision loss, or return null if it is not a 64-bit integer."""
    sign, integer_part, fraction_part, exponent_part = (
        regexp_extract(number_text, _NUMBER_PARTS_PATTERN, n) for n in range(1, 5)
    )
    digits = concat(integer_part, fraction_part)
    trimmed_digits = regexp_replace(digits, r"(?<!0)0++\z", "")
    exponent = (
        when(exponent_part == "", 0)
        .otherwise(exponent_part.try_cast("int"))
        .cast("long")
    )
    num_zeros = exponent + length(integer_part) - length(trimmed_digits)
    padding = repeat(
        lit("0"), when(num_zeros.between(0, _LONG_DIGITS), num_zeros).cast("int")
    )
    return when(trimmed_digits == "", 0).otherwise(
        concat(sign, trimmed_digits, padding).try_cast("long")
    )


def as_finite_number(value: Column) -> Column:
    """Convert a JSON number or plain decimal string to a double, or null if it is not finite."""
    number = value["text"].try_cast("double")
    is_number = (value["kind"] != "STRING") | value["text"].rlike(_DECIMAL_PATTERN)
    return when(is_number & is_finite(number), number)


def as_timestamp(value: Column) -> Column:
    """Convert a JSON string to a timestamp using ``parse_timestamp``."""
    return parse_timestamp(value["text"])


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff][Z|+HH:MM]``, assuming UTC if there is no offset.

    A plain cast would also accept ``2026`` or ``10:30:00``, and would use the session time zone.
    """
    sign = substring(text, -6, 1)
    has_offset = sign.isin("+", "-")
    local_datetime = when(has_offset, left(text, length(text) - 6)).otherwise(
        substring_index(text, "Z", 1)
    )
    hours = substring(text, -5, 2).try_cast("long")
    minutes = hours * 60 + substring(text, -2, 2).try_cast("long")
    offset_minutes = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    local_micros = unix_micros(concat(local_datetime, lit("Z")).try_cast("timestamp"))
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        timestamp_micros(local_micros - offset_minutes * to_micros(MINUTE)),
    )
