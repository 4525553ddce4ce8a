"""Validation of raw messages: each becomes either a typed row or a dead letter.

A message goes through three validation layers. The first failed rule sets its ``failure_reason``:

=============  ==========================================================================
``source``     reasons
=============  ==========================================================================
parse          ``invalid_utf8``, ``invalid_json``
<feed>         ``not_an_object``, ``missing_field:fullDocument``, ``missing_field:<key>``
sink.<feed>    ``bad_type:<key>``
=============  ==========================================================================

A key with an explicit JSON null is loaded as null. The operation type, extra keys and value ranges
are not checked. Validation needs no shuffle and works the same for streaming and batch input.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, map_contains_key, when

from shelfwatch.feeds import Feed
from shelfwatch.functions import payloads
from shelfwatch.functions.barriers import pushdown_barrier
from shelfwatch.functions.times import utc_date
from shelfwatch.schemas import DOUBLE, LONG, TEXT, TIMESTAMP

INVALID_UTF8 = "invalid_utf8"
INVALID_JSON = "invalid_json"
NOT_AN_OBJECT = "not_an_object"
MISSING_FIELD = "missing_field:"
BAD_TYPE = "bad_type:"

DOCUMENT_PATH = ".fullDocument"

_FIELD_PARSERS = {
    TEXT: payloads.as_text,
    LONG: payloads.as_whole_number,
    DOUBLE: payloads.as_finite_number,
    TIMESTAMP: payloads.as_timestamp,
}


def filter_by_topic(messages: DataFrame, feed: Feed) -> DataFrame:
    return messages.filter(col("topic") == feed.topic)


def parse_messages(messages: DataFrame, whole_objects: bool = False) -> DataFrame:
    """Add ``text`` (null unless ``value`` is UTF-8) and ``parsed``, for ``functions.payloads``.

    Set ``whole_objects`` when extracting entire objects from the payloads. It replaces lone
    surrogates before parsing, an extra cost that ingestion skips.
    """
    # JSON allows duplicate keys and the last value is used. Spark only enables this per session.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = (
        payloads.replace_lone_surrogates(col("text")) if whole_objects else col("text")
    )
    decoded_df = messages.withColumn("text", payloads.decode_utf8(col("value")))
    return decoded_df.withColumn("parsed", payloads.parse_payload(text))


def validate_messages(
    messages: DataFrame, feed: Feed, stand_ins: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace ``value`` with the feed's typed columns, ``failure_reason`` and ``raw_message``.

    The last two are null for an accepted message; the typed columns are undefined for a rejected
    one. ``stand_ins`` maps a document key to a fallback key to use when it is missing.
    """
    keys = feed.document.names
    values = {key: col(_unpacked_column_name(key)) for key in keys}
    fields = dict(zip(keys, feed.row))
    typed_cols = [
        _FIELD_PARSERS[field.dataType](values[key]).alias(field.name)
        for key, field in fields.items()
    ]

    reason = when(col("texts").isNull(), _missing_document_reason())
    for key in keys:
        reason = reason.when(payloads.is_absent(values[key]), MISSING_FIELD + key)
    for key, field in fields.items():
        has_bad_type = col(field.name).isNull() & ~payloads.is_json_null(values[key])
        reason = reason.when(has_bad_type, BAD_TYPE + key)

    return (
        _extract_fields(parse_messages(messages), feed, stand_ins or {})
        .select("*", pushdown_barrier(*typed_cols))
        .select("*", pushdown_barrier(reason.alias("failure_reason")))
        .withColumn(
            "raw_message", when(is_rejected(), coalesce("text", F.hex("value")))
        )
        .drop("value", "text", "parsed", "texts", *map(_unpacked_column_name, keys))
    )


def is_rejected() -> Column:
    return col("failure_reason").isNotNull()


def get_accepted_rows(validated_df: DataFrame, clock: Column) -> DataFrame:
    """Return accepted rows with ``clock`` as ``landed_ts`` and ``event_date`` from event time."""
    return (
        validated_df.filter(~is_rejected())
        .drop("failure_reason", "raw_message")
        .withColumns({"landed_ts": clock, "event_date": utc_date("timestamp")})
    )


def dead_letters(validated_df: DataFrame, feed: Feed, clock: Column) -> DataFrame:
    """Return rejected messages as dead-letter table rows, with ``clock`` as the failure time."""
    reason = col("failure_reason")
    source = (
        when(reason.isin(INVALID_UTF8, INVALID_JSON), "parse")
        .when(reason.startswith(BAD_TYPE), f"sink.{feed.name}")
        .otherwise(feed.name)
    )
    return validated_df.filter(is_rejected()).select(
        "message_id",
        lit(feed.name).alias("feed"),
        source.alias("source"),
        "raw_message",
        "failure_reason",
        clock.alias("timestamp"),
        utc_date(clock).alias("event_date"),
    )


def count_outcomes(messages: DataFrame, feed: Feed) -> DataFrame:
    """Count a feed's messages by ``outcome``: either ``landed`` or a failure reason."""
    outcome = coalesce("failure_reason", lit("landed"))
    return (
        validate_messages(filter_by_topic(messages, feed), feed)
        .groupBy(lit(feed.name).alias("feed"), outcome.alias("outcome"))
        .agg(
            count("*").alias("messages"),
            F.min("publish_ts").alias("first_publish_ts"),
            F.max("publish_ts").alias("last_publish_ts"),
        )
    )


def failure_layer() -> Column:
    """Map a dead letter's ``source`` to its validation layer: parse, extract or insert."""
    source = col("source")
    return (
        when(source == "parse", "parse")
        .when(source.startswith("sink."), "insert")
        .otherwise("extract")
    )


def _extract_fields(
    parsed_df: DataFrame, feed: Feed, stand_ins: Mapping[str, str]
) -> DataFrame:
    """Add the document's values as ``texts`` (null without a document) and as one column each."""
    keys = feed.document.names
    fields_ddl = ", ".join(
        f"`{key}`: string" for key in dict.fromkeys([*keys, *stand_ins.values()])
    )
    texts = payloads.get_payload_field(
        col("parsed"), DOCUMENT_PATH, f"struct<{fields_ddl}>"
    )

    def extract_value(key: str) -> Column:
        return payloads.extract_typed_value(
            col("parsed"), _field_path(key), col("texts")[key]
        )

    df = parsed_df.withColumn("texts", texts)
    for key in keys:
        value = extract_value(key)
        if key in stand_ins:
            value = when(
                payloads.is_absent(value), extract_value(stand_ins[key])
            ).otherwise(value)
        if feed.document[key].dataType == LONG:
            df = df.select("*", pushdown_barrier(value.alias("number")))
            paths = [_field_path(name) for name in (key, stand_ins.get(key)) if name]
            value = payloads.with_exact_number(col("number"), col("text"), paths)
        df = df.select(
            "*", pushdown_barrier(value.alias(_unpacked_column_name(key)))
        ).drop("number")
    return df


def _field_path(key: str) -> str:
    return f"{DOCUMENT_PATH}['{key}']"


def _unpacked_column_name(key: str) -> str:
    return f"unpacked_{key}"


def _missing_document_reason() -> Column:
    parsed = col("parsed")
    envelope = payloads.get_payload_field(parsed, "", "map<string, string>")
    is_document_missing = ~map_contains_key(envelope, "fullDocument")
    return (
        when(col("text").isNull(), INVALID_UTF8)
        .when(~payloads.is_json(parsed), INVALID_JSON)
        .when(is_document_missing, MISSING_FIELD + "fullDocument")
        .otherwise(NOT_AN_OBJECT)
    )
