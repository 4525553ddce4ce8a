"""Cluster dead-letter records by payload structure.

A single failure reason often covers several root causes: ``invalid_json`` may come from a dropped
connection or a producer that writes single quotes. Each payload is reduced to structural features
(``traits``) that ignore its content, and records with identical traits form a cluster. Traits that
are rare within a failure reason, such as an unexpected key, are generalised or dropped so that they
do not split a cluster, similar to Vaarandi, "A data clustering algorithm for mining patterns from
event logs" (2003). This needs two counting passes and no pairwise comparisons.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    make_valid_utf8,
    map_keys,
    nullif,
    regexp_count,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring_index,
    transform,
    try_to_binary,
    when,
)

from shelfwatch.feeds import FEEDS
from shelfwatch.functions import payloads
from shelfwatch.functions.terms import all_not_null
from shelfwatch.operators import validation
from shelfwatch.sources.folders import materialize

MIN_SUPPORT = 0.05

_FAILURE_KEY = ["feed", "failure_reason"]
_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def cluster_dead_letters(
    dead_letters: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return one row per cluster, with its earliest payload as an example.

    Clusters are ranked by size within each feed and failure reason. A trait is frequent if it
    occurs in at least a ``min_support`` fraction of the records for that feed and reason.
    """
    exact_clusters = materialize(
        _aggregate_clusters(extract_payload_traits(dead_letters), "traits")
    )
    totals = exact_clusters.groupBy(*_FAILURE_KEY).agg(
        F.sum("letters").alias("all_letters")
    )
    frequent_traits = (
        exact_clusters.select(
            *_FAILURE_KEY, "letters", explode("traits.exact").alias("trait")
        )
        .groupBy(*_FAILURE_KEY, "trait")
        .agg(F.sum("letters").alias("letters"))
        .join(totals, _FAILURE_KEY)
        .filter(col("letters") >= min_support * col("all_letters"))
        .groupBy(*_FAILURE_KEY)
        .agg(collect_list("trait").alias("common"))
    )

    def get_trait_label(trait: Column) -> Column:
        is_frequent = array_contains("common", trait["exact"])
        return when(is_frequent, trait["exact"]).otherwise(trait["blurred"])

    signature = array_join(sort_array(transform("traits", get_trait_label)), "; ")
    with_signatures = exact_clusters.join(
        frequent_traits, _FAILURE_KEY, "left"
    ).withColumn(
        "signature", coalesce(nullif(signature, lit("")), lit("nothing unusual"))
    )
    size_window = Window.partitionBy(*_FAILURE_KEY).orderBy(
        desc("letters"), "signature"
    )
    return (
        _aggregate_clusters(with_signatures, "signature")
        .join(totals, _FAILURE_KEY)
        .select(
            *_FAILURE_KEY,
            row_number().over(size_window).cast("long").alias("cluster"),
            "signature",
            "letters",
            (col("letters") / col("all_letters")).alias("share"),
            col("earliest.timestamp").alias("first_ts"),
            "last_ts",
            col("earliest.raw_message").alias("example"),
        )
    )


def extract_payload_traits(dead_letters: DataFrame) -> DataFrame:
    """Return each dead letter as a singleton cluster with its payload's ``traits``."""
    parsed = col("parsed")
    raw = col("raw_message")
    parse_error = when(
        col("failure_reason") == validation.INVALID_UTF8, _classify_encoding_error(raw)
    ).when(~payloads.is_json(parsed), _classify_syntax_error(raw))
    traits = (
        when(all_not_null("fault"), array(_fixed_trait(col("fault"))))
        .when(all_not_null("document"), _document_traits(col("document")))
        .otherwise(_envelope_traits(parsed))
    )
    document = payloads.get_payload_field(
        parsed, validation.DOCUMENT_PATH, "map<string, variant>"
    )
    return (
        validation.parse_messages(
            dead_letters.withColumn("value", raw), whole_objects=True
        )
        .withColumns({"fault": parse_error, "document": document})
        .select(
            *_FAILURE_KEY,
            sort_array(traits).alias("traits"),
            lit(1).alias("letters"),
            struct("timestamp", "message_id", "raw_message").alias("earliest"),
            col("timestamp").alias("last_ts"),
        )
    )


def _aggregate_clusters(clusters: DataFrame, group_col: str) -> DataFrame:
    return clusters.groupBy(*_FAILURE_KEY, group_col).agg(
        F.sum("letters").alias("letters"),
        F.min("earliest").alias("earliest"),
        F.max("last_ts").alias("last_ts"),
    )


def _classify_encoding_error(hex_bytes: Column) -> Column:
    repaired = make_valid_utf8(try_to_binary(hex_bytes, lit("hex")).cast("string"))
    has_invalid_prefix = repaired.startswith("\N{REPLACEMENT CHARACTER}")
    return when(has_invalid_prefix, "stray leading bytes").otherwise(
        "text in another encoding"
    )


def _classify_syntax_error(text: Column) -> Column:
    masked_text = regexp_replace(text, _JSON_STRING_PATTERN, "s")
    open_count, close_count = (
        regexp_count(masked_text, lit(pattern)) for pattern in (r"[{\[]", r"[}\]]")
    )
    return (
        when(text.rlike(r"\A\s*\z"), "empty")
        .when(text.startswith("\N{BYTE ORDER MARK}"), "byte-order mark")
        .when(~text.rlike(r"\A\s*[{\[]"), "plain text")
        .when(text.rlike(r"\A[\s{\[]*'"), "single quotes")
        .when(masked_text.contains('"') | (open_count > close_count), "cut short")
        .when(open_count < close_count, "surplus closing bracket")
        .when(masked_text.rlike(r"\b(NaN|Infinity)\b"), "non-finite number")
        .when(masked_text.rlike(r"[}\]]\s*[{\[]"), "several values")
        .when(~masked_text.rlike(r"[}\]]\s*\z"), "trailing text")
        .otherwise("other syntax error")
    )


def _envelope_traits(parsed: Column) -> Column:
    """Return the traits of a payload that parses as JSON but has no document object."""
    message_type = payloads.json_type(payloads.get_payload_field(parsed, "", "variant"))
    document = payloads.get_payload_field(parsed, validation.DOCUMENT_PATH, "variant")
    operation = payloads.get_payload_field(parsed, ".operationType", "string")
    document_type = when(document.isNull(), "absent").otherwise(
        payloads.json_type(document)
    )
    return when(
        message_type != "object",
        array(_fixed_trait(_concat_text("message is ", message_type))),
    ).otherwise(
        array(
            _fixed_trait(_concat_text("document is ", document_type)),
            _trait_with_fallback(_concat_text("operation ", operation)),
        )
    )


def _document_traits(document: Column) -> Column:
    """Return schema mismatch traits: missing keys, extra keys and the rejected value's format."""
    schemas = [
        when(col("feed") == feed.name, lit(feed.document.names)) for feed in FEEDS
    ]
    expected_keys = coalesce(*schemas, array().cast("array<string>"))
    actual_keys = map_keys(document)
    rejected_key = substring_index("failure_reason", validation.BAD_TYPE, -1)
    value = document[rejected_key]
    value_type = payloads.json_type(value)
    type_label = when(value.isNotNull(), _concat_text(rejected_key, " is ", value_type))
    pattern_suffix = when(
        value_type.isin("string", "number"),
        _concat_text(" like <", _value_pattern(value), ">"),
    )
    return concat(
        transform(
            array_except(expected_keys, actual_keys),
            lambda name: _fixed_trait(_concat_text("lacks ", name)),
        ),
        transform(
            array_except(actual_keys, expected_keys),
            lambda name: _trait_with_fallback(_concat_text("adds ", name)),
        ),
        array(
            _trait_with_fallback(
                _concat_text(type_label, pattern_suffix.otherwise("")),
                blurred=type_label,
            )
        ),
    )


def _value_pattern(value: Column) -> Column:
    """Mask a value: ``12 pcs`` becomes ``9 a``, and numbers that may overflow 64 bits become ``#``."""
    text = value.try_cast("string")
    for pattern, symbol in ((r"\p{L}+", "a"), (r"\d{19,}", "#"), (r"\d+", "9")):
        text = regexp_replace(text, pattern, symbol)
    return text


def _fixed_trait(text: Column) -> Column:
    """Build a trait that is kept regardless of support. These traits have bounded cardinality."""
    return _trait_with_fallback(text, blurred=text)


def _trait_with_fallback(text: Column, blurred: Column | None = None) -> Column:
    """Build a trait that, when rare, falls back to ``blurred`` or is dropped if that is unset."""
    return struct(text.alias("exact"), lit(blurred).cast("string").alias("blurred"))


def _concat_text(*parts: Column | str) -> Column:
    return concat(*map(lit, parts))
