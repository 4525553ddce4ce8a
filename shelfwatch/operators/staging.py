"""Staging views of the raw history: deduplicated orders, current documents and version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, struct, when

from shelfwatch.feeds import ORDERS, Feed
from shelfwatch.functions.terms import all_not_null
from shelfwatch.operators.keyed import (
    get_last_row_per_key,
    null_safe_join,
    get_first_row_per_key,
    nulls_last,
)
from shelfwatch.operators.timeline import Timeline, nearest_non_null, total

_WRITE_OPERATIONS = ["insert", "update", "replace"]


def deduplicate_orders(orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Keep the earliest row for each order, with its original row count in ``copies``.

    An ``order_id`` has only 32 bits, so collisions occur even in fairly small tables. Pass
    ``key="id"`` to remove redeliveries and updates without merging orders whose IDs collide.
    """
    return get_first_row_per_key(
        orders, [key], [*_dedup_sort_order(), "landed_ts"], copies=count("*")
    )


def compute_staging_changes(staged: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming orders to upsert into the staging table, each with its ``action``.

    Only three columns of the staging table are read, and unchanged rows are omitted.
    """
    candidates = get_first_row_per_key(
        incoming.select(*ORDERS.row.names, "message_id"),
        ["order_id"],
        [*_dedup_sort_order(), "message_id"],
    )
    existing = staged.select(
        "order_id", struct(*_dedup_sort_order()).alias("incumbent")
    )
    matched = null_safe_join(
        existing, candidates.select("order_id"), ["order_id"], "left_semi"
    )
    action = when(col("incumbent").isNull(), "inserted").when(
        struct(*_dedup_sort_order()) < col("incumbent"), "replaced"
    )
    return (
        null_safe_join(candidates, matched, ["order_id"], "left")
        .select(*ORDERS.row.names, action.alias("action"))
        .filter(all_not_null("action"))
    )


def to_document_states(changes: DataFrame, feed: Feed) -> DataFrame:
    """Convert each change event to the resulting document state, with a ``deleted`` flag."""
    fields = [f"full_document.{name}" for name in feed.document.names if name != "_id"]
    return _filter_effective_changes(changes).select(
        col("document_id").alias("id"),
        *fields,
        col("change_id").alias("last_change_id"),
        _is_delete().alias("deleted"),
    )


def newest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each document.

    Tombstones are retained so that a late-arriving older change cannot undo a delete.
    """
    return get_last_row_per_key(states, ["id"], ["last_change_id"])


def drop_deleted(states: DataFrame) -> DataFrame:
    return states.filter(~col("deleted")).drop("deleted")


def build_version_history(changes: DataFrame) -> DataFrame:
    """Return every version of each order document with its validity period (SCD Type 2)."""
    tracked_columns = ["order_status", "quantity", "channel"]
    events = _filter_effective_changes(changes).select(
        "change_id",
        "document_id",
        "operation_type",
        "wall_time",
        *[f"full_document.{name}" for name in tracked_columns],
    )
    timeline = Timeline(["document_id"], ["change_id"]).balanced_for(changes)
    events = timeline.pinned(events)
    events = timeline.before(
        events, earlier_versions=total((~_is_delete()).cast("long"))
    )
    events = timeline.after(
        events, successor=nearest_non_null(struct("wall_time", "operation_type"))
    )
    return events.filter(~_is_delete()).select(
        "change_id",
        "document_id",
        (col("earlier_versions") + 1).alias("version"),
        *tracked_columns,
        col("wall_time").alias("valid_from"),
        col("successor.wall_time").alias("valid_to"),
        col("successor.operation_type").alias("ended_by"),
        col("successor").isNull().alias("is_current"),
    )


def _dedup_sort_order() -> list[Column]:
    """Return the sort keys that select the earliest row among duplicates of an order."""
    return [*nulls_last("timestamp"), *nulls_last("id")]


def _is_delete() -> Column:
    return col("operation_type") == "delete"


def _filter_effective_changes(changes: DataFrame) -> DataFrame:
    """Keep changes that have a document ID and are either deletes or writes with a full document."""
    is_valid_write = col("operation_type").isin(_WRITE_OPERATIONS) & all_not_null(
        "full_document"
    )
    return changes.filter(all_not_null("document_id") & (is_valid_write | _is_delete()))
