"""Key-based deduplication and joins.

Rows are selected with aggregates rather than ranking windows: with map-side partial aggregation,
even a skewed key that holds a third of the table shuffles only one row per task.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when

from shelfwatch.functions.times import timestamp_literal

SortOrder = Sequence[Column | str]


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by`` (nulls first), with per-key ``aggregates``."""
    return _select_row_per_key(min_by, df, keys, order_by, aggregates)


def get_last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``, with per-key ``aggregates``."""
    return _select_row_per_key(max_by, df, keys, order_by, aggregates)


def nulls_last(column: str) -> list[Column]:
    """Return sort expressions that order ``column`` with nulls last."""
    return [col(column).isNull().alias(f"{column}_is_null"), col(column)]


def get_earliest_versions(
    events: DataFrame, *columns: str, where: Column | None = None
) -> DataFrame:
    """Return ``id`` and ``columns`` of each document's first landed row if it matches ``where``."""
    return _select_versions(min_by, events, columns, where)


def get_latest_versions(
    events: DataFrame, *columns: str, where: Column | None = None
) -> DataFrame:
    """Return ``id`` and ``columns`` of each document's last landed row if it matches ``where``."""
    return _select_versions(max_by, events, columns, where)


def get_latest_versions_between(
    events: DataFrame,
    start: datetime | date,
    end: datetime | date,
    *columns: str,
    where: Column,
) -> DataFrame:
    """Apply ``get_latest_versions`` to documents with a timestamp in ``[start, end)``.

    Rows that landed before the first matching row cannot supersede any match, so they are skipped
    to avoid deduplicating the full history.
    """
    where &= (col("timestamp") >= timestamp_literal(start)) & (
        col("timestamp") < timestamp_literal(end)
    )
    min_landed_ts = events.filter(where).agg(F.min("landed_ts")).scalar()
    return get_latest_versions(
        events.filter(col("landed_ts") >= min_landed_ts), *columns, where=where
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left equi-join that tolerates skewed keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which is not true of a side just aggregated by the join key. Null-safe keys use a
    different hash partitioning, so both sides are shuffled unless one is small enough to broadcast.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _select_row_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    aggregates: dict[str, Column],
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_row"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduplicated.select(*columns, *aggregates)


def _select_versions(
    agg_func: Callable, events: DataFrame, columns: Sequence[str], where: Column | None
) -> DataFrame:
    # A row that fails ``where`` may still supersede one that matches, so the filter cannot be
    # pushed down. Null out its values before the shuffle instead.
    version = struct(*columns) if where is None else when(where, struct(*columns))
    return (
        events.select("id", "landed_ts", version.alias("version"))
        .groupBy("id")
        .agg(agg_func("version", "landed_ts").alias("version"))
        .filter(col("version").isNotNull())
        .select("id", "version.*")
    )
