"""Stockout and pipeline health checks, and their notifications.

Each check covers a lookback window relative to ``as_of``. The lower bound is inclusive and there is
no upper bound, so future-dated rows count. Checks count rows, not documents, and are stateless: one
failed order triggers an alert, regardless of when the previous alert was sent.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    greatest,
    inline,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from shelfwatch.functions import times
from shelfwatch.functions.terms import is_failed, all_not_null
from shelfwatch.operators.keyed import get_earliest_versions
from shelfwatch.operators.timeline import add_global_row_number
from shelfwatch.sources.folders import materialize

LOOKBACK = timedelta(minutes=5)
CHECK_INTERVAL = timedelta(minutes=5)

STOCKOUT = "stockout"
HEALTH = "health"
LOW_STOCK = "low_stock"
CRASH = "crash"

# Alerts identify products by display label, so ids with the same name and category are grouped.
PRODUCT_LABEL = ["product_name", "category"]

# Stockout and health notification templates.
_STOCKOUT_SUBJECT = "[STOCKOUT ALERT] %s product(s) out of stock"
_STOCKOUT_LINE = "- %s (%s): %s failed orders"
_STOCKOUT_BODY = "The following products have insufficient stock and are failing orders:\n\n%s\n\nTimestamp: %s"
_HEALTH_SUBJECT = "[PIPELINE ALERT] %s failed events detected"
_HEALTH_BODY = (
    "%s messages failed to process in the last %s minutes and were routed to failed_events.\n\n"
    "Check the failed_events table for details.\n\nTimestamp: %s"
)
_NO_VALUE = "None"

_LOW_STOCK_SUBJECT = "[LOW STOCK] product %s is down to %s unit(s)"
_LOW_STOCK_BODY = "Movement %s left product %s with %s unit(s).\n\nTimestamp: %s"
_CRASH_SUBJECT = "[PIPELINE ALERT] the %s stage of feed %s has died"
_CRASH_BODY = "%s\n\nTimestamp: %s"


def filter_since(df: DataFrame, start: datetime) -> DataFrame:
    """Return rows at or after ``start``, pruning ``event_date`` partitions when available."""
    if "event_date" in df.columns:
        df = df.filter(
            col("event_date") >= times.utc_date(times.timestamp_literal(start))
        )
    return df.filter(col("timestamp") >= times.timestamp_literal(start))


def count_recent_stockouts(
    orders: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Count recent failed orders per product."""
    failed_orders = filter_since(orders, as_of - lookback).filter(is_failed())
    return failed_orders.groupBy(*PRODUCT_LABEL).agg(count("*").alias("failed_orders"))


def count_recent_dead_letters(
    letters: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Count recent dead letters across all feeds. The result always has one row."""
    return filter_since(letters, as_of - lookback).agg(count("*").alias("dead_letters"))


def stockout_alert(
    orders: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Build at most one notification, with a line per product that has recent failed orders.

    Orders are aggregated first, so only the formatted lines are collected into a single task. If
    there are too many lines for one message, use ``build_stockout_alert_pages``.
    """
    return _build_stockout_notifications(
        _build_recent_stockout_lines(orders, as_of, lookback)
    )


def build_stockout_alert_pages(
    orders: DataFrame,
    as_of: datetime,
    lines_per_page: int,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Paginate the stockout notification, assigning pages by descending failed order count."""
    lines = _build_recent_stockout_lines(orders, as_of, lookback).withColumn(
        "calm", -col("failed_orders")
    )
    page = times.floor_divide(col("rank") - 1, lines_per_page) + 1
    paginated = add_global_row_number(
        materialize(lines), ["calm", "line"], "rank"
    ).withColumn("page", page)
    return _build_stockout_notifications(paginated, "page")


def health_alert(
    letters: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return one notification if there are recent dead letters, otherwise an empty DataFrame."""
    counts = count_recent_dead_letters(letters, as_of, lookback)
    return build_health_notifications(
        counts.withColumn("as_of", times.timestamp_literal(as_of)), lookback
    )


def build_health_notifications(counts: DataFrame, lookback: timedelta) -> DataFrame:
    """Build a notification for each ``(as_of, dead_letters)`` row with a positive count."""
    minutes = lit(f"{lookback / times.MINUTE:g}")
    return _build_notifications(
        counts.withColumnRenamed("dead_letters", "item_count"),
        HEALTH,
        subject=format_string(_HEALTH_SUBJECT, "item_count"),
        body=format_string(
            _HEALTH_BODY, "item_count", minutes, times.format_iso_timestamp("as_of")
        ),
    )


def notifications(counts: DataFrame, lookback: timedelta) -> DataFrame:
    """Build stockout and health alerts from ``rows`` per ``as_of``, ``alert_type`` and product."""
    is_stockout = col("alert_type") == STOCKOUT
    stockout_counts = counts.filter(is_stockout).withColumnRenamed(
        "rows", "failed_orders"
    )
    dead_letter_counts = counts.filter(~is_stockout).withColumnRenamed(
        "rows", "dead_letters"
    )
    return _build_stockout_notifications(_format_stockout_lines(stockout_counts)).union(
        build_health_notifications(dead_letter_counts, lookback)
    )


def build_low_stock_notifications(warnings: DataFrame) -> DataFrame:
    stock_columns = ["product_id", "quantity_after"]
    return _build_notifications(
        warnings.withColumns({"as_of": col("landed_ts"), "item_count": lit(1)}),
        LOW_STOCK,
        subject=format_string(_LOW_STOCK_SUBJECT, *stock_columns),
        body=format_string(
            _LOW_STOCK_BODY, "id", *stock_columns, times.format_iso_timestamp("as_of")
        ),
    )


def build_crash_notifications(reports: DataFrame) -> DataFrame:
    return _build_notifications(
        reports.withColumns({"as_of": col("crashed_ts"), "item_count": lit(1)}),
        CRASH,
        subject=format_string(_CRASH_SUBJECT, "stage", "feed"),
        body=format_string(_CRASH_BODY, "error", times.format_iso_timestamp("as_of")),
    )


def build_alert_signals(orders: DataFrame, letters: DataFrame) -> DataFrame:
    """Union failed orders and dead letters into a common schema, for batch or streaming input.

    Dead letters have null product columns and use their failure time as ``landed_ts``.
    """
    stockout_signals = orders.filter(is_failed()).select(
        lit(STOCKOUT).alias("alert_type"), *PRODUCT_LABEL, "timestamp", "landed_ts"
    )
    health_signals = letters.select(
        lit(HEALTH).alias("alert_type"),
        "timestamp",
        col("timestamp").alias("landed_ts"),
    )
    return stockout_signals.unionByName(
        health_signals, allowMissingColumns=True
    ).filter(all_not_null("timestamp"))


def item_count(row_count: Column, product_count: Column) -> Column:
    """Return the product count for stockout alerts and the message count for health alerts."""
    return (
        when(col("alert_type") == STOCKOUT, product_count)
        .otherwise(row_count)
        .alias("item_count")
    )


def scheduled_checks(
    orders: DataFrame,
    letters: DataFrame,
    until: datetime,
    after: datetime | None = None,
    cadence: timedelta = CHECK_INTERVAL,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Compute counts for each scheduled check in ``(after, until]`` from the rows landed by then.

    A row is visible to a contiguous range of checks, possibly hundreds if it is future-dated. To
    avoid exploding it per check, emit +1 at the first check and -1 after the last. Running sums of
    these deltas give the counts, using at most one row per product and check.
    """
    deltas = array(
        struct(col("first").alias("check"), lit(1).alias("rows")),
        struct((col("last") + 1).alias("check"), lit(-1).alias("rows")),
    )
    deltas_by_product = (
        _get_signals_with_check_bounds(orders, letters, until, after, cadence, lookback)
        .select("alert_type", *PRODUCT_LABEL, inline(deltas))
        .groupBy("alert_type", *PRODUCT_LABEL, "check")
        .agg(F.sum("rows").alias("rows"))
    )
    running_count = F.sum("rows").over(
        Window.partitionBy("alert_type", *PRODUCT_LABEL).orderBy("check")
    )
    product_count_delta = (running_count > 0).cast("int") - (
        running_count - col("rows") > 0
    ).cast("int")
    check_window = Window.partitionBy("alert_type").orderBy("check")
    running_totals = (
        deltas_by_product.withColumn("products", product_count_delta)
        .groupBy("alert_type", "check")
        .agg(F.sum("rows").alias("rows"), F.sum("products").alias("products"))
        .select(
            "alert_type",
            "check",
            lead("check").over(check_window).alias("next_change"),
            F.sum("rows").over(check_window).alias("row_count"),
            F.sum("products").over(check_window).alias("products"),
        )
    )
    return (
        running_totals.filter(col("row_count") > 0)
        .withColumn(
            "check", times.explode_periods(col("check"), col("next_change") - 1)
        )
        .select(
            times.period_start(col("check"), cadence).alias("as_of"),
            "alert_type",
            "row_count",
            item_count(col("row_count"), col("products")),
        )
    )


def scheduled_notifications(
    orders: DataFrame,
    letters: DataFrame,
    until: datetime,
    after: datetime | None = None,
    cadence: timedelta = CHECK_INTERVAL,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Build the notification for each result of ``scheduled_checks``.

    Rows are pre-aggregated by check range before being exploded to one row per check.
    """
    signal_keys = ["alert_type", *PRODUCT_LABEL]
    counts = (
        _get_signals_with_check_bounds(orders, letters, until, after, cadence, lookback)
        .groupBy(*signal_keys, "first", "last")
        .count()
        .withColumn("check", times.explode_periods(col("first"), col("last")))
        .groupBy(*signal_keys, times.period_start(col("check"), cadence).alias("as_of"))
        .agg(F.sum("count").alias("rows"))
    )
    return notifications(counts, lookback)


def polling_blind_spots(
    orders: DataFrame,
    cadence: timedelta = CHECK_INTERVAL,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Find failed orders that scheduled checks miss due to late arrival, or report repeatedly."""
    failed_orders = orders.filter(is_failed() & all_not_null("timestamp"))
    first_check, last_check = _visible_check_bounds(cadence, lookback)
    return (
        get_earliest_versions(failed_orders, "product_id", "timestamp", "landed_ts")
        .withColumn("delay_seconds", times.seconds_between("timestamp", "landed_ts"))
        .withColumn("times_seen", greatest(last_check - first_check + 1, lit(0)))
        .filter(col("times_seen") != 1)
        .withColumn(
            "verdict", when(col("times_seen") == 0, "missed").otherwise("repeated")
        )
    )


def _visible_check_bounds(
    cadence: timedelta, lookback: timedelta
) -> tuple[Column, Column]:
    """Return the first check at or after a row lands, and the last whose lookback includes it."""
    return (
        times.ceil_period("landed_ts", cadence),
        times.period_of(times.shift_timestamp("timestamp", lookback), cadence),
    )


def _get_signals_with_check_bounds(
    orders: DataFrame,
    letters: DataFrame,
    until: datetime,
    after: datetime | None,
    cadence: timedelta,
    lookback: timedelta,
) -> DataFrame:
    """Return signals visible in ``(after, until]``, with their ``first`` and ``last`` checks."""
    first_check, last_check = _visible_check_bounds(cadence, lookback)
    last_check = least(last_check, lit(times.period_at(until, cadence)))
    if after is not None:
        orders = filter_since(orders, after - lookback)
        letters = filter_since(letters, after - lookback)
        first_check = greatest(first_check, lit(times.period_at(after, cadence) + 1))
    signals = build_alert_signals(orders, letters).filter(first_check <= last_check)
    return signals.withColumns({"first": first_check, "last": last_check})


def _build_recent_stockout_lines(
    orders: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    stockout_counts = count_recent_stockouts(orders, as_of, lookback)
    return _format_stockout_lines(
        stockout_counts.withColumn("as_of", times.timestamp_literal(as_of))
    )


def _format_stockout_lines(stockout_counts: DataFrame) -> DataFrame:
    label_columns = [coalesce(column, lit(_NO_VALUE)) for column in PRODUCT_LABEL]
    line = format_string(_STOCKOUT_LINE, *label_columns, "failed_orders")
    return stockout_counts.select("as_of", "failed_orders", line.alias("line"))


def _build_stockout_notifications(lines: DataFrame, *keys: str) -> DataFrame:
    digests = lines.groupBy("as_of", *keys).agg(
        count("*").alias("item_count"),
        array_join(sort_array(collect_list("line")), "\n").alias("lines"),
    )
    return _build_notifications(
        digests,
        STOCKOUT,
        *keys,
        subject=format_string(_STOCKOUT_SUBJECT, "item_count"),
        body=format_string(
            _STOCKOUT_BODY, "lines", times.format_iso_timestamp("as_of")
        ),
    )


def _build_notifications(
    check_results: DataFrame, alert_type: str, *keys: str, subject: Column, body: Column
) -> DataFrame:
    return check_results.filter(col("item_count") > 0).select(
        lit(alert_type).alias("alert_type"),
        "as_of",
        *keys,
        "item_count",
        subject.alias("subject"),
        body.alias("body"),
    )
