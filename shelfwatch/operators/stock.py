"""Stock levels derived from the latest version of each landed movement."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    struct,
    try_divide,
    try_subtract,
    when,
)

from shelfwatch.functions import times
from shelfwatch.functions.terms import (
    WIDE_DECIMAL,
    is_sale,
    try_cast_long,
    or_zero,
    all_not_null,
    decimal_sum,
)
from shelfwatch.operators.keyed import (
    get_last_row_per_key,
    get_latest_versions,
    get_latest_versions_between,
)
from shelfwatch.operators.timeline import Timeline, nearest_non_null


def current_stock(
    movements: DataFrame, products: DataFrame, before: datetime | None = None
) -> DataFrame:
    """Return each listed product's stock after its latest movement, defaulting to opening stock."""
    is_eligible = _has_stock_level()
    if before is not None:
        is_eligible &= col("timestamp") < times.timestamp_literal(before)
    levels = get_latest_versions(
        movements, "product_id", "timestamp", "quantity_after", where=is_eligible
    )
    latest_levels = get_last_row_per_key(levels, ["product_id"], ["timestamp", "id"])
    stock = coalesce("quantity_after", "opening_stock")
    return products.join(latest_levels, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        stock.alias("stock"),
        col("timestamp").alias("last_movement_ts"),
        (stock <= 0).alias("sold_out"),
    )


def stock_cover(
    orders: DataFrame, movements: DataFrame, products: DataFrame, as_of: datetime
) -> DataFrame:
    """Estimate each product's hours of stock cover at its trailing 24-hour sales rate."""
    start = as_of - times.DAY
    recent_sales = (
        get_latest_versions_between(
            orders, start, as_of, "product_id", "quantity", where=is_sale()
        )
        .groupBy("product_id")
        .agg(decimal_sum(col("quantity")).alias("units"))
    )
    stock, units = col("stock"), or_zero("units")
    hours_of_cover = when(stock <= 0, 0.0).otherwise(try_divide(24.0 * stock, units))
    risk = when(stock <= 0, "sold_out").when(stock < units, "at_risk").otherwise("ok")
    return (
        current_stock(movements, products, before=as_of)
        .join(recent_sales, "product_id", "left")
        .select(
            "product_id",
            "stock",
            units.try_cast("long").alias("units_24h"),
            hours_of_cover.alias("hours_of_cover"),
            risk.alias("risk"),
        )
    )


def daily_stock(
    movements: DataFrame, products: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return daily closing stock and flows per listed product, including days without movements."""
    first_period, last_period = (
        times.period_at(day, times.DAY) for day in (first_day, last_day)
    )
    day = times.period_of("timestamp", times.DAY)
    columns = ["product_id", "timestamp", "quantity_before", "quantity_after"]
    decrease = col("quantity_before").cast(WIDE_DECIMAL) - col("quantity_after")
    daily_flows = (
        get_latest_versions(
            movements, *columns, where=_has_stock_level() & (day <= last_period)
        )
        # Bucket all earlier history into the day before the range, used only to seed the stock level.
        .groupBy("product_id", greatest(day, lit(first_period - 1)).alias("day")).agg(
            max_by("quantity_after", struct("timestamp", "id")).alias("level"),
            count("*").alias("movements"),
            decimal_sum(greatest(decrease, lit(0))).alias("units_out"),
            decimal_sum(greatest(-decrease, lit(0))).alias("units_in"),
        )
    )
    date_spine = products.select(
        "product_id",
        "opening_stock",
        times.explode_periods(lit(first_period - 1), lit(last_period)).alias("day"),
    )
    filled_level = last("level", True).over(
        Window.partitionBy("product_id").orderBy("day")
    )
    return (
        date_spine.join(daily_flows, ["product_id", "day"], "left")
        .withColumn("closing_stock", coalesce(filled_level, "opening_stock"))
        .filter(col("day") >= first_period)
        .withColumns(
            {name: or_zero(name) for name in ("movements", "units_out", "units_in")}
        )
        .select(
            "product_id",
            times.epoch_day_to_date(col("day")).alias("stock_date"),
            "closing_stock",
            "movements",
            try_cast_long("units_out"),
            try_cast_long("units_in"),
        )
    )


def ledger_breaks(movements: DataFrame) -> DataFrame:
    """Find movements whose ``quantity_before`` differs from the product's prior ``quantity_after``."""
    columns = ["product_id", "timestamp", "quantity_before", "quantity_after"]
    ledger = get_latest_versions(movements, *columns, where=all_not_null(*columns))
    timeline = Timeline(["product_id"], ["timestamp", "id"]).balanced_for(movements)
    previous_fields = struct(
        col("id").alias("previous_id"), col("quantity_after").alias("previous_after")
    )
    return (
        timeline.before(ledger, previous=nearest_non_null(previous_fields))
        .select("id", "product_id", "timestamp", "quantity_before", "previous.*")
        .filter(col("quantity_before") != col("previous_after"))
        .withColumn("difference", try_subtract("quantity_before", "previous_after"))
    )


def _has_stock_level() -> Column:
    return all_not_null("product_id", "timestamp", "quantity_after")
