"""Forecast daily demand as a per-product baseline times a shop-wide weekday factor.

Most products sell too little to estimate their own weekly seasonality, so the weekday factors are
pooled over the catalogue. Demand counts orders of any status, since a failed order is demand too.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, least, lit, pmod, sqrt, when

from shelfwatch.functions import times
from shelfwatch.functions.terms import or_zero, all_not_null
from shelfwatch.operators.keyed import get_earliest_versions
from shelfwatch.sources.folders import materialize

_DAYS_PER_WEEK = 7
_HALF_LIFE_DAYS = 10
# Pseudo-count of orders with no seasonality, used to shrink each weekday factor towards 1.
_PRIOR_ORDERS = 50
# Cap days at this many standard deviations above the mean so promotions don't inflate the baseline.
_SPIKE_DEVIATIONS = 3


def daily_demand(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count ``orders`` per catalogue product and epoch ``day``, omitting days with no orders."""
    return (
        get_earliest_versions(
            orders,
            "product_id",
            "timestamp",
            where=all_not_null("product_id", "timestamp"),
        )
        .groupBy("product_id", times.period_of("timestamp", times.DAY).alias("day"))
        .agg(count("*").alias("orders"))
        .join(products, "product_id", "left_semi")
    )


def forecast_demand(
    orders: DataFrame, products: DataFrame, start: date, days: int = 3
) -> DataFrame:
    """Forecast each product's demand for ``days`` days from ``start``, using only earlier orders.

    For evaluation, ``actual_orders`` holds the observed demand and ``naive_orders`` the demand on
    the last training day.
    """
    start_day = times.period_at(start, times.DAY)
    demand = materialize(daily_demand(orders, products))
    history = demand.filter(col("day") < start_day)
    daily_totals = dict(history.groupBy("day").agg(F.sum("orders")).collect())
    history_days = range(min(daily_totals, default=start_day - 1), start_day)
    weekday_factor = get(
        lit(_weekday_factors(daily_totals, history_days)), _weekday(col("day"))
    )

    baselines = _baseline_demand(
        history.withColumn("factor", weekday_factor), history_days
    )
    return (
        products.join(baselines, "product_id", "left")
        .withColumn(
            "day", times.explode_periods(lit(start_day), lit(start_day + days - 1))
        )
        .join(demand.filter(col("day") >= start_day), ["product_id", "day"], "left")
        .select(
            "product_id",
            times.epoch_day_to_date(col("day")).alias("forecast_date"),
            or_zero("orders").alias("actual_orders"),
            or_zero("last_orders").alias("naive_orders"),
            F.round(or_zero("level") * weekday_factor, 6).alias("forecast"),
        )
    )


def _weekday(day: Column) -> Column:
    return pmod(day, lit(_DAYS_PER_WEEK)).cast("int")


def _weekday_factors(daily_totals: dict[int, int], history_days: range) -> list[float]:
    """Compute each weekday's demand relative to an average day from shop-wide daily totals."""
    mean = sum(daily_totals.values()) / len(history_days)
    factors = []
    for weekday in range(_DAYS_PER_WEEK):
        totals = [
            daily_totals.get(day, 0)
            for day in history_days
            if day % _DAYS_PER_WEEK == weekday
        ]
        factors.append(
            (sum(totals) + _PRIOR_ORDERS) / (mean * len(totals) + _PRIOR_ORDERS)
        )
    return factors


def _baseline_demand(history: DataFrame, history_days: range) -> DataFrame:
    """Compute each product's exponentially weighted mean of seasonally adjusted daily orders."""
    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    age = history_days[-1] - col("day")
    weight = F.pow(decay, age) / sum(decay**age for age in range(len(history_days)))
    adjusted = col("orders") / col("factor")
    mean = F.sum(adjusted * weight).over(Window.partitionBy("product_id"))
    return (
        history.withColumn(
            "usual", least(adjusted, mean + _SPIKE_DEVIATIONS * sqrt(mean) + 1)
        )
        .groupBy("product_id")
        .agg(
            F.sum(col("usual") * weight).alias("level"),
            F.sum(when(age == 0, col("orders"))).alias("last_orders"),
        )
    )
