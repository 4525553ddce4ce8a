"""Predict at midnight which products will have failed orders during the coming day.

Features are point-in-time correct: each day uses only rows that had *landed* before it began. This
avoids training-serving skew, and late-arriving rows never change a past prediction. Redeliveries
are not deduplicated: they shift the features by about 1%, which is not worth shuffling both tables.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    struct,
)

from shelfwatch.functions import times
from shelfwatch.functions.terms import is_failed, or_zero, all_not_null
from shelfwatch.sources.folders import materialize

_RECENT_DAYS = 7
_REGULARISATION = 1e-3


def build_daily_examples(
    orders: DataFrame,
    movements: DataFrame,
    products: DataFrame,
    start: date,
    days: int = 3,
    training_days: int | None = None,
) -> DataFrame:
    """Build one example per product and day, for ``days`` days from ``start`` and all earlier days.

    ``is_training`` marks the days before ``start``. Their ``label`` uses only data available at
    ``start``, whereas ``had_failure`` uses every row and is for evaluation only.
    ``training_days`` limits training to that many recent days without changing any features.
    """
    cutoff = times.period_at(start, times.DAY)
    landed_day = times.period_of("landed_ts", times.DAY)
    first_landed_day = orders.agg(coalesce(F.min(landed_day), lit(cutoff))).first()[0]
    # Exclude the very first day from training, since no product has any history yet.
    training_start = (
        first_landed_day + 1
        if training_days is None
        else max(first_landed_day + 1, cutoff - training_days)
    )
    first_day = min(max(first_landed_day, training_start - _RECENT_DAYS), cutoff)
    available_day = (landed_day + 1).alias("day")

    demand = (
        orders.filter(landed_day >= first_day)
        .groupBy("product_id", available_day)
        .agg(count("*").alias("orders"), count_if(is_failed()).alias("failures"))
    )
    stock_levels = (
        movements.filter(all_not_null("timestamp", "quantity_after"))
        .groupBy("product_id", greatest(available_day, lit(first_day)).alias("day"))
        .agg(F.max(_stock_level_reading()).alias("level"))
    )
    outcomes = (
        orders.filter(is_failed())
        .groupBy("product_id", times.period_of("timestamp", times.DAY).alias("day"))
        .agg(F.min(landed_day).alias("failure_landed"))
    )
    product_days = products.select(
        "product_id",
        "opening_stock",
        times.explode_periods(lit(first_day), lit(cutoff + days - 1)).alias("day"),
    )
    for facts in (demand, stock_levels, outcomes):
        product_days = product_days.join(facts, ["product_id", "day"], "left")
    is_training = col("day") < cutoff
    return materialize(
        product_days.withColumn("features", _build_features(first_day))
        .filter(~is_training | (col("day") >= training_start))
        .select(
            "product_id",
            times.epoch_day_to_date(col("day")).alias("risk_date"),
            is_training.alias("is_training"),
            "features",
            or_zero((col("failure_landed") < cutoff).cast("double")).alias("label"),
            all_not_null("failure_landed").alias("had_failure"),
        )
    )


def train_risk_model(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the training examples, or return ``None`` if there are none."""
    training = examples.filter("is_training")
    if training.isEmpty():
        return None
    estimator = LogisticRegression(
        family="binomial", regParam=_REGULARISATION, tol=1e-4
    )
    return estimator.fit(
        training.withColumn("features", array_to_vector(col("features")))
    )


def score(model: LogisticRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Predict the failure probability for each non-training example, or 0.5 without a model."""
    scoring_examples = examples.filter(~col("is_training"))
    probability = lit(0.5)
    if model is not None:
        # Round the weights, since their last digits depend on task completion order.
        *weights, log_odds = (
            round(float(w), 8) for w in [*model.coefficients, model.intercept]
        )
        for index, weight in enumerate(weights):
            log_odds += col("features")[index] * weight
        probability = 1 / (1 + exp(-log_odds))
    return scoring_examples.select(
        "product_id", "risk_date", "had_failure", probability.alias("probability")
    )


def _stock_level_reading() -> Column:
    """Build a stock level struct that sorts by event time, capped at ``landed_ts`` for clock skew."""
    return struct(least("timestamp", "landed_ts").alias("ts"), "id", "quantity_after")


def _build_features(first_day: int) -> Column:
    cumulative_window = Window.partitionBy("product_id").orderBy("day")
    rolling_window = cumulative_window.rowsBetween(1 - _RECENT_DAYS, 0)
    observed_days = greatest(least(col("day") - first_day, lit(_RECENT_DAYS)), lit(1))
    latest_stock = F.max("level").over(cumulative_window)["quantity_after"]
    stock = greatest(coalesce(latest_stock, "opening_stock"), lit(0)).cast("double")
    daily_orders = or_zero(F.sum("orders").over(rolling_window)) / observed_days
    failure_day_rate = (
        count_if(col("failures") > 0).over(rolling_window) / observed_days
    )
    return array(
        (stock == 0).cast("double"),
        log1p(stock),
        log1p(daily_orders),
        daily_orders / (daily_orders + stock + 1),
        log1p(or_zero("failures")),
        failure_day_rate,
    )
