"""Recommend alternative products to customers affected by a stockout.

The model is a set of association rules: "customers who order A also order B". Rules are mined from
consecutive product pairs in each customer's history, so the number of pairs is linear in the row
count, whereas pairing all of a customer's products would be quadratic. A product's score is the sum
of the confidences of the rules that lead to it from the customer's history. All other catalogue
products rank below those, by popularity.

Each ordered product fans out to many candidates, and adaptive query execution sizes a join's tasks
from its input only. The candidates are therefore counted first, and that count sets the number of
tasks used to generate and score them.
"""

from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    stack,
    when,
)

from shelfwatch.functions import times
from shelfwatch.functions.terms import is_failed, or_zero, all_not_null
from shelfwatch.operators.keyed import get_earliest_versions, null_safe_join
from shelfwatch.operators.timeline import (
    SLICE,
    Timeline,
    nearest_non_null,
    add_global_row_number,
    total,
)
from shelfwatch.sources.folders import materialize

MIN_CONFIDENCE = 0.02
CANDIDATES_PER_TASK_SETTING = "spark.shelfwatch.candidatesPerTask"

_CANDIDATES_PER_TASK = 500_000
# Pseudo-count added to each product's pair total, so that a single chance co-occurrence does not
# give a rarely ordered product a confidence of 1.
_PRIOR_LINKS = 10


def recommend(
    orders: DataFrame,
    products: DataFrame,
    before: datetime,
    top_k: int = 5,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the ``top_k`` products for each affected customer, excluding any already ordered."""
    history = materialize(_build_order_history(orders, products, before))
    affected_customers = history.filter("failed").select("customer_id").distinct()
    customer_products = null_safe_join(
        history, affected_customers, ["customer_id"], "left_semi"
    )
    customer_products = materialize(
        customer_products.select("customer_id", "product_id", "place")
    )
    rules = materialize(mine_association_rules(history, min_confidence))
    # Fetch one extra popular product for each product already ordered, so that ``top_k`` remain
    # even if the customer has ordered only the most popular ones.
    history_position = col("place")
    ranks = sequence(
        when(history_position == 1, history_position).otherwise(
            history_position + top_k
        ),
        history_position + top_k,
    )
    fallback_ranks = customer_products.select(
        "customer_id", explode(ranks).alias("rank")
    )

    num_tasks = _estimate_task_count(customer_products, rules, fallback_ranks)
    rule_candidates = _salted_join(
        customer_products, rules, "product_id", num_tasks
    ).select("customer_id", col("consequent").alias("product_id"), "confidence")
    popular_candidates = _salted_join(
        fallback_ranks, _popularity_ranks(history, products), "rank", num_tasks
    )
    candidates = rule_candidates.unionByName(
        popular_candidates, allowMissingColumns=True
    ).unionByName(customer_products, allowMissingColumns=True)

    score = coalesce(
        F.round(F.sum("confidence"), 9), min_confidence / (F.min("rank") + 1)
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    return (
        _slice_skewed_keys(
            candidates, "customer_id", "product_id", like=customer_products
        )
        .repartition(num_tasks, "customer_id", SLICE)
        .groupBy("customer_id", SLICE, "product_id")
        .agg(score.alias("score"), count("place").alias("known"))
        .filter(col("known") == 0)
        .withColumn("position", row_number().over(score_window))
        .filter(col("position") <= top_k)
        .select("customer_id", col("position").cast("long"), "product_id", "score")
    )


def mine_association_rules(history: DataFrame, min_confidence: float) -> DataFrame:
    """Mine ``(product_id, consequent, confidence)`` rules from consecutive product pairs.

    Confidence is the smoothed fraction of a product's pairs that contain the consequent. A
    product's confidences sum to less than one, so it has fewer than ``1 / min_confidence`` rules.
    A product that everybody orders carries no signal about a customer and yields almost none.
    """
    symmetric_pairs = stack(lit(2), "product_id", "previous", "previous", "product_id")
    pair_counts = (
        history.filter(all_not_null("previous"))
        .select(symmetric_pairs.alias("product_id", "consequent"))
        .groupBy("product_id", "consequent")
        .agg(count("*").alias("links"))
    )
    totals = pair_counts.groupBy("product_id").agg(F.sum("links").alias("all_links"))
    confidence = col("links") / (col("all_links") + _PRIOR_LINKS)
    return (
        null_safe_join(pair_counts, totals, ["product_id"], "inner")
        .select("product_id", "consequent", confidence.alias("confidence"))
        .filter(col("confidence") >= min_confidence)
    )


def _build_order_history(
    orders: DataFrame, products: DataFrame, before: datetime
) -> DataFrame:
    """Return the catalogue products each customer tried to order, sequenced by first attempt.

    ``place`` is the 1-based position in that sequence and ``previous`` is the preceding product.
    """
    is_eligible = all_not_null("customer_id") & (
        col("timestamp") < times.timestamp_literal(before)
    )
    first_attempts = (
        get_earliest_versions(
            orders,
            "customer_id",
            "product_id",
            "timestamp",
            "order_status",
            where=is_eligible,
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.min("timestamp").alias("timestamp"), bool_or(is_failed()).alias("failed")
        )
        .join(products, "product_id", "left_semi")
    )
    timeline = Timeline(["customer_id"], ["timestamp", "product_id"])
    return (
        timeline.balanced_for(orders.filter(is_eligible))
        .before(
            first_attempts,
            previous=nearest_non_null(col("product_id")),
            earlier=total(lit(1)),
        )
        .withColumn("place", col("earlier") + 1)
        .select("customer_id", "product_id", "failed", "previous", "place")
    )


def _popularity_ranks(history: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all catalogue products by descending customer count, starting at 1."""
    customer_counts = history.groupBy("product_id").agg(count("*").alias("customers"))
    catalogue = products.join(customer_counts, "product_id", "left").select(
        "product_id", (-or_zero("customers")).alias("obscurity")
    )
    return add_global_row_number(
        materialize(catalogue), ["obscurity", "product_id"], "rank"
    ).drop("obscurity")


def _estimate_task_count(
    customer_products: DataFrame, rules: DataFrame, fallback_ranks: DataFrame
) -> int:
    """Estimate the task count without generating the candidates, using at least one per core."""
    spark = customer_products.sparkSession
    rule_fanout = (
        customer_products.groupBy("product_id")
        .count()
        .join(rules, "product_id")
        .select("count")
    )
    counts = rule_fanout.union(customer_products.groupBy().count()).union(
        fallback_ranks.groupBy().count()
    )
    num_candidates = counts.agg(F.sum("count")).first()[0]
    candidates_per_task = int(
        spark.conf.get(CANDIDATES_PER_TASK_SETTING, str(_CANDIDATES_PER_TASK))
    )
    return max(
        spark.sparkContext.defaultParallelism,
        ceil(num_candidates / candidates_per_task),
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, key: str, num_tasks: int
) -> DataFrame:
    """Join the customer rows in ``df`` to ``lookup`` across ``num_tasks`` tasks, salting hot keys.

    A hot key's customers are split into slices and its lookup rows are replicated to each slice,
    so ``lookup`` should have few rows per key.
    """
    join_keys = [key, SLICE]
    df = _slice_skewed_keys(df, key, "customer_id", like=df)
    replicated_lookup = lookup.join(df.select(join_keys).distinct(), key).repartition(
        num_tasks, *join_keys
    )
    return (
        df.repartition(num_tasks, *join_keys)
        .join(replicated_lookup.hint("shuffle_hash"), join_keys)
        .drop(SLICE)
    )


def _slice_skewed_keys(
    df: DataFrame, key: str, order_col: str, like: DataFrame
) -> DataFrame:
    """Add a 0-based ``SLICE`` that splits keys skewed in ``like`` into ranges of ``order_col``."""
    return Timeline([key], [order_col]).balanced_for(like).sliced(df).fillna({SLICE: 0})
