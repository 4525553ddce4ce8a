"""Cluster products by their hourly demand profiles."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    log,
    map_from_entries,
    min_by,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from shelfwatch.functions import times
from shelfwatch.functions.terms import or_zero, all_not_null
from shelfwatch.operators.keyed import get_earliest_versions
from shelfwatch.sources.folders import materialize

_HOURS_PER_DAY = 24
# k-means can converge to a poor local optimum, so run several in parallel and keep the best.
_KMEANS_RUNS = 3
_MAX_ITERATIONS = 50
# A run has converged once an iteration reduces its total squared distance by under this fraction.
_TOLERANCE = 1e-3
# Sum shares as fixed-point integers so that the result does not depend on task order.
_FIXED_POINT_SCALE = 10**9


def build_hourly_profiles(orders: DataFrame, min_orders: int) -> DataFrame:
    """Compute each product's ``profile``: its share of orders in each UTC hour.

    Products with fewer than ``min_orders`` orders are excluded.
    """
    hour = pmod(times.period_of("timestamp", times.HOUR), lit(_HOURS_PER_DAY))
    hours = sequence(lit(0).cast("long"), lit(_HOURS_PER_DAY - 1).cast("long"))
    return (
        get_earliest_versions(
            orders,
            "product_id",
            "timestamp",
            where=all_not_null("product_id", "timestamp"),
        )
        .groupBy("product_id", hour.alias("hour"))
        .agg(F.count("*").alias("orders"))
        .groupBy("product_id")
        .agg(
            F.sum("orders").alias("order_count"),
            min_by("hour", struct(-col("orders"), "hour")).alias("peak_hour"),
            map_from_entries(collect_list(struct("hour", "orders"))).alias("by_hour"),
        )
        .filter(col("order_count") >= min_orders)
        .withColumn(
            "profile",
            transform(
                hours, lambda hour: or_zero(col("by_hour")[hour]) / col("order_count")
            ),
        )
        .drop("by_hour")
    )


def cluster_demand_shapes(
    orders: DataFrame, n_clusters: int = 4, min_orders: int = 20
) -> DataFrame:
    """Return each product's k-means ``cluster`` and its ``distance`` from the cluster centroid."""
    assignments = _run_kmeans(
        materialize(build_hourly_profiles(orders, min_orders)), n_clusters
    )
    mean_profile = array(*[avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY)])
    centroids = assignments.groupBy("cluster").agg(mean_profile.alias("centre"))
    distance = sqrt(_squared_distance(col("centre")))
    return assignments.join(broadcast(centroids), "cluster").select(
        "product_id",
        "order_count",
        "peak_hour",
        col("cluster").cast("long"),
        distance.alias("distance"),
    )


def _run_kmeans(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Run Lloyd's algorithm with one aggregation per iteration, collecting only cluster totals."""
    centroids_by_run = _init_centroids(profiles, n_clusters)
    costs = np.full(_KMEANS_RUNS, np.inf)
    if not centroids_by_run[0]:
        return profiles.withColumn("cluster", lit(0))
    values = [
        array_min("squares"),
        *[col("profile")[hour] for hour in range(_HOURS_PER_DAY)],
    ]
    sums = array(
        *[F.sum((value * _FIXED_POINT_SCALE).cast("long")) for value in values]
    )
    for _ in range(_MAX_ITERATIONS):
        previous_costs = costs
        costs = np.zeros(_KMEANS_RUNS)
        by_cluster = _with_squared_distances(profiles, centroids_by_run).groupBy(
            "run", _nearest_centroid()
        )
        for run, cluster, count, (cost, *shares) in by_cluster.agg(
            F.count("*"), sums
        ).collect():
            centroids_by_run[run][cluster] = [
                share / count / _FIXED_POINT_SCALE for share in shares
            ]
            costs[run] += cost
        if (costs >= (1 - _TOLERANCE) * previous_costs).all():
            break
    return _with_squared_distances(
        profiles, [centroids_by_run[costs.argmin()]]
    ).withColumn("cluster", _nearest_centroid())


def _init_centroids(profiles: DataFrame, n_clusters: int) -> list[list[list[float]]]:
    """Initialise each run with k-means++, using product id hashes instead of random numbers."""
    centroids_by_run = [[] for _ in range(_KMEANS_RUNS)]
    for cluster in range(n_clusters):
        uniform_draw = (
            pmod(xxhash64("product_id", "run", lit(cluster)), lit(_FIXED_POINT_SCALE))
            + 0.5
        )
        # Weighted sampling: the minimum exponential key picks a product in proportion to its rate.
        sampling_key = try_divide(
            -log(uniform_draw / _FIXED_POINT_SCALE),
            coalesce(array_min("squares"), lit(1.0)),
        )
        sampled = (
            _with_squared_distances(profiles, centroids_by_run)
            .groupBy("run")
            .agg(min_by("profile", sampling_key))
        )
        for run, profile in sampled.collect():
            centroids_by_run[run] += [profile] if profile else []
    return centroids_by_run


def _with_squared_distances(
    profiles: DataFrame, centroids_by_run: list[list[list[float]]]
) -> DataFrame:
    """Return one row per profile and ``run``, with squared centroid distances in ``squares``."""
    centroids_literal = from_json(
        lit(json.dumps(centroids_by_run)), "array<array<array<double>>>"
    )
    squared_distances = transform("centres", _squared_distance)
    exploded = profiles.select(
        "*", posexplode(centroids_literal).alias("run", "centres")
    )
    return exploded.withColumn("squares", squared_distances).drop("centres")


def _squared_distance(centre: Column) -> Column:
    squared_diffs = zip_with(
        "profile", centre, lambda share, mean: (share - mean) * (share - mean)
    )
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _nearest_centroid() -> Column:
    return array_position("squares", array_min("squares")) - 1
