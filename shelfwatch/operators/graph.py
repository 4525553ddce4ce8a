"""Graph algorithms implemented as iterative joins. Edges are ``(source, target)`` rows.

Neighbours are aggregated or joined row by row, never collected, so a high-degree node behaves like
any other hot key. Each iteration is materialized before the next begins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfwatch.operators.keyed import null_safe_join, get_first_row_per_key
from shelfwatch.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edge endpoints, labelling components by their minimum node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into its neighbour with the lowest hash, which removes a
    constant fraction of the nodes per iteration even if the graph is one long chain.
    """
    mappings = []
    remaining_edges = materialize(_to_undirected(edges))
    while not mappings or not remaining_edges.isEmpty():
        mapping = materialize(
            _find_min_hash_neighbours(remaining_edges, seed=len(mappings))
        )
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            remaining_edges = remaining_edges.join(
                mapping.toDF(endpoint, "leader"), endpoint
            ).drop(endpoint)
            remaining_edges = remaining_edges.withColumnRenamed("leader", endpoint)
        remaining_edges = materialize(_to_undirected(remaining_edges))

    # Compose the mappings in reverse so each join is bounded by that iteration's node count.
    leaders = mappings.pop()
    for mapping in reversed(mappings):
        leaders = null_safe_join(
            mapping, leaders.toDF("leader", "final"), ["leader"], "left"
        ).select("node", coalesce("final", "leader").alias("leader"))
    leaders = materialize(leaders)
    component_ids = leaders.groupBy("leader").agg(F.min("node").alias("component"))
    return null_safe_join(leaders, component_ids, ["leader"], "inner").select(
        "node", "component"
    )


def find_nearest_goals(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return ``(node, hops, goal)`` for each non-goal node with a path to one of ``goals``.

    ``goals`` has the columns ``node`` and ``goal``; distance ties resolve to the smallest ``goal``.
    Each iteration relaxes the edges into nodes whose routes just improved, until convergence.
    Each node also keeps one shortcut that doubles in length per iteration (pointer jumping), so a
    long chain takes a logarithmic number of iterations. Shortcuts represent real paths, so they
    cannot produce an invalid route.
    """
    edges = edges.select(col("source").alias("node"), "target", lit(1).alias("length"))
    edges = materialize(edges.join(goals, "node", "left_anti"))
    max_route_length = edges.count()
    shortcuts = get_first_row_per_key(edges, ["node"], ["target"])
    targets = edges.select(col("target").alias("node")).distinct()
    reachable_goals = goals.join(targets, "node", "left_semi")
    routes = reachable_goals.select("node", _route(lit(0), col("goal")))
    routes = routes.withColumn("improved", lit(True))
    while True:
        routes = materialize(_relax_routes(routes, edges, shortcuts))
        if routes.filter("improved").isEmpty():
            return routes.select("node", "route.*").filter(col("hops") > 0)
        shortcuts = materialize(
            _double_shortcuts(shortcuts).filter(col("length") <= max_route_length)
        )


def _route(hops: Column, goal: Column) -> Column:
    return struct(hops.cast("long").alias("hops"), goal.alias("goal")).alias("route")


def _relax_routes(
    routes: DataFrame, edges: DataFrame, shortcuts: DataFrame
) -> DataFrame:
    """Select each node's best current or candidate ``route`` and flag whether it ``improved``."""

    def extend_routes(base_routes: DataFrame, incoming_edges: DataFrame) -> DataFrame:
        target_routes = base_routes.select(col("node").alias("target"), "route.*")
        route = _route(col("hops") + col("length"), col("goal"))
        return incoming_edges.join(target_routes, "target").select("node", route)

    # Shortcuts change every iteration, so unchanged routes must also be extended along them.
    candidates = extend_routes(routes.filter("improved"), edges).union(
        extend_routes(routes, shortcuts)
    )
    current_routes = routes.select("node", "route", col("route").alias("known"))
    best_route = F.min("route")
    return (
        current_routes.unionByName(candidates, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            best_route.alias("route"),
            (~best_route.eqNullSafe(F.min("known"))).alias("improved"),
        )
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Compose each shortcut with its target's shortcut (one pointer-jumping step)."""
    next_shortcuts = shortcuts.toDF("target", "end", "further")
    return null_safe_join(shortcuts, next_shortcuts, ["target"], "inner").select(
        "node",
        col("end").alias("target"),
        (col("length").cast("long") + col("further")).alias("length"),
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ["source", "target"]
    return (
        edges.filter(col("source") != col("target"))
        .select(least(*endpoints).alias("source"), greatest(*endpoints).alias("target"))
        .distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``leader``: the lowest-hash node among itself and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("source", "target")
    ]
    return (
        edges.select(
            explode(array("source", "target")).alias("node"),
            least(*hashed_endpoints).alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("leader"))
    )
