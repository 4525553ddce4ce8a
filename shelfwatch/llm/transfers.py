"""Plan byte transfers from old shards to new shards as a minimum-cost flow problem."""

import numpy as np


def plan_min_cost_transfers(
    sizes: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the bytes to transfer from each old shard to each new shard at minimum total cost.

    Uses successive shortest paths: each iteration augments the flow along a cheapest path from an
    old shard with remaining bytes to a new shard with spare capacity, possibly cancelling earlier
    transfers. ``costs`` are integers per byte. Runtime depends on shard counts, not shard sizes.
    """
    if sum(sizes) > sum(capacities):
        raise ValueError(
            f"{sum(sizes)} bytes do not fit into a capacity of {sum(capacities)}"
        )
    supply = np.array(sizes, np.int64)
    spare_capacity = np.array(capacities, np.int64)
    flow = np.zeros(costs.shape, np.int64)
    while supply.any():
        distances, pred_new, pred_old = _shortest_paths(flow, costs, supply > 0)
        target = np.where(spare_capacity > 0, distances, np.inf).argmin()

        old_nodes = [pred_new[target]]
        new_nodes = [target]
        while pred_old[old_nodes[-1]] >= 0:
            new_nodes.append(pred_old[old_nodes[-1]])
            old_nodes.append(pred_new[new_nodes[-1]])
        bottleneck = min(
            supply[old_nodes[-1]],
            spare_capacity[target],
            *flow[old_nodes[:-1], new_nodes[1:]],
        )
        flow[old_nodes, new_nodes] += bottleneck
        flow[old_nodes[:-1], new_nodes[1:]] -= bottleneck
        supply[old_nodes[-1]] -= bottleneck
        spare_capacity[target] -= bottleneck

        # Path costs never decrease, so direct transfers at this cost are also shortest paths.
        for old_shard in np.flatnonzero(supply):
            available = np.where(
                costs[old_shard] == distances[target], spare_capacity, 0
            )
            amounts = np.clip(
                supply[old_shard] - (np.cumsum(available) - available), 0, available
            )
            flow[old_shard] += amounts
            supply[old_shard] -= amounts.sum()
            spare_capacity -= amounts
    return flow


def _shortest_paths(flow: np.ndarray, costs: np.ndarray, is_source: np.ndarray):
    """Run Bellman-Ford on the residual graph.

    Returns the distance to each new shard and the predecessors of the new and old shards.
    """
    dist_old = np.where(is_source, 0.0, np.inf)
    dist_new = np.full(costs.shape[1], np.inf)
    pred_old = np.full(len(dist_old), -1)
    pred_new = np.full(len(dist_new), -1)
    while True:
        forward = dist_old[:, None] + costs
        improved = forward.min(axis=0) < dist_new
        if not improved.any():
            return dist_new, pred_new, pred_old
        dist_new[improved], pred_new[improved] = (
            forward.min(axis=0)[improved],
            forward.argmin(axis=0)[improved],
        )
        backward = np.where(flow > 0, dist_new - costs, np.inf)
        improved = backward.min(axis=1) < dist_old
        dist_old[improved], pred_old[improved] = (
            backward.min(axis=1)[improved],
            backward.argmin(axis=1)[improved],
        )
