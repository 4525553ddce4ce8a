"""Minimum opening stock each product needs to complete a target percentage of its requests.

The number of completed requests is not monotonic in stock: extra stock may admit a large request
that starves several small ones. This rules out binary search, so the exact minimum is computed as
follows.

The minimum stock completes exactly ``target`` requests and is fully consumed by them. The total
quantity of the first ``target`` requests is an upper bound. Less stock is enough only if some of
those fail and later, smaller ones complete instead. A request can only fail if it exceeds the total
quantity completed after it, so one that is ``d`` positions before the target must exceed ``d + 1``
times the smallest later request. All others are certain to complete and are simply summed. That
leaves the *candidate* requests, whose number depends on the requested quantities rather than the
length of the history. A single reverse pass selects among them, in logarithmic time per request.
"""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    try_subtract,
    when,
)

from shelfwatch.functions.terms import WIDE_DECIMAL, or_zero
from shelfwatch.functions.times import floor_divide
from shelfwatch.operators.admission import REQUEST_ORDER, filter_valid_requests
from shelfwatch.operators.keyed import null_safe_join
from shelfwatch.operators.timeline import Timeline, running_max, total
from shelfwatch.sources.folders import materialize


def compute_stock_for_service_level(
    requests: DataFrame, products: DataFrame, percent: int = 95
) -> DataFrame:
    """Compute the minimum stock needed to complete ``percent`` percent of each product's requests.

    Only products that are listed in ``products`` and have requests are returned.
    """
    ranked = materialize(_rank_requests(requests, percent))
    totals = ranked.groupBy("product_id").agg(
        count("*").alias("requests"),
        count_if("within_target").alias("completed_requests"),
        count_if("uncertain").alias("open_places"),
        F.max(when(col("uncertain"), col("units"))).alias("largest_uncertain"),
        or_zero(F.sum(when(col("certain"), col("units").cast(WIDE_DECIMAL)))).alias(
            "certain_units"
        ),
    )
    min_units = _compute_min_required_units(_select_candidate_requests(ranked, totals))
    needed_stock = col("needed_stock")
    return (
        totals.join(products.select("product_id", "opening_stock"), "product_id")
        .join(min_units, "product_id", "left")
        .withColumn(
            "needed_stock",
            (col("certain_units") + or_zero("cheapest")).try_cast("long"),
        )
        .select(
            "product_id",
            "requests",
            "needed_stock",
            "completed_requests",
            "opening_stock",
            try_subtract(needed_stock, least(needed_stock, "opening_stock")).alias(
                "shortfall"
            ),
        )
    )


def _rank_requests(requests: DataFrame, percent: int) -> DataFrame:
    """Rank requests, flag those certain to complete, and sum the certain units after each one."""
    timeline = REQUEST_ORDER.balanced_for(requests)
    units = col("units")
    queue = timeline.pinned(
        filter_valid_requests(requests)
        .select("product_id", *timeline.order, col("requested_quantity").alias("units"))
        .distinct()
    )
    queue = timeline.before(queue, place=total(lit(1)))
    queue = timeline.after(
        queue, behind=total(lit(1)), least_negated=running_max(-units)
    )
    target = -floor_divide(-(col("place") + 1 + col("behind")) * percent, 100)
    remaining_to_target = target - col("place")
    max_replacements = or_zero(floor_divide(units - 1, -col("least_negated")))
    is_certain = max_replacements < remaining_to_target
    queue = queue.withColumns(
        {"within_target": remaining_to_target > 0, "certain": is_certain}
    )
    queue = timeline.after(
        queue, certain_after=total(when(col("certain"), units.cast(WIDE_DECIMAL)))
    )
    return queue.select(
        "product_id",
        "place",
        "units",
        "within_target",
        "certain",
        (col("within_target") & ~col("certain")).alias("uncertain"),
        "certain_after",
    )


def _select_candidate_requests(ranked: DataFrame, totals: DataFrame) -> DataFrame:
    """Select the uncertain requests within the target and the later ones that could replace them.

    Stock only decreases, so requests of equal size complete in order. Replacements of each size are
    capped by the number of uncertain requests and by how many fit in the stock remaining when an
    uncertain request fails.
    """
    beyond_target = ranked.filter(~col("within_target"))
    size_timeline = Timeline(["product_id", "units"], ["place"]).balanced_for(
        beyond_target
    )
    ranked_per_size = size_timeline.before(
        beyond_target, same_size_before=total(lit(1))
    )
    max_replacements = floor_divide(col("largest_uncertain") - 1, col("units"))
    replacements = null_safe_join(
        ranked_per_size, totals, ["product_id"], "inner"
    ).filter(col("same_size_before") < least("open_places", max_replacements))
    return ranked.filter("uncertain").unionByName(replacements.select(ranked.columns))


def _compute_min_required_units(candidates: DataFrame) -> DataFrame:
    """Compute, per product, the minimum units (``cheapest``) needed to complete enough candidates.

    The number to complete equals the number of uncertain requests. Candidates are scanned in
    reverse and kept in a sequence whose first ``n`` entries sum to the minimum units that complete
    ``n`` of them. Using fewer units is always better, because it also lets more of the earlier
    requests fail. A request fails if it exceeds the units consumed after it and completes
    otherwise, so it is inserted after the longest prefix whose sum is less than its own quantity.
    """

    # Nested functions are serialized by value, so executors do not need to import this package.
    def pop_prefix(stack: list[tuple], metric_index: int, limit: int) -> list[tuple]:
        """Pop the longest prefix whose units (index 0) or request count (index 1) fit in ``limit``.

        The sequence is a stack of ``(units, request_count, *children)`` trees, first entry on top.
        """
        prefix = []
        while stack and (stack[-1][metric_index] <= limit or stack[-1][2:]):
            tree = stack.pop()
            if tree[metric_index] <= limit:
                limit -= tree[metric_index]
                prefix.append(tree)
            else:
                stack += tree[2:]
        return prefix

    def compute_min_units(requests: Iterator[dict]) -> int:
        stack, open_slots, required_units = [], 0, 0
        for request in requests:
            units = request["units"]
            units_after = required_units + int(request["certain_after"])
            if units <= units_after:
                required_units += units
                continue
            open_slots += request["uncertain"]
            prefix = pop_prefix(stack, 0, units - units_after - 1)
            stack.append((units, 1))
            # Merge the prefix pairwise when pushing it back, to halve the cost of the next traversal.
            while len(prefix) > 1:
                right, left = prefix.pop(), prefix.pop()
                stack.append((left[0] + right[0], left[1] + right[1], right, left))
            stack += prefix
        return required_units + sum(
            tree[0] for tree in pop_prefix(stack, 1, open_slots)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        by_product = groupby(requests, lambda request: request["product_id"])
        min_units = {
            product_id: compute_min_units(group) for product_id, group in by_product
        }
        columns = [
            pa.array([*min_units], pa.string()),
            pa.array(min_units.values(), pa.decimal128(38)),
        ]
        yield pa.record_batch(columns, ["product_id", "cheapest"])

    return (
        candidates.select("product_id", "place", "units", "uncertain", "certain_after")
        .repartition("product_id")
        .sortWithinPartitions("product_id", desc("place"))
        .mapInArrow(process_partition, f"product_id string, cheapest {WIDE_DECIMAL}")
    )
