"""Accept or reject order requests based on the remaining stock.

Each product's requests are processed in order of ``timestamp``, then ``id``. A request that exceeds
the remaining stock fails and consumes nothing, so a later, smaller one may still complete. Each
outcome therefore depends on all earlier ones and cannot be computed with a running sum alone.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    last,
    least,
    lit,
    md5,
    upper,
    when,
)

from shelfwatch.feeds import INVENTORY, ORDERS
from shelfwatch.functions.terms import (
    COMPLETED,
    FAILED,
    REDUCTION,
    RESTOCK,
    WIDE_DECIMAL,
    is_completed,
    try_cast_long,
    or_zero,
    all_not_null,
    decimal_sum,
)
from shelfwatch.operators.keyed import null_safe_join
from shelfwatch.operators.timeline import SLICE, Timeline
from shelfwatch.sources.folders import materialize

REQUEST_ORDER = Timeline(["product_id"], ["timestamp", "id"])
# Restocks sort before requests with the same timestamp.
INTAKE_ORDER = Timeline(["product_id"], ["timestamp", "is_request", "id"])

_SLICE_KEY = ["product_id", SLICE]


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Keep only requests for at least one unit."""
    return requests.filter(col("requested_quantity") >= 1)


def enrich_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join requests to the product catalogue. Unknown products get zero stock.

    The catalogue grows with the shop, so there is no broadcast hint: Spark broadcasts it while it
    is small, and otherwise shuffles and splits the skewed partitions of hot products.
    """
    return null_safe_join(requests, products, ["product_id"], "left").select(
        *requests.columns,
        all_not_null("opening_stock").alias("known_product"),
        "product_name",
        "category",
        "price",
        or_zero("opening_stock").alias("opening_stock"),
    )


def admit_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Accept or reject each distinct, valid request, starting from the catalogue's opening stock."""
    enriched = enrich_requests(filter_valid_requests(requests).distinct(), products)
    return admit(enriched, REQUEST_ORDER.balanced_for(requests))


def admit(enriched: DataFrame, timeline: Timeline) -> DataFrame:
    """Convert enriched requests to orders, with ``requested_quantity`` and ``stock_after``."""
    events = enriched.withColumn("wanted", col("requested_quantity").cast(WIDE_DECIMAL))
    return to_orders(allocate_stock(events, timeline, has_restocks=False))


def build_intake_events(requests: DataFrame, movements: DataFrame | None) -> DataFrame:
    """Union valid requests and any movements into one event schema, for batch or streaming input.

    A restock takes effect at ``landed_ts`` and has a negative ``wanted``. For other movements,
    ``wanted`` is null.
    """
    request_columns = {
        "wanted": col("requested_quantity").cast(WIDE_DECIMAL),
        "is_request": lit(True),
    }
    requests = filter_valid_requests(requests).withColumns(request_columns)
    if movements is None:
        return requests
    stock_decrease = col("quantity_before").cast(WIDE_DECIMAL) - col("quantity_after")
    movement_events = movements.select(
        "id",
        "product_id",
        col("landed_ts").alias("timestamp"),
        when(
            (col("movement_type") == RESTOCK) & (stock_decrease < 0), stock_decrease
        ).alias("wanted"),
        lit(False).alias("is_request"),
    )
    return requests.unionByName(movement_events, allowMissingColumns=True)


def allocate_stock(
    events: DataFrame, timeline: Timeline, has_restocks: bool
) -> DataFrame:
    """Add the ``stock`` before each enriched event and the quantity allocated to it (``taken``).

    Each slice of ``timeline`` is processed in one pass by one task. If a product is split into
    several slices, the starting stock of each slice is computed first.
    """
    events = events.filter(col("known_product") | (col("wanted") > 0))
    events = events.withColumn("stock", col("opening_stock").cast(WIDE_DECIMAL))
    events = timeline.pinned(events.drop("known_product", "opening_stock"))
    if timeline.cuts is not None:
        starting_stocks = _starting_stocks(
            events.filter(all_not_null(SLICE)), timeline, has_restocks
        )
        events = (
            events.join(broadcast(starting_stocks), _SLICE_KEY, "left")
            .withColumn("stock", coalesce("start", "stock"))
            .drop("start")
        )
    return _allocate_within_slices(events, timeline).withColumn(
        "stock_after", col("stock") - col("taken")
    )


def to_orders(allocations: DataFrame) -> DataFrame:
    """Convert requests from ``allocate_stock`` to orders. ``stock_after`` is null on 64-bit overflow."""
    status = when(col("taken") > 0, COMPLETED).otherwise(FAILED)
    return (
        allocations.filter(col("wanted") > 0)
        .withColumns({"order_status": status, "quantity": try_cast_long("taken")})
        .select(*ORDERS.row.names, "requested_quantity", try_cast_long("stock_after"))
    )


def to_ledger(allocations: DataFrame) -> DataFrame:
    """Return an inventory movement for each ``allocate_stock`` event that changed the stock."""
    columns = {
        "inventory_id": _inventory_id(),
        "quantity_before": try_cast_long("stock"),
        "quantity_after": try_cast_long("stock_after"),
        "movement_type": when(col("taken") > 0, REDUCTION).otherwise(RESTOCK),
    }
    return (
        allocations.filter(col("taken") != 0)
        .withColumns(columns)
        .select(INVENTORY.row.names)
    )


def build_stock_movements(orders: DataFrame) -> DataFrame:
    """Build one stock reduction for each completed order returned by ``admit``.

    The movement id is a hash of the request id, so retries are idempotent. The hash is long enough
    to avoid collisions between requests.
    """
    return orders.filter(is_completed()).select(
        col("id").alias("request_id"),
        _inventory_id().alias("inventory_id"),
        "product_id",
        "product_name",
        "category",
        (col("stock_after") + col("quantity")).alias("quantity_before"),
        col("stock_after").alias("quantity_after"),
        lit(REDUCTION).alias("movement_type"),
        "timestamp",
    )


def _inventory_id() -> Column:
    return concat(lit("INV-"), upper(md5("id")))


def _allocate_within_slices(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute each event's available ``stock`` and ``taken`` from its slice's starting ``stock``.

    A running sum is enough up to a slice's first rejection. Only from that point on are two numbers
    per event passed to a Python UDF, as strings because they may exceed 64 bits.
    """

    # A nested function is serialised by value, so executors do not need to import this package.
    def compute_stock_before(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        remaining = 0
        for reset_stocks, quantities in batches:
            unresolved_mask, stock_levels = quantities.is_valid(), []
            columns = (
                column.filter(unresolved_mask).to_pylist()
                for column in (reset_stocks, quantities)
            )
            for reset_stock, quantity in zip(*columns):
                remaining = remaining if reset_stock is None else int(reset_stock)
                stock_levels.append(str(remaining))
                if int(quantity) <= max(remaining, 0):
                    remaining -= int(quantity)
            yield pc.replace_with_mask(
                quantities, unresolved_mask, pa.array(stock_levels, quantities.type)
            )

    requested = col("wanted")
    stock = col("stock")
    assumed_stock = col("assumed")
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy(*timeline.order)
    cumulative_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    is_rejected = requested > greatest(assumed_stock, lit(0))
    reset_stock = when(is_rejected & (col("refusals") == 1), assumed_stock).cast(
        "string"
    )
    quantity = when(col("refusals") > 0, requested).cast("string")
    # The UDF depends on preceding rows, so mark it nondeterministic to block filter pushdown.
    stock_before = arrow_udf(compute_stock_before, "string").asNondeterministic()(
        reset_stock, quantity
    )
    return (
        events.withColumn(
            "assumed", stock + requested - F.sum(requested).over(cumulative_window)
        )
        .withColumn("refusals", count_if(is_rejected).over(cumulative_window))
        .withColumn("stock", coalesce(stock_before.cast(WIDE_DECIMAL), assumed_stock))
        .withColumn(
            "taken", when(requested <= greatest(stock, lit(0)), requested).otherwise(0)
        )
        .drop("assumed", "refusals")
    )


def _starting_stocks(
    events: DataFrame, timeline: Timeline, has_restocks: bool
) -> DataFrame:
    """Compute each slice's starting stock. The result has one row per slice, so its size is bounded.

    Uses fixed-point iteration, initially assuming that every slice's demand is met in full. Each
    pass derives the starting stocks, allocates the slices in parallel and corrects their
    consumption, until no starting stock changes. The first slice is correct from the outset and
    each pass fixes at least one more, so the loop converges to the sequential result. It usually
    takes one or two passes, because only the slice in which the stock runs out needs allocating.

    With restocks, stock may run out in every slice, and a slice then ends with the same stock
    regardless of its starting stock. An ending stock reached from two different starting stocks is
    therefore kept as an ``anchor`` from which later slices are computed.
    """
    events = events.select(*_SLICE_KEY, *timeline.order, "wanted", "stock")
    requested = col("wanted")
    start_stock = col("start")
    supply = col("supply")
    eligible_quantity = when(
        (requested > 0) & (lit(has_restocks) | (requested <= col("stock"))), requested
    )
    null_decimal = lit(None).cast(WIDE_DECIMAL)
    slices = (
        events.groupBy(*_SLICE_KEY)
        .agg(
            F.max("stock").alias("opening"),
            F.min(eligible_quantity).alias("smallest"),
            decimal_sum(eligible_quantity).alias("demand"),
            decimal_sum(when(requested < 0, -requested)).alias("supply"),
        )
        .withColumns(
            {
                "taken": col("demand") - supply,
                "tried": null_decimal,
                "anchor": null_decimal,
            }
        )
    )
    # A slice's net consumption for this starting stock, or null if it needs per-event allocation.
    known_consumption = (
        when(start_stock >= col("demand"), col("demand") - supply)
        .when(
            col("smallest").isNull() | (start_stock + supply < col("smallest")), -supply
        )
        .when(start_stock == col("tried"), col("taken"))
    )
    has_anchor_mismatch = col("anchor") != start_stock - col("taken")
    preceding_window = (
        Window.partitionBy("product_id")
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    implied_opening = last(col("anchor") + col("taken") + col("before"), True).over(
        preceding_window
    )
    remaining_stock = coalesce(implied_opening, "opening") - col("before")
    min_stock = least("opening", lit(0))
    consumption = coalesce(known_consumption, "settled")
    stable_end_stock = when(
        start_stock - consumption == col("tried") - col("taken"),
        start_stock - consumption,
    )
    anchor = when(start_stock == col("tried"), col("anchor")).otherwise(
        stable_end_stock
    )
    while True:
        slices = slices.withColumn(
            "before", or_zero(F.sum("taken").over(preceding_window))
        )
        slices = materialize(
            slices.withColumn("start", greatest(remaining_stock, min_stock))
        )
        if slices.filter(
            ~known_consumption.eqNullSafe(col("taken")) | has_anchor_mismatch
        ).isEmpty():
            return slices.select(*_SLICE_KEY, "start")
        unresolved_slices = slices.filter(known_consumption.isNull()).select(
            *_SLICE_KEY, start_stock.alias("stock")
        )
        allocated_totals = (
            _allocate_within_slices(
                events.drop("stock").join(broadcast(unresolved_slices), _SLICE_KEY),
                timeline,
            )
            .groupBy(*_SLICE_KEY)
            .agg(F.sum("taken").alias("settled"))
        )
        slices = (
            slices.join(allocated_totals, _SLICE_KEY, "left")
            .withColumns({"taken": consumption, "tried": start_stock, "anchor": anchor})
            .drop("settled")
        )
