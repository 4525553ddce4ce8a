"""Skew-resistant running aggregates over each key's ordered history.

A window partitioned by product sends all rows of a product to one task. A ``Timeline`` instead
splits the history of each skewed key into *slices* of roughly equal size and partitions its windows
by key and slice. The other slices are pre-aggregated into one row per slice and joined back. Slice
boundaries (``cuts``) are positions in the sort order rather than fixed time intervals, so even a
burst of orders within a single second can be split.

The boundaries only affect load balancing. The result always matches that of a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from shelfwatch.functions.barriers import pushdown_barrier
from shelfwatch.functions.terms import or_zero
from shelfwatch.functions.times import shift_timestamp
from shelfwatch.operators.keyed import null_safe_join
from shelfwatch.sources.folders import materialize

SLICE = "_slice"
MIN_SLICE_ROWS_SETTING = "spark.shelfwatch.minSliceRows"

_MIN_SLICE_ROWS = 100_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
# Beyond this many boundaries, slice size grows with the input. This caps the size of the boundaries
# and the per-slice aggregates, which are the only data that a timeline broadcasts.
_MAX_SLICE_BOUNDARIES = 100_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding or following rows that can be merged from partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    follows_order: bool = False


def nearest_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate of the nearest non-null value, for ``lag``, ``lead`` and as-of lookups."""
    return RunningAggregate(
        value, lambda column: last(column, True), coalesce, follows_order=True
    )


def total(value: Column) -> RunningAggregate:
    """Build a running sum, which is 0 if there are no values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: or_zero(left) + or_zero(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum, which is null if there are no values."""
    return RunningAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and sorted by ``order``. Tied rows must be interchangeable.

    Unless it comes from ``balanced_for``, a timeline uses plain windows. That suits keys whose
    row count is bounded by the time range, such as one row per minute.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    def balanced_for(self, df: DataFrame, row_count: int | None = None) -> "Timeline":
        """Sample ``df`` to detect skewed keys and choose their slice boundaries.

        ``df`` only needs a distribution similar to the data to be processed. Callers pass the raw
        table where possible, which scans the key and order columns without a full shuffle. The
        rows are counted first unless ``row_count`` is provided.
        """
        if row_count is None:
            row_count = df.count()
        rows_per_slice = _target_rows_per_slice(df.sparkSession, row_count)
        if row_count <= 2 * rows_per_slice:
            return self
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = df.select(*self.keys, self._position().alias("cut")).sample(
            stride / rows_per_slice, seed=0
        )
        rank = row_number().over(Window.partitionBy(*self.keys).orderBy("cut"))
        boundaries_df = materialize(
            sample_df.withColumn("ends_slice", rank % stride == 0)
            .filter("ends_slice")
            .limit(_MAX_SLICE_BOUNDARIES)
            .groupBy(*self.keys)
            .agg(sort_array(collect_set("cut")).alias("_cuts"))
        )
        max_boundaries = boundaries_df.agg(F.max(size("_cuts"))).first()[0]
        return (
            replace(self, cuts=boundaries_df, most_cuts=max_boundaries)
            if max_boundaries
            else self
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``: the number of boundaries before the row, or null for an unsplit key."""
        if SLICE in df.columns:
            return df
        if self.cuts is None:
            return df.withColumn(SLICE, lit(None).cast("int"))
        df = null_safe_join(df, broadcast(self.cuts), self.keys, "left").withColumns(
            {
                "_passed": when(col("_cuts").isNotNull(), 0),
                "_position": self._position(),
            }
        )
        # Unroll the binary search so that it stays within whole-stage codegen.
        slice_index = col("_passed")
        for bit in reversed(range(self.most_cuts.bit_length())):
            is_past_boundary = try_element_at("_cuts", slice_index + 2**bit) < col(
                "_position"
            )
            df = df.withColumn(
                "_passed", slice_index + when(is_past_boundary, 2**bit).otherwise(0)
            )
        return df.select("*", pushdown_barrier(slice_index.alias(SLICE))).drop(
            "_cuts", "_position", "_passed"
        )

    def pinned(self, df: DataFrame) -> DataFrame:
        """Assign slices up front so that chained scans share one shuffle.

        Each scan rereads the rows of split keys, so the result is materialized if there are any.
        """
        return self.sliced(df) if self.cuts is None else materialize(self.sliced(df))

    def before(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column per aggregate, computed over the key's strictly preceding rows."""
        return self._scan(df, aggregates, asc, max_by)

    def after(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column per aggregate, computed over the key's strictly following rows."""
        return self._scan(df, aggregates, desc, min_by)

    def runs(
        self, intervals_df: DataFrame, end: str, gap: timedelta = timedelta(0)
    ) -> DataFrame:
        """Sessionize intervals at most ``gap`` apart, adding the session start as ``run_start``.

        An interval starts at the timeline's first order column and ends at ``end``.
        """
        start = col(self.order[0])
        intervals_df = self.before(
            self.pinned(intervals_df), _reach=running_max(col(end))
        )
        new_run_start = when(
            col("_reach").isNull() | (start > shift_timestamp("_reach", gap)), start
        )
        intervals_df = self.before(intervals_df, _opened=running_max(new_run_start))
        return intervals_df.withColumn(
            "run_start", coalesce(new_run_start, "_opened")
        ).drop("_reach", "_opened", SLICE)

    def _scan(
        self,
        df: DataFrame,
        aggregates: dict[str, RunningAggregate],
        direction: Callable,
        nearest_by: Callable,
    ) -> DataFrame:
        sliced_df = self.sliced(df)
        slice_key = [*self.keys, SLICE]
        slice_window = _preceding_rows_window(slice_key, self.order, direction)
        result_df = sliced_df.withColumns(
            {
                name: agg.aggregate(agg.value).over(slice_window)
                for name, agg in aggregates.items()
            }
        )
        cross_slice_values = dict.fromkeys(aggregates, lit(None))
        if self.cuts is not None:
            cross_slice_df = self._carried(sliced_df, aggregates, direction, nearest_by)
            # Keep a single scan lazy so that both reads of its input share one shuffle. Materialize
            # in a chain, where every later scan would otherwise recompute these aggregates twice.
            cross_slice_df = (
                materialize(cross_slice_df) if SLICE in df.columns else cross_slice_df
            )
            result_df = null_safe_join(
                result_df, broadcast(cross_slice_df), slice_key, "left"
            )
            cross_slice_values = {name: col("_far")[name] for name in aggregates}
        return result_df.withColumns(
            {
                name: agg.combine(col(name), cross_slice_values[name])
                for name, agg in aggregates.items()
            }
        ).drop("_far")

    def _carried(
        self,
        sliced_df: DataFrame,
        aggregates: dict[str, RunningAggregate],
        direction: Callable,
        nearest_by: Callable,
    ) -> DataFrame:
        """Return one row per slice, with ``_far`` aggregating the preceding or following slices."""

        def aggregate_slice(agg: RunningAggregate) -> Column:
            if agg.follows_order:
                return nearest_by(
                    agg.value, when(agg.value.isNotNull(), self._position())
                )
            return agg.aggregate(agg.value)

        cross_slice_window = _preceding_rows_window(self.keys, [SLICE], direction)
        cross_slice_values = [
            agg.aggregate(col(name)).over(cross_slice_window).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            sliced_df.filter(col(SLICE).isNotNull())
            .groupBy(*self.keys, SLICE)
            .agg(
                *[aggregate_slice(agg).alias(name) for name, agg in aggregates.items()]
            )
            .select(*self.keys, SLICE, struct(*cross_slice_values).alias("_far"))
        )

    def _position(self) -> Column:
        return struct(*self.order)


def add_global_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_cols``, avoiding a single-partition window."""
    # Without the barrier, the optimizer would drop the constant key from the timeline's joins.
    df = df.select("*", pushdown_barrier(lit(True).alias("_all")))
    timeline = Timeline(["_all"], order_cols).balanced_for(df)
    counted_df = timeline.before(df, _ahead=total(lit(1)))
    return counted_df.withColumn(output_col, col("_ahead") + 1).drop(
        "_all", "_ahead", SLICE
    )


def exact_median(
    counts_df: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute each key's ``median`` from one row per distinct ``value`` with frequency ``weight``.

    Spark's built-in exact percentile collects all of a key's values in one task.
    """
    timeline = Timeline(keys, [value]).balanced_for(counts_df)
    counts_df = timeline.before(counts_df, _below=total(col(weight)))
    counts_df = timeline.after(counts_df, _above=total(col(weight)))
    middle_df = counts_df.filter(F.abs(col("_below") - col("_above")) <= col(weight))
    return middle_df.groupBy(*keys).agg(avg(value).alias("median"))


def _target_rows_per_slice(spark: SparkSession, row_count: int) -> int:
    """Size slices at a fraction of a shuffle partition so that hashing distributes them evenly."""
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        num_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICE_BOUNDARIES)
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    return max(min_rows, ceil(row_count / num_slices))


def _preceding_rows_window(
    keys: Sequence[str], order_cols: Sequence[str], direction: Callable
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_cols))
    return window.rowsBetween(Window.unboundedPreceding, -1)
