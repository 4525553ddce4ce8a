"""Timeline results must match a plain window function, regardless of the slice boundaries."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfwatch.operators.timeline import (
    SLICE,
    Timeline,
    exact_median,
    running_max,
    nearest_non_null,
    total,
)
from tests.support import (
    at,
    collect_dicts,
    create_df,
    in_order,
    get_physical_plan,
    collect_tuples,
)

SCHEMA = "key string, moment long, id long, value long"
BASE_TIMELINE = Timeline(["key"], ["moment", "id"])


def generate_random_rows(seed: int, count: int = 300) -> list[tuple]:
    choice = random.Random(seed).choice
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b"]
    values = [None] * 20 + list(range(-3, 4))
    return [
        (choice(keys), choice([None, 1, 1, 1, 2, 3]), n, choice(values))
        for n in range(count)
    ]


def compute_expected_scan(rows: list[tuple], backwards: bool) -> list[tuple]:
    values_by_key, result = {}, []
    for key, _, row_id, value in in_order(rows)[:: -1 if backwards else 1]:
        values = values_by_key.setdefault(key, [])
        last_non_null = values[-1] if values else None
        result.append((row_id, last_non_null, sum(values), max(values, default=None)))
        values += [] if value is None else [value]
    return in_order(result)


@pytest.mark.parametrize("cuts_from", ["nothing", "the rows", "other rows"])
@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_do_not_depend_on_slice_boundaries(
    spark, tiny_slices, cuts_from, backwards
):
    rows = generate_random_rows(seed=1)
    timeline = BASE_TIMELINE
    if cuts_from != "nothing":
        sample = (
            rows if cuts_from == "the rows" else generate_random_rows(seed=2, count=40)
        )
        timeline = BASE_TIMELINE.balanced_for(create_df(spark, SCHEMA, sample))
        assert timeline.cuts is not None
    value = col("value")
    scan = timeline.after if backwards else timeline.before
    result = scan(
        create_df(spark, SCHEMA, rows),
        n=nearest_non_null(value),
        t=total(value),
        h=running_max(value),
    )
    assert collect_tuples(result, "id", "n", "t", "h") == compute_expected_scan(
        rows, backwards
    )


def test_hot_key_with_identical_timestamps_is_split_evenly(spark, tiny_slices):
    df = spark.range(90_000).select(
        when(col("id") < 30_000, "hot")
        .otherwise(col("id").cast("string"))
        .alias("key"),
        lit(0).alias("moment"),
        "id",
    )
    slice_counts = (
        BASE_TIMELINE.balanced_for(df).sliced(df).groupBy("key", SLICE).count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < 90_000 / 16
    assert collect_tuples(
        slice_counts.filter(col(SLICE).isNotNull()).select("key").distinct()
    ) == [("hot",)]


def test_uses_single_window_without_hot_keys(spark, tiny_slices):
    df = spark.range(50_000).select(
        col("id").alias("key"), lit(0).alias("moment"), "id"
    )
    plan = get_physical_plan(
        BASE_TIMELINE.balanced_for(df).before(df, rank=total(lit(1)))
    )
    assert plan.count("Exchange") <= 1 and "Join" not in plan


@pytest.mark.parametrize(
    "gap, starts", [(0, [0, 0, 0, 0, 121, 200]), (1, [0, 0, 0, 0, 0, 200])]
)
def test_overlapping_or_adjacent_intervals_merge_into_one_run(
    spark, tiny_slices, gap, starts
):
    intervals = [(0, 100), (10, 20), (50, 60), (100, 120), (121, 130), (200, 200)]
    df = create_df(
        spark,
        "key int, start timestamp, end timestamp",
        [(1, at(start), at(end)) for start, end in intervals],
    )
    runs = (
        Timeline(["key"], ["start"])
        .balanced_for(df)
        .runs(df, "end", timedelta(seconds=gap))
    )
    assert [row["run_start"] for row in collect_dicts(runs.orderBy("start"))] == list(
        map(at, starts)
    )


def test_exact_median_of_weighted_values(spark, tiny_slices):
    rng = random.Random(3)
    rows = [
        (key, value, rng.choice([1, 1, 1, 2, 5]))
        for key in range(40)
        for value in rng.sample(range(1000), 100 if key == 0 else rng.randint(1, 4))
    ]
    expected = [
        (
            key,
            statistics.median(
                v for k, v, weight in rows if k == key for _ in range(weight)
            ),
        )
        for key in range(40)
    ]
    counts = create_df(spark, "key long, value long, times long", rows)
    assert collect_tuples(exact_median(counts, ["key"], "value", "times")) == expected
