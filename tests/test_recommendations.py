"""Tests that scoring parallelism scales with candidate count without changing recommendations."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from shelfwatch.models.recommendations import CANDIDATES_PER_TASK_SETTING, recommend
from tests.support import at, create_df, settings, collect_tuples

CATALOGUE = [f"p{number:02}" for number in range(40)]


@pytest.fixture(scope="module")
def baskets() -> dict[str, list[str]]:
    """Build synthetic baskets with the same first product; one holds nearly the whole catalogue."""
    sample = Random(1).sample
    typical_baskets = {
        f"c{n}": ["p00", *sample(CATALOGUE[1:30], n % 5)] for n in range(200)
    }
    return typical_baskets | {"wholesaler": CATALOGUE[:-2]}


def get_recommendations(spark, baskets: dict[str, list[str]], **options):
    orders = [
        {"id": customer + product, "customer_id": customer, "product_id": product}
        | {
            "order_status": "failed",
            "timestamp": at(position, days=-1),
            "landed_ts": at(),
        }
        for customer, basket in baskets.items()
        for position, product in enumerate(basket)
    ]
    products_df = create_df(
        spark, "products", [{"product_id": product} for product in CATALOGUE]
    )
    return recommend(
        create_df(spark, "order_events", orders), products_df, at(), **options
    )


def compute_expected_rules(
    baskets: dict[str, list[str]], min_confidence: float
) -> dict[str, dict]:
    pair_counts = defaultdict(Counter)
    for basket in baskets.values():
        for left, right in pairwise(basket):
            pair_counts[left][right] += 1
            pair_counts[right][left] += 1
    return {
        antecedent: {
            consequent: confidence
            for consequent, count in consequent_counts.items()
            if (confidence := count / (consequent_counts.total() + 10))
            >= min_confidence
        }
        for antecedent, consequent_counts in pair_counts.items()
    }


def test_scoring_task_count_scales_with_candidate_count(spark, baskets):
    rules = compute_expected_rules(baskets, 0.02)
    num_candidates = sum(
        len(rules[product]) for basket in baskets.values() for product in basket
    )
    tracker = spark.sparkContext.statusTracker()
    with settings(spark, {CANDIDATES_PER_TASK_SETTING: str(num_candidates // 100)}):
        recommendations_df = get_recommendations(spark, baskets)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", "scoring")
        try:
            assert len(recommendations_df.collect()) == 200 * 5 + 2
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("scoring"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 100


@pytest.mark.parametrize("min_confidence", [0.02, 0.08])
def test_splitting_hot_product_and_customer_keys_does_not_change_recommendations(
    spark, baskets, tiny_slices, min_confidence
):
    rules = compute_expected_rules(baskets, min_confidence)
    customer_counts = Counter(
        product for basket in baskets.values() for product in basket
    )
    popularity_ranking = sorted(
        CATALOGUE, key=lambda product: (-customer_counts[product], product)
    )
    expected = []
    for customer, basket in sorted(baskets.items()):
        scores = {
            product: round(
                sum(rules[antecedent].get(product, 0) for antecedent in basket), 9
            )
            or min_confidence / (rank + 1)
            for rank, product in enumerate(popularity_ranking, 1)
            if product not in basket
        }
        top_items = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:5]
        expected += [
            (customer, position, *item) for position, item in enumerate(top_items, 1)
        ]
    assert (
        collect_tuples(
            get_recommendations(spark, baskets, min_confidence=min_confidence)
        )
        == expected
    )
