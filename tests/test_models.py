"""Tests for the ML jobs: holdout accuracy, no leakage of future data, and reproducibility."""

import bisect
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwatch.models.demand_shapes import cluster_demand_shapes
from shelfwatch.models.forecast import forecast_demand
from shelfwatch.models.risk import build_daily_examples
from shelfwatch.plans import planning
from shelfwatch.plans.planning import BACKTEST_AS_OF
from shelfwatch.plans.shared_sql import EARLIEST_ORDERS
from shelfwatch.sources.inputs import read_tables
from tests.support import (
    assert_rows_equal,
    at,
    collect_dicts,
    create_df,
    run_sql,
    settings,
    read_table_rows,
    collect_tuples,
    write_tables,
)

parametrize_scales = pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])


def get_first_orders(data_dir: str) -> list[dict]:
    query = (
        f"FROM {EARLIEST_ORDERS} WHERE product_id IS NOT NULL AND timestamp IS NOT NULL"
    )
    return collect_dicts(run_sql(query, data_dir))


def copy_filtered_trade_tables(data_dir: str, output_dir, is_excluded) -> str:
    """Copy the order, inventory and product tables, omitting events that match ``is_excluded``."""
    tables = {
        name: [row for row in read_table_rows(data_dir, name) if not is_excluded(row)]
        for name in ("order_events", "inventory_events")
    }
    return write_tables(
        output_dir, tables | {"products": read_table_rows(data_dir, "products")}
    )


@pytest.fixture(scope="module")
def history_dir(shop_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the shop data without orders from the holdout period."""
    holdout_ids = {
        row["id"]
        for row in get_first_orders(shop_dir)
        if row["timestamp"] >= BACKTEST_AS_OF
    }
    output_dir = tmp_path_factory.mktemp("past")
    return copy_filtered_trade_tables(
        shop_dir, output_dir, lambda row: row["id"] in holdout_ids
    )


def create_orders_df(spark, timestamps_by_product: dict[str, list]):
    rows = [
        {
            "id": f"{product_id}-{n}",
            "product_id": product_id,
            "timestamp": ts,
            "landed_ts": ts,
        }
        for product_id, timestamps in timestamps_by_product.items()
        for n, ts in enumerate(timestamps)
    ]
    return create_df(spark, "order_events", rows)


class TestForecast:
    def checked(self, spark, data_dir: str) -> list[dict]:
        orders = get_first_orders(data_dir)
        demand = Counter((row["product_id"], row["timestamp"].date()) for row in orders)
        rows = collect_dicts(planning.demand_forecast(spark, data_dir))
        assert collect_tuples(rows, "product_id", "forecast_date") == sorted(
            (product["product_id"], at(days=-days_back).date())
            for product in read_table_rows(data_dir, "products")
            for days_back in (1, 2, 3)
        )
        for row in rows:
            assert (
                row["actual_orders"] == demand[row["product_id"], row["forecast_date"]]
            )
            assert row["naive_orders"] == demand[row["product_id"], at(days=-4).date()]
            assert 0 <= row["forecast"] < math.inf
        return rows

    @parametrize_scales
    def test_outperforms_naive_baseline(self, spark, data_root, scale):
        rows = self.checked(spark, str(data_root / scale))
        model_error, naive_error = (
            sum(abs(row[prediction_col] - row["actual_orders"]) for row in rows)
            for prediction_col in ("forecast", "naive_orders")
        )
        assert model_error <= 0.9 * naive_error

    def test_handles_edge_cases(self, spark, awkward_dir):
        self.checked(spark, awkward_dir)

    def test_ignores_future_orders(self, spark, shop_dir, history_dir):
        full_df, history_df = (
            planning.demand_forecast(spark, d) for d in (shop_dir, history_dir)
        )
        assert_rows_equal(
            full_df.drop("actual_orders"), history_df.drop("actual_orders")
        )

    def test_learns_weekly_seasonality(self, spark):
        def get_daily_sales(day: int) -> int:
            return 300 if at(days=day).weekday() == 5 else 100

        history = [
            at(days=day) for day in range(-28, 0) for _ in range(get_daily_sales(day))
        ]
        products_df = create_df(spark, "products", [{"product_id": "p"}])
        result_df = forecast_demand(
            create_orders_df(spark, {"p": history}), products_df, at().date(), days=7
        )
        forecasts = [
            row[1] for row in collect_tuples(result_df, "forecast_date", "forecast")
        ]
        assert forecasts == pytest.approx(
            [get_daily_sales(day) for day in range(7)], rel=0.1
        )


class TestStockoutRisk:
    def checked(self, spark, data_dir: str) -> list[dict]:
        failures = {
            (row["product_id"], row["timestamp"].date())
            for row in read_table_rows(data_dir, "order_events")
            if row["order_status"] == "failed" and row["timestamp"]
        }
        rows = collect_dicts(planning.stockout_risk_model(spark, data_dir))
        assert len(rows) == 3 * len(read_table_rows(data_dir, "products"))
        for row in rows:
            assert row["had_failure"] == (
                (row["product_id"], row["risk_date"]) in failures
            )
            assert 0 <= row["probability"] <= 1
        return rows

    @parametrize_scales
    def test_meets_minimum_auc(self, spark, data_root, scale):
        rows = self.checked(spark, str(data_root / scale))
        negative_scores = sorted(
            row["probability"] for row in rows if not row["had_failure"]
        )
        positive_scores = [row["probability"] for row in rows if row["had_failure"]]
        concordant_pairs = sum(
            bisect.bisect_left(negative_scores, score) for score in positive_scores
        )
        assert concordant_pairs >= 0.8 * len(negative_scores) * len(positive_scores)

    def test_handles_edge_cases(self, spark, awkward_dir):
        self.checked(spark, awkward_dir)

    def test_risk_is_near_zero_without_failed_orders(
        self, spark, awkward_dir, tmp_path
    ):
        no_failures_dir = copy_filtered_trade_tables(
            awkward_dir, tmp_path, lambda row: row.get("order_status") == "failed"
        )
        assert all(
            row["probability"] < 0.01 for row in self.checked(spark, no_failures_dir)
        )

    @pytest.mark.parametrize("days_back", [3, 2])
    def test_ignores_rows_landed_after_cutoff(
        self, spark, shop_dir, tmp_path, days_back
    ):
        cutoff = at(days=-days_back)
        snapshot_dir = copy_filtered_trade_tables(
            shop_dir, tmp_path, lambda row: row["landed_ts"] >= cutoff
        )
        full_df, snapshot_df = (
            planning.stockout_risk_model(spark, data_dir).filter(
                f"risk_date <= '{cutoff.date()}'"
            )
            for data_dir in (shop_dir, snapshot_dir)
        )
        assert_rows_equal(full_df.drop("had_failure"), snapshot_df.drop("had_failure"))


class TestDemandShapes:
    def checked(self, spark, data_dir: str) -> float:
        """Validate the clustering and return the fraction of variance unexplained."""
        counts = defaultdict(lambda: np.zeros(24))
        for row in get_first_orders(data_dir):
            counts[row["product_id"]][row["timestamp"].hour] += 1
        rows = collect_dicts(planning.demand_shape_clusters(spark, data_dir))
        assert collect_tuples(rows, "product_id", "order_count", "peak_hour") == sorted(
            (key, hourly.sum(), hourly.argmax())
            for key, hourly in counts.items()
            if hourly.sum() >= 20
        )
        profiles = np.array(
            [counts[row["product_id"]] / row["order_count"] for row in rows]
        )
        cluster_ids, labels = np.unique(
            [row["cluster"] for row in rows], return_inverse=True
        )
        centroids = np.array(
            [profiles[labels == n].mean(axis=0) for n in range(len(cluster_ids))]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(rows)), labels]
        assert set(cluster_ids) <= {0, 1, 2, 3}
        assert [row["distance"] for row in rows] == pytest.approx(
            list(assigned_distances)
        )
        assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
        return (assigned_distances**2).sum() / (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()

    @parametrize_scales
    def test_explains_most_of_the_variance(self, spark, data_root, scale):
        assert self.checked(spark, str(data_root / scale)) <= 0.4

    def test_handles_edge_cases(self, spark, awkward_dir):
        self.checked(spark, awkward_dir)

    def test_does_not_depend_on_row_order(self, spark, shop_dir, tmp_path):
        orders = read_table_rows(shop_dir, "order_events")
        reversed_dir = write_tables(tmp_path, {"order_events": orders[::-1]})
        assert_rows_equal(
            *(
                planning.demand_shape_clusters(spark, d)
                for d in (shop_dir, reversed_dir)
            )
        )

    def test_does_not_depend_on_partition_count(self, spark, shop_dir):
        expected = collect_tuples(
            planning.demand_shape_clusters(spark, shop_dir), "product_id", "cluster"
        )
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            uncoalesced_df = planning.demand_shape_clusters(spark, shop_dir)
        assert len(uncoalesced_df.inputFiles()) > 1
        assert collect_tuples(uncoalesced_df, "product_id", "cluster") == expected

    def test_handles_fewer_distinct_profiles_than_clusters(self, spark):
        timestamps_by_product = {
            "a": [at(hours=3)] * 20,
            "b": [at(hours=3)] * 25,
            "rare": [at()] * 19,
        }
        result_df = cluster_demand_shapes(
            create_orders_df(spark, timestamps_by_product)
        )
        assert collect_tuples(result_df) == [("a", 20, 3, 0, 0.0), ("b", 25, 3, 0, 0.0)]


class TestRecommendations:
    def checked(self, spark, data_dir: str) -> tuple[int, int]:
        """Validate the recommendations and return the model and popularity baseline hit counts."""
        catalogue = {row["product_id"] for row in read_table_rows(data_dir, "products")}
        history = defaultdict(set)
        holdout = defaultdict(set)
        affected_customers = set()
        for row in get_first_orders(data_dir):
            if row["customer_id"] is not None and row["product_id"] in catalogue:
                is_history = row["timestamp"] < BACKTEST_AS_OF
                (history if is_history else holdout)[row["customer_id"]].add(
                    row["product_id"]
                )
                if is_history and row["order_status"] == "failed":
                    affected_customers.add(row["customer_id"])
        customer_counts = Counter(
            key for products in history.values() for key in products
        )
        popularity_ranking = sorted(
            catalogue, key=lambda key: (-customer_counts[key], key)
        )

        recommendations = defaultdict(list)
        for customer, *recommendation in collect_tuples(
            planning.substitute_recommendations(spark, data_dir)
        ):
            recommendations[customer].append(recommendation)
        assert recommendations and recommendations.keys() <= affected_customers
        hits = baseline_hits = 0
        for customer in affected_customers:
            rows, unseen_products = (
                recommendations[customer],
                catalogue - history[customer],
            )
            products, scores = {row[1] for row in rows}, [row[2] for row in rows]
            assert [row[0] for row in rows] == list(
                range(1, min(5, len(unseen_products)) + 1)
            )
            assert len(products) == len(rows) and products <= unseen_products
            assert scores == sorted(scores, reverse=True) and all(
                map(math.isfinite, scores)
            )
            hits += len(products & holdout[customer])
            baseline_products = [
                key for key in popularity_ranking if key in unseen_products
            ][:5]
            baseline_hits += len(holdout[customer].intersection(baseline_products))
        return hits, baseline_hits

    @parametrize_scales
    def test_outperforms_popularity_baseline(self, spark, data_root, scale):
        hits, baseline_hits = self.checked(spark, str(data_root / scale))
        assert hits >= 1.4 * baseline_hits

    def test_recommends_remaining_products_in_small_catalogue(
        self, spark, awkward_dir, tiny_slices
    ):
        self.checked(spark, awkward_dir)

    def test_ignores_future_orders(self, spark, shop_dir, history_dir):
        job = planning.substitute_recommendations
        assert_rows_equal(job(spark, shop_dir), job(spark, history_dir))


def test_forecast_includes_two_month_old_order(spark):
    orders_df = create_orders_df(spark, {"a": [at(days=-60)]})
    products_df = create_df(spark, "products", [{"product_id": "a"}])
    assert all(
        row["forecast"] > 0
        for row in collect_dicts(forecast_demand(orders_df, products_df, at().date()))
    )


def test_limiting_training_window_does_not_change_features(spark, shop_dir):
    tables = read_tables(
        spark, shop_dir, "order_events", "inventory_events", "products"
    )
    full_df, recent_df = (
        build_daily_examples(*tables, BACKTEST_AS_OF.date(), 1, days)
        for days in (None, 2)
    )
    assert collect_tuples(recent_df) == collect_tuples(
        full_df.filter("risk_date >= DATE '2025-03-12'")
    )
