"""Tests for lost sales estimates and restock plans, using a simulated shop with known demand."""

import random
from collections import Counter

import pytest

from shelfwatch.models.replenishment import (
    estimate_lost_sales,
    apply_supplier_terms,
    plan_restocks,
)
from shelfwatch.plans import planning
from tests.support import at, collect_dicts, create_df

# Hours in which each product is out of stock, relative to the check time.
STOCKOUT_HOURS = {
    "by day": [
        hour for day in (-9, -6, -3) for hour in range(24 * day + 8, 24 * day + 20)
    ],
    "by night": [
        hour for day in (-9, -6, -3) for hour in range(24 * day - 4, 24 * day + 8)
    ],
    "still out": list(range(-96, 0)),
}
FINAL_STOCK = {"by day": 100, "by night": 900, "still out": 0, "overstocked": 10**6}
PRODUCTS = [*FINAL_STOCK, *(f"other {n}" for n in range(12))]
DAILY_UNITS = 2 * 12 * (8 + 1)


@pytest.fixture(scope="module")
def shop(spark):
    """Return orders, inventory movements, the catalogue and the true lost units per product.

    Every customer wants two units, and most visit during the day. During a stockout, a third
    of the customers place two failed orders each; the rest place none.
    """
    rng = random.Random(1)
    orders = []
    movements = []
    lost_units = Counter()

    def append_event(table: list, product: str, hour: float, **fields) -> None:
        ts = at(hours=hour)
        table.append(
            {"id": str(len(table)), "product_id": product, "timestamp": ts} | fields
        )
        table[-1]["landed_ts"] = ts

    for product in PRODUCTS:
        for hour in range(-14 * 24, 0):
            is_stockout = hour in STOCKOUT_HOURS.get(product, [])
            stock_level = 0 if is_stockout else FINAL_STOCK.get(product) or 500
            append_event(movements, product, hour, quantity_after=stock_level)
            for _ in range(
                rng.randint(6, 10) if 8 <= hour % 24 < 20 else rng.randint(0, 2)
            ):
                visit = {"hour": hour + rng.random(), "customer_id": f"c{len(orders)}"}
                if not is_stockout:
                    append_event(
                        orders, product, order_status="completed", quantity=2, **visit
                    )
                    continue
                lost_units[product] += 2
                for _ in range(rng.choice([0, 0, 2])):
                    append_event(
                        orders, product, order_status="failed", quantity=0, **visit
                    )
    catalogue = [
        dict(product_id=key, price=5.0, opening_stock=0) for key in [*PRODUCTS, "idle"]
    ]
    return (
        create_df(spark, "order_events", orders + orders[::10]),
        create_df(spark, "inventory_events", movements),
        create_df(spark, "products", catalogue),
        lost_units,
    )


def test_lost_sales_estimate_is_close_to_true_unmet_demand(shop):
    *tables, lost_units = shop
    rows = {
        row["product_id"]: row
        for row in collect_dicts(estimate_lost_sales(*tables, at()))
    }
    assert {
        key for key, row in rows.items() if row["hidden_units"]
    } == STOCKOUT_HOURS.keys()
    for product, hours in STOCKOUT_HOURS.items():
        row = rows[product]
        assert row["sold_out_hours"] == len(hours)
        assert row["hidden_units"] == pytest.approx(
            lost_units[product], rel=0.12, abs=15
        )
        assert row["attempted_units"] == pytest.approx(
            lost_units[product] / 3, rel=0.2, abs=15
        )
        assert row["silent_units"] == pytest.approx(
            row["hidden_units"] - row["attempted_units"]
        )


def test_restocks_cover_lead_time_and_order_cycle_and_are_scheduled_on_time(shop):
    rows = {
        row["product_id"]: row for row in collect_dicts(plan_restocks(*shop[:3], at()))
    }
    assert "overstocked" not in rows and "idle" not in rows
    assert [rows[key]["urgency"] for key in STOCKOUT_HOURS] == [
        "order_now",
        "order_soon",
        "sold_out",
    ]
    assert rows["by day"]["order_by"] == rows["still out"]["order_by"] == at()
    assert at(days=2) < rows["by night"]["order_by"] < at(days=900 / DAILY_UNITS - 1)
    assert rows["still out"]["failed_orders_24h"] > 0
    for product in STOCKOUT_HOURS:
        assert rows[product]["daily_units"] == pytest.approx(DAILY_UNITS, rel=0.1)
    assert 8 * DAILY_UNITS * 0.9 < rows["still out"]["order_quantity"] < 9 * DAILY_UNITS


def test_restocks_respect_supplier_lead_time_and_pack_size(spark, shop):
    terms = [
        ("by night", 1, 10, None, 7),
        ("by day", 2, -1, 5001, 1000),
        ("idle", 3, 1, 1, 1),
    ]
    suppliers = create_df(spark, "product_suppliers", terms)
    plan = plan_restocks(*shop[:3], at(), suppliers=suppliers)
    rows = {
        row["product_id"]: row
        for row in collect_dicts(apply_supplier_terms(plan, suppliers))
    }
    long_lead_time, high_min_order, no_supplier = (
        rows[key] for key in ("by night", "by day", "still out")
    )
    assert long_lead_time["urgency"] == "order_now"
    assert 0 <= 7 * long_lead_time["packs"] - long_lead_time["needed_units"] < 7
    assert (high_min_order["packs"], high_min_order["order_quantity"]) == (6, 6000)
    assert (
        no_supplier["order_quantity"] == no_supplier["needed_units"]
        and "idle" not in rows
    )


@pytest.mark.parametrize("folder", ["shop_dir", "awkward_dir"])
def test_estimates_and_restock_plans_stay_within_bounds_on_dirty_data(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    estimates = collect_dicts(planning.hidden_demand_estimate(spark, data_dir))
    plan = collect_dicts(planning.restock_plan(spark, data_dir))
    for rows in (estimates, plan):
        assert len({row["product_id"] for row in rows}) == len(rows) > 0
    for row in estimates:
        assert 0 <= row["traffic_missed"] <= 1 and 0 < row["sold_out_hours"] <= 14 * 24
        assert 0 <= row["attempted_units"] <= row["hidden_units"] < float("inf")
    assert all(
        row["order_quantity"] > 0 and at() <= row["order_by"] < at(days=7)
        for row in plan
    )


def test_lost_sales_are_not_overestimated_for_flash_sale_product(spark, shop_dir):
    estimates = planning.hidden_demand_estimate(spark, shop_dir)
    best_seller = max(collect_dicts(estimates), key=lambda row: row["units_sold"])
    assert best_seller["traffic_missed"] > 0.5
    assert best_seller["silent_units"] < best_seller["units_sold"]


def test_long_running_stockout_reports_lost_sales_and_triggers_restock(spark):
    def make_event(event_id: str, day: float, **fields) -> dict:
        return (
            dict(id=event_id, product_id="gone", timestamp=at(days=day), landed_ts=at())
            | fields
        )

    sale = {"order_status": "completed", "quantity": 2}
    orders = [make_event(f"a{day}", day, **sale) for day in range(-90, -20)]
    orders += [
        make_event(f"b{day}", day, **sale, product_id="other") for day in range(-90, 0)
    ]
    orders += [
        make_event(f"c{n}", -19.5, order_status="failed", customer_id=str(n))
        for n in range(20)
    ]
    tables = (
        create_df(spark, "order_events", orders),
        create_df(
            spark, "inventory_events", [make_event("last", -20, quantity_after=0)]
        ),
        create_df(spark, "products", [{"product_id": "gone", "opening_stock": 140}]),
    )
    [estimate] = collect_dicts(estimate_lost_sales(*tables, at()))
    assert (estimate["sold_out_hours"], estimate["units_sold"]) == (20 * 24, 140)
    assert estimate["hidden_units"] >= estimate["attempted_units"] == 40
    [proposal] = collect_dicts(plan_restocks(*tables, at()))
    assert proposal["urgency"] == "sold_out" and proposal["order_quantity"] >= 16
