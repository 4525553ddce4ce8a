"""Tests comparing order admission, the ledger and service levels with a sequential simulation."""

import itertools
import random
import re
import time

import pytest

from shelfwatch.operators.admission import admit_requests, build_stock_movements
from shelfwatch.operators.service_level import compute_stock_for_service_level
from shelfwatch.plans import admission, admission_sql
from shelfwatch.streaming.orders import OrderIntake
from tests import plain
from tests.support import (
    assert_rows_equal,
    at,
    collect_dicts,
    create_df,
    run_sql,
    collect_tuples,
    write_tables,
)

MAX_LONG = 2**63 - 1


def create_admission_inputs(spark, products: dict[str, tuple[int, list[int]]]):
    """Build request and product DataFrames from each product's opening stock and quantities."""
    requests = [
        dict(
            id=f"{product_id}-{n:04}",
            product_id=product_id,
            requested_quantity=quantity,
            timestamp=at(n // 3),
        )
        for product_id, (_, quantities) in products.items()
        for n, quantity in enumerate(quantities)
    ]
    random.Random(0).shuffle(requests)
    requests += requests[:5]
    product_rows = [
        dict(product_id=product_id, opening_stock=stock)
        for product_id, (stock, _) in products.items()
    ]
    return create_df(spark, "order_requests", requests), create_df(
        spark, "products", product_rows
    )


def test_small_request_completes_after_larger_request_fails(spark):
    orders_df = admit_requests(
        *create_admission_inputs(spark, {"p": (5, [3, 3, 1, 2, 1, 1])})
    )
    assert [
        row[1:]
        for row in collect_tuples(
            orders_df, "id", "order_status", "quantity", "stock_after"
        )
    ] == [
        ("completed", 3, 2),
        ("failed", 0, 2),
        ("completed", 1, 1),
        ("failed", 0, 1),
        ("completed", 1, 0),
        ("failed", 0, 0),
    ]
    assert collect_tuples(
        build_stock_movements(orders_df),
        "request_id",
        "quantity_before",
        "quantity_after",
    ) == [
        ("p-0000", 5, 2),
        ("p-0002", 2, 1),
        ("p-0004", 1, 0),
    ]


@pytest.mark.parametrize(
    "products",
    [
        {
            "runs out": (301, [2, 3, 1] * 100),
            "plenty": (999, [3] * 60),
            "none": (0, [1] * 60),
        },
        {"odd unit left for the very last": (101, [2] * 200 + [1])},
        {"large request fails early": (500, [2] * 20 + [470] + [2] * 300)},
        {
            "every other just too large": (
                60,
                [q for n in range(70) for q in (1, 60 - n % 60)],
            )
        },
        {
            "beyond 64 bits in sum": (
                MAX_LONG,
                [1, MAX_LONG, MAX_LONG - 5, MAX_LONG, 3] * 8,
            ),
            "debt": (-3, [1] * 30),
        },
    ],
    ids=lambda products: next(iter(products)),
)
def test_partitioned_admission_matches_sequential_reference(
    spark, tiny_slices, products
):
    expected = []
    for product_id, (stock, quantities) in products.items():
        allocations = plain.admit(stock, quantities)
        for n, total_sold in enumerate(itertools.accumulate(allocations)):
            expected.append(
                (f"{product_id}-{n:04}", allocations[n], stock - total_sold)
            )
    orders_df = admit_requests(*create_admission_inputs(spark, products))
    assert collect_tuples(orders_df, "id", "quantity", "stock_after") == sorted(
        expected
    )


def test_stock_carries_over_between_arrow_batches(spark):
    quantities = [2, 3] * 9000
    orders_df = admit_requests(
        *create_admission_inputs(spark, {"p": (40_001, quantities)})
    )
    assert sum(row["quantity"] for row in collect_dicts(orders_df)) == sum(
        plain.admit(40_001, quantities)
    )


def test_ledger_has_one_deterministic_movement_per_completed_request(
    spark, awkward_dir
):
    ledger_df = admission.inventory_ledger(spark, awkward_dir)
    expected_sql = f"""
        SELECT id AS request_id, product_id, product_name, category,
            stock_after + quantity AS quantity_before, stock_after AS quantity_after,
            'reduction' AS movement_type, timestamp
        FROM ({admission_sql.ORDER_ADMISSION}) WHERE order_status = 'completed'"""
    assert_rows_equal(
        ledger_df.drop("inventory_id"), run_sql(expected_sql, awkward_dir)
    )
    ids = [row["inventory_id"] for row in collect_dicts(ledger_df)]
    assert len(set(ids)) == len(ids) and all(
        re.fullmatch("INV-[0-9A-F]{8,}", key) for key in ids
    )
    assert_rows_equal(admission.inventory_ledger(spark, awkward_dir), ledger_df)


@pytest.mark.parametrize("percent", [95, 60, 100])
def test_finds_minimum_stock_for_non_monotonic_service_level(
    spark, tiny_slices, percent
):
    rng = random.Random(percent)
    quantity_pools = [
        [1, 2, 3],
        [1, 1, 1, 2, 40],
        [1, 2, 4, 8, 16, 32],
        [5, 6],
        range(1, 30),
    ]
    products = {
        f"p{n}": (
            rng.randrange(80),
            rng.choices(rng.choice(quantity_pools), k=rng.randint(1, 45)),
        )
        for n in range(150)
    }
    products["hot"] = (10, rng.choices([1, 1, 2, 3, 48], k=400))
    expected = []
    for product_id, (opening_stock, quantities) in products.items():
        for stock in itertools.count():
            completed = sum(map(bool, plain.admit(stock, quantities)))
            if 100 * completed >= percent * len(quantities):
                break
        expected.append(
            (
                product_id,
                len(quantities),
                stock,
                completed,
                opening_stock,
                max(stock - opening_stock, 0),
            )
        )
    assert collect_tuples(
        compute_stock_for_service_level(
            *create_admission_inputs(spark, products), percent
        )
    ) == sorted(expected)


def test_service_level_allows_oversized_requests_to_fail(spark):
    result_df = compute_stock_for_service_level(
        *create_admission_inputs(spark, {"p": (0, [1, MAX_LONG, MAX_LONG] + [2] * 37)})
    )
    assert collect_tuples(result_df, "needed_stock", "completed_requests") == [(75, 38)]


def test_service_level_avoids_quadratic_time_on_wide_quantity_range(spark):
    rng = random.Random(0)
    quantities = [int(10 ** rng.uniform(0, 12)) for _ in range(9999)]
    start_time = time.monotonic()
    [row] = collect_dicts(
        compute_stock_for_service_level(
            *create_admission_inputs(spark, {"p": (0, quantities)})
        )
    )
    assert time.monotonic() - start_time < 30
    at_minimum, below_minimum = (
        plain.admit(row["needed_stock"] - shortfall, quantities) for shortfall in (0, 1)
    )
    assert sum(map(bool, below_minimum)) < sum(map(bool, at_minimum)) == 9500


def test_partitioned_admission_applies_restocks(
    spark, tiny_slices, workspace, tmp_path
):
    rng = random.Random(0)
    requests = []
    restocks = []
    expected_orders = []
    expected_ledger = []
    for product_id, stock, restock_quantity in [
        ("scarce", 5, 9),
        ("vast", MAX_LONG, MAX_LONG),
        ("in debt", -30, 4),
    ]:
        for n in range(90):
            key = {"id": f"{product_id}-{n:03}", "product_id": product_id}
            if n % 7 == 6:
                levels = {"quantity_before": 0, "quantity_after": restock_quantity}
                restocks.append(
                    key | levels | {"movement_type": "restock", "landed_ts": at(n)}
                )
                stock += restock_quantity
                expected_ledger.append(
                    (key["id"], "restock", stock if stock <= MAX_LONG else None)
                )
            requested = rng.choice(
                [1, 2, 3, MAX_LONG if product_id == "vast" and n > 40 else 2]
            )
            requests.append(key | {"requested_quantity": requested, "timestamp": at(n)})
            stock -= (allocated := requested if requested <= stock else 0)
            expected_orders.append(
                (key["id"], allocated, stock if stock <= MAX_LONG else None)
            )
            expected_ledger += [
                (key["id"], "reduction", expected_orders[-1][2])
            ] * bool(allocated)
    opening_stock = {"scarce": 5, "vast": MAX_LONG, "in debt": -30}
    products = [
        {"product_id": key, "opening_stock": stock}
        for key, stock in opening_stock.items()
    ]
    tables = {
        "order_requests": requests,
        "inventory_events": restocks * 2,
        "products": products,
    }
    data_dir = write_tables(tmp_path / "input", tables)
    orders_df = admission.live_order_intake(spark, data_dir, workspace.root.path)
    assert collect_tuples(orders_df, "id", "quantity", "stock_after") == sorted(
        expected_orders
    )
    movements_df = OrderIntake(workspace).movements.read()
    assert collect_tuples(
        movements_df, "id", "movement_type", "quantity_after"
    ) == sorted(expected_ledger)
