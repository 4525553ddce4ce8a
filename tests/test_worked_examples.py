"""Hand-calculated test cases for ties, nulls and boundary values, with their expected rows."""

from datetime import timedelta

import pytest

from shelfwatch.catalog import JOBS
from tests.support import at, collect_tuples, write_tables

MAX_LONG = 2**63 - 1
ORDERS_SUBSCRIPTION = "orders-events-sub"


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    """Build row dicts, converting offsets in seconds from the check time to timestamps."""

    def convert_value(name: str, value):
        is_timestamp = name in ("timestamp", "wall_time") or name.endswith("_ts")
        return at(value) if is_timestamp and value is not None else value

    records = [
        defaults | dict(zip(columns.split(), row, strict=True)) for row in values
    ]
    return [
        {name: convert_value(name, value) for name, value in row.items()}
        for row in records
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, columns: str, **tables) -> list[tuple]:
        return collect_tuples(
            JOBS[job](spark, write_tables(tmp_path, tables)), *columns.split()
        )

    return run_job


def test_deduplication_orders_by_event_time_then_id_then_landing_time(run):
    orders = rows(
        "order_id id timestamp landed_ts quantity",
        ("dated", "a", None, 0, 1),
        ("dated", "b", 9, 1, 2),
        ("tied", "a", 5, 2, 3),
        ("tied", "Z", 5, 4, 4),
        ("tied", "Z", 5, 3, 5),
        ("tied", "Z", 5, 3, 5),
        (None, "c", 2, 0, 6),
        (None, "d", 1, 0, 7),
    )
    actual = run("dedup_orders", "order_id quantity copies", order_events=orders)
    assert actual == [(None, 7, 2), ("dated", 2, 2), ("tied", 5, 4)]


def test_current_stock_uses_latest_version_of_latest_movement(run):
    movements = rows(
        "product_id id timestamp landed_ts quantity_after",
        ("tied", "a", 5, 9, 7),
        ("tied", "b", 5, 0, -1),
        ("withdrawn", "c", 1, 0, 4),
        ("withdrawn", "d", 2, 0, 0),
        ("withdrawn", "d", 2, 1, None),
        ("undated", "e", None, 0, 0),
        ("unlisted", "f", 1, 0, 3),
    )
    products = rows(
        "product_id opening_stock", ("tied", 9), ("withdrawn", 9), ("undated", 9)
    )
    columns = "product_id stock last_movement_ts sold_out"
    assert run(
        "current_stock", columns, inventory_events=movements, products=products
    ) == [
        ("tied", -1, at(5), True),
        ("undated", 9, None, False),
        ("withdrawn", 4, at(1), False),
    ]


# Covers an ack exactly at the threshold, two adjacent overdue intervals (one duplicated),
# a disjoint interval, and an ack after the check time.
DELIVERIES = rows(
    "message_id publish_ts ack_ts",
    (1, -5000, -4700),
    (2, -4000, -3600),
    (2, -4000, -3600),
    (3, -3900, -3000),
    (4, -3299, -2998.5),
    (5, -301, 50),
    subscription=ORDERS_SUBSCRIPTION,
)


def test_backlog_episodes_merge_adjacent_intervals_and_stay_open_while_pending(run):
    columns = "fired_ts recovered_ts overdue_messages peak_age_seconds"
    assert run("backlog_episodes", columns, delivery_log=DELIVERIES) == [
        (at(-3700), at(-3000), 2, 900.0),
        (at(-2999), at(-2998.5), 1, 300.5),
        (at(-1), None, 1, 301.0),
    ]


def test_backlog_impact_includes_late_orders_on_episode_boundaries(run):
    orders = rows(
        "id timestamp landed_ts order_status product_id",
        ("opens", -4001, -3700, "failed", "p"),
        ("closes", -3400, -3000, "failed", None),
        ("in time", -3500, -3200, "failed", "q"),
        ("in time", -3500, -3100, "failed", "q"),
        ("open end", 0, 9000, "completed", "p"),
    )
    columns = (
        "fired_ts late_orders late_failed_orders failed_products max_delay_seconds"
    )
    assert run(
        "backlog_impact", columns, delivery_log=DELIVERIES, order_events=orders
    ) == [
        (at(-3700), 2, 2, 1, 400.0),
        (at(-2999), 0, 0, 0, None),
        (at(-1), 1, 0, 0, 9000.0),
    ]


def test_backlog_alert_fires_only_above_five_minutes(run):
    messages = [(1, -480, -60), (2, -130, -120), (3, -100, -200), (4, 0, None)]
    deliveries = rows("message_id publish_ts ack_ts", *messages, subscription="s")
    columns = "minute_ts pending_messages oldest_age_seconds firing"
    assert run("backlog_timeline", columns, delivery_log=deliveries)[5:] == [
        (at(-180), 1, 300.0, False),
        (at(-120), 1, 360.0, True),
        (at(-60), 0, 0.0, False),
        (at(), 1, 0.0, False),
    ]


def test_polling_double_counts_boundary_orders_and_misses_late_orders(run):
    timings = [
        ("once", 10, 300),
        ("boundary", 0, 0),
        ("late", 10, 300.5),
        ("undated", None, 0),
    ]
    orders = rows("id timestamp landed_ts", *timings, order_status="failed")
    assert run(
        "polling_blind_spots", "id delay_seconds times_seen", order_events=orders
    ) == [
        ("boundary", 0.0, 2),
        ("late", 290.5, 0),
    ]


def test_version_history_continues_after_delete_and_ignores_empty_updates(run):
    changes = rows(
        "change_id operation_type wall_time full_document",
        (1, "insert", 10, {"quantity": 1}),
        (2, "update", 20, None),
        (3, "delete", 30, None),
        (4, "replace", 5, {"quantity": 2}),
        (5, "Delete", 50, None),
        document_id="d",
    )
    columns = "version quantity valid_from valid_to ended_by is_current"
    assert run("order_version_history", columns, order_changes=changes) == [
        (1, 1, at(10), at(30), "delete", False),
        (2, 2, at(5), None, None, True),
    ]


def test_audit_accepts_boundary_values_and_flags_nulls_once(run):
    orders = rows(
        "id order_status quantity price timestamp category",
        ("clean", "completed", 3, 0.01, 0, None),
        ("null", "completed", None, None, 0, None),
        ("several", "failed", 1, float("nan"), 1e-6, ""),
        ("shouted", "FAILED", 9, 1.0, 0, None),
        order_id="o",
        product_id="p",
        landed_ts=0,
    )
    products = [{"product_id": "p", "opening_stock": 1}]
    assert run(
        "order_value_audit", "id rule", order_events=orders, products=products
    ) == [
        ("null", "null_field"),
        ("several", "bad_price"),
        ("several", "bad_quantity"),
        ("several", "catalogue_mismatch"),
        ("several", "future_dated"),
        ("shouted", "unknown_status"),
    ]


def test_ledger_breaks_detects_dropped_movements_and_ignores_redeliveries(run):
    movements = rows(
        "id timestamp landed_ts quantity_before quantity_after",
        ("b", 1, 0, 8, 7),
        ("a", 1, 1, 9, 8),
        ("a", 1, 2, 9, 8),
        ("c", 2, 0, None, 5),
        ("d", 3, 0, 5, 4),
        product_id="p",
    )
    actual = run(
        "ledger_breaks", "id previous_id difference", inventory_events=movements
    )
    assert actual == [("d", "b", -2)]


def test_movement_matches_latest_order_within_two_seconds(run):
    defaults = {
        "product_id": "p",
        "order_status": "completed",
        "quantity": 2,
        "landed_ts": 0,
    }
    orders = rows(
        "id timestamp",
        ("early", 7.999999),
        ("edge", 8),
        ("a", 10),
        ("b", 10),
        **defaults,
    )
    movements = rows(
        "id timestamp quantity_before",
        ("tie", 10, 2),
        ("other size", 10, 3),
        ("unknown size", 10, None),
        product_id="p",
        movement_type="reduction",
        quantity_after=0,
        landed_ts=0,
    )
    tables = {"order_events": orders, "inventory_events": movements}
    columns = "movement_id candidates matched_id lag_seconds"
    assert run("match_movements_to_orders", columns, **tables) == [
        ("other size", 0, None, None),
        ("tie", 3, "b", 0.0),
        ("unknown size", 0, None, None),
    ]


def test_lost_revenue_uses_typical_quantity_for_failed_orders(run):
    orders = rows(
        "id product_id order_status quantity price",
        ("a", "p", "completed", 1, 10.0),
        ("b", "p", "completed", 3, float("inf")),
        ("c", "p", "failed", 0, 15.0),
        ("d", "p", "failed", 0, -1.0),
        ("e", "never sold", "failed", 0, None),
        landed_ts=0,
    )
    assert run("lost_revenue", "", order_events=orders) == [
        ("never sold", 1, 1.0, 0.0, 0.0, None),
        ("p", 2, 2.0, 10.0, 30.0, 0.75),
    ]


def test_customer_reaction_window_is_thirty_minutes_inclusive(run):
    orders = rows(
        "id customer_id timestamp product_id order_status",
        ("a1", "recovers", 0, "p", "failed"),
        ("a2", "recovers", 1800, "p", "completed"),
        ("b1", "switches", 0, "p", "failed"),
        ("b2", "switches", 0, "q", "completed"),
        ("c1", "too late", 0, "p", "failed"),
        ("c2", "too late", 1800.000001, "p", "completed"),
        ("d1", "unserved", 0, "p", "failed"),
        ("d2", "unserved", 1, "p", None),
        ("e1", None, 0, "p", "failed"),
        landed_ts=0,
    )
    assert run("customer_reaction", "", order_events=orders) == [("p", 4, 1, 1, 1, 1)]


def test_update_retracts_order_from_previous_day_and_product(spark, tmp_path):
    batches = [[("a", "p", -1, 0, 2), ("b", None, None, 0, 1)], [("a", "q", 1, 5, 3)]]
    for batch_id, batch in enumerate(batches):
        columns = "id product_id timestamp landed_ts quantity"
        orders = rows(columns, *batch, order_status="completed", price=1.5)
        data_dir = write_tables(tmp_path / "input", {"order_events": orders}, batch_id)
        report_df = JOBS["refresh_sales_report"](
            spark, data_dir, str(tmp_path / "work")
        )
        day, product, units = (
            (at() - timedelta(days=1), "p", 2) if batch_id == 0 else (at(), "q", 3)
        )
        assert collect_tuples(report_df) == [
            (None, None, 1, 0, 1, 1.5),
            (day.date(), product, 1, 0, units, 1.5 * units),
        ]


@pytest.mark.parametrize(
    "job, column",
    [
        ("stream_sales_velocity", "units"),
        ("fast_sellers", "units"),
        ("stock_cover", "units_24h"),
        ("sales_stock_reconciliation", "units_sold"),
        ("refresh_sales_report", "units"),
    ],
)
def test_long_sum_overflow_returns_null_without_affecting_other_products(
    run, job, column
):
    defaults = {"order_status": "completed", "timestamp": -60, "landed_ts": -60}
    sales = [("a", "vast", MAX_LONG), ("b", "vast", 1), ("c", "usual", 2)]
    products = rows("product_id opening_stock", ("vast", 5), ("usual", 5))
    tables = {
        "order_events": rows("id product_id quantity", *sales, **defaults),
        "products": products,
    }
    assert set(run(job, f"product_id {column}", **tables)) == {
        ("vast", None),
        ("usual", 2),
    }
