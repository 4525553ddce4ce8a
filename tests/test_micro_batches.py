"""Tests that micro-batches avoid redundant scans, shuffles and recomputation."""

from shelfwatch.catalog import JOBS
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.orders import OrderIntake
from tests.support import at, in_order, rows_moved, collect_tuples, write_tables

NUM_ROWS = 3000


def run_load(spark, base_dir, job: str, part: int, **tables):
    """Append a file to each input table and run the job to process the new rows."""
    return JOBS[job](
        spark, write_tables(base_dir / "input", tables, part), str(base_dir / "work")
    )


def sales(part: int) -> list[dict]:
    sale = {"product_id": "p", "order_status": "completed", "quantity": 1, "price": 2.0}
    sale |= dict.fromkeys(["timestamp", "landed_ts"], at(part))
    return [
        sale | dict.fromkeys(["id", "order_id"], f"{part}-{n}") for n in range(NUM_ROWS)
    ]


def test_sales_report_does_not_reread_or_recompute_batch(spark, tmp_path):
    for part in range(2):
        with rows_moved(spark) as metrics:
            orders = sales(part)
            report_df = run_load(
                spark, tmp_path, "refresh_sales_report", part, order_events=orders
            )
        assert collect_tuples(report_df, "completed_orders") == [
            ((part + 1) * NUM_ROWS,)
        ]
        # Reads cover the current batch and the earlier orders from the same day.
        assert metrics["read"] // NUM_ROWS == part + 1
        assert metrics["fetched"] == metrics["shuffled"]


def test_sales_report_handles_null_keys_and_duplicates_across_batches(spark, tmp_path):
    columns = ["id", "product_id", "timestamp", "landed_ts", "order_status", "quantity"]
    day = at().date()
    batches = [
        ([], []),
        (
            [
                (None, None, None, at(1), "completed", 1),
                ("a", None, None, at(1), "failed", 0),
            ]
            * 2
            + [
                ("b", "p", at(), at(1), "completed", 4),
                ("c", "q", at(), at(1), "completed", None),
            ],
            [
                (None, None, 1, 1, 1, 2.0),
                (day, "p", 1, 0, 4, 8.0),
                (day, "q", 1, 0, 0, 0.0),
            ],
        ),
        (
            [
                (None, "p", at(), at(2), "completed", 2),
                ("c", "q", at(), at(2), None, 5),
            ],
            [(None, None, 0, 1, 0, 0.0), (day, "p", 2, 0, 6, 12.0)],
        ),
        (
            [
                (None, None, None, at(3), "completed", 3),
                ("b", "r", at(days=-1), at(), "failed", 0),
            ],
            [(None, None, 1, 1, 3, 6.0), (day, "p", 1, 0, 4, 8.0)],
        ),
    ]
    for part, (rows, expected) in enumerate(batches):
        orders = [dict(zip(columns, row), price=2.0) for row in rows]
        report_df = run_load(
            spark, tmp_path, "refresh_sales_report", part, order_events=orders
        )
        assert collect_tuples(report_df) == expected


def test_deduplication_shuffles_new_order_once_as_key_and_once_as_row(spark, tmp_path):
    for part, redelivered in enumerate([[], sales(0)[:10]]):
        with rows_moved(spark) as metrics:
            orders = sales(part) + redelivered
            deduped_df = run_load(
                spark, tmp_path, "stream_dedup_orders", part, order_events=orders
            )
        assert deduped_df.count() == (part + 1) * NUM_ROWS
        assert metrics["shuffled"] == 2 * len(orders) + len(redelivered)


def test_deduplication_preaggregates_hot_key_before_shuffling(spark, tmp_path):
    orders = [sale | {"order_id": None} for sale in sales(0)]
    with rows_moved(spark) as metrics:
        deduped_df = run_load(
            spark, tmp_path, "stream_dedup_orders", 0, order_events=orders
        )
    assert collect_tuples(deduped_df, "id") == [("0-0",)]
    assert metrics["shuffled"] < NUM_ROWS / 100


def test_deduplication_handles_null_keys_and_duplicates_across_batches(spark, tmp_path):
    columns = ["order_id", "landed_ts", "id"]
    expected = []
    batches = [
        ([], []),
        (
            [
                (None, at(2), "a"),
                (None, at(1), "c"),
                (None, at(1), "b"),
                ("", at(1), "d"),
            ]
            * 2,
            [(None, at(1), "b"), ("", at(1), "d")],
        ),
        (
            [(None, None, None), ("", at(), "e"), ("x", at(3), "f"), ("x", None, None)],
            [("x", None, None)],
        ),
        ([], []),
        (
            [("x", at(4), "f"), (None, at(4), "g"), ("X", at(4), "f")],
            [("X", at(4), "f")],
        ),
    ]
    for part, (rows, expected_new_rows) in enumerate(batches):
        orders = [dict(zip(columns, row)) for row in rows]
        deduped_df = run_load(
            spark, tmp_path, "stream_dedup_orders", part, order_events=orders
        )
        expected += expected_new_rows
        assert collect_tuples(deduped_df, *columns) == in_order(expected)


def request(
    key: str | None, product_id: str | None, second: int, quantity: int | None
) -> dict:
    return {
        "id": key,
        "product_id": product_id,
        "timestamp": at(second),
        "requested_quantity": quantity,
    }


def movement(
    key: str | None, product_id: str | None, second: int, kind: str | None
) -> dict:
    stock_change = {"quantity_before": 0, "quantity_after": 10, "movement_type": kind}
    return {"id": key, "product_id": product_id, "landed_ts": at(second)} | stock_change


def run_intake(spark, base_dir, part: int, requests: list[dict], movements: list[dict]):
    products = [] if part else [{"product_id": "p", "opening_stock": 3}]
    tables = {
        "order_requests": requests,
        "inventory_events": movements,
        "products": products,
    }
    return run_load(spark, base_dir, "live_order_intake", part, **tables)


def test_intake_does_not_rescan_new_events_to_count_them(spark, tmp_path):
    requests = [request(str(n), "p", n, 1) for n in range(NUM_ROWS)]
    with rows_moved(spark) as metrics:
        orders_df = run_intake(spark, tmp_path, 0, requests, [])
    assert orders_df.count() == NUM_ROWS
    # Scans: source keys and rows (2), new events (1), and order decisions per output table (3).
    assert metrics["read"] // NUM_ROWS == 2 + 1 + 3


def test_intake_only_records_ids_when_batch_has_no_actionable_events(spark, tmp_path):
    run_intake(spark, tmp_path, 0, [request("a", "p", 0, 2)], [])
    run_intake(
        spark,
        tmp_path,
        1,
        [request("a", "p", 0, 2)],
        [movement("m", "p", 1, "reduction")],
    )
    late_restock = movement("m", "p", 2, "restock")
    orders_df = run_intake(
        spark, tmp_path, 2, [request("b", "p", 3, 1)], [late_restock]
    )
    assert collect_tuples(orders_df, "id", "stock_after") == [("a", 1), ("b", 0)]
    job = OrderIntake(Workspace(spark, str(tmp_path / "work")))
    for table in (job.table, job.movements, job.stock):
        assert table.log.numbers() == [0, 2]


def test_intake_handles_null_keys_and_duplicates_across_batches(spark, tmp_path):
    assert run_intake(spark, tmp_path, 0, [], []).isEmpty()
    requests = [
        ("a", "p", 1, 2),
        ("b", None, 1, 1),
        ("c", "p", 2, None),
        (None, "p", 4, 2),
    ]
    movements = [
        ("m", "p", 2, None),
        ("m", "p", 3, "restock"),
        (None, None, 3, "restock"),
    ]
    next_batch = [(None, "p", 6, 1), ("d", "p", 7, 5)], [
        (key, "p", 7, "restock") for key in ("a", None)
    ]
    for part, (request_rows, movement_rows) in enumerate(
        [(requests * 2, movements * 2), next_batch], start=1
    ):
        batch = [request(*row) for row in request_rows], [
            movement(*row) for row in movement_rows
        ]
        orders_df = run_intake(spark, tmp_path, part, *batch)
    expected = [(None, 0, 1), ("a", 2, 1), ("b", 0, 0), ("d", 5, 6)]
    assert collect_tuples(orders_df, "id", "quantity", "stock_after") == expected
