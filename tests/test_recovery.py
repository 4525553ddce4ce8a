"""Job results must not depend on restarts, crashes or the arrival order of the input."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

import pytest

from shelfwatch.catalog import JOBS
from shelfwatch.feeds import FEEDS
from shelfwatch.plans.shared_sql import judged
from shelfwatch.sources.folders import Folder
from shelfwatch.sources.tables import BATCHES_PER_COMPACTION_SETTING, BatchStore
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.orders import OrderAdmission
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    at,
    run_sql,
    settings,
    get_reference_sql,
    collect_tuples,
    write_tables,
)

# Jobs that accept out-of-order input, mapped to the number of writes per batch.
UNORDERED_STREAMS = {
    "changes_to_alerts": 10,
    "stream_ingest_orders": 2,
    "stream_ingest_inventory": 2,
    "stream_stockout_windows": 2,
    "stream_health_windows": 1,
    "stream_stockouts_from_messages": 3,
    "stream_stockout_incidents": 2,
    "stream_feed_outages": 2,
    "stream_current_stock": 2,
    "stream_inventory_mirror": 1,
    "stream_unmatched_orders": 2,
    "stream_sales_velocity": 1,
    "refresh_sales_report": 2,
    "backfill_ingest": 7,
    "change_listener_restart": 8,
    "stream_ingest_restart": 5,
}

# Jobs that require input files in time order, mapped to the number of writes per batch.
ORDERED_STREAMS = {
    "requests_to_alerts": 9,
    "stream_dedup_orders": 1,
    "stream_order_admission": 3,
    "stream_low_stock_warnings": 3,
    "live_order_intake": 3,
    "live_alert_service": 5,
}
ARRIVAL_COLUMNS = {
    "order_requests": "timestamp",
    "order_events": "landed_ts",
    "inventory_events": "landed_ts",
    "feed_messages": "publish_ts",
}

# Jobs run on static input, mapped to the number of writes after which each successive run crashes.
RESUMABLE_JOBS = {
    "stream_dedup_orders": [1],
    "stream_order_admission": [1, 1, 1],
    "stream_low_stock_warnings": [1, 1, 1],
    "backfill_ingest": [1],
    "merge_staged_orders": [1, 1, 1],
    "apply_order_changes": [1, 1],
    "dead_letter_replay": [1, 1, 1],
    "scheduled_alert_runs": [1],
}

# Writes remaining before the injected crash, keyed by workspace path.
_remaining_writes: dict[str, int] = {}


@pytest.fixture(scope="module", autouse=True)
def staged_crashes():
    original_publish, lock = Folder.publish_as, Lock()

    def publish_with_fault_injection(folder: Folder, target: Folder) -> None:
        with lock:
            crash_roots = [
                root
                for root in list(_remaining_writes)
                if target.path.startswith(f"{root}/")
            ]
            if all(_remaining_writes[root] for root in crash_roots):
                original_publish(folder, target)
                _remaining_writes.update(
                    {root: _remaining_writes[root] - 1 for root in crash_roots}
                )
            if not all(_remaining_writes[root] for root in crash_roots):
                raise OSError("crash staged by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_as", publish_with_fault_injection)
        yield


@contextmanager
def crash_after(writes: int, work_dir: str):
    """Crash a job after it publishes ``writes`` folders, before it can checkpoint its progress."""
    _remaining_writes[work_dir] = writes
    with pytest.raises(Exception):
        yield
    assert _remaining_writes.pop(work_dir) == 0


def shuffled_third(name: str, rows: list[dict], part: int) -> list[dict]:
    return rows[part::3]


def consecutive_third(name: str, rows: list[dict], part: int) -> list[dict]:
    if name not in ARRIVAL_COLUMNS:
        return [] if part else rows
    cutoffs = [at(days=-1), at(-300)]
    return [
        row
        for row in rows
        if sum(row[ARRIVAL_COLUMNS[name]] > cutoff for cutoff in cutoffs) == part
    ]


def run_on_growing_tables(spark, folder, job: str):
    tables = generate_edge_case_tables(seed=2)
    rng = random.Random(job)
    select_part = consecutive_third if job in ORDERED_STREAMS else shuffled_third
    max_writes = (UNORDERED_STREAMS | ORDERED_STREAMS)[job]
    work_dir = str(folder / "work")
    for part, writes in enumerate(
        [None, rng.randint(1, max(max_writes - 1, 1)), max_writes]
    ):
        new_rows = {
            name: select_part(name, rows, part) for name, rows in tables.items()
        }
        data_dir = write_tables(folder / "input", new_rows, part)
        if writes:
            with crash_after(writes, work_dir):
                JOBS[job](spark, data_dir, work_dir)
        result = JOBS[job](spark, data_dir, work_dir)
    return result.toArrow(), run_sql(get_reference_sql(job), data_dir)


def run_with_interruptions(spark, folder, job: str):
    data_dir = write_tables(folder / "input", generate_edge_case_tables(seed=1))
    work_dir = f"{folder}/work"
    for writes in RESUMABLE_JOBS[job]:
        with crash_after(writes, work_dir):
            JOBS[job](spark, data_dir, work_dir)
    results = [JOBS[job](spark, data_dir, work_dir).toArrow() for _ in range(2)]
    return results, run_sql(get_reference_sql(job), data_dir)


@pytest.fixture(scope="class")
def runs(request, spark, tmp_path_factory):
    """Run the class's selected jobs concurrently, as one job on small tables leaves cores idle."""
    selected = [item for item in request.session.items if item.cls is request.cls]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(
                request.cls.scenario, spark, tmp_path_factory.mktemp(job), job
            )
            for job in (item.callspec.params["job"] for item in selected)
        }
        pool.shutdown(cancel_futures=True)


class TestGrowingTablesWithCrashes:
    scenario = staticmethod(run_on_growing_tables)

    @pytest.mark.parametrize("job", ORDERED_STREAMS | UNORDERED_STREAMS)
    def test_matches_full_recompute(self, runs, job):
        assert_rows_equal(*runs[job].result())


def test_incremental_compaction_preserves_row_count(spark, tmp_path):
    orders = generate_edge_case_tables(seed=2, size=40)["order_events"]
    for part in range(2):
        data_dir = write_tables(
            tmp_path / "input", {"order_events": orders[part::2]}, part
        )
        partition_stats = JOBS["compact_landed_orders"](
            spark, data_dir, str(tmp_path / "work"), appends=3
        )
    assert sum(
        row_count for [row_count] in collect_tuples(partition_stats, "row_count")
    ) == len(orders)


def test_incremental_merge_quarantines_each_rejected_message_once(
    spark, workspace, tmp_path
):
    messages = generate_edge_case_tables(seed=2)["feed_messages"]
    for part in range(2):
        data_dir = write_tables(
            tmp_path / "input", {"feed_messages": messages[part::2]}, part
        )
        JOBS["merge_staged_orders"](spark, data_dir, workspace.root.path)
    rejected_sql = (
        f"SELECT message_id FROM {judged('orders')} WHERE failure_reason NOT NULL"
    )
    quarantined = workspace.dead_letters("quarantine").read().select("message_id")
    assert_rows_equal(quarantined, run_sql(rejected_sql, data_dir))


@pytest.mark.parametrize(
    "job",
    ["stream_stockout_incidents", "stream_unmatched_orders", "stream_inventory_mirror"],
)
def test_auto_compaction_preserves_streaming_results(spark, tmp_path, job):
    tables = generate_edge_case_tables(seed=7)
    with settings(spark, {BATCHES_PER_COMPACTION_SETTING: "2"}):
        for part in range(5):
            new_rows = {name: rows[part::5] for name, rows in tables.items()}
            data_dir = write_tables(tmp_path / "input", new_rows, part)
            result = JOBS[job](spark, data_dir, str(tmp_path / "work"))
    assert any("/base/" in file for file in result.inputFiles())
    assert_rows_equal(result, run_sql(get_reference_sql(job), data_dir))


class TestInterruptedAndRepeatedRuns:
    scenario = staticmethod(run_with_interruptions)

    @pytest.mark.parametrize("job", RESUMABLE_JOBS)
    def test_reruns_match_reference_sql(self, runs, job):
        results, expected = runs[job].result()
        for result in results:
            assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    "job", ["stream_dedup_orders", "stream_order_admission", "stream_ingest_orders"]
)
def test_micro_batch_is_recomputed_identically_after_cache_eviction(
    spark, awkward_dir, monkeypatch, job
):
    original_write = BatchStore.write

    def clear_cache_and_write(store: BatchStore, rows, batch: int) -> None:
        spark.catalog.clearCache()
        original_write(store, rows, batch)

    monkeypatch.setattr(BatchStore, "write", clear_cache_and_write)
    assert_rows_equal(
        JOBS[job](spark, awkward_dir), run_sql(get_reference_sql(job), awkward_dir)
    )


def test_streaming_admission_records_one_movement_per_completed_order(
    spark, awkward_dir, tmp_path
):
    with crash_after(1, str(tmp_path)):
        JOBS["stream_order_admission"](spark, awkward_dir, str(tmp_path))
    JOBS["stream_order_admission"](spark, awkward_dir, str(tmp_path))
    movements = OrderAdmission(Workspace(spark, str(tmp_path))).movements.read()
    ledger = JOBS["inventory_ledger"](spark, awkward_dir)
    assert_rows_equal(movements, ledger.withColumnRenamed("request_id", "id"))


def test_incremental_dead_letter_replay_ingests_each_recovered_message_once(
    spark, tmp_path
):
    failed_events = generate_edge_case_tables(seed=3)["failed_events"]
    data_dir = write_tables(tmp_path / "input", {"failed_events": failed_events[:200]})
    workspace = Workspace(spark, str(tmp_path / "work"))
    with crash_after(2, workspace.root.path):
        JOBS["dead_letter_replay"](spark, data_dir, workspace.root.path)
    write_tables(tmp_path / "input", {"failed_events": failed_events[150:]}, part=1)
    for _ in range(3):
        outcomes = JOBS["dead_letter_replay"](spark, data_dir, workspace.root.path)

    assert_rows_equal(
        outcomes, run_sql(get_reference_sql("dead_letter_replay"), data_dir)
    )
    columns = ["message_id", "id", "product_id", "timestamp"]
    for feed in FEEDS:
        recovered = outcomes.filter(f"recovered AND feed = '{feed.name}'")
        assert (
            collect_tuples(workspace.landed(feed).read(), *columns)
            == collect_tuples(recovered, *columns)
            != []
        )
