from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm import sharding
from shelfwatch.llm.sharding import ROW_BYTES, Shards
from shelfwatch.llm.transfers import plan_min_cost_transfers
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import (
    collect_dicts,
    create_df,
    in_order,
    get_physical_plan,
    collect_tuples,
)
from tests.support import settings as session_settings


def write_table_files(directory, row_counts: list[int]) -> str:
    """Write one Parquet file per entry in ``row_counts``, with each row sized at 100 bytes."""
    directory.mkdir()
    for file_index, n_rows in enumerate(row_counts):
        ids = range(1000 * file_index, 1000 * file_index + n_rows)
        table = pa.table({"doc_id": ids, "text": ["x" * (100 - ROW_BYTES)] * n_rows})
        pq.write_table(table, directory / f"part [{file_index}].parquet")
    return str(directory)


def validate_and_collect_shards(shards: Shards) -> dict[int, set]:
    """Validate that slots are contiguous, then return the document ids per shard."""
    ids_by_shard = defaultdict(set)
    for shard, slot, doc_id in collect_tuples(shards.read(), "shard", "slot", "doc_id"):
        assert slot == len(ids_by_shard[shard])
        ids_by_shard[shard].add(doc_id)
    return ids_by_shard


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(0, 2), max_size=5),
    st.lists(st.integers(0, 2), min_size=5, max_size=6),
    st.lists(st.integers(0, 9), min_size=9, max_size=9),
)
def test_min_cost_flow_matches_brute_force_assignment(sources, targets, flat_costs):
    costs = np.reshape(flat_costs, (3, 3))
    sizes, capacities = (
        np.bincount(np.array(shard_ids, int), minlength=3)
        for shard_ids in (sources, targets)
    )
    flow = plan_min_cost_transfers(sizes, capacities, costs)
    assert (
        flow.min() >= 0
        and (flow.sum(1) == sizes).all()
        and (flow.sum(0) <= capacities).all()
    )
    min_cost = min(
        sum(costs[pair] for pair in zip(sources, assignment))
        for assignment in set(permutations(targets))
    )
    assert (flow * costs).sum() == min_cost


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        plan_min_cost_transfers([5], [2, 2], np.ones((1, 2)))


def test_reshard_moves_only_excess_rows_and_rewrites_only_split_files(spark, tmp_path):
    original = Shards.adopt(
        spark, write_table_files(tmp_path / "old", [150, 100, 30, 20, 100]), 5
    )
    resharded = original.reshard(4, f"{tmp_path}/new")
    before = validate_and_collect_shards(original)
    after = validate_and_collect_shards(resharded)
    assert [len(after[shard]) for shard in range(5)] == [100, 100, 100, 100, 0]
    assert sum(len(before[shard] - after[shard]) for shard in range(5)) == 50 + 100
    assert set().union(*before.values()) == set().union(*after.values())
    assert set(original.files) & set(resharded.files) == set(original.files[1:4])
    assert Shards.open(spark, f"{tmp_path}/new") == resharded
    assert resharded.reshard(4, f"{tmp_path}/again").files == resharded.files


def test_reassigning_whole_files_only_updates_manifest(spark, tmp_path):
    original = Shards.adopt(spark, write_table_files(tmp_path / "old", [10, 20]), 2)
    costs = np.array([[0, 1, 9], [1, 0, 2]])
    resharded = original.reshard([0, 1000, 2000], f"{tmp_path}/new", costs)
    assert resharded.files == tuple(
        file._replace(shard=file.shard + 1) for file in original.files
    )


def test_reshard_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, make_edge_case_rows())
    ).coalesce(1).write.parquet(f"{tmp_path}/old")
    resharded = Shards.adopt(spark, f"{tmp_path}/old", 1).reshard(40, f"{tmp_path}/new")
    actual = collect_dicts(resharded.read())
    expected = [
        (*row, len((row[1] or "").encode()) + ROW_BYTES)
        for row in make_edge_case_rows()
    ]
    assert collect_tuples(actual, "doc_id", "text", "size") == in_order(expected)
    assert {row[name] for row in actual for name in ("path", "row", "target")} == {
        "mine"
    }
    assert set(
        collect_tuples(spark.read.parquet(resharded.files[0].path), "shard", "size")
    ) == {("mine", "mine")}


def test_reshard_balances_corpus_to_within_one_document(spark, corpus_dir, tmp_path):
    shards = Shards.adopt(spark, f"{corpus_dir}/documents.parquet", 40).reshard(
        40, str(tmp_path)
    )
    [max_doc_size] = max(collect_tuples(shards.read(), "size"))
    assert len(validate_and_collect_shards(shards)) == 40
    assert np.abs(shards.sizes() - shards.sizes().mean()).max() <= max_doc_size


def test_shards_match_when_manifest_exceeds_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    original = Shards.adopt(
        spark, write_table_files(tmp_path / "old", [150, 100, 50]), 3
    )
    expected = validate_and_collect_shards(original.reshard(4, f"{tmp_path}/broadcast"))
    monkeypatch.setattr(sharding, "_BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        resharded = original.reshard(4, f"{tmp_path}/shuffled")
        assert "BroadcastExchange" not in get_physical_plan(resharded.read())
        assert validate_and_collect_shards(resharded) == expected


def test_rejects_hive_partitioned_table(spark, tmp_path):
    docs_df = create_df(
        spark, "doc_id long, text string, lang string", [(1, "a", "en"), (2, "b", "de")]
    )
    docs_df.write.partitionBy("lang").parquet(f"{tmp_path}/day=1")
    with pytest.raises(ValueError, match="partitioned by lang"):
        Shards.adopt(spark, f"{tmp_path}/day=1", 2)
    assert validate_and_collect_shards(
        Shards.adopt(spark, f"{tmp_path}/day=1/lang=en", 1)
    ) == {0: {1}}
