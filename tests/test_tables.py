"""Tests for the idempotent sinks, the replay source and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfwatch.schemas import LONG, TEXT, record
from shelfwatch.sources.folders import Folder, materialize, scratch_scope, shared_folder
from shelfwatch.sources.inputs import read_table, stream_table
from shelfwatch.sources.replay import Replay, split_into_equal_parts
from shelfwatch.sources.tables import AppendTable, MergeTable, SharedTable, UpsertTable
from tests.support import assert_rows_equal, at, create_df, collect_tuples, write_tables

SCHEMA = record(key=TEXT, value=LONG)


@pytest.fixture
def folder(workspace):
    return workspace.table_folder("example")


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "key string, value long", list(pairs))


def test_append_is_idempotent_per_batch_id(folder, rows):
    table = AppendTable(folder, SCHEMA)
    assert collect_tuples(table.read()) == [] and table.next_batch() == 0
    table.append(rows(("a", 1)), 0)
    table.append(rows(("a", 1), ("b", 2)), 1)
    table.append(rows(("c", 3)), 1)
    assert collect_tuples(table.read()) == [("a", 1), ("a", 1), ("b", 2)]
    assert collect_tuples(table.read(before=1)) == [("a", 1)]


def test_failed_write_commits_no_partial_data(spark, folder):
    table = AppendTable(folder, SCHEMA)
    valid_df = spark.range(100, numPartitions=4).selectExpr("'a' AS key", "id AS value")
    with pytest.raises(PySparkException):
        table.append(valid_df.withColumn("value", 1 / (col("value") - 99)), 0)
    assert table.last_batch() is None
    table.append(valid_df, 0)
    assert_rows_equal(table.read(), valid_df)


def test_compaction_keeps_every_row_in_fewer_files(folder, rows):
    table = AppendTable(folder, SCHEMA, partition_by=["key"], sort_by=["value"])
    for batch_id in range(3):
        table.append(rows(("a", -batch_id), ("a", 7), (None, batch_id)), batch_id)
    pre_compaction_df = table.read()
    table.compact()
    table.compact()
    assert len(table.read().inputFiles()) == 2
    assert_rows_equal(table.read(), pre_compaction_df)
    table.append(rows(("b", 1)), 3)
    assert table.read().count() == 10
    compacted_files = set(table.read(before=3).inputFiles())
    table.compact()
    assert table.read().count() == 10 and compacted_files < set(
        table.read().inputFiles()
    )


def test_batch_preceding_compaction_can_be_retried_but_not_added(folder, rows):
    table = AppendTable(folder, SCHEMA)
    table.append(rows(("a", 1)), 5)
    table.compact()
    table.append(rows(("a", 1)), 5)
    with pytest.raises(ValueError, match="precedes the last compaction"):
        table.append(rows(("b", 2)), 4)
    assert collect_tuples(table.read()) == [("a", 1)]


def test_upserts_update_and_delete_across_compaction(folder, rows):
    table = UpsertTable(folder, SCHEMA, ["key"])
    table.upsert(rows(("a", 1), ("b", 1), ("c", 1), (None, 1)), 0)
    table.upsert(rows(("a", 2), ("b", 0)).withColumn("deleted", col("value") == 0), 1)
    table.compact()
    table.upsert(
        rows((None, 3), ("b", 3), ("c", 0)).withColumn("deleted", col("value") == 0), 2
    )
    assert collect_tuples(table.read()) == [(None, 3), ("a", 2), ("b", 3)]
    assert collect_tuples(table.read(before=2)) == [(None, 1), ("a", 2), ("c", 1)]
    assert table.read(before=1).count() == 4


def test_merged_totals_survive_retries_and_compaction(folder, rows):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = MergeTable(folder, SCHEMA, ["key"], sum_by_key)
    table.merge(rows(("a", 1), ("a", 2), ("b", 5), (None, 1)), 0)
    table.compact()
    for batch_id in (0, 1, 1):
        table.merge(rows(("a", 10), (None, 10)), batch_id)
    assert collect_tuples(table.read()) == [(None, 11), ("a", 13), ("b", 5)]


def test_shared_table_writers_have_independent_batch_ids(folder, rows):
    table = SharedTable(folder, SCHEMA)
    assert collect_tuples(table.read()) == []
    table.writer("one").append(rows(("a", 1)), 0)
    table.writer("two").append(rows(("b", 2)), 0)
    table.compact()
    assert collect_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_replay_delivers_all_rows_in_order_and_discovers_new_files(
    spark, folder, tmp_path
):
    def append_and_open_replay(part: int, seconds: range) -> Replay:
        heartbeats = [{"ts": at(second * 7 % 30 + 30 * part)} for second in seconds]
        data_dir = write_tables(tmp_path / "input", {"heartbeats": heartbeats}, part)
        return Replay(
            folder,
            stream_table(spark, data_dir, "heartbeats"),
            split_into_equal_parts("ts", 3),
        )

    append_and_open_replay(0, range(90)).deliver(last_part=0)
    replay = append_and_open_replay(1, range(1))
    assert replay.waiting() == [(0, 1), (0, 2), (1, 0)]
    replay.deliver()
    batches = [
        collect_tuples(replay.table.read_batch(n), "ts")
        for n in replay.table.log.numbers()
    ]
    assert all(
        previous[-1] < current[0] for previous, current in zip(batches, batches[1:])
    )
    assert_rows_equal(
        replay.table.read(), read_table(spark, f"{tmp_path}/input", "heartbeats")
    )


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        Path(shared_folder(spark).path).name in file
        for file in materialized_df.inputFiles()
    )
    assert collect_tuples(materialized_df) == [(0,), (1,), (2,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_scratch_files_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        files = [
            Folder(spark, path) for path in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and unscoped_df.count() == 3
