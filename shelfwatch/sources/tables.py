"""Idempotent Parquet sinks.

Jobs write numbered batches. Each batch is written to a staging directory and committed with an
atomic rename, so readers never see a partial batch. Committed batches are skipped on retry, which
gives exactly-once output from at-least-once ``foreachBatch`` calls and from reruns of batch jobs.
Data is never overwritten or deleted::

    <table>/log/batch=7/    rows added or changed by batch 7
    <table>/base/batch=5/   compacted rows that supersede the log up to batch 5
    <table>/staging/        uncommitted writes
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfwatch.functions.times import utc_date
from shelfwatch.operators.keyed import get_last_row_per_key, null_safe_join
from shelfwatch.schemas import ALERT, BOOLEAN, DATE, LONG, record
from shelfwatch.sources.folders import Folder
from shelfwatch.sources.streams import create_file_stream_reader

DELETED = "deleted"
BATCHES_PER_COMPACTION_SETTING = "spark.shelfwatch.batchesPerCompaction"

_BATCHES_PER_COMPACTION = 64


class BatchStore:
    """A directory of Parquet data with one subdirectory per batch ID."""

    def __init__(
        self,
        table_dir: Folder,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        self.root = table_dir / name
        self.schema = schema
        self.partition_by = list(partition_by)
        self._staging = table_dir / "staging"

    def folder(self, batch_id: int | str) -> Folder:
        return self.root / f"batch={batch_id}"

    def numbers(self, before: int | None = None) -> list[int]:
        return [
            batch_id
            for batch_id in self.root.numbers("batch=")
            if before is None or batch_id < before
        ]

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Cast ``df`` to the schema and write it, unless the batch is already committed."""
        if not self.folder(batch_id).exists():
            staging_dir = self._staging / uuid4().hex
            casts = [
                f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in self.schema
            ]
            df.selectExpr(*casts).write.partitionBy(*self.partition_by).parquet(
                staging_dir.path
            )
            staging_dir.publish_as(self.folder(batch_id))

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in a ``batch`` column."""
        schema = record(self.schema, batch=LONG)
        if not batch_ids:
            return create_empty_df(self.root.spark, schema)
        reader = self.root.spark.read.schema(schema).option("basePath", self.root.path)
        df = reader.parquet(*[self.folder(batch_id).path for batch_id in batch_ids])
        return df.select(schema.names)


class Table(ABC):
    """Base class for single-writer tables. ``partition_by`` lists the partition columns."""

    def __init__(
        self, folder: Folder, schema: StructType, partition_by: Sequence[str] = ()
    ):
        self.schema = schema
        self.log = BatchStore(folder, "log", schema, partition_by)
        self.base = BatchStore(folder, "base", schema, partition_by)

    @abstractmethod
    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, or its state prior to batch ``before``, as needed to retry that batch."""

    def has_batches(self, before: int | None = None) -> bool:
        return any(self._parts(before))

    def last_batch(self) -> int | None:
        return max(self.log.numbers() + self.base.numbers(), default=None)

    def next_batch(self) -> int:
        last_id = self.last_batch()
        return 0 if last_id is None else last_id + 1

    def _parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the IDs of the base batches and of the log batches they do not supersede."""
        base_ids = self.base.numbers(before)
        return base_ids, [
            log_id
            for log_id in self.log.numbers(before)
            if not base_ids or log_id > base_ids[-1]
        ]

    def _is_compaction_due(self) -> bool:
        conf = self.log.root.spark.conf
        threshold = int(
            conf.get(BATCHES_PER_COMPACTION_SETTING, str(_BATCHES_PER_COMPACTION))
        )
        return len(self._parts()[1]) >= threshold


class SnapshotTable(Table):
    """A table in which each write is a full snapshot."""

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write ``df`` as the snapshot for ``batch_id``, which defaults to the next batch ID."""
        self.base.write(df, self.next_batch() if batch_id is None else batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        return self.base.read(self.base.numbers(before)[-1:]).drop("batch")


class AppendTable(Table):
    """An append-only table. ``sort_by`` sets the row order within compacted files.

    Appends periodically trigger compaction. Disable ``self_compacting`` if that must not block
    the writer.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        self_compacting: bool = True,
    ):
        super().__init__(folder, schema, partition_by)
        self.sort_by = list(sort_by)
        self.self_compacting = self_compacting

    def accepts(self, batch_id: int) -> bool:
        """Return whether readers would see the batch: it exists or follows the last compaction."""
        return self.log.folder(batch_id).exists() or all(
            base_id < batch_id for base_id in self.base.numbers()
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. Raise ``ValueError`` if a compaction would hide it."""
        if not self.accepts(batch_id):
            raise ValueError(
                f"batch {batch_id} precedes the last compaction of {self.log.root.path}"
            )
        self.log.write(df, batch_id)
        if self.self_compacting and self._is_compaction_due():
            self.compact()

    def read(self, before: int | None = None) -> DataFrame:
        base_ids, log_ids = self._parts(before)
        df = self.base.read(base_ids) if base_ids else self.log.read(log_ids)
        if base_ids and log_ids:
            df = df.unionByName(self.log.read(log_ids))
        return df.drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.log.read([batch_id]).drop("batch")

    def compact(self) -> None:
        """Rewrite the batches since the last compaction into a few large, sorted files.

        Each row is rewritten only once, regardless of the table's age. The rebalance hint gives a
        small partition one task and splits a large one across many.
        """
        _, log_ids = self._parts()
        if log_ids:
            df = self.log.read(log_ids).hint("rebalance", *self.base.partition_by)
            sort_cols = self.base.partition_by + self.sort_by
            self.base.write(
                df.sortWithinPartitions(*sort_cols) if sort_cols else df, log_ids[-1]
            )


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per key.

    Updates are appended to the log without reading or rewriting the table. Readers join the log
    with the latest snapshot. The log is the small side of that join, so the snapshot usually needs
    no shuffle.
    """

    def __init__(self, folder: Folder, schema: StructType, keys: Sequence[str]):
        super().__init__(folder, schema)
        self.keys = list(keys)

    def read(self, before: int | None = None) -> DataFrame:
        base_ids, log_ids = self._parts(before)
        if not log_ids:
            return self.base.read(base_ids[-1:]).drop("batch")
        changes = self.log.read(log_ids)
        if not base_ids:
            return (changes if len(log_ids) == 1 else self._apply(changes, None)).drop(
                "batch"
            )
        snapshot = self.base.read(base_ids[-1:])
        changed_keys = changes.select(self.keys)
        updated_df = self._apply(
            changes, null_safe_join(snapshot, changed_keys, self.keys, "left_semi")
        )
        unchanged_df = null_safe_join(snapshot, changed_keys, self.keys, "left_anti")
        return unchanged_df.drop("batch").unionByName(updated_df.drop("batch"))

    def compact(self) -> None:
        """Merge the log into a new snapshot."""
        _, log_ids = self._parts()
        if log_ids:
            self.replace(self.read(before=log_ids[-1] + 1), log_ids[-1])

    def _log_changes(self, deduplicated_df: DataFrame, batch_id: int) -> None:
        self.log.write(deduplicated_df, batch_id)
        if self._is_compaction_due():
            self.compact()

    @abstractmethod
    def _apply(self, changes: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        """Return the current row for each changed key, given its snapshot row if one exists."""


class MergeTable(KeyedTable):
    """A keyed table that merges rows with the same key, e.g. by summing or keeping the latest.

    ``combine`` reduces rows to one per key and must be associative and commutative.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(folder, schema, keys)
        self._combine = combine

    def merge(self, df: DataFrame, batch_id: int) -> None:
        self._log_changes(self._combine(df), batch_id)

    def _apply(self, changes: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        df = changes if existing_df is None else changes.unionByName(existing_df)
        return self._combine(df.drop("batch"))


class UpsertTable(KeyedTable):
    """A keyed table in which a later batch replaces or deletes a key's row."""

    def __init__(self, folder: Folder, schema: StructType, keys: Sequence[str]):
        super().__init__(folder, record(schema, **{DELETED: BOOLEAN}), keys)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must be unique by key. Rows flagged ``deleted`` are tombstones."""
        changes = df if DELETED in df.columns else df.withColumn(DELETED, lit(False))
        self._log_changes(changes, batch_id)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        super().replace(df.withColumn(DELETED, lit(False)), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        return super().read(before).filter(~col(DELETED)).drop(DELETED)

    def _apply(self, changes: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        return get_last_row_per_key(changes, self.keys, ["batch"])


class DatePartitionedTable:
    """An upsert table partitioned by the UTC date of ``timestamp_col``, one of its key columns.

    All versions of a row share an ``event_date`` partition, so filtering on that column prunes the
    other dates. Compaction rewrites only new data.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        timestamp_col: str,
    ):
        self.keys = list(keys)
        self._dated_by = timestamp_col
        versioned_schema = record(
            schema, version=LONG, **{DELETED: BOOLEAN}, event_date=DATE
        )
        self._versions = AppendTable(
            folder, versioned_schema, ["event_date"], [timestamp_col]
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must be unique by key. Rows flagged ``deleted`` are tombstones."""
        changes = df if DELETED in df.columns else df.withColumn(DELETED, lit(False))
        self._versions.append(
            self._stamped(changes, batch_id).hint("rebalance", "event_date"), batch_id
        )

    def read(
        self,
        before: int | None = None,
        dated: bool = False,
        without: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table, or its state prior to batch ``before``. ``dated`` keeps ``event_date``.

        Keys in ``without`` are excluded by treating them as the latest tombstones. Unlike an anti
        join, this needs no extra shuffle of the stored rows.
        """
        versions = self._versions.read(before)
        if without is not None and self._versions.has_batches(before):
            tombstones = without.select(*self.keys, lit(True).alias(DELETED))
            tombstones = self._stamped(tombstones, self._versions.next_batch())
            versions = versions.unionByName(tombstones, allowMissingColumns=True)
        latest_df = get_last_row_per_key(
            versions, ["event_date", *self.keys], ["version"]
        )
        active_df = latest_df.filter(~col(DELETED)).drop("version", DELETED)
        return active_df if dated else active_df.drop("event_date")

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumns(
            {"version": lit(batch_id), "event_date": utc_date(self._dated_by)}
        )


class SharedTable:
    """An append-only table with multiple writers, each with its own batch ID sequence.

    ``table_options`` are passed through to ``AppendTable``.
    """

    def __init__(self, folder: Folder, schema: StructType, **table_options):
        self.folder = folder
        self.schema = schema
        self._layout = table_options

    def writer(self, name: str) -> AppendTable:
        """Return the subtable owned by the named writer."""
        return AppendTable(self.folder / name, self.schema, **self._layout)

    def writers(self) -> list[str]:
        return self.folder.names()

    def read(self) -> DataFrame:
        dfs = [self.writer(name).read() for name in self.writers()]
        return reduce(
            DataFrame.unionByName,
            dfs or [create_empty_df(self.folder.spark, self.schema)],
        )

    def stream(self, ordered: bool = False) -> DataFrame:
        """Stream all existing and newly appended rows, without the partition columns."""
        logs = self.writer("*").log
        reader = create_file_stream_reader(self.folder.spark, self.schema, ordered)
        df = reader.parquet(logs.folder("*").path, recursiveFileLookup=True)
        return df.drop(*logs.partition_by)

    def compact(self) -> None:
        for name in self.writers():
            self.writer(name).compact()


class Outbox(SharedTable):
    """Notifications from all jobs. Windowed notifications are updated when late data arrives."""

    _REVISABLE = "revisable-"

    def __init__(self, folder: Folder):
        super().__init__(folder, ALERT, sort_by=["as_of"])

    def revisable(self, name: str) -> DatePartitionedTable:
        """Return a job's upsert subtable, keyed by ``alert_type`` and ``as_of``."""
        folder = self.folder / f"{self._REVISABLE}{name}"
        return DatePartitionedTable(
            folder, self.schema, ["alert_type", "as_of"], "as_of"
        )

    def for_check(self, name: str, batch_id: int) -> AppendTable:
        """Return the subtable to write a check to, even one backfilled after a compaction."""
        backfill_table = AppendTable(
            self.folder / f"late-{name}", self.schema, self_compacting=False
        )
        return (
            self.writer(name) if self.writer(name).accepts(batch_id) else backfill_table
        )

    def read(self) -> DataFrame:
        dfs = [create_empty_df(self.folder.spark, self.schema)]
        for name in self.writers():
            job_name = name.removeprefix(self._REVISABLE)
            dfs.append(
                (
                    self.writer(name) if job_name == name else self.revisable(job_name)
                ).read()
            )
        return reduce(DataFrame.unionByName, dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).limit(0).select(columns)
