"""Corpus resharding that minimises the bytes moved between shards.

A sharded corpus is a manifest that maps each Parquet file to a shard. A row's size is its text's
UTF-8 length plus ``ROW_BYTES``. To reshard, a minimum-cost flow over the shard sizes determines how
many bytes each old shard sends to each new one, and these transfers are laid out as consecutive
blocks of the old shard. A file contained in one block is not rewritten, even if it changes shard.
Only files that span a block boundary are rewritten. No text is shuffled unless the file list is too
large to broadcast.

Only row sizes are inspected, so nulls, duplicates and extra columns are preserved. Nothing is
deleted: the caller is responsible for expiring files that the new manifest no longer lists.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from shelfwatch.llm.frames import unique_column_name
from shelfwatch.llm.transfers import plan_min_cost_transfers
from shelfwatch.sources.folders import materialize

ROW_BYTES = 16

_ROWS_PER_STRETCH = 64
_BROADCAST_BYTES = 256 * 2**20
_FIXED_BYTES_PER_ENTRY = 64
_MANIFEST = "shard int, path string, rows long, bytes long"
_CUTS = "path string, target int, first_byte long, end_byte long"


class ShardFile(NamedTuple):
    shard: int
    path: str
    rows: int
    bytes: int


@dataclass(frozen=True)
class Shards:
    """Shard manifest with one entry per file, like the file index Spark uses to plan any scan."""

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, count: int) -> "Shards":
        """Assign a Parquet table's files round-robin to ``count`` shards without rewriting them.

        Partitioned tables are rejected because their data files lack the partition columns.
        """
        table = spark.read.parquet(path)
        if partition_cols := _partition_columns(table):
            raise ValueError(
                f"{path} is partitioned by {', '.join(partition_cols)}; adopt each partition"
            )
        file_stats = sorted(_collect_file_stats(_with_file_positions(table)))
        files = (
            ShardFile(index % count, *stats) for index, stats in enumerate(file_stats)
        )
        return cls(spark, table.schema, tuple(sorted(files)))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Shards":
        """Load the manifest and schema that ``reshard`` wrote to ``folder``."""
        files = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").collect()
        schema = spark.read.parquet(f"{folder}/schema").schema
        return cls(spark, schema, tuple(sorted(ShardFile(*file) for file in files)))

    def sizes(self) -> np.ndarray:
        sizes = np.zeros(
            max((file.shard + 1 for file in self.files), default=0), np.int64
        )
        for file in self.files:
            sizes[file.shard] += file.bytes
        return sizes

    def read(self) -> DataFrame:
        """Read all rows, adding or replacing ``size``, ``shard`` and a contiguous per-shard ``slot``."""
        file_offsets = [
            (file.path, file.shard, first_slot)
            for file, first_slot in _with_start_offsets(self.files, "rows")
        ]
        manifest = _create_dataframe(
            self.spark, file_offsets, "path string, shard int, first_slot long"
        )
        reserved_names = ("size", "shard", "slot")
        names = [
            name for name in self.schema.names if name.lower() not in reserved_names
        ]
        data_cols = [col("row")[name].alias(name) for name in names]
        slot = (col("first_slot") + col("position")).alias("slot")
        rows = self._scan(self.files).join(
            _broadcast_if_small(manifest, file_offsets), "path"
        )
        return rows.select(*data_cols, "size", "shard", slot)

    def reshard(
        self,
        capacities: int | Sequence[int],
        folder: str,
        costs: np.ndarray | None = None,
    ) -> "Shards":
        """Reshard to the given byte ``capacities``, or to that many equal shards if given an int.

        ``costs[old, new]`` is the cost per byte moved: by default 1, or 0 within the same shard.
        Each row is assigned to the block containing its midpoint, so a shard can deviate from its
        capacity by half a row at each block boundary. Rewritten files go to the new ``folder``. The
        manifest is written last, and the old one remains in effect until then.
        """
        sizes = self.sizes()
        if isinstance(capacities, int):
            base_size, remainder = divmod(int(sizes.sum()), capacities)
            capacities = [
                base_size + (shard < remainder) for shard in range(capacities)
            ]
        if costs is None:
            costs = 1 - np.eye(len(sizes), len(capacities), dtype=np.int8)
        file_ranges = dict(
            _assign_file_ranges(
                self.files, plan_min_cost_transfers(sizes, capacities, costs)
            )
        )

        files = [
            file._replace(shard=ranges[0][0])
            for file, ranges in file_ranges.items()
            if len(ranges) == 1
        ]
        if files_to_split := {
            file: ranges for file, ranges in file_ranges.items() if len(ranges) > 1
        }:
            files += self._rewrite(files_to_split, f"{folder}/data")
        self.spark.createDataFrame([], self.schema).limit(0).write.parquet(
            f"{folder}/schema"
        )
        _create_dataframe(self.spark, files, _MANIFEST).coalesce(1).write.parquet(
            f"{folder}/manifest"
        )
        return Shards(self.spark, self.schema, tuple(sorted(files)))

    def _scan(self, files: Sequence[ShardFile]) -> DataFrame:
        paths = [_escape_glob(file.path) for file in files]
        return _with_file_positions(self.spark.read.schema(self.schema).parquet(*paths))

    def _rewrite(
        self, files_to_split: dict[ShardFile, list[tuple]], folder: str
    ) -> list[ShardFile]:
        rows = self._scan(list(files_to_split))
        byte_ranges = [
            (file.path, *byte_range)
            for file, ranges in files_to_split.items()
            for byte_range in ranges
        ]
        midpoint = col("middle")
        row_ranges = (
            _with_byte_midpoints(rows)
            .join(
                _broadcast_if_small(
                    _create_dataframe(self.spark, byte_ranges, _CUTS), byte_ranges
                ),
                "path",
            )
            .filter((midpoint >= col("first_byte")) & (midpoint < col("end_byte")))
            .groupBy("path", "target")
            .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        )
        partition_col = (
            "shard"
            if "shard" not in map(str.lower, self.schema.names)
            else unique_column_name()
        )
        (
            rows.join(_broadcast_if_small(row_ranges, byte_ranges), "path")
            .filter(col("position").between(col("first"), col("last")))
            .select("row.*", col("target").alias(partition_col))
            .write.partitionBy(partition_col)
            .parquet(folder)
        )
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return [
            ShardFile(int(path.split("/")[-2].partition("=")[2]), path, *totals)
            for path, *totals in _collect_file_stats(
                _with_file_positions(reader.parquet(folder))
            )
        ]


def _broadcast_if_small(rows: DataFrame, entries: Sequence[tuple]) -> DataFrame:
    """Add a broadcast hint to ``rows`` if its size, estimated from ``entries``, is within the limit.

    Each entry starts with a path, and ``rows`` has at most one row per entry. Without the
    broadcast, adaptive query execution splits the skewed join partition of a very large file.
    """
    estimated_bytes = sum(len(path) + _FIXED_BYTES_PER_ENTRY for path, *_ in entries)
    return broadcast(rows) if estimated_bytes <= _BROADCAST_BYTES else rows


def _escape_glob(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


def _partition_columns(table: DataFrame) -> list[str]:
    file = min(table.inputFiles(), default="")
    path_cols = [name for name in table.columns if f"/{name}=" in unquote(file)]
    stored_cols = (
        table.sparkSession.read.parquet(_escape_glob(file)).columns if path_cols else []
    )
    return [name for name in path_cols if name not in stored_cols]


def _with_file_positions(table: DataFrame) -> DataFrame:
    """Return each scanned ``row`` with its file ``path``, ``position`` in the file and ``size``."""
    metadata = table.metadataColumn("_metadata")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
    return table.select(
        struct("*").alias("row"),
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("position"),
        size.alias("size"),
    )


def _collect_file_stats(rows: DataFrame) -> list[tuple[str, int, int]]:
    return rows.groupBy("path").agg(F.count("*"), F.sum("size")).collect()


def _with_byte_midpoints(rows: DataFrame) -> DataFrame:
    """Compute ``middle``, the byte offset of each row's midpoint within its file.

    The running total is computed in chunks of rows because a single file may be very large.
    """
    chunk_id = expr(f"position div {_ROWS_PER_STRETCH}").alias("stretch")
    row_sizes = materialize(rows.select("path", chunk_id, "position", "size"))
    chunk_sizes = row_sizes.groupBy("path", "stretch").agg(F.sum("size").alias("bytes"))
    chunk_start = F.sum("bytes").over(
        Window.partitionBy("path").orderBy("stretch")
    ) - col("bytes")
    running_bytes = F.sum("size").over(
        Window.partitionBy("path", "stretch").orderBy("position")
    )
    midpoint = (col("before") + running_bytes - col("size") + expr("size div 2")).alias(
        "middle"
    )
    chunk_offsets = chunk_sizes.select("path", "stretch", chunk_start.alias("before"))
    return row_sizes.join(chunk_offsets, ["path", "stretch"]).select(
        "path", "position", midpoint
    )


def _with_start_offsets(
    files: Sequence[ShardFile], unit: str
) -> Iterator[tuple[ShardFile, int]]:
    """Yield each file with its start offset within its shard, in ``rows`` or ``bytes``."""
    for _, shard_files in groupby(files, lambda file: file.shard):
        offset = 0
        for file in shard_files:
            yield file, offset
            offset += getattr(file, unit)


def _assign_file_ranges(
    files: Sequence[ShardFile], flow: np.ndarray
) -> Iterator[tuple]:
    """Yield each file with the ``(target, first_byte, end_byte)`` of every overlapping block."""
    for file, offset in _with_start_offsets(files, "bytes"):
        outflow = flow[file.shard]
        targets = sorted(
            np.flatnonzero(outflow).tolist(), key=lambda target: target != file.shard
        )
        boundaries = np.clip(
            np.r_[0, np.cumsum(outflow[targets])] - offset, 0, file.bytes
        ).tolist()
        blocks = zip(targets, boundaries, boundaries[1:])
        yield file, [
            (target, start, end) for target, start, end in blocks if start < end
        ]


def _create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
