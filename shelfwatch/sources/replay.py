"""Replay a table to a job incrementally to simulate stops and restarts."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx, unix_micros

from shelfwatch.schemas import TIMESTAMP, record
from shelfwatch.sources.folders import Folder
from shelfwatch.sources.tables import AppendTable

# A delivered part's batch ID is load_id * _PARTS_PER_LOAD + part_id.
_PARTS_PER_LOAD = 10**6


class Replay:
    """Splits a stream into parts that are staged and then delivered on demand.

    Each instantiation on the same folder ingests the files added since the previous one as a new
    load. ``partitioner`` assigns its rows zero-based part IDs. Each part is delivered atomically.
    """

    def __init__(
        self,
        folder: Folder,
        stream: DataFrame,
        partitioner: Callable[[DataFrame], Column],
    ):
        self.table = AppendTable(folder, record(stream.schema))
        self._waiting = folder / "waiting"

        def stage_load(df: DataFrame, load_id: int) -> None:
            if not self._load(load_id).exists():
                staging_dir = folder / "staging" / uuid4().hex
                partitioned_df = df.withColumn("part", partitioner(df))
                partitioned_df.write.partitionBy("part").parquet(staging_dir.path)
                staging_dir.publish_as(self._load(load_id))

        writer = stream.writeStream.foreachBatch(stage_load).trigger(availableNow=True)
        writer.start(checkpointLocation=(folder / "progress").path).awaitTermination()

    def stream(self) -> DataFrame:
        """Stream the delivered rows. A part is never split across micro-batches."""
        reader = self._waiting.spark.readStream.schema(self.table.schema)
        return reader.option("recursiveFileLookup", True).parquet(
            self.table.log.folder("*").path
        )

    def waiting(self) -> list[tuple[int, int]]:
        """Return the ``(load_id, part_id)`` of each pending part."""
        load_ids = self._waiting.numbers("load=")
        return [
            (load_id, part_id)
            for load_id in load_ids
            for part_id in self._load(load_id).numbers("part=")
        ]

    def deliver(self, last_part: int = _PARTS_PER_LOAD) -> None:
        """Publish each load's pending parts up to and including ``last_part``."""
        for load_id, part_id in self.waiting():
            if part_id <= last_part:
                batch_dir = self.table.log.folder(load_id * _PARTS_PER_LOAD + part_id)
                (self._load(load_id) / f"part={part_id}").publish_as(batch_dir)

    def _load(self, load_id: int) -> Folder:
        return self._waiting / f"load={load_id}"


def split_into_equal_parts(
    order_col: str, num_parts: int
) -> Callable[[DataFrame], Column]:
    """Return a range partitioner over a timestamp or sequence column.

    It produces ``num_parts`` consecutive parts of roughly equal size, as far as the data allows.
    """

    def assign_part_id(df: DataFrame) -> Column:
        quantiles = [i / num_parts for i in range(1, num_parts + 1)]
        sort_key = (
            unix_micros(order_col)
            if df.schema[order_col].dataType == TIMESTAMP
            else col(order_col)
        )
        upper_bounds = df.agg(
            percentile_approx(sort_key, quantiles, 100 * num_parts)
        ).first()[0] or [0]
        return sum(
            (sort_key > bound).cast("int") for bound in sorted(set(upper_bounds))
        )

    return assign_part_id
