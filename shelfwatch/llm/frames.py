"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from shelfwatch.session import apply_job_defaults

MAX_BROADCAST_ROWS = 1_000_000

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20
_HASH_RANGE = 2**52


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, setting a small Arrow batch limit if none is set.

    The limit matters because each batch is copied several times off-heap when sent to Python.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    return apply_job_defaults(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"tmp_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten ``struct`` into top-level columns, replacing any columns with the same names."""
    struct_col = unique_column_name()
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.drop(*fields).select("*", f"{struct_col}.*").drop(struct_col)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; otherwise joins shuffle.

    Expects materialized, fixed-width rows. Broadcasting whenever it is safe avoids shuffling the
    texts on the other side of the join.
    """
    return broadcast(df) if df.count() <= max_rows else df


def sample_texts(
    docs: DataFrame, limit: int, examples: DataFrame | None = None
) -> DataFrame:
    """Sample up to ``limit`` distinct ids of ``docs``, or ``examples`` rows, with their ``text``.

    The ids with the smallest hashes are selected, so the sample is independent of partitioning.
    Duplicate ids in ``docs`` resolve to their minimum text; null ids and ids missing from ``docs``
    are excluded.
    """
    eligible = docs.select("doc_id").dropna()
    if examples is not None:
        eligible = eligible.join(examples.distinct(), "doc_id")
    # Pre-filter by hash to about twice the limit, so the remaining rows are not shuffled.
    id_hash = pmod(xxhash64("doc_id"), lit(_HASH_RANGE))
    fraction = (
        2
        * (limit + 50)
        / max(eligible.agg(approx_count_distinct("doc_id")).first()[0], 1)
    )
    candidates = eligible.filter(id_hash < fraction * _HASH_RANGE).distinct()
    sample = candidates.orderBy(id_hash, *candidates.columns).limit(limit)
    sampled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return sampled_docs.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def with_shuffled_rank(
    df: DataFrame, key: str, order_cols: Sequence[str], n_buckets: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each ``key``, pseudo-randomised by hashing ``order_cols``.

    Each key is salted into ``n_buckets`` buckets, which are ranked separately and then offset by
    the sizes of the preceding buckets. This spreads a hot key across tasks to avoid skew.
    """
    df = df.withColumn("bucket", pmod(xxhash64(*order_cols), lit(n_buckets)))
    cumulative_count = F.sum("count").over(Window.partitionBy(key).orderBy("bucket"))
    bucket_sizes = df.groupBy(key, "bucket").count()
    bucket_offsets = bucket_sizes.select(
        key, "bucket", (cumulative_count - col("count")).alias("shift")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(key, "bucket").orderBy(*order_cols)
    )
    return (
        df.join(bucket_offsets, [key, "bucket"])
        .withColumn("rank", col("shift") + rank_in_bucket - 1)
        .drop("bucket", "shift")
    )
