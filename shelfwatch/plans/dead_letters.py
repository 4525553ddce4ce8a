"""Dead-letter jobs: diagnose failures after a health alert and reprocess recoverable messages."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.batch.loading import reprocess_dead_letters
from shelfwatch.models.failure_shapes import MIN_SUPPORT, cluster_dead_letters
from shelfwatch.operators import dead_letters
from shelfwatch.sources.inputs import read_table, read_tables
from shelfwatch.sources.workspace import Workspace


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each failure type with its count, peak hour and latest payload.

    Start here when investigating a health alert. Returns one row per feed, validation layer and
    failure reason, with its ``share`` of the feed's dead letters.
    """
    return dead_letters.summarize_failures(read_table(spark, data_dir, "failed_events"))


def dead_letter_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a reproducible, uniform sample of payloads per failure type for debugging.

    A message that failed repeatedly is no more likely to be sampled than one that failed once.
    """
    return dead_letters.sample_dead_letters(
        read_table(spark, data_dir, "failed_events"), size, seed
    )


def dead_letter_clusters(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Cluster dead letters by payload structure to identify the root causes of each failure reason.

    Returns one row per cluster, with a human-readable ``signature`` of its payloads' shared
    features, its size, its time range and an example.
    """
    return cluster_dead_letters(
        read_table(spark, data_dir, "failed_events"), min_support
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reprocess dead letters through ingest, accepting ``id`` as a fallback for ``_id``.

    Recovered rows are appended to the landed tables idempotently. Returns one row per distinct
    dead letter, with its recovered fields or the reason it still fails.
    """
    failed_events = read_table(spark, data_dir, "failed_events")
    return reprocess_dead_letters(Workspace(spark, work_dir), failed_events).drop(
        "raw_message"
    )


def ingest_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's hourly throughput, failure rate and failures per validation layer.

    The layer with an increase indicates the cause: transport errors for parsing, a renamed field
    for extraction, and a type change for insertion.
    """
    tables = read_tables(
        spark, data_dir, "order_events", "inventory_events", "failed_events"
    )
    return dead_letters.compute_hourly_failure_rates(*tables)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new, renamed and retyped fields in raw messages, with first and last seen times.

    Ingest ignores unknown keys, so a producer's schema changes would otherwise go unnoticed until
    they cause a failure. Returns one row per topic, field and JSON type.
    """
    return dead_letters.detect_schema_drift(
        read_table(spark, data_dir, "feed_messages")
    )
