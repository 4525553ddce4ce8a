"""Required and recommended Spark session settings for the jobs."""

from pyspark.sql import SparkSession

# Applied to every session that runs a job, unless already set explicitly.
JOB_DEFAULTS = {
    # Spark's default, INT96, has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split join partitions skewed by hot product keys, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams with state for every order need to store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Without Hadoop's native library, the default manager spawns processes for each checkpoint file.
_LOCAL_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# These must be set when the session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch runs many small plans, which would thrash the default-sized codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_job_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_DEFAULTS`` without overriding existing session settings."""
    defaults = dict(JOB_DEFAULTS)
    if is_local(spark):
        # Streams open one state store per partition; the default 200 is five times slower locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _LOCAL_CHECKPOINT_MANAGER
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("shelfwatch")
    if master:
        builder = builder.master(master)
    return apply_job_defaults(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )
