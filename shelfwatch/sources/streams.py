"""File source configuration for Structured Streaming."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.shelfwatch.batchBytes"
FILES_IN_ORDER_SETTING = "spark.shelfwatch.filesInOrder"

_BATCH_BYTES_PER_CORE = 128 * 2**20


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, ordered: bool = False
) -> DataStreamReader:
    """Create a reader that processes any backlog in micro-batches of one full task per core.

    Spark orders files by modification time, not by content. With ``ordered``, all new files
    therefore go into one micro-batch for the job to sort, which only assumes that files added
    afterwards contain later rows. If that holds for every pair of files, enable
    ``FILES_IN_ORDER_SETTING`` to keep the size limit.
    """
    reader = spark.readStream.schema(schema)
    if ordered and spark.conf.get(FILES_IN_ORDER_SETTING, "false") != "true":
        return reader
    default_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes))
    )
