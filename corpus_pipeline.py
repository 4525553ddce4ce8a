"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR WORK_DIR

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Its output is written to Parquet and read back by the next stage. The four
filter stages return rows of ``docs`` unchanged and preserve all columns, regardless of their names.
Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shelfwatch.llm.decontamination import drop_contaminated
from shelfwatch.llm.frames import read_corpus_table
from shelfwatch.llm.near_duplicates import drop_near_duplicates
from shelfwatch.llm.packing import pack_pieces
from shelfwatch.llm.quality_classifier import (
    THRESHOLD,
    quality_score,
    train_quality_classifier,
)
from shelfwatch.llm.quality_rules import learn_quality_rules
from shelfwatch.llm.tokens import tokenise_documents
from shelfwatch.session import build_session
from shelfwatch.sources.folders import Folder, scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by rules learned from ``labels``. Null and empty texts fail as too short."""
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(rules.keeps(col("text")))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a weakly supervised classifier."""
    return docs.filter(
        quality_score(col("text"), train_quality_classifier(docs)) >= THRESHOLD
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one lowest-ID row per near-duplicate cluster, plus all rows with no words or no ID."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in ``benchmark`` passages. Keep null texts."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack their chunks into sequences. Null text is treated as empty."""
    return pack_pieces(tokenise_documents(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed chunks.

    Each stage writes to a new folder under ``work_dir``, named after the stage. If ``work_dir`` is
    omitted, output goes to a temporary folder that lasts until the application exits.
    """
    output_folder = Folder(spark, work_dir) if work_dir else scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet((output_folder / name).path)
        docs = spark.read.parquet((output_folder / name).path)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    pieces = run(build_session(), *sys.argv[1:])
    pieces.selectExpr(
        "max(sequence_id) + 1 AS sequences", "sum(length) AS tokens"
    ).show()
