"""Jobs that run the corpus operators on a directory of Parquet tables and report per-row results.

The input tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    struct,
)

from shelfwatch.llm.copies import Copies
from shelfwatch.llm.decontamination import find_contamination
from shelfwatch.llm.frames import read_corpus_table
from shelfwatch.llm.language import identify_language, train_language_filter
from shelfwatch.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from shelfwatch.llm.packing import SequenceCapacity, pack_pieces
from shelfwatch.llm.quality_classifier import score_quality, train_quality_classifier
from shelfwatch.llm.quality_rules import apply_quality_rules, learn_quality_rules
from shelfwatch.llm.sharding import Shards
from shelfwatch.llm.tokens import tokenise_documents
from shelfwatch.llm.toxicity import score_toxicity, estimate_toxic_prior, train_toxicity
from shelfwatch.llm.warc_reader import extract_page_records, read_warc, resolve_revisits
from shelfwatch.llm.warc_writer import write_warc
from shelfwatch.sources.folders import materialize, scratch_folder, scratch_scope


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: SequenceCapacity = SequenceCapacity(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and token id checksum."""
    pieces = tokenise_documents(
        _read_documents(spark, data_dir), tokenizer_file, capacity.longest_piece()
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the unlabelled corpus and score every document."""
    docs = _read_documents(spark, data_dir)
    return score_quality(docs, train_quality_classifier(docs)).drop("text")


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and summarise each record."""
    archive_dir = archive_dir or (scratch_folder(spark) / "archives").path
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    summary = struct(
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    pages = (
        extract_page_records(read_warc(spark, archive_dir))
        .withColumn("payload", summary)
        .drop("url")
    )
    resolved = resolve_revisits(materialize(pages))
    return resolved.select("page_id", "payload.*", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Assign each document to a near-duplicate group and flag one document per group to keep."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(percent)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def balanced_shards(
    spark: SparkSession, data_dir: str, count: int = 40, shard_dir: str | None = None
) -> DataFrame:
    """Reshard the document files into shards of equal byte size and read them back."""
    shard_dir = shard_dir or scratch_folder(spark).path
    shards = Shards.adopt(spark, f"{data_dir}/documents.parquet", count).reshard(
        count, shard_dir
    )
    return shards.read().select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three of four folds using confirmed toxic labels, then score every document."""
    held_out = _in_fold(2, of=4)
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    positives = labels.filter(col("toxic") == 1)
    train_docs = docs.filter(~held_out)
    with scratch_scope():
        copies = Copies.among(train_docs)
        model = train_toxicity(
            train_docs, positives, estimate_toxic_prior(labels, copies), copies=copies
        )
    return score_toxicity(docs.withColumn("held_out", held_out), model).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labelled documents and apply them to every document."""
    docs = _read_documents(spark, data_dir)
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two of three folds and predict every document's language."""
    held_out = _in_fold(1, of=3)
    model = train_language_filter(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    docs = _read_documents(spark, data_dir).withColumn("held_out", held_out)
    return identify_language(docs, model).drop("text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
