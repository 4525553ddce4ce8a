"""Near-duplicate detection with MinHash LSH banding and exact verification on full shingle sets.

1. Documents with identical shingle sets are deduplicated to one canonical document.
2. Canonical documents that share a band form a bucket. Buckets with the same minimum id merge into
   a candidate group (``circle``) led by that id, so a text is shuffled once per group, not per band.
3. Groups are split into blocks of bounded size. Each task verifies one block plus the group leader
   and emits only a spanning forest of its matches. Candidate pairs are never materialized.
4. In a multi-block group, members outside the largest component may still have matches in other
   blocks. Those that share too few shingles with all other components combined are pruned, with no
   false negatives; the rest are verified against every block of the group.

Every pair that shares a band and meets the similarity threshold therefore ends up in the same
component, regardless of bucket size, and every edge is confirmed on the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfwatch.llm.frames import broadcast_if_small, unique_column_name
from shelfwatch.llm.minhash import CirculantMinHash, shingle_sets
from shelfwatch.llm.texts import to_list_array, chunks, map_texts
from shelfwatch.operators.graph import connected_components
from shelfwatch.operators.keyed import null_safe_join
from shelfwatch.sources.folders import materialize

BLOCK_DOCUMENTS = 128

# A document counts as n_shingles / this value towards a block's size, with a minimum of one.
_SHINGLES_PER_DOCUMENT = 8192
_SHINGLES_PER_PRODUCT = 8192
_COUNTING_CHUNK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold (``percent``) and shingle width (``shingle_words``)."""

    percent: int = 80
    shingle_words: int = 5

    def links(self, intersection_size, size, other_size):
        """Return whether two sets meet the threshold. Accepts numpy arrays or Spark columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the connected component. A null or wordless text has no
    shingles and matches nothing, not even another such text. Rows that share an id are treated as
    one document, using the text with the lowest ``text_hash`` among its ``n_rows``. Rows with a
    null id are passed through, unmatched and kept. Other columns are ignored.
    """
    hasher = CirculantMinHash.for_threshold(similarity.percent / 100)
    texts = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    sketch = hasher.sketch(col("text"), similarity.shingle_words).alias("sketch")
    sketches = materialize(
        texts.select("*", sketch).select("doc_id", "text_hash", "sketch.*")
    )

    documents = materialize(_with_canonical_ids(sketches))
    members = materialize(
        _candidate_group_members(sketches, documents, block_documents)
    )
    candidate_keys = broadcast_if_small(members.select("doc_id", "text_hash"))
    candidates = texts.join(candidate_keys, ["doc_id", "text_hash"], "left_semi")
    candidates = materialize(candidates.select("doc_id", "text").distinct())

    components = materialize(
        _verified(_intra_block_tiles(members), candidates, similarity)
    )
    multi_block_members = members.filter(col("blocks") > 1)
    if not multi_block_members.isEmpty():
        tiles = _cross_block_tiles(
            _relabel_members(multi_block_members, components), candidates, similarity
        )
        merged = _verified(tiles, candidates, similarity)
        components = materialize(_compose_components(components, merged))

    canonical_id = coalesce("original", "doc_id")
    labelled = null_safe_join(
        documents.withColumn("node", canonical_id), components, ["node"], "left"
    )
    component = coalesce("component", "node").alias("component_id")
    is_representative = (component == col("doc_id")).alias("kept")
    null_id_rows = sketches.filter(col("doc_id").isNull())
    return labelled.select(
        "doc_id", "n_shingles", component, is_representative, "text_hash", "n_rows"
    ).union(
        null_id_rows.select(
            "doc_id", "n_shingles", "doc_id", lit(True), "text_hash", lit(1)
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unmodified row per near-duplicate group, plus all rows with a null id."""
    groups = find_near_duplicate_groups(docs, similarity)
    duplicates = materialize(groups.filter(~col("kept") | (col("n_rows") > 1)))
    duplicate_ids = broadcast_if_small(duplicates.select("doc_id"))
    unique_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    multi_row_keys = duplicates.filter("kept").select("doc_id", "text_hash")
    if multi_row_keys.isEmpty():
        return unique_docs
    row_col = unique_column_name()
    rows = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias(row_col)
    )
    grouped = rows.join(
        broadcast_if_small(multi_row_keys), ["doc_id", "text_hash"]
    ).groupBy("doc_id")
    return unique_docs.union(
        grouped.agg(min_by(row_col, to_json(row_col)).alias(row_col)).select(
            f"{row_col}.*"
        )
    )


def find_local_components(
    sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Return the lowest index in each set's connected component, for a bounded number of sets."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles, set_indices = (
        shingles[order],
        np.repeat(np.arange(len(sets)), sizes)[order],
    )
    is_new = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_new & np.append(is_new[1:], True))
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_new[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    splits = np.flatnonzero(np.diff(columns // _SHINGLES_PER_PRODUCT)) + 1
    for chunk_rows, chunk_cols in zip(
        np.split(set_indices, splits), np.split(columns % _SHINGLES_PER_PRODUCT, splits)
    ):
        incidence = np.zeros((len(sets), chunk_cols.max(initial=0) + 1), np.float32)
        incidence[chunk_rows, chunk_cols] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)

    adjacency = similarity.links(intersection_sizes, sizes[:, None], sizes) | np.eye(
        len(sets), dtype=bool
    )
    roots = np.arange(len(sets))
    while True:
        next_roots = roots[np.where(adjacency, roots, len(sets)).min(axis=1)]
        if (next_roots == roots).all():
            return roots
        roots = next_roots


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Return one row per id; ``original`` is the minimum id with the same non-empty shingle set."""
    version = F.min(struct("text_hash", "n_shingles", "fingerprint")).alias("version")
    documents = (
        sketches.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(version, count("*").alias("n_rows"))
        .select("doc_id", "version.*", "n_rows")
    )
    canonical_ids = documents.groupBy("fingerprint").agg(
        F.min(when(col("n_shingles") > 0, col("doc_id"))).alias("original")
    )
    return null_safe_join(documents, canonical_ids, ["fingerprint"], "inner").drop(
        "fingerprint"
    )


def _candidate_group_members(
    sketches: DataFrame, documents: DataFrame, block_documents: int
) -> DataFrame:
    """Return each candidate group's members with their block ``load`` and the group's block count."""
    excluded_ids = documents.filter(~col("original").eqNullSafe(col("doc_id"))).select(
        "doc_id"
    )
    canonical = sketches.dropna(subset="doc_id").join(
        broadcast_if_small(excluded_ids), "doc_id", "anti"
    )
    band_keys = canonical.select("doc_id", explode("keys").alias("key"))
    buckets = materialize(
        band_keys.groupBy("key")
        .agg(F.min("doc_id").alias("circle"), F.max("doc_id").alias("last"))
        .filter(col("circle") < col("last"))
        .drop("last")
    )
    load = (
        greatest(col("n_shingles") / _SHINGLES_PER_DOCUMENT, lit(1.0)) / block_documents
    )
    members = materialize(
        band_keys.join(broadcast_if_small(buckets), "key")
        .select("circle", "doc_id")
        .distinct()
        .join(documents, "doc_id")
        .select("circle", "doc_id", "text_hash", "n_shingles", load.alias("load"))
    )
    block_counts = members.groupBy("circle").agg(ceil(F.sum("load")).alias("blocks"))
    return null_safe_join(members, block_counts, ["circle"], "inner")


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("circle", "doc_id"), col(block_count_col))


def _intra_block_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its block's tile and replicate the leader to every tile in its group."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    is_leader = col("doc_id") == col("circle")
    tiles = when(is_leader, all_blocks).otherwise(array(_block_id("blocks")))
    return members.select("circle", explode(tiles).alias("tile"), "doc_id").withColumn(
        "component", col("doc_id")
    )


def _cross_block_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build comparison tiles for members outside their group's largest component.

    Those that can still meet the threshold are compared with each other and with that component.
    """
    group_stats = (
        members.groupBy("circle", "component")
        .agg(count("*").alias("size"), F.min("n_shingles").alias("smallest"))
        .groupBy("circle")
        .agg(
            F.max(struct("size", "component"))["component"].alias("main"),
            F.min("smallest").alias("smallest"),
        )
    )
    members = materialize(null_safe_join(members, group_stats, ["circle"], "inner"))
    is_outside_main = col("component") != col("main")

    max_overlap = col("n_shingles") - coalesce("n_private", lit(0))
    can_match = similarity.links(
        max_overlap, col("n_shingles"), greatest(max_overlap, "smallest")
    )
    doc_flags = members.groupBy("doc_id", "component").agg(
        F.max(is_outside_main).alias("is_outsider")
    )
    exclusive_counts = _count_exclusive_shingles(
        texts.join(doc_flags, "doc_id"), similarity.shingle_words
    )
    members = materialize(
        members.join(exclusive_counts, "doc_id", "left").filter(
            ~is_outside_main | can_match
        )
    )

    block_counts = members.groupBy("circle").agg(
        ceil(F.sum(when(is_outside_main, col("load")))).alias("outer"),
        ceil(F.sum(when(~is_outside_main, col("load")))).alias("inner"),
    )
    outer_blocks = col("outer")
    total_blocks = col("outer") + col("inner")
    block_id = when(is_outside_main, _block_id("outer")).otherwise(
        outer_blocks + _block_id("inner")
    )
    paired_block_ids = sequence(
        lit(0), when(is_outside_main, total_blocks).otherwise(outer_blocks) - 1
    )
    tile = least(block_id, "other") * total_blocks + greatest(block_id, "other")
    return (
        null_safe_join(
            members, block_counts.filter(outer_blocks > 0), ["circle"], "inner"
        )
        .withColumn("other", explode(paired_block_ids))
        .select("circle", tile.alias("tile"), "doc_id", "component")
    )


def _count_exclusive_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Count each ``is_outsider`` document's shingles found in no other component, as ``n_private``."""

    def aggregate_shingle_owners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in chunks(batch["text"], _COUNTING_CHUNK_BYTES):
                sets = _to_shingle_arrays(texts, shingle_words)
                components = batch["component"][offset:].take(
                    sets.value_parent_indices()
                )
                offset += len(texts)
                shingle_owners = pa.table(
                    [sets.flatten(), components], ["shingle", "owner"]
                )
                aggregations = [("owner", "min"), ("owner", "max")]
                yield from shingle_owners.group_by("shingle", False).aggregate(
                    aggregations
                ).to_batches()

    id_type = docs.schema["component"].dataType.simpleString()
    exclusive_shingles = (
        docs.select("component", col("text").cast("binary"))
        .mapInArrow(
            aggregate_shingle_owners,
            f"shingle long, owner_min {id_type}, owner_max {id_type}",
        )
        .groupBy("shingle")
        .agg((F.min("owner_min") == F.max("owner_max")).alias("is_private"))
        .filter("is_private")
    )
    shingles = map_texts(
        col("text"),
        lambda texts: _to_shingle_arrays(texts, shingle_words),
        "array<long>",
    )
    doc_shingles = docs.filter("is_outsider").select(
        "doc_id", explode(shingles).alias("shingle")
    )
    matched = null_safe_join(doc_shingles, exclusive_shingles, ["shingle"], "inner")
    return matched.groupBy("doc_id").agg(count("*").alias("n_private"))


def _to_shingle_arrays(texts: list[bytes], shingle_words: int) -> pa.ListArray:
    sets = shingle_sets(texts, shingle_words)
    return to_list_array(
        [len(shingles) for shingles in sets], np.concatenate(sets).view(np.int64)
    )


def _verified(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify matches within each tile and return the merged components as ``(node, component)``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        sets = shingle_sets(tile["text"].to_pylist(), similarity.shingle_words)
        roots = find_local_components(sets, similarity)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        endpoints = [
            tile["component"].take(non_roots),
            tile["component"].take(roots[non_roots]),
        ]
        return pa.table(endpoints, ["source", "target"])

    id_type = tiles.schema["component"].dataType.simpleString()
    return connected_components(
        tiles.join(texts, "doc_id")
        .select("circle", "tile", "component", col("text").cast("binary"))
        .groupBy("circle", "tile")
        .applyInArrow(verify_tile, f"source {id_type}, target {id_type}")
    )


def _relabel_members(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _compose_components(first: DataFrame, second: DataFrame) -> DataFrame:
    """Apply the component merges in ``second`` to ``first``, adding nodes found only in ``second``."""
    relabelled = first.join(second.toDF("component", "final"), "component", "left")
    relabelled = relabelled.select(
        "node", coalesce("final", "component").alias("component")
    )
    return relabelled.union(second.join(first, "node", "left_anti"))
