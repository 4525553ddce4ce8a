"""Vector best-fit packing of token pieces into training sequences.

A sequence has three capacities: tokens, documents, and attention cost, which under a document mask
is the sum of its pieces' squared lengths. Pieces are placed longest first, each in the sequence
that satisfies all three limits and is left with the smallest weighted norm of residual capacity.

Pieces of equal length are interchangeable, as are sequences with the same contents. The packing is
therefore computed on the length histogram, grouping identical sequences into patterns. Spark then
ranks the pieces of each length and joins them to their placements. The result matches a single
global best-fit-decreasing pass, regardless of corpus size and partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
)

from shelfwatch.llm.frames import with_shuffled_rank
from shelfwatch.sources.folders import materialize

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "copies",
    "first_offset",
)
_PIECES_PER_BUCKET = 10_000
_MIN_BUCKETS = 64


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits. ``attention`` defaults to the cost of a single full-length piece."""

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])

    def longest_piece(self) -> int:
        return min(self.tokens, isqrt(self.limits()[2]))


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``count`` sequences, given as ``(length, copies)`` pairs in ``contents``."""

    count: int
    contents: tuple[tuple[int, int], ...] = ()


def pack_pieces(
    pieces: DataFrame, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to rows of ``doc_id, piece, length``.

    Existing columns with those two names are replaced; others are preserved. Pieces of equal length
    are placed in hash order, and duplicate rows are placed separately. Rows whose length is null,
    below 1 or above ``capacity.longest_piece()`` cannot be packed and get a null placement.
    """
    row_struct = struct("*").alias("row")
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    is_packable = coalesce(
        col("length").between(1, capacity.longest_piece()), lit(False)
    )
    histogram = dict(pieces.filter(is_packable).groupBy("length").count().collect())

    # Each length adds at most two patterns, so the capacity alone bounds the number of placements.
    rows = np.array(
        list(_iter_placements(best_fit_decreasing(histogram, capacity))), np.int64
    )
    columns = list(rows.reshape(-1, len(_PLACEMENT_COLUMNS)).T)
    placements = pieces.sparkSession.createDataFrame(
        pa.table(columns, _PLACEMENT_COLUMNS)
    )

    n_buckets = max(
        _MIN_BUCKETS, max(histogram.values(), default=0) // _PIECES_PER_BUCKET
    )
    packable = pieces.filter(is_packable).select(
        "doc_id", "piece", "length", row_struct
    )
    relative_rank = col("rank") - col("first_rank")
    packed = (
        with_shuffled_rank(packable, "length", ["doc_id", "piece"], n_buckets)
        .join(broadcast(placements), "length")
        .filter((col("rank") >= col("first_rank")) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            expr("first_sequence + (rank - first_rank) div copies").alias(
                "sequence_id"
            ),
            (col("first_offset") + relative_rank % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )
    null_long = lit(None).cast("long")
    return packed.union(pieces.filter(~is_packable).select("*", null_long, null_long))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def best_fit_decreasing(
    histogram: dict[int, int], capacity: SequenceCapacity
) -> list[PackingPattern]:
    """Compute vector best-fit-decreasing packing patterns from a histogram of piece lengths."""
    limits = capacity.limits()
    patterns: list[PackingPattern] = []
    residuals = np.empty((2 * len(histogram), 3), np.int64)
    for length, n_pending in sorted(histogram.items(), reverse=True):
        size = np.array([length, 1, length**2])
        slack = residuals[: len(patterns)] - size
        feasible_indices = np.flatnonzero((slack >= 0).all(axis=1))
        norms = (slack[feasible_indices] / limits) ** 2 @ capacity.weights
        candidates = iter(feasible_indices[np.argsort(norms, kind="stable")])
        while n_pending:
            # Adding a piece only lowers a sequence's norm, so it remains the best fit until full.
            index = next(candidates, None)
            pattern, available = (
                (PackingPattern(n_pending), limits)
                if index is None
                else (patterns[index], residuals[index])
            )
            copies = int((available // size).min())
            n_full, remainder = divmod(min(n_pending, pattern.count * copies), copies)
            n_pending -= n_full * copies + remainder
            splits = [
                (
                    PackingPattern(count, (*pattern.contents, (length, n_added))),
                    available - n_added * size,
                )
                for count, n_added in ((n_full, copies), (1, remainder))
                if count and n_added
            ]
            if index is not None:
                n_unchanged = pattern.count - n_full - bool(remainder)
                replacement = (
                    (PackingPattern(n_unchanged, pattern.contents), available)
                    if n_unchanged
                    else splits.pop()
                )
                patterns[index], residuals[index] = replacement
            for new_pattern, residual in splits:
                residuals[len(patterns)] = residual
                patterns.append(new_pattern)
    return patterns


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield ``_PLACEMENT_COLUMNS`` rows that map rank ranges of each piece length to patterns."""
    next_ranks: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.contents:
            first_rank = next_ranks.get(length, 0)
            next_ranks[length] = first_rank + pattern.count * copies
            yield length, first_rank, next_ranks[length], first_sequence, copies, offset
            offset += length * copies
        first_sequence += pattern.count
