"""Linear scorers over hashed word features, shared by the quality and toxicity models.

Each word activates a few hashed features. A feature's value is its density: its count divided by
the text's word count. Feature selection runs in Spark, and every feature that correlates with the
target in the training sample gets a weight. The resulting matrix is collected to the driver if it
is small enough; otherwise it is multiplied in Spark, which is slower but gives the same weights.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, row_number, sqrt, stddev_pop

from shelfwatch.llm.texts import (
    Words,
    to_list_array,
    to_struct_array,
    chunks,
    map_texts,
)
from shelfwatch.sources.folders import materialize

MAX_COLLECTED_ENTRIES = 5_000_000

_SLOT_BITS = 22
_NUM_SLOTS = 2**_SLOT_BITS
# Feature selection thresholds: the minimum document frequency, and how many standard errors from
# chance a feature's correlation with the target must be.
_MIN_DOCUMENTS = 3
_MIN_STANDARD_ERRORS = 3.5


@dataclass(frozen=True)
class FeatureExtractor:
    """Hashes word features. ``of_words`` returns an array of 64-bit word values per feature type.

    Word counts are smoothed by adding ``extra_words``, so one word cannot dominate a short text.
    """

    split: Callable[[list[bytes]], Words]
    of_words: Callable[[Words], list[np.ndarray]]
    extra_words: int

    def slots(self, words: Words) -> Iterator[np.ndarray]:
        for feature_type, values in enumerate(self.of_words(words)):
            multiplier = np.uint64(0x9E3779B97F4A7C15 * (2 * feature_type + 1) % 2**64)
            hashes = (
                values.astype(np.uint64) + np.uint64(feature_type + 1)
            ) * multiplier
            yield (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

    def densities(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a chunk's sparse feature matrix as sorted ``(text, slot, density)`` COO arrays."""
        words = self.split(texts)
        keys = np.concatenate(
            [words.owner * _NUM_SLOTS + slots for slots in self.slots(words)]
        )
        keys, counts = np.unique(keys, return_counts=True)
        rows, slots = np.divmod(keys, _NUM_SLOTS)
        return rows, slots, counts / (words.counts[rows] + self.extra_words)


@dataclass(frozen=True)
class LinearScorer:
    features: FeatureExtractor
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, text: Column, passage_words: int | None = None) -> Column:
        """Score the full text from 0 to 1. A text with no words is scored by the bias alone.

        If ``passage_words`` is set, a longer text gets the higher of its full-text score and that
        of its best passage of this length. The passage's odds are divided by the number of such
        passages that fit in the text.
        """
        extra_words = self.features.extra_words

        def score(texts: list[bytes]) -> pa.Array:
            dense_weights = np.zeros(_NUM_SLOTS, np.float32)
            dense_weights[self.slots] = self.weights
            words = self.features.split(texts)
            word_scores = sum(
                dense_weights[slots] for slots in self.features.slots(words)
            )
            margins = np.bincount(words.owner, word_scores, len(texts)) / (
                words.counts + extra_words
            )
            for text_index in np.flatnonzero(words.counts > (passage_words or np.inf)):
                scores = word_scores[
                    words.first[text_index] : words.first[text_index + 1]
                ]
                prefix_sums = np.append(0.0, scores.cumsum(dtype=float))
                max_sum = np.max(
                    prefix_sums[passage_words:] - prefix_sums[:-passage_words]
                )
                passage_margin = max_sum / (passage_words + extra_words) - np.log(
                    len(scores) / passage_words
                )
                margins[text_index] = max(margins[text_index], passage_margin)
            return pa.array(sigmoid(self.bias + margins))

        return map_texts(text, score, "double")


@dataclass(frozen=True)
class LocalMatrix:
    """An in-memory sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lists(
        cls,
        shape: tuple[int, int],
        rows: np.ndarray,
        columns: pa.Array,
        values: pa.Array,
    ) -> "LocalMatrix":
        return cls(
            shape,
            rows=np.repeat(rows, columns.value_lengths().to_numpy()),
            columns=columns.flatten().to_numpy().astype(np.int64),
            values=values.flatten().to_numpy(),
        )

    def sums(self, weights: np.ndarray, axis: int) -> np.ndarray:
        """Compute weighted sums along ``axis`` (a matrix-vector product with ``weights``)."""
        input_indices, output_indices = (
            (self.columns, self.rows) if axis else (self.rows, self.columns)
        )
        return np.bincount(
            output_indices, self.values * weights[input_indices], self.shape[1 - axis]
        )


@dataclass(frozen=True)
class DistributedMatrix:
    """A sparse matrix stored as a DataFrame of ``row`` with ``columns`` and ``values`` arrays."""

    shape: tuple[int, int]
    table: DataFrame

    def sums(self, weights: np.ndarray, axis: int) -> np.ndarray:
        shape = self.shape

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape[1 - axis])
            for batch in batches:
                arrays = batch["row"].to_numpy(), batch["columns"], batch["values"]
                sums += LocalMatrix.of_lists(shape, *arrays).sums(weights, axis)
            indices = np.flatnonzero(sums)
            yield pa.record_batch([indices, sums[indices]], ["place", "sum"])

        partial_sums = self.table.mapInArrow(
            compute_partial_sums, "place long, sum double"
        )
        totals = partial_sums.groupBy("place").agg(F.sum("sum").alias("sum")).toArrow()
        return np.bincount(
            totals["place"].to_numpy(), totals["sum"].to_numpy(), shape[1 - axis]
        )


@dataclass(frozen=True)
class DesignMatrix:
    """A sparse matrix of feature densities, with one row per ``target`` and one column per slot."""

    features: FeatureExtractor
    slots: np.ndarray
    target: np.ndarray
    matrix: LocalMatrix | DistributedMatrix

    def fit(
        self,
        loss_gradient: Callable[[np.ndarray], np.ndarray],
        bias: float,
        step: float,
        decay: float,
        least_weight: float = -np.inf,
        epochs: int = 300,
    ) -> LinearScorer:
        """Minimise a loss, given its gradient with respect to the margins, from zero weights.

        Uses Adam with one second-moment scale shared by all weights. With per-weight scaling, a
        feature that fits a few examples by chance would grow as fast as one that explains them all.
        """
        parameters = np.r_[np.zeros(len(self.slots)), bias]
        learning_rates = np.r_[np.full(len(self.slots), step), 0.05]
        first_moment, second_moment = np.zeros((2, len(parameters)))
        for epoch in range(1, epochs + 1):
            weights = parameters[:-1]
            margin_gradient = loss_gradient(
                self.matrix.sums(weights, axis=1) + parameters[-1]
            )
            weight_gradient = self.matrix.sums(margin_gradient, axis=0)
            gradient = np.r_[weight_gradient + decay * weights, margin_gradient.sum()]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**epoch)) + 1e-12
            scale[:-1] = scale[:-1].max(initial=0)
            parameters -= (
                learning_rates
                * (1 - epoch / (epochs + 1))
                * first_moment
                / (1 - 0.9**epoch)
                / scale
            )
            np.maximum(weights, least_weight, out=weights)
        return LinearScorer(
            self.features, self.slots, parameters[:-1], float(parameters[-1])
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def build_design_matrix(
    sample: DataFrame,
    features: FeatureExtractor,
    only_positive: bool = False,
    gathered_entries: int = MAX_COLLECTED_ENTRIES,
) -> DesignMatrix:
    """Build the design matrix for a materialized, bounded sample of ``doc_id, text, target``.

    The matrix has one column per significant feature. With more than ``gathered_entries`` entries
    it stays distributed, and is only valid within the enclosing ``scratch_scope``.
    """
    slots, n_entries = _select_features(sample, features, only_positive)

    def build_sparse_rows(texts: list[bytes]) -> pa.Array:
        rows, entry_slots, values = features.densities(texts)
        is_selected = np.isin(entry_slots, slots)
        columns = np.searchsorted(slots, entry_slots[is_selected]).astype(np.int32)
        counts = np.bincount(rows[is_selected], minlength=len(texts))
        return to_struct_array(
            columns=to_list_array(counts, columns),
            values=to_list_array(counts, values[is_selected].astype(np.float32)),
        )

    row = map_texts(
        col("text"), build_sparse_rows, "columns array<int>, values array<float>"
    )
    table = sample.select("doc_id", "target", row.alias("row")).select(
        "doc_id", "target", "row.*"
    )
    sort_order = [("doc_id", "ascending"), ("target", "ascending")]
    if n_entries > gathered_entries:
        keys = sample.select("doc_id", "target")
        target = keys.toArrow().sort_by(sort_order)["target"].to_numpy()
        row_indices = keys.withColumn(
            "row", row_number().over(Window.orderBy(*keys.columns)) - 1
        )
        matrix_df = materialize(
            table.join(row_indices, keys.columns).drop(*keys.columns)
        )
        return DesignMatrix(
            features,
            slots,
            target,
            DistributedMatrix((len(target), len(slots)), matrix_df),
        )
    table = table.toArrow().sort_by(sort_order)
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    matrix = LocalMatrix.of_lists(
        (len(table), len(slots)), np.arange(len(table)), columns, values
    )
    return DesignMatrix(features, slots, table["target"].to_numpy(), matrix)


def _select_features(
    sample: DataFrame, features: FeatureExtractor, only_positive: bool
) -> tuple[np.ndarray, int]:
    """Return the sorted slots that correlate with the target, and their total entry count."""
    mean, stddev = sample.agg(avg("target"), stddev_pop("target")).fillna(0.0).first()

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations = batch["target"].to_numpy() - mean
            for texts in chunks(batch["text"]):
                rows, slots, values = features.densities(texts)
                unique_slots, slot_indices = np.unique(slots, return_inverse=True)
                terms = (np.ones(len(rows)), np.sqrt(values) * deviations[rows], values)
                sums = [np.bincount(slot_indices, term).astype(float) for term in terms]
                yield pa.record_batch(
                    [unique_slots, *sums], ["slot", "documents", "product", "square"]
                )
                deviations = deviations[len(texts) :]

    correlation = F.sum("product") / sqrt(F.sum("square"))
    # Round so that floating-point summation order across tasks cannot affect ties.
    strength = F.round(correlation if only_positive else F.abs(correlation), 6)
    significant = (
        sample.select(col("text").cast("binary"), "target")
        .mapInArrow(
            compute_partial_sums,
            "slot long, documents double, product double, square double",
        )
        .groupBy("slot")
        .agg(F.sum("documents").alias("documents"), strength.alias("strength"))
        .filter(col("documents") >= _MIN_DOCUMENTS)
        .filter(col("strength") > _MIN_STANDARD_ERRORS * stddev)
    )
    selected = significant.select("slot", "documents").toArrow()
    return np.sort(selected["slot"].to_numpy()), int(
        selected["documents"].to_numpy().sum()
    )
