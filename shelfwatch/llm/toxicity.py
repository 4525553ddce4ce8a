"""Toxicity classifier trained on confirmed toxic and unlabelled texts, with no labelled negatives.

Uses non-negative positive-unlabelled (nnPU) learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).
Given the toxic class ``prior``, the risk on clean texts is estimated as the loss on all unlabelled
texts minus ``prior`` times the loss on toxic ones. Overfitting drives this estimate below zero,
which is impossible for a true risk, so training then takes a gradient ascent step on it instead.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, struct

from shelfwatch.llm.copies import Copies
from shelfwatch.llm.frames import sample_texts, with_struct_fields
from shelfwatch.llm.linear import (
    FeatureExtractor,
    LinearScorer,
    build_design_matrix,
    logit,
    sigmoid,
)
from shelfwatch.llm.texts import Words, byte_class
from shelfwatch.sources.folders import materialize, scratch_scope

THRESHOLD = 0.3
PASSAGE_WORDS = 300
MAX_TOXIC = 4_000
MAX_UNLABELLED = 16_000

_ALPHABET = byte_class(rb"[a-z0-9\x80-\xFF]")
_STEM_BYTES = (4, 5, 6, 7)
_MIN_PRIOR = 1e-4


def _split_words(texts: list[bytes]) -> Words:
    return Words(texts, _ALPHABET, lower=True)


def _word_and_stem_features(words: Words) -> list[np.ndarray]:
    return [words.hashes(), *words.prefixes(*_STEM_BYTES)]


FEATURES = FeatureExtractor(_split_words, _word_and_stem_features, extra_words=100)


def estimate_toxic_prior(labels: DataFrame, copies: Copies) -> float:
    """Estimate the class prior from a labelled random sample; return 0 if there are no labels.

    As in training, each duplicate group in ``copies`` counts once, represented by its lowest
    labelled id, and null and unknown ids are ignored.
    """
    labelled = labels.dropna(subset="toxic")
    toxic_rates = labelled.groupBy("doc_id").agg(
        avg((col("toxic") == 1).cast("int")).alias("share")
    )
    return (
        toxic_rates.join(copies.originals(labelled), "doc_id")
        .agg(avg("share"))
        .first()[0]
        or 0.0
    )


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = MAX_UNLABELLED,
    *,
    copies: Copies | None = None,
) -> LinearScorer:
    """Train a scorer with ``toxic_ids.doc_id`` as the positives and all ``docs`` as unlabelled.

    Samples at most ``max_toxic`` and ``max_unlabelled`` full texts, and uses as features all words
    and stems that are significantly more frequent in the toxic ones. Null and unknown ids are
    ignored. A duplicate id counts once, as does a group of exact or near duplicates; pass
    ``copies`` if these groups have already been computed for ``docs``. With no toxic examples,
    every text scores ``prior``.
    """
    prior = float(np.clip(prior, _MIN_PRIOR, 1 - _MIN_PRIOR))
    with scratch_scope():
        copies = copies or Copies.among(docs)
        toxic = sample_texts(docs, max_toxic, copies.originals(toxic_ids))
        unlabelled = sample_texts(docs, max_unlabelled, copies.originals())
        unlabelled = unlabelled.withColumn("target", lit(0.0))
        training_set = materialize(
            unlabelled.union(toxic.withColumn("target", lit(1.0)))
        )
        design_matrix = build_design_matrix(training_set, FEATURES, only_positive=True)
        is_toxic = design_matrix.target == 1
        return design_matrix.fit(
            lambda margins: non_negative_risk_gradient(margins, is_toxic, prior),
            bias=logit(prior),
            step=30.0,
            decay=1e-8,
            least_weight=0.0,
        )


def non_negative_risk_gradient(
    margins: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the nnPU risk with respect to each margin, using the sigmoid loss."""
    if not is_toxic.any() or is_toxic.all():
        return np.zeros(len(margins))
    scores = sigmoid(margins)
    toxic_weights = prior * is_toxic / is_toxic.sum()
    clean_weights = ~is_toxic / (~is_toxic).sum() - toxic_weights
    is_overfitted = clean_weights @ scores < 0
    weights = -clean_weights if is_overfitted else clean_weights - toxic_weights
    return weights * scores * (1 - scores)


def score_toxicity(
    docs: DataFrame, model: LinearScorer, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) columns.

    Both overwrite existing columns of the same name and depend only on the full ``text``. A toxic
    passage counts regardless of how much clean text surrounds it. A null or empty text gets the
    model's minimum score.
    """
    score = model.probability(col("text"), PASSAGE_WORDS)
    predicted = (score >= threshold).cast("int")
    return with_struct_fields(
        docs, struct(score.alias("score"), predicted.alias("predicted"))
    )
