"""A weakly supervised quality classifier, trained from heuristics instead of labelled data.

Each labelling function (LF) votes that a document is good or bad, or abstains. Expectation-
maximisation estimates each LF's accuracy from their agreement across the corpus (Dawid and Skene,
1979), which turns a document's votes into a probability. These soft labels train a linear scorer
over hashed words and word shapes, which also scores documents where the LFs abstain or conflict.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, struct, when

from shelfwatch.llm.copies import Copies
from shelfwatch.llm.frames import sample_texts, with_struct_fields
from shelfwatch.llm.linear import (
    FeatureExtractor,
    LinearScorer,
    build_design_matrix,
    logit,
    sigmoid,
)
from shelfwatch.llm.statistics import REPEAT_WINDOW_WORDS, ratios, text_counts
from shelfwatch.llm.texts import Words
from shelfwatch.sources.folders import materialize, scratch_scope

GOOD, BAD = 1, -1
THRESHOLD = 0.5
MAX_EXAMPLES = 10_000

# Prior pseudo-counts: each LF is correct on 8 of 10 documents, and 8 of 10 documents are good.
_PRIOR_RIGHT, _PRIOR_TOTAL = 8, 10
_EM_STEPS = 200
_MIN_WORDS_FOR_BAD_VOTE = 20


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that emits ``vote`` if ``applies`` is true for a text's ratios, else abstains."""

    name: str
    vote: int
    applies: Callable[[dict[str, Column]], Column]


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", BAD, lambda stats: stats["symbols_per_word"] > 0.1),
    LabellingFunction(
        "punctuation", BAD, lambda stats: stats["punctuation_share"] > 0.1
    ),
    LabellingFunction(
        "decorated words", BAD, lambda stats: stats["marked_word_share"] > 0.45
    ),
    LabellingFunction("shouting", BAD, lambda stats: stats["capital_share"] > 0.25),
    LabellingFunction("stuttering", BAD, lambda stats: stats["stutter_share"] > 0.2),
    LabellingFunction(
        "repeated lines", BAD, lambda stats: stats["dup_line_share"] > 0.4
    ),
    LabellingFunction(
        "repeated phrases", BAD, lambda stats: stats["repeat_share"] > 0.5
    ),
    LabellingFunction(
        "punctuated like prose",
        GOOD,
        lambda stats: stats["marked_word_share"].between(0.03, 0.3)
        & (stats["repeat_share"] < 0.4),
    ),
    LabellingFunction(
        "plain sentences",
        GOOD,
        lambda stats: stats["sentences_per_word"].between(0.02, 0.4)
        & (stats["symbols_per_word"] < 0.05)
        & (stats["capital_share"] < 0.15)
        & (stats["stutter_share"] < 0.1)
        & (stats["dup_line_share"] < 0.35),
    ),
    LabellingFunction(
        "varied wording",
        GOOD,
        lambda stats: (stats["repeat_share"] < 0.1)
        & (stats["punctuation_share"] < 0.06),
    ),
)


def apply_labelling_functions(
    text: Column, lfs: Sequence[LabellingFunction]
) -> list[Column]:
    """Return one vote column per LF, with 0 for an abstention.

    Ratios are unreliable for very short texts, so those never get a ``BAD`` vote.
    """
    counts = text_counts(text)
    min_words = {GOOD: 1, BAD: _MIN_WORDS_FOR_BAD_VOTE}
    return [
        when(
            lf.applies(ratios(counts)) & (counts["n_words"] >= min_words[lf.vote]),
            lf.vote,
        )
        .otherwise(0)
        .alias(lf.name)
        for lf in lfs
    ]


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each LF's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(cls, patterns: np.ndarray, doc_counts: np.ndarray) -> "LabelModel":
        """Fit the model by EM on the distinct vote patterns and their document counts."""
        p_good = sigmoid(patterns.sum(axis=1) * logit(_PRIOR_RIGHT / _PRIOR_TOTAL))
        n_votes = doc_counts @ np.abs(patterns)
        for _ in range(_EM_STEPS):
            good_share = (doc_counts @ p_good + _PRIOR_RIGHT) / (
                doc_counts.sum() + _PRIOR_TOTAL
            )
            n_correct = (doc_counts * p_good) @ (patterns == GOOD)
            n_correct += (doc_counts * (1 - p_good)) @ (patterns == BAD)
            # Floor accuracies at chance level to prevent label switching.
            accuracies = np.maximum(
                (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_TOTAL), 0.5
            )
            p_good = sigmoid(
                logit(good_share) + patterns @ np.log(accuracies / (1 - accuracies))
            )
        return cls(float(good_share), tuple(accuracies.tolist()))

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the probability that a document is good, given its votes."""
        evidence = sum(
            vote * logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return 1 / (1 + exp(-logit(self.good_share) - evidence))


def fit_label_model(
    docs: DataFrame,
    lfs: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    ids: DataFrame | None = None,
) -> LabelModel:
    """Fit the label model on all documents, or on the deduplicated ones listed in ``ids.doc_id``.

    Only vote pattern counts are collected to the driver: at most ``2 ** len(lfs)`` rows.
    """
    vote_cols = apply_labelling_functions(col("text"), lfs)
    if ids is None:
        votes = docs.select(*vote_cols)
    else:
        votes = (
            docs.select("doc_id", *vote_cols)
            .distinct()
            .join(ids.select("doc_id"), "doc_id")
        )
        votes = votes.drop("doc_id")
    pattern_counts = np.array(
        sorted(votes.groupBy(*votes.columns).count().collect()), np.int64
    )
    pattern_counts = pattern_counts.reshape(-1, len(lfs) + 1)
    return LabelModel.fit(pattern_counts[:, :-1], pattern_counts[:, -1])


def train_quality_classifier(
    docs: DataFrame,
    lfs: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = MAX_EXAMPLES,
) -> LinearScorer:
    """Fit the label model on all ``docs``, then train the scorer on at most ``max_examples``.

    Both steps count each group of exact or near duplicates once. Every significant feature gets a
    weight. Duplicate ids count as one example, and null ids are excluded. With no examples, every
    text scores as good.
    """
    with scratch_scope():
        canonical_ids = Copies.among(docs).originals()
        label_model = fit_label_model(docs, lfs, canonical_ids)
        target = label_model.posterior(
            apply_labelling_functions(col("text"), lfs)
        ).alias("target")
        sample = sample_texts(docs, max_examples, canonical_ids).select("*", target)
        design = build_design_matrix(materialize(sample), FEATURES)
        return design.fit(
            lambda margins: (sigmoid(margins) - design.target) / max(len(margins), 1),
            bias=logit(label_model.good_share),
            step=1.0,
            decay=1e-5,
        )


def quality_score(text: Column, model: LinearScorer) -> Column:
    """Return a score from 0 to 1, where higher is better. Null or wordless texts score 0."""
    return when(text.rlike(r"\S"), model.probability(text)).otherwise(0.0)


def score_quality(
    docs: DataFrame, model: LinearScorer, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``kept`` columns, replacing any existing columns with those names."""
    score = quality_score(col("text"), model)
    return with_struct_fields(
        docs, struct(score.alias("score"), (score >= threshold).alias("kept"))
    )


# Map letters to "a" or "A" and digits to "0"; leave ASCII punctuation unchanged.
_CHAR_SHAPE_TABLE = np.array(
    [
        ord(
            "a"
            if code > 127 or c.islower()
            else "A" if c.isupper() else "0" if c.isdigit() else c
        )
        for code, c in enumerate(map(chr, range(256)))
    ]
)


def _word_and_shape_features(words: Words) -> list[np.ndarray]:
    """Extract each word's hash, shape, word-ending shape bigram and repetition flags."""
    data = np.frombuffer(words.data, np.uint8)
    hashes = words.hashes()
    first = _CHAR_SHAPE_TABLE[data[words.starts]]
    last = _CHAR_SHAPE_TABLE[data[words.ends - 1]]
    middle = _CHAR_SHAPE_TABLE[data[(words.starts + words.ends) // 2]]
    has_previous = np.roll(words.has_following(1), 1)
    repeats_previous = has_previous & (hashes == np.roll(hashes, 1))
    return [
        hashes,
        first << 16 | middle << 8 | last,
        np.roll(last, 1) * has_previous << 8 | last,
        2 * words.repeats(hashes, REPEAT_WINDOW_WORDS) + repeats_previous,
    ]


FEATURES = FeatureExtractor(Words, _word_and_shape_features, extra_words=10)
