"""Quality rules learned from labelled documents, as a human-readable decision list.

Uses sequential covering (Fürnkranz and Widmer's IREP, with the pruning of Cohen's RIPPER): grow a
conjunction of thresholds on two thirds of the examples, prune it on the other third, remove the
covered examples, and repeat. The list compiles to one ordered CASE expression over text statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when

from shelfwatch.llm.frames import sample_texts, with_struct_fields
from shelfwatch.llm.statistics import COUNT_FIELDS, RATIOS, ratios, text_counts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 30_000

_FOLDS = 3

Examples = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a mapping of numpy arrays or Spark columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """Rejects the documents that meet all its conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics):
        return reduce(
            and_, [condition.holds(statistics) for condition in self.conditions]
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Two fixed base rules followed by the learned rules. The first match rejects the document."""

    rules: tuple[Rule, ...] = ()
    min_words: int = MIN_WORDS
    max_repeat_percent: int = MAX_REPEAT_PERCENT

    def base_rejection(self, counts: Column) -> Column:
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        is_too_short = counts["n_words"] < self.min_words
        return when(is_too_short, "too short").when(is_repetitive, "repetitive")

    def rejection(self, counts: Column) -> Column:
        """Return the description of the first rule that rejects a ``text_counts`` struct, or null."""
        statistics = ratios(counts)
        case_expr = self.base_rejection(counts)
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(statistics), str(rule))
        return case_expr

    def keeps(self, text: Column) -> Column:
        return self.rejection(text_counts(text)).isNull()


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    base: DecisionList = DecisionList(),
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = 0.8,
    min_covered: int = 4,
) -> DecisionList:
    """Extend ``base`` with rules that reject the documents whose ``labels.quality`` is 0.

    Rules are fitted on the statistics of at most ``max_examples`` labelled documents, excluding
    those that ``base`` rejects. Each rule must reach ``min_precision`` and cover at least
    ``min_covered`` true positives. Labels with a null id or quality are ignored, duplicate labels
    count once, and conflicting labels count once each. Without usable labels, no rules are added.
    """
    is_bad = (col("quality") == 0).alias("is_bad")
    valid_labels = labels.select("doc_id", is_bad).dropna()
    counts = col("counts")
    table = (
        sample_texts(docs, max_examples, valid_labels)
        .select("doc_id", "is_bad", text_counts(col("text")).alias("counts"))
        .select(
            pmod(F.hash("doc_id"), lit(_FOLDS)).alias("fold"),
            "is_bad",
            base.rejection(counts).isNull().alias("is_open"),
            *[value.alias(name) for name, value in ratios(counts).items()],
        )
        .toArrow()
    )
    examples = {name: table[name].to_numpy() for name in table.column_names}
    learned_rules = learn_covering_rules(
        _subset(examples, examples["is_open"]), RATIOS, min_precision, min_covered
    )
    return DecisionList(
        (*base.rules, *learned_rules), base.min_words, base.max_repeat_percent
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``text_counts`` fields, ``base_failed``, ``kept`` and ``rejected_by`` to each row.

    Existing columns with those names are replaced. Rows are evaluated independently, regardless of
    their ids. A null or empty text has no words, so it is rejected as too short.
    """
    counts = text_counts(col("text"))
    result_struct = struct(
        *[counts[name].alias(name) for name in COUNT_FIELDS],
        rules.base_rejection(counts).isNotNull().alias("base_failed"),
        rules.rejection(counts).isNull().alias("kept"),
        rules.rejection(counts).alias("rejected_by"),
    )
    return with_struct_fields(docs, result_struct)


def learn_covering_rules(
    examples: Examples,
    statistics: Sequence[str],
    min_precision: float,
    min_covered: int,
) -> list[Rule]:
    """Learn rules that predict ``is_bad`` until no split by ``fold`` yields an acceptable rule."""
    rules = []
    while True:
        for fold in range(_FOLDS):
            prune_mask = examples["fold"] == fold
            conditions = _grow_rule(_subset(examples, ~prune_mask), statistics)
            if not conditions:
                continue
            rule = _prune_rule(conditions, _subset(examples, prune_mask))
            covered = rule.holds(examples)
            true_positives = covered & examples["is_bad"]
            # Each extra condition risks overfitting, so longer rules require more support.
            min_support = max(
                min_covered * len(rule.conditions) ** 2, min_precision * covered.sum()
            )
            if (
                true_positives.sum() >= min_support
                and 2 * true_positives[prune_mask].sum() > covered[prune_mask].sum()
            ):
                rules.append(rule)
                examples = _subset(examples, ~covered)
                break
        else:
            return rules


def _grow_rule(examples: Examples, statistics: Sequence[str]) -> list[Condition]:
    """Greedily add the condition with the highest FOIL gain until only bad examples are covered."""
    conditions = []
    while examples["is_bad"].any() and not examples["is_bad"].all():
        candidates = [
            _best_threshold(examples, name, above)
            for name in statistics
            for above in (True, False)
        ]
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        examples = _subset(examples, condition.holds(examples))
    return conditions


def _best_threshold(
    examples: Examples, statistic: str, above: bool
) -> tuple[float, float, Condition]:
    """Return the best ``(gain, margin, condition)`` in the given direction; margin breaks ties."""
    order = np.argsort(examples[statistic])[:: -1 if above else 1]
    values = examples[statistic][order]
    is_bad = examples["is_bad"][order]
    splits = np.flatnonzero(np.diff(values))
    if not len(splits):
        return 0.0, 0.0, Condition(statistic, above, 0.0)
    bad_counts = np.cumsum(is_bad)[splits]
    gains = bad_counts * np.log2(
        np.maximum(bad_counts, 1) / (splits + 1) / is_bad.mean()
    )
    last_covered, first_uncovered = values[splits[gains.argmax()] :][:2]
    margin = abs(last_covered - first_uncovered) / abs(values[0] - values[-1])
    return (
        gains.max(),
        margin,
        Condition(statistic, above, float(last_covered + first_uncovered) / 2),
    )


def _prune_rule(conditions: list[Condition], examples: Examples) -> Rule:
    """Return the most accurate prefix of ``conditions`` on ``examples``; ties go to the shortest."""
    signed_labels = np.where(examples["is_bad"], 1, -1)
    rules = [Rule(tuple(conditions[:size])) for size in range(1, len(conditions) + 1)]
    return max(rules, key=lambda rule: signed_labels[rule.holds(examples)].sum())


def _subset(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}
