"""Tests for text statistics, the learned decision list and the weak-label classifier."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from shelfwatch.llm.quality_classifier import (
    LabelModel,
    score_quality,
    train_quality_classifier,
)
from shelfwatch.llm.quality_rules import (
    Condition,
    DecisionList,
    Rule,
    apply_quality_rules,
    learn_covering_rules,
    learn_quality_rules,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_duplicate_rows,
    documents,
    junk,
    make_edge_case_rows,
    prose,
    split_on_whitespace,
    add_conflicting_columns,
)
from tests.support import (
    collect_dicts,
    create_df,
    get_physical_plan,
    read_table_rows,
    collect_tuples,
)

LABEL_SCHEMA = "doc_id long, quality int"


def compute_expected_counts(text: str | None) -> dict[str, int]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
        "n_stutters": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
    }


@pytest.fixture(scope="module")
def corpus(spark, large_corpus_dir):
    return [
        spark.read.parquet(f"{large_corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    ]


def test_counts_match_python_reference_in_single_pass(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus_dir, "documents")
    ]
    rows += make_edge_case_rows()
    result_df = apply_quality_rules(
        add_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows)), DecisionList()
    )
    actual = collect_dicts(result_df)
    assert len(actual) == len(rows)
    assert all(
        compute_expected_counts(row["text"]).items() <= row.items() for row in actual
    )
    assert get_physical_plan(result_df).count("over_chunks") == 1


def test_base_rules_take_precedence_and_handle_boundary_values(spark):
    def make_text(n_repeated: int, n_distinct: int) -> str:
        return " ".join(["la"] * n_repeated + [f"w{i}" for i in range(n_distinct)])

    digit_rule = Rule(
        (Condition("digit_share", True, 0.5), Condition("repeat_share", False, 0.0))
    )
    docs_df = documents(
        spark,
        [
            None,
            make_text(0, 49),
            make_text(0, 50),
            make_text(25, 25),
            make_text(26, 25),
        ],
    )
    result_df = apply_quality_rules(docs_df, DecisionList((digit_rule,)))
    assert collect_tuples(
        result_df, "doc_id", "base_failed", "kept", "rejected_by"
    ) == [
        (0, True, False, "too short"),
        (1, True, False, "too short"),
        (2, False, False, "digit_share > 0.5 and repeat_share <= 0"),
        (3, False, True, None),
        (4, True, False, "repetitive"),
    ]


def test_covering_rules_recover_known_conjunction_and_prune_noise():
    rng = np.random.default_rng(0)
    examples = dict(zip("xyz", rng.random((3, 6000))))
    true_labels = (examples["x"] > 0.9) | (
        (examples["y"] > 0.6) & (examples["z"] <= 0.3)
    )
    examples |= {
        "is_bad": true_labels ^ (rng.random(6000) < 0.03),
        "fold": np.arange(6000) % 3,
    }
    rules = learn_covering_rules(examples, "xyz", min_precision=0.8, min_covered=4)
    assert sorted(len(rule.conditions) for rule in rules) == [1, 2]
    assert (
        np.any([rule.holds(examples) for rule in rules], axis=0) == true_labels
    ).mean() > 0.995


def test_rules_generalise_to_held_out_documents(corpus):
    docs_df, labels_df = corpus
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    assert rules == learn_quality_rules(
        docs_df.repartition(5), labels_df.filter("doc_id % 2 = 0")
    )
    result_df = apply_quality_rules(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    confusion_counts = Counter(
        collect_tuples(result_df, "base_failed", "quality", "kept")
    )
    assert confusion_counts[False, 1, False] < 0.005 * confusion_counts[False, 1, True]
    assert confusion_counts[False, 0, True] < 0.05 * confusion_counts[False, 0, False]


def test_learns_no_rules_from_uninformative_labels(spark):
    docs_df = documents(spark, [prose(seed) for seed in range(30)])
    conflicting_labels = [
        (doc_id, quality) for doc_id in range(30) for quality in (0, 0, 1, None)
    ]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [*conflicting_labels, (None, 0), (99, 0)]
    )
    assert learn_quality_rules(docs_df, labels_df) == DecisionList()


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random((50_000, 5)) < [0.3, 0.6, 0.9, 0.9, 0.5]
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_classifier_matches_unseen_ground_truth_labels(corpus):
    docs_df, labels_df = corpus
    scored_df = score_quality(
        docs_df.join(labels_df, "doc_id"), train_quality_classifier(docs_df)
    )
    confusion_counts = Counter(collect_tuples(scored_df, "quality", "kept"))
    assert confusion_counts[1, False] < 0.005 * confusion_counts[1, True]
    assert confusion_counts[0, True] < 0.05 * confusion_counts[0, False]


def test_classifier_is_robust_to_heavily_duplicated_low_quality_text(spark, corpus):
    docs_df, labels_df = corpus
    docs_df = docs_df.select("doc_id", "text")
    low_quality_rows = collect_tuples(
        docs_df.join(labels_df.filter("quality = 0"), "doc_id"), "doc_id", "text"
    )
    text = next(
        text
        for _, text in low_quality_rows
        if len(set(split_on_whitespace(text))) > 400
    )
    skewed_df = docs_df.union(
        create_df(
            spark, DOCUMENT_SCHEMA, make_duplicate_rows(text, docs_df.count() // 2)
        )
    )
    scored_df = score_quality(
        docs_df.join(labels_df, "doc_id"), train_quality_classifier(skewed_df)
    )
    confusion_counts = Counter(collect_tuples(scored_df, "quality", "kept"))
    assert confusion_counts[1, False] < 0.005 * confusion_counts[1, True]
    assert confusion_counts[0, True] < 0.05 * confusion_counts[0, False]


def test_all_significant_spam_words_get_negative_weights(spark):
    # Each spam document samples a different third of 600 synthetic spam words.
    words = np.array([f"BUY{i}###" for i in range(600)])
    spam = [
        " ".join(np.random.default_rng(n).permutation(words)[:200]) for n in range(60)
    ]
    model = train_quality_classifier(
        documents(spark, spam + [prose(n) for n in range(400)])
    )
    spam_slots = next(
        model.features.slots(model.features.split([" ".join(words).encode()]))
    )
    assert np.isin(spam_slots, model.slots[model.weights < 0]).all()


def test_classifier_retains_nearly_all_of_clean_corpus(corpus):
    docs_df, labels_df = corpus
    clean_df = docs_df.join(labels_df.filter("quality = 1"), "doc_id")
    scored_df = score_quality(clean_df, train_quality_classifier(clean_df))
    assert scored_df.agg(avg(col("kept").cast("int"))).first()[0] > 0.998


def test_classifier_scores_edge_case_rows(spark):
    rows = [
        (100 + n, prose(n) if n < 80 else junk(n)) for n in range(100)
    ] + make_edge_case_rows()
    docs_df = add_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    scored_rows = collect_dicts(
        score_quality(docs_df, train_quality_classifier(docs_df))
    )
    assert len(scored_rows) == len(rows) and "Score" not in scored_rows[0]
    kept_by_text = {row["text"]: row["kept"] for row in scored_rows}
    assert all(kept_by_text[prose(n)] for n in range(80)) and not any(
        kept_by_text[junk(n)] for n in range(80, 100)
    )
    assert {
        row["score"] for row in scored_rows if not split_on_whitespace(row["text"])
    } == {0.0}
