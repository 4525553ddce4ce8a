from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwatch.llm.jobs import toxicity_scores
from shelfwatch.llm.linear import sigmoid
from shelfwatch.llm.toxicity import (
    non_negative_risk_gradient,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_duplicate_rows,
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_dicts, create_df, read_table_rows, collect_tuples


def make_toxic_text(seed: int) -> str:
    # "zorkw" is a synthetic toxic token; its suffix varies with each occurrence.
    return (
        f"{prose(1000 + seed, 60)} Zorkw{seed} {prose(2000 + seed, 60)}, zorkw{seed}x!"
    )


@pytest.mark.parametrize(
    "unlabelled_margin, is_overfitted", [(0.5, False), (-5.0, True)]
)
def test_non_negative_risk_gradient_matches_finite_differences(
    unlabelled_margin, is_overfitted
):
    margins = np.array([2.0, 1.0, unlabelled_margin, -3.0])
    is_toxic = np.arange(4) < 2

    def objective(margins: np.ndarray) -> float:
        toxic_mean = sigmoid(margins[:2]).mean()
        unlabelled_mean = sigmoid(margins[2:]).mean()
        clean_risk = unlabelled_mean - 0.3 * toxic_mean
        assert (clean_risk < 0) == is_overfitted
        return -clean_risk if is_overfitted else 0.3 * (1 - toxic_mean) + clean_risk

    numeric_gradient = [
        (objective(margins + 1e-7 * step) - objective(margins)) / 1e-7
        for step in np.eye(4)
    ]
    assert non_negative_risk_gradient(margins, is_toxic, 0.3) == pytest.approx(
        numeric_gradient, abs=1e-6
    )


def test_unlabelled_toxic_documents_are_predicted_toxic(spark):
    rows = [
        (100 + n, make_toxic_text(n) if n < 60 else prose(n)) for n in range(300)
    ] + make_edge_case_rows()
    docs_df = add_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    positives_df = create_df(
        spark, "doc_id long", [(n,) for n in [*range(100, 112), 100, None, 9999]]
    )
    model = train_toxicity(docs_df, positives_df, prior=0.19)
    scored = collect_dicts(score_toxicity(docs_df, model))
    assert len(scored) == len(rows)
    assert sorted(row["doc_id"] for row in scored if row["predicted"]) == list(
        range(100, 160)
    )
    min_score = min(row["score"] for row in scored)
    assert {row["score"] for row in scored if not row["text"]} == {min_score}

    long_text = prose("long", 50_000)
    long_docs_df = documents(spark, [long_text, f"{long_text} {' zorkwend' * 10}"])
    assert collect_tuples(
        score_toxicity(long_docs_df, model), "doc_id", "predicted"
    ) == [(0, 0), (1, 1)]


def test_scores_equal_prior_without_positive_examples(spark):
    docs_df = documents(spark, [prose(0), None])
    model = train_toxicity(docs_df, docs_df.limit(0), prior=0.1)
    assert [
        row["score"] for row in collect_dicts(score_toxicity(docs_df, model))
    ] == pytest.approx([0.1] * 2)


def test_held_out_recall_and_specificity_meet_thresholds(spark, large_corpus_dir):
    labels_df = spark.read.parquet(f"{large_corpus_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, large_corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = Counter(collect_tuples(held_out_df, "toxic", "predicted"))
    assert confusion[1, 1] > 9 * confusion[1, 0]
    assert confusion[0, 0] > 200 * confusion[0, 1]


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    scores = collect_dicts(toxicity_scores(spark, corpus_dir))
    held_out_ids = {row["doc_id"] for row in scores if row["held_out"]}
    labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in read_table_rows(corpus_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert collect_tuples(toxicity_scores(spark, str(tmp_path))) == collect_tuples(
        scores
    )


def test_every_significant_token_gets_a_weight(spark):
    # Each toxic document contains a different third of 1,500 synthetic toxic tokens.
    toxic_tokens = np.array([f"{i:04}zorkw" for i in range(1500)])
    toxic_texts = [
        " ".join(np.random.default_rng(n).permutation(toxic_tokens)[:500])
        for n in range(60)
    ]
    docs_df = documents(spark, toxic_texts + [prose(n) for n in range(1000)])
    model = train_toxicity(docs_df, docs_df.filter("doc_id < 60"), prior=60 / 1060)
    _, toxic_buckets, _ = model.features.densities([" ".join(toxic_tokens).encode()])
    assert np.array_equal(model.slots, toxic_buckets)
    # A weight may be zero only if its bucket has a hash collision with a non-toxic token.
    _, clean_buckets, _ = model.features.densities(
        [prose(n).encode() for n in range(1000)]
    )
    assert np.isin(model.slots[model.weights == 0], clean_buckets).all()


@pytest.mark.parametrize("share", [0.03, 1 / 3])
def test_per_language_accuracy_is_robust_to_toxic_duplicates(
    spark, large_corpus_dir, tmp_path, share
):
    docs, labels = (
        read_table_rows(large_corpus_dir, name) for name in ("documents", "labels")
    )
    label_by_id = {row["doc_id"]: row["toxic"] for row in labels}
    language_by_id = {row["doc_id"]: row["lang"] for row in docs}
    toxic_texts = (row["text"] for row in docs if label_by_id.get(row["doc_id"]))
    text = next(text for text in toxic_texts if len(set(text.split())) > 400)
    for doc_id, duplicate_text in make_duplicate_rows(
        text, round(len(docs) * share / (1 - share))
    ):
        docs.append({"doc_id": doc_id, "text": duplicate_text})
        if doc_id % 5 < 2:
            labels.append({"doc_id": doc_id, "toxic": 1})
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")

    held_out_df = toxicity_scores(spark, str(tmp_path)).filter("held_out")
    confusion = Counter(
        (language_by_id[doc_id], label_by_id[doc_id], predicted)
        for doc_id, predicted in collect_tuples(held_out_df, "doc_id", "predicted")
        if doc_id in label_by_id
    )
    for language in set(language_by_id.values()):
        assert confusion[language, 1, 1] > 4 * confusion[language, 1, 0], sorted(
            confusion.items()
        )
        assert confusion[language, 0, 0] > 50 * confusion[language, 0, 1], sorted(
            confusion.items()
        )
