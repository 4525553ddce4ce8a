import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from shelfwatch.llm.jobs import document_languages
from shelfwatch.llm.language import identify_language, train_language_filter
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_dicts, create_df, collect_tuples

LABELLED_SCHEMA = "lang string, text string"

# Synthetic languages with disjoint alphabets; there are too many to fit in one filter slice.
ALPHABETS = [
    "abc",
    "def",
    "ghi",
    "jkl",
    "mno",
    "pqr",
    "stu",
    "vwx",
    "αβγ",
    "жзи",
    "中文字",
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, prose(seed, letters=lang)) for lang in ALPHABETS for seed in range(8)
    ]
    edge_case_rows = [
        ("abc", prose(0, letters="def")),
        (None, prose(0)),
        ("abc", None),
        ("silent", ""),
    ]
    return train_language_filter(
        add_conflicting_columns(
            create_df(spark, LABELLED_SCHEMA, rows + edge_case_rows)
        )
    )


def test_identifies_languages_across_filter_slices(spark, model):
    held_out_df = create_df(
        spark, LABELLED_SCHEMA, [(lang, prose("new", 5, lang)) for lang in ALPHABETS]
    )
    assert collect_tuples(
        identify_language(held_out_df, model), "lang", "lang_pred"
    ) == [(lang, lang) for lang in sorted(ALPHABETS)]


def test_prediction_uses_full_text(spark, model):
    text = f"{prose(0, 30_000, 'abc')} {prose(1, 40_000, 'def')}"
    assert collect_tuples(
        identify_language(documents(spark, [text]), model), "lang_pred"
    ) == [("def",)]


def test_predicts_language_only_for_text_with_letters(spark, model):
    docs_df = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*make_edge_case_rows(), (99, "ש")])
    )
    predictions = collect_dicts(identify_language(docs_df, model))
    assert len(predictions) == len(make_edge_case_rows()) + 1
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (ALPHABETS if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter
    assert (99, "abc", 0.0) in collect_tuples(
        predictions, "doc_id", "lang_pred", "score"
    )


def test_hit_shares_correct_for_false_positive_rate(spark):
    rows = [
        ("crowded", prose(0, 400, "abcdefghijkl")),
        ("sparse", prose(0, 400, "xyz")),
    ]
    model = train_language_filter(create_df(spark, LABELLED_SCHEMA, rows), cell_bits=12)
    assert model.false_positive_rates[0] > 0.25
    text = f"{prose(1, 4000, 'mnopqrstuvw')} {prose(1, 1000, 'xyz')}"
    assert model.hit_shares([text.encode()]) == pytest.approx(
        np.array([[0, 0.2]]), abs=0.05
    )


def test_predicts_undetermined_without_labelled_training_data(spark):
    model = train_language_filter(create_df(spark, LABELLED_SCHEMA, [(None, "abc")]))
    predictions_df = identify_language(documents(spark, ["abc"]), model)
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_held_out_accuracy_exceeds_threshold(spark, corpus_dir):
    labelled_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    held_out_df = (
        document_languages(spark, corpus_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert held_out_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.98
