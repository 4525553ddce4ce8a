import random
import re

import pytest

from shelfwatch.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import (
    collect_dicts,
    create_df,
    in_order,
    get_physical_plan,
    collect_tuples,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_expected_contamination(
    text: str | None, items: list[tuple], window_words: int
) -> tuple:
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(window_words, len(item_words))
        ngrams = [
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ]
        for i in range(len(words)):
            if words[i : i + size] in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("max_windows", [1000, 15], ids=["one pass", "several passes"])
def test_overlapping_and_nested_ngrams_match_brute_force(spark, max_windows):
    rng = random.Random(0)

    def make_random_text(n_words: int) -> str:
        vocabulary = ["a", "A", "ab", "b", "é", "É", "7"]
        separators = [" ", "_", ", ", "\n"]
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(n_words)
        )

    items = [(i % 11, make_random_text(rng.randint(2, 9))) for i in range(14)]
    items += [(None, "one two"), (20, None), (21, "..."), (22, "中文 😀😀")]
    rows = [
        (100 + i, make_random_text(rng.randint(0, 60))) for i in range(80)
    ] + make_edge_case_rows()
    docs_df = add_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    actual = collect_dicts(
        find_contamination(
            docs_df,
            create_df(spark, ITEM_SCHEMA, items),
            window_words=4,
            max_windows=max_windows,
        )
    )
    expected = [
        (doc_id, *compute_expected_contamination(text, items, 4))
        for doc_id, text in rows
    ]
    assert collect_tuples(actual, "doc_id", "n_words", "n_hit", "item_ids") == in_order(
        expected
    )
    for row in actual:
        for span in row["spans"]:
            span_words = tokenize_words(row["text"])[
                span["first_word"] : span["end_word"]
            ]
            assert (
                tokenize_words(row["text"][span["start"] : span["end"]]) == span_words
            )


def test_question_and_answer_spans_use_original_offsets(spark):
    # Synthetic benchmark item.
    rows = [("q", "Qui a ri?", "Zoé")]
    benchmark_df = create_df(
        spark, "item_id string, question string, answer string", rows
    )
    text = "😀 été: QUI -- a\nri... dit Zoé."
    [row] = collect_dicts(
        find_contamination(
            documents(spark, [text]), benchmark_df, ["question", "answer"]
        )
    )
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        "QUI -- a\nri",
        "Zoé",
    ]
    assert row["item_ids"] == ["q"]


def test_drops_at_five_percent_overlap_and_ignores_twelve_word_match(spark):
    passage = prose("item", 13)
    texts = [
        f"{prose(0, 247)} {passage}",
        f"{prose(1, 248)} {passage}",
        passage.rpartition(" ")[0],
        None,
    ]
    docs_df = add_conflicting_columns(documents(spark, texts))
    clean_df = drop_contaminated(docs_df, create_df(spark, ITEM_SCHEMA, [(1, passage)]))
    assert collect_tuples(clean_df) == collect_tuples(docs_df.filter("doc_id > 0"))
    assert "Exchange" not in get_physical_plan(clean_df)
    assert get_physical_plan(clean_df).count("over_chunks") == 1


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = find_contamination(
        documents(spark, ["a b"]), create_df(spark, ITEM_SCHEMA, [])
    )
    assert collect_tuples(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]
