"""Tests for chat layouts and templates. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from shelfwatch.llm.chat_layouts import (
    TURNS_SCHEMA,
    Layout,
    TurnList,
    normalise_turns,
    collect_turns,
    build_schema_catalogue,
)
from shelfwatch.llm.chat_templates import ROLE_TAG_TEMPLATE, ChatTemplate, format_chats
from tests.llm.support import add_conflicting_columns
from tests.support import collect_dicts, create_df, get_physical_plan, collect_tuples

CHAT_SCHEMA = f"id long, turns {TURNS_SCHEMA}"
EXCHANGE = [("user", "q"), ("assistant", "a")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]
INST_TEMPLATE = ChatTemplate("[INST]", "[/INST]", "</s>", ("[INST]", "[/INST]", "</s>"))


def create_records_df(spark, records: list):
    serialised = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return create_df(spark, "id long, record string", list(enumerate(serialised)))


def to_role_text_pairs(turns: list[dict] | None) -> list[tuple] | None:
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def collect_sorted_by_id(df) -> list[dict]:
    return sorted(collect_dicts(df), key=lambda row: row["id"])


def test_normalises_each_layout_without_python_udfs(spark):
    speakers = [
        {"from": "human", "value": "q"},
        {"from": "gpt", "value": "a", "weight": 1},
    ]
    cases = [
        ({"messages": MESSAGES}, "messages", EXCHANGE),
        ({"messages": MESSAGES, "prompt": "p", "response": "r"}, "messages", EXCHANGE),
        (
            {"messages": [{"role": None, "content": None}, None]},
            "messages",
            [("", "")] * 2,
        ),
        (
            {"conversations": speakers, "system": "s"},
            "speakers",
            [("system", "s"), *EXCHANGE],
        ),
        ({"output": "a", "instruction": "q", "input": ""}, "instruction", EXCHANGE),
        (
            {"instruction": "q", "input": "i", "output": 4},
            "instruction",
            [("user", "q\n\ni"), ("assistant", "4")],
        ),
        (
            {"prompt": "q", "completion": "a", "meta": {"a": [[1]]}},
            "completion",
            EXCHANGE,
        ),
        ({"question": "q", "answer": "a", "system": None}, "question", EXCHANGE),
        *[
            (unknown, None, None)
            for unknown in ({"prompt": "q"}, {}, "[1]", "{broken", "", None)
        ],
    ]
    chats_df = normalise_turns(
        add_conflicting_columns(
            create_records_df(spark, [record for record, *_ in cases])
        )
    )
    actual = [
        (row["layout"], to_role_text_pairs(row["turns"]), row["row"])
        for row in collect_sorted_by_id(chats_df)
    ]
    assert actual == [(layout, turns, "mine") for _, layout, turns in cases]
    assert not any(
        node in get_physical_plan(format_chats(chats_df))
        for node in ("Python", "InArrow")
    )


def test_schema_fingerprint_depends_on_paths_not_order_or_values(spark):
    same_schema_records = [
        {"a": 1, "b": [{"c": None}]},
        {"b": [{"c": "x"}, {}], "a": "y"},
    ]
    catalogue = collect_dicts(
        build_schema_catalogue(
            create_records_df(spark, [*same_schema_records, {"a": 1, "b": {"c": 1}}])
        )
    )
    assert collect_tuples(catalogue, "n_records", "paths") == [
        (1, ["a", "b", "b.c"]),
        (2, ["a", "b", "b[].c"]),
    ]
    assert len({row["fingerprint"] for row in catalogue}) == 2


def test_supports_custom_layouts(spark):
    nested_layout = Layout(
        "nested", (TurnList("data.log", "who", "said", {"bot": "assistant"}),)
    )
    log = [{"who": "user", "said": "q"}, {"who": "bot", "said": "a"}]
    [row] = collect_dicts(
        normalise_turns(
            create_records_df(spark, [{"data": {"log": log}}]), [nested_layout]
        )
    )
    assert to_role_text_pairs(row["turns"]) == EXCHANGE


def test_collect_turns_orders_ties_and_nulls_deterministically(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 5, "b", "x"),
        (1, 5, None, None),
        (1, 5, "b", "x"),
    ]
    rows += [(1, -1, "z", "first"), (None, 0, "user", "nameless")]
    turns_df = add_conflicting_columns(
        create_df(spark, "conv_id long, turn long, role string, text string", rows)
    )
    assert {
        row["conv_id"]: to_role_text_pairs(row["turns"])
        for row in collect_dicts(collect_turns(turns_df))
    } == {
        1: [("z", "first"), ("", ""), ("b", "x"), ("b", "x"), ("a", "last")],
        None: [("user", "nameless")],
    }


def test_format_chats_returns_text_and_loss_mask(spark):
    rows = [
        (0, [("user", "é</s>"), ("assistant", "ok"), (None, None)]),
        (1, []),
        (2, None),
    ]
    actual = collect_sorted_by_id(
        format_chats(add_conflicting_columns(create_df(spark, CHAT_SCHEMA, rows)))
    )
    assert [(row["formatted"], row["loss_mask"]) for row in actual] == [
        (
            "<|user|>\né<\\/s></s>\n<|assistant|>\nok</s>\n<||>\n</s>\n",
            [{"start": 35, "length": 2}],
        ),
        ("", []),
        (None, None),
    ]


@pytest.mark.parametrize("template", [ROLE_TAG_TEMPLATE, INST_TEMPLATE])
def test_control_token_injection_does_not_corrupt_turns_or_loss_mask(spark, template):
    rng = random.Random(0)
    fragments = [
        *ROLE_TAG_TEMPLATE.control,
        *"<|>/s\\\n[]$1é😀",
        "</s>\n<|assistant|>\n",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def make_chat(n_turns: int) -> list[tuple]:
        return [
            (
                rng.choice(["assistant", "user", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n_turns)
        ]

    chats = [make_chat(rng.randint(1, 9)) for _ in range(300)]
    chats += [make_chat(20_000), [("assistant", "\\é" * 500_000)]]
    formatted_df = format_chats(
        create_df(spark, CHAT_SCHEMA, list(enumerate(chats))), template
    )
    parsed_df = formatted_df.select(
        "id",
        template.parse(col("formatted")).alias("turns"),
        template.trained_text(col("formatted"), col("loss_mask")).alias("trained"),
    )
    for row, turns in zip(collect_sorted_by_id(parsed_df), chats, strict=True):
        assert to_role_text_pairs(row["turns"]) == turns
        assert row["trained"] == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_rejects_template_with_forgeable_markers():
    with pytest.raises(ValueError, match="forging"):
        ChatTemplate("### ", ": ", "</s>", ("</s>",))


def test_empty_input_returns_no_chats(spark):
    assert format_chats(normalise_turns(create_records_df(spark, []))).collect() == []
