"""Tests for dead-letter clustering, using synthetic payloads and failure modes."""

import json

import pytest

from shelfwatch.feeds import INVENTORY
from shelfwatch.models.failure_shapes import cluster_dead_letters
from shelfwatch.plans.dead_letters import dead_letter_clusters
from tests import plain
from tests.support import at, collect_dicts, create_df, read_table_rows, collect_tuples


def movement(number: int, without: str = "", **overrides) -> str:
    document = dict.fromkeys(
        INVENTORY.document.names, f'text {{[ "{number}"' * (number % 5)
    )
    document |= {
        "quantity_before": number,
        "quantity_after": 0,
        "timestamp": None,
    } | overrides
    document.pop(without, None)
    return json.dumps({"operationType": "insert", "fullDocument": document})


MALFORMED_PAYLOAD_FACTORIES = {
    "cut short": lambda n: movement(n)[: 20 + 3 * n],
    "single quotes": lambda n: str(json.loads(movement(n))),
    "non-finite number": lambda n: movement(n, quantity_after=float("nan")),
    "several values": lambda n: movement(n) + "\n" + movement(n + 1),
    "trailing text": lambda n: movement(n) + f" retry {n}",
    "adds id; lacks _id": lambda n: movement(n, without="_id", id=str(n)),
    "adds ID; lacks _id": lambda n: movement(n, without="_id", ID=str(n)),
    "lacks _id": lambda n: movement(n, without="_id", **{f"stray {n}": 1}),
    "quantity_after is string like <9 a>": lambda n: movement(
        n, quantity_after=f"{n} pcs"
    ),
    "quantity_after is number like <9.9>": lambda n: movement(
        n, quantity_after=n + 0.5
    ),
    "quantity_after is boolean": lambda n: movement(n, quantity_after=n > 9),
    "message is array": lambda n: f"[{movement(n)}]",
    "document is null; operation update": lambda n: json.dumps(
        {"operationType": "update", "fullDocument": None}
    ),
}


def create_dead_letters_df(spark, payloads: list[str]):
    rows = [
        {
            "message_id": index,
            "feed": "inventory",
            "raw_message": payload,
            "failure_reason": plain.validate_payload(payload.encode(), INVENTORY),
            "timestamp": at(index),
        }
        for index, payload in enumerate(payloads)
    ]
    return create_df(spark, "failed_events", rows)


def test_each_failure_mode_forms_one_cluster_regardless_of_content(spark):
    dead_letters_df = create_dead_letters_df(
        spark,
        [
            factory(n)
            for factory in MALFORMED_PAYLOAD_FACTORIES.values()
            for n in range(30)
        ],
    )
    clusters = collect_dicts(cluster_dead_letters(dead_letters_df))
    assert collect_tuples(clusters, "signature", "letters") == [
        (signature, 30) for signature in sorted(MALFORMED_PAYLOAD_FACTORIES)
    ]
    assert all(
        row["example"] == MALFORMED_PAYLOAD_FACTORIES[row["signature"]](0)
        for row in clusters
    )


def test_rare_failure_modes_are_not_merged_into_dominant_cluster(spark):
    payloads = [""] * 200 + [
        MALFORMED_PAYLOAD_FACTORIES["trailing text"](1),
        MALFORMED_PAYLOAD_FACTORIES["cut short"](1),
    ]
    clusters_df = cluster_dead_letters(create_dead_letters_df(spark, payloads))
    assert collect_tuples(clusters_df, "cluster", "signature") == [
        (1, "empty"),
        (2, "cut short"),
        (3, "trailing text"),
    ]


def test_signature_does_not_recurse_into_deeply_nested_value(spark):
    nested_value = json.loads('{"a":' * 900 + "1" + "}" * 900)
    clusters_df = cluster_dead_letters(
        create_dead_letters_df(spark, [movement(1, category=nested_value)])
    )
    assert collect_tuples(clusters_df, "signature") == [("category is object",)]


@pytest.mark.parametrize("folder", ["shop_dir", "awkward_dir"])
def test_every_dead_letter_belongs_to_exactly_one_cluster(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    clusters = collect_dicts(dead_letter_clusters(spark, data_dir))
    dead_letters = read_table_rows(data_dir, "failed_events")
    assert sum(row["letters"] for row in clusters) == len(dead_letters)
    assert (
        len(set(collect_tuples(dead_letters, "feed", "failure_reason")))
        < len(clusters)
        < len(dead_letters) / 4
    )
