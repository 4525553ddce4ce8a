import random
from itertools import combinations

import numpy as np
import pytest

from shelfwatch.llm import near_duplicates
from shelfwatch.llm.minhash import CirculantMinHash, shingle_sets
from shelfwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    mutate_words,
    prose,
    split_on_whitespace,
    add_conflicting_columns,
)
from tests.support import collect_dicts, create_df, collect_tuples


def plain_set(text: str | None) -> set:
    words = split_on_whitespace(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def compute_expected_clusters(texts: list, threshold_pct: int) -> list[tuple]:
    shingles, components = list(map(plain_set, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            min_id, max_id = sorted([components[i], components[j]])
            components = [
                min_id if component_id == max_id else component_id
                for component_id in components
            ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(components)
    ]


def collect_clusters(docs_df, threshold_pct: int, **options) -> list[tuple]:
    clusters_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(threshold_pct), **options
    )
    return collect_tuples(clusters_df, "doc_id", "n_shingles", "component_id", "kept")


def test_signature_uses_circular_shifts_of_one_permutation():
    hasher = CirculantMinHash(bands=4, rows=3, universe_bits=6)
    initial_perm, circulant_perm = hasher.permutations
    elements = np.array([0, 5, 17, 63], np.uint64)
    expected = [
        np.roll(circulant_perm, -shift)[initial_perm[elements]].min()
        for shift in range(12)
    ]
    assert hasher.signature(elements << np.uint64(58)).tolist() == expected


def test_band_collision_rate_matches_independent_permutations():
    hasher = CirculantMinHash.for_threshold(0.85)
    assert hasher.miss_chance(0.85) < 1e-5
    collision_rates = []
    for seed in range(300):
        words = prose(seed, 204).encode().split()
        shingles = shingle_sets([b" ".join(words[15:]), b" ".join(words[:-15])], 5)
        left_keys, right_keys = hasher.band_keys(
            np.array([hasher.signature(shingle_set) for shingle_set in shingles])
        )
        collision_rates.append((left_keys == right_keys).mean())
    assert min(collision_rates) > 0
    assert np.mean(collision_rates) == pytest.approx(0.85**hasher.rows, abs=0.02)


@pytest.mark.parametrize(
    "block_documents", [128, 3], ids=["whole circles", "divided circles"]
)
def test_clusters_match_brute_force_for_transitive_and_boundary_cases(
    spark, block_documents
):
    rng = random.Random(1)
    texts = [prose("family", 150)]
    for seed in range(90):
        texts.append(mutate_words(rng.choice(texts), seed, rng.randint(1, 3)))
    words = prose("boundary", 104).split()
    texts += [
        " ".join(words),
        " ".join(words[:89]),
        " ".join(words[16:]),
        texts[0].upper(),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two three",
        prose("long", 20_000),
    ]
    texts.append(mutate_words(texts[-1], 0, 200))
    rng.shuffle(texts)
    actual = collect_clusters(
        add_conflicting_columns(documents(spark, texts)),
        85,
        block_documents=block_documents,
    )
    assert actual == compute_expected_clusters(texts, 85)


def test_shared_boilerplate_causes_no_quadratic_work_or_missed_duplicates(
    spark, monkeypatch
):
    texts = [f"{prose('boilerplate', 100)} {prose(seed, 14)}" for seed in range(300)]
    texts.append(texts[-1].rsplit(" ", 8)[0] + " " + prose("ending", 8))
    original_verify = near_duplicates._verified
    tile_row_counts = []

    def count_and_verify(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    actual = collect_clusters(documents(spark, texts), 85, block_documents=8)
    assert actual == compute_expected_clusters(texts, 85) and not actual[-1][-1]
    assert tile_row_counts[1] <= tile_row_counts[0]


def test_deduplication_handles_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = map(prose, range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, mutate_words(text_a, 0, 1)),
        (2, text_a),
        (3, text_b),
        (3, text_c),
    ]
    rows += [(None, text_a), (None, text_a), (4, None), (5, None)]
    docs_df = add_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = collect_dicts(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns and {
        row["kept"] for row in actual
    } == {"mine"}
    assert collect_tuples(actual, "doc_id") == [
        (None,),
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]
