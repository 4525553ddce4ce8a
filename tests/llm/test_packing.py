import os
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwatch.llm.jobs import packed_documents
from shelfwatch.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
)
from shelfwatch.llm.tokens import (
    TOKEN_TYPE,
    default_tokenizer_file,
    encode,
    tokenise_documents,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_dicts, create_df, in_order, collect_tuples

PIECE_SCHEMA = "doc_id long, piece int, length long"
FRAGMENTS = [*"ab sS'1.,\n\t\r\x1c\x85  　é中😀€", "'ll", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


def pack_sequentially(
    lengths: list[int], capacity: SequenceCapacity
) -> list[list[int]]:
    """Pack one piece at a time as a reference implementation of vector best-fit decreasing."""
    limits, sequences = capacity.limits(), []
    for length in sorted(lengths, reverse=True):
        best_sequence, min_norm = None, np.inf
        for sequence in sequences:
            candidate = np.array([*sequence, length])
            remaining = limits - [candidate.sum(), len(candidate), (candidate**2).sum()]
            norm = (remaining / limits) ** 2 @ capacity.weights
            if remaining.min() >= 0 and norm < min_norm:
                best_sequence, min_norm = sequence, norm
        if best_sequence is None:
            sequences.append(best_sequence := [])
        best_sequence.append(length)
    return sequences


def summarize_sequences(sequences) -> Counter:
    return Counter(
        (sum(lengths), len(lengths), sum(n * n for n in lengths))
        for lengths in sequences
    )


def validate_and_collect_sequences(
    packed: list[dict], capacity: SequenceCapacity
) -> list[list[int]]:
    """Validate offsets and all three capacity limits, then return piece lengths per sequence."""
    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row["offset"]):
        assert row["offset"] == sum(sequences[row["sequence_id"]])
        sequences[row["sequence_id"]].append(row["length"])
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        (load <= capacity.limits()).all()
        for load in summarize_sequences(sequences.values())
    )
    return list(sequences.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_distinct_word_encoding_matches_tokenizer(tokenizer, texts):
    utf8_texts = [text.encode() for text in texts]
    first_batch, second_batch = encode(tokenizer, [utf8_texts[:2], utf8_texts[2:]])
    actual = [
        np.frombuffer(ids, TOKEN_TYPE).tolist() for ids in first_batch + second_batch
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_normalising_tokenizer_encodes_full_text():
    normalising_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    [[encoded]] = encode(normalising_tokenizer, [[prose(0).encode()]])
    ids = np.frombuffer(encoded, TOKEN_TYPE)
    assert (
        ids.tolist()
        == normalising_tokenizer.encode(prose(0), add_special_tokens=False).ids
    )


def test_splitting_preserves_all_tokens_of_edge_case_rows(spark, tokenizer):
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end_offsets = list(range(len(ids), 0, -64))[::-1]
        for piece, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            token_bytes = np.array(ids[start:end], TOKEN_TYPE).tobytes()
            expected.append((doc_id, piece, start, end - start, token_bytes))
    docs_df = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, make_edge_case_rows())
    )
    assert collect_tuples(tokenise_documents(docs_df, max_tokens=64)) == in_order(
        expected
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(1, 12), max_size=60), st.integers(1, 6), st.integers(144, 400)
)
def test_histogram_packing_matches_sequential_packing(
    lengths, max_documents, attention_budget
):
    capacity = SequenceCapacity(
        23, max_documents, attention_budget, weights=(1.0, 2**-0.5, 3**-0.5)
    )
    actual = [
        [length for length, count in run.contents for _ in range(count)]
        for run in best_fit_decreasing(Counter(lengths), capacity)
        for _ in range(run.count)
    ]
    assert summarize_sequences(actual) == summarize_sequences(
        pack_sequentially(lengths, capacity)
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**10 // length for length in range(1, 2049)}
    assert len(best_fit_decreasing(histogram, SequenceCapacity())) <= 2 * 2048
    # The token-based lower bound on sequence count is only tight if the document limit never binds.
    runs = best_fit_decreasing(histogram, SequenceCapacity(documents=2048))
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sum(run.count for run in runs) < 1.001 * total_tokens / 2048


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rows = [(i, 0, 3 if i % 3 else 1 + i * 7 % 20) for i in range(600)]
    capacity = SequenceCapacity(32, 5, 450, weights=(1.0, 2**-0.5, 3**-0.5))
    pieces_df = create_df(spark, PIECE_SCHEMA, rows)
    packed, packed_multi_partition = (
        collect_dicts(pack_pieces(pieces_df.repartition(n), capacity)) for n in (1, 5)
    )
    assert collect_tuples(packed) == collect_tuples(packed_multi_partition)
    expected = pack_sequentially([length for *_, length in rows], capacity)
    assert summarize_sequences(
        validate_and_collect_sequences(packed, capacity)
    ) == summarize_sequences(expected)


def test_packing_preserves_columns_and_assigns_only_valid_lengths(spark):
    rows = [(1, 0, 4), (1, 0, 4), (None, None, 2), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    packed = collect_dicts(
        pack_pieces(
            add_conflicting_columns(create_df(spark, PIECE_SCHEMA, rows)),
            SequenceCapacity(10),
        )
    )
    assert {row[name] for row in packed for name in ("rank", "row", "bucket")} == {
        "mine"
    }
    assert collect_tuples(packed, "length", "sequence_id", "offset") == in_order(
        [
            (4, 0, 0),
            (4, 0, 4),
            (2, 0, 8),
            (None, None, None),
            (0, None, None),
            (11, None, None),
        ]
    )


def test_assembled_sequences_decode_to_source_documents(spark, tokenizer):
    texts = [prose(seed, 5 + seed) for seed in range(20)]
    packed_df = pack_pieces(
        tokenise_documents(documents(spark, texts), max_tokens=128),
        SequenceCapacity(128),
    )
    sequences = collect_dicts(assemble_sequences(packed_df))
    assert sorted(doc_id for row in sequences for doc_id in row["doc_ids"]) == list(
        range(20)
    )
    for row in sequences:
        decoded = tokenizer.decode(np.frombuffer(row["ids"], TOKEN_TYPE).tolist())
        assert decoded == "".join(
            texts[doc_id] + tokenizer.decode([0]) for doc_id in row["doc_ids"]
        )


def test_packs_corpus_with_minimal_padding(spark, corpus_dir):
    packed = collect_dicts(packed_documents(spark, corpus_dir))
    sequences = validate_and_collect_sequences(packed, SequenceCapacity())
    assert len(sequences) <= 1.005 * ceil(sum(map(sum, sequences)) / 2048)
