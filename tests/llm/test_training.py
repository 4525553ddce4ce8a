"""Tests for shared classifier training code: deduplication and local or distributed fitting."""

import pytest

from shelfwatch.llm.copies import Copies
from shelfwatch.llm.linear import (
    LocalMatrix,
    DistributedMatrix,
    build_design_matrix,
    sigmoid,
)
from shelfwatch.llm.toxicity import FEATURES, estimate_toxic_prior
from tests.llm.support import DOCUMENT_SCHEMA, make_duplicate_rows, prose
from tests.support import create_df, collect_tuples


def test_duplicate_group_counts_once_in_samples_and_prior(spark):
    duplicate_rows = make_duplicate_rows(prose(0), 200)
    rows = [(n, prose(n)) for n in (0, 1, 2, 3, 3)] + [
        (3, prose(4)),
        (None, prose(5)),
        *duplicate_rows,
    ]
    duplicates = Copies.among(create_df(spark, DOCUMENT_SCHEMA, rows))
    assert collect_tuples(duplicates.originals()) == [(0,), (1,), (2,), (3,)]

    labels = [
        (0, None),
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 0),
        *((doc_id, 1) for doc_id, _ in duplicate_rows),
    ]
    assert (
        estimate_toxic_prior(
            create_df(spark, "doc_id long, toxic int", labels), duplicates
        )
        == 0.25
    )


def test_distributed_and_local_matrices_give_same_weights(spark):
    # "zorkw" is a synthetic toxic token.
    rows = [
        (-n, prose(n) + " zorkw" * n * (n % 3 == 0), float(n % 3 == 0))
        for n in range(90)
    ]
    sample_df = create_df(spark, f"{DOCUMENT_SCHEMA}, target double", rows).repartition(
        3
    )
    local, distributed = (
        build_design_matrix(sample_df, FEATURES, gathered_entries=n) for n in (10**6, 0)
    )
    assert isinstance(local.matrix, LocalMatrix) and isinstance(
        distributed.matrix, DistributedMatrix
    )

    def fit_model(design):
        return design.fit(
            lambda margins: sigmoid(margins) - design.target, 0, 1, 0, epochs=3
        )

    expected = fit_model(local)
    actual = fit_model(distributed)
    assert expected.weights.any() and actual.weights == pytest.approx(expected.weights)
    assert actual.bias == pytest.approx(expected.bias)
