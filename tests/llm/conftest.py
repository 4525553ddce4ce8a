import pyarrow.parquet as pq
import pytest

from tests.llm.support import make_edge_case_tables


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus_dir(data_root) -> str:
    """Corpus with enough labelled documents to measure held-out accuracy reliably."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Corpus with nulls, empty and long texts, duplicates and conflicting column names."""
    return _write_input_tables(
        tmp_path_factory.mktemp("odd corpus"), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    tables = {name: table[:0] for name, table in make_edge_case_tables().items()}
    return _write_input_tables(tmp_path_factory.mktemp("empty-corpus"), tables)


def _write_input_tables(directory, tables) -> str:
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)
