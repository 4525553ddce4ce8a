"""End-to-end tests of the corpus jobs on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from shelfwatch.llm import jobs, jobs_sql
from tests.llm.support import run_sql
from tests.support import assert_rows_equal

EXPECTED_COLUMNS = {
    "packed_documents": "doc_id piece start length ids_crc32 sequence_id offset",
    "benchmark_contamination": "doc_id n_words n_hit n_items items_sha256 contaminated",
    "weak_label_quality": "doc_id score kept",
    "archived_pages": "page_id payload_bytes payload_digest record_type refers_to",
    "near_duplicates": "doc_id n_shingles component_id kept",
    "balanced_shards": "doc_id size text_crc32 law shard slot grown_shard",
    "toxicity_scores": "doc_id held_out score predicted",
    "quality_verdicts": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words "
    "base_failed kept rejected_by",
    "document_languages": "doc_id held_out lang_pred score",
}
NULLABLE_COLUMNS = {"refers_to", "grown_shard", "rejected_by"}


@pytest.fixture(
    scope="module", params=["corpus_dir", "odd_corpus_dir", "empty_corpus_dir"]
)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(spark, data_dir):
    def run_job(job: str):
        return getattr(jobs, job)(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in EXPECTED_COLUMNS}


@pytest.mark.parametrize("job", EXPECTED_COLUMNS)
def test_job_output_covers_every_input_row(runs, data_dir, job):
    result = runs[job].result()
    id_column, *_ = columns = EXPECTED_COLUMNS[job].split()
    assert result.column_names == columns
    assert not [
        name for name in set(columns) - NULLABLE_COLUMNS if result[name].null_count
    ]

    source_table = "pages" if id_column == "page_id" else "documents"
    input_ids = pq.read_table(f"{data_dir}/{source_table}.parquet")[
        id_column
    ].to_pylist()
    output_ids = [row[id_column] for row in result.to_pylist() if not row.get("piece")]
    assert sorted(output_ids) == sorted(input_ids)
    if sql := getattr(jobs_sql, job.upper(), None):
        assert_rows_equal(result, run_sql(sql, data_dir))
