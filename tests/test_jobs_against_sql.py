"""Tests that every job with an exactly defined result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwatch.catalog import JOBS
from shelfwatch.operators.timeline import MIN_SLICE_ROWS_SETTING
from tests.support import assert_rows_equal, run_sql, settings, get_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="class")
def runs(request, spark):
    """Run the class's selected jobs concurrently, as one job on small tables leaves cores idle."""
    data_dir = request.getfixturevalue(request.cls.tables)
    selected_tests = [item for item in request.session.items if item.cls is request.cls]

    def run_job(job: str):
        return JOBS[job](spark, data_dir).toArrow()

    with settings(spark, request.cls.settings), ThreadPoolExecutor(4) as pool:
        jobs = [item.callspec.params["job"] for item in selected_tests]
        yield {job: pool.submit(run_job, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


class TestTypicalData:
    tables, settings = "shop_dir", {}

    @pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
    def test_matches_reference_sql(self, runs, shop_dir, job):
        expected = run_sql(get_reference_sql(job), shop_dir)
        assert expected.num_rows > 0
        assert_rows_equal(runs[job].result(), expected)


class TestEdgeCasesWithHotKeySplitting:
    tables, settings = "awkward_dir", {MIN_SLICE_ROWS_SETTING: "2"}

    @pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
    def test_matches_reference_sql(self, runs, awkward_dir, job):
        expected = run_sql(get_reference_sql(job), awkward_dir)
        assert expected.num_rows > 0
        assert_rows_equal(runs[job].result(), expected)


class TestEmptyTables:
    tables, settings = "empty_dir", {}

    @pytest.mark.parametrize("job", JOBS)
    def test_handles_empty_input(self, runs, empty_dir, job):
        if job in JOBS_WITH_REFERENCE_SQL:
            assert_rows_equal(
                runs[job].result(), run_sql(get_reference_sql(job), empty_dir)
            )
        else:
            assert runs[job].result().num_rows == 0
