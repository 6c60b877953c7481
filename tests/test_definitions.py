"""Check that every job with an SQL definition returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from crawlgauge import plans
from crawlgauge.cli import find_jobs
from crawlgauge.plans.definitions import load_query
from tests.compare import assert_matches_sql

JOBS = find_jobs()
JOBS_WITH_SQL = sorted(
    JOBS.keys() & {file.stem for file in Path(plans.__file__).parent.rglob("*.sql")}
)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since each leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, data_dirs[tables]), load_query(name), data_dirs[tables]
        )

    tests = request.session.items
    selected_cases = [
        test.callspec.params for test in tests if test.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
