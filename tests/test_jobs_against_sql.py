"""Check that each job with a SQL equivalent matches it exactly on real and adversarial data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgercheck.jobs import JOBS
from ledgercheck.plans import sql
from tests.compare import assert_matches_sql

STATEMENTS = sql.get_sql_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, extract, messy, empty):
    """Run the selected comparisons concurrently, since each small job leaves most cores idle."""
    source_dirs = {"extract": extract, "messy": messy, "empty": empty}

    def compare_with_sql(job: str, dataset: str) -> int:
        source_dir = source_dirs[dataset]
        return assert_matches_sql(
            JOBS[job](spark, source_dir), STATEMENTS[job], source_dir
        )

    selected_cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["extract", "messy", "empty"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(comparisons, job, tables):
    row_count = comparisons[job, tables].result()
    assert row_count > 0 or tables == "empty"
