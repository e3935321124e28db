"""Tests that every job runs on empty input tables."""

import pytest

from marketframe.cli import discover_jobs
from marketframe.sources.schemas import TABLE_SCHEMAS
from tests.support import running_jobs, write_table

# These jobs profile columns, so their row counts depend on the schema rather than the data.
FIXED_ROW_COUNTS = {
    "table_metadata": 30,
    "describe_approx": 8,
    "correlation_matrix": 9453,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        write_table(data_dir, table, [])
    with running_jobs(request, spark, str(data_dir)) as futures:
        yield futures


@pytest.mark.parametrize("job", discover_jobs())
def test_job_accepts_empty_tables(results, job):
    assert results[job].result().num_rows == FIXED_ROW_COUNTS.get(job, 0)
