"""Tests that every job with an equivalent SQL query returns the same rows as that query."""

import pytest

from firmlake.cli import get_jobs
from firmlake.parallel import parallel_map
from firmlake.plans.equivalents import get_equivalent_sql
from tests.builders import assert_equals_sql

JOBS = get_jobs()
JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if get_equivalent_sql(job))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def assert_job_matches_sql(data_dir):
        assert_equals_sql(
            JOBS[name](spark, data_dir), get_equivalent_sql(JOBS[name]), data_dir
        )

    parallel_map(spark, assert_job_matches_sql, [sample_dir, awkward_dir, empty_dir])


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(JOBS_WITH_SQL)))
def test_job_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
