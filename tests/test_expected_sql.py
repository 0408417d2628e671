"""Tests that every job with a reference SQL query returns a non-empty result that matches it exactly."""

import pytest

from leasemill.catalog import JOBS
from leasemill.expected_sql import has_expected_sql
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("job", [job for job in JOBS if has_expected_sql(job)])
@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_job_matches_expected_sql(job_runs, folders, job, tables):
    assert assert_matches_sql(job_runs[job, tables].result(), job, folders[tables]) > 0
