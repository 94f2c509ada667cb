"""Idempotency tests: every job that writes tables returns the same rows when rerun on the same lake."""

import inspect

from registry_lake.jobs import JOBS
from tests.compare import assert_same_rows, parametrize_jobs

LAKE_WRITING_JOBS = [
    name
    for name, job in JOBS.items()
    if "lake_dir" in inspect.signature(job).parameters
]


@parametrize_jobs(*LAKE_WRITING_JOBS, on=["awkward"])
def test_job_is_idempotent(result, second_result):
    assert_same_rows(second_result, result)
