"""Idempotency tests: rerunning a job against the same target returns the same rows."""

import inspect

import pytest

from tablemill.cli import get_batch_jobs
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    run_checks_concurrently,
)

JOBS = {
    name: job
    for name, job in get_batch_jobs().items()
    if "target" in inspect.signature(job).parameters
}


@pytest.fixture(scope="module")
def reruns(request, spark, odd_folder, tmp_path_factory):
    target_root = tmp_path_factory.mktemp("targets")

    def assert_idempotent(name):
        first_run_rows = collect_sorted_rows(
            JOBS[name](spark, odd_folder, f"{target_root}/{name}")
        )
        assert_rows_equal(
            JOBS[name](spark, odd_folder, f"{target_root}/{name}"), first_run_rows
        )

    yield from run_checks_concurrently(request, assert_idempotent)


@pytest.mark.parametrize("name", JOBS)
def test_job_is_idempotent(reruns, name):
    reruns[name].result()
