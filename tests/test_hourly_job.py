"""Test outcomes, retries and restarts of the hourly job's four stages."""

from datetime import timedelta

import pytest
from skyledger.plans.hourly import HourlyJob, RetryPolicy, with_retries
from skyledger.sinks.serving import SUMMARY
from skyledger.storage.lease import FolderBusyError, sole_writer
from tests.compare import values
from tests.faults import SimulatedCrash

NO_DELAY_RETRY_POLICY = RetryPolicy(delay=timedelta())


def test_stage_fails_while_another_job_holds_the_lease(lake):
    with sole_writer(lake.folder), pytest.raises(FolderBusyError):
        HourlyJob(lake).load()


def make_failing_stage(num_failures):
    attempts = []

    def run_stage():
        attempts.append(None)
        if len(attempts) <= num_failures:
            raise SimulatedCrash
        return len(attempts)

    return run_stage


def test_stage_is_retried_at_most_twice():
    assert with_retries(make_failing_stage(0), NO_DELAY_RETRY_POLICY) == 1
    assert with_retries(make_failing_stage(2), NO_DELAY_RETRY_POLICY) == 3
    with pytest.raises(SimulatedCrash):
        with_retries(make_failing_stage(3), NO_DELAY_RETRY_POLICY)
