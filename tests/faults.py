"""Fault injection for simulating an application crash at a chosen step of a job."""

from contextlib import contextmanager

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping(target, method_name, after=False):
    """Inject a crash just before or after a method's first call and expect the block to raise."""
    original = getattr(target, method_name)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(target, method_name, crash)
        yield
