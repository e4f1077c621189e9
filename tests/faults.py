"""Fault injection: fail a job when it commits to a stored table."""

from itertools import count
from unittest import mock

from samefirm import filesystem


class Stopped(Exception):
    """A failure injected by a test."""


def fail_at_commit(commit_number, committed=False):
    """Return a patch that makes the given commit (1-based) raise before or after taking effect."""
    mark_complete = filesystem.mark_complete
    call_counter = count(1)

    def mark_complete_or_fail(spark, directory):
        should_fail = next(call_counter) == commit_number
        if committed or not should_fail:
            mark_complete(spark, directory)
        if should_fail:
            raise Stopped(directory)

    return mock.patch.object(filesystem, "mark_complete", mark_complete_or_fail)
