"""Synthetic test data builders and simple, unoptimized reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
