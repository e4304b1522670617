"""Test helpers for building small inputs, computing expected rows without Spark, and comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
