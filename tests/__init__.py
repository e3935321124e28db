"""Test suite for marketframe."""

import pytest

pytest.register_assert_rewrite("tests.support")
