"""Test suite for cupel."""

import pytest

pytest.register_assert_rewrite("tests.comparisons")
