"""Tests for the paysieve library."""

import pytest

pytest.register_assert_rewrite("tests.support")
