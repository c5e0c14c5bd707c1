"""Tests for partitioning a corpus into blocks."""

import pytest

from paysieve.llm.census import BLOCK_BYTES, block_count


@pytest.mark.parametrize(
    ("total_bytes", "blocks"),
    [(0, 0), (1, 1), (BLOCK_BYTES + 1, 2), (2**40, 2**19), (10**14, 10**7)],
)
def test_block_count_is_capped_at_sqrt_of_total_bytes(total_bytes, blocks):
    assert block_count(total_bytes) == blocks
