"""Tests for the per-row size of the blocks read in each boosting pass. All rows are synthetic."""

import numpy as np
import pytest
from pyspark.sql import Row

from matchspark.models import binned_rows


@pytest.mark.parametrize(
    ("score", "row_bytes"), [(255, 20), (256, 26), (2**31, 26), (0.5, 26), (-1, 26)]
)
def test_targets_are_downcast_to_one_byte_only_when_lossless(score, row_bytes):
    goals = np.float32([[0, 3], [1, score]])
    [block] = binned_rows._assemble_blocks(
        iter([Row(rows=2, bins=bytes(20), targets=goals.tobytes())]), [0.0, 0.0]
    )
    assert (
        np.array_equal(block.targets, goals)
        and sum(array.nbytes for array in block) == 2 * row_bytes
    )
