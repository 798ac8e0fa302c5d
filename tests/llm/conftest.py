"""Fixtures that force small inputs through the large-table code paths."""

import pytest

from matchspark.llm import joins
from matchspark.operators import skew
from matchspark.sources import workspace


@pytest.fixture
def nothing_is_small(configure, many_partitions, monkeypatch):
    """Disable most broadcasts, join only two hot groups without a shuffle, and treat keys with a few rows as skewed."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", 150)
    monkeypatch.setattr(joins, "HOT_GROUPS", 2)
    monkeypatch.setattr(skew, "PART_ROWS", 3)
