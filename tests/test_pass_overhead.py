"""Tests that libraries loaded on a worker add no GC overhead to a boosting pass. All data is synthetic."""

import gc

from matchspark.models import binned_rows
from tests.test_boosting_costs import fit


def test_workers_have_few_gc_tracked_objects_between_passes(spark, monkeypatch):
    over_limit_count, block_count = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    block_histograms = binned_rows._block_histograms

    def spy_block_histograms(*args):
        block_count.add(1)
        over_limit_count.add(len(gc.get_objects()) > 15_000)
        return block_histograms(*args)

    monkeypatch.setattr(binned_rows, "_block_histograms", spy_block_histograms)
    fit(spark)
    assert (block_count.value, over_limit_count.value) == (6, 0)
