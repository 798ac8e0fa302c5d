"""Tests that hot key detection costs little more than a scan. All data is synthetic."""

from pyspark.sql.functions import udf

from matchspark.operators import skew


def test_key_is_evaluated_only_for_sampled_rows(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def compute_key(row_id):
        call_count.add(1)
        return max(row_id, 16_000)

    monkeypatch.setattr(skew, "PART_ROWS", 10_000)
    hot_keys = skew.HotKeys.of(
        spark.range(20_000).select(compute_key("id").alias("key")), ["key"]
    )
    assert [len(hashes) for hashes in hot_keys.hashes.values()] == [
        1
    ] and 0 < call_count.value < 1000
