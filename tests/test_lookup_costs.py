"""Tests that as-of lookups shuffle only one representation of each rating. All data is synthetic."""

from pyspark.sql.functions import col

from matchspark.operators import asof, skew
from matchspark.operators.features import LONG_FORM_SPEC, build_features
from tests.league import make_league
from tests.scans import shuffled_columns


def test_timeline_helper_columns_are_added_after_shuffle(spark):
    shuffled = shuffled_columns(build_features(*make_league(spark), LONG_FORM_SPEC))
    assert "final_name" in shuffled and not shuffled & {
        "_is_lookup",
        "_sequence",
        "_day",
        "_values",
    }


def test_sort_partition_count_grows_with_history_size(spark):
    def build_asof_rdd(num_rows):
        history_df = spark.range(num_rows).selectExpr(
            "id div 100 AS k", "date_from_unix_date(int(id % 100)) AS at", "id"
        )
        left_df = spark.range(1).selectExpr(
            "7L AS k", "date_from_unix_date(42) AS date"
        )
        history = asof.AsOfTable(
            history_df.withColumn("value", col("id")), ["k"], "at", "id"
        )
        return asof.asof_join(left_df, history, on="date").rdd

    small_rdd = build_asof_rdd(1000)
    large_rdd = build_asof_rdd(1_500_000)
    assert small_rdd.getNumPartitions() <= 2 and large_rdd.getNumPartitions() >= 10
    assert [row.value for row in small_rdd.collect() + large_rdd.collect()] == [
        742,
        742,
    ]


def test_hot_key_reduction_evaluates_key_once_for_non_skewed_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "PART_ROWS", 100)
    df = spark.range(600).selectExpr(
        "id", "regexp_replace(string(greatest(id, 500)), '0', '') AS key"
    )
    reduced_df = skew.HotKeys.of(df, ["key"]).thin(
        df, ["key"], lambda hot_df: hot_df.filter("false")
    )
    assert (
        reduced_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_replace")
        == 1
    )
    assert reduced_df.collect() == df.filter("id > 500").collect()
