"""Tests for skewed joins, where one key holds a third of the rows and the other side is too large to broadcast."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from matchspark.operators import skew
from matchspark.operators.matches import join_daily_metrics
from matchspark.operators.pairings import SNAPSHOT_METRICS, build_matchup_features
from matchspark.operators.strength import adjusted_strength, fitted_elo
from matchspark.plans import (
    features,
    features_sql,
    reports,
    reports_sql,
    training,
    training_sql,
)
from matchspark.sources import workspace
from tests.sql_check import assert_matches_sql

MATCH_SCHEMA = "match_id long, date date, home_team string, away_team string, home_score int, away_score int"


@pytest.fixture
def force_salting(configure, monkeypatch):
    def apply_settings():
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        configure("spark.sql.adaptive.skewJoin.enabled", "false")
        monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", 100)
        monkeypatch.setattr(skew, "PART_ROWS", 10)

    return apply_settings


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_spreads_hot_key_without_dropping_or_duplicating_rows(
    spark, force_salting, count_work_tables
):
    force_salting()
    join_key = when(col("id") % 3 == 0, 0).when(col("id") > 10, col("id") % 1000)
    skewed_df = spark.range(3000).select("id", join_key.alias("key"))
    lookup_df = spark.createDataFrame(
        [(key, 1) for key in [*range(900), 0, 0, None, -1]], "key long, value int"
    )
    skewed_table = skew.SkewedTable(skewed_df)
    assert Counter(skewed_table.join(key=lookup_df).collect()) == Counter(
        skewed_df.join(lookup_df, "key").collect()
    )
    work_table_count = count_work_tables()
    partition_counts = dict(
        skewed_table.join(key=lookup_df).groupBy(spark_partition_id()).count().collect()
    )
    assert max(partition_counts.values()) < sum(partition_counts.values()) / 4
    assert count_work_tables() == work_table_count
    assert skew.SkewedTable(skewed_df.limit(0)).join(key=lookup_df).isEmpty()


def max_task_share(df):
    partition_counts = dict(df.groupBy(spark_partition_id()).count().collect())
    return max(partition_counts.values()) / sum(partition_counts.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_handles_matched_unmatched_and_null_composite_keys(
    spark, many_partitions, force_salting, how
):
    force_salting()
    team_expr = "CASE id % 4 WHEN 0 THEN 'hot' WHEN 1 THEN 'unknown' WHEN 2 THEN string(id % 100) END AS team"
    skewed_df = spark.range(4000).selectExpr(
        "id", team_expr, "int(id % 4 = 2) * (id % 7) AS day"
    )
    lookup_rows = [
        ("hot", 0),
        ("hot", 0),
        ("hot", 1),
        (None, 0),
        *((str(team), 3) for team in range(50)),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "team string, day int").withColumn(
        "value", lit(1)
    )
    join_keys = ["team", "day"]
    joined_df = skew.HotKeys.of(skewed_df, join_keys).join(
        skewed_df, lookup_df, join_keys, how, spread_by=["id"]
    )
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, join_keys, how).collect()
    )
    assert (
        max_task_share(joined_df)
        < 0.24
        < max_task_share(skewed_df.join(lookup_df, join_keys, how))
    )


def test_sampling_detects_hot_key_and_full_join_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(skew, "PART_ROWS", 30_000)
    skewed_df = spark.range(1_000_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 500) AS key"
    )
    hot_keys = skew.HotKeys.of(skewed_df, ["key"])
    assert hot_keys.hashes == {16: [skewed_df.select(xxhash64("key")).first()[0]]}
    with pytest.raises(ValueError, match="full join"):
        hot_keys.join(skewed_df, skewed_df, ["key"], "full", spread_by=["id"])


def test_skewed_date_and_team_keys_are_spread_across_partitions(
    spark, many_partitions, force_salting
):
    force_salting()
    teams_df = spark.range(3000).selectExpr(
        "id", "string(id) AS first", "string(if(id % 3 = 0, 0, id)) AS second"
    )
    date_expr = "DATE '2020-01-01' AS date"
    metric_exprs = [f"double(id) AS {name}" for name in SNAPSHOT_METRICS]
    matches_df = teams_df.selectExpr(
        "id AS match_id", "first AS home_team", "second AS away_team", date_expr
    )
    joined_df = join_daily_metrics(
        matches_df, teams_df.selectExpr("first AS team", date_expr, *metric_exprs)
    )
    matchups_df = build_matchup_features(
        teams_df.toDF("pair_id", "team_a", "team_b"),
        teams_df.selectExpr("first AS team", *metric_exprs),
    )
    assert (
        joined_df.filter("elo_away = 0").count() == 1000 and matchups_df.count() == 6000
    )
    assert max_task_share(joined_df) < 0.22 and max_task_share(matchups_df) < 0.22


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.maintain_feature_store, features_sql.UPDATED_AND_RERANKED_FEATURES),
        (training.pairing_features, training_sql.PAIRING_FEATURES),
        (reports.pairing_head_to_head, reports_sql.PAIRING_HEAD_TO_HEAD),
    ],
    ids=["store", "pairings", "head-to-head"],
)
def test_queries_match_sql_with_salted_keys(
    spark, awkward_dir, force_salting, monkeypatch, query, sql
):
    force_salting()
    monkeypatch.setattr(skew, "PART_ROWS", 3)
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize(("fit", "effort"), [(adjusted_strength, 2), (fitted_elo, 0.1)])
def test_strengths_are_unchanged_without_broadcast(spark, force_salting, fit, effort):
    rng = random.Random(0)
    pairs = [
        pair
        for i in range(25)
        for pair in (("hot", f"t{i}"), (f"t{i}", f"t{(i + 1) % 25}"))
    ]
    rows = [
        (match_id, date(2020, 1, 1), *pair, rng.randrange(4), rng.randrange(4))
        for match_id, pair in enumerate(pairs)
    ]
    matches_df = spark.createDataFrame(rows, MATCH_SCHEMA)
    expected = {
        team: pytest.approx(values)
        for team, *values in fit(matches_df, effort).collect()
    }
    force_salting()
    assert {
        team: values for team, *values in fit(matches_df, effort).collect()
    } == expected
