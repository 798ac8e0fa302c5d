"""Tests that the feature build does not shuffle columns it can derive later. All matches and ratings are synthetic."""

from dataclasses import replace

from pyspark.sql.functions import lit

from matchspark.operators.aliases import TeamAliases
from matchspark.operators.features import LONG_FORM_SPEC, build_features
from tests.league import make_league
from tests.scans import shuffled_columns


def test_points_and_labels_are_not_shuffled(spark):
    shuffled = shuffled_columns(build_features(*make_league(spark), LONG_FORM_SPEC))
    assert "goals_for" in shuffled and not shuffled & {
        "points",
        "result",
        "tournament_weight",
    }


def test_rating_lookup_preserves_team_names(spark):
    aliases = TeamAliases(
        {"ranking": {"": "T1", "=": "", "a": "T2"}, "elo": {"T2": "T3"}}
    )
    lookup_df = spark.createDataFrame(
        [(name,) for name in ("", "=", "=T1", "a", "T1", "T2", "T3", None)],
        "team string",
    )
    lookup_df = lookup_df.withColumn("date", lit("2020-01-01").cast("date"))
    result_df = replace(make_league(spark)[1], aliases=aliases).look_up(lookup_df)
    expected_df = aliases.with_lookup_names(lookup_df, "team")
    assert set(result_df.select(expected_df.columns).collect()) == set(
        expected_df.collect()
    )
    assert dict(result_df.select("team", "ranking").dropna().collect()) == {
        "": 1,
        "a": 2,
        "T1": 1,
        "T2": 2,
        "T3": 3,
    }
