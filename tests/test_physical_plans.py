"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import col

from matchspark.operators.aliases import TeamAliases
from matchspark.operators.form import compute_daily_form
from matchspark.operators.groups import GroupDraw
from matchspark.plans import evaluation, features, folder, groups, reports


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_row_counts(df) -> list[float]:
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        float(count)
        for count in re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)
    ]


@pytest.mark.parametrize(
    "query",
    [
        folder.features,
        features.chronological_index,
        features.global_form,
        reports.pairing_head_to_head,
        groups.group_standings,
        evaluation.roc_curves,
        evaluation.residual_density,
    ],
)
def test_no_cross_join_single_partition_or_python_udf(spark, small_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InPandas",
        executed_plan(query(spark, small_dir)),
    )


def test_home_and_away_joins_reuse_team_day_exchange(spark, small_dir):
    plan = executed_plan(folder.features(spark, small_dir))
    assert (
        plan.count("ReusedExchange") == 1
        and plan.count("FileScan") == 4
        and "Broadcast" not in plan
    )


def test_form_and_both_ratings_share_one_shuffle_by_team(spark, small_dir):
    plan = executed_plan(folder.features(spark, small_dir))
    shuffles = re.findall(r"- Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert len(shuffles) == 1 and [
        keys.split("#")[0] for keys in shuffles if "," not in keys
    ] == ["final_name"]
    assert plan.count("- Exchange ") == 3


def test_fixtures_are_filtered_to_group_members_before_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    team_exprs = (
        "CAST(id AS STRING) AS home_team",
        "CAST(id + 1 AS STRING) AS away_team",
    )
    score_exprs = "1 AS home_score", "0 AS away_score"
    matches = spark.range(5000).selectExpr(
        "id AS match_id", "DATE '2026-06-01' AS date", *team_exprs, *score_exprs
    )
    draw_df = spark.createDataFrame(
        [("7", "A"), ("8", "A")], "team string, group_name string"
    )
    assert (
        max(
            shuffle_row_counts(
                GroupDraw.from_draw(draw_df, TeamAliases()).fixtures(matches)
            )
        )
        <= 2
    )


def test_predicate_pushdown_and_column_pruning(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = executed_plan(reports.world_cup_editions(spark, small_dir))
    assert "GreaterThanOrEqual(date,1993-01-01)" in plan
    assert (
        "ReadSchema: struct<date:date,home_score:int,away_score:int,tournament:string>"
        in plan
    )


def test_filtering_on_resolved_names_does_not_repeat_name_cleaning(spark, small_dir):
    matches = folder.load_modern_results(spark, small_dir).where(
        col("home_team") != col("away_team")
    )
    assert executed_plan(matches).count("regexp_replace") == 2


def test_skewed_team_rows_are_reduced_before_any_shuffle(spark):
    matches = spark.range(0, 200_000, 1, 4).selectExpr(
        "id AS match_id",
        "date_add('2020-01-01', CAST(id % 10 AS INT)) AS date",
        "'hot' AS home_team",
        "'hot' AS away_team",
        "1 AS home_score",
        "0 AS away_score",
    )
    assert max(shuffle_row_counts(compute_daily_form(matches))) <= 4 * 10 * 3
