"""Test skew-aware joins and connected components."""

import pytest
from pyspark.sql.functions import col, when

from matchspark.llm import joins
from matchspark.llm.components import connected_components
from matchspark.sources import workspace
from tests.llm.corpora import physical_plan, rows_of


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcasts_only_hot_groups_when_table_exceeds_broadcast_limit(
    spark, configure, monkeypatch, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", 100)
    monkeypatch.setattr(joins, "HOT_GROUPS", 2)
    df = spark.range(90).select(
        "id", when(col("id") < 30, 0).otherwise(col("id") % 20).alias("key")
    )
    groups = df.groupBy("key").count().filter("key < 15")
    joined = joins.join_groups_skew_aware(df, groups, ["key"], "count", how)
    assert "BroadcastHashJoin" in physical_plan(
        joined
    ) and "SortMergeJoin" in physical_plan(joined)
    assert rows_of(joined) == rows_of(df.join(groups, "key", how))


def test_components_handle_paths_stars_self_loops_and_duplicate_edges(spark):
    path_nodes = [(7 * step) % 40 for step in range(40)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((150, leaf) for leaf in range(100, 130)),
        (200, 200),
        (-3, 300),
        (300, -3),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 150], 100
    ) | {300: -3}
