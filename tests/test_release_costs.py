"""Check that new rankings are joined without shuffling their teams' full history. All test data is synthetic."""

from pyspark.sql.functions import date_add, lit

from matchspark.operators import asof
from matchspark.operators import ranking_releases as releases
from matchspark.operators.features import STANDARD_SPEC
from tests.league import make_league


def test_ranking_history_is_pruned_to_dates_near_affected_matches(spark, monkeypatch):
    (matches_df, ratings), history_row_counts = make_league(spark), []
    date_expr = "date_sub('2020-01-01', int(id)) AS rank_date"
    rankings_df = spark.range(3000).selectExpr(
        "id AS ranking_id", date_expr, "'T1' AS team", "1D AS total_points", "1 AS rank"
    )
    existing_df = releases.rankings_to_history(rankings_df)
    added_df = existing_df.filter("line_no = 0").withColumns(
        {"is_added": lit(True), "rank_date": date_add("rank_date", 60)}
    )

    def spy_asof_join(df, *histories, **kwargs):
        history_row_counts.extend(history.rows.count() for history in histories)
        return asof.asof_join(df, *histories, **kwargs)

    monkeypatch.setattr(asof, "MANY_LOOKUPS", 0)
    monkeypatch.setattr(releases, "asof_join", spy_asof_join)
    affected_sides = releases.sides_taking(
        added_df,
        existing_df.union(added_df),
        matches_df,
        ratings.aliases,
        STANDARD_SPEC,
    ).collect()
    assert sorted(row.match_id for row in affected_sides) == [
        i for i in range(31, 60) if i % 5 in (1, 4)
    ]
    assert {str(row.old_rank_date) for row in affected_sides} == {"2020-01-01"} and max(
        history_row_counts
    ) < 1000
