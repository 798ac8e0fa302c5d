"""The group stage: members, fixtures and standings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    row_number,
    struct,
    when,
)

from matchspark.conventions import DRAW_POINTS, WIN_POINTS
from matchspark.operators.aliases import TeamAliases
from matchspark.operators.matches import MATCH_ORDER, TEAM_COLUMNS, to_appearances
from matchspark.operators.ordered import top_n_per_group, with_row_number
from matchspark.sources.workspace import create_lookup_table

QUALIFYING_PLACES = 2

FIXTURE_COLUMNS = ("date", *TEAM_COLUMNS, "home_score", "away_score")

# A group of up to this size has at most half a million fixtures, few enough to number in a single task.
_MAX_MEMBERS_PER_TASK = 1000


@dataclass(frozen=True)
class GroupDraw:
    """A group draw: the distinct ``group_name`` and ``team`` pairs, and the size of the largest group."""

    members: DataFrame
    largest: int

    @classmethod
    def from_draw(cls, draw: DataFrame, aliases: TeamAliases) -> GroupDraw:
        """Build the groups from a raw draw, resolving team aliases and removing duplicate rows."""
        members = create_lookup_table(
            aliases.resolve(draw, "team").select("group_name", "team").distinct()
        )
        max_group_size = (
            members.groupBy("group_name").count().agg(F.max("count")).first()[0]
        )
        return cls(members, max_group_size or 0)

    def fixtures(self, matches: DataFrame) -> DataFrame:
        """Return each group's fixtures: the latest of the tournament's matches between each pair of members."""
        return self._in_order(
            self._by_group(_get_latest_meetings(self._between_members(matches)))
        )

    def meetings(self, matches: DataFrame) -> DataFrame:
        """Return every match between two members, once for each ``group_name`` that contains both."""
        return self._by_group(self._between_members(matches))

    def fixtures_among(self, meetings: DataFrame) -> DataFrame:
        """Compute :meth:`fixtures` from the output of :meth:`meetings`."""
        return self._in_order(_get_latest_meetings(meetings, "group_name"))

    def standings(self, fixtures: DataFrame) -> DataFrame:
        """Compute each member's points from its played fixtures, and its position in the group.

        Ties are broken by ``tie_order``, not goals: the order in which teams first appear as the
        home team in the fixture list, then as the away team, and finally by name.
        """
        scored = col("goals_for")
        conceded = col("goals_against")
        aggregates = {
            "played": count(scored == conceded),
            "wins": count_if(scored > conceded),
            "draws": count_if(scored == conceded),
            "losses": count_if(scored < conceded),
        }
        aggregates["points"] = (
            WIN_POINTS * aggregates["wins"] + DRAW_POINTS * aggregates["draws"]
        )
        tiebreak_key = when(col("match_id").isNotNull(), struct("side", *MATCH_ORDER))
        standings_df = (
            to_appearances(fixtures, keep=["group_name"])
            .unionByName(self.members, allowMissingColumns=True)
            .groupBy("group_name", "team")
            .agg(
                *(expr.cast("int").alias(name) for name, expr in aggregates.items()),
                F.min(tiebreak_key).alias("listed"),
            )
        )
        standings_df = self._numbered(
            standings_df, [asc_nulls_last("listed"), "team"], "tie_order"
        )
        standings_df = self._numbered(
            standings_df, [desc("points"), "tie_order"], "position"
        )
        is_qualified = col("position") <= QUALIFYING_PLACES
        return standings_df.select(
            "group_name",
            "team",
            *aggregates,
            "tie_order",
            "position",
            is_qualified.alias("qualified"),
        )

    def _between_members(self, matches: DataFrame) -> DataFrame:
        """Filter out matches involving non-members before any shuffle."""
        meetings = matches.select("match_id", *FIXTURE_COLUMNS).filter(
            "home_team != away_team"
        )
        for team_col in TEAM_COLUMNS:
            meetings = meetings.join(
                self.members.select(col("team").alias(team_col)), team_col, "left_semi"
            )
        return meetings

    def _by_group(self, meetings: DataFrame) -> DataFrame:
        """Assign meetings to groups, joining first on the team that is in fewer groups to limit join fan-out."""
        home, away = map(col, TEAM_COLUMNS)
        group_counts = self.members.groupBy("team").count()
        for team_col in TEAM_COLUMNS:
            meetings = meetings.join(
                group_counts.toDF(team_col, f"_{team_col}_groups"), team_col
            )
        join_home_first = col("_home_team_groups") <= col("_away_team_groups")
        return (
            meetings.withColumn("team", when(join_home_first, home).otherwise(away))
            .join(self.members, "team")
            .withColumn("team", when(join_home_first, away).otherwise(home))
            .join(self.members, ["group_name", "team"], "left_semi")
            .select("group_name", "match_id", *FIXTURE_COLUMNS)
        )

    def _in_order(self, fixtures: DataFrame) -> DataFrame:
        numbered_fixtures = self._numbered(fixtures, MATCH_ORDER, "fixture_no")
        return numbered_fixtures.select(
            "group_name", "match_id", "fixture_no", *FIXTURE_COLUMNS
        )

    def _numbered(
        self, df: DataFrame, order_by: Sequence[Column | str], output_col: str
    ) -> DataFrame:
        if self.largest <= _MAX_MEMBERS_PER_TASK:
            return df.withColumn(
                output_col,
                row_number().over(Window.partitionBy("group_name").orderBy(*order_by)),
            )
        return with_row_number(df, ["group_name"], order_by, output_col).withColumn(
            output_col, col(output_col).cast("int")
        )


def _get_latest_meetings(meetings: DataFrame, *partition_cols: str) -> DataFrame:
    pair_key = {"_first": least(*TEAM_COLUMNS), "_second": greatest(*TEAM_COLUMNS)}
    return top_n_per_group(
        meetings.withColumns(pair_key),
        [*partition_cols, *pair_key],
        [desc(name) for name in MATCH_ORDER],
    )
