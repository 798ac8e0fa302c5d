"""Incremental group standings. The cost per batch scales with the affected groups, not the tournament size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchspark.conventions import TOURNAMENT_START
from matchspark.jobs.inputs import read_aliases, read_results
from matchspark.operators.aliases import TeamAliases
from matchspark.operators.groups import GroupDraw
from matchspark.operators.matches import resolve_match_teams, explode_sides
from matchspark.operators.updates import (
    WATERMARK_COLUMNS,
    create_empty_watermarks,
    filter_new_updates,
)
from matchspark.session import run_concurrently
from matchspark.sources.schemas import RESULT_UPDATES, TEAM_GROUPS
from matchspark.sources.table_set import Change, NewTable, TableSet, Version
from matchspark.sources.tables import read_table
from matchspark.sources.workspace import create_lookup_table, write_scratch_table
from matchspark.streaming.feeds import Feed, RunningJob

STANDINGS = "standings"

# State tables: group membership by team, intra-group matches by group, groups by match, and per-match update watermarks.
_MEMBERS = "members"
_MEETINGS = "meetings"
_COUNTED_IN = "counted_in"
_STAMPS = "stamps"

_GROUP_MATCH_KEY = ["group_name", "match_id"]


def track_group_standings(
    spark: SparkSession,
    feed: Feed,
    results_path: str,
    groups_path: str,
    output_dir: str,
    aliases_path: str | None = None,
) -> RunningJob:
    """Maintain group standings from a stream of result updates.

    The results and group draw are read only on the first run. Each batch finds the groups its matches belong to before
    or after the update, reads only those groups' matches, and commits their standings as version ``batch_id + 1``.
    """
    aliases = read_aliases(spark, aliases_path)
    tables = TableSet(spark, f"{output_dir}/table")
    if not tables.exists():
        groups = GroupDraw.from_draw(
            read_table(spark, groups_path, TEAM_GROUPS), aliases
        )
        initial_tables = _build_initial_tables(
            groups,
            resolve_match_teams(
                read_results(spark, results_path), aliases, TOURNAMENT_START
            ),
        )
        tables.commit(
            tables.current(), initial_tables, settings={"largest_group": groups.largest}
        )

    def commit_batch(updates_df: DataFrame, batch_id: int) -> None:
        version = tables.current()
        if version.number <= batch_id:
            tables.commit(
                version,
                _compute_changes(version, write_scratch_table(updates_df), aliases),
                batch_id + 1,
            )

    query = feed.for_each_batch(
        feed.read(spark, RESULT_UPDATES), commit_batch, output_dir
    )
    return RunningJob((query,), lambda: tables.current().read(STANDINGS))


def _build_initial_tables(
    groups: GroupDraw, matches_df: DataFrame
) -> dict[str, NewTable]:
    group_matches_df = write_scratch_table(groups.meetings(matches_df))
    return {
        STANDINGS: NewTable(
            groups.standings(groups.fixtures_among(group_matches_df)),
            ["group_name", "team"],
            "group_name",
        ),
        _MEMBERS: NewTable(groups.members, index="team"),
        _MEETINGS: NewTable(group_matches_df, _GROUP_MATCH_KEY, "group_name"),
        _COUNTED_IN: NewTable(
            group_matches_df.select(_GROUP_MATCH_KEY), _GROUP_MATCH_KEY, "match_id"
        ),
        _STAMPS: NewTable(
            create_empty_watermarks(matches_df.sparkSession), ["match_id"], "match_id"
        ),
    }


def _compute_changes(
    version: Version, updates_df: DataFrame, aliases: TeamAliases
) -> dict[str, Change]:
    """Compute a batch's changes. Affected groups are fully re-ranked, since one changed fixture can reorder all tied teams."""
    latest_updates_df = create_lookup_table(
        filter_new_updates(updates_df, version.rows_of(_STAMPS, updates_df))
    )
    max_group_size = version.settings["largest_group"]

    def get_old_match_keys() -> DataFrame:
        return create_lookup_table(version.rows_of(_COUNTED_IN, latest_updates_df))

    def get_new_matches() -> DataFrame:
        matches_df = resolve_match_teams(
            latest_updates_df.filter("NOT withdrawn"), aliases, TOURNAMENT_START
        )
        members_df = create_lookup_table(
            version.rows_of(_MEMBERS, explode_sides(matches_df))
        )
        return create_lookup_table(
            GroupDraw(members_df, max_group_size).meetings(matches_df)
        )

    old_keys_df, new_matches_df = run_concurrently(get_old_match_keys, get_new_matches)
    affected_groups_df = old_keys_df.select("group_name").union(
        new_matches_df.select("group_name")
    )
    group_matches_df = (
        version.rows_of(_MEETINGS, affected_groups_df)
        .join(old_keys_df, _GROUP_MATCH_KEY, "left_anti")
        .unionByName(new_matches_df)
    )
    groups = GroupDraw(
        version.rows_of(STANDINGS, affected_groups_df).select("group_name", "team"),
        max_group_size,
    )
    deleted_keys_df = old_keys_df.join(new_matches_df, _GROUP_MATCH_KEY, "left_anti")
    return {
        STANDINGS: Change(groups.standings(groups.fixtures_among(group_matches_df))),
        _MEETINGS: Change(new_matches_df, deleted_keys_df),
        _COUNTED_IN: Change(new_matches_df.select(_GROUP_MATCH_KEY), deleted_keys_df),
        _STAMPS: Change(latest_updates_df.select(*WATERMARK_COLUMNS)),
    }
