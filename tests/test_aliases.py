"""Tests for resolving and suggesting team aliases. Misspelled names are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from matchspark.errors import InputError
from matchspark.operators.aliases import MAX_INLINE_ALIASES, TeamAliases
from matchspark.operators.features import build_features
from matchspark.operators.quality import find_unmatched_names
from matchspark.operators.ratings import RatingHistory
from matchspark.plans import features_sql, folder
from matchspark.plans.quality import suggest_team_aliases
from matchspark.sources.schemas import TEAM_ALIASES
from matchspark.sources.tables import create_literal_table, load
from tests.awkward_tables import write_tables
from tests.sql_check import assert_matches_sql


def test_built_in_aliases_apply_each_stage_once(spark):
    expected_names = {
        "United States": "UnitedStates",
        "Korea": "SouthKorea",
        "DR Congo": "DemocraticRepublicOfCongo",
        "Congo": "DemocraticRepublicOfCongo",
        "Ivory Coast": "Côted'Ivoire",
        "Spain": "Spain",
        None: None,
    }
    names_df = spark.createDataFrame(
        [(name, name) for name in expected_names], "typed string, team string"
    )
    assert dict(TeamAliases().resolve(names_df, "team").collect()) == expected_names


def test_alias_join_above_inline_limit_matches_sql(spark, awkward_dir):
    ratings = folder.load_ratings(spark, awkward_dir)
    aliases = TeamAliases.from_table(
        load(spark, awkward_dir, TEAM_ALIASES), max_inline=2
    )
    features = build_features(
        folder.load_results(spark, awkward_dir),
        RatingHistory(ratings.rankings, ratings.elo, aliases),
    )
    assert_matches_sql(features, features_sql.MATCH_FEATURES, awkward_dir)


@pytest.mark.parametrize("length", [MAX_INLINE_ALIASES, MAX_INLINE_ALIASES + 1])
def test_accepts_duplicate_and_rejects_conflicting_aliases_at_any_table_size(
    spark, length
):
    entries = [(f"Old{i}", f"New{i}", "ranking") for i in range(length - 1)]
    null_entries = [(None, "New0", "ranking"), ("Old0", None, "ranking")]
    aliases = TeamAliases.from_table(
        create_literal_table(spark, [*entries, entries[0], *null_entries], TEAM_ALIASES)
    )
    names_df = spark.createDataFrame([("Old 0",), ("null",)], "team string")
    assert sorted(aliases.resolve(names_df, "team").collect()) == [("New0",), ("null",)]
    with pytest.raises(InputError, match="Old0 more than one"):
        TeamAliases.from_table(
            create_literal_table(
                spark, [*entries, ("Old0", "Other", "ranking")], TEAM_ALIASES
            )
        )


def test_suggestions_match_spellings_shared_words_and_typos_without_false_positives(
    spark, tmp_path
):
    day = date(2020, 1, 1)
    common_teams = ["Zambria", "North Quill", "Pell Islands"]
    similarly_named_teams = ["Gambria", "Quill", "Tor Islands"]
    result_teams = [
        *common_teams,
        *similarly_named_teams,
        "Big Land",
        "Big Land",
        "BIG LAND",
        "Cédar",
        "Marrow",
        "Westerholt",
    ]
    ranking_teams = [
        *common_teams,
        "BL",
        "CEDAR",
        "Marrow FA",
        "Westerholdt",
        "ZAMBRIA",
    ]
    elo_teams = [*common_teams, "Big Land", "Cédar", "Rep. of Marrow", "Westerholt"]
    data_dir = write_tables(
        tmp_path,
        {
            "match_results": [
                (i, day, team, None, 1, 0, None, None, None)
                for i, team in enumerate(result_teams)
            ],
            "team_rankings": [
                (i, 1, day, team, 1.0, 1) for i, team in enumerate(ranking_teams)
            ],
            "elo_ratings": [
                (i, "2020-01-01", team, 1.0, 0.0) for i, team in enumerate(elo_teams)
            ],
            "team_aliases": [("BigLand", "BL", "ranking"), ("BL", "BigLand", "elo")],
        },
    )
    assert {
        tuple(row[:4]) for row in suggest_team_aliases(spark, data_dir).collect()
    } == {
        ("ranking", "BIGLAND", "BL", "spelling"),
        ("ranking", "Cédar", "CEDAR", "spelling"),
        ("elo", "CEDAR", "Cédar", "follows_ranking_alias"),
        ("ranking", "Marrow", "MarrowFA", "shared_words"),
        ("elo", "MarrowFA", "Rep.ofMarrow", "shared_words"),
        ("ranking", "Westerholt", "Westerholdt", "typo"),
        ("elo", "Westerholdt", "Westerholt", "follows_ranking_alias"),
    }


@pytest.mark.usefixtures("many_partitions")
def test_applying_suggestions_reduces_unmatched_names_in_both_sources(
    spark, medium_dir
):
    matches = folder.load_results(spark, medium_dir)
    ratings = folder.load_ratings(spark, medium_dir)
    entries = (
        load(spark, medium_dir, TEAM_ALIASES).collect()
        + suggest_team_aliases(spark, medium_dir).collect()
    )
    merged_entries = {
        (row.stage, row.name): (row.name, row.replacement, row.stage) for row in entries
    }
    aliases = TeamAliases.from_table(
        create_literal_table(spark, merged_entries.values(), TEAM_ALIASES)
    )

    def count_unmatched(history):
        counts = (
            find_unmatched_names(matches, history)
            .groupBy("source")
            .agg(count("*"), F.sum("appearances"))
        )
        return {
            source: (name_count, appearances)
            for source, name_count, appearances in counts.collect()
        }

    before = count_unmatched(ratings)
    after = count_unmatched(RatingHistory(ratings.rankings, ratings.elo, aliases))
    for source, (name_count, appearances) in before.items():
        remaining_names, remaining_appearances = after.get(source, (0, 0))
        assert remaining_names < name_count / 3 and remaining_appearances < appearances
