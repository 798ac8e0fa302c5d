"""Tests that an alias update only repeats lookups for renamed teams. All matches and ratings are synthetic."""

from dataclasses import replace

from matchspark.jobs.feature_store import FeatureStore
from matchspark.operators.aliases import TeamAliases
from matchspark.operators.features import build_features
from tests.league import make_league, record_lookups


def test_alias_update_skips_lookups_for_opponents(spark, tmp_path, monkeypatch):
    (matches, ratings), aliases = make_league(spark), TeamAliases(
        {"ranking": {"T1": "T5"}}
    )
    store = FeatureStore.create(str(tmp_path / "store"), matches, ratings)
    expected = sorted(
        build_features(matches, replace(ratings, aliases=aliases)).collect()
    )
    lookups = record_lookups(monkeypatch)
    store.update(aliases=aliases)
    assert {row.team for row in lookups} == {"T1"} and sorted(
        store.read().collect()
    ) == expected
