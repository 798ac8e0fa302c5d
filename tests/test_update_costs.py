"""Tests that match result updates process little beyond the affected rows. All matches and ratings are synthetic."""

import pytest
from pyspark.sql.functions import col, date_from_unix_date

from matchspark.jobs.feature_store import FeatureStore
from matchspark.operators import asof
from matchspark.operators import feature_refresh as refresh
from matchspark.operators.asof import Direction, AsOfTable, asof_join, prune_history
from matchspark.operators.features import build_features
from matchspark.operators.updates import apply_updates
from matchspark.sources import workspace
from matchspark.sources.id_set import prefilter_by_keys
from tests.league import make_score_update, make_league, record_lookups


def test_update_refreshes_form_of_later_matches_without_repeating_rating_lookups(
    spark, tmp_path, monkeypatch
):
    matches, ratings = make_league(spark)
    store = FeatureStore.create(str(tmp_path / "store"), matches, ratings)
    updates = make_score_update(matches, 20)
    expected = sorted(
        build_features(apply_updates(matches, updates), ratings).collect()
    )
    monkeypatch.setattr(asof, "MANY_LOOKUPS", 0)
    monkeypatch.setattr(refresh, "fits_broadcast", lambda _: False)
    recorded_lookups = record_lookups(monkeypatch)
    store.update(updates)
    assert len(recorded_lookups) == 2 and sorted(store.read().collect()) == expected
    assert store.features_with_state().filter("state = 'updated'").count() > 3


def test_update_refreshes_form_separately_for_later_matches_with_duplicate_ids(
    spark, tmp_path
):
    matches, ratings = make_league(spark)
    matches = matches.replace(22, 21, "match_id")
    store = FeatureStore.create(str(tmp_path / "store"), matches, ratings)
    updates = make_score_update(matches, 20)
    store.update(updates)
    assert sorted(store.read().collect()) == sorted(
        build_features(apply_updates(matches, updates), ratings).collect()
    )


def test_prune_history_drops_rows_without_changing_asof_join_results(
    spark, monkeypatch
):
    monkeypatch.setattr(asof, "MANY_LOOKUPS", 0)
    date_expr = "date_from_unix_date(int(if(id % 997 = 0, NULL, id div 4))) AS at"
    history_df = spark.range(20_000).selectExpr(
        "string(id % 2) AS k", date_expr, "id", "id AS value"
    )
    history_df = history_df.filter("k = '0' OR id NOT BETWEEN 3000 AND 15000")
    lookups = [
        ("0", -50),
        ("0", 2500),
        ("1", 2000),
        ("1", 3000),
        ("1", 5100),
        ("2", 7),
        (None, 7),
        ("0", None),
    ]
    lookups_df = spark.createDataFrame(lookups, "k string, day int").select(
        "k", date_from_unix_date("day").alias("date")
    )
    pruned_df = prune_history(history_df, lookups_df, "k", "at")
    assert pruned_df.count() < history_df.count() / 3
    for direction in Direction:
        asof_tables = (
            AsOfTable(df, ["k"], "at", "id") for df in (pruned_df, history_df)
        )
        actual, expected = (
            set(asof_join(lookups_df, table, on="date", direction=direction).collect())
            for table in asof_tables
        )
        assert actual == expected


@pytest.mark.parametrize(("limit", "most"), [(2**20, 1000), (80, 3000)])
def test_prefilter_has_no_false_negatives_despite_bitmap_collisions(
    spark, monkeypatch, limit, most
):
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", limit)
    df = spark.range(10_000).selectExpr(
        "nullif(string(id), '0') AS name", "int(id) AS number"
    )
    keys_df = df.filter("number % 100 = 0").withColumn(
        "number", col("number").cast("long")
    )
    filtered_rows = prefilter_by_keys(keys_df, df).collect()
    assert set(keys_df.collect()) <= set(filtered_rows) and len(filtered_rows) < most
