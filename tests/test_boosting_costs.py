"""Tests for the overhead and fault tolerance of boosting passes. All matches are synthetic."""

from matchspark.models import binned_rows
from matchspark.models.boosting import BoostingSettings, fit_outcome_model


def fit(spark):
    train_df = spark.range(1000).selectExpr(
        "id % 10 AS strength", "int((id % 10 + id % 7) div 6) AS result"
    )
    return fit_outcome_model(
        train_df,
        BoostingSettings(6, 0.3, 1),
        features=["strength"],
        edges=[list(range(9))],
    )


def test_arrow_conversion_runs_once_per_fit(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    conversions = []
    map_in_arrow = dataframe_cls.mapInArrow
    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        lambda *args: conversions.append(1) or map_in_arrow(*args),
    )
    fit(spark)
    assert len(conversions) == 1


def test_evicted_blocks_are_recomputed_and_fit_leaks_no_cached_rdds(spark, monkeypatch):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    existing_ids = set(get_cached_rdds())
    expected = fit(spark)
    add_stage = binned_rows.BinnedRows.add_stage
    assert set(get_cached_rdds()) <= existing_ids

    def evict_blocks_and_add_stage(rows, stage):
        [rdd_id] = set(get_cached_rdds()) - existing_ids
        get_cached_rdds()[rdd_id].unpersist(True)
        add_stage(rows, stage)

    monkeypatch.setattr(binned_rows, "_STAGES_PER_REFRESH", 1)
    monkeypatch.setattr(binned_rows, "_REFRESHES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(binned_rows.BinnedRows, "add_stage", evict_blocks_and_add_stage)
    assert fit(spark) == expected
