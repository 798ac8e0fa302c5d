"""Tests for feature ablation importance against scoring mean-substituted tables. The model and data are synthetic."""

import pytest
from pyspark.sql.functions import avg, col, lit

from matchspark.conventions import PROBABILITY_COLUMNS
from matchspark.evaluation.importance import compute_ablation_importance
from matchspark.functions.probabilities import log_loss
from matchspark.models import boosted_model
from matchspark.models.trees import Split, Tree

STAGE = [
    Tree((Split(output % 2, output, output == 1, 1.0),), (0.4, -0.3))
    for output in range(3)
]
EDGES = [[0, 1, 2]] * 3
MODEL = boosted_model.BoostedModel(
    ["a", "b", "c"], PROBABILITY_COLUMNS, "softmax", EDGES, [0.0] * 3, [STAGE] * 2, 0
)


@pytest.fixture
def rows(spark):
    return spark.range(60).selectExpr(
        "id % 4 AS a", "nullif(id % 6, 5) AS b", "id AS c", "int(id % 3) AS result"
    )


def test_loss_increase_matches_scoring_with_feature_set_to_mean(rows):
    def compute_loss(df):
        return MODEL.score(df).agg(avg(log_loss(col("result")))).first()[0]

    (*used_features, unused_feature), base_loss = compute_ablation_importance(
        MODEL, rows
    ).collect(), compute_loss(rows)
    for row in used_features:
        increase = (
            compute_loss(rows.withColumn(row.feature, lit(row.mean_value))) - base_loss
        )
        assert (row.base_loss, row.loss_increase) == pytest.approx(
            (base_loss, increase), abs=1e-12
        ) and increase != 0
    assert (unused_feature.feature, unused_feature.loss_increase) == ("c", 0)


def test_rows_are_binned_once_across_ablations(spark, rows, monkeypatch):
    binned_count = spark.sparkContext.accumulator(0)
    to_bins = boosted_model.to_bins
    monkeypatch.setattr(
        boosted_model,
        "to_bins",
        lambda columns, edges: binned_count.add(len(columns[0]))
        or to_bins(columns, edges),
    )
    compute_ablation_importance(MODEL, rows).collect()
    assert 60 <= binned_count.value < 2 * 60


def test_empty_input_returns_null_losses(rows):
    report = (
        compute_ablation_importance(MODEL, rows.filter("c < 0"))
        .drop("feature")
        .collect()
    )
    assert report == [(0, None, None, None)] * 3
