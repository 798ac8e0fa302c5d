"""One-vs-rest ROC curves and AUC for each ``outcome``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    try_divide,
    when,
)

from matchspark.conventions import PROBABILITY_COLUMNS
from matchspark.functions.numbers import array_literal
from matchspark.operators.ordered import with_running_totals

CHART_STEPS = 100

# Number of quantiles used to approximate each class's score distribution. Including the sketch's own
# error, each rate is within 0.001 of the exact value.
_SKETCH_POINTS = 1000
_SKETCH_ACCURACY = 2000


def explode_one_vs_rest(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return three rows per forecast, one per ``outcome``, with its ``score`` and a ``positive`` label."""
    scores = forecasts.select(
        *by, "result", posexplode(array(*PROBABILITY_COLUMNS)).alias("outcome", "score")
    )
    return scores.withColumn("positive", col("result") == col("outcome")).drop("result")


def compute_roc_steps(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives, with running totals, per curve and distinct ``score``."""
    curve_keys = [*by, "outcome"]
    counts = _count_by_score(explode_one_vs_rest(forecasts, by), curve_keys).withColumn(
        "points", lit(1)
    )
    return with_running_totals(
        counts, curve_keys, [desc("score")], ["positives", "negatives", "points"]
    )


def roc_points(roc_steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build full curves from :func:`compute_roc_steps`: the origin as point 0, then one point per threshold."""
    at_origin = col("at_origin")
    origin_flags = when(col("running_points") == 1, lit([True, False])).otherwise(
        lit([False])
    )
    point, tp, fp = (
        when(at_origin, 0).otherwise(col(f"running_{name}"))
        for name in ("points", "positives", "negatives")
    )
    return roc_steps.withColumn("at_origin", explode(origin_flags)).select(
        *by,
        "outcome",
        point.alias("point"),
        when(~at_origin, col("score")).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "total_positives").alias("tpr"),
        try_divide(fp, "total_negatives").alias("fpr"),
    )


def compute_roc_auc(roc_steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact AUC per curve from :func:`compute_roc_steps`; null if it has no positives or no negatives."""
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return roc_steps.groupBy(*by, "outcome").agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        try_divide(F.sum(_concordant_pairs()), total_pairs).alias("auc"),
    )


def compute_approx_roc(
    forecasts: DataFrame, by: Sequence[str], steps: int = CHART_STEPS
) -> DataFrame:
    """Compute approximate ROC curves at evenly spaced false positive rates, along with their AUC.

    Positive and negative scores are aggregated into quantile sketches in a single pass, which avoids
    sorting the forecasts. The curve built from those quantiles is then interpolated at each step.
    """
    curve_keys = [*by, "outcome"]
    midpoints = array_literal(
        (index + 0.5) / _SKETCH_POINTS for index in range(_SKETCH_POINTS)
    )
    score_quantiles = (
        explode_one_vs_rest(forecasts, by)
        .groupBy(*curve_keys, "positive")
        .agg(percentile_approx("score", midpoints, _SKETCH_ACCURACY).alias("scores"))
        .withColumn("score", explode("scores"))
    )
    curve_window = Window.partitionBy(*curve_keys)
    running_window = curve_window.orderBy(desc("score"))
    positives = col("positives")
    negatives = col("negatives")
    tp = col("running_positives")
    fp = col("running_negatives")
    segments = (
        _count_by_score(score_quantiles, curve_keys)
        .withColumns(
            {
                f"running_{name}": F.sum(name).over(running_window)
                for name in ("positives", "negatives")
            }
        )
        .withColumn(
            "auc", F.sum(_concordant_pairs()).over(curve_window) / _SKETCH_POINTS**2
        )
        .withColumn("has_positives", F.max(positives).over(curve_window) > 0)
    )
    first_step = floor((fp - negatives) * steps / _SKETCH_POINTS) + 1
    last_step = least(floor(fp * steps / _SKETCH_POINTS), lit(steps - 1))
    remaining_fraction = (fp - col("step") * _SKETCH_POINTS / steps) / negatives
    return (
        segments.filter(col("has_positives") & (first_step <= last_step))
        .withColumn("step", explode(sequence(first_step, last_step)))
        .select(
            *curve_keys,
            col("step").cast("int"),
            (col("step") / steps).alias("fpr"),
            ((tp - remaining_fraction * positives) / _SKETCH_POINTS).alias("tpr"),
            "auc",
        )
    )


def _count_by_score(scores: DataFrame, curve_keys: Sequence[str]) -> DataFrame:
    is_positive = col("positive")
    return scores.groupBy(*curve_keys, "score").agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )


def _concordant_pairs() -> Column:
    """Count pairs of a negative at this step and a higher-scoring positive. Ties count as half."""
    return col("negatives") * (col("running_positives") - col("positives") / 2)
