"""Calibration of predicted probabilities against observed frequencies. The true label is in ``result``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from matchspark.evaluation.roc import explode_one_vs_rest


def compute_calibration_curve(
    forecasts: DataFrame, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute ``mean_forecast`` and the ``observed`` frequency per outcome and equal-width probability ``bin``.

    Empty bins are included, with null frequencies.
    """
    curve_keys = [*by, "outcome"]
    bin_index = least(floor(bins * col("score")), lit(bins - 1)).cast("int")
    bin_stats = (
        count("*").alias("n"),
        count_if("positive").alias("hits"),
        avg("score").alias("mean_forecast"),
    )
    return (
        explode_one_vs_rest(forecasts, by)
        .groupBy(*curve_keys, bin_index.alias("bin"))
        .agg(struct(*bin_stats).alias("figures"))
        .groupBy(*curve_keys)
        .agg(map_from_entries(collect_list(struct("bin", "figures"))).alias("filled"))
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .withColumn("figures", try_element_at("filled", "bin"))
        .select(*curve_keys, "bin", "figures.*")
        .fillna(0, ["n", "hits"])
        .withColumn("observed", try_divide("hits", "n"))
    )
