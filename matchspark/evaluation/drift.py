"""Feature drift between a model's training data and later matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from matchspark.conventions import FEATURE_COLUMNS
from matchspark.functions.numbers import sum_or_zero
from matchspark.operators.ordered import with_running_totals
from matchspark.sources.workspace import write_scratch_table

# Round to this many decimal places so that differences of means compare equal despite floating-point error.
DECIMALS = 6


def compute_drift_by_year(
    baseline: DataFrame, current: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Compute drift per feature and year of ``current`` against ``baseline``, which must have no nulls.

    ``distance`` is the exact Kolmogorov-Smirnov statistic: the maximum difference between the two empirical CDFs.
    The maximum occurs at, or just below, one of the year's values, so the baseline is ranked once for all years.
    Duplicate values are aggregated before sorting, and no single task ranks an entire feature.

    Returns:
        ``year``, ``feature``, ``n_train`` (baseline row count), ``n`` and ``n_missing`` (the year's non-null and null
        counts), ``n_outside`` (values outside the baseline range) and ``distance`` (null if either sample is empty).
    """
    year = col("year")
    value = col("value")
    n = col("n")
    n_train = baseline.count()
    feature_cols = [col(name).cast("double") for name in features]
    value_counts = write_scratch_table(
        current.select(F.year("date").alias("year"), *feature_cols)
        .unionByName(baseline.select(feature_cols), allowMissingColumns=True)
        .unpivot("year", list(features), "feature", "value")
        .groupBy("year", "feature", F.round(value, DECIMALS).alias("value"))
        .agg(count("*").alias("n"))
    )
    sample_sizes = (
        value_counts.filter(year.isNotNull())
        .groupBy("year", "feature")
        .agg(
            lit(n_train).cast("long").alias("n_train"),
            sum_or_zero(when(value.isNotNull(), n)).alias("n"),
            sum_or_zero(when(value.isNull(), n)).alias("n_missing"),
        )
    )
    ks_distances = _compute_ks_distances(
        _with_baseline_cdf(value_counts.filter(value.isNotNull()))
    )
    return sample_sizes.join(ks_distances, ["year", "feature"], "left").fillna(
        0, ["n_outside"]
    )


def _with_baseline_cdf(value_counts: DataFrame) -> DataFrame:
    """Return each year's values with the baseline CDF, both exclusive (``below``) and inclusive (``up_to``)."""
    year = col("year")
    cumulative = col("running_trained")
    total = col("total_trained")
    distinct_values = value_counts.groupBy("feature", "value").agg(
        sum_or_zero(when(year.isNull(), col("n"))).alias("trained"),
        collect_list(when(year.isNotNull(), struct("year", "n"))).alias("years"),
    )
    cdf_cols = ((cumulative - col("trained")) / total).alias("below"), (
        cumulative / total
    ).alias("up_to")
    ranked = with_running_totals(distinct_values, ["feature"], ["value"], ["trained"])
    return ranked.filter(total > 0).select(
        "feature", "value", *cdf_cols, inline("years")
    )


def _compute_ks_distances(cdf_df: DataFrame) -> DataFrame:
    n = col("n")
    cumulative = col("running_n")
    total = col("total_n")
    cdf_diff = greatest(
        cumulative / total - col("up_to"), col("below") - (cumulative - n) / total
    )
    is_out_of_range = (col("up_to") == 0) | (col("below") == 1)
    return (
        with_running_totals(
            write_scratch_table(cdf_df), ["year", "feature"], ["value"], ["n"]
        )
        .groupBy("year", "feature")
        .agg(
            sum_or_zero(when(is_out_of_range, n)).alias("n_outside"),
            F.max(cdf_diff).alias("distance"),
        )
    )
