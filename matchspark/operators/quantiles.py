"""Exact and approximate quantiles of numeric columns. Nulls are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
)

from matchspark.functions.numbers import array_literal
from matchspark.operators.ordered import with_running_totals

# Accuracy for percentile_approx: the rank error is at most the row count divided by this value.
_SKETCH_ACCURACY = 4000


def compute_exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column that has non-null values.

    Avoids Spark's built-in ``median``, which collects every distinct value of a column in a single task.
    """
    running_n = col("running_n")
    total_n = col("total_n")
    is_middle_value = (2 * running_n >= total_n) & (
        2 * (running_n - col("n")) <= total_n
    )
    return dict(
        _compute_cumulative_counts(df, columns)
        .filter(is_middle_value)
        .groupBy("feature")
        .agg(avg("value"))
        .collect()
    )


def compute_exact_bin_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return each column's distinct ``k / num_bins`` quantiles in ascending order, independent of partitioning."""
    running_n = col("running_n")
    total_n = col("total_n")
    crosses_boundary = floor(num_bins * running_n / total_n) > floor(
        num_bins * (running_n - col("n")) / total_n
    )
    is_edge = (crosses_boundary | (col("total_distinct") <= num_bins)) & (
        running_n < total_n
    )
    edges = (
        _compute_cumulative_counts(df, columns)
        .filter(is_edge)
        .groupBy("feature")
        .agg(sort_array(collect_list("value")))
    )
    return {name: [] for name in columns} | dict(edges.collect())


def compute_approximate_bin_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Estimate the ``edge`` at each ``k / num_bins`` quantile of each ``feature``, in one pass without a sort."""
    probabilities = array_literal(k / num_bins for k in range(1, num_bins))
    sketches = (
        struct(
            lit(name).alias("feature"),
            count(name).alias("n"),
            percentile_approx(
                col(name).cast("double"), probabilities, _SKETCH_ACCURACY
            ).alias("edges"),
        )
        for name in columns
    )
    return (
        df.agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .select("feature", "n", posexplode("edges").alias("index", "edge"))
        .select("feature", (col("index") + 1).alias("k"), "n", "edge")
    )


def _compute_cumulative_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with their count ``n`` and running totals in ascending value order."""
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    value_counts = (
        numeric_df.unpivot([], list(columns), "feature", "value")
        .filter(col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(count("*").alias("n"), lit(1).alias("distinct"))
    )
    return with_running_totals(value_counts, ["feature"], ["value"], ["n", "distinct"])
