"""Error metrics and residual distributions for goal predictions, per side."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from matchspark.sources.workspace import create_lookup_table

HISTOGRAM_BINS = 15
DENSITY_POINTS = 200

# The KDE bins residuals into this many cells per bandwidth and truncates the kernel at this radius,
# measured in bandwidths. The combined approximation error is under 0.3% of the curve's peak.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 9


def compute_side_residuals(forecasts: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return two rows per forecast, one per ``side``, with its ``score``, ``expected`` goals and ``residual``."""
    side_structs = (
        struct(
            lit(side).alias("side"),
            col(score_col).alias("score"),
            col(f"lambda_{side}").alias("expected"),
        )
        for side, score_col in (("local", "home_score"), ("away", "away_score"))
    )
    return forecasts.select(*id_cols, inline(array(*side_structs))).withColumn(
        "residual", col("score") - col("expected")
    )


def goal_errors(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute mean Poisson deviance, MAE, MSE and RMSE, with one ``metric`` per row."""
    score = col("score")
    residual = col("residual")
    log_ratio_term = when(score > 0, score * (log(score) - log("expected"))).otherwise(
        0.0
    )
    metrics = {
        "poisson_deviance": avg(2 * (log_ratio_term - residual)),
        "mae": avg(F.abs(residual)),
        "mse": avg(residual * residual),
        "rmse": sqrt(avg(residual * residual)),
    }
    return (
        compute_side_residuals(forecasts, by)
        .groupBy(*by, "side")
        .agg(
            count("*").alias("n"),
            *(value.alias(name) for name, value in metrics.items()),
        )
        .unpivot([*by, "side", "n"], list(metrics), "metric", "value")
        .select(*by, "side", "metric", "n", "value")
    )


def compute_residual_histogram(
    forecasts: DataFrame, by: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count residuals in equal-width bins from the minimum, ``lo``, to the maximum, ``hi``.

    Empty bins are included. ``forecasts`` is scanned twice.
    """
    group_keys = [*by, "side"]
    residuals = compute_side_residuals(forecasts, by)
    min_residual = F.min("residual")
    max_residual = F.max("residual")
    padding = when(min_residual == max_residual, 0.5).otherwise(0.0)
    ranges = residuals.groupBy(*group_keys).agg(
        (min_residual - padding).alias("lo"), (max_residual + padding).alias("hi")
    )
    bin_index = floor(
        try_divide(bins * (col("residual") - col("lo")), col("hi") - col("lo"))
    )
    return (
        residuals.join(create_lookup_table(ranges), group_keys)
        .withColumn("bin", least(bin_index, lit(bins - 1)))
        .groupBy(*group_keys, "lo", "hi")
        .agg(
            array(*(count_if(col("bin") == index) for index in range(bins))).alias(
                "counts"
            )
        )
        .select(*group_keys, "lo", "hi", posexplode("counts").alias("bin", "n"))
        .select(*group_keys, "bin", "lo", "hi", "n")
    )


def compute_residual_density(
    forecasts: DataFrame,
    by: Sequence[str],
    points: int = DENSITY_POINTS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) of the residuals.

    The curve is scaled to overlay :func:`compute_residual_histogram` with the same ``bins``. The bandwidth
    follows Scott's rule. Residuals are first binned into narrow cells, so the kernel is evaluated per cell
    rather than per forecast. ``forecasts`` is scanned twice.
    """
    group_keys = [*by, "side"]
    residuals = compute_side_residuals(forecasts, by)
    lo = col("lo")
    hi = col("hi")
    bandwidth = col("bandwidth")
    kde_params = create_lookup_table(
        residuals.groupBy(*group_keys)
        .agg(
            F.min("residual").alias("lo"),
            F.max("residual").alias("hi"),
            (stddev_samp("residual") * F.pow(count("*"), -1 / 5)).alias("bandwidth"),
        )
        .filter(hi > lo)
    )
    cells = (
        residuals.join(kde_params, group_keys)
        .groupBy(
            *kde_params.columns,
            floor((col("residual") - lo) / bandwidth * _CELLS_PER_BANDWIDTH),
        )
        .agg(count("*").alias("n"), avg("residual").alias("centre"))
    )
    spacing = (hi - lo) / (points - 1)
    x = lo + col("point") * spacing
    first_point = greatest(
        floor((col("centre") - _KERNEL_RADIUS * bandwidth - lo) / spacing), lit(0)
    )
    last_point = least(
        ceil((col("centre") + _KERNEL_RADIUS * bandwidth - lo) / spacing),
        lit(points - 1),
    )
    kernel = exp(-F.pow((x - col("centre")) / bandwidth, 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    contributions = cells.withColumn(
        "point", explode(sequence(first_point.cast("int"), last_point.cast("int")))
    ).select(*kde_params.columns, "point", (col("n") * kernel).alias("mass"))
    grid_index = explode(sequence(lit(0), lit(points - 1)))
    grid = kde_params.select("*", grid_index.alias("point"), lit(0.0).alias("mass"))
    return (
        contributions.unionByName(grid)
        .groupBy(*kde_params.columns, "point")
        .agg((F.sum("mass") * (hi - lo) / bins).alias("height"))
        .select(*group_keys, "point", x.alias("x"), "bandwidth", "height")
    )
