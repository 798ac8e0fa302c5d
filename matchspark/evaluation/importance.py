"""Feature importance for a fitted classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from matchspark.conventions import PROBABILITY_COLUMNS
from matchspark.functions.probabilities import log_loss
from matchspark.models.boosted_model import BoostedModel


def compute_ablation_importance(model: BoostedModel, df: DataFrame) -> DataFrame:
    """Compute the ``loss_increase`` over ``base_loss`` when each ``feature`` is replaced by its ``mean_value``.

    ``df`` is scanned twice: once to compute the means, and once to score all ablated variants together.
    """
    n_rows, *means = df.agg(count("*"), *map(avg, model.features)).first()
    scored = model.score_variants(df, means)
    forecasts = (
        [col(name)[variant] for name in PROBABILITY_COLUMNS]
        for variant in range(1 + len(means))
    )
    base_loss, *ablated_losses = (
        avg(log_loss(col("result"), forecast)) for forecast in forecasts
    )
    means = {
        name: lit(mean).cast("double") for name, mean in zip(model.features, means)
    }
    importance_structs = (
        struct(
            lit(name).alias("feature"),
            lit(n_rows).cast("long").alias("n_rows"),
            mean.alias("mean_value"),
            base_loss.alias("base_loss"),
            (loss - base_loss).alias("loss_increase"),
        )
        for (name, mean), loss in zip(means.items(), ablated_losses)
    )
    return scored.agg(array(*importance_structs).alias("features")).select(
        inline("features")
    )
