"""Prepare training and test sets from the feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from matchspark.conventions import FEATURE_COLUMNS
from matchspark.errors import InputError
from matchspark.functions.outcomes import is_played
from matchspark.operators.matches import filter_by_period
from matchspark.operators.quantiles import compute_exact_medians


def has_all_features(columns: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """Return a predicate that is true when no feature column is null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def filter_usable_rows(features: DataFrame) -> DataFrame:
    """Keep matches that have both scores and no null features."""
    return features.filter(is_played() & has_all_features())


def cast_features(columns: Sequence[str] = FEATURE_COLUMNS) -> list[Column]:
    """Return the feature columns cast to double, in model input order."""
    return [col(name).cast("double").alias(name) for name in columns]


def temporal_split(
    df: DataFrame, cutoff: date, end: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (before ``cutoff``) and a test set (from ``cutoff`` until ``end``)."""
    return filter_by_period(df, end=cutoff), filter_by_period(df, cutoff, end)


def require_training_rows(row_count: int) -> int:
    """Return the training row count, raising ``InputError`` if it is zero."""
    if row_count == 0:
        raise InputError(
            "No training row remains: no match before the cutoff has the scores and features needed."
        )
    return row_count


def count_rows_by_class(train_df: DataFrame) -> dict[int, int]:
    """Collect the row count for each class in ``result``, which has at most three classes."""
    return dict(train_df.groupBy("result").count().collect())


def compute_balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Compute class weights that give each class equal total weight, with a mean row weight of 1."""
    return {
        label: sum(class_counts.values()) / (len(class_counts) * count)
        for label, count in class_counts.items()
    }


def class_weight(weights: Mapping[int, float]) -> Column:
    """Return each row's class weight, or null if its class is not in ``weights``."""
    weight_exprs = (
        when(col("result") == label, weight) for label, weight in weights.items()
    )
    return coalesce(*weight_exprs, lit(None).cast("double"))


def fill_with_medians(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Impute null features with their exact medians in ``train_df`` and list their names in ``missing``."""
    medians = compute_exact_medians(train_df, columns)
    missing_features = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in columns)
    )
    imputed_columns = {
        name: coalesce(col(name).cast("double"), lit(medians.get(name)))
        for name in columns
    }
    return df.withColumn("missing", missing_features).withColumns(imputed_columns)
