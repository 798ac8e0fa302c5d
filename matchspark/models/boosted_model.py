"""A fitted ensemble of boosted trees: scoring, feature importance, saving and loading."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, pandas_udf, struct

from matchspark.errors import InputError
from matchspark.models.losses import RESPONSE_FUNCTIONS
from matchspark.models.storage import read_model_metadata, write_model_metadata
from matchspark.models.trees import Split, Tree, add_trees, to_bins
from matchspark.models.variant_scores import VariantScorer


@dataclass(frozen=True)
class BoostedModel:
    """Boosted trees over binned features.

    Attributes:
        features: The input columns, in the order the trees index them.
        outputs: The prediction columns added by scoring.
        response: The name of the response function that maps raw scores to outputs.
        edges: Each feature's bin edges.
        baseline: Each output's initial raw score, before any tree is applied.
        stages: One tree per output for each iteration.
        training_rows: The number of rows the model was fitted on.
    """

    features: Sequence[str]
    outputs: Sequence[str]
    response: str
    edges: Sequence[Sequence[float]]
    baseline: Sequence[float]
    stages: Sequence[Sequence[Tree]]
    training_rows: int

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the prediction columns to a batch or streaming DataFrame. Features may be null."""
        edges = self.edges
        base_scores = np.array(self.baseline)[:, None]
        stages = self.stages
        response_fn = RESPONSE_FUNCTIONS[self.response]
        outputs = list(self.outputs)

        @pandas_udf(", ".join(f"{name} double" for name in outputs))
        def predict(features: pd.DataFrame) -> pd.DataFrame:
            bins = to_bins(features.to_numpy(np.float64).T, edges)
            scores = add_trees(
                np.repeat(base_scores, len(features), axis=1), stages, bins
            )
            return pd.DataFrame(response_fn(scores).T, columns=outputs)

        return self._with_outputs(rows, predict)

    def score_variants(
        self, rows: DataFrame, replacements: Sequence[float | None]
    ) -> DataFrame:
        """Add predictions as arrays: first for the original row, then with each feature replaced in turn."""
        edges = self.edges
        response_fn = RESPONSE_FUNCTIONS[self.response]
        outputs = list(self.outputs)
        scorer = VariantScorer(
            self.baseline,
            self.stages,
            to_bins(np.array(replacements, np.float64)[:, None], edges),
        )

        @arrow_udf(", ".join(f"{name} array<double>" for name in outputs))
        def predict(features: pa.Array) -> pa.Array:
            bins = to_bins(
                [
                    column.to_numpy(zero_copy_only=False)
                    for column in features.flatten()
                ],
                edges,
            )
            scores = scorer.of(bins)
            offsets = scores.shape[-1] * np.arange(len(features) + 1, dtype=np.int32)
            arrays = [
                pa.ListArray.from_arrays(offsets, predictions.ravel())
                for predictions in response_fn(scores)
            ]
            return pa.StructArray.from_arrays(arrays, outputs)

        return self._with_outputs(rows, predict)

    def _with_outputs(
        self, rows: DataFrame, predict_udf: Callable[[Column], Column]
    ) -> DataFrame:
        inputs = struct(
            *(col(name).cast("double").alias(name) for name in self.features)
        )
        scored_df = rows.withColumn("_forecast", predict_udf(inputs))
        return scored_df.withColumns(
            {name: col("_forecast")[name] for name in self.outputs}
        ).drop("_forecast")

    def feature_use(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance: its split count, share of total gain, and rank by split count."""
        split_counts, gains = Counter(), Counter()
        for split in (
            split
            for stage in self.stages
            for tree in stage
            for split in tree.splits
            if split
        ):
            split_counts[self.features[split.feature]] += 1
            gains[self.features[split.feature]] += split.gain
        ranked_features = sorted(
            self.features, key=lambda name: (-split_counts[name], name)
        )
        rows = [
            (
                name,
                self.training_rows,
                split_counts[name],
                gains[name] / (gains.total() or 1),
                rank,
            )
            for rank, name in enumerate(ranked_features, start=1)
        ]
        return spark.createDataFrame(
            rows,
            "feature string, n_train long, splits long, gain_share double, position int",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, including its feature order, as a JSON directory, overwriting any existing model."""
        write_model_metadata(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        """Load a saved model.

        Raises:
            InputError: If no model exists at the path, or it is not a boosted tree model.
        """
        metadata = read_model_metadata(spark, path)
        if "stages" not in metadata:
            raise InputError(f"The model at {path} is not made of boosted trees.")
        return cls.described_by(metadata)

    @classmethod
    def described_by(cls, fields: Mapping[str, Any]) -> BoostedModel:
        """Build a model from its saved metadata."""
        stages = [
            [
                Tree(tuple(split and Split(*split) for split in splits), tuple(values))
                for splits, values in stage
            ]
            for stage in fields["stages"]
        ]
        return cls(**{**fields, "stages": stages})
