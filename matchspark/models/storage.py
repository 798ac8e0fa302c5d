"""Model persistence. A model directory holds JSON metadata and, optionally, model-specific files."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from matchspark.errors import InputError
from matchspark.sources import files


def write_model_metadata(
    spark: SparkSession, path: str, metadata: Mapping[str, Any]
) -> None:
    """Write the metadata to a new model directory, overwriting any existing model."""
    metadata_df = spark.range(1, numPartitions=1).select(
        lit(json.dumps(metadata)).alias("value")
    )
    metadata_df.write.mode("overwrite").text(files.validate_output_path(spark, path))


def read_model_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a saved model's metadata, raising ``InputError`` if no model exists at the path."""
    row = spark.read.text(path).first() if files.exists(spark, path) else None
    if row is None:
        raise InputError(f"No model found at {path}. Train one first.")
    return json.loads(row.value)
