"""Registry of named queries for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchspark.errors import InputError
from matchspark.plans import (
    evaluation,
    features,
    forecasts,
    groups,
    ingest,
    models,
    quality,
    reports,
    streams,
    training,
)
from matchspark.sources.tables import write_table

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (
        features,
        ingest,
        quality,
        training,
        models,
        reports,
        forecasts,
        groups,
        evaluation,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a named query over a data directory, writing the result as Parquet if ``output_path`` is given."""
    if name not in QUERIES:
        raise InputError(
            f"There is no query named {name}. Choose from: {', '.join(sorted(QUERIES))}."
        )
    result = QUERIES[name](spark, data_dir)
    return write_table(result, output_path) if output_path else result
