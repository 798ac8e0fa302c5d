"""Deduplicate overlapping, sometimes conflicting ranking files into one row per team and release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    flatten,
    max_by,
)

from matchspark.operators.ratings import clean_rankings


def compute_ranking_changes(
    history: DataFrame | None, rankings: DataFrame
) -> DataFrame:
    """Return the rows to upsert from ranking files into a history keyed by team and release date.

    Values come from the last line of the newest file. Each row tracks the ``files`` already merged
    into it, so merging is idempotent and independent of file order.
    """
    key_cols = ["team", "rank_date"]
    value_cols = ("total_points", "rank")
    has_conflict = _has_multiple_values("total_points") | _has_multiple_values("rank")
    partial_aggs = (
        clean_rankings(rankings.filter(col("country_full").isNotNull()))
        .groupBy(*key_cols, "file_no")
        .agg(
            *(max_by(name, "ranking_id").alias(name) for name in value_cols),
            count("*").alias("copies"),
            has_conflict.alias("revised"),
        )
        .withColumn("files", array("file_no"))
    )
    if history is not None:
        already_merged = history.select(*key_cols, explode("files").alias("file_no"))
        partial_aggs = partial_aggs.join(
            already_merged, [*key_cols, "file_no"], "left_anti"
        )
        partial_aggs = partial_aggs.unionByName(
            history.join(partial_aggs, key_cols, "left_semi")
        )
    return partial_aggs.groupBy(*key_cols).agg(
        *(max_by(name, "file_no").alias(name) for name in value_cols),
        F.max("file_no").alias("file_no"),
        F.sum("copies").alias("copies"),
        (bool_or("revised") | has_conflict).alias("revised"),
        array_sort(flatten(collect_list("files"))).alias("files"),
    )


def _has_multiple_values(col_name: str) -> Column:
    """Return an aggregate that is true if the group has more than one distinct value, counting null as a value."""
    non_null_count = count(col_name)
    return (non_null_count > 0) & (
        (non_null_count < count("*")) | (F.min(col_name) != F.max(col_name))
    )
