"""Helpers for joining a large table to group-level or row-level lookup tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from matchspark.sources.workspace import (
    Buckets,
    fits_broadcast,
    create_lookup_table,
    write_scratch_table,
)

# Number of largest groups to broadcast-join, if they fit. Any other group then has at most 1 / HOT_GROUPS of the rows.
HOT_GROUPS = 10_000

# Target stored size of a document bucket. Once Spark's default limit on the bucket count is reached, buckets grow instead.
BUCKET_BYTES, _MAX_BUCKETS = 2**25, 100_000


def join_groups_skew_aware(
    rows: DataFrame, groups: DataFrame, on: Sequence[str], size: str, how: str = "inner"
) -> DataFrame:
    """Join rows to their group's columns, broadcasting hot keys so that a large group is not shuffled to one task.

    Args:
        rows: The large side. It is scanned twice if ``groups`` is too large to broadcast.
        groups: A materialized table with one row per key.
        on: The join key columns, which must not be null.
        size: The column of ``groups`` that holds each group's row count.
        how: ``inner`` or ``left``.
    """
    on = list(on)
    if fits_broadcast(groups):
        return rows.join(broadcast(groups), on, how)
    num_hot_groups = HOT_GROUPS
    while not fits_broadcast(
        hot_groups := write_scratch_table(
            groups.orderBy(desc(size), *on).limit(num_hot_groups)
        )
    ):
        num_hot_groups //= 10
    hot_groups = broadcast(hot_groups)
    return rows.join(hot_groups, on).unionByName(
        rows.join(hot_groups, on, "left_anti").join(groups, on, how)
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all columns, whose ``doc_id`` is non-null and not in ``excluded_docs``."""
    excluded_ids = create_lookup_table(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    ).filter(col("doc_id").isNotNull())


def plan_document_buckets(docs: DataFrame, stored_bytes: int) -> Buckets | None:
    """Choose the bucketing for a stored corpus, so that repeated joins on ``doc_id`` do not shuffle its texts.

    Returns ``None`` if all the ids can be broadcast, as no bucketing is needed then.
    """
    if fits_broadcast(docs.select("doc_id")):
        return None
    num_buckets = max(
        math.ceil(stored_bytes / BUCKET_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    return Buckets("doc_id", min(num_buckets, _MAX_BUCKETS))
