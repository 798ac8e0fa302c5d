"""Apply late-arriving result updates: scores, corrections, new matches and withdrawals.

Each update contains the full new row for a match. Updates may be duplicated or arrive out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when

from matchspark.functions.text import column_named
from matchspark.operators.ordered import top_n_per_group
from matchspark.sources.id_set import IdSet
from matchspark.sources.schemas import RESULT_UPDATES

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Sort key for updates to the same match; the highest value takes precedence.
UPDATE_ORDER = ("changed_at", "update_id")

# Columns retained from each match's latest update, including withdrawals, to reject stale updates.
WATERMARK_COLUMNS = ("match_id", *UPDATE_ORDER)


def to_versioned_matches(matches: DataFrame) -> DataFrame:
    """Add the store's versioning columns: ``origin``, ``withdrawn`` and the last update's sort key."""
    return matches.withColumns(
        {
            "origin": lit(KEPT),
            "withdrawn": lit(False),
            "changed_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("long"),
        }
    )


def get_active_matches(versions: DataFrame) -> DataFrame:
    """Return the stored matches that have not been withdrawn, keeping their ``origin``."""
    return versions.filter(~col("withdrawn")).drop("withdrawn", *UPDATE_ORDER)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each match, regardless of duplicates or arrival order."""
    return top_n_per_group(updates, ["match_id"], [desc(name) for name in UPDATE_ORDER])


def get_newer_versions(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows that ``updates`` insert or replace in a :func:`to_versioned_matches` table.

    Withdrawals are stored as tombstone versions, so a stale update cannot restore the match.
    """
    stored = versions.select(
        "match_id", "origin", struct(*UPDATE_ORDER).alias("_stored")
    )
    is_newer = col("_stored").isNull() | (struct(*UPDATE_ORDER) > col("_stored"))
    origin = when(col("origin").isin(KEPT, UPDATED), UPDATED).otherwise(INSERTED)
    changed = (
        get_latest_updates(updates)
        .join(stored, "match_id", "left")
        .filter(is_newer)
        .withColumn("origin", origin)
    )
    return _align_to_schema(changed, versions)


def create_empty_watermarks(spark: SparkSession) -> DataFrame:
    """Create an empty watermark table, the initial state before any update is applied."""
    return (
        spark.createDataFrame([], RESULT_UPDATES.struct)
        .select(*WATERMARK_COLUMNS)
        .limit(0)
    )


def filter_new_updates(updates: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return each match's latest update if it is newer than the match's watermark or none exists."""
    last_seen = watermarks.select("match_id", struct(*UPDATE_ORDER).alias("_seen"))
    is_newer = col("_seen").isNull() | (struct(*UPDATE_ORDER) > col("_seen"))
    return (
        get_latest_updates(updates)
        .join(last_seen, "match_id", "left")
        .filter(is_newer)
        .drop("_seen")
    )


def get_upsert_rows(latest_updates: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``matches``, given the output of :func:`get_latest_updates`."""
    return _align_to_schema(latest_updates.filter(~col("withdrawn")), matches)


def apply_updates(matches: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the output of :func:`get_latest_updates` into ``matches`` and remove withdrawn matches."""
    return get_upsert_rows(latest_updates, matches).unionByName(
        IdSet(latest_updates, "match_id").remove(matches)
    )


def _align_to_schema(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Select the columns of ``target_df``. Updates replace the whole row, so missing columns become null."""
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in target_df.schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_columns).select(*map(column_named, target_df.columns))
