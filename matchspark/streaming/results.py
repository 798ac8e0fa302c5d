"""Streaming jobs that process match results and result updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from matchspark.operators.form import FORM_LENGTH, compute_current_form
from matchspark.operators.matches import clean_text
from matchspark.operators.updates import UPDATE_ORDER
from matchspark.sources.keyed_table import KeyedTable
from matchspark.sources.schemas import MATCH_DETAILS, MATCH_RESULTS, RESULT_UPDATES
from matchspark.streaming.feeds import Feed, RunningJob


def track_result_updates(
    spark: SparkSession, feed: Feed, output_dir: str
) -> RunningJob:
    """Maintain the latest update per match, with the count of distinct updates in ``versions``.

    Withdrawn matches are retained as tombstones so that an older update cannot restore them.
    """
    latest_update = F.max(struct(*UPDATE_ORDER, "withdrawn", *MATCH_DETAILS))
    latest_df = (
        feed.read(spark, RESULT_UPDATES)
        .dropDuplicates(["update_id"])
        .groupBy("match_id")
        .agg(latest_update.alias("winner"), count("*").alias("versions"))
        .select(
            "match_id",
            *(
                f"winner.{name}"
                for name in RESULT_UPDATES.columns
                if name != "match_id"
            ),
            "versions",
        )
    )
    table = KeyedTable(spark, f"{output_dir}/table", ["match_id"])
    return RunningJob((feed.upsert_into(latest_df, table, output_dir),), table.read)


def track_team_form(
    spark: SparkSession, feed: Feed, output_dir: str, length: int = FORM_LENGTH
) -> RunningJob:
    """Maintain each team's form over its last ``length`` played matches, ordered by match date rather than arrival.

    Upserts are idempotent per batch ID to avoid double counting.
    """
    table = KeyedTable(spark, f"{output_dir}/table", ["team"])

    def upsert_batch(matches_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read() if table.exists() else None
        table.upsert(
            compute_current_form(clean_text(matches_df), existing_df, length),
            version=batch_id,
        )

    query = feed.for_each_batch(
        feed.read(spark, MATCH_RESULTS), upsert_batch, output_dir
    )
    return RunningJob((query,), lambda: table.read().drop("recent"))
