"""Streaming jobs that serve forecast requests and monitor forecaster performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from matchspark.evaluation.classification import forecast_scores
from matchspark.functions.dates import utc_month
from matchspark.functions.outcomes import is_played
from matchspark.functions.probabilities import has_valid_probabilities
from matchspark.jobs.inputs import read_aliases, read_results
from matchspark.models.candidates import load_model
from matchspark.operators.forecasts import deduplicate_forecasts, with_results
from matchspark.operators.pairings import (
    NEUTRAL_PROBABILITIES,
    PAIRING_TEAMS,
    predict_neutral_pairings,
    get_stored_snapshots,
)
from matchspark.sources.keyed_table import KeyedTable
from matchspark.sources.lasting_copy import load_or_build_cache
from matchspark.sources.schemas import FORECAST_LOG, MATCH_FEATURES, PAIRINGS
from matchspark.sources.table_set import NewTable
from matchspark.sources.tables import read_table
from matchspark.sources.workspace import create_lookup_table, write_scratch_table
from matchspark.streaming.feeds import Feed, RunningJob


def monitor_forecasters(
    spark: SparkSession, feed: Feed, results_path: str, output_dir: str
) -> RunningJob:
    """Track accuracy and log loss per forecaster and UTC month of issue against a static results table.

    Match scores are cached in ``results`` and rebuilt only if the source files have changed. They are indexed by match,
    so a batch reads little beyond its own matches. Upserts are idempotent per batch ID to avoid double counting.
    """

    def build_score_tables() -> dict[str, NewTable]:
        played_df = (
            read_results(spark, results_path)
            .filter(is_played())
            .select("match_id", "home_score", "away_score")
        )
        return {"scores": NewTable(played_df, index="match_id")}

    group_cols = ["model", "month"]
    sum_cols = ["n", "correct", "loss"]
    results_cache = load_or_build_cache(
        spark, f"{output_dir}/results", [results_path], build_score_tables
    )
    table = KeyedTable(spark, f"{output_dir}/table", group_cols)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        forecasts_df = write_scratch_table(batch_df)
        labeled_df = with_results(
            forecasts_df, results_cache.rows_of("scores", forecasts_df)
        )
        metrics_df = forecast_scores(
            labeled_df, ["model", utc_month("issued_at").alias("month")]
        )
        sums_df = write_scratch_table(
            metrics_df.withColumn("loss", col("log_loss") * col("n")).select(
                *group_cols, *sum_cols
            )
        )
        if table.exists():
            sums_df = sums_df.unionByName(
                table.read().join(sums_df, group_cols, "left_semi")
            )
        table.upsert(
            sums_df.groupBy(*group_cols).agg(
                *(F.sum(name).alias(name) for name in sum_cols)
            ),
            version=batch_id,
        )

    def read_metrics() -> DataFrame:
        return table.read().selectExpr(
            *group_cols, "n", "correct / n AS accuracy", "loss / n AS log_loss"
        )

    deduplicated_df = deduplicate_forecasts(
        feed.read(spark, FORECAST_LOG).filter(has_valid_probabilities())
    )
    return RunningJob(
        (feed.for_each_batch(deduplicated_df, upsert_batch, output_dir),), read_metrics
    )


def answer_pairing_requests(
    spark: SparkSession,
    feed: Feed,
    model_path: str,
    features_path: str,
    output_dir: str,
    aliases_path: str | None = None,
) -> RunningJob:
    """Append a neutral-venue forecast for each request. Unknown teams produce a row rather than an error.

    Each team's latest metrics are cached in ``teams`` and rebuilt only if the feature table has changed. They are indexed
    by team, so a batch reads little beyond its own teams. Requests for a popular team are spread across tasks to avoid skew.
    """

    def build_metric_tables() -> dict[str, NewTable]:
        features_df = read_table(spark, features_path, MATCH_FEATURES)
        return {"metrics": NewTable(get_stored_snapshots(features_df), index="team")}

    model = load_model(spark, model_path)
    aliases = read_aliases(spark, aliases_path, features_path)
    cache = load_or_build_cache(
        spark, f"{output_dir}/teams", [features_path], build_metric_tables
    )

    def predict_batch(requests_df: DataFrame) -> DataFrame:
        pairings_df = aliases.resolve(requests_df, *PAIRING_TEAMS)
        teams_df = pairings_df.select(explode(array(*PAIRING_TEAMS)).alias("team"))
        forecasts_df = predict_neutral_pairings(
            pairings_df,
            create_lookup_table(cache.rows_of("metrics", teams_df)),
            model.score,
        )
        return forecasts_df.select(
            "pair_id", *PAIRING_TEAMS, "known", *NEUTRAL_PROBABILITIES
        )

    return feed.append_answers(feed.read(spark, PAIRINGS), predict_batch, output_dir)
