"""Jobs that train and evaluate outcome models on a feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from matchspark.conventions import (
    COMPARISON_CUTOFF,
    HOLDOUT_CUTOFF,
    OUTCOME_CLASSES,
    PROBABILITY_COLUMNS,
    TOURNAMENT_START,
    TRAINING_CUTOFF,
)
from matchspark.errors import InputError
from matchspark.evaluation import classification, roc
from matchspark.evaluation.importance import compute_ablation_importance
from matchspark.functions.outcomes import is_played
from matchspark.functions.probabilities import (
    DRAW_MARGIN,
    NARROW_DRAW_MARGIN,
    draw_margin_outcome,
    most_likely_outcome,
    log_loss,
)
from matchspark.jobs.inputs import read_features
from matchspark.models.boosted_model import BoostedModel
from matchspark.models.boosting import (
    PRODUCTION_SETTINGS,
    BoostingSettings,
    fit_outcome_model,
)
from matchspark.models.candidates import (
    Scorer,
    fit_candidate,
    fit_candidates,
    load_model,
)
from matchspark.operators.matches import filter_by_period
from matchspark.operators.training import (
    compute_balanced_weights,
    count_rows_by_class,
    class_weight,
    temporal_split,
    filter_usable_rows,
)
from matchspark.session import run_concurrently
from matchspark.sources.csv_files import write_reports
from matchspark.sources.tables import union_all, write_table
from matchspark.sources.workspace import materialize


def predict(model: Scorer, df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns``, the three outcome probabilities and the most likely class as ``predicted``."""
    return model.score(df).select(
        *keep_columns, *PROBABILITY_COLUMNS, most_likely_outcome().alias("predicted")
    )


def build_classification_reports(
    predictions: DataFrame,
    group_columns: Sequence[str],
    class_order: Sequence[int] = OUTCOME_CLASSES,
) -> dict[str, DataFrame]:
    """Build the accuracy, per-class and confusion matrix reports in a single pass over the predictions."""
    confusion_matrix = materialize(classification.confusion(predictions, group_columns))
    return {
        "accuracy": classification.accuracy(confusion_matrix, group_columns),
        "class_report": classification.class_report(
            confusion_matrix, group_columns
        ).orderBy(*group_columns, "label"),
        "confusion_matrix": classification.for_display(
            confusion_matrix, group_columns, class_order
        ),
    }


def save_production_model(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    cutoff: date = TRAINING_CUTOFF,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Fit and save the class-balanced model on all complete matches before the cutoff, and return the training set."""
    train_df = filter_by_period(
        filter_usable_rows(read_features(spark, features_path)), end=cutoff
    )
    fit_outcome_model(train_df, settings, balanced=True).save(spark, model_path)
    return train_df


def train_production_model(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    cutoff: date = TRAINING_CUTOFF,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Fit, save and reload the production model, and return its predictions on the training set."""
    train_df = save_production_model(spark, features_path, model_path, cutoff, settings)
    weighted_df = train_df.withColumn(
        "class_weight",
        class_weight(compute_balanced_weights(count_rows_by_class(train_df))),
    )
    return predict(
        BoostedModel.load(spark, model_path),
        weighted_df,
        "match_id",
        "result",
        "class_weight",
    )


def train_unweighted_model(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    cutoff: date = TRAINING_CUTOFF,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Fit and save an unweighted model on all played matches before the cutoff, and return its predictions on them.

    Matches with missing features are included, and every saved split stores a default direction for missing
    values. Unlike the production model, this model forecasts draws at roughly their observed rate.
    """
    train_df = filter_by_period(read_features(spark, features_path), end=cutoff).filter(
        is_played()
    )
    fit_outcome_model(train_df, settings).save(spark, model_path)
    return predict(BoostedModel.load(spark, model_path), train_df, "match_id", "result")


def train_candidate(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    candidate: str,
    cutoff: date = TRAINING_CUTOFF,
    end: date | None = None,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Fit, save and reload a candidate classifier, and return its predictions from the cutoff to ``end``.

    ``candidate`` is a model name from the leaderboard. Any job that forecasts from a saved model can load it.
    """
    train_df, test_df = temporal_split(
        filter_usable_rows(read_features(spark, features_path)), cutoff, end
    )
    fit_candidate(candidate, train_df, settings).save(spark, model_path)
    return predict(load_model(spark, model_path), test_df, "match_id", "result")


def inspect_saved_model(
    spark: SparkSession,
    model_path: str,
    features_path: str,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return a saved classifier's feature usage and its ablation importance on complete matches before the cutoff."""
    model = BoostedModel.load(spark, model_path)
    features = filter_by_period(
        filter_usable_rows(read_features(spark, features_path)), end=cutoff
    )
    feature_usage = model.feature_use(spark).drop("n_train")
    return feature_usage.join(
        materialize(compute_ablation_importance(model, features)), "feature"
    ).orderBy("position")


def evaluate_holdout(
    spark: SparkSession,
    features_path: str,
    report_dir: str,
    cutoff: date = HOLDOUT_CUTOFF,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Fit a separate production-style model on matches before the cutoff and evaluate it on all later matches."""
    train_df, test_df = temporal_split(
        filter_usable_rows(read_features(spark, features_path)), cutoff
    )
    scored_df = predict(
        fit_outcome_model(train_df, settings, balanced=True),
        test_df,
        "match_id",
        "date",
        "result",
    )
    extra_columns = {"loss": log_loss(col("result")), "model": lit("holdout")}
    predictions = write_table(
        scored_df.withColumns(extra_columns), f"{report_dir}/predictions"
    )
    group_columns = ["model"]
    roc_steps = roc.compute_roc_steps(predictions, group_columns)
    reports = build_classification_reports(predictions, group_columns) | {
        "accuracy": classification.forecast_scores(predictions, group_columns),
        "roc_points": roc.roc_points(roc_steps, group_columns),
        "roc_auc": roc.compute_roc_auc(roc_steps, group_columns),
    }
    write_reports(report_dir, **reports)
    return predictions.drop("model")


def evaluate_draw_rule(
    spark: SparkSession,
    features_path: str,
    report_dir: str,
    cutoff: date = COMPARISON_CUTOFF,
    end: date = TOURNAMENT_START,
    margin: float = DRAW_MARGIN,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Compare an unweighted model's most likely class with the rule that predicts a draw for close matches."""
    train_df, test_df = temporal_split(
        filter_usable_rows(read_features(spark, features_path)), cutoff, end
    )
    scored_df = predict(
        fit_outcome_model(train_df, settings), test_df, "match_id", "result"
    )
    with_draw_rule = scored_df.withColumn(
        "predicted_by_rule", draw_margin_outcome(margin)
    )
    predictions = write_table(with_draw_rule, f"{report_dir}/predictions")
    predictions_by_rule = classification.by_rule(
        predictions, [], ["predicted", "predicted_by_rule"]
    )
    write_reports(
        report_dir,
        **build_classification_reports(
            predictions_by_rule, ["rule"], classification.SCOREBOARD_ORDER
        ),
    )
    return predictions


def compare_models(
    spark: SparkSession,
    features_path: str,
    report_dir: str,
    cutoff: date = COMPARISON_CUTOFF,
    end: date = TOURNAMENT_START,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
    winner_path: str | None = None,
) -> DataFrame:
    """Fit all candidates on the same training set and rank them by accuracy on the same later test set.

    The reports cover each model's most likely class (rule ``predicted``) and the narrow draw rule
    (``margin_12``). ``majority_accuracy`` is the baseline accuracy of always predicting the majority class.
    If ``winner_path`` is given, the top-ranked model is saved there, regardless of its type.
    """
    train_df, test_df = temporal_split(
        filter_usable_rows(read_features(spark, features_path)), cutoff, end
    )
    models = fit_candidates(train_df, settings)
    scored_df = union_all(
        predict(model, test_df, "match_id", "result").withColumn("model", lit(name))
        for name, model in models.items()
    )
    with_draw_rule = scored_df.withColumn(
        "margin_12", draw_margin_outcome(NARROW_DRAW_MARGIN)
    )
    predictions = write_table(with_draw_rule, f"{report_dir}/predictions")
    class_counts = count_rows_by_class(train_df)
    majority_class = min(class_counts, key=lambda label: (-class_counts[label], label))
    majority_accuracy = avg((col("result") == majority_class).cast("double")).alias(
        "majority_accuracy"
    )
    scores = classification.forecast_scores(predictions, ["model"], majority_accuracy)
    leaderboard = classification.ranked_by_accuracy(scores).select(
        "model",
        lit(sum(class_counts.values())).cast("long").alias("n_train"),
        col("n").alias("n_test"),
        "correct",
        "accuracy",
        "majority_accuracy",
        "position",
    )
    predictions_by_rule = classification.by_rule(
        predictions, ["model"], ["predicted", "margin_12"]
    )
    write_reports(
        report_dir,
        leaderboard=leaderboard,
        **build_classification_reports(predictions_by_rule, ["model", "rule"]),
    )
    if winner_path:
        if (winner := leaderboard.filter(col("position") == 1).first()) is None:
            raise InputError(
                f"No complete match lies between {cutoff} and {end}, so no model can win."
            )
        models[winner.model].save(spark, winner_path)
    return leaderboard


def backtest_by_year(
    spark: SparkSession,
    features_path: str,
    report_dir: str,
    first_year: int = HOLDOUT_CUTOFF.year,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Backtest each year from ``first_year`` onwards with a class-balanced model fitted on all earlier years."""
    features = filter_usable_rows(read_features(spark, features_path)).withColumn(
        "year", F.year("date")
    )
    years = sorted(
        row.year
        for row in filter_by_period(features, date(first_year, 1, 1))
        .select("year")
        .distinct()
        .collect()
    )

    def predict_year(year: int) -> DataFrame:
        model = fit_outcome_model(
            filter_by_period(features, end=date(year, 1, 1)), settings, balanced=True
        )
        test_df = features.filter(col("year") == year).withColumn(
            "n_train", lit(model.training_rows).cast("long")
        )
        return predict(model, test_df, "match_id", "year", "n_train", "result")

    scored_df = union_all(
        run_concurrently(
            *(partial(predict_year, year) for year in years or [first_year])
        )
    )
    predictions = write_table(scored_df, f"{report_dir}/predictions")
    write_reports(
        report_dir,
        accuracy=classification.forecast_scores(predictions, ["year"]).orderBy("year"),
    )
    return predictions


def compare_feature_tables(
    spark: SparkSession,
    features_paths: Mapping[str, str],
    report_dir: str,
    cutoff: date = HOLDOUT_CUTOFF,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Evaluate a class-balanced model on each named feature table, using only matches usable in all of them."""
    variants = {
        name: filter_usable_rows(read_features(spark, path))
        for name, path in features_paths.items()
    }
    shared_matches = reduce(
        lambda left, right: left.join(right, "match_id", "left_semi"), variants.values()
    )
    shared_ids = materialize(shared_matches.select("match_id"))

    def predict_variant(name: str) -> DataFrame:
        train_df, test_df = temporal_split(
            materialize(variants[name].join(shared_ids, "match_id", "left_semi")),
            cutoff,
        )
        model = fit_outcome_model(train_df, settings, balanced=True)
        test_df = test_df.withColumns(
            {"variant": lit(name), "n_train": lit(model.training_rows).cast("long")}
        )
        return predict(model, test_df, "variant", "n_train", "match_id", "result")

    scored_df = union_all(
        run_concurrently(*(partial(predict_variant, name) for name in variants))
    )
    predictions = write_table(scored_df, f"{report_dir}/predictions")
    scores = classification.forecast_scores(predictions, ["variant", "n_train"])
    summary = scores.select(
        "variant", "n_train", col("n").alias("n_test"), "accuracy", "log_loss"
    )
    write_reports(report_dir, accuracy=summary)
    return summary
