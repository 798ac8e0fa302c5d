"""Jobs that build the feature table and update it incrementally."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchspark.errors import InputError
from matchspark.jobs.feature_store import FeatureStore
from matchspark.jobs.ingest import quarantine_elo, read_lines
from matchspark.jobs.inputs import RatingInputs, read_aliases, read_results
from matchspark.operators.aliases import TeamAliases
from matchspark.operators.features import STANDARD_SPEC, FeatureSpec, build_features
from matchspark.operators.matches import MATCH_ORDER
from matchspark.operators.ordered import ensure_sorted
from matchspark.session import run_concurrently
from matchspark.sources.csv_files import write_csv
from matchspark.sources.schemas import ELO_RATINGS, RANKING_LINES, RESULT_UPDATES
from matchspark.sources.tables import read_table, write_table
from matchspark.sources.workspace import materialize

OUTPUT_FORMATS = ("csv", "parquet")


@dataclass(frozen=True)
class UpdateSources:
    """Input paths for a feature store update. At least one path is required.

    Attributes:
        updates_path: Match result updates.
        ranking_files_path: Ranking files as CSV, or a Parquet table of their numbered lines.
        elo_path: Elo rows. ``rating_id`` orders rows for the same team and date; a row with an existing key
            replaces the stored one.
        aliases_path: A complete alias table that overwrites the stored one.
    """

    updates_path: str | None = None
    ranking_files_path: str | None = None
    elo_path: str | None = None
    aliases_path: str | None = None

    def __post_init__(self) -> None:
        if not (
            self.updates_path
            or self.ranking_files_path
            or self.elo_path
            or self.aliases_path
        ):
            raise InputError(
                "Name result updates, ranking files or Elo rows to take in, or other aliases."
            )

    def read(self, spark: SparkSession) -> tuple[DataFrame | TeamAliases | None, ...]:
        """Read the result updates, ranking lines, Elo rows and aliases, returning ``None`` for each unset path."""
        return (
            (
                read_table(spark, self.updates_path, RESULT_UPDATES)
                if self.updates_path
                else None
            ),
            (
                read_lines(spark, self.ranking_files_path, RANKING_LINES)
                if self.ranking_files_path
                else None
            ),
            read_table(spark, self.elo_path, ELO_RATINGS) if self.elo_path else None,
            read_aliases(spark, self.aliases_path) if self.aliases_path else None,
        )


def build_feature_table(
    spark: SparkSession,
    results_path: str,
    rating_inputs: RatingInputs,
    output_path: str,
    spec: FeatureSpec = STANDARD_SPEC,
    output_format: str = "csv",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Build the feature table, overwrite any previous output and return the written rows.

    CSV output has a header and is sorted by date; Parquet output is unsorted and faster for downstream jobs to read.
    Elo rows with an unparseable date are written to ``quarantine_path``, which defaults to a sibling of the output.
    """
    if output_format not in OUTPUT_FORMATS:
        raise InputError(
            f"The output format must be one of {', '.join(OUTPUT_FORMATS)}, not {output_format}."
        )
    matches = read_results(spark, results_path)
    ratings = rating_inputs.read(spark)
    quarantine_path = quarantine_path or f"{output_path.rstrip('/')}_unreadable_elo"

    def build_and_write() -> DataFrame:
        features = build_features(matches, ratings, spec)
        if output_format == "parquet":
            return write_table(features, output_path)
        # Materialize first: a global sort scans its input twice, the first time to sample partition bounds.
        features = materialize(features)
        write_csv(ensure_sorted(features, MATCH_ORDER), output_path)
        return features

    return run_concurrently(
        build_and_write, partial(quarantine_elo, ratings.elo, quarantine_path)
    )[0]


def create_feature_store(
    spark: SparkSession,
    results_path: str,
    rating_inputs: RatingInputs,
    store_path: str,
    spec: FeatureSpec = STANDARD_SPEC,
) -> DataFrame:
    """Create a store from the results and ratings, and return its feature table. An existing store is left unchanged."""
    return _create_feature_store(
        spark, results_path, rating_inputs, store_path, spec
    ).read()


def update_feature_store(
    spark: SparkSession, store_path: str, deliveries: UpdateSources
) -> DataFrame:
    """Apply result updates, ranking files, Elo rows or new aliases to a store, and return its feature table.

    Inputs may arrive in any order, together or separately, and can safely be replayed. Unparseable records go to the
    store's quarantine tables. The update is atomic: readers see all tables either before or after the run.
    """
    store = FeatureStore(spark, store_path)
    store.update(*deliveries.read(spark))
    return store.read()


def refresh_feature_table(
    spark: SparkSession,
    results_path: str,
    rating_inputs: RatingInputs,
    updates_path: str,
    table_path: str,
    spec: FeatureSpec = STANDARD_SPEC,
) -> DataFrame:
    """Apply result updates to a feature store, and return its feature table with each row's change state.

    The store is created from the inputs if it does not exist. ``state`` describes how a row differs from
    the initial feature table, regardless of how many runs applied the changes.
    """
    updates = read_table(spark, updates_path, RESULT_UPDATES)
    store = _create_feature_store(spark, results_path, rating_inputs, table_path, spec)
    store.update(updates)
    return store.features_with_state()


def apply_ranking_files(
    spark: SparkSession,
    results_path: str,
    rating_inputs: RatingInputs,
    lines_path: str,
    table_path: str,
    spec: FeatureSpec = STANDARD_SPEC,
) -> DataFrame:
    """Ingest newly published ranking files into a feature store, and return the match sides that use their rows.

    The store is created from the inputs if it does not exist. Files may be batched, ingested one at a time or replayed.
    """
    lines = read_lines(spark, lines_path, RANKING_LINES)
    return _create_feature_store(
        spark, results_path, rating_inputs, table_path, spec
    ).update(ranking_lines=lines)


def audit_feature_store(
    spark: SparkSession, store_path: str, output_path: str, repair: bool = False
) -> DataFrame:
    """Compare a store's feature table with a full rebuild from its own inputs, and write the discrepancies as CSV.

    A consistent store yields no rows. If ``repair`` is set, the reported matches are rebuilt so the next audit passes.
    """
    discrepancies = FeatureStore(spark, store_path).audit(repair)
    write_csv(discrepancies, output_path)
    return discrepancies


def export_store_table(
    spark: SparkSession, store_path: str, name: str, output_path: str
) -> DataFrame:
    """Export a feature store table, such as ``match_features`` or ``ranking_quarantine``, as CSV with a header."""
    table = FeatureStore(spark, store_path).read(name)
    write_csv(table, output_path)
    return table


def _create_feature_store(
    spark: SparkSession,
    results_path: str,
    rating_inputs: RatingInputs,
    path: str,
    spec: FeatureSpec,
) -> FeatureStore:
    if rating_inputs.name_a_store(spark):
        raise InputError(
            "A feature store is created from ratings as they were delivered, not from another store."
        )
    return FeatureStore.create(
        path, read_results(spark, results_path), rating_inputs.read(spark), spec
    )
