"""Jobs that ingest, merge, validate and export the raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from matchspark.jobs.inputs import RatingInputs, read_results
from matchspark.operators.quality import count_input_defects
from matchspark.operators.ranking_history import compute_ranking_changes
from matchspark.operators.ratings import clean_elo
from matchspark.operators.raw_lines import (
    STATUS_OK,
    find_missing_ranking_columns,
    add_line_numbers,
    parse_ranking_lines,
    parse_result_lines,
)
from matchspark.operators.updates import (
    to_versioned_matches,
    get_active_matches,
    get_newer_versions,
)
from matchspark.sources import files
from matchspark.sources.csv_files import read_csv, write_csv
from matchspark.sources.keyed_table import KeyedTable
from matchspark.sources.schemas import (
    ELO_RATINGS,
    MATCH_RESULTS,
    RANKING_LINES,
    RESULT_LINES,
    RESULT_UPDATES,
    TEAM_RANKINGS,
    TableSchema,
)
from matchspark.sources.table_set import TableSet
from matchspark.sources.tables import (
    is_csv_path,
    read_and_union,
    read_table,
    write_table,
)
from matchspark.sources.workspace import materialize


def ingest_results(spark: SparkSession, lines_path: str, output_dir: str) -> DataFrame:
    """Parse result files into ``table`` and ``quarantine``, overwriting both, and return each line's parse status.

    ``lines_path`` points to either the raw CSV files or a Parquet table of their numbered lines.
    """
    return _write_parsed_lines(
        parse_result_lines(read_lines(spark, lines_path, RESULT_LINES)), output_dir
    )


def ingest_rankings(spark: SparkSession, lines_path: str, output_dir: str) -> DataFrame:
    """Union ranking files by column name into ``table`` and ``quarantine``, and return each line's parse status.

    See :func:`ingest_results` for ``lines_path``. Incomplete headers are reported in ``missing_columns``.
    """
    lines = read_lines(spark, lines_path, RANKING_LINES)
    write_csv(find_missing_ranking_columns(lines), f"{output_dir}/missing_columns")
    return _write_parsed_lines(parse_ranking_lines(lines), output_dir)


def ingest_elo(spark: SparkSession, elo_path: str, output_dir: str) -> DataFrame:
    """Deduplicate and parse the Elo history into ``table`` and ``quarantine``, and return the rows of both."""
    cleaned = materialize(
        clean_elo(
            read_table(spark, elo_path, ELO_RATINGS)
            .select(*ELO_RATINGS.columns)
            .distinct()
        )
    )
    quarantine_elo(cleaned, f"{output_dir}/quarantine")
    typed_rows = cleaned.drop("date_text")
    write_table(typed_rows.filter(col("elo_date").isNotNull()), f"{output_dir}/table")
    return typed_rows


def quarantine_elo(cleaned: DataFrame, path: str) -> None:
    """Write the cleaned Elo rows whose date could not be parsed, keeping the raw date string."""
    write_table(
        cleaned.filter(col("elo_date").isNull()).drop("elo_date", "date_format"), path
    )


def export_results(
    spark: SparkSession, results_path: str, output_path: str
) -> DataFrame:
    """Export the matches as CSV with a header, overwriting any previous export, and read them back."""
    write_csv(read_results(spark, results_path), output_path)
    return read_csv(spark, output_path, MATCH_RESULTS)


def merge_rankings(
    spark: SparkSession, ranking_paths: Sequence[str], table_path: str
) -> DataFrame:
    """Upsert ranking files that have not been ingested yet into the stored history, and return that history.

    A file is identified by its ``file_no``, if present. Otherwise it is identified by its name and content, and is
    treated as newer than all preceding files, whether in ``ranking_paths`` or from earlier runs.
    """
    file_numbers = _assign_file_numbers(spark, ranking_paths, f"{table_path}/files")
    table = KeyedTable(spark, table_path, ["team", "rank_date"])
    history = table.read() if table.exists() else None
    table.upsert(
        compute_ranking_changes(
            history, read_and_union(spark, ranking_paths, TEAM_RANKINGS, file_numbers)
        )
    )
    return table.read().drop("files")


def merge_result_updates(
    spark: SparkSession, results_path: str, updates_path: str, table_path: str
) -> DataFrame:
    """Upsert updates into the match table, initializing it from the results if needed, and return the active matches."""
    updates = read_table(spark, updates_path, RESULT_UPDATES)
    table = KeyedTable(spark, table_path, ["match_id"])
    if not table.exists():
        table.upsert(to_versioned_matches(read_results(spark, results_path)))
    table.upsert(get_newer_versions(table.read(), updates))
    return get_active_matches(table.read())


def check_inputs(
    spark: SparkSession,
    results_path: str,
    rating_inputs: RatingInputs,
    report_path: str,
) -> DataFrame:
    """Validate the schemas of the raw inputs, then write and return the data quality defect counts."""
    matches = read_results(spark, results_path)
    report = materialize(
        count_input_defects(
            matches, rating_inputs.read_rankings(spark), rating_inputs.read_elo(spark)
        )
    )
    write_csv(report.orderBy("source", "check_name"), report_path)
    return report


def list_superseded_files(
    spark: SparkSession, table_path: str, output_path: str
) -> DataFrame:
    """Write a list of the store directories that readers no longer need, for a retention job to delete."""
    paths = spark.createDataFrame(
        TableSet(spark, table_path).superseded_paths(), "string"
    ).toDF("path")
    write_csv(paths, output_path)
    return paths


def read_lines(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read CSV files as numbered lines, or read a Parquet table of already numbered lines."""
    if files.exists(spark, path) and is_csv_path(spark, path):
        return add_line_numbers(spark.read.text(path))
    return read_table(spark, path, schema)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their raw text and rejection ``reason``."""
    return parsed.filter(col("status") != STATUS_OK).select(
        "file_name", "line_no", "line", col("status").alias("reason")
    )


def _assign_file_numbers(
    spark: SparkSession, paths: Sequence[str], registry_path: str
) -> list[int]:
    """Return a stable number for each file. Unregistered files use their own ``file_no`` or the next in sequence."""
    registry = KeyedTable(spark, registry_path, ["identity"])
    file_numbers = dict(registry.read().collect()) if registry.exists() else {}
    registered_ids, file_ids = set(file_numbers), []
    for path in paths:
        rankings = read_table(
            spark, path, replace(TEAM_RANKINGS, row_id=None).requiring()
        )
        file_no_expr = F.max("file_no") if "file_no" in rankings.columns else lit(None)
        row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38)")
        checksum, file_no = rankings.agg(F.sum(row_hash), file_no_expr).first()
        file_ids.append(f"{PurePosixPath(path).name}:{checksum}")
        file_numbers.setdefault(
            file_ids[-1],
            max(file_numbers.values(), default=0) + 1 if file_no is None else file_no,
        )
    if new_entries := [
        (file_id, file_numbers[file_id])
        for file_id in file_numbers.keys() - registered_ids
    ]:
        registry.upsert(
            spark.createDataFrame(new_entries, "identity string, file_no int").coalesce(
                1
            )
        )
    return [file_numbers[file_id] for file_id in file_ids]


def _write_parsed_lines(parsed: DataFrame, output_dir: str) -> DataFrame:
    lines = materialize(parsed)
    write_table(
        lines.filter(col("status") == STATUS_OK).drop("status", "line"),
        f"{output_dir}/table",
    )
    write_table(get_rejected_lines(lines), f"{output_dir}/quarantine")
    return lines.drop("line")
