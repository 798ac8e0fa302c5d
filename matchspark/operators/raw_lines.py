"""Line-by-line parsing of result and ranking files.

Input columns are ``file_name``, ``line_no`` (1-based; line 1 is the header) and ``line``. Each line gets a
``status``, either ``ok`` or its first validation error, so a malformed line never fails a load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from matchspark.functions.csv_lines import get_field, split_fields, unquote
from matchspark.functions.dates import parse_iso_date
from matchspark.functions.numbers import parse_count, parse_decimal
from matchspark.functions.text import is_full_match, remove_whitespace, trim_whitespace
from matchspark.operators.ordered import with_row_number
from matchspark.sources.schemas import MATCH_DETAILS
from matchspark.sources.workspace import create_lookup_table

STATUS_OK = "ok"

RESULT_FIELDS = tuple(MATCH_DETAILS)
RANKING_FIELDS = ("rank_date", "country_full", "total_points", "rank")

_HEADER_LINE = 1


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number the lines from ``spark.read.text`` within each file, even if a file is split across tasks."""
    lines = text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place_in_split"),
        col("value").alias("line"),
    )
    numbered_lines = with_row_number(
        lines, ["file_name"], ["split", "place_in_split"], "line_no"
    )
    return numbered_lines.select("file_name", "line_no", "line")


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed match rows, expecting fields in the order of :data:`RESULT_FIELDS`."""
    fields = col("_fields")
    raw_df = _split_data_lines(lines).withColumns(
        {name: get_field(fields, index) for index, name in enumerate(RESULT_FIELDS)}
    )
    neutral = col("neutral")
    typed_cols = {
        "date": parse_iso_date(col("date")),
        "home_score": parse_count(col("home_score")),
        "away_score": parse_count(col("away_score")),
        "neutral": when(
            is_full_match(neutral, "(?i)true|false"), lower(neutral) == "true"
        ),
    }
    error_status = (
        when(~array_size(fields).eqNullSafe(len(RESULT_FIELDS)), "bad_fields")
        .when(col("_typed.date").isNull(), "bad_date")
        .when(
            _is_unparseable("home_score") | _is_unparseable("away_score"), "bad_score"
        )
    )
    return _with_status(
        raw_df,
        {name: typed_cols.get(name, col(name)) for name in RESULT_FIELDS},
        error_status,
    )


def parse_ranking_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed ranking rows, reading the column order from each file's header."""
    fields = col("_fields")
    raw_df = (
        _split_data_lines(lines)
        .join(create_lookup_table(_parse_ranking_headers(lines)), "file_name", "left")
        .withColumns(
            {name: get_field(fields, col("_index")[name]) for name in RANKING_FIELDS}
        )
    )
    typed_cols = {
        "rank_date": parse_iso_date(col("rank_date")),
        "country_full": remove_whitespace("country_full"),
        "total_points": parse_decimal(col("total_points")),
        "rank": parse_count(col("rank")),
    }
    has_valid_field_count = coalesce(array_size(fields) == col("_width"), lit(False))
    error_status = (
        when(~has_valid_field_count, "bad_fields")
        .when(col("_typed.rank_date").isNull(), "bad_date")
        .when(_is_unparseable("rank") | _is_unparseable("total_points"), "bad_number")
    )
    return _with_status(raw_df, typed_cols, error_status)


def find_missing_ranking_columns(lines: DataFrame) -> DataFrame:
    """Return one row per ranking file and ``missing_column``. A file without a header is missing all four."""
    headers = (
        lines.select("file_name")
        .distinct()
        .join(_parse_ranking_headers(lines), "file_name", "left")
    )
    missing_cols = (
        when(coalesce(col("_index")[name], lit(-1)) < 0, name)
        for name in RANKING_FIELDS
    )
    return headers.select(
        "file_name",
        explode(array_compact(array(*missing_cols))).alias("missing_column"),
    )


def _split_data_lines(lines: DataFrame) -> DataFrame:
    data_lines = lines.filter((col("line_no") != _HEADER_LINE) & (col("line") != ""))
    return data_lines.select(
        "file_name", "line_no", "line", split_fields(col("line")).alias("_fields")
    )


def _parse_ranking_headers(lines: DataFrame) -> DataFrame:
    """Return each file's field count and the index of each ranking column, or -1 if it is missing."""
    header_names = transform(
        split_fields(col("line")), lambda field: trim_whitespace(unquote(field))
    )
    headers = lines.filter(col("line_no") == _HEADER_LINE).select(
        "file_name", header_names.alias("names")
    )
    indexes = (
        (array_position("names", name) - 1).cast("int").alias(name)
        for name in RANKING_FIELDS
    )
    return headers.select(
        "file_name",
        array_size("names").alias("_width"),
        struct(*indexes).alias("_index"),
    )


def _is_unparseable(col_name: str) -> Column:
    return col(col_name).isNotNull() & col("_typed")[col_name].isNull()


def _with_status(
    raw_df: DataFrame, typed_cols: Mapping[str, Column], error_status: Column
) -> DataFrame:
    """Add each line's ``status`` and typed values. The values are null for invalid lines."""
    typed_struct = struct(*(value.alias(name) for name, value in typed_cols.items()))
    validated_df = raw_df.withColumn("_typed", typed_struct).withColumn(
        "status", coalesce(error_status, lit(STATUS_OK))
    )
    output_cols = (
        when(col("status") == STATUS_OK, col("_typed")[name]).alias(name)
        for name in typed_cols
    )
    return validated_df.select("file_name", "line_no", "status", *output_cols, "line")
