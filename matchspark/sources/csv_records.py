"""Parallel record boundary detection for large CSV files whose quoted values may contain line breaks.

A task that starts mid-file cannot know whether it is inside a quoted value, so each line is evaluated for both states:
``opens`` is true if the line ends inside quotes when it starts outside, and ``stays`` if it does when it starts inside.
Composing these state transitions within each split and then across a file's splits resolves the state of every line.
Unlike counting quotes, this correctly handles an unquoted value such as ``6" Park``.

Only lines that can change the quote state are sorted, and only multiline records are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from matchspark.errors import InputError
from matchspark.operators.ordered import with_row_number, with_running_totals
from matchspark.sources.workspace import create_lookup_table, write_scratch_table

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_ENDS_INSIDE_QUOTES = rf'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
_CLOSES_QUOTES = rf'{_QUOTED_TEXT}"(?:\r?\z|,(?!{_ENDS_INSIDE_QUOTES}))'

_SPLIT_KEY = ["file", "split"]


def read_records(spark: SparkSession, path: str, line_separator: str) -> DataFrame:
    """Return each CSV ``record`` with its starting ``line_no``, excluding header rows and empty lines.

    Lines are numbered across all files in path order. Within a value, ``line_separator`` is normalized to a line feed.

    Raises:
        InputError: If a quote is never closed, or the headers differ.
    """
    lines_df = _read_numbered_lines(spark, path, line_separator)
    records_df = lines_df.select("file", "line_no", col("line").alias("record"))
    if not lines_df.filter("opens").isEmpty():
        span_lines_df = create_lookup_table(
            _find_multiline_spans(lines_df).select(
                "first", explode(sequence("first", "last")).alias("line_no")
            )
        )
        sorted_lines = sort_array(collect_list(struct("line_no", "record")))
        multiline_df = (
            records_df.join(span_lines_df, "line_no")
            .groupBy("file", "first")
            .agg(array_join(sorted_lines["record"], "\n"))
        )
        single_line_df = records_df.join(span_lines_df, "line_no", "left_anti")
        records_df = write_scratch_table(
            multiline_df.toDF(*records_df.columns)
        ).unionByName(single_line_df)
    header_lines_df = create_lookup_table(
        lines_df.filter("has_text")
        .groupBy("file")
        .agg(F.min("line_no").alias("line_no"))
    )
    headers_df = (
        records_df.join(header_lines_df, "line_no", "left_semi")
        .select("record")
        .distinct()
    )
    if header_lines_df.count() > 1 and headers_df.count() > 1:
        raise InputError(f"The CSV files at {path} do not share one header.")
    return (
        records_df.filter(col("record") != "")
        .join(header_lines_df, "line_no", "left_anti")
        .drop("file")
    )


def _read_numbered_lines(
    spark: SparkSession, path: str, line_separator: str
) -> DataFrame:
    # Split boundaries depend on the cluster size at read time, so read the lines once and materialize them.
    line, text = col("line"), col("value")
    if line_separator == "\r\n":
        text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    lines_df = spark.read.text(path, lineSep=line_separator[-1]).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        text.alias("line"),
    )
    opens_quote, closes_quote = (
        line.contains('"') & line.rlike(rf"\A{pattern}")
        for pattern in (_ENDS_INSIDE_QUOTES, _CLOSES_QUOTES)
    )
    lines_df = write_scratch_table(
        lines_df.withColumns(
            {"opens": opens_quote, "stays": ~closes_quote, "has_text": line != ""}
        )
    )
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.max("place").alias("last_place"), count("*").alias("lines")
    )
    offset = (col("running_lines") - col("last_place")).alias("shift")
    offsets_df = create_lookup_table(
        with_running_totals(splits_df, [], _SPLIT_KEY, ["lines"]).select(
            *_SPLIT_KEY, offset
        )
    )
    return lines_df.join(offsets_df, _SPLIT_KEY).withColumn(
        "line_no", col("place") + col("shift")
    )


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each multiline record."""
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line_no")
    file_window = Window.partitionBy("file").orderBy("split")
    line_states_df = lines_df.filter("opens OR NOT stays").select(
        *_SPLIT_KEY, "line_no", *_cumulative_quote_state(split_window)
    )
    split_start_states_df = (
        line_states_df.groupBy(*_SPLIT_KEY)
        .agg(*(max_by(name, "line_no").alias(name) for name in ("opens", "stays")))
        .select(*_SPLIT_KEY, *_cumulative_quote_state(file_window))
        .select(
            *_SPLIT_KEY,
            lag("opens", default=False).over(file_window).alias("enters_inside"),
        )
    )
    ends_inside = when(col("enters_inside"), col("stays")).otherwise(col("opens"))
    changes_state = ends_inside != coalesce(
        lag(ends_inside).over(split_window), "enters_inside"
    )
    boundaries_df = (
        line_states_df.join(split_start_states_df, _SPLIT_KEY)
        .select("file", "line_no", changes_state.alias("turns"))
        .filter("turns")
    )
    spans_df = write_scratch_table(
        with_row_number(boundaries_df, ["file"], ["line_no"], "turn")
        .groupBy("file", ceil(col("turn") / 2).alias("span"))
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    )
    if unclosed := spans_df.filter(col("first") == col("last")).first():
        line_in_file = lines_df.filter(
            (col("file") == unclosed.file) & (col("line_no") <= unclosed.first)
        ).count()
        raise InputError(
            f"The quote that opens in line {line_in_file} of {unclosed.file} is never closed."
        )
    return spans_df


def _cumulative_quote_state(window: WindowSpec) -> list[Column]:
    """Return ``opens`` and ``stays`` composed over all rows up to the current one, as if they were a single line.

    Each row either resets the quote state to a fixed value, toggles it, or leaves it unchanged.
    """
    opens, stays = col("opens"), col("stays")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggle_count = count_if(opens & ~stays).over(running_window)
    is_toggled = toggle_count % 2 == 1
    base_state = last(when(opens == stays, opens != is_toggled), ignorenulls=True).over(
        running_window
    )
    initial_states = {"opens": False, "stays": True}
    return [
        (coalesce(base_state, lit(is_inside)) != is_toggled).alias(name)
        for name, is_inside in initial_states.items()
    ]
