"""As-of join: enrich each row with the values of the closest-dated row in a history table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from enum import Enum
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    col,
    datediff,
    explode,
    expr,
    inline,
    length,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from matchspark.operators.skew import HotKeys
from matchspark.sources.id_set import prefilter_by_keys
from matchspark.sources.workspace import create_lookup_table, write_scratch_table

# Dates are bucketed into at most 63 spans so that a bitmask of them fits in a positive 64-bit integer.
_SPANS, _SPAN = 63, "_span"

# Below this many lookups, using each key's full history is cheaper than pruning it.
MANY_LOOKUPS = 1000

# Target number of history rows sorted per task. Larger sorts cost more per row and eventually spill.
_TASK_ENTRIES = 150_000


class Direction(Enum):
    """Which history date an as-of lookup matches."""

    NEAREST = "nearest"
    """The closest date in either direction; ties go to the earlier date."""
    BACKWARD = "backward"
    """The latest date on or before the lookup date."""
    BEFORE = "before"
    """The latest date strictly before the lookup date, which prevents same-day leakage."""
    FORWARD = "forward"
    """The earliest date on or after the lookup date."""


class AsOfTable(NamedTuple):
    """A history table on the right side of an as-of join.

    Attributes:
        rows: A DataFrame with the columns named below and the value columns to add.
        by: The join key columns, which must also exist on the left side. Null keys never match.
        on: The date column, which is also added to the result.
        sequence: The column that orders rows within a date. Backward lookups match the last row and
            forward lookups the first. Rows that tie on it must be exact duplicates.
    """

    rows: DataFrame
    by: Sequence[str]
    on: str
    sequence: str


def asof_join(
    rows: DataFrame,
    *histories: AsOfTable,
    on: str,
    direction: Direction = Direction.NEAREST,
) -> DataFrame:
    """Left as-of join ``rows`` to each history, adding the columns of one matching row, or nulls.

    All inputs are unioned into one timeline per key and scanned in sorted order, which avoids a many-to-many
    join. The history of a hot key is first reduced to the first and last row of each day. If ``rows`` has
    similarly few rows per key and day, the timeline size is bounded by the number of days regardless of skew.
    For a large table, look up its distinct days and join the result back.

    Args:
        rows: The DataFrame to enrich. Its row count is preserved.
        histories: The history tables. Those whose key includes the first table's key need no extra shuffle.
        on: The date column of ``rows``.
        direction: Which history date to match.
    """
    timeline = rows
    hot_keys_per_history = [
        HotKeys.of(history.rows, history.by) for history in histories
    ]
    for history, hot_keys in zip(histories, hot_keys_per_history):
        timeline = timeline.unionByName(
            _pack_history_rows(history, hot_keys, on), allowMissingColumns=True
        )
    if histories:
        # Repartition up front; otherwise the first window's shuffle would also carry its helper columns.
        timeline = _repartition_by_key(
            timeline,
            histories[0].by,
            sum(keys.total_rows for keys in hot_keys_per_history),
        )
    same_day_is_past = direction in (Direction.NEAREST, Direction.BACKWARD)
    for history in histories:
        entry_col, value_cols = f"_{history.on}_entry", _values(history)
        has_key_and_date = reduce(
            and_, (col(name).isNotNull() for name in (*history.by, on))
        )
        is_lookup = col("_is_lookup")
        sequence = col("_sequence")
        dated_values = struct(
            col(on).alias(history.on),
            *(col(entry_col)[name].alias(name) for name in value_cols),
        )
        helper_cols = {
            "_is_lookup": col(entry_col).isNull(),
            "_sequence": col(entry_col)[history.sequence],
            "_day": when(col(entry_col).isNotNull(), col(on)),
            "_values": when(col(entry_col)[history.sequence].isNotNull(), dated_values),
        }
        same_day_order = is_lookup if same_day_is_past else is_lookup.desc()
        window = Window.partitionBy(*history.by).orderBy(on, same_day_order, sequence)
        candidate_cols = {
            f"{prefix}{name}": expr(f"{offset_fn}({name}) IGNORE NULLS").over(window)
            for prefix, offset_fn in (("_past", "lag"), ("_future", "lead"))
            for name in ("_day", "_values")
        }
        look_forward = _should_look_forward(direction, col(on))
        matched_day, matched_row = (
            when(
                has_key_and_date,
                when(look_forward, col(f"_future{name}")).otherwise(
                    col(f"_past{name}")
                ),
            )
            for name in ("_day", "_values")
        )
        # A date whose rows all have a null sequence still matches, but yields null values.
        result_cols = {history.on: matched_day} | {
            name: when(matched_row[history.on] == matched_day, matched_row[name])
            for name in value_cols
        }
        timeline = (
            timeline.withColumns(helper_cols)
            .withColumns(candidate_cols)
            .filter(is_lookup)
        )
        timeline = timeline.withColumns(result_cols).drop(
            entry_col, *helper_cols, *candidate_cols
        )
    return timeline


def filter_affected_rows(
    rows: DataFrame, history: DataFrame, new_rows: DataFrame, by: str, on: str
) -> DataFrame:
    """Return the rows whose as-of lookup on ``date`` may match one of the ``new_rows`` added to a history.

    Lookups on or before the key's last history date preceding the new rows cannot match them.
    """
    first_new_dates = create_lookup_table(
        new_rows.groupBy(by).agg(F.min(on).alias("_first"))
    )
    last_prior_date = F.max(when(col(on) < col("_first"), col(on))).alias("_since")
    cutoffs = create_lookup_table(
        history.select(by, on)
        .join(first_new_dates, by)
        .groupBy(by)
        .agg(last_prior_date)
    )
    return (
        rows.join(cutoffs, by).filter("_since IS NULL OR date > _since").drop("_since")
    )


def prune_history(
    history: DataFrame, lookups: DataFrame, by: str, on: str
) -> DataFrame:
    """Return a subset of a history that contains every row the ``lookups`` can match, in any direction.

    A lookup needs the span (date bucket) containing its ``date``, plus its key's nearest non-empty span on each
    side. Both inputs should be materialized. For the history, only one bitmask per key and task is shuffled.
    """
    if lookups.count() < MANY_LOOKUPS:
        return history
    quantiles = [span / _SPANS for span in range(1, _SPANS)]
    starts = sorted(
        set(
            history.agg(percentile_approx(unix_date(on), quantiles, 500)).first()[0]
            or [0]
        )
    )

    def with_span(rows: DataFrame, date_col: str) -> DataFrame:
        return rows.dropna(subset=[by, date_col]).withColumn(
            _SPAN, expr(_build_span_index_sql(f"unix_date({date_col})", starts))
        )

    bucketed_history = with_span(history, on)
    span_bit = expr(f"shiftleft(1L, {_SPAN})")
    span_masks = bucketed_history.groupBy(by).agg(bit_or(span_bit).alias("_held"))
    earlier_mask = col("_held").bitwiseAND(span_bit - 1)
    later_mask = col("_held").bitwiseAND(-2 * span_bit)
    candidate_spans = array(
        length(F.bin(earlier_mask)) - 1,
        _SPAN,
        bit_count(later_mask.bitwiseAND(-later_mask) - 1),
    )
    lookup_spans = with_span(lookups, "date").select(by, _SPAN).distinct()
    required_spans = write_scratch_table(
        lookup_spans.join(span_masks, by).select(
            by, explode(candidate_spans).alias(_SPAN)
        )
    )
    return prefilter_by_keys(required_spans, bucketed_history).drop(_SPAN)


def get_daily_boundary_rows(
    history: DataFrame, group_cols: Sequence[str], sequence_col: str, *value_cols: str
) -> DataFrame:
    """Return the first and last row per key and date (``group_cols``), the only rows a lookup can match."""
    columns = (sequence_col, *value_cols)
    # One aggregate per value, rather than one over a struct, keeps this a hash aggregation.
    boundary_structs = (
        struct(*(agg_fn(name, sequence_col).alias(name) for name in columns))
        for agg_fn in (min_by, max_by)
    )
    daily_boundaries = history.groupBy(*group_cols).agg(
        array_distinct(array(*boundary_structs)).alias("ends")
    )
    return daily_boundaries.select(*group_cols, inline("ends"))


def compact_skewed_history(history: AsOfTable) -> DataFrame:
    """Return a history's rows, with hot keys reduced by :func:`get_daily_boundary_rows`."""
    return _compact_hot_keys(history, HotKeys.of(history.rows, history.by))


def _compact_hot_keys(history: AsOfTable, hot_keys: HotKeys) -> DataFrame:
    group_cols = [*history.by, history.on]
    columns = [history.sequence, *_values(history)]
    return hot_keys.thin(
        history.rows,
        history.by,
        lambda rows: get_daily_boundary_rows(rows, group_cols, *columns),
    )


def _repartition_by_key(
    timeline: DataFrame, by: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key, sizing by row count. AQE sizes by compressed bytes, which puts too many rows in each sort."""
    cores = timeline.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(row_count / _TASK_ENTRIES / cores)
    return (
        timeline.repartition(waves * cores, *by)
        if waves > 1
        else timeline.repartition(*by)
    )


def _build_span_index_sql(day_expr: str, starts: Sequence[int], first: int = 0) -> str:
    """Build a binary search in SQL that counts the ascending ``starts`` on or before ``day_expr``."""
    if not starts:
        return str(first)
    mid = len(starts) // 2
    left_sql = _build_span_index_sql(day_expr, starts[:mid], first)
    right_sql = _build_span_index_sql(day_expr, starts[mid + 1 :], first + mid + 1)
    return f"if({day_expr} < {starts[mid]}, {left_sql}, {right_sql})"


def _values(history: AsOfTable) -> list[str]:
    return [
        name
        for name in history.rows.columns
        if name not in (*history.by, history.on, history.sequence)
    ]


def _pack_history_rows(history: AsOfTable, hot_keys: HotKeys, on: str) -> DataFrame:
    """Select each row's key and date, and pack the remaining columns into a struct."""
    entry = struct(history.sequence, *_values(history)).alias(f"_{history.on}_entry")
    return _compact_hot_keys(history, hot_keys).select(
        *history.by, col(history.on).alias(on), entry
    )


def _should_look_forward(direction: Direction, lookup_date: Column) -> Column:
    if direction is not Direction.NEAREST:
        return lit(direction is Direction.FORWARD)
    past_date = col("_past_day")
    future_date = col("_future_day")
    return past_date.isNull() | (
        datediff(future_date, lookup_date) < datediff(lookup_date, past_date)
    )
