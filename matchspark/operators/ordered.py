"""Row numbers, running totals and lags over sequences too large for a single task.

Spark processes each window partition in a single task. These operators range-partition the ordered
rows into slices of roughly equal size regardless of key skew, compute within each slice, and carry
only its total or its trailing rows over to the following slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from matchspark.functions.numbers import array_literal
from matchspark.sources.workspace import create_lookup_table, materialize

_SLICE, _POSITION = "_slice", "_position"

# monotonically_increasing_id stores the row index in this many lower bits and the partition ID in the upper bits.
_ROW_BITS = 33

_BLOCK_ROWS = 4096


def with_position(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based row index. ``order`` must define a total order."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    row_in_partition = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    # Collects only one count per partition to the driver.
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    return indexed_df.withColumn(
        output_col, array_literal(offsets, "long")[partition_id] + row_in_partition
    )


def ensure_sorted(checkpointed_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort checkpointed rows, skipping the shuffle if they are already range-partitioned by the first sort column."""
    leading_col = col(order[0])
    aggregates = (
        F.min(leading_col).alias("low"),
        F.max(leading_col).alias("high"),
        bool_or(leading_col.isNull()).alias("nulls"),
    )
    # Collects only one range per partition to the driver.
    ranges = sorted(
        checkpointed_df.withColumn(_SLICE, spark_partition_id())
        .groupBy(_SLICE)
        .agg(*aggregates)
        .collect()
    )
    if any(bounds.nulls for bounds in ranges) or any(
        prev.high >= curr.low for prev, curr in pairwise(ranges)
    ):
        return checkpointed_df.orderBy(*order)
    return checkpointed_df.sortWithinPartitions(*order)


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1. ``by`` must be non-null, and ``order`` must be a total order per group."""
    indexed_df = with_position(df, [*by, *order], _POSITION)
    return _numbered(indexed_df, indexed_df, by, output_col).drop(_POSITION)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>``, the cumulative sum including the current row, and ``total_<column>``.

    ``by`` and ``columns`` must be non-null, and ``order`` must be a total order within each group.
    """
    # Range boundaries are resampled on every evaluation, so materialize the slices before using them.
    sliced_df = materialize(
        df.repartitionByRange(*by, *order).withColumn(_SLICE, spark_partition_id())
    )
    group_window = Window.partitionBy(*by)
    preceding_slices = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = (
        sliced_df.groupBy(*by, _SLICE)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *by,
            _SLICE,
            *(
                coalesce(F.sum(name).over(preceding_slices), lit(0)).alias(
                    f"running_{name}"
                )
                for name in columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in columns
            ),
        )
    )
    running_window = (
        Window.partitionBy(*by, _SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
        for name in columns
    }
    return (
        sliced_df.join(create_lookup_table(slice_offsets), [*by, _SLICE])
        .withColumns(running_totals)
        .drop(_SLICE)
    )


def with_lag_columns(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    number: str | None = None,
) -> DataFrame:
    """Add ``prev_<column>`` from the group's previous row and, optionally, a 1-based row number named ``number``.

    ``by`` must be non-null, and ``order`` must be a total order within each group.
    """
    group_key = struct(*by)

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        is_same_group = lag(group_key).over(window) == group_key
        return {
            f"prev_{name}": when(is_same_group, lag(name).over(window))
            for name in columns
        }

    indexed_df = with_position(df, [*by, *order], _POSITION)
    lagged_df = _apply_blockwise_window(indexed_df, _POSITION, 1, build_lag_columns)
    return (
        lagged_df if number is None else _numbered(lagged_df, indexed_df, by, number)
    ).drop(_POSITION)


def with_rolling_means(
    df: DataFrame,
    means: Mapping[str, str],
    window_size: int,
    position_col: str = "position",
) -> DataFrame:
    """Add rolling means over the ``window_size`` rows ending at each row.

    ``means`` maps output names to source columns. ``position_col`` is the index from :func:`with_position`.
    """

    def build_mean_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: avg(source).over(window.rowsBetween(1 - window_size, 0))
            for name, source in means.items()
        }

    return _apply_blockwise_window(
        df, position_col, window_size - 1, build_mean_columns
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group.

    Spark also applies this limit before the shuffle, so no task receives every row of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def _numbered(
    df: DataFrame, indexed_df: DataFrame, by: Sequence[str], output_col: str
) -> DataFrame:
    group_offsets = create_lookup_table(
        indexed_df.groupBy(*by).agg(F.min(_POSITION).alias("_start"))
    )
    return (
        df.join(group_offsets, list(by))
        .withColumn(output_col, col(_POSITION) - col("_start") + 1)
        .drop("_start")
    )


def _apply_blockwise_window(
    df: DataFrame,
    position_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that read at most ``lookback`` preceding rows. Blocks overlap by that many rows."""
    block_size = max(_BLOCK_ROWS, lookback)
    block_id = floor(col(position_col) / block_size)
    last_block_id = floor((col(position_col) + lookback) / block_size)
    return (
        df.withColumn("_block", explode(sequence(block_id, last_block_id)))
        .withColumns(build_columns(Window.partitionBy("_block").orderBy(position_col)))
        .filter(col("_block") == block_id)
        .drop("_block")
    )
