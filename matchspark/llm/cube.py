"""Balanced sampling by the cube method (Deville and Tillé, 2004), for strata of any size.

In the *flight* phase, inclusion probabilities take a random walk in the null space of two constraints:
the stratum's expected size and its expected row count. Each step preserves both totals and every row's
expectation, and fixes at least one probability at 0 or 1. Each stratum is processed in blocks, whose undecided
rows are merged and processed again (Chauvet, 2009) until at most two rows remain for the *landing* phase.
"""

from __future__ import annotations

from collections import deque
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, pmod

from matchspark.errors import InputError
from matchspark.llm.hashing import mix64
from matchspark.llm.joins import join_groups_skew_aware
from matchspark.sources.workspace import write_scratch_table

_NUM_CONSTRAINTS = 2

# Probabilities within this tolerance of 0 or 1 are rounded and treated as decided.
_TOLERANCE = 1e-9


def balanced_sample(df: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Round each inclusion probability (``chance``) to 0 or 1, preserving each stratum's row count and total ``size``.

    Per stratum, the error in total size is at most half the size of one of its rows, and the error in row count
    is less than two. The result is deterministic for a given set of input rows.

    Args:
        df: Input with ``stratum``, ``size``, ``chance`` and ``draw``, a hash used as the row's random seed. These
            must be non-null; other columns pass through. It is read twice, so it should be cheap to recompute.
        block_rows: Approximate number of rows per flight-phase block.
    """
    fan_in = block_rows // _NUM_CONSTRAINTS
    if fan_in < 2:
        raise InputError(
            f"A block needs at least {2 * _NUM_CONSTRAINTS} rows, not {block_rows}."
        )
    block_counts = write_scratch_table(
        df.groupBy("stratum").agg(ceil(count("*") / block_rows).alias("blocks"))
    )
    max_blocks = block_counts.agg(F.max("blocks")).first()[0] or 1
    undecided_df = join_groups_skew_aware(
        df, block_counts, ["stratum"], "blocks"
    ).withColumn("block", pmod("draw", "blocks"))
    decided_dfs = []
    while max_blocks > 1:
        flight_result = write_scratch_table(
            _run_flight_phase_by_block(undecided_df, len(decided_dfs))
        )
        decided_dfs.append(flight_result.filter(col("chance").isin(0, 1)))
        merged_block_columns = {
            "block": floor(col("block") / fan_in),
            "blocks": ceil(col("blocks") / fan_in),
        }
        undecided_df = flight_result.filter(~col("chance").isin(0, 1)).withColumns(
            merged_block_columns
        )
        max_blocks = -(-max_blocks // fan_in)
    return reduce(
        DataFrame.union,
        decided_dfs,
        _run_flight_phase_by_block(undecided_df, len(decided_dfs)),
    ).select(*df.columns)


def run_flight_phase(
    sizes: np.ndarray, probabilities: np.ndarray, uniforms: np.ndarray
) -> np.ndarray:
    """Fix all but at most two probabilities at 0 or 1, consuming at most one value of ``uniforms`` per row.

    Each step updates the two largest undecided rows and the smallest, so large rows are decided early and
    only medium-sized rows remain for the landing phase.
    """
    undecided = deque(
        row
        for row in np.argsort(-sizes, kind="stable").tolist()
        if 0 < probabilities[row] < 1
    )
    sizes, probabilities, uniforms = (
        sizes.tolist(),
        probabilities.tolist(),
        uniforms.tolist(),
    )
    while len(undecided) > _NUM_CONSTRAINTS:
        active_rows = [undecided.popleft(), undecided.popleft(), undecided.pop()]
        a, b, c = (sizes[row] for row in active_rows)
        # Moving along the cross product of the sizes and (1, 1, 1) preserves both totals.
        direction = (b - c, c - a, a - b) if a != c else (1, -1, 0)
        step_bounds = [
            (-probabilities[row] / delta, (1 - probabilities[row]) / delta)
            for row, delta in zip(active_rows, direction)
            if delta
        ]
        min_step = max(map(min, step_bounds))
        max_step = min(map(max, step_bounds))
        step = (
            max_step if uniforms.pop() < -min_step / (max_step - min_step) else min_step
        )
        for row, delta in zip(active_rows, direction):
            probability = probabilities[row] + step * delta
            probabilities[row] = (
                probability
                if _TOLERANCE < probability < 1 - _TOLERANCE
                else float(probability > 0.5)
            )
        undecided.extendleft(
            row
            for row in (active_rows[1], active_rows[0])
            if 0 < probabilities[row] < 1
        )
        undecided.extend(row for row in active_rows[2:] if 0 < probabilities[row] < 1)
    return np.array(probabilities)


def run_landing_phase(sizes: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities to minimize the total size error, breaking ties by smallest squared change."""
    undecided = np.flatnonzero((probabilities > 0) & (probabilities < 1))

    def compute_imbalance(outcome: tuple[float, ...]) -> tuple[float, float]:
        delta = outcome - probabilities[undecided]
        return abs(delta @ sizes[undecided]), delta @ delta

    rounded = probabilities.copy()
    rounded[undecided] = min(
        product((0.0, 1.0), repeat=len(undecided)), key=compute_imbalance
    )
    return rounded


def _run_flight_phase_by_block(df: DataFrame, level: int) -> DataFrame:
    def process_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [("draw", "ascending"), ("size", "ascending"), ("chance", "ascending")]
        )
        sizes = block["size"].to_numpy()
        seeds = block["draw"].to_numpy().view(np.uint64)
        uniforms = (
            mix64(
                mix64(seeds + np.uint64(level)) + np.arange(len(block), dtype=np.uint64)
            )
            / 2.0**64
        )
        probabilities = run_flight_phase(sizes, block["chance"].to_numpy(), uniforms)
        if block["blocks"][0].as_py() == 1:
            probabilities = run_landing_phase(sizes, probabilities)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probabilities)
        )

    return df.groupBy("stratum", "block").applyInArrow(process_block, df.schema)
