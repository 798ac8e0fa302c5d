"""Distributed training data, stored as blocks of binned features, and histogram aggregation over it.

A block holds thousands of training rows: one byte per feature, plus their targets and raw scores.
Each pass computes gradient histograms per task and merges them with a tree aggregation, so the size of the
collected result is independent of the row count. Tasks are stateless; a lost block is recomputed from
the last checkpoint by reapplying the later trees.

Blocks are cached as an RDD, whose bytes reach Python without conversion. A cached DataFrame would be
decoded into rows and re-encoded as Arrow in each of a fit's hundreds of passes.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, islice, pairwise
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from matchspark.models.losses import Loss
from matchspark.models.trees import (
    TOTAL_BINS,
    GRADIENT,
    HESSIAN,
    ROWS,
    Tree,
    add_trees,
    to_bins,
)
from matchspark.sources.workspace import shared_folder

_PIECE_SCHEMA = "rows long, bins binary, targets binary"

_BLOCK_ROWS = 2**16
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 25_000, 4_000_000

# Rows are binned in their source partition, then shuffled in pieces. This many pieces make up one block.
_PIECES_PER_BLOCK = 32

# Maximum number of partial sums merged by one task or by the final collect.
_FAN_IN = 32

# Cached scores lag by at most this many stages, which each pass applies on the fly.
_STAGES_PER_REFRESH = 5

# Bounds the lineage: recomputing a lost block replays fewer refreshes than this.
_REFRESHES_PER_CHECKPOINT = 8

# Derivatives are quantized to multiples of this value so their sums are exact. The same rows then produce
# the same trees regardless of partitioning.
_RESOLUTION = 2.0**-18

# Offset added to each hessian when a block's hessians total less than it, so the sums also encode row counts.
# The offsets of a full block still fit in a double's 53-bit significand at this resolution.
_ROW_MARK = 2.0**52 * _RESOLUTION / _BLOCK_ROWS

# Python's garbage collector scans this many objects in a few milliseconds.
_FEW_OBJECTS = 10_000

# Upper bound on the memory used by one block's temporary arrays.
_WORKING_BYTES = 2**24


class _Block(NamedTuple):
    bins: np.ndarray
    targets: np.ndarray
    scores: np.ndarray


class BinnedRows:
    """The cached training rows for one fit. Use as a context manager to unpersist them on exit."""

    def __init__(
        self,
        rows: DataFrame,
        row_count: int,
        edges: Sequence[Sequence[float]],
        base_scores: Sequence[float],
    ):
        """Bin ``row_count`` rows of doubles: one feature column per entry of ``edges``, followed by the targets."""
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            min(num_cores, math.ceil(row_count / _MIN_TASK_ROWS)),
            math.ceil(row_count / _MAX_TASK_ROWS),
        )
        # Every pass waits for its last wave of tasks, so round up to keep all cores busy in that wave too.
        self._tasks = (
            num_tasks
            if num_tasks <= num_cores
            else num_cores * math.ceil(num_tasks / num_cores)
        )
        self._features = len(edges)
        self._unapplied: list[Sequence[Tree]] = []
        self._refreshes = 0
        rows_per_piece = math.ceil(
            min(_BLOCK_ROWS, row_count / self._tasks) / _PIECES_PER_BLOCK
        )

        def bin_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _rebatch(batches, rows_per_piece):
                columns = [column.to_numpy() for column in table.columns]
                bins = to_bins(columns, edges).tobytes()
                targets = np.float32(columns[len(edges) :]).tobytes()
                yield pa.RecordBatch.from_pydict(
                    {"rows": [len(table)], "bins": [bins], "targets": [targets]}
                )

        shared_folder(rows.sparkSession)
        pieces = rows.mapInArrow(bin_rows, _PIECE_SCHEMA).repartition(self._tasks).rdd
        self._blocks = _persist_blocks(
            pieces.mapPartitions(lambda part: _assemble_blocks(iter(part), base_scores))
        )
        self._blocks.checkpoint()

    def __enter__(self) -> BinnedRows:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def add_stage(self, stage: Sequence[Tree]) -> None:
        """Queue a completed boosting stage (one tree per output) to be added to the scores."""
        self._unapplied.append(stage)

    def histograms(
        self, loss: Loss, trees: Sequence[Tree], parents: np.ndarray | None
    ) -> np.ndarray:
        """Compute histograms by output, leaf, statistic, feature and bin for the trees being grown, in one pass.

        ``parents`` holds the histograms of the previous level, if any. Only the smaller of two siblings is
        aggregated; the other is derived by subtracting it from their parent.
        """
        if parents is None:
            return self._sum_leaves(loss, trees, np.zeros((len(trees), 1), np.intp))
        smaller_leaves = np.array(
            [
                tree.smaller_leaves(parent_hists)
                for tree, parent_hists in zip(trees, parents)
            ]
        )
        smaller_hists = self._sum_leaves(loss, trees, smaller_leaves)
        outputs = np.arange(len(trees))[:, None]
        child_hists = np.repeat(parents - smaller_hists, 2, axis=1)
        child_hists[outputs, smaller_leaves] = smaller_hists
        return child_hists

    def _sum_leaves(
        self, loss: Loss, trees: Sequence[Tree], leaves: np.ndarray
    ) -> np.ndarray:
        stale_blocks = self._refresh_scores()
        unapplied = list(self._unapplied)

        def aggregate_partition(blocks: Iterable[_Block]) -> Iterator[np.ndarray]:
            _freeze_gc()
            _raise_malloc_trim_threshold()
            yield sum(
                _block_histograms(block, loss, trees, leaves, unapplied)
                for block in blocks
            )

        total = self._total(self._blocks.mapPartitions(aggregate_partition))
        if stale_blocks is not None:
            stale_blocks.unpersist()
        return total.reshape(*leaves.shape, -1, self._features, TOTAL_BINS)

    def _refresh_scores(self) -> RDD | None:
        """Re-cache the blocks with current scores if enough stages are pending, and return the replaced RDD."""
        if len(self._unapplied) < _STAGES_PER_REFRESH:
            return None
        stale_blocks = self._blocks
        stages = self._unapplied
        self._blocks, self._unapplied = (
            _persist_blocks(
                stale_blocks.map(lambda block: _apply_stages(block, stages))
            ),
            [],
        )
        self._refreshes += 1
        if self._refreshes % _REFRESHES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()
        return stale_blocks

    def _total(self, partial_sums: RDD) -> np.ndarray:
        num_partitions = self._tasks
        while num_partitions > _FAN_IN:
            num_partitions = math.ceil(num_partitions / _FAN_IN)
            partial_sums = _reduce_partial_sums(num_partitions, partial_sums)
        return sum(partial_sums.collect())


def _persist_blocks(blocks: RDD) -> RDD:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _freeze_gc() -> None:
    """Exclude a worker's loaded libraries from the garbage collection that runs after each task.

    Scanning them takes longer than a small pass. Frozen objects are still freed by reference counting.
    """
    if len(gc.get_objects()) > _FEW_OBJECTS:
        gc.freeze()


def _raise_malloc_trim_threshold() -> None:
    """Raise malloc's trim threshold so each block reuses the previous block's memory and avoids page faults.

    glibc retains up to twice as much free memory as the largest allocation it has returned to the OS.
    """
    np.empty(_WORKING_BYTES, np.uint8)


def _reduce_partial_sums(num_partitions: int, partial_sums: RDD) -> RDD:
    keyed = partial_sums.mapPartitionsWithIndex(
        lambda index, part: ((index % num_partitions, array) for array in part)
    )
    return keyed.reduceByKey(add, num_partitions, partitionFunc=int).values()


def _block_histograms(
    block: _Block,
    loss: Loss,
    trees: Sequence[Tree],
    leaves: np.ndarray,
    unapplied: Sequence[Sequence[Tree]] = (),
) -> np.ndarray:
    """Compute histograms by output, selected leaf, statistic, feature and bin, scoring only rows in those leaves."""
    histograms = np.zeros((*leaves.shape, ROWS + 1, len(block.bins), TOTAL_BINS))
    leaf_slices = [slice(None)] * leaves.size
    if any(tree.splits for tree in trees):
        leaf_ids = [tree.leaves(block.bins) for tree in trees]
        rows_by_leaf = [
            np.flatnonzero(leaf_ids[output] == leaf)
            for (output, _), leaf in np.ndenumerate(leaves)
        ]
        leaf_slices = [
            slice(*bounds)
            for bounds in pairwise(accumulate(map(len, rows_by_leaf), initial=0))
        ]
        row_indices = np.concatenate(rows_by_leaf)
        block = _Block(
            *(values.take(row_indices, axis=-1, mode="clip") for values in block)
        )
    bins, targets, scores = _apply_stages(block, unapplied)
    gradients, hessians = loss.derivatives(scores, targets)
    for (output, leaf), span in zip(np.ndindex(leaves.shape), leaf_slices):
        _sum_by_bin(
            bins[:, span],
            gradients[output, span],
            hessians[output, span],
            histograms[output, leaf],
        )
    return histograms


def _sum_by_bin(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, histogram: np.ndarray
) -> None:
    """Fill ``histogram`` in place, by statistic, feature and bin, from the rows of one leaf."""
    # Scaling by a power of two is exact, so single precision rounds to the same values as double.
    gradients, hessians = (
        np.rint(values * (1 / _RESOLUTION)) * _RESOLUTION
        for values in (gradients, hessians)
    )
    can_pack_counts = hessians.sum(dtype=np.float64) < _ROW_MARK
    # Pack each row's statistics into one complex number, so a feature needs one scan instead of three.
    packed_stats = gradients.astype(np.complex128)
    totals = np.zeros((len(bins), TOTAL_BINS), np.complex128)
    np.add(
        hessians, np.float64(_ROW_MARK if can_pack_counts else 0), out=packed_stats.imag
    )
    for feature, feature_bins in enumerate(bins):
        bin_indices = feature_bins.astype(np.intp)
        np.add.at(totals[feature], bin_indices, packed_stats)
        if not can_pack_counts:
            histogram[ROWS, feature] = np.bincount(bin_indices, minlength=TOTAL_BINS)
    histogram[GRADIENT], histogram[HESSIAN] = totals.real, totals.imag
    if can_pack_counts:
        histogram[ROWS] = np.floor(totals.imag / _ROW_MARK)
        histogram[HESSIAN] -= histogram[ROWS] * _ROW_MARK


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup the batches into tables of ``size`` rows. The last table may be smaller."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        while len(pending) >= size:
            yield pending.slice(0, size)
            pending = pending.slice(size)
    if pending:
        yield pending


def _assemble_blocks(
    pieces: Iterator[Row], base_scores: Sequence[float]
) -> Iterator[_Block]:
    """Concatenate a partition's pieces into blocks, with scores initialized to ``base_scores``."""
    while group := list(islice(pieces, _PIECES_PER_BLOCK)):
        bins, targets = (
            np.hstack(
                [
                    np.frombuffer(piece[name], dtype).reshape(-1, piece.rows)
                    for piece in group
                ]
            )
            for name, dtype in (("bins", np.uint8), ("targets", np.float32))
        )
        yield _Block(
            bins,
            _downcast_targets(targets),
            np.repeat(np.float32(base_scores)[:, None], bins.shape[1], axis=1),
        )


def _downcast_targets(targets: np.ndarray) -> np.ndarray:
    """Downcast the targets to uint8 if that is lossless, since every pass has to read them."""
    with np.errstate(invalid="ignore"):
        downcast = targets.astype(np.uint8)
    return downcast if np.array_equal(downcast, targets) else targets


def _apply_stages(block: _Block, stages: Sequence[Sequence[Tree]]) -> _Block:
    """Return the block with the predictions of ``stages`` added to its scores."""
    return block._replace(scores=add_trees(block.scores, stages, block.bins))
