"""Helpers for splitting Arrow batches so that task memory usage is independent of session settings."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_ROWS_PER_CONVERSION = 64
_OUTPUT_BYTES, _OUTPUT_ROWS = 2**22, 2**10


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``max_bytes`` of ``text`` each. A single oversized text is never split."""
    for batch in batches:
        yield from split_by_weight(
            batch,
            pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(),
            max_bytes,
        )
    _release_unused_memory()


def split_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, max_weight: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices that exceed ``max_weight`` by at most the weight of their last row."""
    return (
        chunk
        for _, chunk in _split_by_label(
            batch, (np.cumsum(weights, dtype=np.int64) - weights) // max_weight
        )
    )


def group_by_sorted_column(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each distinct value of a sorted numeric column with an iterator over its batch slices."""
    keyed_chunks = (
        keyed_chunk
        for batch in batches
        for keyed_chunk in _split_by_label(batch, batch[column].to_numpy())
    )
    for value, group in groupby(keyed_chunks, key=lambda keyed_chunk: keyed_chunk[0]):
        yield value, (chunk for _, chunk in group)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting a few at a time to bound memory usage."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CONVERSION):
            yield from batch.slice(start, _ROWS_PER_CONVERSION).to_pylist()


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Map each row to zero or more output rows. Missing columns are null and keys not in ``schema`` are ignored."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in (
            output_row
            for input_row in iter_rows(batches)
            for output_row in func(input_row)
        ):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row.values() if isinstance(value, str | bytes)
            )
            if buffer_size >= _OUTPUT_BYTES or len(buffer) == _OUTPUT_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle workers alive, and their allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _split_by_label(
    batch: pa.RecordBatch, sorted_labels: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    labels, starts = np.unique(sorted_labels, return_index=True)
    for label, (start, end) in zip(
        labels.tolist(), pairwise([*starts.tolist(), len(batch)])
    ):
        yield label, batch.slice(start, end - start)
