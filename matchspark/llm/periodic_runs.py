"""Detect periodic runs of words in a text and collapse each to a single copy of its period.

The search uses a dictionary of basic factors (Karp, Miller and Rosenberg, 1972): for every power of two, each
factor (word sequence) of that length gets an id derived from the ids of its two halves. The occurrences of a factor
within twice its length form an arithmetic progression whose step is the smallest period of the words they cover.
The distance from a factor to its next occurrence is therefore a candidate period, and adjacent candidates with the
same period are merged into a maximal run. Longer factors would detect the same run again, so a run is reported only
by the shortest factors that span its period.

A factor that occurs only once in its text cannot be part of a longer repeat and is pruned, so ordinary prose
finishes after a few levels. Only one level is held in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, get, transform
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from matchspark.errors import InputError
from matchspark.llm.batches import limit_batch_bytes
from matchspark.llm.words import RaggedArray, TokenizedTexts

_RUN_FIELDS = ("start", "length", "period")

# This many copies of the period guarantee that a run contains two occurrences of a basic factor spanning the period.
_MIN_RUN_COPIES = 3


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_copies`` copies of its smallest period."""

    min_words: int = 6
    min_copies: int = 4

    def __post_init__(self) -> None:
        if self.min_copies < _MIN_RUN_COPIES:
            raise InputError(
                f"A run needs at least {_MIN_RUN_COPIES} copies of its period, not {self.min_copies}."
            )


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Find all maximal periodic runs of words in each ``text`` and truncate each run to its first period.

    Words are split on ASCII whitespace and compared exactly. Runs may overlap and nest. Rows are processed
    independently with no shuffle, so null and duplicate ids pass through, and empty input gives empty output. A
    null or blank text has no runs and becomes an empty string. Texts are searched in full regardless of length, using
    memory linear in that length. Other columns are ignored.

    Returns:
        ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, ordered by start and then
        period) and ``text``, the remaining words joined by single spaces.
    """

    def collapse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, 2**20):
            words = TokenizedTexts.of(batch["text"])
            runs = _find_runs(words, rule)
            columns = [
                batch["doc_id"],
                words.codes.sizes,
                _group_runs_by_text(runs, words.codes),
                _build_collapsed_texts(runs, words),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "runs", "text"])

    run_type = StructType([StructField(name, LongType()) for name in _RUN_FIELDS])
    schema = (
        docs.select("doc_id")
        .schema.add("n_words", "long")
        .add("runs", ArrayType(run_type))
        .add("text", "string")
    )
    return docs.select("doc_id", "text").mapInArrow(collapse_batches, schema)


def longest_run(runs: Column | str) -> Column:
    """Return the run with the most words, taking the first on ties, or null if there are no runs."""
    lengths = transform(runs, lambda run: run.length)
    return get(runs, (array_position(lengths, array_max(lengths)) - 1).cast("int"))


def _find_runs(words: TokenizedTexts, rule: RunRule) -> np.ndarray:
    """Return the runs as three rows (batch-wide start offsets, lengths and periods), sorted by start and period."""
    runs_by_level = [np.empty((len(_RUN_FIELDS), 0), np.int64)]
    for width, positions, distances in _iter_basic_factors(words):
        is_candidate = (distances <= width) & (2 * distances > width)
        runs_by_level.append(
            _merge_candidate_runs(
                positions[is_candidate], distances[is_candidate], width
            )
        )
    starts, lengths, periods = runs = np.concatenate(runs_by_level, axis=1)
    valid_indices = np.flatnonzero(
        lengths >= np.maximum(rule.min_words, rule.min_copies * periods)
    )
    return runs[
        :, valid_indices[np.lexsort((periods[valid_indices], starts[valid_indices]))]
    ]


def _iter_basic_factors(
    words: TokenizedTexts,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width, the sorted positions of factors that may recur, and each one's distance to its next occurrence (or 0)."""
    codes = words.codes
    text_indices = words.codes.owners
    text_ends = codes.offsets[text_indices + 1]
    num_words = len(text_indices)
    width = 1
    positions = np.arange(num_words)
    factor_keys = text_indices * len(words.vocabulary) + codes.values
    while len(positions):
        order = np.argsort(factor_keys, kind="stable")
        sorted_positions = positions[order]
        is_boundary = np.diff(factor_keys[order], prepend=-1, append=-1) != 0
        distances = np.empty_like(positions)
        distances[order] = np.where(
            is_boundary[1:], 0, np.diff(sorted_positions, append=0)
        )
        yield width, positions, distances
        factor_ids = np.zeros(num_words, np.int64)
        factor_ids[sorted_positions] = np.where(
            is_boundary[:-1] & is_boundary[1:], 0, np.cumsum(is_boundary[:-1])
        )
        positions = positions[positions + 2 * width <= text_ends[positions]]
        positions = positions[
            (factor_ids[positions] > 0) & (factor_ids[positions + width] > 0)
        ]
        width, factor_keys = (
            2 * width,
            factor_ids[positions] * (num_words + 1) + factor_ids[positions + width],
        )


def _merge_candidate_runs(
    positions: np.ndarray, periods: np.ndarray, width: int
) -> np.ndarray:
    """Merge adjacent candidates with the same period. Each candidate covers a factor and its next occurrence."""
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(positions) != 1) | (np.diff(periods) != 0)
    starts = positions[is_boundary[:-1]]
    last_positions = positions[is_boundary[1:]]
    periods = periods[is_boundary[:-1]]
    return np.stack([starts, last_positions + periods + width - starts, periods])


def _group_runs_by_text(runs: np.ndarray, codes: RaggedArray) -> pa.Array:
    starts, lengths, periods = runs
    starts_by_text = RaggedArray(starts, np.searchsorted(starts, codes.offsets))
    run_structs = pa.StructArray.from_arrays(
        [starts - codes.offsets[starts_by_text.owners], lengths, periods], _RUN_FIELDS
    )
    return pa.ListArray.from_arrays(
        starts_by_text.offsets.astype(np.int32), run_structs
    )


def _build_collapsed_texts(runs: np.ndarray, words: TokenizedTexts) -> pa.Array:
    (starts, lengths, periods), codes = runs, words.codes
    num_boundaries = len(codes.values) + 1
    coverage = np.cumsum(
        np.bincount(starts + periods, minlength=num_boundaries)
        - np.bincount(starts + lengths, minlength=num_boundaries)
    )
    keep_mask = coverage[:-1] == 0
    retained_codes = RaggedArray.of_sizes(
        codes.values[keep_mask], codes.sums(keep_mask)
    )
    word_lists = pa.ListArray.from_arrays(
        retained_codes.offsets.astype(np.int32),
        words.vocabulary.take(retained_codes.values),
    )
    return pc.binary_join(word_lists, " ")
