"""Salted joins for arbitrarily skewed keys, where the other side may be too large to broadcast.

The rows of a hot key are salted into buckets, and the other side's rows for that key are replicated to every bucket.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    rand,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from matchspark.sources.workspace import fits_broadcast, write_scratch_table

# Keys with more than PART_ROWS rows are salted. Keys outside the top _MAX_HOT_KEYS hold a negligible share of the rows.
PART_ROWS = 1_000_000
_MAX_HOT_KEYS = 10_000

# Approximate sample size per full bucket when estimating key counts. Sampling affects only the plan, never the result.
_SAMPLED_PER_PART = 200

_SALT, _KEY = "_salt", "_thinned_key"


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that have too many rows for a single task.

    Attributes:
        hashes: Hashes of the hot keys, grouped by their number of salt buckets.
        total_rows: Estimated row count across all keys, hot or not; 0 if they all fit in one bucket.
    """

    hashes: Mapping[int, Sequence[int]] = field(default_factory=dict)
    total_rows: int = 0

    @classmethod
    def of(cls, rows: DataFrame, *keys: Sequence[str]) -> HotKeys:
        """Detect the hot values of one key, or of several keys with the same types, in a single scan.

        Keys containing nulls are counted like any other. A streaming DataFrame cannot be profiled, so it is treated
        as having no hot keys.
        """
        if rows.isStreaming:
            return cls()
        fraction = min(1.0, _SAMPLED_PER_PART / PART_ROWS)
        key_hashes = array(*(xxhash64(*key) for key in keys))
        # Unlike sample(), a filter is pushed down to the scan, so keys are only computed for the sampled rows.
        sample_df = rows.filter(rand(seed=0) < fraction).select(
            explode(key_hashes).alias("key")
        )
        hot_keys_df = (
            sample_df.rollup("key")
            .agg((count("*") / fraction / PART_ROWS).alias("parts"))
            .filter("parts > 1")
        )
        buckets_by_hash = dict(
            hot_keys_df.orderBy(desc("parts")).limit(_MAX_HOT_KEYS + 1).collect()
        )
        total_buckets = buckets_by_hash.pop(None, 0)
        hashes = defaultdict(list)
        for key_hash, num_buckets in buckets_by_hash.items():
            hashes[2 ** math.ceil(math.log2(num_buckets))].append(key_hash)
        return cls(hashes, round(total_buckets * PART_ROWS))

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        on: Sequence[str],
        how: str,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Return the result of ``rows.join(other, on, how)``, salting hot keys. Uses a plain join if there are none.

        Args:
            rows: The side that was profiled for hot keys.
            other: The other side, which may contain duplicate keys.
            on: The join key columns.
            how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
            spread_by: Columns with high cardinality within a key. They are hashed to derive a deterministic salt,
                so a retried task sends its rows to the same partitions.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join would repeat the unmatched rows of a hot key."
            )
        if not self.hashes:
            return rows.join(other, list(on), how)
        num_buckets = self._parts(rows.select(*on).schema)
        salted_df = rows.withColumn(_SALT, pmod(F.hash(*spread_by), num_buckets))
        replicated_df = other.withColumn(
            _SALT, explode(sequence(lit(0), num_buckets - 1))
        )
        return salted_df.join(replicated_df, [*on, _SALT], how).drop(_SALT)

    def thin(
        self,
        rows: DataFrame,
        on: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``reduce_fn`` to the rows of hot keys only, so all other rows avoid its shuffle."""
        if not self.hashes:
            return rows
        is_hot = self._parts(rows.select(*on).schema) > 1
        # explode() blocks predicate pushdown, so a derived key is not recomputed for a filter that most rows pass.
        keyed_df = rows.withColumn(_KEY, explode(array(struct(*on))))
        keyed_df = keyed_df.withColumns({name: col(_KEY)[name] for name in on}).drop(
            _KEY
        )
        return keyed_df.filter(~is_hot).unionByName(reduce_fn(rows.filter(is_hot)))

    def _parts(self, key: StructType) -> Column:
        # Cast to the key schema, because equal keys only have the same hash if their types match.
        key_sql = ", ".join(
            f"try_cast(`{column.name}` AS {column.dataType.simpleString()})"
            for column in key
        )
        in_lists = {
            num_buckets: ", ".join(map(str, hashes))
            for num_buckets, hashes in self.hashes.items()
        }
        when_clauses = " ".join(
            f"WHEN xxhash64({key_sql}) IN ({hashes}) THEN {num_buckets}"
            for num_buckets, hashes in in_lists.items()
        )
        return expr(f"CASE {when_clauses} ELSE 1 END")


class SkewedTable:
    """The large side of repeated inner joins. Its hot keys are detected lazily and cached."""

    def __init__(self, rows: DataFrame):
        """Wrap ``rows``, which should be mostly distinct because duplicate rows get the same salt."""
        self._rows = rows
        self._hot_keys: dict[str, HotKeys] = {}

    def join(self, **tables: DataFrame) -> DataFrame:
        """Join materialized tables, using each keyword as that table's join key. Duplicate keys are allowed.

        Uses a broadcast join if a table's measured size allows it, and a salted join otherwise.
        """
        can_broadcast = {key: fits_broadcast(table) for key, table in tables.items()}
        rows = self._rows if all(can_broadcast.values()) else self._stored
        for key, table in tables.items():
            rows = (
                rows.join(broadcast(table), key)
                if can_broadcast[key]
                else self._salted_join(rows, table, key)
            )
        return rows

    @cached_property
    def _stored(self) -> DataFrame:
        return write_scratch_table(self._rows)

    def _salted_join(self, rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
        if key not in self._hot_keys:
            self._hot_keys[key] = HotKeys.of(self._stored, [key])
        return self._hot_keys[key].join(
            rows, other, [key], "inner", spread_by=self._rows.columns
        )
