"""A Parquet layout for point lookups that read only a few pages per key, regardless of table size.

Rows are sorted by key hash and partitioned into directories by equal hash ranges, so each key is contiguous within one
partition. Spark prunes the other partitions, and Parquet's row-group statistics and page indexes skip the other pages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from matchspark.functions.text import column_named
from matchspark.sources.workspace import write_scratch_table, temporary_tables

PAGE_ROWS, FOLDER_ROWS = 512, 4_000_000

# Maximum keys for point lookups. With more, or enough to hit an eighth of all pages, only partition pruning is used.
MAX_SOUGHT_KEYS = 8192

# Cap the partition count because Spark has to list the directories. Beyond this, partitions grow instead.
_MAX_FOLDERS = 2**16

# Keeps each scan's predicate small enough for code generation.
_KEYS_PER_SCAN = 128

_TINY_PAGES = 16

# Aggregating needs more memory than sorting, so each partition's hash range is split into tasks of about this size.
_PART_ROWS, _PART = 500_000, "_key_part"

_HASH = "_key_hash"
_FOLDER = "key_folder"
_HASH_BITS = 46


@dataclass(frozen=True)
class KeyIndex:
    """Layout metadata for an indexed table: key ``column``, row count (``rows``) and partition count (``folders``)."""

    column: str
    rows: int
    folders: int

    @classmethod
    def write(cls, rows: DataFrame, column: str, path: str) -> KeyIndex:
        """Write the rows to a new directory, salting hot keys across several tasks and files."""
        with temporary_tables(rows.sparkSession):
            staged_df = write_scratch_table(rows)
            index = cls._sized(column, staged_df.count())
            salt = xxhash64(*map(column_named, rows.columns))
            partitioned_df = staged_df.withColumns(index._places()).repartitionByRange(
                index.folders, _HASH, salt
            )
            _write_pages(partitioned_df.sortWithinPartitions(_FOLDER, _HASH), path)
        return index

    @classmethod
    def write_condensed(
        cls,
        rows: DataFrame,
        column: str,
        path: str,
        condense: Callable[[DataFrame], DataFrame],
    ) -> KeyIndex:
        """Aggregate the rows with ``condense`` and write the result, using a single shuffle. Assumes no hot keys.

        ``condense`` receives the rows with an extra partition id column derived from the key and should also group by it.
        """
        index = cls._sized(column, rows.count())
        num_partitions = index.folders * max(
            math.ceil(index.rows / index.folders / _PART_ROWS), 2
        )
        partition_id = (
            replace(index, folders=min(num_partitions, _MAX_FOLDERS))
            ._places()[_FOLDER]
            .cast("int")
        )
        partitioned_df = rows.withColumn(_PART, partition_id).repartitionById(
            min(num_partitions, _MAX_FOLDERS), _PART
        )
        aggregated_df = (
            condense(partitioned_df).drop(_PART).withColumns(index._places())
        )
        _write_pages(
            aggregated_df.sortWithinPartitions(
                _FOLDER, _HASH, *map(column_named, rows.columns)
            ),
            path,
        )
        return replace(
            index, rows=rows.sparkSession.read.schema(rows.schema).parquet(path).count()
        )

    @classmethod
    def _sized(cls, column: str, rows: int) -> KeyIndex:
        return cls(column, rows, min(math.ceil(rows / FOLDER_ROWS) or 1, _MAX_FOLDERS))

    @property
    def is_tiny(self) -> bool:
        """Whether a full scan is cheaper than an index lookup."""
        return self.folders == 1 and self.rows <= _TINY_PAGES * PAGE_ROWS

    def rows_near(self, keys_df: DataFrame, path: str, schema: StructType) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``, which must be distinct and materialized."""
        storage_schema = (
            StructType(list(schema)).add(_HASH, "long").add(_FOLDER, "long")
        )
        table_df, hashed_keys_df = keys_df.sparkSession.read.schema(
            storage_schema
        ).parquet(path), keys_df.withColumns(self._places())
        max_keys = min(MAX_SOUGHT_KEYS, self.rows // (8 * PAGE_ROWS))
        lookup_keys = sorted(
            hashed_keys_df.select(_HASH, _FOLDER).coalesce(1).take(max_keys + 1)
        )
        if 0 < len(lookup_keys) <= max_keys:
            chunks = (
                zip(*lookup_keys[start : start + _KEYS_PER_SCAN])
                for start in range(0, len(lookup_keys), _KEYS_PER_SCAN)
            )
            scans = (
                table_df.filter(
                    f"{_build_partition_filter(folders)} AND {_build_hash_filter(hashes)}"
                )
                for hashes, folders in chunks
            )
            return reduce(
                DataFrame.union, (scan.drop(_HASH, _FOLDER) for scan in scans)
            )
        if self.folders > 1 or not lookup_keys:
            table_df = table_df.filter(
                _build_partition_filter(
                    [
                        folder
                        for (folder,) in hashed_keys_df.select(_FOLDER)
                        .distinct()
                        .collect()
                    ]
                )
            )
        return table_df.drop(_HASH, _FOLDER)

    def _places(self) -> dict[str, Column]:
        key_hash = shiftrightunsigned(xxhash64(self.column), 64 - _HASH_BITS)
        return {
            _HASH: key_hash,
            _FOLDER: shiftright(key_hash * self.folders, _HASH_BITS),
        }


def _write_pages(sorted_df: DataFrame, path: str) -> None:
    writer = sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
    writer.parquet(path, partitionBy=_FOLDER, compression="zstd")


def _build_partition_filter(folders: Sequence[int]) -> str:
    return f"{_FOLDER} IN ({', '.join(map(str, {-1, *folders}))})"


def _build_hash_filter(hashes: Sequence[int]) -> str:
    """Build a balanced OR tree of equality predicates. For an IN list, Parquet would check only the min and max."""
    mid = len(hashes) // 2
    return (
        f"({_build_hash_filter(hashes[:mid])} OR {_build_hash_filter(hashes[mid:])})"
        if mid
        else f"{_HASH} = {hashes[0]}L"
    )
