"""Versioned Parquet tables with atomic multi-table commits.

Each table consists of a snapshot and subsequent change sets, each stored in an immutable folder. A numbered manifest
lists the folders of all tables. A commit writes its data first and its manifest last, so readers never see a partial
commit, and an interrupted job leaves only orphaned folders.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from matchspark.errors import InputError
from matchspark.functions.text import column_named
from matchspark.session import run_concurrently
from matchspark.sources import files
from matchspark.sources.id_set import IdSet
from matchspark.sources.key_index import KeyIndex
from matchspark.sources.workspace import BROADCAST_LIMIT_BYTES, create_lookup_table

_MANIFESTS = "_manifests"
_VERSION, _DELETED = "_version", "_deleted"

# Changes too large to broadcast force a shuffle on every read. Compact them above this fraction of the snapshot size.
_LARGE_SHARE = 1 / 8

# Changes up to this size are not worth measuring, since Spark broadcasts their keys automatically.
_SMALL_CHANGE_BYTES = 256 * 1024


class NewTable(NamedTuple):
    """The initial data and layout of a table.

    Attributes:
        rows: The initial rows, which permanently define the table's schema.
        key: The primary key columns (unique and non-null) used for upserts and deletes.
        index: The column to index for lookups. Must be part of the key if the table receives changes.
        condense: For an indexed table, a function that reduces each index key's rows; see :meth:`KeyIndex.write_condensed`.
    """

    rows: DataFrame
    key: Sequence[str] = ()
    index: str | None = None
    condense: Callable[[DataFrame], DataFrame] | None = None


class Change(NamedTuple):
    """Rows to upsert, which are cast to the table's schema, and the keys of other rows to delete."""

    rows: DataFrame
    deleted_keys: DataFrame | None = None


@dataclass(frozen=True)
class _ManifestEntry:
    """Manifest metadata for one table. Its ``retired`` folders are retained for in-flight readers."""

    schema: dict
    key: Sequence[str]
    snapshot: str
    index: dict | None
    folded_at: int
    changes: Sequence[str] = ()
    retired: Sequence[str] = ()

    @property
    def parts(self) -> list[str]:
        return [self.snapshot, *self.changes]

    @property
    def change_schema(self) -> StructType:
        return (
            StructType.fromJson(self.schema)
            .add(_DELETED, "boolean")
            .add(_VERSION, "long")
        )


@dataclass(frozen=True)
class Version:
    """The state of all tables as of one commit. Before the first commit, ``number`` is -1 and there are no tables."""

    spark: SparkSession
    path: str
    number: int = -1
    tables: Mapping[str, _ManifestEntry] = field(default_factory=dict)
    settings: Mapping[str, Any] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a full table, raising ``InputError`` if it does not exist."""
        entry = self._entry(name)
        reader = self.spark.read.schema(StructType.fromJson(entry.schema)).option(
            "recursiveFileLookup", True
        )
        snapshot_df = reader.parquet(f"{self.path}/{entry.snapshot}")
        changes = self.changes(name)
        change_sizes = (
            files.size_in_bytes(self.spark, f"{self.path}/{folder}")
            for folder in entry.changes
        )
        if len(entry.key) == 1 and sum(change_sizes) > _SMALL_CHANGE_BYTES:
            return _get_upserts(changes).unionByName(
                IdSet(changes, *entry.key).remove(snapshot_df)
            )
        return _merge_changes(snapshot_df, changes, entry.key)

    def rows_of(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Look up the rows of an indexed table matching ``keys_df``. Small lookups scan little data and avoid a shuffle."""
        entry = self._entry(name)
        index = KeyIndex(**entry.index)
        keys_df = keys_df.select(index.column).distinct()
        if index.is_tiny:
            return self.read(name).join(keys_df, index.column, "left_semi")
        keys_df = create_lookup_table(keys_df)
        candidates_df = index.rows_near(
            keys_df, f"{self.path}/{entry.snapshot}", StructType.fromJson(entry.schema)
        )
        return _merge_changes(candidates_df, self.changes(name), entry.key).join(
            keys_df, index.column, "left_semi"
        )

    def changes(self, name: str) -> DataFrame | None:
        """Return the latest change per key since the snapshot, or None if there are no change sets."""
        entry = self._entry(name)
        if not entry.changes:
            return None
        paths = (f"{self.path}/{folder}" for folder in entry.changes)
        changes = self.spark.read.schema(entry.change_schema).parquet(*paths)
        row_num = row_number().over(
            Window.partitionBy(*entry.key).orderBy(desc(_VERSION))
        )
        return (
            changes.withColumn("_age", row_num).filter("_age = 1").drop("_age")
            if len(entry.changes) > 1
            else changes
        )

    def folders(self) -> set[str]:
        """Return the folders referenced by this version or retained for readers of recent versions."""
        return {
            name
            for entry in self.tables.values()
            for name in (*entry.parts, *entry.retired)
        }

    def _entry(self, name: str) -> _ManifestEntry:
        if name not in self.tables:
            raise InputError(f"No stored table {name} at {self.path}.")
        return self.tables[name]


class TableSet:
    """Versioned tables under one path. A version stays readable until one of its tables has been compacted twice.

    Intended for a single writer at a time. If two writers start from the same version, the later commit is rejected.
    """

    def __init__(self, spark: SparkSession, path: str, max_change_sets: int = 16):
        self._spark = spark
        self._path = path
        self._max_change_sets = max_change_sets
        self._own_folders: set[str] = set()
        self._own_manifests: deque[str] = deque()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._manifests())

    def current(self) -> Version:
        """Return the latest version."""
        manifests = self._manifests()
        if not manifests:
            return Version(self._spark, self._path)
        manifest = json.loads(
            files.read_bytes(self._spark, f"{self._path}/{_MANIFESTS}/{manifests[-1]}")
        )
        tables = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.pop("tables").items()
        }
        return Version(self._spark, self._path, tables=tables, **manifest)

    def commit(
        self,
        base: Version,
        tables: Mapping[str, NewTable | Change],
        number: int | None = None,
        settings: Mapping[str, Any] | None = None,
    ) -> Version:
        """Commit changes computed from ``base`` as version ``number``, which defaults to the next in sequence.

        Raises:
            InputError: If another writer has committed since ``base``.
        """
        number = base.number + 1 if number is None else number
        staged = replace(
            base, number=number, settings={**base.settings, **(settings or {})}
        )
        new_entries = run_concurrently(
            *(partial(self._written, staged, *table) for table in tables.items())
        )
        version = replace(
            staged, tables={**base.tables, **dict(zip(tables, new_entries))}
        )
        entries = {name: asdict(entry) for name, entry in version.tables.items()}
        manifest = json.dumps(
            {"number": number, "settings": version.settings, "tables": entries}
        )
        path = f"{self._path}/{_MANIFESTS}/{number:012d}.json"
        if self.current().number != base.number or not files.publish(
            self._spark, path, manifest.encode()
        ):
            raise InputError(
                f"Another job has changed {self._path} meanwhile. Run this one again."
            )
        self._own_manifests.append(path)
        self._remove_own_leftovers(version)
        return version

    def superseded_paths(self) -> list[str]:
        """List the folders that readers no longer need, including orphans from interrupted jobs.

        A run deletes only what it wrote, so folders from earlier runs must be removed by an external retention job.
        """
        version = self.current()
        unused = sorted(
            set(files.list_names(self._spark, self._path)) - version.folders()
        )
        return [
            f"{self._path}/{name}"
            for name in unused
            if name[:12].isdigit() and int(name[:12]) <= version.number
        ]

    def _manifests(self) -> list[str]:
        if not files.is_folder(self._spark, self._path):
            return []
        return [
            name
            for name in files.list_names(self._spark, f"{self._path}/{_MANIFESTS}")
            if name.endswith(".json")
        ]

    def _written(
        self, staged: Version, name: str, table: NewTable | Change
    ) -> _ManifestEntry:
        if isinstance(table, NewTable):
            folder = self._new_folder(staged, name, "snapshot")
            path, index = f"{self._path}/{folder}", None
            if table.condense:
                index = asdict(
                    KeyIndex.write_condensed(
                        table.rows, table.index, path, table.condense
                    )
                )
            elif table.index:
                index = asdict(KeyIndex.write(table.rows, table.index, path))
            else:
                table.rows.write.parquet(path, compression="zstd")
            replaced = staged.tables[name].parts if name in staged.tables else ()
            return _ManifestEntry(
                table.rows.schema.jsonValue(),
                list(table.key),
                folder,
                index,
                staged.number,
                retired=replaced,
            )
        entry = staged.tables[name]
        changes = table.rows.withColumn(_DELETED, lit(False))
        if table.deleted_keys is not None:
            tombstones_df = table.deleted_keys.select(
                *entry.key, lit(True).alias(_DELETED)
            )
            changes = changes.unionByName(tombstones_df, allowMissingColumns=True)
        cast_cols = (
            column_named(column.name).cast(column.dataType)
            for column in entry.change_schema.toNullable()
        )
        folder = self._write_changes(
            staged,
            name,
            changes.withColumn(_VERSION, lit(staged.number)).select(*cast_cols),
        )
        return self._folded(
            replace(
                staged, tables={name: replace(entry, changes=[*entry.changes, folder])}
            ),
            name,
        )

    def _folded(self, staged: Version, name: str) -> _ManifestEntry:
        """Compact change sets as needed. Rewrite the snapshot if they are large or rereading them has cost as much."""
        entry = staged.tables[name]
        snapshot_size, *change_sizes = (
            files.size_in_bytes(self._spark, f"{self._path}/{part}")
            for part in entry.parts
        )
        too_many = len(change_sizes) >= self._max_change_sets
        too_large = sum(change_sizes) > max(
            BROADCAST_LIMIT_BYTES, _LARGE_SHARE * snapshot_size
        )
        if (
            too_large
            or too_many
            and (staged.number - entry.folded_at) * sum(change_sizes) >= snapshot_size
        ):
            compacted = NewTable(
                staged.read(name), entry.key, entry.index and entry.index["column"]
            )
            return self._written(staged, name, compacted)
        if too_many:
            return replace(
                entry,
                changes=[self._write_changes(staged, name, staged.changes(name))],
                retired=entry.parts,
            )
        return entry

    def _write_changes(self, staged: Version, name: str, changes: DataFrame) -> str:
        folder = self._new_folder(staged, name, "changes")
        changes.write.parquet(f"{self._path}/{folder}", compression="zstd")
        return folder

    def _new_folder(self, staged: Version, name: str, kind: str) -> str:
        folder = f"{staged.number:012d}-{name}-{kind}-{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def _remove_own_leftovers(self, version: Version) -> None:
        while len(self._own_manifests) > self._max_change_sets:
            files.delete_temp_path(self._spark, self._own_manifests.popleft())
        for folder in self._own_folders - version.folders():
            files.delete_temp_path(self._spark, f"{self._path}/{folder}")
        self._own_folders &= version.folders()


def _merge_changes(
    snapshot_df: DataFrame, changes: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    if changes is None:
        return snapshot_df
    return _get_upserts(changes).unionByName(
        snapshot_df.join(changes, list(key), "left_anti")
    )


def _get_upserts(changes: DataFrame) -> DataFrame:
    return changes.filter(~col(_DELETED)).drop(_DELETED, _VERSION)
