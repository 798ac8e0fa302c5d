"""A Parquet table with atomic upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchspark.sources.table_set import Change, NewTable, TableSet

_TABLE_NAME = "rows"


class KeyedTable(TableSet):
    """A :class:`TableSet` containing a single table with a unique, non-null key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_change_sets: int = 16,
    ):
        super().__init__(spark, path, max_change_sets)
        self._key = key

    def version(self) -> int:
        """Return the version number of the latest upsert, or -1 if there has been none."""
        return self.current().number

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.current().read(_TABLE_NAME)

    def upsert(
        self,
        updates_df: DataFrame,
        deleted_keys: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Atomically upsert ``updates_df`` and delete ``deleted_keys``.

        Pass ``version``, such as a streaming batch id, to make the write idempotent: a
        version that the table has already reached is skipped.
        """
        base_version = self.current()
        if version is None or version > base_version.number:
            change = (
                Change(updates_df, deleted_keys)
                if base_version.tables
                else NewTable(updates_df, self._key)
            )
            self.commit(base_version, {_TABLE_NAME: change}, version)
