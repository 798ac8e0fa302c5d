"""A keyed cache for the static side of a stream-static join, persisted across restarts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from matchspark.sources import files
from matchspark.sources.table_set import NewTable, TableSet, Version


def load_or_build_cache(
    spark: SparkSession,
    path: str,
    source_paths: Sequence[str],
    build_tables: Callable[[], Mapping[str, NewTable]],
) -> Version:
    """Return the tables that ``build_tables`` derives from ``source_paths``, cached at ``path``.

    The cache is rebuilt only if it is missing or the source files' names, sizes or modification times have changed.
    """
    store = TableSet(spark, path)
    checksums = [_listing_checksum(spark, source_path) for source_path in source_paths]
    cached_version = store.current()
    if cached_version.settings.get("sources") == checksums:
        return cached_version
    return store.commit(cached_version, build_tables(), settings={"sources": checksums})


def _listing_checksum(spark: SparkSession, path: str) -> str | None:
    if not files.exists(spark, path):
        return None
    checksum = F.sum(xxhash64("path", "length", "modificationTime").cast("decimal(38)"))
    return f"{TableSet(spark, path).current().number}:{files.list_data_files(spark, path).agg(checksum).first()[0]}"
