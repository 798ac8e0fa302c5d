"""Intermediate results, written to the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    map_entries,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from matchspark.errors import InputError
from matchspark.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maximum in-memory size of a broadcast lookup table.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Bytes that Spark's UnsafeRow uses for a fixed-width value, a variable-length value's offset and size, or a null bitmap.
_SLOT_BYTES = 8

_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder. Local sessions fall back to a temp folder deleted when Python exits."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise InputError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="matchspark-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/matchspark/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage and avoid recomputing it on each read."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame in executor memory for iterative use. Lost blocks are recovered from a checkpoint."""
    cached_df = materialize(frame).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def write_scratch_table(frame: DataFrame) -> DataFrame:
    """Write a compressed scratch table. Unlike a checkpoint, it gives Spark size statistics for join planning."""
    return _write_scratch(frame, _scoped_tables.get([]))[0]


def create_lookup_table(frame: DataFrame) -> DataFrame:
    """Materialize the small side of a join and broadcast it if it fits within the broadcast limit.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast_if_small(write_scratch_table(frame))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough. Measuring scans it, so it should be cheap to reread."""
    return broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows take at most ``BROADCAST_LIMIT_BYTES`` in memory.

    One task measures them, and stops once even empty rows would be too many.
    """
    limited_df = df.coalesce(1).limit(BROADCAST_LIMIT_BYTES // (2 * _SLOT_BYTES) + 1)
    [(size_bytes,)] = limited_df.agg(
        F.sum(_estimate_memory_bytes(struct("*"), df.schema))
    ).collect()
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


class Buckets(NamedTuple):
    """A hash bucketing spec for one column. Joins and aggregations on that column avoid shuffling the bucketed table."""

    column: str
    number: int


class LoopState:
    """The state table of an iterative algorithm. Only its latest version is retained.

    The table is scoped to the :func:`temporary_tables` block, if any, in which this object is created.
    """

    def __init__(self) -> None:
        self._scope = _scoped_tables.get([])
        self._path: str | None = None

    def advance(self, frame: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write the next version and delete the previous one, which must not be read again."""
        return self._replace_by(*_write_scratch(frame, self._scope, partition_by))

    def advance_in(self, buckets: Buckets, frame: DataFrame) -> DataFrame:
        """Like :meth:`advance`, but write a bucketed table. Input with the same bucketing is not reshuffled."""
        return self._replace_by(*_write_bucketed(frame, self._scope, buckets))

    def _replace_by(self, df: DataFrame, path: str) -> DataFrame:
        if self._path is not None:
            files.delete_temp_path(df.sparkSession, self._path)
        self._path = path
        return df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch and lookup tables created in this block on exit, so that jobs leave no temporary data."""
    paths: list[str] = []
    token = _scoped_tables.set(paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in paths:
            files.delete_temp_path(spark, path)


def _write_scratch(
    frame: DataFrame, scope: list[str], partition_by: str | None = None
) -> tuple[DataFrame, str]:
    spark = frame.sparkSession
    path = new_scratch_path(spark, "scratch")
    scope.append(path)
    frame.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path), path


def _write_bucketed(
    frame: DataFrame, scope: list[str], buckets: Buckets
) -> tuple[DataFrame, str]:
    spark = frame.sparkSession
    path = new_scratch_path(spark, "scratch")
    table_name = f"matchspark_{uuid.uuid4().hex}"
    scope.append(path)
    writer = frame.repartition(buckets.number, buckets.column).write.bucketBy(
        buckets.number, buckets.column
    )
    # Spark reads bucketing metadata only from the catalog. The DataFrame retains it, so the entry can then be dropped.
    writer.saveAsTable(
        table_name, "parquet", path=files.qualified(spark, path), compression="zstd"
    )
    try:
        return spark.table(table_name), path
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _estimate_memory_bytes(value: Column, kind: DataType) -> Column:
    zero = lit(0).cast("long")
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (
                _estimate_memory_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            zero,
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_memory_bytes(x, kind.elementType),
        )
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        payload_bytes = _estimate_memory_bytes(
            map_entries(value), ArrayType(entry_type)
        )
    else:
        return lit(_SLOT_BYTES)
    return coalesce(payload_bytes, zero) + _SLOT_BYTES
