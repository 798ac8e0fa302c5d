"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from matchspark.errors import InputError

# Glob for what Spark writes to an output directory: part files, markers, staging directories and checksums.
_OUTPUT_NAMES = "{part-*,_*,.*.crc,.spark-staging-*}"


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    return count_files(spark, path) > 0


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory, without glob expansion."""
    file_system, hadoop_path = _locate(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the default file system and working directory."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, hadoop_path = _locate(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def validate_output_path(spark: SparkSession, path: str) -> str:
    """Return the path after checking that it does not exist or contains only a previous run's output.

    Raises:
        InputError: If overwriting the path would delete anything else, for example because it was mistyped.
    """
    file_system, hadoop_path = _locate(spark, path)
    if file_system.exists(hadoop_path):
        has_only_output = count_files(spark, f"{path}/*") == count_files(
            spark, f"{path}/{_OUTPUT_NAMES}"
        )
        if not (
            has_only_output and file_system.getFileStatus(hadoop_path).isDirectory()
        ):
            raise InputError(
                f"{path} exists and is not the output of an earlier run, so it is not replaced."
            )
    return path


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of all data files under a path without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .drop("content")
    )


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or the first ``limit`` bytes of a file of any size."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )


def publish(spark: SparkSession, path: str, content: bytes) -> bool:
    """Write a small file atomically. Return False without overwriting if the path already exists."""
    file_system, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(content)
    published = not file_system.exists(hadoop_path) and file_system.rename(
        temp_path, hadoop_path
    )
    if not published:
        file_system.delete(temp_path, False)
    return published


def delete_temp_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named file or directory that the caller created in this run."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.delete(hadoop_path, True)
