"""Binary file I/O from within Spark tasks, on any file system that PyArrow supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from matchspark.errors import InputError
from matchspark.sources import files

_BUFFER_BYTES = 2**20


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its fully qualified URI, which resolves identically on every node.

    Raises:
        InputError: If the directory is not empty, since existing files would be mixed with the new output.
    """
    if files.list_names(spark, path):
        raise InputError(f"{path} is not empty. Choose a new folder.")
    files.create_folder(spark, path)
    return files.qualified(spark, path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access."""
    file_system, fs_path = _locate(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so task failures, retries and speculative execution are safe."""
    file_system, fs_path = _locate(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/_unfinished-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
        file_system.move(temp_path, fs_path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def _locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Hadoop uses the s3a scheme for S3, while PyArrow expects s3.
    uri = "s3:" + path.removeprefix("s3a:") if path.startswith("s3a:") else path
    return pyarrow.fs.FileSystem.from_uri(quote(uri, safe="/:@"))
