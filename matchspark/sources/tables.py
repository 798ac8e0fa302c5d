"""Schema-validated readers for Parquet, CSV and table stores, and a Parquet writer."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import DataType, DoubleType, IntegralType, NumericType

from matchspark.errors import InputError
from matchspark.sources import files
from matchspark.sources.csv_files import FILE_ORDER, read_csv
from matchspark.sources.schemas import TableSchema
from matchspark.sources.table_set import TableSet

_CSV_SUFFIXES = (".csv", ".csv.gz")


def table_path(data_dir: str, schema: TableSchema) -> str:
    """Return a table's path in a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir}/{schema.name}.parquet"


def load(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Read a table from a data folder."""
    return read_table(spark, table_path(data_dir, schema), schema)


def read_table(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read Parquet, CSV with a header (detected by file extension), or the table's latest version in a store.

    Raises:
        InputError: If the path or a required column is missing, or a column has the wrong type.
    """
    return _with_row_id(_read_validated(spark, path, schema), schema)


def read_and_union(
    spark: SparkSession,
    paths: Sequence[str],
    schema: TableSchema,
    file_numbers: Sequence[int] | None = None,
) -> DataFrame:
    """Read multiple sources and union them by column name, keeping duplicates.

    A missing ``file_no`` column is filled from ``file_numbers``, or else from the source's 1-based position in
    ``paths``. Row IDs are generated in source and line order, unless every source already has them.
    """
    if not paths:
        raise InputError(f"No path is given for {schema.name}.")
    dfs = [_read_validated(spark, path, schema.requiring()) for path in paths]
    if not all(schema.row_id in df.columns for df in dfs):
        file_order_schema = replace(schema.requiring(), row_id=FILE_ORDER)
        for index, (path, df) in enumerate(zip(paths, dfs)):
            if schema.row_id in df.columns:
                df = _read_validated(spark, path, file_order_schema).drop(schema.row_id)
            dfs[index] = _with_row_id(df, schema, start=index * (2**62 // len(paths)))
    combined_df = union_all(
        df if "file_no" in df.columns else df.withColumn("file_no", lit(file_no))
        for file_no, df in zip(file_numbers or count(1), dfs)
    )
    _require_columns(combined_df, schema, ", ".join(paths))
    return combined_df


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a CSV file or a folder of CSV files."""
    return path.lower().endswith(_CSV_SUFFIXES) or files.exists(spark, f"{path}/*.csv*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: TableSchema
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a few pairings or a group draw."""
    return spark.createDataFrame(list(rows), schema.struct)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write Parquet, overwriting any existing output, and return a DataFrame that reads it back."""
    frame.write.mode("overwrite").parquet(
        files.validate_output_path(frame.sparkSession, path)
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _read_validated(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    if not files.exists(spark, path):
        raise InputError(f"{schema.name} not found at {path}.")
    if (version := TableSet(spark, path).current()).tables:
        frame = version.read(schema.name)
    else:
        frame = (
            read_csv(spark, path, schema)
            if is_csv_path(spark, path)
            else spark.read.parquet(path)
        )
    _require_columns(frame, schema, path)
    casts = {}
    for field in frame.schema:
        expected_type = schema.columns.get(field.name, field.dataType)
        if field.dataType == expected_type:
            continue
        if not _can_widen_to(field.dataType, expected_type):
            raise InputError(
                f"{schema.name} at {path}: column {field.name} is {field.dataType.simpleString()}, "
                f"but must be {expected_type.simpleString()}."
            )
        casts[field.name] = col(field.name).cast(expected_type)
    return frame.withColumns(casts) if casts else frame


def _require_columns(frame: DataFrame, schema: TableSchema, path: str) -> None:
    missing = [name for name in schema.required if name not in frame.columns]
    if missing:
        raise InputError(
            f"{schema.name} at {path} lacks required columns: {', '.join(missing)}."
        )


def _can_widen_to(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(target_type, DoubleType):
        return isinstance(source_type, NumericType)
    return isinstance(target_type, IntegralType) and isinstance(
        source_type, IntegralType
    )


def _with_row_id(frame: DataFrame, schema: TableSchema, start: int = 0) -> DataFrame:
    if schema.row_id is None or schema.row_id in frame.columns:
        return frame
    # These IDs are generated directly on a file scan, so they are deterministic across reruns and retries.
    position = (
        col(FILE_ORDER)
        if FILE_ORDER in frame.columns
        else monotonically_increasing_id()
    )
    return frame.select((position + start).alias(schema.row_id), "*").drop(FILE_ORDER)
