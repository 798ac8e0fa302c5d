"""Read and write UTF-8 CSV with a header row, the jobs' interchange format for users and external tools."""

from __future__ import annotations

import re
import uuid
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    from_csv,
    left,
    length,
    lit,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import DataType, DateType, IntegralType, StringType

from matchspark.functions.dates import parse_mixed_date
from matchspark.functions.text import column_named, trim_whitespace
from matchspark.operators.ordered import with_position
from matchspark.session import run_concurrently
from matchspark.sources import files
from matchspark.sources.csv_records import read_records
from matchspark.sources.schemas import STRING, TableSchema

# Position of each row in the source files, added when the read does not preserve order and there is no row id.
FILE_ORDER = "_file_order"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep output files small enough for one task to read in a single pass.
_ROWS_PER_FILE = 500_000

# Detecting record boundaries takes several passes, so it only pays off for files with more splits than this.
_MIN_SPLITS = 4

# Gzip files are not splittable, regardless of size.
_GZIP_SUFFIX = ".gz"

# Number of leading bytes scanned to detect a file's line separator.
_HEADER_BYTES = 2**20

# from_csv treats this character as a line terminator.
_NONCHARACTER = "\uffff"


def write_csv(frame: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting previous output. Nulls are written as empty fields."""
    writer = frame.write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        files.validate_output_path(frame.sparkSession, path)
    )


def write_reports(report_dir: str, **reports: DataFrame) -> None:
    """Write each report as CSV to a subdirectory named after it."""
    run_concurrently(
        *(
            partial(write_csv, frame, f"{report_dir}/{name}")
            for name, frame in reports.items()
        )
    )


def read_csv(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, and cast columns to the schema by name.

    Undeclared columns remain strings. A value that cannot be cast fails the job; files that are
    expected to contain such values go through the ingest jobs, which quarantine malformed lines.

    A file larger than four times ``spark.sql.files.maxPartitionBytes`` is split across tasks, even if it has multiline
    values. In that case :data:`FILE_ORDER` is added if the schema's row id column is missing.
    """
    # By default Spark reads a quoted empty string as null. A random nullValue sentinel keeps the two distinct.
    options = _CSV_OPTIONS | {
        "nullValue": "" if "" in schema.missing_markers else uuid.uuid4().hex
    }
    raw_df = spark.read.options(**options, multiLine=True, enforceSchema=False).csv(
        path
    )
    typed_columns = []
    for header in raw_df.columns:
        name = header.strip()
        raw_value = column_named(header)
        if schema.missing_markers:
            raw_value = when(~raw_value.isin(*schema.missing_markers), raw_value)
        typed_columns.append(
            _cast_or_raise(
                raw_value, schema.columns.get(name, STRING), f"{schema.name}.{name}"
            ).alias(name)
        )
    if not _needs_splitting(spark, path):
        return raw_df.select(*typed_columns)
    records_df = read_records(spark, path, _detect_line_separator(spark, raw_df))
    if schema.row_id in (None, *map(str.strip, raw_df.columns)):
        return _parse_records(
            records_df.drop("line_no"), raw_df.columns, options
        ).select(*typed_columns)
    return _parse_records(_add_file_order(records_df), raw_df.columns, options).select(
        *typed_columns, FILE_ORDER
    )


def _needs_splitting(spark: SparkSession, path: str) -> bool:
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    is_large = (col("length") > _MIN_SPLITS * split_bytes) & ~col("path").endswith(
        _GZIP_SUFFIX
    )
    return files.list_data_files(spark, path).filter(is_large).count() > 0


def _detect_line_separator(spark: SparkSession, raw_df: DataFrame) -> str:
    first_file = min(
        name for name in raw_df.inputFiles() if not name.endswith(_GZIP_SUFFIX)
    )
    separator_match = re.search(
        rb"\r\n|\r|\n", files.read_bytes(spark, unquote(first_file), _HEADER_BYTES)
    )
    return separator_match[0].decode() if separator_match else "\n"


def _add_file_order(records_df: DataFrame) -> DataFrame:
    """Add a zero-based record index, sorting only if the line numbers are not consecutive."""
    first_line, last_line, record_count = (
        records_df.agg(F.min("line_no"), F.max("line_no"), count("*")).fillna(0).first()
    )
    if last_line - first_line == record_count - 1:
        return records_df.select(
            "record", (col("line_no") - first_line).alias(FILE_ORDER)
        )
    return with_position(records_df, ["line_no"], FILE_ORDER).drop("line_no")


def _parse_records(
    records_df: DataFrame, headers: list[str], options: dict
) -> DataFrame:
    """Parse the ``record`` column into one string column per header."""
    placeholder = lit(uuid.uuid4().hex)
    other_columns = records_df.drop("record").columns
    schema_ddl = ", ".join(f"cell_{i} string" for i in range(len(headers)))
    parsed_row = from_csv(
        replace("record", lit(_NONCHARACTER), placeholder), schema_ddl, options
    )
    fields = (
        replace(f"row.cell_{i}", placeholder, lit(_NONCHARACTER)).alias(name)
        for i, name in enumerate(headers)
    )
    return records_df.withColumn("row", parsed_row).select(*fields, *other_columns)


def _cast_or_raise(raw_value: Column, data_type: DataType, column_label: str) -> Column:
    if isinstance(data_type, StringType):
        return raw_value
    if isinstance(data_type, DateType):
        value = when(
            raw_value.contains("/"), parse_mixed_date(trim_whitespace(raw_value))
        ).otherwise(raw_value.try_cast(data_type))
    elif isinstance(data_type, IntegralType):
        value = (
            when(raw_value.endswith(".0"), left(raw_value, length(raw_value) - 2))
            .otherwise(raw_value)
            .try_cast(data_type)
        )
    else:
        value = raw_value.try_cast(data_type)
    error_message = concat(
        lit(f"{column_label} is not of type {data_type.simpleString()}: "), raw_value
    )
    return when(raw_value.isNotNull(), coalesce(value, raise_error(error_message)))
