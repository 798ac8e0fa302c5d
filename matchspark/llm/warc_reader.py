"""Reader for WARC archives whose records may be segmented across any number of files.

Each file is streamed once, by a single task. Unsegmented records are decoded during the scan. Only segments are
shuffled, keyed by their origin record id, so a group never holds more than one record.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    count,
    element_at,
    isnull,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_to_timestamp,
    when,
)

from matchspark.llm.batches import flat_map_rows
from matchspark.llm.joins import join_groups_skew_aware
from matchspark.llm.task_files import open_file
from matchspark.llm.warc_format import (
    CorruptRecordError,
    number,
    parse_response,
    payload_digest,
)
from matchspark.llm.warc_stream import iter_archive_records
from matchspark.sources.workspace import create_lookup_table, write_scratch_table

# Columns that map directly to WARC header fields.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
}
_METADATA_FIELDS = [
    (name, pa.string()) for name in (*_COLUMN_TO_HEADER, "file", "problem")
]
_SEGMENT_FIELDS = [
    ("block", pa.binary()),
    ("origin", pa.string()),
    ("number", pa.int64()),
    ("total", pa.int64()),
]
_RECORD_SCHEMA = pa.schema(
    [*_METADATA_FIELDS, ("status", pa.int32()), ("payload", pa.binary())]
)
_SCAN_SCHEMA = pa.schema([*_RECORD_SCHEMA, *_SEGMENT_FIELDS])


def read_archives(
    spark: SparkSession, path: str, max_block_bytes: int = 2**28
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a directory, returning one row per logical record.

    Segments may appear in any file and in any order, and are deduplicated. Corrupt data never fails the job: the
    row has a null payload, and its ``problem`` reports a missing or conflicting segment, a total length mismatch,
    invalid chunk framing or a digest mismatch. Each unparseable byte range produces one such row, and reading
    resumes at the next record. A record or segment whose declared length exceeds ``max_block_bytes`` is treated
    as unparseable, which bounds task memory. A directory with no archives produces an empty DataFrame.

    Returns:
        ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``content_type``, ``payload_digest``
        (base32 SHA-1; computed for responses, taken from the header for revisits), ``file``, ``problem``, the HTTP
        ``status`` and the ``payload``: the entity body for a response, null for a revisit, and otherwise the block.
    """
    # With the content column pruned, binaryFile only lists the files and assigns them to partitions by size.
    paths_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
        .select("path")
    )
    scanned_df = write_scratch_table(
        flat_map_rows(
            paths_df,
            lambda row: _scan_archive(row["path"], max_block_bytes),
            _SCAN_SCHEMA,
        )
    )
    unsegmented_df = scanned_df.filter("origin IS NULL").select(_RECORD_SCHEMA.names)
    segments_df = scanned_df.filter("origin IS NOT NULL")
    records_df = unsegmented_df.union(
        flat_map_rows(
            _reassemble_segments(segments_df),
            lambda row: [_decode_record(row)],
            _RECORD_SCHEMA,
        )
    )
    return records_df.withColumns(
        {"page_id": col("page_id").try_cast("long"), "date": try_to_timestamp("date")}
    )


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the response with the same digest, and set ``refers_to`` to its page id.

    If several responses match, the one with the smallest ``page_id`` is used. Unmatched revisits get nulls.
    ``records_df`` is scanned several times, so it should be materialized.
    """
    is_revisit = (
        col("record_type").eqNullSafe("revisit") & col("payload_digest").isNotNull()
    )
    revisits_df = records_df.filter(is_revisit).drop(*columns)
    original = struct(isnull("page_id"), col("page_id").alias("refers_to"), *columns)
    originals_df = (
        records_df.filter((col("record_type") == "response") & col("problem").isNull())
        .join(
            create_lookup_table(
                revisits_df.groupBy("payload_digest").agg(
                    count("*").alias("n_revisits")
                )
            ),
            "payload_digest",
        )
        .groupBy("payload_digest", "n_revisits")
        .agg(F.min(original).alias("original"))
        .select(
            "payload_digest",
            "n_revisits",
            *(f"original.{name}" for name in ("refers_to", *columns)),
        )
    )
    resolved_df = join_groups_skew_aware(
        revisits_df,
        write_scratch_table(originals_df),
        ["payload_digest"],
        "n_revisits",
        "left",
    )
    return records_df.filter(~is_revisit).unionByName(
        resolved_df.drop("n_revisits"), allowMissingColumns=True
    )


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Return one row per segmented record, with the first segment's metadata and all blocks in segment order."""
    grouped_df = segments_df.groupBy("origin").agg(
        F.min(struct("number", *_COLUMN_TO_HEADER, "file")).alias("first"),
        array_distinct(
            sort_array(collect_list(struct("number", "total", "block")))
        ).alias("segments"),
    )
    segment_numbers = col("segments.number")
    total_length = element_at("segments", -1).total
    actual_length = aggregate(
        "segments.block", lit(0).cast("long"), lambda acc, block: acc + length(block)
    )
    problem = (
        when(
            size(array_distinct(segment_numbers)) < size(segment_numbers),
            "conflicting segments",
        )
        .when(
            (segment_numbers != sequence(lit(1).cast("long"), size(segment_numbers)))
            | total_length.isNull(),
            "missing segment",
        )
        .when(actual_length != total_length, "wrong total length")
    )
    reassembled_df = grouped_df.select(
        "origin",
        "first.*",
        problem.alias("problem"),
        col("segments.block").alias("blocks"),
    )
    return reassembled_df.drop("record_id", "number").withColumnRenamed(
        "origin", "record_id"
    )


def _scan_archive(path: str, max_block_bytes: int) -> Iterator[dict]:
    """Yield a row for each raw segment, decoded unsegmented record and corrupt byte range in a file."""
    with open_file(path) as source:
        for record_or_error in iter_archive_records(
            io.BufferedReader(source, 2**20), max_block_bytes
        ):
            if isinstance(record_or_error, CorruptRecordError):
                yield {
                    "file": path,
                    "problem": f"unreadable stretch: {record_or_error}",
                }
                continue
            fields, block = record_or_error
            row = {"file": path, "block": block} | {
                column: fields.get(name) for column, name in _COLUMN_TO_HEADER.items()
            }
            segment_number, total_length = (
                number(fields.get(f"warc-segment-{name}"))
                for name in ("number", "total-length")
            )
            if segment_number and (
                origin_id := fields.get("warc-segment-origin-id") or row["record_id"]
            ):
                yield row | {
                    "origin": origin_id,
                    "number": segment_number,
                    "total": total_length,
                }
            else:
                yield _decode_record(row) | {"block": None}


def _decode_record(record: dict) -> dict:
    """Return the record with its payload decoded from its block or blocks."""
    if record.get("problem"):
        return record | {"payload_digest": None}
    block = b"".join(record["blocks"]) if "blocks" in record else record["block"]
    algorithm, _, declared_digest = (
        (record["payload_digest"] or "").upper().partition(":")
    )
    declared_digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    record = record | {"payload_digest": declared_digest}
    if record["record_type"] == "revisit":
        return record
    if record["record_type"] != "response" or not (
        record["content_type"] or ""
    ).startswith("application/http"):
        return record | {"payload": block}
    try:
        status, fields, payload = parse_response(block)
    except CorruptRecordError as error:
        return record | {"problem": str(error)}
    digest = payload_digest(payload)
    if declared_digest not in (None, digest):
        return record | {"problem": "wrong payload digest"}
    return dict(
        record,
        payload_digest=digest,
        payload=payload,
        status=status,
        content_type=fields.get("content-type"),
    )
