"""Writer that stores web pages as WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import base64
import gzip
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    sha1,
    struct,
    unhex,
    when,
)

from matchspark.llm.batches import iter_rows
from matchspark.llm.joins import join_groups_skew_aware
from matchspark.llm.task_files import create_file, create_output_folder
from matchspark.llm.warc_format import format_record, format_response
from matchspark.sources.workspace import write_scratch_table, temporary_tables

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for serializing pages as WARC records.

    Attributes:
        segment_bytes: Maximum block size. Longer responses are split into continuation records.
        chunk_bytes: Maximum chunk size for HTTP chunked transfer encoding.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are always stored in full.
        compression_level: The gzip compression level. Each record is compressed separately.
    """

    segment_bytes: int = 2**13
    chunk_bytes: int = 2**12
    min_revisit_bytes: int = 0
    compression_level: int = 1


def write_archives(
    pages_df: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write a record for every row of ``page_id``, ``url`` and ``html``, one ``.warc.gz`` file per partition.

    Among pages with the same payload, the one with the smallest id is written as a response and the rest as revisit
    records. Duplicates are detected by digest, and pages are shuffled only if the duplicate digests are too many to
    broadcast. The page id is stored in the ``Page-ID`` extension field.

    Null HTML is written as an empty payload, and the field for a null URL or id is omitted. Rows that tie for the
    smallest id are all responses; a row with a null id is a response only if none of its duplicates has an id.
    Empty input produces no files.

    Args:
        pages_df: The rows to archive. Scanned more than once, so it should be materialized.
        path: A new or empty directory accessible to all executors.
        layout: Segment and chunk sizes.
        captured_at: The capture timestamp for all records. Defaults to the current time.
    """
    folder = create_output_folder(pages_df.sparkSession, path)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        base_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{file_path}#{date}").int
        record_ids = (f"<urn:uuid:{uuid.UUID(int=base_id ^ i)}>" for i in count())
        rows = iter_rows(batches)
        if (first_row := next(rows, None)) is not None:
            with create_file(file_path) as archive:
                for page in chain([first_row], rows):
                    for record in _format_page_records(page, record_ids, date, layout):
                        archive.write(
                            gzip.compress(record, layout.compression_level, mtime=0)
                        )
            yield pa.RecordBatch.from_pydict({"file": [file_path]})

    with temporary_tables(pages_df.sparkSession):
        _deduplicate_payloads(pages_df, layout).mapInArrow(
            write_partition, "file string"
        ).write.format("noop").mode("append").save()


def _deduplicate_payloads(pages_df: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return each page with its digest and ``payload``. Revisits get a null payload and the original page's URL."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), unhex(sha1(payload)).alias("digest")
    )
    duplicates_df = write_scratch_table(
        hashed_df.filter(length("payload") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(struct(isnull("page_id"), "page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter((col("copies") > 1) & col("original.page_id").isNotNull())
    )
    is_response = col("original").isNull() | col("page_id").eqNullSafe(
        col("original.page_id")
    )
    return join_groups_skew_aware(
        hashed_df, duplicates_df, ["digest"], "copies", "left"
    ).select(
        "page_id",
        "url",
        "digest",
        when(is_response, col("payload")).alias("payload"),
        col("original.url").alias("original_url"),
    )


def _format_page_records(
    page: dict, record_ids: Iterator[str], date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    is_revisit = page["payload"] is None
    origin_id = next(record_ids)
    common_fields = {"WARC-Date": date, "WARC-Target-URI": page["url"]}
    block = format_response(page["payload"], layout.chunk_bytes)
    first_segment, *remaining_segments = (
        block[start : start + layout.segment_bytes]
        for start in range(0, len(block), layout.segment_bytes)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": origin_id,
        **common_fields,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(page["digest"]).decode(),
        "WARC-Segment-Number": 1 if remaining_segments else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields |= {
            "WARC-Refers-To-Target-URI": page["original_url"],
            "WARC-Refers-To-Date": date,
        }
    yield format_record(fields, first_segment)
    for segment_number, segment in enumerate(remaining_segments, start=2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": next(record_ids),
            **common_fields,
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(remaining_segments) else None
            ),
        }
        yield format_record(continuation_fields, segment)
