"""Test the WARC round trip and the reader's handling of handcrafted corrupt archives."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import datetime, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchspark.llm.warc_format import (
    CorruptRecordError,
    format_response,
    parse_response,
)
from matchspark.llm.warc_reader import read_archives, resolve_revisits
from matchspark.llm.warc_stream import iter_archive_records
from matchspark.llm.warc_writer import ArchiveLayout, write_archives
from matchspark.sources.workspace import write_scratch_table
from tests.llm.corpora import prose, rows_of, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADER = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADER
    + b"5;note=x\r\nhello\r\nA \r\n, \r\nworld!\r\n0\r\nTrailer: y\r\n\r\n"
)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(block, **fields):
    header = "".join(
        f"warc-{name.replace('_', '-')}:  {value}\r\n" for name, value in fields.items()
    )
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n"
    return b"WARC/1.0\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def make_segmented_records(record_id, total_length=len(CHUNKED_RESPONSE)):
    """Split the response into 12 segments, so that neither file order nor lexicographic order is segment order."""
    blocks = [CHUNKED_RESPONSE[8 * i : 8 * i + 8] for i in range(11)] + [
        CHUNKED_RESPONSE[88:]
    ]
    fields = [
        {
            "type": "continuation",
            "record_id": f"{record_id}{i}",
            "segment_origin_id": record_id,
        }
        for i in range(12)
    ]
    fields[0] = {"type": "response", "record_id": record_id}
    fields[-1]["segment_total_length"] = total_length
    return [
        make_warc_record(blocks[i], **fields[i], segment_number=i + 1)
        for i in range(12)
    ]


@given(st.binary(max_size=60), st.integers(1, 20))
def test_chunked_encoding_round_trips_and_detects_truncation(payload, chunk_bytes):
    message = format_response(payload, chunk_bytes)
    assert parse_response(message)[2] == payload
    with pytest.raises(CorruptRecordError):
        parse_response(message[:-3])


@pytest.mark.usefixtures("nothing_is_small")
def test_round_trip_with_edge_case_pages(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\x00😀"
    rows = [
        (i, f"https://a.example/{i}", prose(i % 7, 40 * (i % 7))) for i in range(5, 40)
    ]
    rows += [
        (1, None, None),
        (2, "https://é.example\r\nPage-ID: 9", warc_like_html),
        (3, "u", prose(9, 30_000)),
        rows[1],
    ]
    rows += [
        (None, "u", warc_like_html),
        (None, "u", "no id"),
        (None, "u", "no id"),
        (50, "u", "é"),
        (51, "u", "é"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA),
        "payload",
        "digest",
        "original",
        "copies",
    )
    crawl_time = datetime(2026, 1, 2, tzinfo=timezone.utc)
    write_archives(
        pages,
        str(tmp_path / "my crawl"),
        ArchiveLayout(150, 33, min_revisit_bytes=3),
        crawl_time,
    )
    records = resolve_revisits(
        write_scratch_table(read_archives(spark, str(tmp_path / "my crawl")))
    )
    expected = Counter()
    for page_id, url, html in rows:
        payload = (html or "").encode()
        original_id = min(
            {
                other_id
                for other_id, _, other_html in rows
                if (other_html or "") == (html or "")
            }
            - {None},
            default=None,
        )
        record_type, refers_to = (
            ("revisit", original_id)
            if page_id != original_id and len(payload) >= 3
            else ("response", None)
        )
        expected[
            page_id,
            url and url.replace("\r\n", "%0D%0A"),
            record_type,
            refers_to,
            payload,
            digest(payload),
            None,
        ] += 1
    columns = [
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload",
        "payload_digest",
        "problem",
    ]
    assert rows_of(records.select(columns)) == expected
    summary = records.selectExpr(
        "count(DISTINCT record_id)", "unix_seconds(max(date))"
    ).first()
    assert summary == (len(rows), crawl_time.timestamp())
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("my crawl/*.warc.gz")
    )
    assert (
        archive_bytes.startswith(b"WARC/1.1\r\n")
        and archive_bytes.count(b"WARC-Type: continuation") > 1000
    )


def test_handles_out_of_order_duplicate_and_corrupt_segments(spark, tmp_path):
    conflicting_segment = make_warc_record(
        b"????????", type="continuation", segment_origin_id="conflict", segment_number=3
    )
    records = [
        *make_segmented_records("whole"),
        *make_segmented_records("twice") * 2,
        *make_segmented_records("long", 9),
        *make_segmented_records("conflict"),
        conflicting_segment,
    ]
    records += [
        *make_segmented_records("headless")[1:],
        *make_segmented_records("endless")[:-1],
        *make_segmented_records("gap")[::11],
    ]
    records += [
        make_warc_record(
            CHUNKED_HEADER + b"9\r\nshort\r\n0\r\n\r\n",
            type="response",
            record_id="chunks",
        )
    ]
    records += [
        make_warc_record(
            CHUNKED_RESPONSE,
            type="response",
            record_id="forged",
            payload_digest="sha1:" + digest(b"other"),
        )
    ]
    records += [
        make_warc_record(
            b"HTTP/1.0 404 Gone\r\n\r\n5\r\n", type="response", record_id="plain"
        )
    ]
    records += [
        make_warc_record(b"notes", type="warcinfo", record_id="info"),
        make_warc_record(b"", type="revisit", record_id="orphan"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::-2]))
    truncated_member = gzip.compress(
        make_warc_record(CHUNKED_RESPONSE, type="response", record_id="cut")
    )[:-30]
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[-2::-2])) + truncated_member
    )
    (tmp_path / "notes.txt").write_text("no archive")
    rows = resolve_revisits(
        write_scratch_table(read_archives(spark, str(tmp_path)))
    ).collect()
    assert len(rows) == 13
    assert {
        row.record_id: row.problem.split(":")[0] if row.problem else row.payload
        for row in rows
    } == {
        **dict.fromkeys(["whole", "twice"], b"hello, \r\nworld!"),
        **dict.fromkeys(["headless", "endless", "gap"], "missing segment"),
        "long": "wrong total length",
        "conflict": "conflicting segments",
        "chunks": "broken chunk framing",
        "forged": "wrong payload digest",
        "plain": b"5\r\n",
        "info": b"notes",
        "orphan": None,
        None: "unreadable stretch",
    }


VALID_RECORDS = [
    make_warc_record(prose(i, 30 * i).encode(), type="resource", record_id=i)
    for i in range(100)
]

CORRUPT_RECORDS = {
    "absurd length": make_warc_record(b"abc").replace(
        b"Length: 3", b"Length: 999999999999999"
    ),
    "length beyond the file": make_warc_record(b"abc").replace(
        b"Length: 3", b"Length: 99999999"
    ),
    "length into later records": make_warc_record(b"abc").replace(
        b"Length: 3", b"Length: 5000"
    ),
    "short length": make_warc_record(b"abc").replace(b"Length: 3", b"Length: 1"),
    "no length": make_warc_record(b"abc").replace(b"Length: 3", b"Length: x"),
    "cut head": b"WARC/1.1\r\nWARC-Type: response\r\n",
    "noise": random.Random(0).randbytes(200_000),
}


def parse_ids_and_errors(content):
    records = iter_archive_records(io.BytesIO(content), 2**28)
    return [
        (
            "damage"
            if isinstance(record, CorruptRecordError)
            else int(record[0]["warc-record-id"])
        )
        for record in records
    ]


@pytest.mark.parametrize("damage", CORRUPT_RECORDS.values(), ids=CORRUPT_RECORDS)
def test_corrupt_record_does_not_affect_other_records(damage):
    records = [VALID_RECORDS[0], damage, *VALID_RECORDS[1:]]
    for content in (
        b"".join(records),
        b"".join(map(gzip.compress, records)),
        gzip.compress(b"".join(records)),
    ):
        assert parse_ids_and_errors(content) == [0, "damage", *range(1, 100)]


@pytest.mark.parametrize("place", [0, 50, 100])
def test_corrupt_gzip_member_does_not_affect_other_members(place):
    members = list(map(gzip.compress, VALID_RECORDS))
    extra_member = gzip.compress(make_warc_record(prose(-1, 500).encode()))
    for corrupt_member in (
        b"junk",
        CORRUPT_RECORDS["noise"],
        extra_member[:200],
        extra_member[:-8] + bytes(8),
        extra_member[:10] + b"\xff" * 50,
    ):
        content = b"".join([*members[:place], corrupt_member, *members[place:]])
        assert parse_ids_and_errors(content) == [
            *range(place),
            "damage",
            *range(place, 100),
        ]


def test_long_headers_and_nested_archives_are_not_reported_as_corrupt():
    records = [
        make_warc_record(
            b"".join(VALID_RECORDS), record_id=0, target_uri="x" * 300_000
        ),
        make_warc_record(CORRUPT_RECORDS["noise"], record_id=1),
    ]
    assert (
        parse_ids_and_errors(b"".join(records))
        == parse_ids_and_errors(b"".join(map(gzip.compress, records)))
        == [0, 1]
    )
    assert parse_ids_and_errors(b"") == []


def test_emits_error_rows_for_corruption_and_reads_each_archive_once(spark, tmp_path):
    members = list(
        map(gzip.compress, [CORRUPT_RECORDS["absurd length"], *VALID_RECORDS])
    )
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([*members[:9], b"\x1f\x8b\x08 junk", *members[9:]])
    )
    records = read_archives(spark, str(tmp_path))
    (tmp_path / "a.warc.gz").write_bytes(b"")
    assert records.selectExpr("count(payload)", "count(problem)").first() == (100, 2)


def test_handles_empty_input(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "none"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "none"))).isEmpty()
