"""Tests for WARC reading and writing. All pages and archives are synthetic; some are intentionally corrupt."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import Counter, deque

import pytest
from pyspark.errors import PythonException

from tablemill.llm import warc
from tests.llm.corpus import create_input_df, generate_text
from tests.support import assert_rows_equal, utc_timestamp, collect_sorted_rows

SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
PAGES = [
    (3, "http://a.example/3", "<p>same</p>"),
    *[(2, "http://a.example/2", "<p>same</p>")] * 2,
    (None, "http://a.example/none", "<p>same</p>"),
    (4, None, None),
    (5, "http://a.example/\r\nWARC-Type: forged", ""),
    (6, "http://ü.example/", WARC_LIKE_PAYLOAD),
    (6, "http://a.example/6", "x" * 2000),
    (7, "http://a.example/7", generate_text(7, 100_000)),
]


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_expected_index(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(
        set(pages), key=lambda page: (page[0] is None, page[0])
    ):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        yield page_id, len(payload), digest(payload), *type_and_reference


def read_raw_warc_records(folder):
    """Yield each record's header fields and content block, parsed independently of the warc module."""
    for path in folder.iterdir():
        data = gzip.decompress(path.read_bytes())
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            content_length = int(fields["Content-Length"])
            assert (
                version == "WARC/1.1"
                and data[content_length : content_length + 4] == b"\r\n\r\n"
            )
            yield fields, data[:content_length]
            data = data[content_length + 4 :]


def build_resource_record(payload, declared=None):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{len(payload)}>\r\n"
        f"WARC-Payload-Digest: sha1:{digest(declared or payload)}\r\n"
        f"content-length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def test_round_trips_edge_case_pages(spark, tmp_path):
    folder = tmp_path / "new archives %41"
    chunks_df = warc.chunk_pages(
        create_input_df(spark, PAGES, SCHEMA), utc_timestamp(), chunk_bytes=1000
    )
    archives_df = warc.write_archives(chunks_df, str(folder), archive_bytes=600)
    assert archives_df.count() > 2

    reloaded_df = warc.read_archives(
        warc.list_archives(spark, str(folder)), chunk_bytes=1000
    )
    assert_rows_equal(reloaded_df, set(collect_sorted_rows(chunks_df)))
    assert_rows_equal(warc.build_page_index(reloaded_df), build_expected_index(PAGES))

    records = list(read_raw_warc_records(folder))
    assert Counter(fields["WARC-Type"] for fields, _ in records) == {
        "response": 5,
        "revisit": 3,
    }
    assert {fields["WARC-Date"] for fields, _ in records} == {"2025-01-01T00:00:00Z"}
    payloads = {block.split(b"\r\n\r\n", 1)[1].decode() for _, block in records}
    assert payloads == {html or "" for *_, html in PAGES}


def test_chunks_include_cumulative_digest(spark):
    chunks_df = warc.chunk_pages(
        create_input_df(spark, [(1, "u", "abcdéfg")], SCHEMA), chunk_bytes=5
    )
    data = "abcdéfg".encode()
    assert_rows_equal(
        chunks_df.select(
            "chunk_no", "data", "bytes_so_far", "digest_so_far", "is_last"
        ),
        [
            (0, data[:5], 5, digest(data[:5]), False),
            (1, data[5:], 8, digest(data), True),
        ],
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    pages_df = create_input_df(
        spark, [(n, "u", "x" * (n // 2)) for n in range(6)], SCHEMA
    )
    index_df = warc.build_page_index(warc.chunk_pages(pages_df, min_revisit_bytes=2))
    assert_rows_equal(
        index_df.filter("record_type = 'revisit'").select("page_id", "refers_to"),
        [(5, 4)],
    )


def test_streams_large_record_with_bounded_memory(tmp_path):
    payload = bytes(30_000_000)
    archive = io.BytesIO(build_resource_record(payload))
    tracemalloc.start()
    with open(tmp_path / "copy", "wb") as output_file:
        warc._write_record(output_file, warc._read_records(archive, warc.CHUNK_BYTES))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(payload) / 20
    assert gzip.decompress((tmp_path / "copy").read_bytes()) == archive.getvalue()


@pytest.mark.parametrize(
    ("data", "complaint"),
    [
        (build_resource_record(b"payload")[:-7], "cut short"),
        (build_resource_record(b"payload", declared=b"other"), "does not match"),
        (build_resource_record(b"payload") + b"<html>", "header is missing"),
    ],
)
def test_reader_raises_on_corrupt_records(data, complaint):
    with pytest.raises(ValueError, match=complaint):
        deque(warc._read_records(io.BytesIO(data), 4))


def test_writer_raises_on_missing_chunk_or_existing_folder(spark, tmp_path):
    chunks_df = warc.chunk_pages(
        create_input_df(spark, [(1, "u", "abcdef")], SCHEMA), chunk_bytes=2
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, str(tmp_path))
    with pytest.raises(PythonException, match="lacks a chunk"):
        warc.write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path / "out"))
    assert not list(tmp_path.rglob("*.warc.gz"))


def test_handles_empty_input(spark, tmp_path):
    archives_df = warc.write_archives(
        warc.chunk_pages(create_input_df(spark, [], SCHEMA)), str(tmp_path / "out")
    )
    assert warc.build_page_index(warc.read_archives(archives_df)).isEmpty()
