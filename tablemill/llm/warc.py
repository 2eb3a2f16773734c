"""Read and write WARC archives (ISO 28500) as a table of record chunks.

A record is one or more rows, keyed by `record_id` and a zero-based `chunk_no`:

    header, http_head   the record's WARC header as text, and the HTTP header before its payload
    data                the next bytes of the payload, at most `chunk_bytes`
    bytes_so_far        the cumulative payload length at the end of this chunk
    digest_so_far       the base32 SHA-1 of the payload up to the end of this chunk
    is_last             whether this is the final chunk, whose length and digest cover the payload

Reads, shuffles and writes handle one chunk at a time, so a record may be larger than any task's
memory, and its chunks can be processed on any executor.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablemill.llm.frames import materialize_and_cleanup, get_shuffle_partitions
from tablemill.operators.joins import skew_aware_join
from tablemill.sources.files import Location

CHUNK_BYTES = 1 << 16

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "header": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
    }
)
_BATCH_BYTES = 1 << 22
_MAX_HEAD_BYTES = 1 << 24
_RECORD_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class _Chunk(NamedTuple):
    record_id: str
    chunk_no: int
    header: str
    http_head: bytes
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    is_last: bool


def header_field(name: str) -> Column:
    """Extract a field from the `header` column of a chunk table, or null if missing or empty."""
    return F.nullif(F.regexp_extract("header", _field_pattern(name), 1), F.lit(""))


def chunk_pages(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert pages (`page_id`, `url`, `html`) to chunked records dated `captured_at`, or now.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the smallest `page_id` (nulls last) becomes a response
    record and the others become revisit records. The id is stored in the `Page-ID` field. A null
    url becomes `about:blank`, and whitespace and control characters in a url become `%20`. Rows
    that match on all three columns map to the same record.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20"
    )
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    # SHA-1 collisions exist on the web, so deduplicate payloads by SHA-256.
    records = (
        pages.select("page_id", url.alias("url"), payload.alias("payload"))
        .withColumn("content", F.sha2("payload", 256))
        .withColumn("record_id", uuid)
    )
    sort_key = F.struct(F.isnull("page_id"), "page_id", "record_id")
    originals = materialize_and_cleanup(
        records.where(F.length("payload") >= min_revisit_bytes)
        .select("content", sort_key.alias("rank"))
        .groupBy("content")
        .agg(
            F.min("rank")["record_id"].alias("original"), F.count("*").alias("records")
        )
        .where("records > 1")
        .drop("records")
    )
    refers_to = F.nullif(F.col("original"), F.col("record_id"))
    records_with_headers = _with_headers(
        skew_aware_join(records, originals, "content"), refers_to, captured_at
    )
    return records_with_headers.mapInArrow(
        partial(_chunk_records, chunk_bytes=chunk_bytes),
        from_arrow_schema(_CHUNK_SCHEMA),
    )


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = 10**9
) -> DataFrame:
    """Write a chunk table to a new folder, and return each archive's `path` and `records` count.

    Each record is one gzip member, and an archive rolls over once it reaches `archive_bytes`.
    Duplicate chunks are written once; a missing chunk fails the job. An archive is renamed to its
    final path only when complete, and a retried task overwrites it with the same records, so
    retries never create duplicates.
    """
    target = Location(chunks.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    write_partition = partial(
        _write_partition, folder=target.uri(), archive_bytes=archive_bytes
    )
    sorted_chunks = chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    return materialize_and_cleanup(
        sorted_chunks.select(_CHUNK_SCHEMA.names).mapInArrow(
            write_partition, "path string, records bigint"
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc` and `.warc.gz` file, without opening any."""
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.format("binaryFile").load(folder).select("path")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the files listed in the `path` column into a chunk table.

    A record without a payload has one empty chunk. A truncated archive, or a payload that does
    not match its declared SHA-1 digest, fails the job.
    """
    read_files = partial(_read_files, chunk_bytes=chunk_bytes)
    paths = archives.select("path").repartition(get_shuffle_partitions(archives))
    return paths.mapInArrow(read_files, from_arrow_schema(_CHUNK_SCHEMA))


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Index each record as `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`.

    The length and digest are computed from the chunks. A revisit record takes them from the
    response it references, whose `page_id` is returned in `refers_to`.
    """
    records = materialize_and_cleanup(
        chunks.where("is_last").select(
            "record_id",
            header_field("Page-ID").try_cast("bigint").alias("page_id"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Refers-To").alias("original"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    payload_record_id = F.when(is_revisit, F.col("original")).otherwise(
        F.col("record_id")
    )
    payloads = records.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("holder_id"),
    )
    payload_refs = records.select(
        "page_id", "record_type", payload_record_id.alias("record_id")
    )
    return skew_aware_join(payload_refs, payloads, "record_id").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(is_revisit, F.col("holder_id")).alias("refers_to"),
    )


def _with_headers(
    records: DataFrame, refers_to: Column, captured_at: datetime | None
) -> DataFrame:
    is_revisit = F.isnotnull(refers_to)
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_head = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": refers_to,
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + F.length(stored_payload),
    }
    return records.withColumn("sha1", F.sha1("payload")).select(
        _format_header("WARC/1.1", fields).alias("header"),
        http_head.cast("binary").alias("http_head"),
        stored_payload.alias("payload"),
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header as `first_line`, the non-null fields, and a terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to RFC 4648 base32, mapping every ten hex digits to eight characters."""
    groups = [
        F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.concat(*groups), digits, alphabet)


def _field_pattern(name: str) -> str:
    return rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"


def _parse_header_field(header: str, name: str) -> str:
    match = re.search(_field_pattern(name), header)
    return match[1] if match else ""


def _iter_payload_chunks(
    header: str,
    http_head: bytes,
    read: Callable[[int], bytes],
    size: int,
    chunk_bytes: int,
) -> Iterator[_Chunk]:
    """Yield the chunks of a record whose payload is the next `size` bytes of a stream."""
    record_id = _parse_header_field(header, "WARC-Record-ID")
    hasher = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = read(end - start)
        if len(data) < end - start:
            raise ValueError(f"record {record_id} is cut short")
        hasher.update(data)
        running_digest = base64.b32encode(hasher.digest()).decode()
        yield _Chunk(
            record_id,
            chunk_no,
            header,
            http_head,
            data,
            end,
            running_digest,
            end == size,
        )


def _to_record_batches(chunks: Iterable[_Chunk]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk)
        buffered_bytes += len(chunk.header) + len(chunk.data)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)


def _chunk_records(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    def split_record(
        header: pa.Scalar, http_head: pa.Scalar, payload: pa.Scalar
    ) -> Iterator[_Chunk]:
        stream = pa.BufferReader(payload.as_buffer())
        return _iter_payload_chunks(
            header.as_py(), http_head.as_py(), stream.read, stream.size(), chunk_bytes
        )

    for batch in batches:
        yield from _to_record_batches(
            chain.from_iterable(map(split_record, *batch.columns))
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, which is unescaped and may use `s3a`."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    chunks = (
        _Chunk(*row)
        for batch in batches
        for start in range(0, len(batch), 64)
        for row in zip(
            *(column.to_pylist() for column in batch.slice(start, 64).columns)
        )
    )
    records = (record for _, record in groupby(chunks, attrgetter("record_id")))
    for archive_no, first_record in enumerate(records):
        filename = f"{TaskContext.get().partitionId():06}-{archive_no:04}.warc.gz"
        temp_path = f"{path}/.{filename}.{uuid4().hex}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for record_count, record in enumerate(chain([first_record], records), 1):
                _write_record(archive, record)
                if archive.tell() >= archive_bytes:
                    break
        fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {"path": [f"{folder}/{filename}"], "records": [record_count]}
        )


def _write_record(archive: BinaryIO, chunks: Iterator[_Chunk]) -> None:
    with gzip.GzipFile("", "wb", compresslevel=1, fileobj=archive, mtime=0) as member:
        for expected_no, (chunk_no, duplicates) in enumerate(
            groupby(chunks, attrgetter("chunk_no"))
        ):
            chunk = next(duplicates)
            if chunk_no != expected_no:
                break
            if chunk_no == 0:
                member.write(chunk.header.encode() + chunk.http_head)
            member.write(chunk.data)
            if chunk.is_last:
                member.write(_RECORD_TERMINATOR)
                return
    raise ValueError(f"record {chunk.record_id} lacks a chunk")


def _read_files(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, path = _resolve_filesystem(uri)
        with io.BufferedReader(fs.open_input_stream(path), 1 << 20) as archive:
            try:
                yield from _to_record_batches(_read_records(archive, chunk_bytes))
            except (OSError, ValueError) as error:
                raise ValueError(f"{uri}: {error}") from error


def _read_records(archive: BinaryIO, chunk_bytes: int) -> Iterator[_Chunk]:
    while raw_header := _read_header(archive, _MAX_HEAD_BYTES):
        if raw_header.isspace():
            continue
        if not raw_header.startswith(b"WARC/"):
            raise ValueError("a WARC header is missing")
        header = raw_header.decode(errors="replace")
        content_length = int(_parse_header_field(header, "Content-Length"))
        is_http = _parse_header_field(header, "Content-Type").startswith(
            "application/http"
        )
        http_head = (
            _read_header(archive, min(content_length, _MAX_HEAD_BYTES))
            if is_http
            else b""
        )
        for chunk in _iter_payload_chunks(
            header,
            http_head,
            archive.read,
            content_length - len(http_head),
            chunk_bytes,
        ):
            yield chunk
        _verify_payload_digest(chunk)


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, consuming at most `max_bytes`."""
    lines = []
    while line := stream.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _verify_payload_digest(last_chunk: _Chunk) -> None:
    """Raise if the payload does not match its declared SHA-1 digest.

    Revisit records are exempt because they declare another record's digest, and transfer-encoded
    records because their stored bytes differ from the decoded payload.
    """
    digest_match = re.fullmatch(
        "sha1:([A-Z2-7]{32})",
        _parse_header_field(last_chunk.header, "WARC-Payload-Digest"),
    )
    if not digest_match or digest_match[1] == last_chunk.digest_so_far:
        return
    is_transfer_encoded = b"\ntransfer-encoding:" in last_chunk.http_head.lower()
    if (
        _parse_header_field(last_chunk.header, "WARC-Type") != "revisit"
        and not is_transfer_encoded
    ):
        raise ValueError(
            f"the payload of record {last_chunk.record_id} does not match its digest"
        )
