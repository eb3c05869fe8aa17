"""Web archives (WARC 1.1) written from, and read into, tables.

Payloads are handled in chunks on both ways, so that the memory of a task does
not depend on the size of a record. Reading gives one row for each chunk, with
the digest of the payload up to there.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.config import work_dir
from snaptally.llm.tables import bound_batches, file_system, saved

CHUNK_BYTES = 1 << 20
RECORD_ID = "<urn:x-page:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = (
    "record_id string, record_type string, refers_to string, chunk_number long, chunk binary, "
    "payload_bytes long, payload_digest string, is_last boolean"
)


def _base32(digest: hashlib._Hash) -> str:
    return base64.b32encode(digest.digest()).decode()


def _write_record(out: BinaryIO, page_id, url: str | None, refers_to, is_revisit: bool, payload: memoryview, date: str) -> None:
    digest = hashlib.sha1()
    for at in range(0, len(payload), CHUNK_BYTES):
        digest.update(payload[at : at + CHUNK_BYTES])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if is_revisit else 'response'}",
        f"WARC-Record-ID: {RECORD_ID.format('' if page_id is None else page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{_base32(digest)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if is_revisit else len(payload))}",
    ]
    if is_revisit:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {RECORD_ID.format(refers_to)}"]
    # Each record is a gzip member of its own, so that a reader can start at any.
    member = zlib.compressobj(3, wbits=31)
    out.write(member.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http))
    if not is_revisit:
        for at in range(0, len(payload), CHUNK_BYTES):
            out.write(member.compress(payload[at : at + CHUNK_BYTES]))
    out.write(member.compress(b"\r\n\r\n") + member.flush())


def _archive_writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}.warc.gz"
        partial = f"{root}/.{name}.{task.taskAttemptId()}"
        out, records = None, 0
        for batch in batches:
            out = out or files.open_output_stream(partial, compression=None)
            small = (batch.column(name).to_pylist() for name in ("page_id", "url", "refers_to", "is_revisit"))
            for page_id, url, refers_to, is_revisit, html in zip(*small, batch.column("html")):
                payload = memoryview(html.as_buffer() if html.is_valid else b"")
                _write_record(out, page_id, url, refers_to, is_revisit, payload, date)
            records += batch.num_rows
        if out is not None:
            out.close()
            files.move(partial, f"{root}/{name}")
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([records])], names=["archive", "records"])

    return write


def write_archives(
    pages: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    out_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write each page as a WARC record; returns ``archive`` and ``records`` for each file.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, those
    with the smallest id are response records and the others revisit records,
    which hold no payload. A null html is an empty payload. A page without id
    revisits any page with one; pages without id alone are all responses.
    """
    spark = pages.sparkSession
    out_dir = out_dir or work_dir(spark, "llm/archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html")).withColumn(
        "digest", F.sha1(F.coalesce(F.col("html"), F.lit("")))
    )
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    again = ~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull()
    large = F.coalesce(F.octet_length("html"), F.lit(0)) >= min_revisit_bytes
    records = rows.join(first, "digest").select(
        "page_id", "url", F.when(again & large, F.col("first_id")).alias("refers_to"), (again & large).alias("is_revisit"), "html"
    )
    files, root = file_system(out_dir)
    files.create_dir(root, recursive=True)
    return saved(records.mapInArrow(_archive_writer(out_dir, date), "archive string, records long"), "archives")


def _headers(file: BinaryIO, left: int | None = None) -> tuple[dict[str, str], int]:
    """The header fields up to the next empty line, and the bytes read, at most ``left``."""
    fields, size = {}, 0
    while line := file.readline(CHUNK_BYTES if left is None else min(left - size, CHUNK_BYTES)):
        size += len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def _next_record(file: BinaryIO) -> dict[str, str] | None:
    """The header of the next record, after the empty lines that end the one before."""
    while line := file.readline(CHUNK_BYTES):
        if line.startswith(b"WARC/"):
            return _headers(file)[0]
        if line.strip():
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
    return None


def read_chunks(file: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of :data:`CHUNK_SCHEMA` for every record of an uncompressed WARC stream.

    The payload of an HTTP message is what follows its head, as it was sent; that
    of any other record is its whole block.
    """
    while head := _next_record(file):
        record = head.get("warc-record-id"), head.get("warc-type"), head.get("warc-refers-to")
        left, http = int(head["content-length"]), {}
        if head.get("content-type", "").lower().startswith("application/http"):
            http, http_size = _headers(file, left)
            left -= http_size
        if record[1] == "revisit":
            size = http.get("content-length", "")
            digest = head.get("warc-payload-digest", "").rpartition(":")[2]
            yield (*record, 0, None, int(size) if size.isdecimal() else None, digest or None, True)
        digest, size, number = hashlib.sha1(), 0, 0
        while left or not number:
            chunk = file.read(min(left, chunk_bytes))
            if left and not chunk:
                raise EOFError(f"{record[0]} ends {left} bytes too early")
            digest.update(chunk)
            left, size, number = left - len(chunk), size + len(chunk), number + 1
            if record[1] != "revisit":
                yield (*record, number - 1, chunk, size, _base32(digest), left == 0)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The chunk table of the WARC files named in ``archives.archive``.

    One row for each chunk of a record: ``record_id``, ``record_type``,
    ``refers_to``, ``chunk_number`` from 0, the ``chunk`` (null unless
    ``with_payload``), and ``payload_bytes`` and ``payload_digest`` (base32
    SHA-1) of the payload up to the end of the chunk. ``is_last`` marks a
    record's last chunk. An empty payload has one empty chunk; a revisit has one
    without payload and states the size and digest of the payload it stands for,
    or null where its header does not.

    Records of every type are read, also those that hold no HTTP message, such as
    ``warcinfo`` and ``metadata``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    bound_batches(archives.sparkSession)
    schema = archives.sparkSession.createDataFrame([], CHUNK_SCHEMA).schema
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                files, path = file_system(archive)
                rows, held = [], 0
                with files.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream:
                    for row in read_chunks(stream):
                        held += len(row[4] or b"") if with_payload else 0
                        rows.append(row if with_payload else (*row[:4], None, *row[5:]))
                        if held >= 8 * CHUNK_BYTES or len(rows) >= 5000:
                            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
                            rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    count = max(archives.count(), 1)
    return archives.select("archive").repartition(count).mapInArrow(read, schema)


def page_id_of(record_id: str) -> Column:
    """The page id inside a record id that :func:`write_archives` made; null if it had none."""
    pattern = re.escape(RECORD_ID).replace(r"\{\}", "(.+)")
    return F.nullif(F.regexp_extract(record_id, pattern, 1), F.lit(""))
