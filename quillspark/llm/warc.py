"""Web archives (WARC 1.1, one gzip member per record): writing pages and reading records."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, LongType, StringType, StructField,
                               StructType)

from quillspark.llm.storage import stored
from quillspark.session import job_dir

ARCHIVE_BYTES = 1 << 30
CHUNK_BYTES = 1 << 18
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = StructType([
    StructField("record_id", StringType()), StructField("record_type", StringType()),
    StructField("uri", StringType()), StructField("refers_to", StringType()),
    StructField("payload_bytes", LongType()), StructField("payload_digest", StringType()),
    StructField("verified", BooleanType()), StructField("payload", BinaryType())])


def record(record_id: str, uri: str, date: str, payload: bytes, digest: str,
           refers_to: str | None) -> bytes:
    """One record as a gzip member. With ``refers_to`` it is a revisit, which has the HTTP header
    but not the payload. ``digest`` is the payload's SHA-1 in hexadecimal digits."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if refers_to else http + payload
    header = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date, "WARC-Target-URI": uri,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    if refers_to:
        header |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytearray]:
    """The content of each gzip member of a stream, unpacked a chunk at a time."""
    unpacker, content = zlib.decompressobj(31), bytearray()
    chunk = stream.read(CHUNK_BYTES)
    while chunk:
        content += unpacker.decompress(chunk)
        chunk = unpacker.unused_data
        if unpacker.eof:
            yield content
            unpacker, content = zlib.decompressobj(31), bytearray()
        chunk = chunk or stream.read(CHUNK_BYTES)
    if content:
        raise ValueError("the archive ends within a record")


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _digest(value: str) -> str:
    """A digest header's value in hexadecimal digits; archives have it in base 32 or 16."""
    value = value.removeprefix("sha1:")
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def read_record(content: bytearray) -> tuple:
    """The columns of ``RECORDS`` for one record. ``verified`` tells whether the payload has its
    digest; it is null where there is no payload or no digest."""
    start = content.index(b"\r\n\r\n") + 4
    header = _fields(content[:start - 4])
    end = start + int(header["content-length"])
    if not content.startswith(b"WARC/") or len(content) < end:
        raise ValueError("not a whole WARC record")
    body, http = memoryview(content)[start:end], {}
    if header.get("content-type", "").startswith("application/http"):
        split = content.index(b"\r\n\r\n", start, end) + 4
        http, body = _fields(content[start:split - 4]), memoryview(content)[split:end]
    told = _digest(header["warc-payload-digest"]) if "warc-payload-digest" in header else None
    names = [header.get(k) for k in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")]
    record_id, kind, uri, refers_to = (n and n.removeprefix("<").removesuffix(">") for n in names)
    if kind == "revisit":
        size = http.get("content-length")
        return record_id, kind, uri, refers_to, size and int(size), told, None, None
    found = hashlib.sha1(body).hexdigest()
    return (record_id, kind, uri, refers_to, len(body), found, None if told is None else told == found,
            bytes(body))


def write_archives(pages: DataFrame, date: str, least_revisit: int = 1000, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per page into archives in the cluster's shared folder; return their paths.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the largest id
    holds the payload and the others revisit it. Null payloads are empty; pages without an id have
    records without one. Each task writes archives of its own under new names, of up to
    ``ARCHIVE_BYTES``, and only those of tasks that finished are returned.
    """
    pages = pages.select(
        F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("number"),
        F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    shared = stored(pages.filter(F.octet_length("payload") >= least_revisit).groupBy("digest")
                    .agg(F.max("number").alias("first"), F.count("*").alias("n"))
                    .filter("n > 1").select("digest", "first"), "shared-payloads")
    refers = F.when(F.col("number").isNull() | (F.col("number") < F.col("first")),
                    F.col("first").cast("string"))
    records = pages.join(shared, "digest", "left").select(
        "id", "url", "payload", "digest", refers.alias("refers_to"))
    folder = job_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, written, names = None, 0, []
        for batch in batches:
            for page in batch.to_pylist():
                if out is None or written >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, written = files.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
                refers_to = page["refers_to"]
                packed = record(f"urn:page:{page['id'] or ''}", quote(page["url"], safe=":/?#[]@!$&'()*+,;=%"),
                                date, page["payload"], page["digest"],
                                f"urn:page:{refers_to}" if refers_to else None)
                written += out.write(packed) or len(packed)
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array([f"{folder}/{n}" for n in names], pa.string())})

    return stored(records.mapInArrow(write, "path string"), "archive-list")


def read_archives(paths: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records (``RECORDS``) of the archives whose paths are the first column of ``paths``.

    Tasks read archives from start to end and hold one record at a time.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = RECORDS.names
        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.bool_(), pa.binary()]
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, root = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with files.open_input_stream(root, compression=None) as stream:
                for content in members(stream):
                    row = read_record(content)
                    rows.append(row if with_payload else (*row[:-1], None))
                    held += len(row[-1] or b"") * with_payload
                    if held > 8 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)

    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORDS)
