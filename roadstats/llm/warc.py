"""Web archives: one gzip member per record, written in parallel and read in sequence.

A page is stored once.  Pages with the same content are "revisit" records, which
keep the HTTP header and point to the "response" record that has the content.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.sources.staging import stage

# An archive is closed once it holds this many compressed bytes.
ARCHIVE_BYTES = 64 << 20
_CHUNK = 1 << 16
_SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """An archive that breaks off or isn't framed as it should be."""


def digest(payload: bytes) -> str:
    """The SHA-1 digest of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None = None, date: str = "1970-01-01T00:00:00Z", level: int = 3) -> bytes:
    """A record as one gzip member: a response with its payload, or a revisit of the record it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _SAME_CONTENT}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
               "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _Member:
    """One gzip member of a stream, unpacked as far as it is asked for."""

    def __init__(self, stream: BinaryIO, packed: bytes):
        self.stream, self.packed, self.unpacked = stream, packed, b""
        self.unpacker = zlib.decompressobj(31)

    def more(self) -> bool:
        """Unpack another piece; false at the end of the member."""
        if self.unpacker.eof:
            return False
        packed = self.packed or self.stream.read(_CHUNK)
        if not packed:
            raise ArchiveError("the archive ends inside a record")
        try:
            self.unpacked += self.unpacker.decompress(packed, _CHUNK)
        except zlib.error as error:
            raise ArchiveError(f"a record can't be unpacked: {error}") from error
        self.packed = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        while mark not in self.unpacked:
            if not self.more():
                raise ArchiveError("a record has no end of its header")
        found, _, self.unpacked = self.unpacked.partition(mark)
        return found

    def take(self, size: int) -> bytes:
        parts, have = [], 0
        while have < size:
            if not self.unpacked and not self.more():
                raise ArchiveError("a record is shorter than its Content-Length")
            parts.append(self.unpacked[:size - have])
            have += len(parts[-1])
            self.unpacked = self.unpacked[len(parts[-1]):]
        return b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record, in order, holding one record at a time."""
    packed = b""
    while packed := packed or stream.read(_CHUNK):
        member = _Member(stream, packed)
        fields = _fields(member.until(b"\r\n\r\n"))
        if not fields.get("content-length", "").isdigit():
            raise ArchiveError("a record has no Content-Length")
        block = member.take(int(fields["content-length"]))
        if member.take(4) != b"\r\n\r\n":
            raise ArchiveError("a record is longer than its Content-Length")
        while member.more():
            pass
        if member.unpacked:
            raise ArchiveError("a gzip member holds more than one record")
        yield fields, block
        packed = member.packed


def _write(folder: str):
    """Write a partition's records to archives of their own names; a task that runs again writes new ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, size, records = None, "", 0, 0
        for batch in batches:
            for record_id, url, payload, refers_to in zip(*(batch.column(c) for c in ("id", "url", "payload", "refers_to"))):
                if out is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = make_record(record_id.as_py(), url.as_py(), payload.as_py() or b"", refers_to.as_py())
                out.write(record)
                size, records = size + len(record), records + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([records], pa.int64())})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([records], pa.int64())})

    return run


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
                   least_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page to archives in ``folder``; returns their ``path`` and number of ``records``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, that
    with the smallest id has the payload and the others revisit it.  A null
    payload is empty; a page without a URL has no target.  Rows that share the
    smallest id are all stored in full, as are rows without an id.  The folder must be
    one that all executors reach, such as a local, S3, GCS or HDFS address.
    """
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(payload_column).cast("binary"), F.lit("").cast("binary")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.where(F.length("payload") >= least_revisit_bytes).groupBy("digest").agg(F.min("page").alias("first"))
    records = rows.join(first, "digest", "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page").cast("string"), F.lit(""))).alias("id"), "url", "payload",
        F.when(F.col("page") != F.col("first"), F.concat(F.lit("urn:page:"), F.col("first").cast("string"))).alias("refers_to"))
    return stage(records.mapInArrow(_write(folder), "path string, records long"), "archives")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest", "verified", "payload"]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.bool_(), pa.binary()]

    def send(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        for path in batch.column(0).to_pylist():
            store, place = pyarrow.fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(place, compression=None) as stream:
                for fields, block in read_records(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    kind, stated = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    whole = fields.get("warc-block-digest", "").removeprefix("sha1:") == digest(block)
                    size = _fields(head).get("content-length", "") if kind == "revisit" else str(len(payload))
                    rows.append((fields.get("warc-record-id", "").strip("<>"), kind, fields.get("warc-target-uri"),
                                 fields.get("warc-refers-to", "").strip("<>") or None, int(size) if size.isdigit() else None, stated,
                                 whole and (kind == "revisit" or stated == digest(payload)), None if kind == "revisit" else payload))
                    held += len(block)
                    if held >= 1 << 22:
                        yield send(rows)
                        rows, held = [], 0
            if rows:
                yield send(rows)


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives listed in column ``path``, each archive read in sequence.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also
    for a revisit, whose ``payload`` is null.  ``verified`` tells whether the
    content matches its digests.  A broken archive raises ``ArchiveError``.
    """
    count = max(1, archives.count())
    return archives.select("path").repartition(count, "path").mapInArrow(
        _read, "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, verified boolean, payload binary")
