"""Web archives (WARC 1.1), written and read in parallel.

Each record is a gzip member of its own. Pages with the same payload are stored
once; the others refer to it. The reader splits archives into byte ranges: a
task looks for the gzip magic in its range, accepts a place where a member
decodes to a WARC header, and reads the records that begin inside the range, the
last one to its end.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.storage import stored
from tablelearn.session import fresh_path
from tablelearn.sources.tables import read_table

#: Payloads of at least so many bytes are stored once.
SHARED_BYTES = 100

#: Bytes of archive that one reading task owns.
SPLIT_BYTES = 32 << 20

_BLOCK = 1 << 16
_MAGIC = b"\x1f\x8b\x08"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def arrow_address(path: str) -> str:
    """A path as Spark writes it, in the spelling that Arrow's file systems take."""
    return re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", path))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, with or without a scheme.

    On S3 the tasks sign in as Arrow does, by environment variables or the
    machine's role; Spark's own ``fs.s3a`` settings do not reach them.
    """
    return fs.FileSystem.from_uri(arrow_address(path))


def record_bytes(key: int, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One record as a gzip member; ``original`` is the key of the page it revisits."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{key}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if original is not None:
        lines += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {_REVISIT}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page, one archive for each task, and list the archives.

    ``pages`` needs page_id (not null), url and html; a null html is an empty
    payload. Of pages with equal payloads of ``SHARED_BYTES`` or more, that with
    the smallest page_id holds it. Returns (path, bytes) of the archives that
    finished tasks wrote; what a lost task left behind is not listed.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    shared = (
        pages.where(F.octet_length("html") >= SHARED_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
        .select("digest", "original")
    )
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.join(shared, "digest", "left").select("page_id", "url", "html", "digest", "original")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name, size, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                    original = row["original"] if row["original"] != row["page_id"] else None
                    member = record_bytes(row["page_id"], row["url"], row["html"].encode("utf-8"), row["digest"], original, date)
                    out.write(member)
                    size += len(member)
        if out is not None:
            out.close()
            yield pa.record_batch({"path": pa.array([f"{folder}/{name}"]), "bytes": pa.array([size], pa.int64())})

    return stored(rows.mapInArrow(work, "path string, bytes long"), "archives")


class _Archive:
    """An archive read from any place on."""

    def __init__(self, path: str) -> None:
        system, name = _open(path)
        self.file = system.open_input_file(name)
        self.size = self.file.size()

    def record(self, at: int) -> tuple[dict[str, str], bytes, int] | None:
        """Header, block and end of the record at a place, or None if there is none."""
        unpacker, parts, place, checked = zlib.decompressobj(31), [], at, False
        while not unpacker.eof:
            data = self.file.read_at(min(_BLOCK, self.size - place), place) if place < self.size else b""
            if not data:
                return None
            place += len(data)
            try:
                parts.append(unpacker.decompress(data))
            except zlib.error:
                return None
            if not checked and sum(map(len, parts)) >= 7:
                if not b"".join(parts).startswith(b"WARC/1."):
                    return None
                checked = True
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "replace").split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        if not lines[0].startswith("WARC/1.") or not fields.get("content-length", "").isdigit():
            return None
        return fields, block[: int(fields["content-length"])], place - len(unpacker.unused_data)

    def find(self, at: int, end: int) -> int:
        """The next gzip magic that begins before ``end``, or ``end``."""
        while at < end:
            data = self.file.read_at(min(_BLOCK, end - at) + len(_MAGIC) - 1, at)
            found = data.find(_MAGIC)
            if found >= 0:
                return min(at + found, end)
            at += _BLOCK
        return end

    def records(self, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
        """The records that begin in the byte range."""
        at = self.find(start, end)
        while at < end:
            record = self.record(at)
            if record is None:
                at = self.find(at + 1, end)
            else:
                yield record[0], record[1]
                at = record[2] if record[2] < end and self.file.read_at(3, record[2]) == _MAGIC else self.find(record[2], end)


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records of archives listed as (path, bytes).

    Returns record_id, record_type, target_uri, refers_to, payload (null for a
    revisit), payload_bytes and payload_digest. Bytes that belong to no record
    are skipped.
    """
    ranges = archives.where("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start")
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held: list[dict] = []
                size = 0
                for fields, block in _Archive(row["path"]).records(row["start"], row["start"] + split_bytes):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields.get("warc-type") == "revisit"
                    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
                    held.append({
                        "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
                        "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
                        "payload": None if revisit else payload,
                        "payload_bytes": int(length[1]) if revisit and length else len(payload),
                        "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
                    })
                    size += len(block)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema=_RECORDS)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=_RECORDS)

    schema = "record_id string, record_type string, target_uri string, refers_to string, payload binary, payload_bytes long, payload_digest string"
    parts = max(1, ranges.count())  # a task for each range
    return ranges.repartition(parts).mapInArrow(work, schema)


_RECORDS = pa.schema(
    [(c, pa.string()) for c in ("record_id", "record_type", "target_uri", "refers_to")]
    + [("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and describe them as read back."""
    archives = write_archives(read_table(spark, data_dir, "pages"), fresh_path(spark, "warc"))
    key = r"<urn:page:(-?\d+)>"
    return read_archives(archives).select(
        F.regexp_extract("record_id", key, 1).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), F.regexp_extract("refers_to", key, 1).cast("long")).alias("refers_to"),
    )
