"""Write crawled pages as WARC archives and read them back.

Each record is a gzip member of its own.  The reader takes an archive in order, decompresses it
a piece at a time, frames records by their content length and verifies payload digests, so it
never holds more than one record.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.session import materialize, scratch_path

#: An archive that has reached this size is followed by another one.
ARCHIVE_BYTES = 1 << 30
PIECE = 1 << 18
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK = b"\r\n\r\n"


class Record(NamedTuple):
    """``headers`` have lower-case names; ``http`` are those of the archived response."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def write_record(page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; a revisit holds the response's headers without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + BLANK
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page}", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        **({"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT} if refers_to else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + BLANK + block + BLANK) + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.decode().strip().lower(): value.decode().strip() for name, _, value in pairs}


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """All records of an archive in order.  Raises ValueError where one is damaged or cut off."""
    packed = archive.read(PIECE)
    while packed:
        unpacker, held, need, fields = zlib.decompressobj(31), bytearray(), None, {}
        while not unpacker.eof:
            if not packed and not (packed := archive.read(PIECE)):
                raise ValueError("archive ends within a record")
            try:
                held += unpacker.decompress(packed, PIECE)
            except zlib.error as e:
                raise ValueError(f"damaged record: {e}") from e
            packed = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
            if need is None and (at := held.find(BLANK)) >= 0:
                fields = _fields(bytes(held[:at]))
                need = int(fields["content-length"])
                del held[: at + len(BLANK)]
            if need is not None and len(held) > need + len(BLANK):
                raise ValueError("record is longer than its content length")
        if need is None or len(held) != need + len(BLANK) or held[need:] != BLANK:
            raise ValueError("record differs from its content length")
        http, _, payload = bytes(held[:need]).partition(BLANK)
        if fields["warc-type"] == "response" and f"sha256:{hashlib.sha256(payload).hexdigest()}" != fields["warc-payload-digest"]:
            raise ValueError(f"payload of {fields['warc-record-id']} differs from its digest")
        yield Record(fields, _fields(http), payload)
        packed = packed or archive.read(PIECE)


def write_archives(
    spark: SparkSession, pages: DataFrame, folder: str, min_shared: int = 100, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> DataFrame:
    """Write a record for each page below ``folder`` and return the ``path`` of every archive.

    Of pages with equal payloads of at least ``min_shared`` bytes, the one with the smallest id
    is a response and the others are revisits of it.  A null payload is empty.  ``folder`` is
    one that all executors reach.  An archive's name is new for each attempt of a task, and
    only those of completed tasks are returned, so a lost executor leaves no trace in them.
    Ids are unique integers.  Other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = (
        rows.where(F.octet_length("payload") >= min_shared)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("digest", "first")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        paths, out = [], None
        for batch in batches:
            for page, url, payload, digest, first in zip(*(batch.column(c) for c in ("id", "url", "payload", "digest", "first"))):
                if out is None:
                    paths.append(f"{folder}/pages-{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(f"{base}/{paths[-1].rpartition('/')[2]}")
                refers_to = str(first) if first.is_valid and first.as_py() != page.as_py() else None
                out.write(write_record(str(page), url.as_py(), payload.as_py(), digest.as_py(), refers_to, date))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.record_batch([pa.array(paths, pa.string())], ["path"])

    # Stored, so the join knows its size, and pages only move if there are many shared payloads.
    joined = rows.join(materialize(spark, first, "shared-payloads"), "digest", "left")
    return materialize(spark, joined.select("id", "url", "payload", "digest", "first").mapInArrow(write, "path string"), "archives")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """A row per record of the archives at ``path``.

    ``page_id``, ``url``, ``record_type``, ``refers_to`` (null but for revisits),
    ``payload_bytes`` and ``payload_digest`` of the full payload, and ``payload``, which is null
    for revisits and without ``with_payload``.  Each archive is one task's work.
    """

    def page(name: str | None) -> int | None:
        return int(name.removeprefix("<urn:page:").removesuffix(">")) if name else None

    def batch(records: list[Record]) -> pa.RecordBatch:
        kind = [r.headers["warc-type"] for r in records]
        columns = {
            "page_id": pa.array([page(r.headers["warc-record-id"]) for r in records], pa.int64()),
            "url": pa.array([r.headers["warc-target-uri"] for r in records]),
            "record_type": pa.array(kind),
            "refers_to": pa.array([page(r.headers.get("warc-refers-to")) for r in records], pa.int64()),
            "payload_bytes": pa.array([int(r.http["content-length"]) for r in records], pa.int64()),
            "payload_digest": pa.array([r.headers["warc-payload-digest"].removeprefix("sha256:") for r in records]),
            "payload": pa.array([r.payload if with_payload and k == "response" else None for r, k in zip(records, kind)], pa.binary()),
        }
        return pa.record_batch(list(columns.values()), list(columns))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            system, name = FileSystem.from_uri(path)
            with system.open_input_stream(name) as archive:
                held, size = [], 0
                for record in read_records(archive):
                    held.append(record)
                    size += len(record.payload)
                    if size >= 1 << 22 or len(held) >= 1000:
                        yield batch(held)
                        held, size = [], 0
                if held:
                    yield batch(held)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return archives.repartition(max(1, archives.count())).mapInArrow(read, schema)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the session's shared storage."""
    folder = scratch_path(spark, "warc")
    return folder if ":" in folder else f"file://{folder}"
