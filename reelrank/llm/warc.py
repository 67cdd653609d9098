"""Web archives (WARC 1.1): one gzip member for each record.

The writer stores a payload once: of equal payloads the page with the
smallest id is a ``response`` record, and the others are ``revisit`` records
that name it.  The reader goes through an archive from start to end: it
decompresses in small steps, takes each record's length from its
Content-Length header and checks the digests.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.flat_files import read_whole, write_flat

STEP = 1 << 16
RECORDS_PER_FILE = 2000
RECORD_ID = "<urn:page:{}>"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record.  A revisit keeps the HTTP header, with the full
    payload's length, and leaves the payload out."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        header |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": RECORD_ID.format(refers_to)}
    header |= {"WARC-Block-Digest": f"sha1:{sha1_base32(block)}", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Write one record for each row of ``pages`` (``page_id``, a unique
    integer, ``url``, ``html``) to new archives in ``path``.

    Equal payloads of at least ``revisit_from`` bytes are stored once.  Null
    html is an empty payload, a null url an empty one.  An empty table gives
    archives without records.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    firsts = rows.where(F.octet_length("payload") >= revisit_from).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = rows.join(firsts, "digest", "left").select("page_id", "url", "payload", F.expr("nullif(first, page_id)").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                members = [record(*row, date) for row in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns))]
                # write_flat ends each row with a zero byte.  A member of under 16 MiB of data has one as its last byte; others get an empty member with one.
                yield pa.RecordBatch.from_arrays([pa.array([(m if m[-1] == 0 else m + EMPTY_MEMBER)[:-1] for m in members], pa.binary())], ["member"])

    write_flat(marked.mapInArrow(write, "member binary"), "member", b"\0", path, RECORDS_PER_FILE)


class Stream:
    """Decompressed bytes of a run of gzip members, read in order."""

    def __init__(self, data: bytes):
        self.data, self.at, self.ready = memoryview(data), 0, bytearray()
        self.member = zlib.decompressobj(31)
        self.left = b""

    def fill(self) -> bool:
        """Decompress one more step; False at the end."""
        while True:
            if self.member.eof:
                self.left = self.member.unused_data
                self.member = zlib.decompressobj(31)
            if not self.left:
                self.left = bytes(self.data[self.at : self.at + STEP])
                self.at += STEP
                if not self.left:
                    return False
            got = self.member.decompress(self.left, STEP)
            self.left = self.member.unconsumed_tail
            if got:
                self.ready += got
                return True

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self.fill():
                raise EOFError("the archive ends inside a record")
        out = bytes(self.ready[:n])
        del self.ready[:n]
        return out

    def header(self) -> str | None:
        """The next header block without its blank line; None at the end."""
        looked = 0
        while (end := self.ready.find(b"\r\n\r\n", looked)) < 0:
            looked = max(0, len(self.ready) - 3)
            if not self.fill():
                if self.ready:
                    raise EOFError("the archive ends inside a header")
                return None
        return self.take(end + 4)[:-4].decode("utf-8", "replace")


def fields(header: str) -> dict[str, str]:
    """A header's fields by lower-case name."""
    pairs = (line.partition(":") for line in header.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(data: bytes) -> Iterator[dict]:
    """The records of one archive in order; see :func:`read_archives`."""
    stream = Stream(data)
    try:
        while (header := stream.header()) is not None:
            head = fields(header)
            block = stream.take(int(head["content-length"]))
            stream.take(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            kind = head.get("warc-type")
            length = int(fields(http.decode("latin-1")).get("content-length", len(payload))) if kind == "revisit" else len(payload)
            stated = head.get("warc-payload-digest", "").removeprefix("sha1:")
            intact = head.get("warc-block-digest", "").removeprefix("sha1:") in ("", sha1_base32(block))
            if kind == "response":
                digest = sha1_base32(payload)
                intact = intact and stated in ("", digest)
            else:
                digest = stated
            yield {"record_id": head.get("warc-record-id"), "record_type": kind, "target_uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to"), "payload_bytes": length, "payload_digest": digest, "intact": intact, "payload": payload if kind == "response" else None}
    except (EOFError, KeyError, ValueError, zlib.error):
        yield {"intact": False}


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row for each record of the archives in ``path``: ``record_id,
    record_type, target_uri, refers_to, payload_bytes, payload_digest,
    intact``, and ``payload`` if asked for.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base32) describe the
    full payload, also for revisits.  ``intact`` is false if a digest does not
    match.  Where an archive is damaged, one row with only ``intact`` = false
    stands for the rest of it.  Spark hands each archive to its task whole.
    """
    names = ["record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "intact"] + ["payload"] * with_payload
    kinds = [pa.int64() if n == "payload_bytes" else pa.bool_() if n == "intact" else pa.binary() if n == "payload" else pa.string() for n in names]

    def rows(found: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in found], t) for n, t in zip(names, kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                found = []
                for r in records(content.as_buffer()):
                    if not with_payload:
                        r.pop("payload", None)
                    found.append(r)
                    if len(found) == 500:
                        yield rows(found)
                        found = []
                if found:
                    yield rows(found)

    schema = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, payload_digest string, intact boolean" + ", payload binary" * with_payload
    return read_whole(spark, path).select("content").mapInArrow(read, schema)
