"""Web archives (WARC 1.1) compressed with a dictionary of their own.

Every archive starts with a skippable Zstandard frame that holds a dictionary
built from its first records; each record then is a frame by itself, small
because shared page furniture is in the dictionary, and readable alone.  Of pages
with equal content one is archived whole, the others as revisits of it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.llm.shared_files import listed, new_file, one_task_each, open_file
from aerograph.session import Scratch
from aerograph.sources.tables import read_table

LEAST_SHARED = 100       # bytes from which equal payloads are stored once
SAMPLE_BYTES = 2_000_000  # records that a dictionary is built from
DICTIONARY_BYTES = 64_000
DICTIONARY_FRAME = 0x184D2A5D
LEVEL = 3
CAPTURED = "1970-01-01T00:00:00Z"      # for pages without a known time
NO_ID = "none"           # stands for a null page id
RESPONSE = "application/http;msgtype=response"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str = CAPTURED) -> bytes:
    """One response, or revisit if ``refers_to`` names the page archived whole."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    # A control character in an address would end the header line.
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{NO_ID if page_id is None else page_id}>",
            f"WARC-Target-URI: {address}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += [f"Content-Type: {RESPONSE}", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    def fields(part: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in part.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the records share, or none if they are too few to tell."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


def archive(records: Iterator[bytes], out) -> int:
    """Write records to an open file; returns their number."""
    first, size, count = [], 0, 0
    for data in records:
        first.append(data)
        size += len(data)
        if size >= SAMPLE_BYTES:
            break
    words = build_dictionary(first)
    if words is not None:
        raw = words.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
    compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=words).compress
    for part in (first, records):
        for data in part:
            out.write(compress(data))
            count += 1
    return count


def frames(source) -> Iterator[bytes]:
    """The records of an open archive, one after the other."""
    start = source.read(8)
    words = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        words = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", start)[1]))
        start = b""
    context = zstandard.ZstdDecompressor(dict_data=words)
    frame, parts = context.decompressobj(), []
    while data := start or source.read(1 << 16):
        start = b""
        while data:
            parts.append(frame.decompress(data))
            data = frame.unused_data
            if frame.eof:
                yield b"".join(parts)
                frame, parts = context.decompressobj(), []


def revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, refers_to)`` of pages whose payload a smaller ``page_id`` has as well."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.where(F.octet_length("html") >= LEAST_SHARED).select("page_id", F.sha2(payload, 256).alias("digest"))
    shared = keyed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(shared, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages (page_id, url, html)`` in ``folder``; returns ``file, n_records`` of each archive."""
    rows = pages.select("page_id", "url", "html").join(revisits(pages), "page_id", "left")

    def run(batches):
        records = (record(*row) for batch in batches for small in range(0, batch.num_rows, 500)
                   for row in zip(*(c.to_pylist() for c in batch.slice(small, 500).columns)))
        one = next(records, None)
        if one is not None:
            path, out = new_file(folder, ".warc.zst")
            with out:
                count = archive(chain([one], records), out)
            yield pa.RecordBatch.from_pydict({"file": [path], "n_records": pa.array([count], pa.int64())})

    return listed(rows.mapInArrow(run, "file string, n_records long"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """``page_id, url, payload_bytes, payload_digest, record_type, refers_to`` of every archived record.

    Size and digest of a response are taken from its payload, those of a revisit from its headers.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def rows(path: str):
        with open_file(path) as source:
            for data in frames(source):
                warc, http, payload = read_record(data)
                ids = [warc.get(k, "")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To")]
                number = [None if x in ("", NO_ID) else int(x) for x in ids]
                kind, digest = warc["WARC-Type"], warc["WARC-Payload-Digest"].removeprefix("sha256:")
                size = int(http["Content-Length"])
                if kind == "response":
                    digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
                yield number[0], warc["WARC-Target-URI"], size, digest, kind, number[1]

    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                found = list(rows(path))        # short rows, without the payloads
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    return one_task_each(files.select("file")).mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read the archives back; see ``read_archives``.

    Null pages count as empty.  Payloads under 100 bytes are always archived whole,
    and so are repeated rows of the page that others refer to, and pages without an id.
    """
    target = Scratch(spark, "warc").path("pages")
    return read_archives(write_archives(read_table(spark, folder, "pages"), target))
