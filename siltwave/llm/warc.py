"""Writing and reading web archives in the WARC format, compressed with Zstandard.

An archive starts with a skippable frame that holds a compression dictionary;
every record after it is a frame of its own.  Spark writes and reads the files,
so they can lie in any store it reaches, and a lost task leaves none behind.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
# Spark's text writer puts a separator after every row.  An empty skippable
# frame is one that readers of Zstandard files pass over.
SEPARATOR = "P*M\x18\0\0\0\0"
DICTIONARY_SAMPLES, DICTIONARY_BYTES = 200, 32_768
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:page:{}>"


def _dictionary(payloads: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads).as_bytes()
    except zstandard.ZstdError:  # too few or too small samples: their own bytes serve as the dictionary
        return b"".join(payloads)[:DICTIONARY_BYTES] or b"<html></html>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record; a revisit carries the headers of its response but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: {_ID.format('' if page_id is None else page_id)}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="".join(map(chr, range(0x21, 0x7F))).replace("%", "")))
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_ID.format(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, location: str, least_revisit_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to archives in a new folder.

    A null html is an empty payload and a null url is left out.  Of the pages
    with equal payloads of at least ``least_revisit_bytes``, the one with the
    largest page_id is the response and the others are revisits of it; rows
    that repeat that page_id are responses too.  A page without a page_id is
    always a response.  One archive is written per task.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url"), html.alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    ids = (keyed.where(F.octet_length("html") >= least_revisit_bytes).select("page_id", digest.alias("digest"))
           .where(F.col("page_id").isNotNull()).distinct())
    responses = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    revisits = ids.join(responses, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to")
    records = keyed.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left")

    samples = [bytes(r[0]) for r in keyed.where(F.length("html") > 0).select(F.col("html").cast("binary")).limit(DICTIONARY_SAMPLES).collect()]
    words = _dictionary(samples)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words))
        opened = False
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                out = [] if opened else [struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words]
                opened = True
                for page_id, url, payload, refers_to in zip(*(part[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                    out.append(compressor.compress(record(page_id, url, payload.encode(), refers_to, date)))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["frame"])

    (records.select("page_id", "url", "html", "refers_to").mapInArrow(frames, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(location))


def frame_end(data: memoryview, start: int) -> int:
    """Where the Zstandard frame that begins at ``start`` ends, from its header and block sizes."""
    flags = data[start + 4]
    single = flags >> 5 & 1
    at = start + 5 + (1 - single) + (0, 1, 2, 4)[flags & 3] + (single, 2, 4, 8)[flags >> 6]
    last = False
    while not last:
        if at + 3 > len(data):
            raise ValueError("truncated frame")
        block = int.from_bytes(data[at:at + 3], "little")
        last = bool(block & 1)
        at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
    at += 4 * (flags >> 2 & 1)
    if at > len(data):
        raise ValueError("truncated frame")
    return at


def archive_records(data: bytes) -> Iterator[bytes]:
    """The records of one archive, each decoded from its own frame."""
    data = memoryview(data).cast("B")
    magic, size = struct.unpack_from("<II", data) if len(data) >= 8 else (0, 0)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    words = bytes(data[8:8 + size])
    if words[:4] == FRAME_MAGIC:
        words = zstandard.ZstdDecompressor().decompress(words)
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
    at = 8 + size
    while at < len(data):
        if data[at:at + 4] == FRAME_MAGIC:
            end = frame_end(data, at)
            yield decoder.decompress(data[at:end])
            at = end
            continue
        magic, size = struct.unpack_from("<II", data, at) if at + 8 <= len(data) else (0, 0)
        if magic not in SKIPPABLE_MAGICS:
            raise ValueError(f"neither a record nor a skippable frame at byte {at}")
        at += 8 + size


def parse_record(raw: bytes) -> dict:
    """Fields of a record; raises ValueError if a header is missing or a length or digest is wrong."""
    head, found, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    missing = {"WARC-Type", "WARC-Date", "WARC-Record-ID", "Content-Length", "WARC-Payload-Digest"} - fields.keys()
    if lines[0] != "WARC/1.1" or not found or missing:
        raise ValueError(f"not a whole WARC record; missing: {sorted(missing)}")
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("the record's length differs from its Content-Length")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError("the payload differs from its length or digest")
    number = lambda name: int(v) if (v := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    url = fields.get("WARC-Target-URI")
    return {"page_id": number("WARC-Record-ID"), "url": None if url is None else unquote(url), "payload_bytes": size,
            "payload_digest": digest, "record_type": kind, "refers_to": number("WARC-Refers-To"),
            "payload": payload if kind == "response" else None}


_COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
            "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def read_archives(spark: SparkSession, location: str, payloads: bool = True) -> DataFrame:
    """A row per record of all archives in a folder, each checked as it is read.

    ``payloads=False`` leaves the payload column null.  A damaged archive fails
    the job with the reason.  A revisit has the length and digest of the
    payload it refers to and no payload of its own.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                held = []
                for raw in archive_records(content.as_buffer()):
                    held.append(parse_record(raw))
                    if not payloads:
                        held[-1]["payload"] = None
                    if len(held) == 500:
                        yield _batch(held)
                        held = []
                if held:
                    yield _batch(held)

    def _batch(held: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([h[c] for h in held], t) for c, t in _COLUMNS.items()], names=list(_COLUMNS))

    return spark.read.format("binaryFile").load(location).select("content").mapInArrow(rows, _SCHEMA)
