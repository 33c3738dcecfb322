"""WARC archives compressed with Zstandard: one frame per record, a shared dictionary in front.

Archives are written by Spark's own text writer, so they can go to any file
system that Spark reaches: each row is one compressed frame, and the "line
separator" between rows is an empty skippable frame, which every Zstandard
reader passes over. The reader takes whole files and gives one row per record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import work_path

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES = 32_768
#: The dictionary is fitted on the first characters of about this many pages.
SAMPLE_PAGES, SAMPLE_CHARS = 500, 8_192
#: Equal payloads from this many bytes on are stored once.
MIN_REVISIT_BYTES = 0
RECORD = (
    "file string, position bigint, record_id string, record_type string, target_uri string, refers_to string,"
    " payload_digest string, payload_bytes bigint, payload binary, problem string"
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def trained_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary for the pages' html; empty if there is too little to learn from."""
    every = pages.count() // SAMPLE_PAGES + 1
    chosen = pages.where((F.xxhash64("url", "page_id") % every == 0) & (F.col("html") != ""))
    sample = chosen.select(F.substring("html", 1, SAMPLE_CHARS)).limit(2 * SAMPLE_PAGES)
    texts = [row[0].encode() for row in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record_bytes(page_id: str | None, url: str | None, html: str | None, refers_to: str | None, date: str) -> bytes:
    """One WARC/1.1 record: a response, or a revisit that points to the response with its payload."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id or ''}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url:
        headers["WARC-Target-URI"] = re.sub(r"[\s\x00-\x1f]", lambda c: quote(c[0]), url)
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id, url, html, refers_to``: of equal payloads the largest ``page_id`` is the response.

    Only digests and ids are compared; they are joined back to the pages by id.
    Pages without a ``page_id`` are responses, each with its own payload. Rows that
    repeat a page are archived as often.
    """
    html = F.coalesce("html", F.lit(""))
    payloads = pages.where(F.octet_length(html) >= min_bytes).select("page_id", F.sha2(html, 256).alias("sha"))
    shared = payloads.groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = payloads.join(shared, "sha").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.select("page_id", "url", "html").join(revisits, "page_id", "left")


def write_archives(pages: DataFrame, path: str, dictionary: bytes = b"", date: str = "2026-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html, refers_to`` as archives into the new folder ``path``, one file per task."""

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        if dictionary:
            lead = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
            yield pd.DataFrame({"frame": [lead]})
        for batch in batches:
            rows = batch.itertuples(index=False, name=None)
            yield pd.DataFrame({"frame": [compressor.compress(record_bytes(*row, date)) for row in rows]})

    # Pandas would read a column of numbers and nulls as floats, which hold no large ids.
    ids = {name: F.col(name).cast("string") for name in ("page_id", "refers_to")}
    rows = pages.select("page_id", "url", "html", "refers_to").withColumns(ids).mapInPandas(frames, "frame binary")
    rows.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def frame_length(data: memoryview) -> int:
    """Bytes of the Zstandard frame that ``data`` starts with."""
    if len(data) < 8:
        raise ValueError("cut off")
    magic, size = struct.unpack_from("<II", data)
    if magic >> 4 == DICTIONARY_MAGIC >> 4:
        end = 8 + size
    else:
        checksum = 4 * zstandard.get_frame_parameters(data[:18]).has_checksum
        end, last = zstandard.frame_header_size(data[:18]), False
        while not last:
            if end + 3 > len(data):
                raise ValueError("cut off")
            block = int.from_bytes(data[end : end + 3], "little")
            last = block & 1
            end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
        end += checksum
    if end > len(data):
        raise ValueError("cut off")
    return end


def parsed_record(record: bytes) -> tuple:
    """The fields of ``RECORD`` after the position. ``problem`` is null for a valid record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    block = rest[: int(length)] if length.isdecimal() else b""
    http, _, payload = block.partition(b"\r\n\r\n")
    http_length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha1:")
    payload_bytes = int(http_length[1]) if http_length else len(payload)
    problem = None
    if not version.startswith("WARC/1."):
        problem = "no WARC version line"
    elif not all(headers.get(name) for name in ("warc-type", "warc-record-id", "warc-date")):
        problem = "a mandatory header is missing"
    elif not length.isdecimal() or rest[int(length) :] != b"\r\n\r\n":
        problem = "Content-Length does not match the block"
    elif kind == "response" and (len(payload) != payload_bytes or sha1_base32(payload) != digest):
        problem = "the payload does not match its length or digest"
    return (
        headers.get("warc-record-id"), kind, headers.get("warc-target-uri"), headers.get("warc-refers-to"),
        digest or None, payload_bytes, payload if kind == "response" else None, problem,
    )


def archive_records(data: bytes) -> Iterator[tuple]:
    """``position`` and the record's fields for each frame of one archive."""
    view, at, decompressor = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        try:
            length = frame_length(view[at:])
            magic = int.from_bytes(view[at : at + 4], "little")
            if magic == DICTIONARY_MAGIC and at == 0:
                known = bytes(view[8:length])
                if known[:4] == zstandard.FRAME_HEADER:
                    known = decompressor.decompressobj().decompress(known)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(known))
            elif magic >> 4 != DICTIONARY_MAGIC >> 4:
                yield at, *parsed_record(decompressor.decompressobj().decompress(view[at : at + length]))
        except (ValueError, zstandard.ZstdError) as error:
            yield at, *[None] * 7, f"unreadable frame: {error}"
            return
        at += length


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, with columns as in ``RECORD``.

    Damaged records are kept, with the reason in ``problem``; after an
    unreadable frame the rest of that file is given up. An archive without a
    dictionary frame is read as plain Zstandard.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for row in archive_records(content):
                    rows.append((file, *row))
                    held += len(row[7] or b"")
                    if held > 16_000_000:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names, dtype=object)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInPandas(records, RECORD)


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back, and list what each page's record says."""
    path = work_path(spark, "warc")
    write_archives(with_revisits(pages), path, trained_dictionary(pages))
    page = r"<urn:page:(-?\d+)>"
    return read_archives(spark, path).select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"),
        "problem",
    )
