"""Write pages to WARC archives, and read archives back past damaged records.

Archives are written by Spark's own text writer, so they land on any file
system it knows and a repeated task leaves no half-written file.  The reader
checks every record; after a failed check it looks for the next member or
version line that starts a valid record, and reports the bytes between.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.session import checkpoint_root, materialize

#: Payloads of fewer bytes are always written in full.
MIN_REVISIT_BYTES = 0
#: Repeated payloads that fit a broadcast; with more of them, pages are shuffled to find theirs.
BROADCAST_ROWS = 100_000
#: Archives hold this many pages of up to so many bytes, 256 MiB in all; larger pages are dealt by their bytes.
RECORDS_PER_FILE, LARGE_PAGE_BYTES = 1_024, 1 << 18
#: Compressed bytes unpacked at once, and after a failure, to save what stands in front of the damage.
PIECE, SMALL_PIECE = 1 << 14, 1 << 6
RECORD_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
VERSION, MEMBER, END = b"WARC/1.", b"\x1f\x8b\x08", b"\r\n\r\n"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 digest of a text in base 32, as archives give it."""
    digest = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a record per page: page_id, url and html, null html being empty.

    Of equal payloads of ``min_bytes`` or more, the one with the smallest
    page_id is a response and the others revisit it, without the payload.
    Rows that repeat this page are responses too.  Other columns are ignored.
    """
    pages = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
             .withColumn("digest", base32_sha1(F.col("html"))).withColumn("bytes", F.octet_length("html")))
    repeated = materialize(pages.filter(F.col("bytes") >= min_bytes).groupBy("digest")
                           .agg(F.count("*").alias("times"), F.min("page_id").alias("first"))
                           .filter("times > 1").select("digest", "first"))
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page_uri = lambda page: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page_uri(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Block-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("block")))),
        F.when(revisit, F.concat(line("WARC-Refers-To", page_uri(F.col("first"))), line("WARC-Profile", F.lit(PROFILE))))
        .otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), F.col("block"))
    large = F.col("bytes") > LARGE_PAGE_BYTES
    for part, mode in ((pages.filter(~large), "error"), (pages.filter(large).hint("rebalance"), "append")):
        (part.join(repeated, "digest", "left")
         .withColumn("block", F.when(revisit, http).otherwise(F.concat(http, F.col("html"))))
         .select(record.alias("value"))
         .write.mode(mode).option("lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


class Record(NamedTuple):
    """A record or, of type ``gap``, bytes in which none could be read."""

    offset: int
    size: int
    type: str
    headers: dict[str, str]
    block: bytes


def _plain(data: bytes, at: int) -> Record | None:
    """The valid record that starts at a version line, if there is one."""
    head = data.find(END, at)
    if head < 0:
        return None
    fields = (x.partition(":") for x in data[at:head].decode("utf-8", "replace").split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,15}", length) or "warc-type" not in headers:
        return None
    end = head + 4 + int(length)
    block = data[head + 4:end]
    digest = headers.get("warc-block-digest", "")
    if data[end:end + 4] != END or digest.startswith("sha1:") and digest[5:] != _digest(block):
        return None
    return Record(at, end + 4 - at, headers["warc-type"], headers, block)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _unpacked(data: memoryview, at: int, piece: int = PIECE) -> tuple[bytes, int]:
    """What the compressed member at ``at`` holds, as far as it can be read, and how many bytes that took."""
    unpack, out, end = zlib.decompressobj(31), [], at
    while end < len(data) and not unpack.eof:
        try:
            out.append(unpack.decompress(data[end:end + piece]))
        except zlib.error:
            if piece > SMALL_PIECE:
                return _unpacked(data, at, SMALL_PIECE)
            break
        end = min(end + piece, len(data))
    return b"".join(out), end - at - len(unpack.unused_data)


def _member(data: memoryview, at: int) -> list[Record] | None:
    """The valid records, and the gaps between them, of the compressed member that starts here, placed where it lies."""
    inner, size = _unpacked(data, at)
    found = list(salvaged(inner))
    return [r._replace(offset=at, size=size) for r in found] if any(r.type != "gap" for r in found) else None


def salvaged(data: bytes) -> Iterator[Record]:
    """All valid records of an archive, plain or compressed, and the gaps between them.

    Records are usually compressed one by one.  Where one member holds many,
    those in front of and behind a damaged one are found too; if the
    compressed stream itself is damaged, those in front of the damage.
    """
    at = lost = 0
    view = memoryview(data)
    while at < len(data):
        found = None
        if data.startswith(VERSION, at):
            found = (record := _plain(data, at)) and [record]
        elif data.startswith(MEMBER, at):
            found = _member(view, at)
        if found:
            if lost < at:
                yield Record(lost, at - lost, "gap", {}, b"")
            yield from found
            at = lost = at + found[0].size
        else:
            starts = [p for p in (data.find(VERSION, at + 1), data.find(MEMBER, at + 1)) if p >= 0]
            at = min(starts, default=len(data))
    if lost < len(data):
        yield Record(lost, len(data) - lost, "gap", {}, b"")


FIELDS = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("size", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("refers_to", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives at ``path``, and one of record_type ``gap`` per unreadable stretch.

    Length and digest of a response are worked out from its payload; a
    revisit gives those of the payload it refers to.  An archive is read as
    a whole by one task, so it must fit a task's memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows = []
                for r in salvaged(content.as_py()):
                    head, _, payload = r.block.partition(END)
                    size, digest = len(payload), _digest(payload)
                    if r.type == "revisit":
                        stated = re.search(rb"(?im)^content-length: *(\d+)", head)
                        size = int(stated[1]) if stated else None
                        digest = r.headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    elif r.type == "gap":
                        size = digest = None
                    rows.append((name.as_py(), r.offset, r.size, r.type, r.headers.get("warc-record-id"),
                                 r.headers.get("warc-refers-to"), r.headers.get("warc-target-uri"), size, digest,
                                 payload if payloads and r.type == "response" else None))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), FIELDS)], schema=FIELDS)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), FIELDS)], schema=FIELDS)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, "path string, offset long, size long, record_type string, record_id string, "
                                  "refers_to string, url string, payload_bytes long, payload_digest string, payload binary")


def archived_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages in the shared checkpoint folder and list them as read back.

    Bytes of the archives that hold no valid record fail the job, since a page would be missing.
    """
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4()}"
    write_archives(pages, folder)
    page = lambda uri: F.regexp_extract(uri, f"<{RECORD_ID}(.+)>", 1).try_cast(pages.schema["page_id"].dataType)
    gap = F.raise_error(F.concat(F.lit("no record can be read in "), "path", F.lit(" at byte "), F.col("offset").cast("string")))
    return (read_archives(spark, folder, payloads=False)
            .withColumn("record_type", F.when(F.col("record_type") == "gap", gap).otherwise(F.col("record_type")))
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page("refers_to").alias("refers_to")))
