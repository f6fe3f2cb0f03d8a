"""Archives written, read back and damaged on purpose."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib

import pytest

from metrolens.llm import warc
from metrolens.llm.warc import archived_pages_job, read_archives, salvaged, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    tricky = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>\r\n\r\n"
    htmls = [None, "", "same", "other", "same", tricky, "x" * 3_000_000, "", "same", "same"]
    rows = [(i if i != 9 else 2, f"http://h/ {i}" if i else None, h, "x") for i, h in enumerate(htmls)]
    pages = spark.createDataFrame(rows, SCHEMA)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = [tuple(r) for r in archived_pages_job(spark, str(tmp_path)).collect()]
    want = []
    for i, _, html, _ in rows:
        html = html or ""
        first = min(j for j, _, h, _ in rows if (h or "") == html)
        kind, other = ("response", None) if i == first else ("revisit", first)
        want.append((i, len(html.encode()), digest(html), kind, other))
    assert sorted(got, key=str) == sorted(want, key=str)
    write_archives(pages, f"{tmp_path}/out", min_bytes=1)
    back = read_archives(spark, f"{tmp_path}/out").collect()
    assert {r.payload.decode() for r in back if r.record_type == "response"} == {h or "" for h in htmls}
    assert sum(r.record_type == "revisit" for r in back) == 2
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


def record(i):
    body = f"payload {i} ".encode() * (i + 1)
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{i}>\r\nContent-Length: {len(body)}\r\n"
    check = base64.b32encode(hashlib.sha1(body).digest()).decode()
    return f"{head}WARC-Block-Digest: sha1:{check}\r\n\r\n".encode() + body + b"\r\n\r\n"


def test_later_records_survive_damage():
    # Deliberately corrupted archives, made up for the test.
    rng = random.Random(6)
    for pack in (bytes, gzip.compress):
        parts = [pack(record(i)) for i in range(12)]
        starts = [sum(map(len, parts[:i])) for i in range(13)]
        assert [r.type for r in salvaged(b"".join(parts))] == ["response"] * 12
        for _ in range(60):
            hit = rng.randrange(12)
            at = starts[hit] + rng.randrange(len(parts[hit]) - 8)
            data = bytearray(b"".join(parts))
            data[at:at + 3] = b"\xff\x00\xff"
            found = list(salvaged(bytes(data)))
            ids = {r.headers.get("warc-record-id") for r in found if r.type != "gap"}
            assert ids >= {f"<{i}>" for i in range(12) if i != hit}
            assert sum({r.offset: r.size for r in found}.values()) == len(data)
        cut = b"".join(parts)[: starts[11] + 20]
        assert [r.type for r in salvaged(cut)][-2:] == ["response", "gap"]


def test_one_member_with_many_records_is_read_around_the_damage():
    # Deliberately corrupted archives, made up for the test.
    rng = random.Random(7)
    parts = [record(i).replace(b"payload", rng.randbytes(40).hex().encode()) for i in range(20)]
    parts = [p if i else p[:-9] + b"?" * 5 + p[-4:] for i, p in enumerate(map(checked, parts))]
    ids = lambda data: [r.headers.get("warc-record-id") for r in salvaged(data)]
    packed = gzip.compress(b"".join(parts))
    assert ids(packed) == [None] + [f"<{i}>" for i in range(1, 20)]
    cut = ids(packed[: len(packed) // 2])
    assert cut[-1] is None and cut[1:-1] == [f"<{i}>" for i in range(1, len(cut) - 1)] and len(cut) > 5


def checked(data):
    """The record with the digest and length of its present block."""
    head, _, block = data[:-4].partition(b"\r\n\r\n")
    check = base64.b32encode(hashlib.sha1(block).digest())
    lines = [b"Content-Length: %d" % len(block) if x.startswith(b"Content-Length") else
             b"WARC-Block-Digest: sha1:" + check if x.startswith(b"WARC-Block") else x for x in head.split(b"\r\n")]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_reading_touches_each_compressed_byte_about_once():
    fed, real = [], zlib.decompressobj

    class Unpacker:
        def __init__(self, bits):
            self.inner = real(bits)

        def decompress(self, data):
            fed.append(len(data))
            return self.inner.decompress(data)

        def __getattr__(self, name):
            return getattr(self.inner, name)

    body = random.Random(8).randbytes(30_000).hex().encode()
    data = gzip.compress(checked(record(0).replace(b"payload 0", body))) * 200
    warc.zlib.decompressobj = Unpacker
    try:
        assert sum(r.type == "response" for r in salvaged(data)) == 200
    finally:
        warc.zlib.decompressobj = real
    assert sum(fed) < 2 * len(data)


def test_an_unreadable_stretch_fails_the_job(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame([(1, "http://h/", "text", "x")], SCHEMA)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    monkeypatch.setattr(warc, "write_archives", lambda pages, folder: pages.select("html").write.text(folder))
    with pytest.raises(Exception, match="no record can be read"):
        archived_pages_job(spark, str(tmp_path)).collect()
