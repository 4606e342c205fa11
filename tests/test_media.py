"""Fetching, frame extraction and crawl ingest with stand-in fetchers and
readers (no network or video decoder is needed)."""

from __future__ import annotations

import struct
import zlib

import pytest

from boxset.functions import imaging
from boxset.operators import media

from compare import assert_same


def png(width, height, rgb=(10, 20, 30)):
    """A small valid RGB PNG built from the format's rules."""
    raw = b"".join(b"\x00" + bytes(rgb) * width for _ in range(height))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    return (imaging.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_fetch_records_each_outcome(spark, tmp_path):
    secret = tmp_path / "a.png"
    secret.write_bytes(png(3, 2))
    picture = png(3, 2)

    def fetcher(url, timeout):
        if url == "https://pictures.example/a.png":
            return True, 200, "image/png", picture, None
        return media.url_fetcher(url, timeout)

    rows = [(1, 1, "https://pictures.example/a.png"), (1, 2, secret.as_uri()), (2, 1, "notaurl")]
    urls = spark.createDataFrame(rows, "response_id long, result_rank int, url string")
    got = {r["url"]: r for r in media.fetch_objects(urls, ["response_id", "result_rank"], fetcher,
                                                   threads=2, timeout=2).collect()}
    assert bytes(got["https://pictures.example/a.png"]["content"]) == picture
    assert not got[secret.as_uri()]["ok"] and got[secret.as_uri()]["content"] is None
    assert got["notaurl"]["error"]


class StubReader:
    """Stand-in video reader: frame i exists when its index is even."""

    def __call__(self, video, frame_indices):
        return [(i, png(2, 2) if i % 2 == 0 else None, None if i % 2 == 0 else "unreadable")
                for i in frame_indices]
