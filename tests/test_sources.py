"""File readers: write small files, read them back."""

from __future__ import annotations

import struct
import zlib

from boxset.functions import imaging


def png(width, height):
    raw = b"".join(b"\x00" + b"\x10\x20\x30" * width for _ in range(height))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    return (imaging.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_read_manifest_files(spark, tmp_path):
    from boxset.sources import manifest
    (tmp_path / "picked.txt").write_text("train/00a1\n\nvalidation/ff.jpg\n")
    (tmp_path / "holdout.txt").write_text("test/0b\n")
    rows = sorted(tuple(r) for r in manifest.read_manifest_lines(spark, str(tmp_path)).collect())
    assert rows == [("holdout.txt", 1, "test/0b"), ("picked.txt", 1, "train/00a1"),
                    ("picked.txt", 2, ""), ("picked.txt", 3, "validation/ff.jpg")]
